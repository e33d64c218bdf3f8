"""Session settings and shared storage locations.

Jobs run on a session they are given.  Two things must hold for their
results to be right: the session time zone is UTC, because every time in the
trade tape is a UTC wall clock, and jobs that write files need a folder that
every executor can reach.  That folder is the one the cluster names in
``spark.checkpoint.dir``; only a local session with none set gets a private
folder made here.
"""

from __future__ import annotations

import contextlib
import tempfile
import uuid

from pyspark.sql import SparkSession

UTC = "UTC"


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC and return the session."""
    if spark.conf.get("spark.sql.session.timeZone") != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)
    return spark


@contextlib.contextmanager
def conf_set(spark: SparkSession, **settings: str):
    """Temporarily set session settings (dots written as ``__``)."""
    old = {}
    for key, value in settings.items():
        name = key.replace("__", ".")
        old[name] = spark.conf.get(name, None)
        spark.conf.set(name, value)
    try:
        yield spark
    finally:
        for name, value in old.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and job outputs.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    A local session without one gets a fresh private folder, registered as
    its checkpoint folder so ``DataFrame.checkpoint`` works too.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root:
        if not _is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder shared by all executors"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tapeworks-"))
        root = spark.sparkContext._jsc.sc().getCheckpointDir().get()
    _ensure_context_checkpoint(spark, root)
    return root.rstrip("/")


def _ensure_context_checkpoint(spark: SparkSession, root: str) -> None:
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    if not jdir.isDefined():
        spark.sparkContext.setCheckpointDir(root.rstrip("/") + "/rdd")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared root for one run of one job."""
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def table_path(tables_dir: str, name: str) -> str:
    """Path of a stored table ``name`` inside a folder of Parquet tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str):
    """Read the Parquet table ``name`` from ``tables_dir``."""
    return spark.read.parquet(table_path(tables_dir, name))


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, asked of the cluster's file system."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory()


def stream_location(spark: SparkSession, tables_dir: str, name: str) -> tuple[str, str | None]:
    """Folder and file filter to stream the stored table ``name`` from.

    A table stored as a folder of files streams from that folder; a table
    stored as one file streams from its parent folder, filtered to it.
    """
    path = table_path(tables_dir, name)
    if is_directory(spark, path):
        return path, None
    return tables_dir.rstrip("/"), f"{name}.parquet"
