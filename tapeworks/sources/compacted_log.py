"""A trade log of JSON lines whose many small files are rewritten into few for each UTC day.

A collector's stream leaves a file for every micro-batch.  ``compact`` rewrites
those that have come since the last run, checks that old and new files hold the
same rows, and only then records, in one commit, which new folder stands in for
which landed files.  Readers follow the commits, so they find every row once at
any moment: a run that stops before its commit leaves the log as it was, and its
half-written folder is never read.

Landed files are never deleted.  Once committed they are no longer read, and
``replaced_files`` lists them for whoever looks after storage.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeworks.operators.joins import join_small
from tapeworks.schemas import RAW_WITH_ARRIVAL
from tapeworks.session import is_directory
from tapeworks.sources.files import write_parquet

#: Bytes that a compacted file holds at most, roughly.
FILE_BYTES = 256 << 20
COMMIT = "commit string, folder string, file string"


def log_date() -> Column:
    """UTC date of the collection time, as the collector writes it (``2026-04-06T10:15:03Z``)."""
    return F.to_date(F.substring("collected_at", 1, 10))


@dataclass
class CompactedLog:
    """A log whose files land in ``landing_dir``; compacted files and commits live in ``store_dir``."""

    landing_dir: str
    store_dir: str

    @property
    def _commits(self) -> str:
        return f"{self.store_dir}/commits"


def _commits(spark: SparkSession, log: CompactedLog) -> DataFrame:
    if not is_directory(spark, log._commits):
        return spark.createDataFrame([], COMMIT)
    return spark.read.schema(COMMIT).parquet(log._commits)


def replaced_files(spark: SparkSession, log: CompactedLog) -> DataFrame:
    """Landed files that compacted ones stand in for: (file)."""
    return _commits(spark, log).select("file").distinct()


def _landed(spark: SparkSession, log: CompactedLog) -> DataFrame:
    """Rows of landed files that no commit replaces, with their file's name and size."""
    landed = spark.read.schema(RAW_WITH_ARRIVAL).option("recursiveFileLookup", "true").json(log.landing_dir)
    named = landed.select(*RAW_WITH_ARRIVAL.fieldNames(), F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("file_size"))
    return named.join(replaced_files(spark, log), "file", "left_anti")


def _compacted(spark: SparkSession, log: CompactedLog) -> DataFrame:
    """Rows of committed folders with their file's name."""
    # One folder for each run that found new files.
    folders = [f"{log.store_dir}/{row['folder']}" for row in _commits(spark, log).select("folder").distinct().collect()]
    if not folders:
        return spark.createDataFrame([], RAW_WITH_ARRIVAL).withColumn("file", F.lit(""))
    stored = spark.read.schema(RAW_WITH_ARRIVAL).option("recursiveFileLookup", "true").json(folders)
    return stored.select(*RAW_WITH_ARRIVAL.fieldNames(), F.col("_metadata.file_path").alias("file"))


def read_log(spark: SparkSession, log: CompactedLog) -> DataFrame:
    """Every row of the log once, with the ``file`` that holds it now."""
    return _compacted(spark, log).unionByName(_landed(spark, log).drop("file_size"))


def _fingerprint(rows: DataFrame) -> list:
    """Number of rows and sums of two hashes of them for each day; equal for equal rows in any order."""
    fields = RAW_WITH_ARRIVAL.fieldNames()
    # A null would leave a hash as it was, so each row also says where its nulls are.
    nulls = F.concat(*[F.when(F.col(c).isNull(), "0").otherwise("1") for c in fields])
    sums = [F.sum(F.xxhash64(F.lit(seed), nulls, *fields).cast("decimal(38, 0)")) for seed in (1, 2)]
    return rows.groupBy(log_date().alias("log_date")).agg(F.count("*"), *sums).orderBy("log_date").collect()


def _write_days(rows: DataFrame, folder: str, file_bytes: int) -> None:
    """Store rows as JSON lines by day, in no more files than ``file_bytes`` asks for or than they came in."""
    files = rows.groupBy("log_date", "file").agg(F.max("file_size").alias("file_size"))
    sizes = files.groupBy("log_date").agg(F.sum("file_size").alias("bytes"), F.count("*").alias("landed")).checkpoint()
    wanted = F.greatest(F.least(F.ceil(F.col("bytes") / file_bytes), "landed"), F.lit(1))
    counts = sizes.select(F.col("log_date").alias("_date"), wanted.alias("files"))
    in_all = counts.agg(F.sum("files")).first()[0]
    numbered = join_small(rows, counts, F.col("log_date").eqNullSafe(F.col("_date")), small_rows=sizes.count())
    part = F.pmod(F.xxhash64("arrival"), "files")
    spread = numbered.withColumn("part", part).repartition(in_all, "log_date", "part").sortWithinPartitions("log_date", "arrival")
    columns = ["log_date", *RAW_WITH_ARRIVAL.fieldNames()]
    spread.select(*columns).write.option("ignoreNullFields", "false").partitionBy("log_date").json(folder)


def compact(spark: SparkSession, log: CompactedLog, file_bytes: int = FILE_BYTES) -> int:
    """Rewrite the files landed since the last run; returns how many were replaced.

    Without new files nothing is written.  One run at a time may compact a log,
    while its collector goes on: files that land meanwhile wait for the next run.
    Raises ``RuntimeError``, and commits nothing, if old and new rows differ.
    """
    # The files to replace are settled first; the log may grow while they are rewritten.
    name = uuid.uuid4().hex
    chosen = f"{log.store_dir}/chosen-{name}"
    write_parquet(_landed(spark, log).select("file").distinct(), chosen)
    files = spark.read.parquet(chosen)
    replaced = files.count()
    if not replaced:
        return 0
    old = _landed(spark, log).join(files, "file", "left_semi").withColumn("log_date", log_date())
    folder = f"{log.store_dir}/{name}"
    _write_days(old, folder, file_bytes)
    new = spark.read.schema(RAW_WITH_ARRIVAL).option("recursiveFileLookup", "true").json(folder)
    if _fingerprint(old) != _fingerprint(new):
        raise RuntimeError(f"rows in {folder} differ from those in the {replaced} files they come from")
    commit(files, log, name)
    return replaced


def commit(files: DataFrame, log: CompactedLog, folder: str) -> None:
    """Let ``folder`` stand in for ``files``: one new file, which readers see whole or not at all."""
    record = files.select(F.lit(uuid.uuid4().hex).alias("commit"), F.lit(folder).alias("folder"), "file")
    write_parquet(record.coalesce(1), log._commits, mode="append")


def days(spark: SparkSession, log: CompactedLog) -> DataFrame:
    """For each UTC day its trades, their arrivals, and the files before and after compaction."""
    now = read_log(spark, log).groupBy(log_date().alias("log_date")).agg(
        F.count("*").alias("trades"),
        F.min("arrival").alias("first_arrival"),
        F.max("arrival").alias("last_arrival"),
        F.count_distinct("file").alias("files_after"),
    )
    landed = spark.read.schema(RAW_WITH_ARRIVAL).option("recursiveFileLookup", "true").json(log.landing_dir)
    before = landed.select(log_date().alias("log_date"), F.col("_metadata.file_path").alias("file")).groupBy("log_date")
    joined = now.join(before.agg(F.count_distinct("file").alias("files_before")), "log_date")
    return joined.select("log_date", "trades", "first_arrival", "last_arrival", "files_before", "files_after")
