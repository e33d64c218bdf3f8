"""File sinks and readers of the cleaned trade table.

Cleaned JSON lines hold one object per trade with keys in trade-field
order, times as ``yyyy-MM-dd HH:mm:ss.SSS`` UTC and nulls written out; they
are read back with a declared schema, never inferred.  Parquet output is
Snappy-compressed with microsecond timestamps, whose column statistics let
readers skip row groups and files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeworks.schemas import CLEAN, CLEAN_JSON_TIME_READ, CLEAN_JSON_TIME_WRITE
from tapeworks.session import UTC, conf_set


def write_clean_jsonl(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write cleaned trades as JSON lines in the cleaned format (to a new folder by default)."""
    (
        df.write.mode(mode)
        .option("timestampFormat", CLEAN_JSON_TIME_WRITE)
        .option("timeZone", UTC)
        .option("ignoreNullFields", "false")
        .json(path)
    )


def read_clean_jsonl(spark: SparkSession, path: str) -> DataFrame:
    """Read cleaned JSON lines with the declared cleaned schema; bad lines fail the job."""
    return (
        spark.read.schema(CLEAN)
        .option("timestampFormat", CLEAN_JSON_TIME_READ)
        .option("timeZone", UTC)
        .option("mode", "FAILFAST")
        .json(path)
    )


def write_parquet(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    mode: str = "errorifexists",
    compression: str = "snappy",
) -> None:
    """Write Parquet with microsecond timestamps (which carry min/max statistics).

    By default the folder must not exist yet, so no earlier data is ever
    replaced; pass ``mode`` to append or overwrite deliberately.
    """
    with conf_set(df.sparkSession, spark__sql__parquet__outputTimestampType="TIMESTAMP_MICROS"):
        writer = df.write.mode(mode).option("compression", compression)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)


def data_file_bytes(spark: SparkSession, path: str, pattern: str = "part-*") -> DataFrame:
    """One row: total bytes and count of the data files under ``path``.

    Spark's file listing already skips hidden and bookkeeping files (names
    starting with ``_`` or ``.``); only file lengths are read, not content.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", pattern)
        .option("recursiveFileLookup", "true")
        .load(path)
    )
    return files.agg(
        F.coalesce(F.sum("length"), F.lit(0)).cast("bigint").alias("bytes"),
        F.count(F.lit(1)).alias("files"),
    )


def write_reports(folder: str, **reports: DataFrame) -> None:
    """Store each report as a Parquet table of its name in ``folder``."""
    for name, report in reports.items():
        write_parquet(report, f"{folder}/{name}")
