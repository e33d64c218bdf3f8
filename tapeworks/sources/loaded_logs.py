"""A trade store that takes over the collector's log files as they arrive, each once.

The log grows by whole files.  ``load_new_files`` takes those that the store
doesn't have yet, cleans their trades against all that were loaded before, and
accounts for every line.  The account, written last and in one file, is the
commit: trades, quarantined lines and seen ids of a run that stopped before it
are never read, and the next run loads its files again from the start.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeworks.operators import cleaning, seen_ids
from tapeworks.operators.joins import join_small
from tapeworks.schemas import TRADE_FIELDS
from tapeworks.session import is_directory, run_folder
from tapeworks.sources import trade_log
from tapeworks.sources.files import write_parquet

COUNTS = ("lines", "blank", "malformed", "repeated", "invalid", "loaded")
ACCOUNT = "run string, file_name string, " + ", ".join(f"{name} long" for name in COUNTS)
TRADES = "symbol string, trade_id long, price double, quantity double, is_buyer_maker boolean, " \
    "timestamp timestamp, collected_at timestamp, file_name string, run string, outcome string"
QUARANTINED = "line_id long, file_name string, line string, run string"


def loaded_files(spark: SparkSession, store: str) -> DataFrame:
    """One row for each loaded file: its lines by what became of them, and the run that loaded it."""
    if not is_directory(spark, f"{store}/files"):
        return spark.createDataFrame([], ACCOUNT)
    return spark.read.schema(ACCOUNT).parquet(f"{store}/files")


def _runs(spark: SparkSession, store: str) -> list[str]:
    return [row["run"] for row in loaded_files(spark, store).select("run").distinct().collect()]


def _committed(spark: SparkSession, store: str, table: str, schema: str) -> DataFrame:
    runs = _runs(spark, store)
    if not runs:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{store}/{table}").where(F.col("run").isin(runs))


def stored_trades(spark: SparkSession, store: str) -> DataFrame:
    """The cleaned trades of all loaded files."""
    return _committed(spark, store, "trades", TRADES).where("outcome = 'loaded'").select(*TRADE_FIELDS)


def quarantined_lines(spark: SparkSession, store: str) -> DataFrame:
    """Lines of loaded files that are no trade records, as they were."""
    return _committed(spark, store, "quarantined", QUARANTINED).drop("run")


def load_new_files(lines: DataFrame, store: str) -> int:
    """Load the files of ``lines`` (line_id, file_name, line) that the store lacks; returns their number.

    Files count in the order of their first lines, and a trade is kept where its
    id comes first, valid or not.  One run at a time may load into a store.
    """
    spark = lines.sparkSession
    decoded = run_folder(spark, "decoded-log")
    earlier_runs = _runs(spark, store)
    files = lines.groupBy("file_name").agg(F.min("line_id").alias("_first_line"), F.count("*").alias("lines"))
    # Settled first, as the log may grow meanwhile.
    new = files.join(loaded_files(spark, store).select("file_name"), "file_name", "left_anti").checkpoint()
    count = new.count()
    if not count:
        return 0

    run = uuid.uuid4().hex
    scan = trade_log.scan_with_quarantine(join_small(lines, new.select("file_name"), "file_name", "left_semi", count), decoded)
    write_parquet(scan.quarantined, f"{store}/quarantined/run={run}")

    placed = join_small(scan.records, new.drop("lines"), "file_name", small_rows=count)
    first = cleaning.keep_first(placed.withColumn("_place", F.struct("_first_line", "arrival")), order="_place")
    ranges = seen_ids.ranges_of(scan.records) if earlier_runs else []
    typed = cleaning.cast_trade_types(seen_ids.without_seen(first, f"{store}/seen_ids", earlier_runs, ranges))
    valid = cleaning.no_null_fields() & cleaning.valid_trade()
    outcome = F.when(valid, "loaded").otherwise("invalid").alias("outcome")
    write_parquet(typed.select(*TRADE_FIELDS, "file_name", outcome), f"{store}/trades/run={run}", partition_by=("outcome",))
    kept = spark.read.schema(TRADES).parquet(f"{store}/trades").where(F.col("run") == run)
    seen_ids.add_ids(kept, f"{store}/seen_ids", run)
    commit(_account(new, scan, kept), store, run)
    return count


def _account(files: DataFrame, scan: trade_log.LogScan, kept: DataFrame) -> DataFrame:
    """What became of each file's lines."""
    found = scan.records.select("file_name", F.lit("record").alias("part"))
    found = found.unionAll(scan.quarantined.select("file_name", F.lit("malformed"))).unionAll(kept.select("file_name", "outcome"))
    parts = ("record", "malformed", "invalid", "loaded")
    counts = found.groupBy("file_name").agg(*[F.count_if(F.col("part") == part).alias(part) for part in parts])
    known = files.join(counts, "file_name", "left").fillna(0, list(parts))
    return known.withColumns(
        {
            "blank": F.col("lines") - F.col("record") - F.col("malformed"),
            "repeated": F.col("record") - F.col("invalid") - F.col("loaded"),
        }
    ).select("file_name", *COUNTS)


def commit(account: DataFrame, store: str, run: str) -> None:
    """Let the files of ``account`` count as loaded: one new file, which readers see whole or not at all."""
    write_parquet(account.select(F.lit(run).alias("run"), "*").coalesce(1), f"{store}/files", mode="append")
