"""The trade collector as a Structured Streaming query.

Frames landed as files (or any stream with ``seq``, ``received_at`` and
``value``) are decoded, kept when their upper-cased symbol is a watched
pair, stamped with their collection time and appended to a trade log of
JSON lines (or Parquet).  The file sink and its checkpoint make the log
exactly-once: a query stopped part-way and started again from the same
checkpoint resumes where it stopped, and no batch is written twice.

``run_collector`` drains what is available (``availableNow``) and stops,
which is how a scheduled or restarted collector runs; each batch's row
count is taken with ``observe`` and written beside the log while the query
runs.
"""

from __future__ import annotations

import threading
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapeworks.operators.joins import join_small
from tapeworks.schemas import FRAME, RAW_WITH_ARRIVAL
from tapeworks.session import conf_set
from tapeworks.sources.frames import decode_messages

COUNTS_METRIC = "log_rows"
# Seconds between two looks at a running query's progress.  Spark remembers
# the last 100 batches, so none is missed.
PROGRESS_SECONDS = 1.0


def frame_stream(
    spark: SparkSession,
    path: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    recursive: bool = False,
) -> DataFrame:
    """Stream of frames from Parquet files landing in ``path``."""
    reader = spark.readStream.schema(FRAME).format("parquet")
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    return reader.load(path)


def watched_symbols(markets: DataFrame) -> DataFrame:
    return markets.filter(F.col("watched")).select("symbol").distinct()


def keep_watched(trades: DataFrame, markets: DataFrame) -> DataFrame:
    """Keep trades whose upper-cased symbol is a watched pair.

    A semi-join with the pair table, which is broadcast within the row bound
    of ``join_small``.
    """
    keyed = trades.withColumn("_sym", F.upper("symbol"))
    pairs = watched_symbols(markets).withColumnRenamed("symbol", "_sym")
    return join_small(keyed, pairs, "_sym", "left_semi", small_rows=markets.count()).drop("_sym")


def trade_log_rows(frames: DataFrame, markets: DataFrame) -> DataFrame:
    """The log rows the collector appends for ``frames`` (batch or stream)."""
    return keep_watched(decode_messages(frames), markets)


@dataclass
class CollectorRun:
    """Where a collector keeps its log, checkpoint and batch counts."""

    log_dir: str
    checkpoint_dir: str
    counts_dir: str
    log_format: str = "json"
    batches: list[tuple[int, int]] = field(default_factory=list)
    recorder: threading.Thread | None = None


def _observed(progress) -> list[tuple[int, int]]:
    out = []
    for p in progress:
        metrics = p.observedMetrics or {}
        row = metrics.get(COUNTS_METRIC)
        if row is not None:
            out.append((int(p.batchId), int(row["rows"])))
    return out


def _log_writer(rows: DataFrame, run: CollectorRun, query_name: str | None):
    writer = (
        rows.writeStream.format(run.log_format)
        .option("path", run.log_dir)
        .option("checkpointLocation", run.checkpoint_dir)
        .outputMode("append")
    )
    if run.log_format == "json":
        writer = writer.option("ignoreNullFields", "false")
    if query_name:
        writer = writer.queryName(query_name)
    return writer


def _counted(frames: DataFrame, markets: DataFrame) -> DataFrame:
    return trade_log_rows(frames, markets).observe(COUNTS_METRIC, F.count(F.lit(1)).alias("rows"))


def record_batches(spark: SparkSession, run: CollectorRun, progress) -> list[tuple[int, int]]:
    """Append the row counts of batches in ``progress`` that are not yet in ``run.counts_dir``."""
    known = {batch for batch, _ in run.batches}
    batches = [(batch, rows) for batch, rows in _observed(progress) if batch not in known]
    if batches:
        counts = spark.createDataFrame(batches, "batch_id bigint, rows_written bigint")
        counts.coalesce(1).write.mode("append").parquet(run.counts_dir)
    run.batches.extend(batches)
    return batches


def follow_batches(spark: SparkSession, run: CollectorRun, query) -> None:
    """Record the row counts of a running query's batches until it ends."""
    try:
        while not query.awaitTermination(PROGRESS_SECONDS):
            record_batches(spark, run, query.recentProgress)
    finally:
        record_batches(spark, run, query.recentProgress)


def run_collector(
    spark: SparkSession,
    frames: DataFrame,
    markets: DataFrame,
    run: CollectorRun,
    query_name: str | None = None,
) -> CollectorRun:
    """Drain the available frames into the trade log and stop.

    Starting again with the same ``run`` resumes from the checkpoint.  Each
    completed batch's appended row count is added to ``run.counts_dir``.
    """
    writer = _log_writer(_counted(frames, markets), run, query_name).trigger(availableNow=True)
    with conf_set(spark, spark__sql__parquet__outputTimestampType="TIMESTAMP_MICROS"):
        query = writer.start()
    follow_batches(spark, run, query)
    return run


def start_collector(
    spark: SparkSession,
    frames: DataFrame,
    markets: DataFrame,
    run: CollectorRun,
    every: str = "5 seconds",
    query_name: str | None = None,
):
    """Start the collector as a long-running query with a ``every`` processing-time trigger.

    Returns the running ``StreamingQuery``; a background thread, kept in
    ``run.recorder``, records its batches.  To stop without losing accepted
    frames, call ``processAllAvailable()``, then ``stop()`` and
    ``run.recorder.join()``; a later start with the same ``run`` resumes from
    the checkpoint.
    """
    writer = _log_writer(_counted(frames, markets), run, query_name).trigger(processingTime=every)
    with conf_set(spark, spark__sql__parquet__outputTimestampType="TIMESTAMP_MICROS"):
        query = writer.start()
    run.recorder = threading.Thread(target=follow_batches, args=(spark, run, query), daemon=True)
    run.recorder.start()
    return query


def read_log(spark: SparkSession, run: CollectorRun) -> DataFrame:
    """The trade log as committed by the file sink (uncommitted files are ignored)."""
    if run.log_format == "json":
        return spark.read.schema(RAW_WITH_ARRIVAL).json(run.log_dir)
    return spark.read.schema(RAW_WITH_ARRIVAL).parquet(run.log_dir)


def batch_counts(spark: SparkSession, run: CollectorRun) -> DataFrame:
    """Rows appended per batch and the running total, one row per completed batch."""
    counts = spark.read.schema("batch_id bigint, rows_written bigint").parquet(run.counts_dir)
    per_batch = counts.groupBy("batch_id").agg(F.max("rows_written").alias("rows_written"))
    # One row per micro-batch: a small table, so a single ordered window is fine.
    upto = Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_batch.withColumn("total_written", F.sum("rows_written").over(upto)).orderBy("batch_id")

