"""Stateful streaming views of the frame stream: running totals, live candles, in-stream dedup.

All three keep their state in the query checkpoint, so a restarted query
continues from it.  Event time is the trade time ``T``; a watermark bounds
how late a trade may arrive and so how long state is kept.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeworks.functions.ordering import trade_order_key
from tapeworks.functions.parsing import decimal_text_to_double, floor_to
from tapeworks.session import conf_set, is_directory
from tapeworks.sources.frames import decode_messages


def symbol_totals(decoded: DataFrame) -> DataFrame:
    """Per pair: decoded rows and the smallest and largest trade time (epoch ms)."""
    return decoded.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("trades"),
        F.min("timestamp").alias("first_trade_ms"),
        F.max("timestamp").alias("last_trade_ms"),
    )


def run_symbol_totals(
    spark: SparkSession, frames: DataFrame, snapshot_dir: str, checkpoint_dir: str
) -> DataFrame:
    """Keep running totals while frames stream in; return the totals after the input drained.

    Each micro-batch writes the complete totals table to a new folder
    ``batch_id=N/attempt=<id>`` under ``snapshot_dir``: nothing is ever
    replaced, and a replayed batch writes an identical copy beside the
    first.  The result is the latest batch's first attempt.
    """

    def write_snapshot(batch: DataFrame, batch_id: int) -> None:
        batch.write.parquet(f"{snapshot_dir}/batch_id={batch_id}/attempt={uuid.uuid4().hex}")

    writer = (
        symbol_totals(decode_messages(frames))
        .writeStream.outputMode("complete")
        .foreachBatch(write_snapshot)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
    )
    with conf_set(spark, spark__sql__parquet__outputTimestampType="TIMESTAMP_MICROS"):
        query = writer.start()
    query.awaitTermination()
    return latest_snapshot(spark, snapshot_dir)


def latest_snapshot(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """The totals written by the last completed batch (one attempt of it); empty if none ran."""
    schema = "symbol string, trades bigint, first_trade_ms bigint, last_trade_ms bigint"
    if not is_directory(spark, snapshot_dir):
        return spark.createDataFrame([], schema)
    snaps = spark.read.schema(f"{schema}, batch_id bigint, attempt string").parquet(snapshot_dir)
    last = snaps.select(F.max("batch_id")).scalar()
    first_attempt = snaps.filter(F.col("batch_id") == last).select(F.min("attempt")).scalar()
    return snaps.filter((F.col("batch_id") == last) & (F.col("attempt") == first_attempt)).select(
        "symbol", "trades", "first_trade_ms", "last_trade_ms"
    )


def typed_stream_trades(decoded: DataFrame) -> DataFrame:
    """Decoded trades with typed price, size and event time; unusable rows dropped."""
    return (
        decoded.select(
            "symbol",
            "trade_id",
            decimal_text_to_double("price").alias("price"),
            decimal_text_to_double("quantity").alias("quantity"),
            F.timestamp_millis("timestamp").alias("event_time"),
        )
        .filter(
            F.col("trade_id").isNotNull()
            & F.col("event_time").isNotNull()
            & (F.col("price") > 0)
            & (F.col("quantity") > 0)
        )
    )


def dedup_trades(trades: DataFrame, delay: str = "7 hours") -> DataFrame:
    """Drop repeated (symbol, trade_id) within the watermark on event time."""
    return trades.withWatermark("event_time", delay).dropDuplicatesWithinWatermark(["symbol", "trade_id"])


def live_candles(trades: DataFrame, delay: str = "7 hours", width: str = "1 minute") -> DataFrame:
    """One-minute candles per pair; the watermark bounds how late a trade may still change one."""
    key = trade_order_key("event_time", "trade_id")
    return (
        dedup_trades(trades, delay)
        .groupBy("symbol", F.window("event_time", width).alias("bar"))
        .agg(
            F.min_by("price", key).alias("open"),
            F.max("price").alias("high"),
            F.min("price").alias("low"),
            F.max_by("price", key).alias("close"),
            F.sum("quantity").alias("volume"),
            F.count(F.lit(1)).alias("trades"),
        )
        .select(
            "symbol",
            F.col("bar.start").alias("minute"),
            "open",
            "high",
            "low",
            "close",
            "volume",
            "trades",
        )
    )


def price_alerts(trades: DataFrame, min_move_pct: float) -> DataFrame:
    """Pairs and UTC hours whose highest price lies ``min_move_pct`` percent or more above the lowest.

    ``trades`` has ``symbol``, ``price`` and ``event_time``.  Late trades always
    count, so the state keeps two prices for each pair and hour for good.
    """
    hours = trades.groupBy("symbol", floor_to("hour", "event_time").alias("hour")).agg(
        F.min("price").alias("low_price"), F.max("price").alias("high_price")
    )
    move = 100 * (F.col("high_price") - F.col("low_price")) / F.col("low_price")
    return hours.withColumn("move_pct", move).where(F.col("move_pct") >= min_move_pct)


def run_newest(rows: DataFrame, key: list[str], updates_dir: str, checkpoint_dir: str) -> DataFrame:
    """Drain a stream of aggregated rows; return the newest version of each ``key``.

    Every micro-batch adds the rows that it changed to ``updates_dir`` at once,
    so a replayed batch only repeats what is there.
    """
    spark = rows.sparkSession

    def write_updates(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("append").parquet(updates_dir)

    writer = (
        rows.writeStream.outputMode("update")
        .foreachBatch(write_updates)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
    )
    with conf_set(spark, spark__sql__parquet__outputTimestampType="TIMESTAMP_MICROS"):
        query = writer.start()
    query.awaitTermination()
    if not is_directory(spark, updates_dir):
        return spark.createDataFrame([], rows.schema)
    values = [c for c in rows.columns if c not in key]
    updates = spark.read.parquet(updates_dir).groupBy(*key)
    newest = updates.agg(F.max_by(F.struct(*values), "batch_id").alias("newest"))
    return newest.select(*key, "newest.*")


def run_to_parquet(stream: DataFrame, out_dir: str, checkpoint_dir: str, mode: str = "append") -> None:
    """Drain ``stream`` into Parquet files under ``out_dir`` and stop.

    Timestamps are written as microseconds, which carry column statistics;
    a stream takes its settings when it starts.
    """
    writer = (
        stream.writeStream.format("parquet")
        .option("path", out_dir)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode(mode)
        .trigger(availableNow=True)
    )
    with conf_set(stream.sparkSession, spark__sql__parquet__outputTimestampType="TIMESTAMP_MICROS"):
        query = writer.start()
    query.awaitTermination()
