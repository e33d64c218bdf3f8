"""A trade store laid out by pair and time, so that reads of either skip most of it.

Pairs are lined up by name and cut into groups with about equal numbers of
trades; each group's trades are then cut by time.  One such block is one file,
and a small table keeps the range of names and times that each block covers.
With 64 blocks, a pair lies in about eight of them and an hour in another eight,
while a store sorted by one of the two would be read whole for the other.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapeworks.operators.joins import distinct_bound, join_small
from tapeworks.session import shared_root
from tapeworks.sources.files import write_parquet

#: Trades that a block holds, roughly, and the fewest blocks of a store.
BLOCK_TRADES, FEWEST_BLOCKS = 20_000_000, 64


def write_clustered(trades: DataFrame, folder: str, block_trades: int = BLOCK_TRADES) -> None:
    """Store trades with ``symbol`` and ``timestamp`` in blocks of about ``block_trades``."""
    shared_root(trades.sparkSession)
    trades = trades.checkpoint()
    sizes = trades.groupBy("symbol").agg(F.count("*").alias("trades")).checkpoint()
    total = sizes.agg(F.sum("trades")).first()[0] or 0
    blocks = max(FEWEST_BLOCKS, math.ceil(total / block_trades))
    groups = math.isqrt(blocks)
    # One row for each pair.
    before = F.sum("trades").over(Window.orderBy("symbol")) - F.col("trades")
    grouped = sizes.select("symbol", F.floor(before * groups / F.lit(max(total, 1))).alias("group"))
    placed = join_small(trades, grouped, "symbol", small_rows=distinct_bound(sizes, "symbol"))

    # A group with a busy pair has more trades and is cut into more slices.
    slices = F.greatest(F.ceil(F.col("trades") * blocks / F.lit(max(total, 1))), F.lit(1))
    micros = F.unix_micros("timestamp")
    cuts = [i / blocks for i in range(1, blocks)]
    times = placed.groupBy("group").agg(F.count("*").alias("trades"), F.percentile_approx(micros, cuts, 10_000).alias("times"))
    bounds = times.select("group", slices.alias("slices"), "times").select(
        "group",
        F.when(F.col("slices") > 1, F.transform(F.sequence(F.lit(1), F.col("slices") - 1), lambda i: F.get("times", F.ceil(i * blocks / F.col("slices")).cast("int") - 1)))
        .otherwise(F.array().cast("array<bigint>"))
        .alias("bounds"),
    )
    sliced = join_small(placed, bounds, "group", small_rows=groups + 1)
    block = F.concat_ws("-", "group", F.size(F.filter("bounds", lambda bound: bound < micros)))
    rows = sliced.withColumn("block", block).select("block", *trades.columns)
    ordered = rows.repartition(blocks, "block").sortWithinPartitions("block", "timestamp")
    # Without trades there are no folders to tell the columns from, so the one empty file keeps them all.
    write_parquet(ordered, f"{folder}/trades", partition_by=["block"] if total else [])
    ranges = trades.sparkSession.read.parquet(f"{folder}/trades").groupBy("block").agg(
        F.min("symbol").alias("first_symbol"),
        F.max("symbol").alias("last_symbol"),
        F.min("timestamp").alias("first_time"),
        F.max("timestamp").alias("last_time"),
    )
    write_parquet(ranges.coalesce(1), f"{folder}/blocks")


def read_clustered(spark: SparkSession, folder: str, symbol: str | None = None, start=None, end=None) -> DataFrame:
    """Stored trades of one pair, of the time from ``start`` up to ``end``, or of both; other blocks are not opened."""
    blocks, rows = spark.read.parquet(f"{folder}/blocks"), F.lit(True)
    if symbol is not None:
        blocks = blocks.where(F.lit(symbol).between(F.col("first_symbol"), F.col("last_symbol")))
        rows &= F.col("symbol") == symbol
    if start is not None:
        blocks, rows = blocks.where(F.col("last_time") >= start), rows & (F.col("timestamp") >= start)
    if end is not None:
        blocks, rows = blocks.where(F.col("first_time") < end), rows & (F.col("timestamp") < end)
    # One name for each block, a few hundred for every billion trades.
    names = [row["block"] for row in blocks.select("block").collect()]
    return spark.read.parquet(f"{folder}/trades").where(F.col("block").isin(names) & rows).drop("block")


def _reads(stored: DataFrame, blocks: DataFrame, value: Column, covered: Column) -> DataFrame:
    """For each ``value``, the blocks whose kept ranges cover it and its trades in them."""
    counts = stored.groupBy("block", value.alias("value")).agg(F.count("*").alias("trades")).checkpoint()
    asked = counts.select("value").distinct().join(F.broadcast(blocks), covered)
    return asked.join(counts, ["block", "value"], "left").groupBy("value").agg(
        F.sum("trades").alias("trades"), F.count("*").alias("blocks_read")
    )


def read_costs(spark: SparkSession, folder: str) -> DataFrame:
    """How many blocks a read of each pair and of each UTC hour opens, and the trades that it returns."""
    shared_root(spark)
    stored, blocks = spark.read.parquet(f"{folder}/trades"), spark.read.parquet(f"{folder}/blocks")
    hour = F.floor(F.unix_seconds("timestamp") / 3600)
    first, last = (F.floor(F.unix_seconds(c) / 3600) for c in ("first_time", "last_time"))
    pairs = _reads(stored, blocks, F.col("symbol"), F.col("value").between(F.col("first_symbol"), F.col("last_symbol")))
    hours = _reads(stored, blocks, hour, F.col("value").between(first, last))
    hours = hours.withColumn("value", F.date_format(F.timestamp_seconds(F.col("value") * 3600), "yyyy-MM-dd HH"))
    both = pairs.select(F.lit("symbol").alias("read_by"), "*").unionByName(hours.select(F.lit("hour").alias("read_by"), "*"))
    return both.withColumn("blocks", blocks.select(F.count("*")).scalar())
