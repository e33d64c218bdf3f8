"""OHLCV candles: open, high, low, close, volume and trade count per time bucket.

A candle is one ``groupBy(symbol, bucket)`` with hash-aggregated open and
close (see ``tapeworks.functions.ordering``); empty buckets give no row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapeworks.functions.ordering import trade_order_key
from tapeworks.functions.parsing import floor_ntz, floor_to


def ohlcv(
    trades: DataFrame,
    unit: str = "minute",
    bucket: str | None = None,
    by: Sequence[str] = ("symbol",),
    with_trades: bool = True,
    volume_places: int | None = None,
) -> DataFrame:
    """Candles of ``unit`` width per ``by`` keys, ordered by the keys and bucket.

    ``open``/``close`` are the prices of the first and last trade by
    ``(timestamp, trade_id)``; ``high``/``low`` the largest and smallest
    price (NaN counting as largest); ``volume`` the sum of quantity,
    rounded to ``volume_places`` when given.  A timestamp without time zone
    keeps its type in the bucket column; rows without a time form one
    bucket with a null time, ordered within by trade id.
    """
    bucket = bucket or unit
    ntz = dict(trades.dtypes)["timestamp"] == "timestamp_ntz"
    floor = floor_ntz(unit, "timestamp") if ntz else floor_to(unit, "timestamp")
    key = trade_order_key(null_time_as_zero=True)
    volume = F.sum("quantity")
    if volume_places is not None:
        volume = F.round(volume, volume_places)
    aggs = [
        F.min_by("price", key).alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", key).alias("close"),
        volume.alias("volume"),
    ]
    if with_trades:
        aggs.append(F.count(F.lit(1)).alias("trades"))
    return trades.groupBy(*by, floor.alias(bucket)).agg(*aggs).orderBy(*by, bucket)


def ohlcv_one_symbol(trades: DataFrame, symbol: str, unit: str = "minute", volume_places: int | None = 6) -> DataFrame:
    """Candles of one pair without a symbol column, as the SQL report gives them.

    The symbol test is an exact equality on a literal, so it reaches the
    Parquet scan as a pushed filter.
    """
    one = trades.filter(F.col("symbol") == F.lit(symbol))
    return ohlcv(one, unit=unit, by=(), volume_places=volume_places)


def busiest_symbol(trades: DataFrame) -> str | None:
    """The pair with the most rows; ties go to the smallest name in code-point order.

    One small aggregate is brought to the driver: a single value.
    """
    row = (
        trades.groupBy("symbol")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("n").desc(), F.col("symbol").asc())
        .select("symbol")
        .first()
    )
    return None if row is None else row[0]


def candle_gaps(bars: DataFrame, bucket: str = "minute", width_seconds: int = 60) -> DataFrame:
    """Per pair: candles, empty buckets between its first and last candle, and the longest run of them.

    Works on a candle table (one row per pair and non-empty bucket), so the
    window per pair spans at most one row per bucket of the period, not
    the trades.
    """
    secs = F.unix_seconds(F.col(bucket).cast("timestamp"))
    prev = F.lag(secs).over(Window.partitionBy("symbol").orderBy(bucket))
    stepped = bars.select("symbol", secs.alias("_t"), ((secs - prev) / width_seconds - 1).alias("_gap"))
    return (
        stepped.groupBy("symbol")
        .agg(
            F.count(F.lit(1)).alias("candles"),
            ((F.max("_t") - F.min("_t")) / width_seconds + 1 - F.count(F.lit(1))).cast("bigint").alias("empty_buckets"),
            F.coalesce(F.max("_gap"), F.lit(0)).cast("bigint").alias("longest_gap"),
        )
        .orderBy("symbol")
    )


def spread_proxy(clean: DataFrame, unit: str = "minute") -> DataFrame:
    """Per pair and bucket with trades on both sides: a trade-only stand-in for the quoted spread.

    Buy-initiated trades lift the ask and sell-initiated trades hit the
    bid, so the lowest buy price less the highest sell price in a bucket
    approximates the spread (negative when the book moved within it).
    """
    sell = F.col("is_buyer_maker")
    return (
        clean.groupBy("symbol", floor_to(unit, "timestamp").alias(unit))
        .agg(
            F.min(F.when(~sell, F.col("price"))).alias("lowest_buy"),
            F.max(F.when(sell, F.col("price"))).alias("highest_sell"),
        )
        .filter(F.col("lowest_buy").isNotNull() & F.col("highest_sell").isNotNull())
        .withColumn("spread", F.col("lowest_buy") - F.col("highest_sell"))
        .orderBy("symbol", unit)
    )
