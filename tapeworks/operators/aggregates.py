"""Per-pair and per-side summaries of trades.

Every summary is one ``groupBy().agg()``: Spark computes partial
aggregates in each map task and shuffles only those, so a pair holding a
large share of all trades costs no more than any other.  Outputs are one
row per pair (or pair and side) and are sorted only at the end.

``volume_usd`` always means notional, the sum of price times quantity; the
sum of prices is called ``price_sum``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeworks.functions.labels import dollar_label, notional, trade_side
from tapeworks.functions.ordering import trade_order_key
from tapeworks.operators.cleaning import filter_positive


def symbol_stats(clean: DataFrame) -> DataFrame:
    """Unrounded price and quantity summary per pair, largest price sum first."""
    return (
        clean.groupBy("symbol")
        .agg(
            F.sum("price").alias("price_sum"),
            F.avg("price").alias("avg_price"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
            F.sum("quantity").alias("total_quantity"),
            F.avg("quantity").alias("avg_quantity"),
            F.count(F.lit(1)).alias("trade_count"),
        )
        .orderBy(F.col("price_sum").desc(), F.col("symbol").asc())
    )


def symbol_turnover(trades: DataFrame) -> DataFrame:
    """The headline report over valid trades: count, rounded price range, size and notional."""
    return (
        filter_positive(trades)
        .groupBy("symbol")
        .agg(
            F.count(F.lit(1)).alias("trade_count"),
            F.round(F.avg("price"), 4).alias("avg_price"),
            F.round(F.min("price"), 4).alias("min_price"),
            F.round(F.max("price"), 4).alias("max_price"),
            F.round(F.sum("quantity"), 6).alias("total_qty"),
            F.round(F.sum(notional()), 2).alias("volume_usd"),
        )
        .orderBy(F.col("volume_usd").desc(), F.col("symbol").asc())
    )


def side_stats(clean: DataFrame) -> DataFrame:
    """Unrounded count, total size and mean price per pair and side."""
    return (
        clean.withColumn("side", trade_side())
        .groupBy("symbol", "side")
        .agg(
            F.count(F.lit(1)).alias("trade_count"),
            F.sum("quantity").alias("total_quantity"),
            F.avg("price").alias("avg_price"),
        )
        .orderBy("symbol", "side")
    )


def buy_sell_balance(trades: DataFrame) -> DataFrame:
    """Count, rounded total size and rounded mean price per pair and side, no filter."""
    return (
        trades.withColumn("side", trade_side())
        .groupBy("symbol", "side")
        .agg(
            F.count(F.lit(1)).alias("trade_count"),
            F.round(F.sum("quantity"), 6).alias("total_qty"),
            F.round(F.avg("price"), 4).alias("avg_price"),
        )
        .orderBy("symbol", "side")
    )


def symbol_counts(clean: DataFrame) -> DataFrame:
    """Rows per pair, in code-point order of the pair name."""
    return clean.groupBy("symbol").agg(F.count(F.lit(1)).alias("len")).orderBy("symbol")


def volume_comparison(trades: DataFrame) -> DataFrame:
    """Count, notional and size per pair with a dollar label, largest notional first."""
    return (
        trades.groupBy("symbol")
        .agg(
            F.count(F.lit(1)).alias("trade_count"),
            F.round(F.sum(notional()), 2).alias("volume_usd"),
            F.round(F.sum("quantity"), 4).alias("total_qty"),
        )
        .withColumn("label", dollar_label("volume_usd"))
        .orderBy(F.col("volume_usd").desc_nulls_last(), F.col("symbol").asc())
    )


def with_share(per_symbol: DataFrame, count_col: str = "trade_count") -> DataFrame:
    """Add ``share`` = a row's count over the sum of all counts.

    The total is a scalar subquery (a partial-aggregated sum), so no task
    ever holds the whole per-pair table.
    """
    total = per_symbol.select(F.sum(count_col)).scalar()
    return per_symbol.withColumn("share", F.col(count_col) / total)


def trade_share(trades: DataFrame) -> DataFrame:
    """Each pair's share of all rows by count."""
    per_symbol = trades.groupBy("symbol").agg(F.count(F.lit(1)).alias("trade_count"))
    return with_share(per_symbol).orderBy(F.col("trade_count").desc(), F.col("symbol").asc())


def symbol_open_close(clean: DataFrame) -> DataFrame:
    """Time and price of each pair's first and last trade, ordered by (timestamp, trade_id)."""
    key = trade_order_key()
    return (
        clean.groupBy("symbol")
        .agg(
            F.min("timestamp").alias("first_time"),
            F.min_by("price", key).alias("first_price"),
            F.max("timestamp").alias("last_time"),
            F.max_by("price", key).alias("last_price"),
            F.count(F.lit(1)).alias("trades"),
        )
        .orderBy("symbol")
    )


def symbol_vwap(clean: DataFrame) -> DataFrame:
    """Per pair: trades, total size, notional and volume-weighted average price.

    VWAP is notional over total size, the price a pair actually traded at on
    average, next to the arithmetic mean of ``symbol_stats``.
    """
    return (
        clean.groupBy("symbol")
        .agg(
            F.count(F.lit(1)).alias("trades"),
            F.sum("quantity").alias("total_quantity"),
            F.sum(notional()).alias("notional"),
        )
        .withColumn("vwap", F.col("notional") / F.col("total_quantity"))
        .orderBy("symbol")
    )


def hourly_activity(clean: DataFrame) -> DataFrame:
    """Per pair and UTC hour: trades, buy and sell counts, size and notional.

    The intraday profile of each pair's activity, used to choose candle
    widths and to spot the hours when a pair trades at all.
    """
    sell = F.col("is_buyer_maker")
    return (
        clean.groupBy("symbol", F.date_trunc("hour", "timestamp").alias("hour"))
        .agg(
            F.count(F.lit(1)).alias("trades"),
            F.count_if(~sell | sell.isNull()).alias("buys"),
            F.count_if(sell).alias("sells"),
            F.sum("quantity").alias("total_quantity"),
            F.sum(notional()).alias("notional"),
        )
        .orderBy("symbol", "hour")
    )
