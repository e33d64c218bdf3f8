"""Distributions of trade prices, sizes and collection lag."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeworks.operators.joins import join_small
from tapeworks.operators.ranking import summary_with_ranks

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}


def price_histogram(clean: DataFrame, bins: int = 30, symbol_rows: int | None = None) -> DataFrame:
    """Equal-width price bins per pair, with edges and counts; empty bins give no row.

    NaN prices are left out.  ``bin = 0`` when a pair has a single price,
    else ``least(bins - 1, floor((price - lo) * bins / (hi - lo)))``, so the
    maximum lands in the last bin.  The per-pair range is joined back by
    broadcast when ``symbol_rows`` bounds the number of pairs.
    """
    prices = clean.filter(~F.isnan("price")).select("symbol", "price")
    ranges = prices.groupBy("symbol").agg(F.min("price").alias("lo"), F.max("price").alias("hi"))
    lo, hi, n = F.col("lo"), F.col("hi"), F.lit(bins)
    width = hi - lo
    binned = join_small(prices, ranges, "symbol", small_rows=symbol_rows).withColumn(
        "bin",
        F.when(hi == lo, F.lit(0))
        .otherwise(F.least(F.lit(bins - 1), F.floor((F.col("price") - lo) * n / width)))
        .cast("int"),
    )
    return (
        binned.groupBy("symbol", "bin", "lo", "hi")
        .agg(F.count(F.lit(1)).alias("trades"))
        .select(
            "symbol",
            "bin",
            F.when(hi == lo, lo).otherwise(lo + F.col("bin") * width / n).alias("bin_low"),
            F.when(hi == lo, lo).otherwise(lo + (F.col("bin") + 1) * width / n).alias("bin_high"),
            "trades",
        )
        .orderBy("symbol", "bin")
    )


def approx_price_quantiles(clean: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles of price per pair from mergeable sketches.

    ``percentile_approx`` keeps a bounded summary per group and merges the
    partial summaries, so no group is ever sorted; the rank error is at
    most ``1 / accuracy`` of the group's size.
    """
    q = F.percentile_approx("price", [0.25, 0.5, 0.75], accuracy)
    return (
        clean.filter(~F.isnan("price"))
        .groupBy("symbol")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select(
            "symbol",
            "n",
            F.col("_q")[0].alias("p25"),
            F.col("_q")[1].alias("p50"),
            F.col("_q")[2].alias("p75"),
        )
        .orderBy("symbol")
    )


def ingest_lag_profile(clean: DataFrame) -> DataFrame:
    """Per pair: trades and the minimum, nearest-rank median and maximum collection lag in ms.

    All four come from one table of distinct (pair, lag) counts, so the
    cleaned trades are computed once.
    """
    lagged = clean.select(
        "symbol",
        (F.unix_millis("collected_at") - F.unix_millis("timestamp")).alias("lag_ms"),
    )
    summary = summary_with_ranks(lagged, ["symbol"], "lag_ms", {"median_lag_ms": 0.5})
    return summary.select(
        "symbol",
        F.col("count").cast("bigint").alias("trades"),
        F.col("min").alias("min_lag_ms"),
        "median_lag_ms",
        F.col("max").alias("max_lag_ms"),
    ).orderBy("symbol")


def describe_numeric(df: DataFrame, columns: tuple[str, ...] = ("price", "quantity")) -> DataFrame:
    """Count, mean, sample std, extremes and nearest-rank quartiles per column.

    NaN is left out of every statistic.  One row per column, even when a
    column has no values (then everything but the count is null).  The
    columns are stacked into (column_name, value) rows and summarised from
    one table of distinct value counts.
    """
    long = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("v")) for c in columns])
        ).alias("_e")
    ).select("_e.column_name", "_e.v").filter(F.col("v").isNotNull() & ~F.isnan("v"))
    summary = summary_with_ranks(long, ["column_name"], "v", QUARTILES, moments=True)
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return (
        names.join(summary, "column_name", "left")
        .select(
            "column_name",
            F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
            "mean",
            "std",
            "min",
            "q25",
            "q50",
            "q75",
            "max",
        )
        .orderBy("column_name")
    )


def late_trade_share(clean: DataFrame, late_after_ms: int = 60_000) -> DataFrame:
    """Per pair: trades, trades collected more than ``late_after_ms`` after they happened, and their share.

    The share of late trades per pair tells how long a watermark on trade
    time must wait before a live candle can be closed without losing trades.
    """
    lag = F.unix_millis("collected_at") - F.unix_millis("timestamp")
    return (
        clean.groupBy("symbol")
        .agg(F.count(F.lit(1)).alias("trades"), F.count_if(lag > F.lit(late_after_ms)).alias("late_trades"))
        .withColumn("late_share", F.col("late_trades") / F.col("trades"))
        .orderBy("symbol")
    )
