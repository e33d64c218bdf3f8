"""Small daily summaries of prices that answer quantiles of any period.

Each pair and UTC day keeps one KLL sketch: a sample of its prices with
weights, of bounded size however many trades it covers.  Sketches of several
days merge into one that is as accurate as if it had seen all their prices.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Size of a sketch.  At 1,024 ranks are off by about a quarter of a percent, and by under one percent for all practical purposes.
SKETCH_SIZE = 1024


def daily_sketches(trades: DataFrame) -> DataFrame:
    """(symbol, day, sketch) of cleaned trades; trades without a price (NaN) don't count."""
    day = F.expr("date_add(DATE'1970-01-01', int(floor(unix_micros(timestamp) / 86400000000)))")
    priced = trades.where(~F.isnan("price"))
    return priced.groupBy("symbol", day.alias("day")).agg(F.kll_sketch_agg_double("price", F.lit(SKETCH_SIZE)).alias("sketch"))


def period_quantiles(sketches: DataFrame, days: int, quantiles: dict[str, float]) -> DataFrame:
    """For each stored pair and day, the quantiles of the ``days`` days that end with it.

    Only the sketches are read.  ``trades`` is the number of prices covered.
    """
    ends = F.explode(F.sequence("day", F.date_add("day", days - 1)))
    spread = sketches.select("symbol", ends.alias("day"), "sketch")
    asked = spread.join(sketches.select("symbol", "day"), ["symbol", "day"], "left_semi")
    merged = asked.groupBy("symbol", "day").agg(F.kll_merge_agg_double("sketch", F.lit(SKETCH_SIZE)).alias("sketch"))
    picks = [F.kll_sketch_get_quantile_double("sketch", F.lit(q)).alias(name) for name, q in quantiles.items()]
    return merged.select("symbol", "day", F.kll_sketch_get_n_double("sketch").alias("trades"), *picks)
