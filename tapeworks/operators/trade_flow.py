"""Trades in the order they happened: reference prices, volume bars and bursts.

All three follow a pair's trades, or everybody's, one after another.  They work
in slices (see ``tapeworks.operators.slices``), so neither a busy pair nor the
whole market has to pass through one task.  Trades have the columns of the
cleaned table; ``(timestamp, trade_id)`` tells a pair's trades apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapeworks.functions.labels import notional
from tapeworks.functions.ordering import trade_order_key
from tapeworks.operators.candles import busiest_symbol
from tapeworks.operators.joins import distinct_bound, join_small
from tapeworks.operators.slices import SLICE, carried, in_slices, with_previous, with_running_sum

PAIR_ORDER = ("timestamp", "trade_id")
#: Bars that a pair's whole traded quantity fills by default.
BARS = 100


def reference_prices(trades: DataFrame, reference: str | None = None) -> DataFrame:
    """Every trade with the last price of the ``reference`` pair at that moment, and its time.

    The reference is the pair with the most priced trades unless one is named.
    Of its trades in one instant the one with the largest id counts; trades
    without a price (NaN) are passed over.  Trades before its first have nulls.
    """
    sliced = in_slices(trades, [], ["timestamp"])
    name = reference or busiest_symbol(sliced.where(~F.isnan("price")))
    priced = F.when((F.col("symbol") == F.lit(name)) & ~F.isnan("price"), F.struct(*PAIR_ORDER, "price"))
    edge = carried(sliced, [], F.max(priced), F.max, "_before")
    # The default frame ends with the last trade of the same instant.
    latest = F.coalesce(F.max(priced).over(Window.partitionBy(SLICE).orderBy("timestamp")), "_before")
    return edge.withColumn("_latest", latest).select(
        *trades.columns,
        F.col("_latest.price").alias("reference_price"),
        F.col("_latest.timestamp").alias("reference_time"),
    )


def volume_bars(trades: DataFrame, bar_volume: float | None = None) -> DataFrame:
    """Candles that close after a fixed traded quantity instead of a fixed time.

    A trade's bar is how many whole times ``bar_volume`` fits into the quantity
    that its pair traded before it, by default a hundredth of the pair's total.
    Quantities are added exactly, with the 8 decimal places that an exchange
    gives.  Trades without a price or quantity (NaN), with a quantity that
    rounds to nothing, or with one of 10^18 and more are left out.
    """
    units = F.expr("try_cast(quantity AS decimal(26, 8))")
    usable = trades.where(~F.isnan("price") & ~F.isnan("quantity")).withColumn("units", units).where("units > 0")
    share = BARS if bar_volume is None else 1
    sliced = in_slices(usable.withColumn("shares", F.col("units") * share), ["symbol"], PAIR_ORDER)
    running = with_running_sum(sliced, ["symbol"], PAIR_ORDER, "shares", "before")
    if bar_volume is None:
        totals = sliced.groupBy("symbol").agg(F.sum("units").alias("bar_volume"))
        running = join_small(running, totals, "symbol", small_rows=distinct_bound(sliced, "symbol"))
    else:
        running = running.withColumn("bar_volume", F.lit(str(bar_volume)).cast("decimal(36, 8)"))
    key = trade_order_key()
    return running.groupBy("symbol", F.expr("before div bar_volume").alias("bar")).agg(
        F.min("timestamp").alias("started_at"),
        F.max("timestamp").alias("ended_at"),
        F.min_by("price", key).alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", key).alias("close"),
        F.sum("units").cast("double").alias("volume"),
        F.count("*").alias("trades"),
    )


def trade_bursts(trades: DataFrame, pause_seconds: float = 60) -> DataFrame:
    """Runs of a pair's trades without a pause of more than ``pause_seconds``, one row each.

    A trade exactly that long after the one before still belongs to its burst.
    """
    sliced = in_slices(trades, ["symbol"], PAIR_ORDER)
    follows = with_previous(sliced, ["symbol"], PAIR_ORDER, [], "previous")
    waited = F.unix_micros("timestamp") - F.unix_micros("previous.timestamp")
    opens = F.coalesce(waited > int(pause_seconds * 1_000_000), F.lit(True))
    opened = follows.withColumn("opening", F.when(opens, F.col("timestamp"))).drop("previous")
    edge = carried(opened, ["symbol"], F.max("opening"), F.max, "before")
    so_far = Window.partitionBy("symbol", SLICE).orderBy(*PAIR_ORDER)
    started = F.coalesce(F.max("opening").over(so_far), "before")
    key = trade_order_key()
    return edge.withColumn("started_at", started).groupBy("symbol", "started_at").agg(
        F.max("timestamp").alias("ended_at"),
        F.count("*").alias("trades"),
        F.count_if(~F.col("is_buyer_maker")).alias("buy_trades"),
        F.sum(notional()).alias("notional"),
        F.min_by("price", key).alias("first_price"),
        F.max_by("price", key).alias("last_price"),
    )
