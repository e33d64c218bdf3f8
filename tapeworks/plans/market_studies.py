"""Studies of the market and of the collection: orders, odd trades, tickers, indicators, lost trades.

The constants ending in ``_SQL`` restate a job's result in DuckDB SQL over the
same tables, for its tests.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapeworks.functions.ordering import trade_order_key
from tapeworks.functions.parsing import floor_to
from tapeworks.operators.joins import join_small, stored_rows
from tapeworks.operators.slices import in_slices, with_previous
from tapeworks.plans.duckdb_sql import clean_ctes
from tapeworks.plans.message_jobs import DECODE_MESSAGES_SQL, decode_messages, wire_messages
from tapeworks.plans.trade_reports import cleaned
from tapeworks.session import read_table, run_folder
from tapeworks.sources.files import write_reports
from tapeworks.sources.frames import decode_outcome, with_decoded

DAY_MICROS = 24 * 3600 * 1_000_000
#: Hours that two pairs must share for a correlation.
MIN_COMMON_HOURS = 3
#: Candles of the moving average and of the relative strength index.
AVERAGE_CANDLES, STRENGTH_CANDLES = 20, 14
#: Share of the average by which a close must exceed it to count as above.
TREND_MARGIN = 1e-9


def taker_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fills of one incoming order put back together: size, notional and the prices it paid.

    Cleaned trades of one pair, millisecond and side are the fills of one order.
    """
    orders = cleaned(spark, tables_dir).groupBy("symbol", "timestamp", "is_buyer_maker").agg(
        F.min("trade_id").alias("first_trade_id"),
        F.count("*").alias("fills"),
        F.sum("quantity").alias("quantity"),
        F.sum(F.col("price") * F.col("quantity")).alias("notional"),
        F.min_by("price", "trade_id").alias("first_price"),
        F.max_by("price", "trade_id").alias("last_price"),
    )
    return orders.select(
        "symbol",
        "timestamp",
        F.when(F.col("is_buyer_maker"), "sell").otherwise("buy").alias("side"),
        "first_trade_id",
        "fills",
        "quantity",
        "notional",
        (F.col("notional") / F.col("quantity")).alias("avg_price"),
        "first_price",
        "last_price",
    )


TAKER_ORDERS_SQL = f"""
WITH {clean_ctes()}
SELECT symbol, timestamp, CASE WHEN is_buyer_maker THEN 'sell' ELSE 'buy' END AS side,
       min(trade_id) AS first_trade_id, count(*) AS fills, sum(quantity) AS quantity,
       sum(price * quantity) AS notional, sum(price * quantity) / sum(quantity) AS avg_price,
       arg_min(price, trade_id) AS first_price, arg_max(price, trade_id) AS last_price
FROM clean GROUP BY symbol, timestamp, is_buyer_maker"""


def missing_trade_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranges of trade ids that the collector lost, with the trade times around them.

    An exchange numbers a pair's trades one by one, so a skipped number is a
    lost trade.  Each range is one row however long it is.  A pair's numbers are
    compared in slices, so the busiest one is spread over many tasks.
    """
    received = decode_messages(spark, tables_dir).where("trade_id IS NOT NULL")
    ids = received.groupBy(F.upper("symbol").alias("symbol"), "trade_id").agg(F.min("timestamp").alias("ms"))
    sliced = in_slices(ids, ["symbol"], ["trade_id"])
    gaps = with_previous(sliced, ["symbol"], ["trade_id"], ["ms"], "before").where(F.col("trade_id") - 1 > F.col("before.trade_id"))
    return gaps.select(
        "symbol",
        (F.col("before.trade_id") + 1).alias("first_missing"),
        (F.col("trade_id") - 1).alias("last_missing"),
        (F.col("trade_id") - F.col("before.trade_id") - 1).alias("missing"),
        F.col("before.ms").alias("before_ms"),
        F.col("ms").alias("after_ms"),
    )


MISSING_TRADE_RANGES_SQL = f"""
WITH r AS ({DECODE_MESSAGES_SQL}),
i AS (SELECT upper(symbol) AS symbol, trade_id, min(timestamp) AS ms FROM r WHERE trade_id IS NOT NULL GROUP BY ALL),
n AS (SELECT *, lead(trade_id) OVER w AS next_id, lead(ms) OVER w AS next_ms FROM i
      WINDOW w AS (PARTITION BY symbol ORDER BY trade_id))
SELECT symbol, trade_id + 1 AS first_missing, next_id - 1 AS last_missing, next_id - trade_id - 1 AS missing,
       ms AS before_ms, next_ms AS after_ms
FROM n WHERE next_id > trade_id + 1"""


def implausible_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned trades that cannot be right, one row for each rule that they break."""
    trades = cleaned(spark, tables_dir)
    markets = read_table(spark, tables_dir, "markets")
    listed = markets.groupBy("symbol").agg(F.min("listed_at").alias("_listed_at"), F.lit(True).alias("_known"))
    joined = join_small(trades, listed, "symbol", "left", small_rows=stored_rows(markets))
    apart = F.abs(F.unix_micros("timestamp") - F.unix_micros("collected_at"))
    rules = {
        "not_a_number": F.isnan("price") | F.isnan("quantity"),
        "unknown_pair": F.col("_known").isNull(),
        "before_listing": F.col("timestamp") < F.col("_listed_at"),
        "clocks_apart": apart > DAY_MICROS,
    }
    broken = F.array_compact(F.array(*[F.when(breaks, name) for name, breaks in rules.items()]))
    columns = ["symbol", "trade_id", "price", "quantity", "timestamp", "collected_at"]
    return joined.select(*columns, F.explode(broken).alias("rule"))


IMPLAUSIBLE_TRADES_SQL = f"""
WITH {clean_ctes()},
l AS (SELECT symbol, min(listed_at) AS listed_at FROM markets GROUP BY symbol),
b AS (SELECT *, 'not_a_number' AS rule FROM clean WHERE isnan(price) OR isnan(quantity)
      UNION ALL SELECT *, 'unknown_pair' FROM clean WHERE symbol NOT IN (SELECT symbol FROM l WHERE symbol IS NOT NULL)
      UNION ALL SELECT clean.*, 'before_listing' FROM clean JOIN l USING (symbol) WHERE timestamp < listed_at
      UNION ALL SELECT *, 'clocks_apart' FROM clean WHERE abs(epoch_us(timestamp) - epoch_us(collected_at)) > {DAY_MICROS})
SELECT symbol, trade_id, price, quantity, timestamp, collected_at, rule FROM b"""


def return_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correlation of hourly returns for every two pairs with enough common hours.

    The work grows with the square of the number of pairs, as the result
    does, but not with the number of trades: each pair has one return an hour.
    """
    trades = cleaned(spark, tables_dir).where(~F.isnan("price"))
    closes = trades.groupBy("symbol", F.date_trunc("hour", "timestamp").alias("hour")).agg(
        F.max_by("price", trade_order_key()).alias("close")
    )
    order = Window.partitionBy("symbol").orderBy("hour")
    before = closes.withColumns({"_hour": F.lag("hour").over(order), "_close": F.lag("close").over(order)})
    hour_before = F.col("hour") - F.expr("INTERVAL 1 HOUR")
    returns = before.where(F.col("_hour") == hour_before).select("hour", "symbol", F.ln(F.col("close") / F.col("_close")).alias("change"))
    left = returns.withColumnsRenamed({"symbol": "symbol_a", "change": "a"})
    right = returns.withColumnsRenamed({"symbol": "symbol_b", "change": "b"})
    both = left.join(right, "hour").where("symbol_a < symbol_b").groupBy("symbol_a", "symbol_b")
    moved = (F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))
    pearson = F.try_divide(F.covar_pop("a", "b"), F.stddev_pop("a") * F.stddev_pop("b"))
    correlation = F.round(F.greatest(F.least(pearson, F.lit(1.0)), F.lit(-1.0)), 6)
    return both.agg(F.count("*").alias("hours"), F.when(moved, correlation).alias("correlation")).where(F.col("hours") >= MIN_COMMON_HOURS)


RETURN_CORRELATIONS_SQL = f"""
WITH {clean_ctes()},
c AS (SELECT symbol, date_trunc('hour', timestamp) AS hour, arg_max(price, (timestamp, trade_id)) AS close
      FROM clean WHERE NOT isnan(price) GROUP BY ALL),
r AS (SELECT n.symbol, n.hour, ln(n.close / p.close) AS change
      FROM c n JOIN c p ON n.symbol = p.symbol AND n.hour = p.hour + INTERVAL 1 HOUR)
SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS hours,
       CASE WHEN min(a.change) < max(a.change) AND min(b.change) < max(b.change)
            THEN round(corr(a.change, b.change), 6) END AS correlation
FROM r a JOIN r b ON a.hour = b.hour AND a.symbol < b.symbol
GROUP BY ALL HAVING count(*) >= {MIN_COMMON_HOURS}"""



def rolling_24h_ticker(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Last price, change, range and volume of the past 24 hours, for each pair and hour with trades.

    Trades are summed up by hour first, so the window sees one row an hour.
    """
    trades = cleaned(spark, tables_dir).where(~F.isnan("price") & ~F.isnan("quantity"))
    hourly = trades.groupBy("symbol", floor_to("hour", "timestamp").alias("hour")).agg(
        F.min_by("price", trade_order_key()).alias("open"),
        F.max_by("price", trade_order_key()).alias("last"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.sum("quantity").alias("volume"),
        F.sum(F.col("price") * F.col("quantity")).alias("quote_volume"),
        F.count("*").alias("trades"),
    )
    day = Window.partitionBy("symbol").orderBy(F.unix_seconds("hour")).rangeBetween(-23 * 3600, 0)
    first, last = F.first("open").over(day), F.col("last")
    return hourly.select(
        "symbol",
        (F.col("hour") + F.expr("INTERVAL 1 HOUR")).alias("as_of"),
        first.alias("open_price"),
        last.alias("last_price"),
        (100 * (last - first) / first).alias("change_pct"),
        F.max("high").over(day).alias("high_price"),
        F.min("low").over(day).alias("low_price"),
        F.sum("volume").over(day).alias("volume"),
        F.sum("quote_volume").over(day).alias("quote_volume"),
        F.sum("trades").over(day).alias("trades"),
    )


ROLLING_24H_TICKER_SQL = f"""
WITH {clean_ctes()},
t AS (SELECT * FROM clean WHERE NOT isnan(price) AND NOT isnan(quantity)),
h AS (SELECT DISTINCT symbol, date_trunc('hour', timestamp) + INTERVAL 1 HOUR AS as_of FROM t),
r AS (SELECT h.symbol, h.as_of, arg_min(price, (timestamp, trade_id)) AS open_price,
             arg_max(price, (timestamp, trade_id)) AS last_price, max(price) AS high_price, min(price) AS low_price,
             sum(quantity) AS volume, sum(price * quantity) AS quote_volume, count(*) AS trades
      FROM h JOIN t ON t.symbol = h.symbol AND t.timestamp < h.as_of AND t.timestamp >= h.as_of - INTERVAL 24 HOUR
      GROUP BY ALL)
SELECT symbol, as_of, open_price, last_price, 100 * (last_price - open_price) / open_price AS change_pct,
       high_price, low_price, volume, quote_volume, trades
FROM r"""


def _with_strength(candles: pd.DataFrame) -> pd.DataFrame:
    """Add ``rsi_14`` to one pair's candles: the smoothed rises' share of all smoothed moves."""
    candles = candles.sort_values("minute", ignore_index=True)
    change = candles["close"].diff()

    def smoothed(moves: pd.Series) -> pd.Series:
        start = moves[1 : STRENGTH_CANDLES + 1].mean()
        later = moves.where(moves.index > STRENGTH_CANDLES)
        later[moves.index == STRENGTH_CANDLES] = start
        return later.ewm(alpha=1 / STRENGTH_CANDLES, adjust=False).mean()

    rises, falls = smoothed(change.clip(lower=0)), smoothed((-change).clip(lower=0))
    return candles.assign(rsi_14=100 * rises / (rises + falls))


def _closes_with_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each pair's minute closes with their moving average and its bands, null for the first candles."""
    closes = cleaned(spark, tables_dir).groupBy("symbol", floor_to("minute", "timestamp").alias("minute")).agg(
        F.max_by("price", trade_order_key()).alias("close")
    )
    order = Window.partitionBy("symbol").orderBy("minute")
    recent = order.rowsBetween(1 - AVERAGE_CANDLES, 0)
    full = F.row_number().over(order) >= AVERAGE_CANDLES
    middle, width = F.avg("close").over(recent), 2 * F.stddev_pop("close").over(recent)
    return closes.where(~F.isnan("close")).select(
        "symbol",
        "minute",
        "close",
        F.when(full, middle).alias("sma_20"),
        F.when(full, middle + width).alias("upper_band"),
        F.when(full, middle - width).alias("lower_band"),
    )


def candle_indicators(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Moving average with its bands and relative strength index of each pair's minute closes.

    The index depends on all earlier candles, so one task walks through a
    pair's candles: at most one for each minute, however many trades there are.
    """
    columns = "symbol string, minute timestamp, close double, sma_20 double, upper_band double, lower_band double, rsi_14 double"
    return _closes_with_bands(spark, tables_dir).groupBy("symbol").applyInPandas(_with_strength, columns)


CANDLE_INDICATORS_SQL = f"""
WITH {clean_ctes()},
c AS (SELECT symbol, date_trunc('minute', timestamp) AS minute, arg_max(price, (timestamp, trade_id)) AS close
      FROM clean GROUP BY ALL HAVING NOT isnan(close)),
d AS (SELECT *, row_number() OVER w AS n, close - lag(close) OVER w AS move
      FROM c WINDOW w AS (PARTITION BY symbol ORDER BY minute)),
m AS (SELECT *, avg(close) OVER b AS middle, stddev_pop(close) OVER b AS deviation,
             list(greatest(move, 0)) OVER u AS up, list(greatest(-move, 0)) OVER u AS down
      FROM d WINDOW b AS (PARTITION BY symbol ORDER BY minute ROWS 19 PRECEDING),
                    u AS (PARTITION BY symbol ORDER BY minute)),
s AS (SELECT *, list_reduce(list_prepend(list_avg(up[2:15]), up[16:]), lambda a, x: (13 * a + x) / 14) AS g,
             list_reduce(list_prepend(list_avg(down[2:15]), down[16:]), lambda a, x: (13 * a + x) / 14) AS l
      FROM m)
SELECT symbol, minute, close, CASE WHEN n >= 20 THEN middle END AS sma_20,
       CASE WHEN n >= 20 THEN middle + 2 * deviation END AS upper_band,
       CASE WHEN n >= 20 THEN middle - 2 * deviation END AS lower_band,
       CASE WHEN n >= 15 AND g + l > 0 THEN 100 * g / (g + l) END AS rsi_14
FROM s"""


def trend_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each pair earned if held only while its close was above its moving average, against holding it throughout.

    A step leads from one candle to the next and counts as held by the candle
    where it begins.  Values are added up as logarithms, without fees.
    """
    order = Window.partitionBy("symbol").orderBy("minute")
    above = F.col("close") - F.col("sma_20") > TREND_MARGIN * F.col("sma_20")
    candles = _closes_with_bands(spark, tables_dir).where("sma_20 IS NOT NULL")
    steps = candles.select("symbol", "minute", "close", above.alias("held"), F.lead("close").over(order).alias("next_close"))
    earned = F.when(F.col("held"), F.ln(F.col("next_close") / F.col("close"))).otherwise(0.0)
    entered = F.col("held") & ~F.lag("held", 1, False).over(order)
    valued = steps.where("next_close IS NOT NULL").withColumns({"entered": entered, "value": F.sum(earned).over(order)})
    dip = F.col("value") - F.greatest(F.max("value").over(order), F.lit(0.0))
    return valued.withColumn("dip", dip).groupBy("symbol").agg(
        F.count("*").alias("steps"),
        F.count_if("held").alias("held_steps"),
        F.count_if("entered").alias("entries"),
        F.exp(F.max_by("value", "minute")).alias("final_value"),
        (F.max_by("next_close", "minute") / F.min_by("close", "minute")).alias("hold_value"),
        F.exp(F.min("dip")).alias("worst_dip"),
    )


TREND_BACKTEST_SQL = f"""
WITH i AS ({CANDLE_INDICATORS_SQL}),
s AS (SELECT symbol, minute, close, close - sma_20 > 1e-9 * sma_20 AS held, lead(close) OVER w AS next_close
      FROM i WHERE sma_20 IS NOT NULL WINDOW w AS (PARTITION BY symbol ORDER BY minute)),
v AS (SELECT *, held AND NOT lag(held, 1, false) OVER w AS entered,
             product(CASE WHEN held THEN next_close / close ELSE 1 END) OVER w AS value
      FROM s WHERE next_close IS NOT NULL WINDOW w AS (PARTITION BY symbol ORDER BY minute)),
d AS (SELECT *, value / greatest(1, max(value) OVER (PARTITION BY symbol ORDER BY minute)) AS dip FROM v)
SELECT symbol, count(*) AS steps, count(*) FILTER (held) AS held_steps, count(*) FILTER (entered) AS entries,
       arg_max(value, minute) AS final_value, arg_max(next_close, minute) / arg_min(close, minute) AS hold_value,
       min(dip) AS worst_dip
FROM d GROUP BY symbol"""


def collection_health_report(spark: SparkSession, tables_dir: str, reports_dir: str | None = None) -> DataFrame:
    """Whether each watched pair's feed still delivers: frames, longest silence and lost trades.

    The ranges of lost trades are written to ``reports_dir`` as
    ``missing_trade_ranges``.  Silences are measured within each hour first and
    then between hours, so a busy feed is spread over many tasks.
    """
    folder = reports_dir or run_folder(spark, "collection-health")
    write_reports(folder, missing_trade_ranges=missing_trade_ranges(spark, tables_dir))
    lost = spark.read.parquet(f"{folder}/missing_trade_ranges").groupBy("symbol").agg(F.sum("missing").alias("missing_trades"))

    frames = with_decoded(wire_messages(spark, tables_dir)).select(
        "feed", "received_at", F.unix_micros("received_at").alias("at"), (decode_outcome() != "kept").alias("dropped")
    )
    hour = floor_to("hour", "received_at")
    before = F.lag("at").over(Window.partitionBy("feed", "hour").orderBy("at"))
    hours = frames.withColumn("hour", hour).withColumn("silence", F.col("at") - before).groupBy("feed", "hour").agg(
        F.count("*").alias("frames"),
        F.count_if("dropped").alias("dropped"),
        F.max("received_at").alias("last_received_at"),
        F.min("at").alias("first"),
        F.max("at").alias("last"),
        F.max("silence").alias("silence"),
    )
    between = F.col("first") - F.lag("last").over(Window.partitionBy("feed").orderBy("hour"))
    feeds = hours.withColumn("silence", F.greatest("silence", between)).groupBy("feed").agg(
        F.sum("frames").alias("frames"),
        F.sum("dropped").alias("dropped_frames"),
        F.max("last_received_at").alias("last_received_at"),
        F.floor(F.max("silence") / 1_000_000).alias("longest_silence_s"),
    )
    watched = read_table(spark, tables_dir, "markets").where("watched").select("symbol", "status", "feed")
    return watched.join(feeds, "feed", "left").join(lost, "symbol", "left").select(
        "symbol",
        "status",
        F.coalesce("frames", F.lit(0)).alias("frames"),
        F.coalesce("dropped_frames", F.lit(0)).alias("dropped_frames"),
        "last_received_at",
        "longest_silence_s",
        F.coalesce("missing_trades", F.lit(0)).alias("missing_trades"),
    )


COLLECTION_HEALTH_REPORT_SQL = f"""
WITH kept AS ({DECODE_MESSAGES_SQL}), lost AS ({MISSING_TRADE_RANGES_SQL}),
f AS (SELECT feed, received_at, seq NOT IN (SELECT arrival FROM kept) AS dropped,
             epoch_us(received_at) - lag(epoch_us(received_at)) OVER (PARTITION BY feed ORDER BY received_at) AS silence
      FROM wire_messages)
SELECT m.symbol, any_value(m.status) AS status, count(f.feed) AS frames, count(*) FILTER (f.dropped) AS dropped_frames,
       max(f.received_at) AS last_received_at, max(f.silence) // 1000000 AS longest_silence_s,
       coalesce((SELECT sum(missing) FROM lost WHERE lost.symbol = m.symbol), 0)::BIGINT AS missing_trades
FROM markets m LEFT JOIN f ON f.feed = m.feed WHERE m.watched GROUP BY m.symbol"""
