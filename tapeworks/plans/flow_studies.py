"""Studies of the trades in the order they happened: reference prices, volume bars, bursts, price quantiles.

The constants ending in ``_SQL`` restate a job's result in DuckDB SQL over the
same tables, for its tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeworks.functions.parsing import floor_to
from tapeworks.operators import candle_store, price_sketches, trade_flow
from tapeworks.plans.duckdb_sql import clean_ctes
from tapeworks.plans.trade_reports import cleaned
from tapeworks.session import run_folder
from tapeworks.sources import clustered_store
from tapeworks.sources.files import write_parquet

#: Days that the stored price summaries are asked for, and the quantiles.
PERIOD_DAYS, QUARTILES = 7, {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def reference_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every cleaned trade beside the busiest pair's price at that moment, to tell its own moves from the market's."""
    return trade_flow.reference_prices(cleaned(spark, tables_dir).select("symbol", "trade_id", "timestamp", "price"))


REFERENCE_PRICES_SQL = f"""
WITH {clean_ctes()},
b AS (SELECT symbol FROM clean WHERE NOT isnan(price) GROUP BY symbol ORDER BY count(*) DESC, symbol LIMIT 1),
r AS (SELECT timestamp, arg_max(price, trade_id) AS price FROM clean
      WHERE symbol = (SELECT symbol FROM b) AND NOT isnan(price) GROUP BY timestamp)
SELECT c.symbol, c.trade_id, c.timestamp, c.price, r.price AS reference_price, r.timestamp AS reference_time
FROM clean c ASOF LEFT JOIN r ON c.timestamp >= r.timestamp"""


def volume_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Candles of a hundredth of each pair's traded quantity, so busy and quiet times weigh alike."""
    return trade_flow.volume_bars(cleaned(spark, tables_dir))


VOLUME_BARS_SQL = f"""
WITH {clean_ctes()},
u AS (SELECT *, (quantity::VARCHAR::DECIMAL(30, 8) * 100000000)::HUGEINT AS units FROM clean WHERE NOT isnan(price) AND NOT isnan(quantity)),
s AS (SELECT *, coalesce(sum(units) OVER (PARTITION BY symbol ORDER BY timestamp, trade_id
                                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before,
             sum(units) OVER (PARTITION BY symbol) AS total FROM u WHERE units > 0)
SELECT symbol, (100 * before // total)::BIGINT AS bar, min(timestamp) AS started_at, max(timestamp) AS ended_at,
       arg_min(price, (timestamp, trade_id)) AS open, max(price) AS high, min(price) AS low,
       arg_max(price, (timestamp, trade_id)) AS close, (sum(units) / 1e8)::DOUBLE AS volume, count(*) AS trades
FROM s GROUP BY ALL"""


def trade_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each pair's bursts of trading between pauses of over a minute, with their size and price move."""
    return trade_flow.trade_bursts(cleaned(spark, tables_dir))


TRADE_BURSTS_SQL = f"""
WITH {clean_ctes()},
g AS (SELECT *, timestamp - lag(timestamp) OVER w <= INTERVAL 60 SECOND AS goes_on
      FROM clean WINDOW w AS (PARTITION BY symbol ORDER BY timestamp, trade_id)),
b AS (SELECT *, count(*) FILTER (goes_on IS NOT TRUE) OVER (PARTITION BY symbol ORDER BY timestamp, trade_id) AS burst FROM g)
SELECT symbol, min(timestamp) AS started_at, max(timestamp) AS ended_at, count(*) AS trades,
       count(*) FILTER (NOT is_buyer_maker) AS buy_trades, sum(price * quantity) AS notional,
       arg_min(price, (timestamp, trade_id)) AS first_price, arg_max(price, (timestamp, trade_id)) AS last_price
FROM b GROUP BY symbol, burst"""


def price_quantile_store(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Approximate price quartiles of the week up to each day, from daily summaries kept in ``store_dir``."""
    store = store_dir or run_folder(spark, "price-sketches")
    write_parquet(price_sketches.daily_sketches(cleaned(spark, tables_dir)), store)
    return price_sketches.period_quantiles(spark.read.parquet(store), PERIOD_DAYS, QUARTILES)


def clustered_trade_store(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Cleaned trades stored in ``store_dir`` by pair and time, and how little of the store each read opens."""
    store = store_dir or run_folder(spark, "clustered-trades")
    clustered_store.write_clustered(cleaned(spark, tables_dir), store)
    return clustered_store.read_costs(spark, store)


def candle_corrections(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Minute candles published in ``store_dir`` a minute after they end, then corrected by the trades that came later."""
    store = store_dir or run_folder(spark, "candle-store")
    parts = run_folder(spark, "candle-parts")
    published_at = floor_to("minute", "timestamp") + F.expr("INTERVAL 2 MINUTES")
    trades = cleaned(spark, tables_dir).withColumn("late", F.col("collected_at") > published_at)
    write_parquet(candle_store.candles_of(trades, "late"), parts)
    candles = spark.read.parquet(parts)
    candle_store.publish(candles.where("NOT late").drop("late"), store)
    candle_store.correct(candles.where("late").drop("late"), store)
    return candle_store.corrections(spark, store)


CANDLE_CORRECTIONS_SQL = f"""
WITH {clean_ctes()},
t AS (SELECT *, date_trunc('minute', timestamp) AS minute, (timestamp, trade_id) AS place,
             collected_at <= date_trunc('minute', timestamp) + INTERVAL 2 MINUTE AS in_time FROM clean)
SELECT symbol, minute, arg_max(price, place) FILTER (in_time) AS published_close,
       sum(quantity) FILTER (in_time) AS published_volume, count(*) FILTER (in_time) AS published_trades,
       arg_min(price, place) AS open, max(price) AS high, min(price) AS low, arg_max(price, place) AS close,
       sum(quantity) AS volume, count(*) AS trades, max(collected_at) AS final_at
FROM t GROUP BY symbol, minute HAVING NOT bool_and(in_time)"""
