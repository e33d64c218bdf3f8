"""Jobs over the typed trade store (``trade_ticks``): the stored-trade reports.

The store keeps every row as written, repeats, nulls and non-positive
values included, so each report states its own filter.  The constants
ending in ``_SQL`` restate a job's result in DuckDB SQL over the same
tables, for its tests.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeworks.functions.labels import trade_side as side_of
from tapeworks.functions.ordering import trade_order_key
from tapeworks.operators import aggregates, candles, cleaning, distribution, profiling
from tapeworks.operators.joins import distinct_bound, join_small, stored_rows
from tapeworks.session import read_table, run_folder, use_utc
from tapeworks.sources.files import write_reports


def ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, "trade_ticks")


def symbol_turnover(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The headline per-pair report over valid stored trades, largest turnover first."""
    return aggregates.symbol_turnover(ticks(spark, tables_dir))


SYMBOL_TURNOVER_SQL = """
SELECT symbol, count(*) AS trade_count, round(avg(price), 4) AS avg_price, round(min(price), 4) AS min_price,
       round(max(price), 4) AS max_price, round(sum(quantity), 6) AS total_qty,
       round(sum(price * quantity), 2) AS volume_usd
FROM trade_ticks WHERE price > 0 AND quantity > 0
GROUP BY symbol ORDER BY volume_usd DESC, symbol"""


def buy_sell_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-pair, per-side count, rounded size and mean price over all stored trades."""
    return aggregates.buy_sell_balance(ticks(spark, tables_dir))


BUY_SELL_BALANCE_SQL = """
SELECT symbol, CASE WHEN is_buyer_maker THEN 'sell' ELSE 'buy' END AS side, count(*) AS trade_count,
       round(sum(quantity), 6) AS total_qty, round(avg(price), 4) AS avg_price
FROM trade_ticks GROUP BY ALL ORDER BY symbol, side"""


def busiest_symbol(spark: SparkSession, tables_dir: str) -> str | None:
    return candles.busiest_symbol(ticks(spark, tables_dir))


_BUSIEST_SQL = "(SELECT symbol FROM trade_ticks GROUP BY symbol ORDER BY count(*) DESC, symbol LIMIT 1)"


def ohlcv_symbol(spark: SparkSession, tables_dir: str, symbol: str | None = None) -> DataFrame:
    """Minute candles of one pair (by default the busiest) straight from the store."""
    symbol = symbol if symbol is not None else busiest_symbol(spark, tables_dir)
    return candles.ohlcv_one_symbol(ticks(spark, tables_dir), symbol)


OHLCV_SYMBOL_SQL = f"""
SELECT date_trunc('minute', timestamp) AS minute,
       arg_min_null(price, (coalesce(timestamp, TIMESTAMP '1970-01-01'), trade_id)) AS open,
       max(price) AS high, min(price) AS low,
       arg_max_null(price, (coalesce(timestamp, TIMESTAMP '1970-01-01'), trade_id)) AS close,
       round(sum(quantity), 6) AS volume, count(*) AS trades
FROM trade_ticks WHERE symbol = {_BUSIEST_SQL}
GROUP BY ALL ORDER BY minute"""


def filter_positive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored trades with a positive price and quantity."""
    return cleaning.filter_positive(ticks(spark, tables_dir))


FILTER_POSITIVE_SQL = "SELECT * FROM trade_ticks WHERE price > 0 AND quantity > 0"


def filter_symbol(spark: SparkSession, tables_dir: str, symbol: str | None = None) -> DataFrame:
    """Times and prices of one pair's stored trades (by default the busiest pair)."""
    symbol = symbol if symbol is not None else busiest_symbol(spark, tables_dir)
    return ticks(spark, tables_dir).filter(F.col("symbol") == F.lit(symbol)).select("timestamp", "price")


FILTER_SYMBOL_SQL = f"SELECT timestamp, price FROM trade_ticks WHERE symbol = {_BUSIEST_SQL}"


def trade_side(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored trade with its aggressor side."""
    return ticks(spark, tables_dir).withColumn("side", side_of())


TRADE_SIDE_SQL = "SELECT *, CASE WHEN is_buyer_maker THEN 'sell' ELSE 'buy' END AS side FROM trade_ticks"


def volume_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-pair count, notional and size with a dollar label."""
    return aggregates.volume_comparison(ticks(spark, tables_dir))


_LABEL_SQL = (
    "CASE WHEN volume_usd IS NULL OR isnan(volume_usd) THEN NULL "
    "ELSE '$' || CASE WHEN volume_usd < 0 THEN '-' ELSE '' END "
    "|| format('{:,}', CAST(round_even(abs(volume_usd), 0) AS HUGEINT)) END"
)

VOLUME_COMPARISON_SQL = f"""
WITH v AS (SELECT symbol, count(*) AS trade_count, round(sum(price * quantity), 2) AS volume_usd,
                  round(sum(quantity), 4) AS total_qty FROM trade_ticks GROUP BY symbol)
SELECT symbol, trade_count, volume_usd, total_qty, {_LABEL_SQL} AS label
FROM v ORDER BY volume_usd DESC NULLS LAST, symbol"""


def trade_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each pair's share of all stored rows."""
    return aggregates.trade_share(ticks(spark, tables_dir))


TRADE_SHARE_SQL = """
SELECT symbol, count(*) AS trade_count, count(*) / sum(count(*)) OVER () AS share
FROM trade_ticks GROUP BY symbol ORDER BY trade_count DESC, symbol"""


def profile_nulls(spark: SparkSession, tables_dir: str, table: str = "trade_ticks") -> DataFrame:
    """Null counts and shares per column of a stored table."""
    use_utc(spark)
    return profiling.profile_nulls(read_table(spark, tables_dir, table))


PROFILE_NULLS_SQL = """
WITH n AS (SELECT count(*) AS rows,
   count(*) FILTER (WHERE symbol IS NULL) AS symbol, count(*) FILTER (WHERE trade_id IS NULL) AS trade_id,
   count(*) FILTER (WHERE price IS NULL) AS price, count(*) FILTER (WHERE quantity IS NULL) AS quantity,
   count(*) FILTER (WHERE is_buyer_maker IS NULL) AS is_buyer_maker,
   count(*) FILTER (WHERE timestamp IS NULL) AS timestamp,
   count(*) FILTER (WHERE collected_at IS NULL) AS collected_at FROM trade_ticks),
u AS (UNPIVOT (SELECT * EXCLUDE (rows) FROM n) ON COLUMNS(*) INTO NAME column_name VALUE null_count)
SELECT column_name, null_count,
       CASE WHEN (SELECT rows FROM n) = 0 THEN NULL
            ELSE round(100.0 * null_count / (SELECT rows FROM n), 1) END AS null_pct,
       null_count > 0 AS has_nulls, sum(null_count) OVER () AS total_nulls
FROM u"""


# --- the SQL reports ---------------------------------------------------------

# Reports as Spark SQL over {trades}; the candles also need each trade's place
# in time, as ``trade_order_key`` packs it.
TURNOVER_REPORT = """
SELECT symbol,
       count(*) AS trade_count,
       round(avg(price), 4) AS avg_price,
       round(min(price), 4) AS min_price,
       round(max(price), 4) AS max_price,
       round(sum(quantity), 6) AS total_qty,
       round(sum(price * quantity), 2) AS volume_usd
FROM {trades}
WHERE price > 0 AND quantity > 0
GROUP BY symbol
ORDER BY volume_usd DESC, symbol
"""

BUY_SELL_REPORT = """
SELECT symbol,
       CASE WHEN is_buyer_maker THEN 'sell' ELSE 'buy' END AS side,
       count(*) AS trade_count,
       round(sum(quantity), 6) AS total_qty,
       round(avg(price), 4) AS avg_price
FROM {trades}
GROUP BY ALL
ORDER BY symbol, side
"""

MINUTE_CANDLES_REPORT = """
SELECT CAST(date_trunc('MINUTE', timestamp) AS TIMESTAMP_NTZ) AS minute,
       min_by(price, place) AS open,
       max(price) AS high,
       min(price) AS low,
       max_by(price, place) AS close,
       round(sum(quantity), 6) AS volume,
       count(*) AS trades
FROM {trades}
WHERE symbol = :symbol
GROUP BY ALL
ORDER BY minute
"""


def minute_candles_report(spark: SparkSession, trades: DataFrame, symbol: str) -> DataFrame:
    placed = trades.withColumn("place", trade_order_key(null_time_as_zero=True))
    return spark.sql(MINUTE_CANDLES_REPORT, args={"symbol": symbol}, trades=placed)


@dataclass
class SqlReports:
    turnover: DataFrame
    buy_sell: DataFrame
    candles: DataFrame


def run_sql_reports(spark: SparkSession, trades: DataFrame, symbol: str) -> SqlReports:
    """The three SQL reports over ``trades``; each is its own lazy result."""
    return SqlReports(
        turnover=spark.sql(TURNOVER_REPORT, trades=trades),
        buy_sell=spark.sql(BUY_SELL_REPORT, trades=trades),
        candles=minute_candles_report(spark, trades, symbol),
    )


def sql_trade_reports(spark: SparkSession, tables_dir: str, reports_dir: str | None = None) -> DataFrame:
    """The turnover report; ``buy_sell`` and ``candles`` of the busiest pair are written to ``reports_dir``."""
    trades = ticks(spark, tables_dir)
    reports = run_sql_reports(spark, trades, candles.busiest_symbol(trades))
    write_reports(reports_dir or run_folder(spark, "sql-reports"), buy_sell=reports.buy_sell, candles=reports.candles)
    return reports.turnover


# --- the data behind the charts -------------------------------------------------


@dataclass
class ChartData:
    volume: DataFrame
    candles: DataFrame
    histograms: DataFrame


def chart_data(trades: DataFrame, markets: DataFrame, symbol_rows: int | None = None) -> ChartData:
    """Per-pair volume with trade share, watched-pair candles and price histograms."""
    volume = aggregates.with_share(aggregates.volume_comparison(trades)).orderBy(
        F.col("volume_usd").desc_nulls_last(), F.col("symbol").asc()
    )
    watched = markets.filter(F.col("watched")).select("symbol").distinct()
    series = candles.ohlcv(
        join_small(trades, watched, "symbol", "left_semi", small_rows=stored_rows(markets)),
        unit="minute",
        with_trades=False,
    )
    priced = trades.filter(F.col("price").isNotNull())
    return ChartData(volume, series, distribution.price_histogram(priced, symbol_rows=symbol_rows))


def chart_datasets(spark: SparkSession, tables_dir: str, reports_dir: str | None = None) -> DataFrame:
    """Per-pair count, notional, size, dollar label and trade share of the stored trades.

    The other charts' data, ``candles`` and ``histograms``, are written to ``reports_dir``.
    """
    trades = ticks(spark, tables_dir)
    markets = read_table(spark, tables_dir, "markets")
    charts = chart_data(trades, markets, distinct_bound(trades, "symbol"))
    write_reports(reports_dir or run_folder(spark, "charts"), candles=charts.candles, histograms=charts.histograms)
    return charts.volume


CHART_DATASETS_SQL = f"""
WITH v AS (SELECT symbol, count(*) AS trade_count, round(sum(price * quantity), 2) AS volume_usd,
                  round(sum(quantity), 4) AS total_qty FROM trade_ticks GROUP BY symbol)
SELECT symbol, trade_count, volume_usd, total_qty, {_LABEL_SQL} AS label,
       trade_count / sum(trade_count) OVER () AS share
FROM v ORDER BY volume_usd DESC NULLS LAST, symbol"""


def sql_buy_sell_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The buy/sell report of the SQL set, as Spark SQL over the stored trades."""
    trades = ticks(spark, tables_dir)
    return spark.sql(BUY_SELL_REPORT, trades=trades)


def sql_ohlcv_symbol(spark: SparkSession, tables_dir: str, symbol: str | None = None) -> DataFrame:
    """The one-pair minute candle report of the SQL set (by default the busiest pair)."""
    trades = ticks(spark, tables_dir)
    symbol = symbol if symbol is not None else candles.busiest_symbol(trades)
    return minute_candles_report(spark, trades, symbol)
