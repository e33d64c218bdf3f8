"""Jobs over the split raw log (``trades_raw``): cleaning and the reports on cleaned trades.

Each job takes a session and the folder holding the stored tables and
returns a lazy DataFrame.  The constants ending in ``_SQL`` restate a job's
result in DuckDB SQL over the same tables, for its tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeworks.operators import aggregates, candles, cleaning, distribution, profiling
from tapeworks.operators.joins import distinct_bound, join_small, stored_rows
from tapeworks.operators.ranking import with_global_position
from tapeworks.plans.duckdb_sql import clean_ctes, first_copy, typed_select
from tapeworks.session import read_table, use_utc


def raw_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, "trades_raw")


def cleaned(spark: SparkSession, tables_dir: str, keys=cleaning.TRADE_ID_KEY, sort: bool = False) -> DataFrame:
    return cleaning.clean_trades(raw_trades(spark, tables_dir), keys=keys, sort=sort)


def _with_clean(body: str) -> str:
    return f"WITH {clean_ctes()}\n{body}"


# --- cleaning steps ---------------------------------------------------------


def dedup_keep_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep the first-arrived row per trade id (the key ignores the pair)."""
    return cleaning.keep_first(raw_trades(spark, tables_dir), cleaning.TRADE_ID_KEY)


DEDUP_KEEP_FIRST_SQL = first_copy("trades_raw")


def dedup_by_symbol_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep the first-arrived row per (pair, trade id)."""
    return cleaning.keep_first(raw_trades(spark, tables_dir), cleaning.SYMBOL_TRADE_KEY)


DEDUP_BY_SYMBOL_KEY_SQL = first_copy("trades_raw", "symbol, trade_id")


def cast_trade_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type every raw row; text that is not a number becomes null."""
    return cleaning.cast_trade_types(raw_trades(spark, tables_dir))


CAST_TRADE_TYPES_SQL = typed_select("trades_raw")


def drop_null_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed raw rows with no null among the seven trade fields."""
    return cleaning.drop_null_trades(cleaning.cast_trade_types(raw_trades(spark, tables_dir)))


DROP_NULL_TRADES_SQL = f"""
SELECT * FROM ({typed_select('trades_raw')})
WHERE symbol IS NOT NULL AND trade_id IS NOT NULL AND price IS NOT NULL AND quantity IS NOT NULL
  AND is_buyer_maker IS NOT NULL AND timestamp IS NOT NULL AND collected_at IS NOT NULL"""


def clean_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The full cleaning, in time order."""
    return cleaned(spark, tables_dir, sort=True)


CLEAN_TRADES_SQL = _with_clean("SELECT * FROM clean ORDER BY timestamp, trade_id")


def clean_trades_symbol_keyed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The full cleaning with dedup keyed by pair and trade id."""
    return cleaned(spark, tables_dir, keys=cleaning.SYMBOL_TRADE_KEY, sort=True)


CLEAN_TRADES_SYMBOL_KEYED_SQL = f"""
WITH {clean_ctes('symbol, trade_id')}
SELECT * FROM clean ORDER BY timestamp, symbol, trade_id"""


def sort_by_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned trades in global time order with their 1-based position."""
    return with_global_position(cleaned(spark, tables_dir, sort=True))


SORT_BY_TIME_SQL = _with_clean(
    "SELECT *, row_number() OVER (ORDER BY timestamp, trade_id) AS position FROM clean ORDER BY position"
)


def preview_head(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` raw rows in arrival order (a top-k, not a full sort)."""
    return raw_trades(spark, tables_dir).orderBy("arrival").limit(n)


PREVIEW_HEAD_SQL = "SELECT * FROM trades_raw ORDER BY arrival LIMIT 5"


def duplicate_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trade ids present more than once, with how their copies differ."""
    return profiling.duplicate_trades(raw_trades(spark, tables_dir))


DUPLICATE_TRADES_SQL = """
SELECT trade_id, count(*) AS copies, count(DISTINCT symbol) AS symbols,
       count(DISTINCT price) AS price_texts, min(arrival) AS first_arrival, max(arrival) AS last_arrival
FROM trades_raw WHERE trade_id IS NOT NULL
GROUP BY trade_id HAVING count(*) > 1 ORDER BY trade_id"""


def cast_null_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nulls per trade field after dedup and typing."""
    return profiling.cast_null_report(raw_trades(spark, tables_dir))


CAST_NULL_REPORT_SQL = f"""
WITH first_copy AS ({first_copy('trades_raw')}), typed AS ({typed_select('first_copy')}),
counts AS (
  SELECT * FROM (UNPIVOT (SELECT
      count(*) FILTER (WHERE symbol IS NULL) AS symbol,
      count(*) FILTER (WHERE trade_id IS NULL) AS trade_id,
      count(*) FILTER (WHERE price IS NULL) AS price,
      count(*) FILTER (WHERE quantity IS NULL) AS quantity,
      count(*) FILTER (WHERE is_buyer_maker IS NULL) AS is_buyer_maker,
      count(*) FILTER (WHERE timestamp IS NULL) AS timestamp,
      count(*) FILTER (WHERE collected_at IS NULL) AS collected_at
    FROM typed) ON COLUMNS(*) INTO NAME column_name VALUE nulls)
)
SELECT column_name, nulls, sum(nulls) OVER () AS total_nulls FROM counts"""


def cleaning_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows before, removed and after each cleaning step."""
    return profiling.cleaning_audit(raw_trades(spark, tables_dir))


CLEANING_AUDIT_SQL = f"""
WITH {clean_ctes()},
complete AS (
  SELECT * FROM typed WHERE symbol IS NOT NULL AND trade_id IS NOT NULL AND price IS NOT NULL
    AND quantity IS NOT NULL AND is_buyer_maker IS NOT NULL AND timestamp IS NOT NULL
    AND collected_at IS NOT NULL),
n AS (SELECT (SELECT count(*) FROM trades_raw) AS raw, (SELECT count(*) FROM first_copy) AS deduped,
             (SELECT count(*) FROM complete) AS complete, (SELECT count(*) FROM clean) AS valid)
SELECT 1 AS step_no, 'dedup' AS step, raw AS rows_before, raw - deduped AS rows_removed, deduped AS rows_after FROM n
UNION ALL SELECT 2, 'nulls', deduped, deduped - complete, complete FROM n
UNION ALL SELECT 3, 'positive', complete, complete - valid, valid FROM n
ORDER BY step_no"""


def profile_shape(spark: SparkSession, tables_dir: str, table: str = "trades_raw") -> DataFrame:
    """Row count, column count and column types of a stored table."""
    use_utc(spark)
    return profiling.profile_shape(read_table(spark, tables_dir, table))


def profile_describe(spark: SparkSession, tables_dir: str, table: str = "trades_raw") -> DataFrame:
    """Per-column statistics of a stored table as stored."""
    use_utc(spark)
    return profiling.profile_describe(read_table(spark, tables_dir, table))


# --- reports on cleaned trades ------------------------------------------------


def symbol_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unrounded per-pair summary of cleaned trades, largest price sum first."""
    return aggregates.symbol_stats(cleaned(spark, tables_dir))


SYMBOL_STATS_SQL = _with_clean("""
SELECT symbol, sum(price) AS price_sum, avg(price) AS avg_price, min(price) AS min_price,
       max(price) AS max_price, sum(quantity) AS total_quantity, avg(quantity) AS avg_quantity,
       count(*) AS trade_count
FROM clean GROUP BY symbol ORDER BY price_sum DESC, symbol""")


def side_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unrounded per-pair, per-side summary of cleaned trades."""
    return aggregates.side_stats(cleaned(spark, tables_dir))


SIDE_STATS_SQL = _with_clean("""
SELECT symbol, CASE WHEN is_buyer_maker THEN 'sell' ELSE 'buy' END AS side, count(*) AS trade_count,
       sum(quantity) AS total_quantity, avg(price) AS avg_price
FROM clean GROUP BY ALL ORDER BY symbol, side""")


def symbol_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned trades per pair."""
    return aggregates.symbol_counts(cleaned(spark, tables_dir))


SYMBOL_COUNTS_SQL = _with_clean("SELECT symbol, count(*) AS len FROM clean GROUP BY symbol ORDER BY symbol")


def symbol_open_close(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last cleaned trade of each pair."""
    return aggregates.symbol_open_close(cleaned(spark, tables_dir))


SYMBOL_OPEN_CLOSE_SQL = _with_clean("""
SELECT symbol, min(timestamp) AS first_time, arg_min(price, (timestamp, trade_id)) AS first_price,
       max(timestamp) AS last_time, arg_max(price, (timestamp, trade_id)) AS last_price, count(*) AS trades
FROM clean GROUP BY symbol ORDER BY symbol""")


def _candles_sql(unit: str, name: str, trades_col: bool = True, source: str = "clean") -> str:
    trades = ", count(*) AS trades" if trades_col else ""
    return f"""
SELECT symbol, date_trunc('{unit}', timestamp) AS {name},
       arg_min(price, (timestamp, trade_id)) AS open, max(price) AS high, min(price) AS low,
       arg_max(price, (timestamp, trade_id)) AS close, sum(quantity) AS volume{trades}
FROM {source} GROUP BY ALL ORDER BY symbol, {name}"""


def ohlcv_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-minute candles per pair from cleaned trades."""
    return candles.ohlcv(cleaned(spark, tables_dir), unit="minute")


OHLCV_MINUTE_SQL = _with_clean(_candles_sql("minute", "minute"))


def ohlcv_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-hour candles per pair from cleaned trades."""
    return candles.ohlcv(cleaned(spark, tables_dir), unit="hour")


OHLCV_HOURLY_SQL = _with_clean(_candles_sql("hour", "hour"))


def watched_markets(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, int]:
    """Symbols of watched pairs, with a row bound for the join."""
    markets = read_table(spark, tables_dir, "markets")
    watched = markets.filter(F.col("watched")).select("symbol").distinct()
    return watched, stored_rows(markets)


def candle_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minute candles (no trade count) for watched pairs, from cleaned trades."""
    watched, bound = watched_markets(spark, tables_dir)
    trades = join_small(cleaned(spark, tables_dir), watched, "symbol", "left_semi", small_rows=bound)
    return candles.ohlcv(trades, unit="minute", with_trades=False)


CANDLE_SERIES_SQL = _with_clean(
    _candles_sql(
        "minute",
        "minute",
        trades_col=False,
        source="(SELECT * FROM clean WHERE symbol IN (SELECT symbol FROM markets WHERE watched))",
    )
)


def price_histogram(spark: SparkSession, tables_dir: str, bins: int = 30) -> DataFrame:
    """Equal-width price histogram per pair from cleaned trades."""
    raw = raw_trades(spark, tables_dir)
    return distribution.price_histogram(
        cleaning.clean_trades(raw, sort=False), bins=bins, symbol_rows=distinct_bound(raw, "symbol")
    )


PRICE_HISTOGRAM_SQL = _with_clean("""
, r AS (SELECT symbol, min(price) AS lo, max(price) AS hi FROM clean WHERE NOT isnan(price) GROUP BY symbol),
b AS (
  SELECT c.symbol, lo, hi,
         CAST(CASE WHEN hi = lo THEN 0 ELSE least(29, floor((price - lo) * 30 / (hi - lo))) END AS INTEGER) AS bin
  FROM clean c JOIN r USING (symbol) WHERE NOT isnan(price))
SELECT symbol, bin,
       CASE WHEN hi = lo THEN lo ELSE lo + bin * (hi - lo) / 30 END AS bin_low,
       CASE WHEN hi = lo THEN lo ELSE lo + (bin + 1) * (hi - lo) / 30 END AS bin_high,
       count(*) AS trades
FROM b GROUP BY symbol, bin, lo, hi ORDER BY symbol, bin""")


def approx_price_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch-based price quartiles per pair."""
    return distribution.approx_price_quantiles(cleaned(spark, tables_dir))


def ingest_lag_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-pair collection lag: min, nearest-rank median, max."""
    return distribution.ingest_lag_profile(cleaned(spark, tables_dir))


INGEST_LAG_PROFILE_SQL = _with_clean("""
, l AS (SELECT symbol, epoch_ms(collected_at) - epoch_ms(timestamp) AS lag_ms FROM clean),
r AS (SELECT symbol, lag_ms, row_number() OVER (PARTITION BY symbol ORDER BY lag_ms) - 1 AS pos,
             count(*) OVER (PARTITION BY symbol) AS n FROM l)
SELECT symbol, any_value(n) AS trades, min(lag_ms) AS min_lag_ms,
       max(lag_ms) FILTER (WHERE pos = floor((n - 1) * 0.5 + 0.5)) AS median_lag_ms, max(lag_ms) AS max_lag_ms
FROM r GROUP BY symbol ORDER BY symbol""")


def describe_clean_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics of cleaned price and quantity."""
    return distribution.describe_numeric(cleaned(spark, tables_dir), ("price", "quantity"))


DESCRIBE_CLEAN_TRADES_SQL = _with_clean("""
, v AS (SELECT 'price' AS column_name, price AS v FROM clean WHERE NOT isnan(price)
        UNION ALL SELECT 'quantity', quantity FROM clean WHERE NOT isnan(quantity)),
r AS (SELECT column_name, v, row_number() OVER (PARTITION BY column_name ORDER BY v) - 1 AS pos,
             count(*) OVER (PARTITION BY column_name) AS n FROM v),
q AS (SELECT column_name,
             max(v) FILTER (WHERE pos = floor((n - 1) * 0.25 + 0.5)) AS q25,
             max(v) FILTER (WHERE pos = floor((n - 1) * 0.5 + 0.5)) AS q50,
             max(v) FILTER (WHERE pos = floor((n - 1) * 0.75 + 0.5)) AS q75,
             count(*) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min, max(v) AS max
      FROM r GROUP BY column_name),
names AS (SELECT * FROM (VALUES ('price'), ('quantity')) t(column_name))
SELECT names.column_name, coalesce(count, 0) AS count, mean, std, min, q25, q50, q75, max
FROM names LEFT JOIN q USING (column_name) ORDER BY column_name""")


# --- DuckDB restatements of the table profiles ----------------------------------

# Columns of trades_raw as stored, with their Spark SQL type names.
_RAW_COLUMNS = [
    ("arrival", "bigint"),
    ("symbol", "string"),
    ("trade_id", "bigint"),
    ("price", "string"),
    ("quantity", "string"),
    ("is_buyer_maker", "boolean"),
    ("timestamp", "bigint"),
    ("collected_at", "string"),
]

PROFILE_SHAPE_SQL = (
    "SELECT position, column_name, data_type, (SELECT count(*) FROM trades_raw) AS row_count, "
    f"{len(_RAW_COLUMNS)} AS column_count FROM (VALUES "
    + ", ".join(f"({i + 1}, '{n}', '{t}')" for i, (n, t) in enumerate(_RAW_COLUMNS))
    + ") t(position, column_name, data_type) ORDER BY position"
)


def _describe_sql(name: str, dtype: str) -> str:
    base = f"SELECT '{name}' AS column_name, count({name}) AS count, count(*) - count({name}) AS null_count"
    if dtype != "bigint":
        return (
            f"{base}, CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS std, "
            f"CAST(min({name}) AS VARCHAR) AS min, NULL AS q25, NULL AS q50, NULL AS q75, "
            f"CAST(max({name}) AS VARCHAR) AS max FROM trades_raw"
        )
    ranked = (
        f"(SELECT {name} AS v, row_number() OVER (ORDER BY {name}) - 1 AS pos, count(*) OVER () AS n "
        f"FROM trades_raw WHERE {name} IS NOT NULL)"
    )
    q = {k: f"(SELECT CAST(max(v) AS VARCHAR) FROM {ranked} WHERE pos = floor((n - 1) * {f} + 0.5))"
         for k, f in (("q25", 0.25), ("q50", 0.5), ("q75", 0.75))}
    return (
        f"{base}, avg({name}) AS mean, stddev_samp({name}) AS std, CAST(min({name}) AS VARCHAR) AS min, "
        f"{q['q25']} AS q25, {q['q50']} AS q50, {q['q75']} AS q75, CAST(max({name}) AS VARCHAR) AS max "
        f"FROM trades_raw"
    )


PROFILE_DESCRIBE_SQL = "\nUNION ALL\n".join(_describe_sql(n, t) for n, t in _RAW_COLUMNS)


def symbol_vwap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Volume-weighted average price per pair of the cleaned trades."""
    return aggregates.symbol_vwap(cleaned(spark, tables_dir))


SYMBOL_VWAP_SQL = _with_clean("""
SELECT symbol, count(*) AS trades, sum(quantity) AS total_quantity, sum(price * quantity) AS notional,
       sum(price * quantity) / sum(quantity) AS vwap
FROM clean GROUP BY symbol ORDER BY symbol""")


def late_trade_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pair, the share of cleaned trades collected more than a minute late."""
    return distribution.late_trade_share(cleaned(spark, tables_dir))


LATE_TRADE_SHARE_SQL = _with_clean("""
SELECT symbol, count(*) AS trades,
       count(*) FILTER (WHERE epoch_ms(collected_at) - epoch_ms(timestamp) > 60000) AS late_trades,
       count(*) FILTER (WHERE epoch_ms(collected_at) - epoch_ms(timestamp) > 60000) / count(*) AS late_share
FROM clean GROUP BY symbol ORDER BY symbol""")


def candle_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pair, how sparse its minute candles are: empty minutes and the longest gap."""
    return candles.candle_gaps(candles.ohlcv(cleaned(spark, tables_dir), unit="minute"))


CANDLE_GAPS_SQL = _with_clean("""
, m AS (SELECT DISTINCT symbol, epoch(date_trunc('minute', timestamp)) AS t FROM clean),
g AS (SELECT symbol, t, (t - lag(t) OVER (PARTITION BY symbol ORDER BY t)) / 60 - 1 AS gap FROM m)
SELECT symbol, count(*) AS candles, CAST((max(t) - min(t)) / 60 + 1 - count(*) AS BIGINT) AS empty_buckets,
       CAST(coalesce(max(gap), 0) AS BIGINT) AS longest_gap
FROM g GROUP BY symbol ORDER BY symbol""")


def symbol_hourly_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trades, buys, sells, size and notional per pair and UTC hour of the cleaned trades."""
    return aggregates.hourly_activity(cleaned(spark, tables_dir))


SYMBOL_HOURLY_ACTIVITY_SQL = _with_clean("""
SELECT symbol, date_trunc('hour', timestamp) AS hour, count(*) AS trades,
       count(*) FILTER (WHERE NOT is_buyer_maker) AS buys, count(*) FILTER (WHERE is_buyer_maker) AS sells,
       sum(quantity) AS total_quantity, sum(price * quantity) AS notional
FROM clean GROUP BY ALL ORDER BY symbol, hour""")


def symbol_spread_proxy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pair and minute, lowest buy-initiated less highest sell-initiated price of the cleaned trades."""
    return candles.spread_proxy(cleaned(spark, tables_dir))


SYMBOL_SPREAD_PROXY_SQL = _with_clean("""
, m AS (SELECT symbol, date_trunc('minute', timestamp) AS minute,
               min(price) FILTER (WHERE NOT is_buyer_maker) AS lowest_buy,
               max(price) FILTER (WHERE is_buyer_maker) AS highest_sell
        FROM clean GROUP BY ALL)
SELECT symbol, minute, lowest_buy, highest_sell, lowest_buy - highest_sell AS spread
FROM m WHERE lowest_buy IS NOT NULL AND highest_sell IS NOT NULL ORDER BY symbol, minute""")
