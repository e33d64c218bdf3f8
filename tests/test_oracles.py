"""Each job against its DuckDB restatement, on a scale folder and on the odd-rows copy."""

from __future__ import annotations

import pytest

from tapeworks.plans import message_jobs, storage_jobs, tick_reports, trade_reports
from tests.compare import assert_same_rows, rows_of_duck, rows_of_spark
from tests.conftest import duck_for

CASES = [
    ("dedup_keep_first", trade_reports.dedup_keep_first, trade_reports.DEDUP_KEEP_FIRST_SQL),
    ("dedup_by_symbol_key", trade_reports.dedup_by_symbol_key, trade_reports.DEDUP_BY_SYMBOL_KEY_SQL),
    ("cast_trade_types", trade_reports.cast_trade_types, trade_reports.CAST_TRADE_TYPES_SQL),
    ("drop_null_trades", trade_reports.drop_null_trades, trade_reports.DROP_NULL_TRADES_SQL),
    ("clean_trades", trade_reports.clean_trades, trade_reports.CLEAN_TRADES_SQL),
    ("clean_trades_symbol_keyed", trade_reports.clean_trades_symbol_keyed, trade_reports.CLEAN_TRADES_SYMBOL_KEYED_SQL),
    ("sort_by_time", trade_reports.sort_by_time, trade_reports.SORT_BY_TIME_SQL),
    ("preview_head", trade_reports.preview_head, trade_reports.PREVIEW_HEAD_SQL),
    ("duplicate_trades", trade_reports.duplicate_trades, trade_reports.DUPLICATE_TRADES_SQL),
    ("cast_null_report", trade_reports.cast_null_report, trade_reports.CAST_NULL_REPORT_SQL),
    ("cleaning_audit", trade_reports.cleaning_audit, trade_reports.CLEANING_AUDIT_SQL),
    ("symbol_stats", trade_reports.symbol_stats, trade_reports.SYMBOL_STATS_SQL),
    ("side_stats", trade_reports.side_stats, trade_reports.SIDE_STATS_SQL),
    ("symbol_counts", trade_reports.symbol_counts, trade_reports.SYMBOL_COUNTS_SQL),
    ("symbol_open_close", trade_reports.symbol_open_close, trade_reports.SYMBOL_OPEN_CLOSE_SQL),
    ("ohlcv_minute", trade_reports.ohlcv_minute, trade_reports.OHLCV_MINUTE_SQL),
    ("ohlcv_hourly", trade_reports.ohlcv_hourly, trade_reports.OHLCV_HOURLY_SQL),
    ("candle_series", trade_reports.candle_series, trade_reports.CANDLE_SERIES_SQL),
    ("price_histogram", trade_reports.price_histogram, trade_reports.PRICE_HISTOGRAM_SQL),
    ("ingest_lag_profile", trade_reports.ingest_lag_profile, trade_reports.INGEST_LAG_PROFILE_SQL),
    ("describe_clean_trades", trade_reports.describe_clean_trades, trade_reports.DESCRIBE_CLEAN_TRADES_SQL),
    ("symbol_vwap", trade_reports.symbol_vwap, trade_reports.SYMBOL_VWAP_SQL),
    ("late_trade_share", trade_reports.late_trade_share, trade_reports.LATE_TRADE_SHARE_SQL),
    ("candle_gaps", trade_reports.candle_gaps, trade_reports.CANDLE_GAPS_SQL),
    ("symbol_hourly_activity", trade_reports.symbol_hourly_activity, trade_reports.SYMBOL_HOURLY_ACTIVITY_SQL),
    ("symbol_spread_proxy", trade_reports.symbol_spread_proxy, trade_reports.SYMBOL_SPREAD_PROXY_SQL),
    ("symbol_turnover", tick_reports.symbol_turnover, tick_reports.SYMBOL_TURNOVER_SQL),
    ("buy_sell_balance", tick_reports.buy_sell_balance, tick_reports.BUY_SELL_BALANCE_SQL),
    ("ohlcv_symbol", tick_reports.ohlcv_symbol, tick_reports.OHLCV_SYMBOL_SQL),
    ("filter_positive", tick_reports.filter_positive, tick_reports.FILTER_POSITIVE_SQL),
    ("filter_symbol", tick_reports.filter_symbol, tick_reports.FILTER_SYMBOL_SQL),
    ("trade_side", tick_reports.trade_side, tick_reports.TRADE_SIDE_SQL),
    ("volume_comparison", tick_reports.volume_comparison, tick_reports.VOLUME_COMPARISON_SQL),
    ("trade_share", tick_reports.trade_share, tick_reports.TRADE_SHARE_SQL),
    ("profile_nulls", tick_reports.profile_nulls, tick_reports.PROFILE_NULLS_SQL),
    ("sql_trade_reports", tick_reports.sql_trade_reports, tick_reports.SYMBOL_TURNOVER_SQL),
    ("sql_buy_sell_balance", tick_reports.sql_buy_sell_balance, tick_reports.BUY_SELL_BALANCE_SQL),
    ("sql_ohlcv_symbol", tick_reports.sql_ohlcv_symbol, tick_reports.OHLCV_SYMBOL_SQL),
    ("chart_datasets", tick_reports.chart_datasets, tick_reports.CHART_DATASETS_SQL),
]

# Rounded outputs may differ by one unit in the last place between the two
# engines' rounding of binary doubles; those columns get a looser bound.
ROUNDED = {
    "symbol_turnover",
    "buy_sell_balance",
    "ohlcv_symbol",
    "volume_comparison",
    "sql_trade_reports",
    "sql_buy_sell_balance",
    "sql_ohlcv_symbol",
    "chart_datasets",
}


# Open and close may come from any row at the first or last place when
# several rows share it; those two columns are checked separately.
TIED_PLACES = {"ohlcv_symbol": (1, 4), "sql_ohlcv_symbol": (1, 4)}


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("where", ["sf0.01", "odd"])
def test_job_matches_sql(spark, sf001, odd_dir, name, job, sql, where):
    tables = sf001 if where == "sf0.01" else odd_dir
    got = rows_of_spark(job(spark, tables))
    want = rows_of_duck(duck_for(tables), sql)
    if name in TIED_PLACES:
        drop = TIED_PLACES[name]
        got = [tuple(v for i, v in enumerate(r) if i not in drop) for r in got]
        want = [tuple(v for i, v in enumerate(r) if i not in drop) for r in want]
    assert_same_rows(got, want, rounded=name in ROUNDED)


ADMISSIBLE_OPEN_CLOSE_SQL = """
WITH s AS (SELECT symbol FROM trade_ticks GROUP BY symbol ORDER BY count(*) DESC, symbol LIMIT 1),
t AS (SELECT date_trunc('minute', timestamp) AS minute, coalesce(timestamp, TIMESTAMP '1970-01-01') AS ts,
             trade_id, price FROM trade_ticks WHERE symbol = (SELECT symbol FROM s)),
b AS (SELECT minute, min((ts, trade_id)) AS lo, max((ts, trade_id)) AS hi FROM t GROUP BY minute)
SELECT b.minute,
       list(price) FILTER (WHERE (t.ts, t.trade_id) = b.lo) AS opens,
       list(price) FILTER (WHERE (t.ts, t.trade_id) = b.hi) AS closes
FROM b JOIN t ON t.minute IS NOT DISTINCT FROM b.minute GROUP BY b.minute"""


@pytest.mark.parametrize("where", ["sf0.01", "odd"])
def test_one_pair_candles_open_and_close_at_tied_places(spark, sf001, odd_dir, where):
    tables = sf001 if where == "sf0.01" else odd_dir
    allowed = {r[0]: (r[1], r[2]) for r in duck_for(tables).execute(ADMISSIBLE_OPEN_CLOSE_SQL).fetchall()}
    for row in tick_reports.ohlcv_symbol(spark, tables).collect():
        opens, closes = allowed[row.minute]
        assert row.open in opens and row.close in closes, row


MESSAGE_CASES = [
    ("decode_messages", message_jobs.decode_messages, message_jobs.DECODE_MESSAGES_SQL),
    ("decode_audit", message_jobs.decode_audit, message_jobs.DECODE_AUDIT_SQL),
    ("scan_raw_jsonl", message_jobs.scan_raw_jsonl, message_jobs.SCAN_RAW_JSONL_SQL),
    ("quarantine_raw_lines", message_jobs.quarantine_raw_lines, message_jobs.QUARANTINE_RAW_LINES_SQL),
    ("infer_raw_schema", message_jobs.infer_raw_schema, message_jobs.INFER_RAW_SCHEMA_SQL),
    ("raw_import_profile", message_jobs.raw_import_profile, message_jobs.RAW_IMPORT_PROFILE_SQL),
]


@pytest.mark.parametrize("name,job,sql", MESSAGE_CASES, ids=[c[0] for c in MESSAGE_CASES])
@pytest.mark.parametrize("where", ["sf0.01", "odd"])
def test_message_job_matches_sql(spark, sf001, odd_dir, name, job, sql, where):
    tables = sf001 if where == "sf0.01" else odd_dir
    got = rows_of_spark(job(spark, tables))
    want = rows_of_duck(duck_for(tables), sql)
    assert_same_rows(got, want)


STORAGE_CASES = [
    ("clean_jsonl_roundtrip", storage_jobs.clean_jsonl_roundtrip, storage_jobs.CLEAN_JSONL_ROUNDTRIP_SQL),
    ("parquet_roundtrip", storage_jobs.parquet_roundtrip, storage_jobs.PARQUET_ROUNDTRIP_SQL),
    ("write_partitioned_parquet", storage_jobs.write_partitioned_parquet, storage_jobs.WRITE_PARTITIONED_PARQUET_SQL),
    ("clean_trade_log", storage_jobs.clean_trade_log, storage_jobs.CLEAN_TRADE_LOG_SQL),
    ("trade_aggregates_report", storage_jobs.trade_aggregates_report, storage_jobs.TRADE_AGGREGATES_REPORT_SQL),
    ("parquet_conversion", storage_jobs.parquet_conversion, storage_jobs.PARQUET_CONVERSION_SQL),
]


@pytest.mark.parametrize("name,job,sql", STORAGE_CASES, ids=[c[0] for c in STORAGE_CASES])
@pytest.mark.parametrize("where", ["sf0.01", "odd"])
def test_storage_job_matches_sql(spark, sf001, odd_dir, name, job, sql, where):
    tables = sf001 if where == "sf0.01" else odd_dir
    got = rows_of_spark(job(spark, tables))
    want = rows_of_duck(duck_for(tables), sql)
    assert_same_rows(got, want)


def test_storage_footprint_counts_agree(spark, sf001):
    row = storage_jobs.storage_footprint(spark, sf001).collect()[0]
    assert row.jsonl_bytes > 0 and row.parquet_bytes > 0
    assert abs(row.ratio - row.jsonl_bytes / row.parquet_bytes) < 1e-12
    assert row.jsonl_bytes > row.parquet_bytes
