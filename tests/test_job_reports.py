"""The side reports that the composite jobs produce next to their main result."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tapeworks.plans import message_jobs, storage_jobs, tick_reports
from tapeworks.session import read_table, run_folder
from tapeworks.sources import trade_log


@pytest.fixture(scope="module")
def tables():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR not set")
    return os.path.join(root, "sf0.001")


def test_clean_log_reports(spark, tables):
    lines = read_table(spark, tables, "trade_lines")
    run = storage_jobs.clean_log(lines, run_folder(spark, "clean-log-test"))
    rows = run.rows.count()
    steps = run.steps.collect()
    assert [s.step for s in steps] == ["dedup", "nulls", "positive"]
    assert steps[0].rows_before == trade_log.scan_raw_jsonl(lines).count()
    assert steps[-1].rows_after == rows
    assert sum(r.len for r in run.per_symbol.collect()) == rows
    preview = run.preview.collect()
    assert len(preview) == min(5, rows)
    assert [tuple(r) for r in preview] == [tuple(r) for r in run.rows.limit(5).collect()]

    aggregates = storage_jobs.aggregate_clean_log(run.rows)
    assert aggregates.candle_count() == aggregates.candles.count() > 0
    assert sum(r.trade_count for r in aggregates.by_symbol.collect()) == rows
    assert sum(r.trade_count for r in aggregates.by_side.collect()) == rows

    conversion = storage_jobs.convert_clean_log(spark, run.folder, run.folder + "-pq")
    footprint = conversion.footprint.collect()[0]
    assert footprint.jsonl_bytes > footprint.parquet_bytes > 0
    check = conversion.check.collect()[0]
    assert (check.row_count, check.missing_rows, check.extra_rows) == (rows, 0, 0)


def test_sql_report_set_and_chart_data(spark, tables):
    trades = tick_reports.ticks(spark, tables)
    symbol = tick_reports.busiest_symbol(spark, tables)
    reports = tick_reports.run_sql_reports(spark, trades, symbol)
    assert reports.turnover.count() > 0 and reports.buy_sell.count() > 0
    assert sum(r.trades for r in reports.candles.collect()) == trades.filter(trades.symbol == symbol).count()

    markets = read_table(spark, tables, "markets")
    charts = tick_reports.chart_data(trades, markets, symbol_rows=1000)
    shares = [r.share for r in charts.volume.collect()]
    assert abs(sum(shares) - 1.0) < 1e-9 and all(s > 0 for s in shares)
    watched = {r.symbol for r in markets.filter(markets.watched).collect()}
    assert {r.symbol for r in charts.candles.collect()} <= watched
    priced = trades.filter(trades.price.isNotNull() & ~F.isnan("price"))
    assert sum(r.trades for r in charts.histograms.collect()) == priced.count()


def test_log_scan_counts_quarantine(spark, tables):
    lines = read_table(spark, tables, "trade_lines")
    scan = trade_log.scan_with_quarantine(lines, run_folder(spark, "scan-test"))
    blank = lines.filter(lines.line.rlike(r"^\s*$")).count()
    assert scan.records.count() + scan.quarantined_count() + blank == lines.count()


@pytest.mark.parametrize(
    ("job", "reports"),
    [
        (storage_jobs.clean_trade_log, {"steps", "per_symbol", "preview"}),
        (storage_jobs.trade_aggregates_report, {"by_symbol", "by_side", "candle_count"}),
        (storage_jobs.parquet_conversion, {"footprint", "check"}),
        (message_jobs.scan_raw_jsonl, {"quarantined", "quarantined_count"}),
        (message_jobs.raw_import_profile, {"preview", "describe"}),
        (tick_reports.sql_trade_reports, {"buy_sell", "candles"}),
        (tick_reports.chart_datasets, {"candles", "histograms"}),
    ],
)
def test_jobs_write_their_side_reports(spark, tables, job, reports):
    folder = run_folder(spark, "reports-test")
    rows = job(spark, tables, reports_dir=folder).count()
    stored = {name: spark.read.parquet(f"{folder}/{name}").collect() for name in reports}
    assert rows > 0 and all(stored[name] for name in reports - {"quarantined"})
    if "candle_count" in reports:
        assert stored["candle_count"][0].candles == rows
        assert sum(r.trade_count for r in stored["by_side"]) == sum(r.trade_count for r in stored["by_symbol"])
    if "quarantined_count" in reports:
        assert stored["quarantined_count"][0].lines == len(stored["quarantined"])
    if "steps" in reports:
        assert stored["steps"][-1].rows_after == rows == sum(r.len for r in stored["per_symbol"])
    if "check" in reports:
        assert (stored["check"][0].missing_rows, stored["check"][0].extra_rows) == (0, 0)
