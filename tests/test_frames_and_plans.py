"""Frame decoding cases, log-line scanning, and the shape of the physical plans."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from tapeworks.plans import tick_reports, trade_reports
from tapeworks.sources import frames, trade_log

RECEIVED = dt.datetime(2026, 4, 6, 10, 15, 3, 987654)

# Frames made up for the test, one per decode rule.
FRAMES = [
    ('{"e":"trade","E":9,"s":"BTCUSDT","t":1,"p":"1.5","q":"2","T":1780081741000,"m":false,"M":true}', "kept"),
    ('{"s":"BTCUSDT","t":"7"}', "malformed"),
    ("{bad", "malformed"),
    ("ping", "malformed"),
    ('{"result":null,"id":1}', "no_symbol"),
    ('{"s":"","t":2}', "empty_symbol"),
    ('{"s":"BTCUSDT","p":0.00449280}', "kept"),
    ('  {"s":"ETHUSDT","t":3,"T":4,"m":true}  ', "kept"),
    ('{"s":123,"t":1}', "malformed"),
    ('{"s":"X","m":"true"}', "malformed"),
    ('{"s":"X","t":1.0}', "malformed"),
    ('{"s":"X","t":99999999999999999999}', "malformed"),
    ('{"s":"X","p":{"v":1}}', "malformed"),
    ('["s","X"]', "malformed"),
    ('{"s":null}', "no_symbol"),
    ('{"code":-1,"msg":"канал перегружен; 接続を待機中"}', "no_symbol"),
]


@pytest.fixture(scope="module")
def frame_df(spark):
    rows = [(i, "x@trade", RECEIVED, v) for i, (v, _) in enumerate(FRAMES)]
    return spark.createDataFrame(rows, "seq bigint, feed string, received_at timestamp, value string").repartition(3)


def test_outcomes(frame_df):
    got = {r.outcome: r.frames for r in frames.decode_audit(frame_df).collect()}
    want = {}
    for _, outcome in FRAMES:
        want[outcome] = want.get(outcome, 0) + 1
    assert got == want


def test_kept_frames_keep_written_numbers_and_distinct_time_keys(frame_df):
    rows = {r.arrival: r for r in frames.decode_messages(frame_df).collect()}
    assert sorted(rows) == [0, 6, 7]
    assert rows[0].is_buyer_maker is False and rows[0].timestamp == 1780081741000 and rows[0].trade_id == 1
    assert rows[6].price == "0.00449280" and rows[6].trade_id is None
    assert rows[7].trade_id == 3 and rows[7].timestamp == 4
    assert rows[0].collected_at == "2026-04-06T10:15:03Z"


def test_merge_feeds_keeps_duplicates(spark, frame_df):
    merged = frames.merge_feeds([frame_df, frame_df])
    assert merged.count() == 2 * frames.decode_messages(frame_df).count()


def test_log_lines_scan_quarantine_and_blank_lines_cover_every_line(spark):
    # Log lines made up for the test: good, padded, torn, blank, wrong kind, extra key.
    lines = [
        '{"symbol":"A","trade_id":1,"price":"1.0","quantity":"2","is_buyer_maker":true,"timestamp":5,"collected_at":"x"}',
        '   {"symbol":"A","trade_id":2,"price":1.50,"is_buyer_maker":false,"timestamp":6,"collected_at":"x","note":"n"}  ',
        '{"symbol":"A","trade_id":3,"price":"1.0","quan',
        "   ",
        "",
        '{"symbol":"A","trade_id":"4"}',
        '{"symbol":"A","trade_id":5,"price":null}',
    ]
    df = spark.createDataFrame([(i, "f.jsonl", l) for i, l in enumerate(lines)], "line_id bigint, file_name string, line string")
    scanned = {r.arrival: r for r in trade_log.scan_raw_jsonl(df).collect()}
    quarantined = sorted(r.line_id for r in trade_log.quarantine_raw_lines(df).collect())
    assert sorted(scanned) == [0, 1, 6]
    assert scanned[1].price == "1.50" and scanned[1].quantity is None
    assert quarantined == [2, 5]
    schema = {r.column_name: (r.data_type, r.lines_present) for r in trade_log.infer_schema(df).collect()}
    assert schema["trade_id"] == ("string", 4)
    assert schema["price"] == ("string", 3)
    assert schema["timestamp"] == ("bigint", 2)
    assert schema["note"] == ("string", 1)
    assert schema["is_buyer_maker"] == ("boolean", 2)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_symbol_filter_reaches_the_scan(spark):
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR not set")
    tables = os.path.join(root, "sf0.01")
    plan = _plan(tick_reports.ohlcv_symbol(spark, tables, symbol="JUCOUSDT"))
    assert "PushedFilters: [IsNotNull(symbol), EqualTo(symbol,JUCOUSDT)]" in plan
    assert "HashAggregate" in plan and "SortAggregate" not in plan


def test_candles_and_open_close_are_hash_aggregates_without_python(spark):
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR not set")
    tables = os.path.join(root, "sf0.01")
    for df in (trade_reports.ohlcv_minute(spark, tables), trade_reports.symbol_open_close(spark, tables)):
        plan = _plan(df)
        assert "SortAggregate" not in plan
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_dedup_limits_rows_before_the_shuffle(spark):
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR not set")
    df = trade_reports.dedup_keep_first(spark, os.path.join(root, "sf0.01"))
    df._jdf.queryExecution().executedPlan()
    text = df._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )
    assert "Partial" in text and "WindowGroupLimit" in text


def test_scans_read_only_needed_columns(spark):
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR not set")
    plan = _plan(tick_reports.trade_share(spark, os.path.join(root, "sf0.01")))
    assert "ReadSchema: struct<symbol:string>" in plan


def test_import_report_types_columns_by_inference(spark):
    # Log lines made up for the test.
    lines = [
        '{"symbol":"A","trade_id":1,"price":"1.0","is_buyer_maker":true,"timestamp":5}',
        '{"symbol":"B","trade_id":2,"price":2.5,"is_buyer_maker":false,"timestamp":7}',
        "torn {",
    ]
    df = spark.createDataFrame([(i, "f", l) for i, l in enumerate(lines)], "line_id bigint, file_name string, line string")
    report = trade_log.import_report(df)
    assert [r.line_id for r in report.preview.collect()] == [0, 1]
    described = {r.column_name: r for r in report.describe.collect()}
    assert described["timestamp"].mean == 6.0 and described["timestamp"].q50 in ("5", "7")
    assert described["price"].min == "1.0" and described["price"].max == "2.5"
    assert {r.column_name: r.row_count for r in report.profile.collect()}["symbol"] == 2


def test_import_report_has_no_limit_on_keys(spark):
    # Log lines made up for the test: every line brings keys of its own.
    lines = ["{" + ",".join(f'"k{i}_{j}":{i}' for j in range(300)) + ',"all":' + f'"{i}"' + "}" for i in range(40)]
    df = spark.createDataFrame([(i, "f", l) for i, l in enumerate(lines)], "line_id bigint, file_name string, line string")
    report = trade_log.import_report(df)
    described = {r.column_name: r for r in report.describe.collect()}
    assert len(described) == report.profile.count() == 40 * 300 + 1
    assert (described["k7_3"]["count"], described["k7_3"].null_count, described["k7_3"].q50) == (1, 39, "7")
    assert (described["all"].min, described["all"].max, described["all"].mean) == ("0", "9", None)
    assert len(report.preview.columns) == 5 * 300 + 2


def test_log_files_are_numbered_in_file_then_line_order(spark, tmp_path):
    # Log files made up for the test: two days, the later one written first.
    folder = tmp_path / "log" / "collector-00"
    folder.mkdir(parents=True)
    (folder / "trades-2026-04-07.jsonl").write_text("".join(f'{{"n":{100 + i}}}\n' for i in range(500)))
    (folder / "trades-2026-04-06.jsonl").write_text("".join(f'{{"n":{i}}}\n' for i in range(700)))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    try:
        lines = trade_log.read_log_files(spark, str(tmp_path / "log")).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert [r.line_id for r in lines] == list(range(1, 1201))
    assert lines[0].file_name == "collector-00/trades-2026-04-06.jsonl"
    assert [r.line for r in lines[:700]] == [f'{{"n":{i}}}' for i in range(700)]
    assert [r.line for r in lines[700:]] == [f'{{"n":{100 + i}}}' for i in range(500)]


def test_collection_time_text_ignores_the_session_zone(spark):
    instants = [dt.datetime(2026, 4, 6, 23, 59, 59, 999000), dt.datetime(1969, 12, 31, 23, 0, 1), dt.datetime(2026, 3, 29, 1, 30, 0)]
    df = spark.createDataFrame([(t,) for t in instants], "t timestamp")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        got = [r[0] for r in df.select(frames.collection_time_text(df.t)).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    # The instants were created in the UTC session, so their UTC texts are fixed.
    assert got == ["2026-04-06T23:59:59Z", "1969-12-31T23:00:01Z", "2026-03-29T01:30:00Z"]


def test_a_repeated_key_keeps_its_last_value(spark):
    # A frame made up for the test, repeating two keys.
    df = spark.createDataFrame(
        [(1, "a@trade", RECEIVED, '{"s":"AAA","s":"BBB","t":1,"p":1.50,"p":2.0}')],
        "seq bigint, feed string, received_at timestamp, value string",
    )
    row = frames.decode_messages(df).collect()[0]
    assert (row.symbol, row.trade_id, row.price) == ("BBB", 1, "2.0")
    assert spark.conf.get("spark.sql.variant.allowDuplicateKeys") == "false"


def test_log_files_written_out_clean_like_the_stored_lines(spark, tmp_path):
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR not set")
    from pyspark.sql import functions as F

    from tapeworks.operators import cleaning
    from tapeworks.session import read_table

    stored = read_table(spark, os.path.join(root, "sf0.01"), "trade_lines")
    folder = tmp_path / "logs"
    # One text file per stored log file, lines in line_id order.
    for (name,) in stored.select("file_name").distinct().collect():
        path = folder / name
        path.parent.mkdir(parents=True, exist_ok=True)
        rows = stored.filter(F.col("file_name") == name).orderBy("line_id").select("line").collect()
        path.write_text("".join(r.line + "\n" for r in rows))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        from_files = trade_log.read_log_files(spark, str(folder))
        got = sorted(map(tuple, cleaning.clean_trades(trade_log.scan_raw_jsonl(from_files), sort=False).collect()))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    want = sorted(map(tuple, cleaning.clean_trades(trade_log.scan_raw_jsonl(stored), sort=False).collect()))
    assert got == want
