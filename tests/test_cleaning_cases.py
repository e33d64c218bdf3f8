"""Cleaning, summaries and candles on twelve hand-built trades.

The rows are made up for the test; each one exercises one rule: an id shared
by two pairs, a replay with another price, ties within a millisecond, the
last millisecond of a minute, an out-of-order arrival, zero, null and
negative values, and a pair with a single price.
"""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from tapeworks.functions.labels import trade_side
from tapeworks.functions.parsing import decimal_text_to_double, rfc3339_to_timestamp
from tapeworks.operators import aggregates, candles, cleaning, distribution, profiling
from tapeworks.schemas import RAW_WITH_ARRIVAL

BASE_MS = 1780081740000  # 2026-05-29 19:09:00 UTC
STAMP = "2026-05-29T19:10:05Z"

# arrival, symbol, trade_id, price, quantity, is_buyer_maker, offset ms
TWELVE = [
    (1, "BTCUSDT", 1, "100.00", "2.0", False, 1000),
    (2, "BTCUSDT", 2, "104.00", "1.0", True, 1000),
    (3, "ETHUSDT", 1, "10.00", "50.0", True, 2000),
    (4, "BTCUSDT", 2, "999.00", "1.0", True, 3000),
    (5, "BTCUSDT", 4, "101.00", "3.0", False, 59999),
    (6, "BTCUSDT", 3, "98.00", "4.0", True, 30000),
    (7, "BTCUSDT", 5, "102.00", "1.0", False, 60000),
    (8, "ETHUSDT", 6, "0", "1.0", False, 61000),
    (9, "ETHUSDT", 6, "11.00", "1.0", False, 61000),
    (10, "ETHUSDT", 7, None, "1.0", False, 62000),
    (11, "ETHUSDT", 8, "12.00", "100.0", False, 63000),
    (12, "ETHUSDT", 9, "12.00", "-1.0", True, 64000),
]


@pytest.fixture(scope="module")
def raw(spark):
    rows = [(a, s, t, p, q, m, BASE_MS + off, STAMP) for a, s, t, p, q, m, off in TWELVE]
    # Spread the rows over several partitions: first-copy rules must not
    # depend on partition order.
    return spark.createDataFrame(rows, RAW_WITH_ARRIVAL).repartition(5)


def at(minute: int, second: int = 0, ms: int = 0) -> dt.datetime:
    return dt.datetime(2026, 5, 29, 19, minute, second, ms * 1000)


def test_step_counts_follow_the_fixed_order(raw):
    audit = {r.step: (r.rows_before, r.rows_removed, r.rows_after) for r in profiling.cleaning_audit(raw).collect()}
    assert audit == {"dedup": (12, 3, 9), "nulls": (9, 1, 8), "positive": (8, 2, 6)}


def test_clean_keeps_six_rows_in_time_order(raw):
    rows = cleaning.clean_trades(raw).collect()
    assert [(r.symbol, r.trade_id) for r in rows] == [
        ("BTCUSDT", 1),
        ("BTCUSDT", 2),
        ("BTCUSDT", 3),
        ("BTCUSDT", 4),
        ("BTCUSDT", 5),
        ("ETHUSDT", 8),
    ]
    # the replay of id 2 with price 999 came later and is gone
    assert rows[1].price == 104.0


def test_symbol_keyed_dedup_keeps_both_pairs_of_id_one(raw):
    audit = profiling.cleaning_audit(raw, keys=cleaning.SYMBOL_TRADE_KEY).collect()
    assert [r.rows_after for r in audit] == [10, 9, 7]


def test_summaries(raw):
    clean = cleaning.clean_trades(raw, sort=False)
    stats = {r.symbol: r for r in aggregates.symbol_stats(clean).collect()}
    assert stats["BTCUSDT"].trade_count == 5 and stats["BTCUSDT"].price_sum == 505.0
    assert stats["BTCUSDT"].avg_quantity == pytest.approx(2.2)
    turnover = aggregates.symbol_turnover(clean).collect()
    assert [(r.symbol, r.volume_usd) for r in turnover] == [("ETHUSDT", 1200.0), ("BTCUSDT", 1101.0)]
    sides = [(r.symbol, r.side, r.trade_count, r.total_quantity) for r in aggregates.side_stats(clean).collect()]
    assert sides == [("BTCUSDT", "buy", 3, 6.0), ("BTCUSDT", "sell", 2, 5.0), ("ETHUSDT", "buy", 1, 100.0)]


def test_candles_break_ties_by_trade_id_and_split_at_the_minute(raw):
    clean = cleaning.clean_trades(raw, sort=False)
    bars = [tuple(r) for r in candles.ohlcv(clean).collect()]
    assert bars == [
        ("BTCUSDT", at(9), 100.0, 104.0, 98.0, 101.0, 10.0, 4),
        ("BTCUSDT", at(10), 102.0, 102.0, 102.0, 102.0, 1.0, 1),
        ("ETHUSDT", at(10), 12.0, 12.0, 12.0, 12.0, 100.0, 1),
    ]
    for b in bars:
        assert b[4] <= b[2] <= b[3] and b[4] <= b[5] <= b[3]
    assert sum(b[7] for b in bars) == clean.count()


def test_histogram_bins(raw):
    clean = cleaning.clean_trades(raw, sort=False)
    hist = {(r.symbol, r.bin): r for r in distribution.price_histogram(clean, symbol_rows=10).collect()}
    assert sorted(k for k in hist if k[0] == "BTCUSDT") == [("BTCUSDT", b) for b in (0, 10, 15, 20, 29)]
    eth = hist[("ETHUSDT", 0)]
    assert eth.bin_low == eth.bin_high == 12.0 and eth.trades == 1


def test_describe_nearest_rank(raw):
    clean = cleaning.clean_trades(raw, sort=False)
    price = {r.column_name: r for r in distribution.describe_numeric(clean).collect()}["price"]
    assert price["count"] == 6
    assert price.mean == pytest.approx(86.1667, abs=1e-4)
    assert price.std == pytest.approx(36.3891, abs=1e-4)
    assert (price.q25, price.q50, price.q75) == (98.0, 101.0, 102.0)


def test_raw_describe_compares_text_as_text(raw):
    prof = {r.column_name: r for r in profiling.profile_describe(raw).collect()}
    assert prof["price"]["count"] == 11 and prof["price"].null_count == 1
    assert (prof["price"].min, prof["price"].max) == ("0", "999.00")
    assert prof["is_buyer_maker"].min == "false" and prof["is_buyer_maker"].max == "true"
    assert prof["trade_id"].q50 == "5"


def test_results_do_not_depend_on_partitioning(raw):
    one = sorted(tuple(r) for r in candles.ohlcv(cleaning.clean_trades(raw.coalesce(1), sort=False)).collect())
    many = sorted(tuple(r) for r in candles.ohlcv(cleaning.clean_trades(raw.repartition(7), sort=False)).collect())
    assert one == many


def test_typing_rules(spark):
    texts = [" 1.5 ", "1.5d", "NaN", "nan", "Infinity", "", "N/A", "3.9e+04", "-2", ".5", "1.", None, "0x10"]
    df = spark.createDataFrame([(t,) for t in texts], "price string")
    got = [r[0] for r in df.select(decimal_text_to_double("price")).collect()]

    assert got[0] == 1.5 and got[1] is None
    assert math.isnan(got[2]) and math.isnan(got[3])
    assert got[4] is None and got[5] is None and got[6] is None
    assert got[7] == 39000.0 and got[8] == -2.0 and got[9] == 0.5 and got[10] == 1.0
    assert got[11] is None and got[12] is None


def test_strict_typing_fails_on_bad_text(spark):
    df = spark.createDataFrame([("N/A",)], "price string")
    with pytest.raises(Exception):
        df.select(decimal_text_to_double("price", strict=True)).collect()


def test_collection_time_must_be_whole_seconds_utc(spark):
    texts = ["2026-04-06T10:15:03Z", "2026-04-06T10:15:03.5Z", "2026-04-06 10:15:03", "2026-13-06T10:15:03Z"]
    df = spark.createDataFrame([(t,) for t in texts], "c string")
    got = [r[0] for r in df.select(rfc3339_to_timestamp("c")).collect()]
    assert got[0] == dt.datetime(2026, 4, 6, 10, 15, 3) and got[1:] == [None, None, None]


def test_nan_is_kept_by_null_removal_and_passes_positivity(spark):
    rows = [(1, "X", 1, "NaN", "1", True, BASE_MS, STAMP), (2, "X", 2, "1", "NaN", None, BASE_MS, STAMP)]
    raw = spark.createDataFrame(rows, RAW_WITH_ARRIVAL)
    typed = cleaning.cast_trade_types(raw)
    assert cleaning.drop_null_trades(typed).count() == 1
    assert cleaning.filter_positive(typed).count() == 2
    sides = [r[0] for r in typed.orderBy("arrival").select(trade_side()).collect()]
    assert sides == ["sell", "buy"]


def test_empty_input(spark):
    raw = spark.createDataFrame([], RAW_WITH_ARRIVAL)
    assert cleaning.clean_trades(raw).count() == 0
    assert [r.rows_after for r in profiling.cleaning_audit(raw).collect()] == [0, 0, 0]
    desc = distribution.describe_numeric(cleaning.clean_trades(raw, sort=False)).collect()
    assert [(r.column_name, r["count"], r.mean, r.q50) for r in desc] == [("price", 0, None, None), ("quantity", 0, None, None)]
    nulls = profiling.profile_nulls(raw).collect()
    assert all(r.null_pct is None and r.null_count == 0 for r in nulls)


def test_single_value_has_no_std(spark):
    rows = [(1, "X", 1, "5", "1", True, BASE_MS, STAMP)]
    clean = cleaning.clean_trades(spark.createDataFrame(rows, RAW_WITH_ARRIVAL), sort=False)
    price = distribution.describe_numeric(clean).collect()[0]
    assert price["count"] == 1 and price.std is None and price.q25 == price.q75 == 5.0


def test_dollar_label(spark):
    from tapeworks.functions.labels import dollar_label

    df = spark.createDataFrame([(1234567.5,), (-2500.4,), (float("nan"),), (None,), (0.5,)], "v double")
    assert [r[0] for r in df.select(dollar_label("v")).collect()] == ["$1,234,568", "$-2,500", None, None, "$0"]


def test_jobs_pin_utc_whatever_the_session_zone(spark):
    import os

    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR not set")
    from tapeworks.plans import trade_reports

    tables = os.path.join(root, "sf0.001")
    want = sorted(tuple(r) for r in trade_reports.ohlcv_hourly(spark, tables).collect())
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        got = sorted(tuple(r) for r in trade_reports.ohlcv_hourly(spark, tables).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == want


def test_merging_slices_in_arrival_order_equals_cleaning_at_once(spark, raw):
    import tempfile

    from pyspark.sql import functions as F

    from tapeworks.operators import incremental

    root = tempfile.mkdtemp(prefix="clean-table-")
    table = incremental.start_clean_table(raw.filter(F.col("arrival") <= 3), f"{root}/t")
    table = incremental.merge_slice(table, raw.filter((F.col("arrival") > 3) & (F.col("arrival") <= 8)))
    table = incremental.merge_slice(table, raw.filter(F.col("arrival") > 8))
    got = sorted(tuple(r) for r in table.trades(spark).collect())
    want = sorted(tuple(r) for r in cleaning.clean_trades(raw, sort=False).collect())
    assert got == want
    # id 6 was first seen with a zero price (dropped); its valid later copy stays out
    assert 6 not in {r[1] for r in got}
    assert table.seen(spark).count() == raw.select("trade_id").distinct().count()


def test_rounding_is_half_away_from_zero_on_the_decimal_value(spark):
    from tapeworks.operators import aggregates

    # 2.5 and -2.5 are exact midpoints; 1.005 is stored just below its midpoint.
    ticks = spark.createDataFrame(
        [("A", 1, 2.5, 1.0), ("B", 2, -2.5, -1.0), ("C", 3, 1.005, 1.0)],
        "symbol string, trade_id bigint, price double, quantity double",
    ).withColumn("is_buyer_maker", F.lit(None).cast("boolean"))
    out = {r.symbol: r for r in aggregates.volume_comparison(ticks).collect()}
    assert out["A"].volume_usd == 2.5 and out["A"].label == "$2"
    assert out["B"].volume_usd == 2.5
    balance = {(r.symbol, r.side): r for r in aggregates.buy_sell_balance(ticks).collect()}
    assert balance[("C", "buy")].avg_price == 1.005


def test_whole_second_times_survive_the_cleaned_json_lines(spark, raw, tmp_path):
    from tapeworks.sources import files

    clean = cleaning.clean_trades(raw, sort=False)
    folder = str(tmp_path / "clean")
    files.write_clean_jsonl(clean, folder)
    text = "".join(p.read_text() for p in (tmp_path / "clean").glob("part-*"))
    assert '"timestamp":"2026-05-29 19:09:01.000"' in text and '"collected_at":"2026-05-29 19:10:05.000"' in text
    back = files.read_clean_jsonl(spark, folder)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, clean.collect()))
    # a reader also accepts times written without the millisecond part
    (tmp_path / "short").mkdir()
    (tmp_path / "short" / "part-0.json").write_text(
        '{"symbol":"X","trade_id":1,"price":1.0,"quantity":1.0,"is_buyer_maker":true,'
        '"timestamp":"2026-05-29 19:09:01","collected_at":"2026-05-29 19:10:05"}\n'
    )
    row = files.read_clean_jsonl(spark, str(tmp_path / "short")).collect()[0]
    assert row.timestamp == dt.datetime(2026, 5, 29, 19, 9, 1)


def test_existing_folders_are_never_replaced(spark, raw, tmp_path):
    from tapeworks.sources import files

    folder = str(tmp_path / "kept")
    files.write_parquet(raw, folder)
    with pytest.raises(Exception):
        files.write_parquet(raw, folder)
    assert spark.read.parquet(folder).count() == raw.count()


def test_calendar_buckets_are_utc_in_any_session_zone(spark):
    from tapeworks.functions.parsing import floor_to

    df = spark.createDataFrame([(dt.datetime(2026, 4, 5, 23, 30),), (dt.datetime(2026, 1, 1, 0, 15),)], "t timestamp")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        row = df.select(*[floor_to(u, "t").alias(u) for u in ("hour", "day", "week", "month", "year")]).collect()
        rows = [tuple(int(v.timestamp()) if v else None for v in r) for r in row]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    utc = dt.timezone.utc
    first = [dt.datetime(2026, 4, 5, 23, tzinfo=utc), dt.datetime(2026, 4, 5, tzinfo=utc),
             dt.datetime(2026, 3, 30, tzinfo=utc), dt.datetime(2026, 4, 1, tzinfo=utc), dt.datetime(2026, 1, 1, tzinfo=utc)]
    assert rows[0] == tuple(int(x.timestamp()) for x in first)
    assert rows[1][2] == int(dt.datetime(2025, 12, 29, tzinfo=utc).timestamp())
