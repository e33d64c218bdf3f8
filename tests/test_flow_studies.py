"""Studies of trades in time order against SQL and sequential restatements."""

from __future__ import annotations

import datetime as dt

import pytest

from tapeworks.operators import candle_store, slices, trade_flow
from tapeworks.plans import flow_studies as studies
from tapeworks.plans.trade_reports import OHLCV_MINUTE_SQL, cleaned
from tests.compare import assert_same_rows, rows_of_duck, rows_of_spark
from tests.conftest import duck_for

START = dt.datetime(2026, 4, 6, 12)
TRADE = "symbol string, trade_id long, price double, quantity double, is_buyer_maker boolean, timestamp timestamp, collected_at timestamp"


def trades_at(spark, rows):
    """Trades (symbol, id, seconds, price, quantity)."""
    full = [(s, i, p, float(q), i % 2 == 0, START + dt.timedelta(seconds=at), START) for s, i, at, p, q in rows]
    return spark.createDataFrame(full, TRADE)


@pytest.mark.parametrize("where", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["reference_prices", "volume_bars", "trade_bursts"])
def test_study_matches_sql(spark, sf001, odd_dir, name, where):
    tables = sf001 if where == "sf0.01" else odd_dir
    rows = rows_of_spark(getattr(studies, name)(spark, tables))
    assert_same_rows(rows, rows_of_duck(duck_for(tables), getattr(studies, f"{name.upper()}_SQL")))


def test_groups_cut_into_slices_keep_their_order_and_sums(spark):
    rows = [("hot", i, i % 7) for i in range(500)] + [("cold", 3, 1), ("cold", 9, 2)]
    sliced = slices.in_slices(spark.createDataFrame(rows, "g string, n long, v long"), ["g"], ["n"], partitions=7)
    assert sliced.where("g = 'hot'").select(slices.SLICE).distinct().count() > 3
    before = {(r.g, r.n): r.p for r in slices.with_previous(sliced, ["g"], ["n"], ["v"], "p").collect()}
    summed = {(r.g, r.n): r.s for r in slices.with_running_sum(sliced, ["g"], ["n"], "v", "s").collect()}
    for group in ("hot", "cold"):
        last, total = None, 0
        for _, n, v in sorted(r for r in rows if r[0] == group):
            assert before[group, n] == last and summed[group, n] == total
            last, total = (n, v), total + v


def test_reference_price_at_ties_and_before_the_first(spark):
    nan = float("nan")
    rows = [("A", 1, 5, 1.0, 1), ("R", 2, 6, 10.0, 1), ("R", 9, 7, 12.0, 1), ("R", 4, 7, 11.0, 1), ("A", 3, 7, 2.0, 1), ("R", 8, 8, nan, 1), ("A", 7, 9, 3.0, 1), ("R", 10, 10, 13.0, 1)]
    found = trade_flow.reference_prices(trades_at(spark, rows))
    assert {r.trade_id: r.reference_price for r in found.collect()} == {1: None, 2: 10.0, 9: 12.0, 4: 12.0, 3: 12.0, 8: 12.0, 7: 12.0, 10: 13.0}
    assert {r.reference_price for r in trade_flow.reference_prices(trades_at(spark, rows), "none").collect()} == {None}


def test_a_trade_that_fills_a_volume_bar_belongs_to_it_whole(spark):
    rows = [("A", i, i, 1.0 * i, q) for i, q in enumerate([0.6, 0.3, 0.1, 2.5, 0.1, 0.000000001], 1)]
    bars = trade_flow.volume_bars(trades_at(spark, rows), bar_volume=1).collect()
    assert sorted((r.bar, r.trades, r.open, r.close) for r in bars) == [(0, 3, 1.0, 3.0), (1, 1, 4.0, 4.0), (3, 1, 5.0, 5.0)]


def test_a_pause_of_exactly_the_limit_does_not_end_a_burst(spark):
    rows = [("A", 1, 0, 1.0, 1), ("A", 2, 60, 2.0, 1), ("A", 3, 120.001, 3.0, 1), ("B", 4, 30, 9.0, 1)]
    found = trade_flow.trade_bursts(trades_at(spark, rows)).collect()
    assert sorted((r.symbol, r.trades, r.first_price, r.last_price) for r in found) == [("A", 1, 3.0, 3.0), ("A", 2, 1.0, 2.0), ("B", 1, 9.0, 9.0)]


def test_no_trades_give_no_rows(spark):
    none = trades_at(spark, [])
    for study in (trade_flow.reference_prices, trade_flow.volume_bars, trade_flow.trade_bursts):
        assert study(none).count() == 0


@pytest.mark.parametrize("where", ["sf0.01", "odd"])
def test_stored_summaries_give_quartiles_within_one_percent_of_ranks(spark, sf001, odd_dir, where, tmp_path):
    tables = sf001 if where == "sf0.01" else odd_dir
    got = {(r.symbol, r.day): r for r in studies.price_quantile_store(spark, tables, f"{tmp_path}/store").collect()}
    prices = {}
    for r in cleaned(spark, tables).where("NOT isnan(price)").collect():
        prices.setdefault((r.symbol, r.timestamp.date()), []).append(r.price)
    assert set(got) == set(prices)
    for (symbol, day), row in got.items():
        week = [p for back in range(7) for p in prices.get((symbol, day - dt.timedelta(days=back)), [])]
        assert row.trades == len(week)
        assert min(week) <= row.p25 <= row.p50 <= row.p75 <= max(week)
        for q, value in ((0.25, row.p25), (0.5, row.p50), (0.75, row.p75)):
            assert sum(p < value for p in week) <= (q + 0.01) * len(week) + 1e-6
            assert sum(p > value for p in week) <= (1 - q + 0.01) * len(week) + 1e-6


@pytest.mark.parametrize("where", ["sf0.01", "odd"])
def test_corrected_candles_match_sql_and_leave_the_store_complete(spark, sf001, odd_dir, where, tmp_path):
    tables = sf001 if where == "sf0.01" else odd_dir
    store = f"{tmp_path}/candles"
    rows = rows_of_spark(studies.candle_corrections(spark, tables, store))
    assert_same_rows(rows, rows_of_duck(duck_for(tables), studies.CANDLE_CORRECTIONS_SQL))
    ended = rows_of_spark(candle_store.current_candles(spark, store).select("symbol", "minute", *candle_store.VALUES))
    assert_same_rows(ended, rows_of_duck(duck_for(tables), OHLCV_MINUTE_SQL))


def test_each_correction_builds_on_the_one_before(spark, tmp_path):
    store = f"{tmp_path}/candles"
    rows = [("A", 5, 30, 5.0, 1), ("A", 4, 20, 4.0, 1), ("B", 9, 0, 1.0, 2), ("A", 8, 50, 9.0, 1), ("A", 1, 0, 1.0, 1), ("C", 2, 0, 2.0, 3)]
    candle_store.publish(candle_store.candles_of(trades_at(spark, rows[:3])), store)
    candle_store.correct(candle_store.candles_of(trades_at(spark, rows[3:4])), store)
    candle_store.correct(candle_store.candles_of(trades_at(spark, rows[4:])), store)
    ended = {r.symbol: (r.open, r.high, r.low, r.close, r.volume, r.trades) for r in candle_store.current_candles(spark, store).collect()}
    assert ended == {"A": (1.0, 9.0, 1.0, 9.0, 4.0, 4), "B": (1.0, 1.0, 1.0, 1.0, 2.0, 1), "C": (2.0, 2.0, 2.0, 2.0, 3.0, 1)}
    shown = {r.symbol: (r.published_close, r.published_volume, r.published_trades, r.close) for r in candle_store.corrections(spark, store).collect()}
    assert shown == {"A": (5.0, 2.0, 2, 9.0), "C": (None, None, 0, 2.0)}
