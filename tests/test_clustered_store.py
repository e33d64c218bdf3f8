"""The clustered store returns every trade and lets reads of a pair or an hour skip most blocks."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from tapeworks.plans import flow_studies
from tapeworks.plans.trade_reports import cleaned
from tapeworks.sources import clustered_store


@pytest.mark.parametrize("where", ["sf0.01", "odd"])
def test_reads_find_all_trades_in_few_blocks(spark, sf001, odd_dir, where, tmp_path):
    tables = sf001 if where == "sf0.01" else odd_dir
    store = f"{tmp_path}/store"
    costs = flow_studies.clustered_trade_store(spark, tables, store).collect()
    trades = cleaned(spark, tables).cache()
    assert clustered_store.read_clustered(spark, store).exceptAll(trades).count() == 0
    rows = trades.select("symbol", "timestamp").collect()
    want = Counter(("symbol", r.symbol) for r in rows) + Counter(("hour", r.timestamp.strftime("%Y-%m-%d %H")) for r in rows)
    assert {(r.read_by, r.value): r.trades for r in costs} == want
    assert all(1 <= r.blocks_read <= r.blocks for r in costs)
    for read_by in ("symbol", "hour"):
        read = [r.blocks_read / r.blocks for r in costs if r.read_by == read_by]
        assert sum(read) / len(read) <= 0.5
    pair = max(costs, key=lambda r: (r.read_by == "symbol", r.trades)).value
    start = dt.datetime(2026, 4, 7, 10)
    found = clustered_store.read_clustered(spark, store, pair, start, start + dt.timedelta(hours=20))
    assert found.count() == sum(r.symbol == pair and start <= r.timestamp < start + dt.timedelta(hours=20) for r in rows)


def test_a_store_of_one_busy_pair_is_cut_by_time(spark, tmp_path):
    rows = [("BUSY" if i % 10 else f"P{i:04}", dt.datetime(2026, 4, 6) + dt.timedelta(minutes=i)) for i in range(3000)]
    clustered_store.write_clustered(spark.createDataFrame(rows, "symbol string, timestamp timestamp"), f"{tmp_path}/store")
    sizes = spark.read.parquet(f"{tmp_path}/store/trades").groupBy("block").count().collect()
    assert len(sizes) >= 16 and max(r["count"] for r in sizes) < 300
    clustered_store.write_clustered(spark.createDataFrame([], "symbol string, timestamp timestamp"), f"{tmp_path}/none")
    assert clustered_store.read_clustered(spark, f"{tmp_path}/none").count() == clustered_store.read_costs(spark, f"{tmp_path}/none").count() == 0
