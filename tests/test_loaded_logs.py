"""Loading log files into the trade store: each once, whole or not at all, every line accounted for."""

from __future__ import annotations

import json

import pytest

from tapeworks.operators import seen_ids
from tapeworks.plans import storage_jobs
from tapeworks.sources import loaded_logs
from tests.compare import assert_same_rows, rows_of_duck, rows_of_spark
from tests.conftest import duck_for


@pytest.mark.parametrize("where", ["sf0.01", "odd"])
def test_accounts_match_sql(spark, sf001, odd_dir, where):
    tables = sf001 if where == "sf0.01" else odd_dir
    rows = rows_of_spark(storage_jobs.load_daily_logs(spark, tables))
    assert_same_rows(rows, rows_of_duck(duck_for(tables), storage_jobs.LOAD_DAILY_LOGS_SQL))


def record(trade_id, price="1.5"):
    """A made-up log line."""
    return json.dumps(
        {"symbol": "AUSDT", "trade_id": trade_id, "price": price, "quantity": "2", "is_buyer_maker": True, "timestamp": 1775433600000, "collected_at": "2026-04-06T00:00:01Z"}
    )


#: Lines of the files in the order in which they arrive; "late" begins before "early" ends.
FILES = {
    "early": [(1, record(1)), (2, record(2, "0")), (3, " \t"), (9, record(5)), (10, record(None))],
    "late": [(4, record(5, "7")), (5, record(2)), (6, "{torn"), (7, record(1 << 40)), (8, record(None))],
    "blank": [(20, "")],
    "last": [(30, record(1)), (31, record(6)), (32, record(6, "9"))],
}
#: lines, blank, malformed, repeated, invalid, loaded
ACCOUNTS = {"early": (5, 1, 0, 0, 2, 2), "late": (5, 0, 1, 3, 0, 1), "blank": (1, 1, 0, 0, 0, 0), "last": (3, 0, 0, 2, 0, 1)}


def lines_of(spark, names):
    rows = [(i, name, line) for name in names for i, line in FILES[name]]
    return spark.createDataFrame(rows, "line_id long, file_name string, line string")


def accounts(spark, store):
    return {r.file_name: tuple(r)[1:] for r in loaded_logs.loaded_files(spark, store).drop("run").collect()}


def prices(spark, store):
    return {r.trade_id: r.price for r in loaded_logs.stored_trades(spark, store).collect()}


def test_one_run_or_many_give_the_same_store(spark, tmp_path):
    together, apart = f"{tmp_path}/together", f"{tmp_path}/apart"
    assert loaded_logs.load_new_files(lines_of(spark, FILES), together) == 4
    for n in range(1, 5):
        assert loaded_logs.load_new_files(lines_of(spark, list(FILES)[:n]), apart) == 1
    for store in (together, apart):
        assert accounts(spark, store) == ACCOUNTS
        assert prices(spark, store) == {1: 1.5, 5: 1.5, 1 << 40: 1.5, 6: 1.5}
        assert [tuple(r) for r in loaded_logs.quarantined_lines(spark, store).collect()] == [(6, "late", "{torn")]
        assert loaded_logs.load_new_files(lines_of(spark, FILES), store) == 0


@pytest.mark.parametrize("step", ["commit", "_account"])
def test_a_run_that_stops_early_leaves_nothing_behind_that_counts(spark, tmp_path, monkeypatch, step):
    store = f"{tmp_path}/store"
    loaded_logs.load_new_files(lines_of(spark, ["early"]), store)
    before = prices(spark, store)

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as stopped:
        stopped.setattr(loaded_logs, step, stop)
        with pytest.raises(KeyboardInterrupt):
            loaded_logs.load_new_files(lines_of(spark, FILES), store)
    assert prices(spark, store) == before and set(accounts(spark, store)) == {"early"}
    assert loaded_logs.load_new_files(lines_of(spark, FILES), store) == 3
    assert accounts(spark, store) == ACCOUNTS


def test_an_empty_log_loads_nothing(spark, tmp_path):
    store = f"{tmp_path}/store"
    assert loaded_logs.load_new_files(lines_of(spark, ["early"]).limit(0), store) == 0
    assert accounts(spark, store) == {} and prices(spark, store) == {}


def test_only_the_ranges_of_new_ids_are_read(spark, tmp_path, capsys):
    index = f"{tmp_path}/ids"
    ids = [None, -5, 3, 1 << 25, (1 << 25) + 1, 1 << 50]
    old = spark.createDataFrame([(i,) for i in ids], "trade_id long")
    seen_ids.add_ids(old, index, "first")
    seen_ids.add_ids(spark.createDataFrame([(7,)], "trade_id long"), index, "unfinished")
    new = spark.createDataFrame([(None,), (1 << 25,), (7,), (4,)], "trade_id long")
    ranges = seen_ids.ranges_of(new)
    assert sorted(r.trade_id for r in seen_ids.without_seen(new, index, ["first"], ranges).collect()) == [4, 7]
    near = seen_ids.ids_in_ranges(spark, index, ["first"], seen_ids.ranges_of(new.where("trade_id = 4")))
    assert near.count() < len(ids)
    near.explain("formatted")
    assert "id_range" in capsys.readouterr().out.split("PartitionFilters")[1].split("\n")[0]
