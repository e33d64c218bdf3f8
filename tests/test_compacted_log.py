"""Compaction of the trade log: the same rows, fewer files, safe to stop at any point."""

from __future__ import annotations

import datetime as dt

import pytest

from tapeworks.schemas import RAW_WITH_ARRIVAL
from tapeworks.sources import compacted_log
from tapeworks.sources.compacted_log import CompactedLog, compact, read_log


def land(spark, folder, first, count, files=6):
    """Write made-up log rows, one day after every 40."""
    days = [f"2026-04-{6 + i // 40:02}T10:00:00Z" for i in range(first, first + count)]
    rows = [(i, "AUSDT" if i % 5 else None, i // 2, "1.50", None, i % 2 == 0, i, day) for i, day in zip(range(first, first + count), days)]
    rows += rows[:2]  # delivered twice
    frame = spark.createDataFrame(rows, RAW_WITH_ARRIVAL).repartition(files)
    frame.write.mode("append").option("ignoreNullFields", "false").json(folder)
    return rows


def stored(spark, log):
    return sorted(map(tuple, read_log(spark, log).drop("file").collect()), key=str)


@pytest.fixture
def log(tmp_path):
    return CompactedLog(f"{tmp_path}/landing", f"{tmp_path}/store")


def test_rows_stay_and_files_become_few(spark, log):
    rows = land(spark, log.landing_dir, 0, 100)
    assert stored(spark, log) == sorted(rows, key=str)
    assert compact(spark, log) == 6
    assert stored(spark, log) == sorted(rows, key=str)
    days = {r.log_date: r for r in compacted_log.days(spark, log).collect()}
    assert [days[dt.date(2026, 4, d)].files_after for d in (6, 7, 8)] == [1, 1, 1]
    assert sum(r.trades for r in days.values()) == len(rows)
    assert days[dt.date(2026, 4, 7)].first_arrival == 40 and days[dt.date(2026, 4, 7)].last_arrival == 79


def test_a_second_run_changes_nothing_and_a_later_one_takes_new_files(spark, log):
    rows = land(spark, log.landing_dir, 0, 50)
    compact(spark, log)
    files = {r.file for r in read_log(spark, log).select("file").distinct().collect()}
    assert compact(spark, log) == 0
    assert {r.file for r in read_log(spark, log).select("file").distinct().collect()} == files
    rows += land(spark, log.landing_dir, 50, 30, files=3)
    assert stored(spark, log) == sorted(rows, key=str)
    assert compact(spark, log) == 3
    assert stored(spark, log) == sorted(rows, key=str)


def test_a_run_stopped_before_its_commit_leaves_the_log_whole(spark, log, monkeypatch):
    rows = land(spark, log.landing_dir, 0, 50)

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as stopped:
        stopped.setattr(compacted_log, "commit", stop)
        with pytest.raises(KeyboardInterrupt):
            compact(spark, log)
    assert stored(spark, log) == sorted(rows, key=str)
    assert compact(spark, log) == 6
    assert stored(spark, log) == sorted(rows, key=str)


def test_differing_rows_are_never_committed(spark, log, monkeypatch):
    rows = land(spark, log.landing_dir, 0, 50)
    write = compacted_log._write_days
    monkeypatch.setattr(compacted_log, "_write_days", lambda old, *rest: write(old.withColumn("price", old["quantity"]), *rest))
    with pytest.raises(RuntimeError, match="differ"):
        compact(spark, log)
    assert stored(spark, log) == sorted(rows, key=str)


def test_large_days_are_cut_into_files_of_the_size_wanted(spark, log):
    land(spark, log.landing_dir, 0, 40, files=8)
    compact(spark, log, file_bytes=1000)
    day = compacted_log.days(spark, log).collect()[0]
    assert 1 < day.files_after <= day.files_before
