"""Alarms and repeats found in the frame stream: against SQL, and across a restart."""

from __future__ import annotations

import datetime as dt

import pytest

from tapeworks.plans import stream_jobs
from tapeworks.schemas import FRAME
from tapeworks.streaming import feed_watch, live
from tests.compare import assert_same_rows, rows_of_duck, rows_of_spark
from tests.conftest import duck_for

START = dt.datetime(2026, 4, 6, 12)


@pytest.mark.parametrize("where", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["silent_feed_alarms", "repeated_frames"])
def test_stream_result_matches_sql(spark, sf001, odd_dir, name, where):
    tables = sf001 if where == "sf0.01" else odd_dir
    rows = rows_of_spark(getattr(stream_jobs, name)(spark, tables))
    assert_same_rows(rows, rows_of_duck(duck_for(tables), getattr(stream_jobs, f"{name.upper()}_SQL")))


def frame(seq, feed, minutes, trade=None):
    """A made-up trade frame."""
    text = f'{{"s":"{feed.upper()}","t":{seq if trade is None else trade},"p":"1","q":"1","m":true,"T":1}}'
    return seq, feed, START + dt.timedelta(minutes=minutes), text


def watched_in_steps(spark, folder, steps, watch):
    """Rows that ``watch`` finds when frames land in several steps and the query stops in between."""
    for number, rows in enumerate(steps):
        spark.createDataFrame(rows, FRAME).coalesce(1).write.mode("append").parquet(f"{folder}/frames")
        frames = spark.readStream.schema(FRAME).parquet(f"{folder}/frames")
        live.run_to_parquet(watch(frames), f"{folder}/found", f"{folder}/checkpoint")
    return sorted(map(tuple, spark.read.parquet(f"{folder}/found").collect()))


def test_a_silence_gives_one_alarm_across_restarts(spark, tmp_path):
    markets = spark.createDataFrame([("A", "a", True), ("B", "b", True), ("C", "c", True), ("D", "d", False)], "symbol string, feed string, watched boolean")
    frames = [frame(1, "a", 0), frame(2, "b", 30), frame(3, "a", 50), frame(4, "a", 100), frame(5, "a", 155), frame(6, "b", 170), frame(7, "a", 230)]
    want = [("A", 155), ("B", 30), ("B", 170), ("C", 0)]
    for number, cuts in enumerate([[7], [4, 7], [1, 2, 3, 4, 5, 6, 7]]):
        steps = [frames[start:end] for start, end in zip([0, *cuts], cuts)]
        found = watched_in_steps(spark, f"{tmp_path}/{number}", steps, lambda stream: feed_watch.silent_feeds(stream, markets))
        assert [(s, (since - START).total_seconds() / 60) for s, since, _ in found] == want
        assert all(alarm - since == dt.timedelta(hours=1) for _, since, alarm in found)


def test_repeats_are_set_against_the_first_copy_across_restarts(spark, tmp_path):
    frames = [frame(1, "a", 0, 7), frame(2, "b", 1, 7), frame(3, "a", 10, 7), frame(4, "a", 60, 7), frame(5, "a", 61, 7), frame(6, "a", 62, 7)]
    want = [(3, "A", 7, 1, 600_000, True), (4, "A", 7, 1, 3_600_000, True), (6, "A", 7, 5, 60_000, True)]
    for number, cuts in enumerate([[6], [3, 6], [1, 2, 3, 4, 5, 6]]):
        steps = [frames[start:end] for start, end in zip([0, *cuts], cuts)]
        assert watched_in_steps(spark, f"{tmp_path}/{number}", steps, lambda stream: feed_watch.repeated_frames(stream, groups=3)) == want
