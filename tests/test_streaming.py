"""The collector stream against the batch decode, across a stop and restart."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from tapeworks.plans import stream_jobs
from tapeworks.sources import frames
from tapeworks.streaming import collector, live
from tests.compare import assert_same_rows, rows_of_duck, rows_of_spark
from tests.conftest import duck_for

T0 = dt.datetime(2026, 4, 6, 10, 0, 0)


def _frames(spark, start: int, n: int):
    # Frames made up for the test: mostly trades of two pairs, one watched,
    # with a control reply and a repeated delivery mixed in.
    rows = []
    for i in range(start, start + n):
        sym = "AAAUSDT" if i % 3 else "bbbusdt"
        value = (
            f'{{"e":"trade","E":1,"s":"{sym}","t":{i},"p":"{10 + i % 7}.50000000",'
            f'"q":"1.00000000","T":{1775469600000 + i * 1000},"m":{"true" if i % 2 else "false"},"M":true}}'
        )
        if i % 10 == 0:
            value = '{"result":null,"id":%d}' % i
        rows.append((i, f"{sym.lower()}@trade", T0 + dt.timedelta(seconds=i), value))
    rows.append((start + n, "aaausdt@trade", T0 + dt.timedelta(seconds=start + n), rows[1][3]))
    return spark.createDataFrame(rows, "seq bigint, feed string, received_at timestamp, value string")


def _markets(spark):
    return spark.createDataFrame(
        [("AAAUSDT", True), ("BBBUSDT", True), ("CCCUSDT", False)], "symbol string, watched boolean"
    )


def test_restart_resumes_without_loss_or_duplicates(spark):
    root = tempfile.mkdtemp(prefix="collector-test-")
    landing = f"{root}/landing"
    first, second = _frames(spark, 0, 40), _frames(spark, 100, 40)
    first.write.mode("append").parquet(landing)
    run = collector.CollectorRun(f"{root}/log", f"{root}/ck", f"{root}/counts")
    markets = _markets(spark)

    collector.run_collector(spark, collector.frame_stream(spark, landing), markets, run)
    after_first = collector.read_log(spark, run).count()
    second.write.mode("append").parquet(landing)
    collector.run_collector(spark, collector.frame_stream(spark, landing), markets, run)
    # A third start with nothing new appends nothing.
    collector.run_collector(spark, collector.frame_stream(spark, landing), markets, run)

    log = collector.read_log(spark, run)
    batch = collector.trade_log_rows(first.unionByName(second), markets)
    assert log.count() == batch.count() > after_first > 0
    assert log.exceptAll(batch).count() == 0 and batch.exceptAll(log).count() == 0
    assert log.select("arrival").distinct().count() == log.count()

    counts = collector.batch_counts(spark, run).collect()
    assert [r.batch_id for r in counts] == list(range(len(counts)))
    assert counts[-1].total_written == log.count()
    assert all(r.rows_written >= 0 for r in counts)


def test_lower_case_symbols_of_watched_pairs_are_kept_as_written(spark):
    rows = collector.trade_log_rows(_frames(spark, 0, 12), _markets(spark)).collect()
    assert {r.symbol for r in rows} == {"AAAUSDT", "bbbusdt"}


def test_running_totals_equal_the_batch_aggregate(spark):
    root = tempfile.mkdtemp(prefix="totals-test-")
    landing = f"{root}/landing"
    data = _frames(spark, 0, 60)
    data.write.parquet(landing)
    got = live.run_symbol_totals(spark, collector.frame_stream(spark, landing), f"{root}/totals", f"{root}/ck")
    want = live.symbol_totals(frames.decode_messages(data))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_stream_dedup_drops_repeated_deliveries(spark):
    root = tempfile.mkdtemp(prefix="dedup-test-")
    landing = f"{root}/landing"
    data = _frames(spark, 0, 30)
    data.write.parquet(landing)
    trades = live.typed_stream_trades(frames.decode_messages(collector.frame_stream(spark, landing)))
    live.run_to_parquet(live.dedup_trades(trades), f"{root}/out", f"{root}/ck")
    out = spark.read.parquet(f"{root}/out")
    assert out.count() == out.select("symbol", "trade_id").distinct().count()
    assert out.count() == live.typed_stream_trades(frames.decode_messages(data)).dropDuplicates(["symbol", "trade_id"]).count()


def test_long_running_collector_drains_before_stopping(spark):
    root = tempfile.mkdtemp(prefix="collector-live-")
    landing = f"{root}/landing"
    data = _frames(spark, 0, 30)
    data.write.parquet(landing)
    run = collector.CollectorRun(f"{root}/log", f"{root}/ck", f"{root}/counts")
    query = collector.start_collector(spark, collector.frame_stream(spark, landing), _markets(spark), run, every="1 second")
    query.processAllAvailable()
    query.stop()
    run.recorder.join()
    assert collector.read_log(spark, run).count() == collector.trade_log_rows(data, _markets(spark)).count()
    assert collector.batch_counts(spark, run).collect()[-1].total_written == collector.read_log(spark, run).count()


def test_live_candles_equal_batch_candles_for_closed_minutes(spark):
    import os

    import pytest
    from pyspark.sql import functions as F

    from tapeworks.plans import stream_jobs
    from tapeworks.session import read_table

    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR not set")
    tables = os.path.join(root, "sf0.01")
    live_rows = stream_jobs.live_candles_stream(spark, tables)
    markets = read_table(spark, tables, "markets")
    trades = live.typed_stream_trades(collector.trade_log_rows(read_table(spark, tables, "wire_messages"), markets))
    unique = trades.dropDuplicates(["symbol", "trade_id"])
    from tapeworks.operators import candles

    batch = candles.ohlcv(unique.withColumnRenamed("event_time", "timestamp"), unit="minute")
    got = {(r.symbol, r.minute): tuple(r)[2:] for r in live_rows.collect()}
    want = {(r.symbol, r.minute): tuple(r)[2:] for r in batch.collect()}
    assert got, "the stream closed no minute"
    # Sums may differ in the last bit with the order of addition.
    for k, v in got.items():
        assert want[k] == pytest.approx(v, rel=1e-12), k
    # Every minute that ended before the watermark (latest trade time less the delay) was emitted.
    latest = unique.agg(F.max("event_time")).first()[0]
    import datetime as dt

    closed = {k for k in want if k[1] + dt.timedelta(minutes=1) <= latest - dt.timedelta(hours=7)}
    assert closed <= set(got)


def test_every_batch_of_a_long_drain_is_counted(spark):
    root = tempfile.mkdtemp(prefix="collector-long-")
    data = _frames(spark, 0, 260)
    data.repartition(130, "seq").write.option("maxRecordsPerFile", 2).parquet(f"{root}/landing")
    run = collector.CollectorRun(f"{root}/log", f"{root}/ck", f"{root}/counts")
    frames_in = collector.frame_stream(spark, f"{root}/landing", max_files_per_trigger=1)
    collector.run_collector(spark, frames_in, _markets(spark), run)
    counts = collector.batch_counts(spark, run).collect()
    assert len(counts) >= 110 and [r.batch_id for r in counts] == list(range(len(counts)))
    assert counts[-1].total_written == collector.read_log(spark, run).count() > 0


@pytest.mark.parametrize("where", ["sf0.01", "odd"])
def test_price_alerts_match_sql(spark, sf001, odd_dir, where):
    tables = sf001 if where == "sf0.01" else odd_dir
    rows = rows_of_spark(stream_jobs.stream_price_alerts(spark, tables))
    assert_same_rows(rows, rows_of_duck(duck_for(tables), stream_jobs.STREAM_PRICE_ALERTS_SQL))
