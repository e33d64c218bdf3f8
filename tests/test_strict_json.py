"""Texts that are not one JSON object are set aside, and numbers keep their written form."""

from __future__ import annotations

import subprocess
import sys

import pytest

from tapeworks.operators import incremental
from tapeworks.schemas import RAW_WITH_ARRIVAL
from tapeworks.session import run_folder
from tapeworks.sources import frames, trade_log

# Frames and lines below are made up for the test.
FRAME = '{"s":"AUSDT","t":4,"p":1.50,"q":"2","m":true,"T":1775433600000}'
LINE = '{"symbol":"AUSDT","trade_id":4,"price":1.50,"quantity":"2","is_buyer_maker":true,"timestamp":1775433600000,"collected_at":"x"}'
NOT_ONE_OBJECT = ["{0}{0}", "{0}}}", '{0}, {{"sym', "{0}] x", "[{0}]", "{0},0]", "{0} 5"]


def test_joined_and_trailing_text_is_no_record(spark):
    texts = [FRAME, f"  {FRAME} ", *[t.format(FRAME) for t in NOT_ONE_OBJECT]]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "seq long, value string").selectExpr("*", "timestamp_seconds(0) AS received_at")
    assert sorted(r.arrival for r in frames.decode_messages(rows).collect()) == [0, 1]

    lines = [LINE, *[t.format(LINE) for t in NOT_ONE_OBJECT], " "]
    log = spark.createDataFrame([(i, "f", t) for i, t in enumerate(lines)], "line_id long, file_name string, line string")
    assert [r.arrival for r in trade_log.scan_raw_jsonl(log).collect()] == [0]
    assert trade_log.quarantine_raw_lines(log).count() == len(NOT_ONE_OBJECT)
    assert {r.lines_present for r in trade_log.infer_schema(log).collect()} == {1}


@pytest.mark.parametrize("extra", ['"x":{"p":1.5}', '"x":"{\\"p\\":7}"', '"x":[{"p":9}]'])
def test_price_keeps_its_own_digits(spark, extra):
    text = '{"s":"A","t":4,"p":1.50,' + extra + "}"
    rows = spark.createDataFrame([(1, text)], "seq long, value string").selectExpr("*", "timestamp_seconds(0) AS received_at")
    assert frames.decode_messages(rows).first().price == "1.50"


def test_interrupted_merge_can_be_tried_again(spark, monkeypatch):
    make = lambda ids: spark.createDataFrame([(i, "AUSDT", i, "1.5", "2", True, 1775433600000 + i, "2026-04-06T00:00:01Z") for i in ids], RAW_WITH_ARRIVAL)
    root = run_folder(spark, "merge-test")
    incremental.start_clean_table(make(range(5)), root)

    def stop(*_):
        raise RuntimeError("stopped")

    monkeypatch.setattr(incremental.seen_ids, "add_ids", stop)
    with pytest.raises(RuntimeError):
        incremental.merge_slice(incremental.open_clean_table(spark, root), make(range(3, 9)))
    monkeypatch.undo()
    incremental.merge_slice(incremental.open_clean_table(spark, root), make(range(3, 9)))
    table = incremental.open_clean_table(spark, root)
    assert table.version == 1
    assert sorted(r.trade_id for r in table.trades(spark).collect()) == list(range(9))


PLAIN_SESSION = """
from pyspark.sql import SparkSession
from tapeworks.session import run_folder
from tapeworks.operators.ranking import with_global_position
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").getOrCreate()
assert spark.conf.get("spark.checkpoint.dir", None) is None
folder = run_folder(spark, "plain")
spark.range(5).checkpoint().write.parquet(folder)
assert run_folder(spark, "plain").rpartition("/")[0] == folder.rpartition("/")[0]
print("rows", with_global_position(spark.read.parquet(folder).orderBy("id"), "n").count())
"""


def test_jobs_write_without_a_configured_checkpoint_folder(tmp_path):
    import os

    env = os.environ | {"SPARK_CONF_DIR": str(tmp_path)}
    done = subprocess.run([sys.executable, "-c", PLAIN_SESSION], env=env, capture_output=True, text=True, timeout=300)
    assert "rows 5" in done.stdout, done.stderr[-2000:]
