"""The command-line runner finds the jobs of the plans modules."""

from __future__ import annotations

from tapeworks.__main__ import jobs, main


def test_jobs_are_discovered_and_helpers_are_not():
    found = jobs()
    for name in ("symbol_turnover", "clean_trades", "decode_messages", "collect_trade_log", "parquet_roundtrip"):
        assert name in found
    for helper in ("raw_trades", "cleaned", "ticks", "busiest_symbol", "frames_stream"):
        assert helper not in found


def test_list_prints_one_line_per_job(capsys):
    assert main(["list"]) == 0
    lines = capsys.readouterr().out.strip().splitlines()
    assert len(lines) == len(jobs())
