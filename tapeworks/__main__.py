"""Run one job from the command line.

    python -m tapeworks list
    python -m tapeworks <job> <tables_dir> [--show N] [--out FOLDER] [--format parquet|json]

``<job>`` is any job of ``tapeworks.plans`` (a function of a session and the
folder of stored tables).  ``--show`` prints the first N rows; ``--out``
writes the whole result to a new folder.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from tapeworks.plans import market_studies, message_jobs, storage_jobs, stream_jobs, tick_reports, trade_reports

MODULES = (trade_reports, tick_reports, market_studies, message_jobs, storage_jobs, stream_jobs)
HELPERS = {"raw_trades", "cleaned", "ticks", "wire_messages", "trade_lines", "frames_stream", "new_run", "busiest_symbol", "watched_markets"}


def jobs() -> dict:
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_") or name in HELPERS:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tapeworks")
    parser.add_argument("job")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--out")
    parser.add_argument("--format", default="parquet", choices=("parquet", "json"))
    args = parser.parse_args(argv)
    available = jobs()
    if args.job == "list":
        for name, fn in sorted(available.items()):
            print(f"{name:28s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.job not in available or not args.tables_dir:
        parser.error(f"unknown job or missing tables folder; try: {sys.argv[0]} list")
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"tapeworks-{args.job}").getOrCreate()
    result = available[args.job](spark, args.tables_dir)
    if args.out:
        result.write.format(args.format).save(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
