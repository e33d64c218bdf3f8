"""Joins of a large trade table with a small per-pair or dimension table.

A broadcast join ships the small side to every executor and never shuffles
the trades, which also sidesteps the skew of a hot pair.  It is used only
behind a row bound checked before the plan is built; past the bound the
join falls back to a shuffle join, where adaptive execution splits a
skewed partition.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest small side shipped whole to every executor, in rows.  The
# per-pair and dimension tables joined here have a few columns, so this
# stays well under executor memory.
BROADCAST_ROW_LIMIT = 1_000_000


def stored_rows(df: DataFrame) -> int:
    """Exact row count of a stored table (Parquet answers it from footers)."""
    return df.count()


def distinct_bound(df: DataFrame, column: str) -> int:
    """A safe upper bound on the distinct values of ``column``.

    From a HyperLogLog sketch (2% relative error) with a 10% margin: one
    narrow scan of a single, usually dictionary-encoded column, and a
    shuffle of sketches only.
    """
    est = df.agg(F.approx_count_distinct(column, 0.02).alias("n")).first()["n"] or 0
    return int(math.ceil(est * 1.1)) + 16


def join_small(
    big: DataFrame,
    small: DataFrame,
    on,
    how: str = "inner",
    small_rows: int | None = None,
    limit: int = BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """Join ``big`` with ``small``, broadcasting ``small`` when its bound allows."""
    if small_rows is not None and small_rows <= limit:
        small = F.broadcast(small)
    return big.join(small, on=on, how=how)
