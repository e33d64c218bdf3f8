"""An index of the trade ids seen so far, read only where new rows may repeat them.

Ids are stored by range.  An exchange numbers a pair's trades one by one, so a
new piece of the log falls into few ranges, and looking its ids up leaves the
others unread however long the history grows.  Every increment has its own
folder, and only increments that the caller names count, so ids of a run that
stopped half-way are never taken for seen.  A null id is one more id.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeworks.sources.files import write_parquet

#: A range holds 2^24 successive ids; ranges this many apart share a folder.
RANGE_BITS, FOLDERS = 24, 4096
SEEN = "trade_id long, increment string, id_range int"


def _id_range() -> Column:
    return F.coalesce(F.pmod(F.shiftright("trade_id", RANGE_BITS), F.lit(FOLDERS)), F.lit(-1)).cast("int")


def add_ids(rows: DataFrame, index: str, increment: str) -> None:
    """Store the distinct ``trade_id`` of ``rows`` as one increment of the index."""
    ids = rows.select("trade_id", _id_range().alias("id_range")).distinct()
    write_parquet(ids.hint("rebalance", "id_range"), f"{index}/increment={increment}", partition_by=("id_range",))


def read_ids(spark: SparkSession, index: str, increments: Sequence[str]) -> DataFrame:
    """(trade_id, increment, id_range) of the named increments."""
    return spark.read.schema(SEEN).parquet(index).where(F.col("increment").isin(list(increments)))


def ranges_of(rows: DataFrame) -> list[int]:
    """The ranges that ``rows`` fall into: ``FOLDERS`` and one at most."""
    return [row[0] for row in rows.select(_id_range()).distinct().collect()]


def ids_in_ranges(spark: SparkSession, index: str, increments: Sequence[str], ranges: Sequence[int]) -> DataFrame:
    """Seen ids of the given ranges; other folders are not read."""
    return read_ids(spark, index, increments).where(F.col("id_range").isin(list(ranges))).select("trade_id")


def without_seen(rows: DataFrame, index: str, increments: Sequence[str], ranges: Sequence[int]) -> DataFrame:
    """``rows`` whose id no named increment has; all of them lie in ``ranges``."""
    if not increments:
        return rows
    seen = ids_in_ranges(rows.sparkSession, index, increments, ranges)
    return rows.join(seen, rows["trade_id"].eqNullSafe(seen["trade_id"]), "left_anti")
