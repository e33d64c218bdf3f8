"""Incremental maintenance of the cleaned trade table.

The cleaned table is stored as Parquet next to an index of the trade ids already
seen, dropped ones included, of which a merge reads only the ranges it needs.  Merging a newer slice of the raw log keeps,
for each id not seen before, the slice's first-arrived copy, cleans it and
appends it; ids already seen are skipped even when a newer copy is valid.
Because keep-first dedup only ever keeps the earliest copy of an id, the
merged table equals cleaning the whole log at once, provided the slices
are merged in arrival order.

Storage is append-only.  A merge writes its new rows and newly seen ids to a
folder of its own, then commits both by adding one row to the table's
manifest.  A merge that stops before that leaves the table as it was and can
simply be tried again; readers never see half of one.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeworks.operators import cleaning, seen_ids
from tapeworks.session import shared_root
from tapeworks.sources.files import write_parquet


@dataclass
class CleanTable:
    """The committed increments of a cleaned table, oldest first."""

    root: str
    increments: list[str]

    @property
    def version(self) -> int:
        return len(self.increments) - 1

    @property
    def seen_index(self) -> str:
        return f"{self.root}/seen_ids"

    def trades(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(*[f"{self.root}/{name}/trades" for name in self.increments])

    def seen(self, spark: SparkSession) -> DataFrame:
        return seen_ids.read_ids(spark, self.seen_index, self.increments).select("trade_id")


def open_clean_table(spark: SparkSession, root: str) -> CleanTable:
    """The stored table as its manifest has it: one increment for each version."""
    manifest = spark.read.schema("version int, increment string").parquet(f"{root}/manifest")
    rows = manifest.groupBy("version").agg(F.min("increment").alias("increment")).orderBy("version").collect()
    return CleanTable(root, [row["increment"] for row in rows])


def _add_increment(table: CleanTable, first_copies: DataFrame) -> CleanTable:
    """Clean and write one merge's rows, write their ids, then commit both."""
    name = f"increment-{uuid.uuid4().hex}"
    shared_root(first_copies.sparkSession)
    rows = first_copies.checkpoint()
    write_parquet(cleaning.finish_cleaning(cleaning.cast_trade_types(rows)), f"{table.root}/{name}/trades")
    seen_ids.add_ids(rows, table.seen_index, name)
    row = rows.sparkSession.createDataFrame([(table.version + 1, name)], "version int, increment string")
    write_parquet(row.coalesce(1), f"{table.root}/manifest", mode="append")
    return CleanTable(table.root, [*table.increments, name])


def start_clean_table(raw: DataFrame, root: str) -> CleanTable:
    """Clean a first slice of the raw log and store it as version 0."""
    return merge_slice(CleanTable(root, []), raw)


def merge_slice(table: CleanTable, newer: DataFrame) -> CleanTable:
    """Merge a newer raw slice into ``table`` by trade id; returns the new version.

    A null id seen before also blocks later null-id rows, as whole-log dedup would.
    """
    ranges = seen_ids.ranges_of(newer) if table.increments else []
    first = cleaning.keep_first(newer)
    return _add_increment(table, seen_ids.without_seen(first, table.seen_index, table.increments, ranges))
