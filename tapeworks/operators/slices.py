"""Ordered work on groups that are too large for one task.

A window over a group hands all of its rows to one task, which a busy pair's
trades outgrow.  Here the rows are range-partitioned by group and order first,
so that a large group is cut into slices.  Windows then run within slices, and
what crosses a slice's edge comes from a table with one row for each slice of
each group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapeworks.operators.joins import join_small
from tapeworks.session import shared_root

SLICE = "_slice"


def in_slices(rows: DataFrame, group: Sequence[str], order: Sequence[str], partitions: int | None = None) -> DataFrame:
    """Checkpointed rows with their slice's number, which rises with group and order.

    Rows equal in ``group`` and ``order`` share a slice.
    """
    spark = rows.sparkSession
    shared_root(spark)
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = rows.repartitionByRange(parts, *group, *order)
    return ranged.withColumn(SLICE, F.shiftright(F.monotonically_increasing_id(), 33)).checkpoint()


def carried(sliced: DataFrame, group: Sequence[str], summary: Column, over_earlier, name: str) -> DataFrame:
    """Add ``name``: what a slice's rows need to know of the group's earlier slices.

    ``summary`` aggregates one slice of one group, and ``over_earlier`` combines
    the summaries of the slices before it, such as ``F.sum`` or ``F.max``.
    """
    keys = [*group, SLICE]
    slices = sliced.groupBy(*keys).agg(summary.alias("_summary")).checkpoint()
    earlier = Window.partitionBy(*group).orderBy(SLICE).rowsBetween(Window.unboundedPreceding, -1)
    known = slices.select(*keys, over_earlier("_summary").over(earlier).alias(name))
    # One row for each slice and group that meet: at most slices plus groups.
    return join_small(sliced, known, keys, small_rows=slices.count())


def with_previous(sliced: DataFrame, group: Sequence[str], order: Sequence[str], columns: Sequence[str], name: str) -> DataFrame:
    """Add struct ``name``: ``columns`` of the row before in the group's order, null for its first row.

    ``order`` must tell the group's rows apart.
    """
    row = F.struct(*order, *[c for c in columns if c not in order])
    edge = carried(sliced, group, F.max(row), F.max, "_before")
    within = Window.partitionBy(*group, SLICE).orderBy(*order)
    return edge.withColumn(name, F.coalesce(F.lag(row).over(within), "_before")).drop("_before")


def with_running_sum(sliced: DataFrame, group: Sequence[str], order: Sequence[str], value: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the group's rows before this one; ``order`` must tell them apart."""
    edge = carried(sliced, group, F.sum(value), F.sum, "_before")
    within = Window.partitionBy(*group, SLICE).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = F.coalesce(F.sum(value).over(within), F.lit(0))
    return edge.withColumn(name, local + F.coalesce("_before", F.lit(0))).drop("_before")
