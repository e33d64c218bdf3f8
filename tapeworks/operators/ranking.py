"""Exact order statistics and positions without sorting raw rows in one task.

Nearest-rank quantiles first count each distinct value per group (a
partial aggregate, so a value repeated by a third of the rows costs one row
per map task), then run a running sum over the distinct values of each
group.  A group's task therefore holds its distinct values, not its rows.

Global positions after a sort use the partition-local numbering that
``monotonically_increasing_id`` provides, plus per-partition offsets from a
table with one row per partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapeworks.operators.joins import join_small
from tapeworks.session import shared_root


def nearest_rank_position(n, q: float):
    """0-based nearest-rank position ``floor((n - 1) * q + 0.5)``."""
    return F.floor((n - F.lit(1)) * F.lit(q) + F.lit(0.5))


def value_counts(df: DataFrame, group: Sequence[str], value: str, partitions: int | None = None) -> DataFrame:
    """Checkpointed counts ``_c`` of each distinct non-null ``(group, value)``, range-partitioned.

    A value repeated by many rows costs one row per map task (partial
    aggregation); the range partitioning spreads a large group over many
    tasks.  ``_part`` is the range of each row, fixed by the checkpoint.
    """
    group = list(group)
    spark = df.sparkSession
    shared_root(spark)
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    counts = df.filter(F.col(value).isNotNull()).groupBy(*group, value).agg(F.count(F.lit(1)).alias("_c"))
    return (
        counts.repartitionByRange(parts, *group, value)
        .withColumn("_part", F.shiftright(F.monotonically_increasing_id(), 33))
        .checkpoint(eager=True)
    )


def cumulative(counts: DataFrame, group: Sequence[str], value: str) -> DataFrame:
    """Add ``_cum`` (count of values up to and including this one) and ``_n`` per group.

    A running count within each (group, range) plus an offset per (group,
    range) from a table with one row per range and group.
    """
    group = list(group)
    keys = [*group, "_part"]
    local = Window.partitionBy(*keys).orderBy(F.col(value).asc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    with_local = counts.withColumn("_local", F.sum("_c").over(local))
    sizes = counts.groupBy(*keys).agg(F.sum("_c").alias("_size"))
    earlier = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*group)
    offsets = sizes.select(
        *keys,
        F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_offset"),
        F.sum("_size").over(whole).alias("_n"),
    )
    # At most ranges plus groups rows, counted from the checkpointed copy
    # before choosing a broadcast.
    return join_small(with_local, offsets, keys, small_rows=sizes.count()).withColumn(
        "_cum", F.col("_offset") + F.col("_local")
    )


def pick_ranks(ranked: DataFrame, value: str, quantiles: dict[str, float]) -> list:
    """Aggregate columns selecting the value at each nearest-rank position."""
    picks = []
    for name, q in quantiles.items():
        pos = nearest_rank_position(F.col("_n"), q)
        hit = (F.col("_cum") - F.col("_c") <= pos) & (pos < F.col("_cum"))
        picks.append(F.max(F.when(hit, F.col(value))).alias(name))
    return picks


def nearest_rank(
    df: DataFrame,
    group: Sequence[str],
    value: str,
    quantiles: dict[str, float],
    partitions: int | None = None,
) -> DataFrame:
    """Per group, the value at each nearest-rank position of the sorted non-null values.

    Returns ``group`` columns plus one column per entry of ``quantiles``
    (output name to fraction).  Groups with no non-null value give no row.
    """
    ranked = cumulative(value_counts(df, group, value, partitions), group, value)
    return ranked.groupBy(*group).agg(*pick_ranks(ranked, value, quantiles))


def summary_with_ranks(
    df: DataFrame,
    group: Sequence[str],
    value: str,
    quantiles: dict[str, float],
    moments: bool = False,
) -> DataFrame:
    """Count, min, max, optional mean and sample std, and nearest-rank values per group.

    Everything comes from one checkpointed table of distinct value counts,
    so the input is computed once.  The standard deviation is the two-pass
    form over the counts: sum of count times squared distance from the
    mean, over n - 1 (null when n < 2).
    """
    group = list(group)
    ranked = cumulative(value_counts(df, group, value), group, value)
    aggs = [
        F.sum("_c").alias("count"),
        F.min(value).alias("min"),
        F.max(value).alias("max"),
        *pick_ranks(ranked, value, quantiles),
    ]
    if moments:
        aggs.append((F.sum(F.col(value) * F.col("_c")) / F.sum("_c")).alias("mean"))
    out = ranked.groupBy(*group).agg(*aggs)
    if not moments:
        return out
    centred = ranked.join(out.select(*group, "mean"), group).groupBy(*group).agg(
        F.sum(F.col("_c") * (F.col(value) - F.col("mean")) ** 2).alias("_ss")
    )
    std = F.when(F.col("count") >= 2, F.sqrt(F.col("_ss") / (F.col("count") - 1)))
    return out.join(centred, group).withColumn("std", std).drop("_ss")


def with_global_position(sorted_df: DataFrame, name: str = "position") -> DataFrame:
    """Number the rows of an already sorted DataFrame 1, 2, ... in sort order.

    The sorted rows are checkpointed (to the cluster's checkpoint folder)
    with their partition-local ids, so the numbering and the per-partition
    offsets come from one materialised copy.  The result keeps the sort's
    partitioning: partitions, and rows within them, are in position order.
    """
    shared_root(sorted_df.sparkSession)
    tagged = sorted_df.withColumn("_mid", F.monotonically_increasing_id()).checkpoint(eager=True)
    tagged = tagged.withColumn("_part", F.shiftright("_mid", 33)).withColumn(
        "_local", F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1))
    )
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_size").over(before), F.lit(0))).select(
        "_part", "_offset"
    )
    # One row per partition of the sort: a bounded table, safe to broadcast.
    out = tagged.join(F.broadcast(offsets), "_part").withColumn(
        name, F.col("_offset") + F.col("_local") + F.lit(1)
    )
    return out.drop("_mid", "_part", "_local", "_offset")
