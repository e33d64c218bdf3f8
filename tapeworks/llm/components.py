"""Connected components of a large graph, as Spark jobs over its edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapeworks.session import shared_root


def _lowest_neighbour(edges: DataFrame) -> DataFrame:
    """Each edge with the smallest node among its start and the start's neighbours."""
    lowest = F.min("b").over(Window.partitionBy("a"))
    return edges.withColumn("low", F.least("a", lowest))


def connected_components(edges: DataFrame) -> DataFrame:
    """Map every node of the edges (a, b) to the smallest node that it reaches: (node, root).

    Alternates two rewrites that keep components as they are: every larger
    neighbour of a node is tied to the node's smallest neighbour, then every
    smaller one.  Paths halve each time, until each component is a star
    around its smallest node.  Every round is checkpointed.  Edges with a null
    end and edges from a node to itself are ignored.
    """
    shared_root(edges.sparkSession)
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    state = None
    while True:
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _lowest_neighbour(both).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        small = _lowest_neighbour(large)
        tied = small.select(F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e"))
        edges = tied.select("e.a", "e.b").where("a <> b").distinct().checkpoint()
        seen = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == state:
            break
        state = seen
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionAll(roots)
