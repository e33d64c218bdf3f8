"""Exact top-k search by inner product, with Fagin's threshold algorithm.

Vectors and queries are dealt into blocks, and every query block meets every
vector block in one task.  There each dimension has a list of the vectors
sorted by their value.  All lists are walked together, from the end at which a
query gains most; each vector met is scored in full.  What vectors not yet met
could reach at best is the sum of the lists' current values, and the walk ends
once that cannot beat the k-th score.  The best of each block are then merged.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapeworks.session import shared_root

VECTORS_IN_BLOCK, QUERIES_IN_BLOCK = 16_384, 1_024
#: Entries read from each list between two looks at the bound.
STRIDE = 64


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width), dtype=np.int64)
    for row, vector in zip(out, vectors, strict=True):
        row[: len(vector)] = vector
    return out


class SortedLists:
    """Vectors of one block with a sorted list for each dimension."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        by_id = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[by_id], vectors[by_id]
        self.order = np.argsort(self.vectors, axis=0, kind="stable")
        self.values = np.take_along_axis(self.vectors, self.order, axis=0)

    def top(self, query: np.ndarray, own_id: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best vectors with another id, equal scores by smaller id."""
        n = len(self.ids)
        used = np.flatnonzero(query)
        falling = query[used] > 0  # the largest values gain most
        seen = np.zeros(n, dtype=bool)
        seen_rows, scores = np.empty(0, np.int64), np.empty(0, np.int64)
        for depth in range(0, n, STRIDE):
            upto = min(depth + STRIDE, n)
            steps = np.arange(depth, upto)
            places = np.where(falling, n - 1 - steps[:, None], steps[:, None])
            fresh = np.zeros(n, dtype=bool)
            fresh[self.order[places, used]] = True
            fresh &= ~seen
            seen |= fresh
            rows = np.flatnonzero(fresh)
            seen_rows = np.concatenate([seen_rows, rows[self.ids[rows] != own_id]])
            scores = np.concatenate([scores, self.vectors[seen_rows[len(scores) :]] @ query])
            best = np.lexsort((seen_rows, -scores))[:k]
            seen_rows, scores = seen_rows[best], scores[best]
            bound = int(self.values[places[-1], used] @ query[used])
            if len(scores) == k and scores[-1] > bound:
                break
        if not len(used):  # every score is zero
            seen_rows = np.flatnonzero(self.ids != own_id)[:k]
            scores = np.zeros(len(seen_rows), np.int64)
        return self.ids[seen_rows], scores


def _in_blocks(vectors: DataFrame, size: int) -> tuple[DataFrame, int]:
    blocks = max(1, math.ceil(vectors.count() / size))
    return vectors.withColumn("block", F.pmod(F.xxhash64("id", "vector"), F.lit(blocks)).cast("int")), blocks


def top_k(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` highest inner products of each query.

    Both tables have ``id`` and ``vector``, an array of integers.  Vectors of a
    query's own id are no candidates; equal scores go to the smaller id.  Rows
    with a null id, vector or component take no part, and a shorter vector
    counts as filled up with zeros.  A query row that repeats is answered once.
    """
    shared_root(vectors.sparkSession)
    whole = F.col("id").isNotNull() & F.col("vector").isNotNull() & ~F.exists("vector", lambda x: x.isNull())
    vectors = vectors.select("id", F.col("vector").cast("array<long>").alias("vector")).where(whole).checkpoint()
    queries = queries.select("id", F.col("vector").cast("array<long>").alias("vector")).where(whole).distinct().checkpoint()
    vectors, vector_blocks = _in_blocks(vectors, VECTORS_IN_BLOCK)
    queries, query_blocks = _in_blocks(queries, QUERIES_IN_BLOCK)
    left = vectors.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))))
    right = queries.withColumnRenamed("block", "other").withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(vector_blocks - 1))))

    def search(rows: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(rows) and len(asked):
            width = int(max(rows["vector"].map(len).max(), asked["vector"].map(len).max()))
            lists = SortedLists(rows["id"].to_numpy(np.int64), _matrix(rows["vector"], width))
            for own_id, query in zip(asked["id"].tolist(), _matrix(asked["vector"], width), strict=True):
                ids, scores = lists.top(query, own_id, k)
                found.append(pd.DataFrame({"query_id": own_id, "vec_id": ids, "score": scores}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype=np.int64)

    key = ["block", "other"]
    best = left.groupBy(*key).cogroup(right.groupBy(*key)).applyInPandas(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
