"""Hard negatives for contrastive training: near vectors of another label, but not too near.

Vectors and anchors are dealt into blocks, and each anchor block meets each
vector block in one task.  There the vectors lie by dimension, and an anchor
reads the dimensions in the order of its own largest magnitudes.  After each
few, what the rest can add at least and at most bounds every score, and the
bitmap of candidates shrinks to those whose bounds still allow a place.  Few
are left by the time that their scores are exact.

This is done twice: for the positives, the best of the anchor's label, and then
for the negatives, the best of other labels whose score lies in a window below
each positive's.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapeworks.session import shared_root

VECTORS_IN_BLOCK, ANCHORS_IN_BLOCK = 8_192, 16_384
#: Dimensions read between two looks at the bounds.
STRIDE = 8
POSITIVES, NEGATIVES, WINDOW_PCT = 5, 3, (50, 95)


class Columns:
    """The vectors of one block by dimension, sorted by id."""

    def __init__(self, rows: pd.DataFrame, width: int):
        rows = rows.sort_values("id", kind="stable")
        self.ids, self.labels = rows["id"].to_numpy(np.int64), rows["label"].to_numpy(np.int64)
        self.values = np.ascontiguousarray(_matrix(rows["vector"], width).T)
        self.low, self.high = self.values.min(axis=1), self.values.max(axis=1)

    def scan(self, query: np.ndarray, alive: np.ndarray, low: np.ndarray, high: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows of the bitmap ``alive`` that rank among the ``k`` best of any range [low, high] of scores, with their scores."""
        order = np.argsort(-np.abs(query), kind="stable")
        ends = query[order] * np.stack([self.low[order], self.high[order]])
        rest_low, rest_high = (np.append(np.cumsum(side[::-1])[::-1], 0) for side in (ends.min(axis=0), ends.max(axis=0)))
        rows = np.flatnonzero(alive)
        scores = np.zeros(len(rows), np.int64)
        for done in range(0, len(order), STRIDE):
            dims = order[done : done + STRIDE]
            scores = scores + query[dims] @ self.values[dims[:, None], rows]
            at = min(done + STRIDE, len(order))
            least, most = scores + rest_low[at], scores + rest_high[at]
            wanted = np.zeros(len(rows), dtype=bool)
            for bottom, top in zip(low, high, strict=True):
                surely = least[(least >= bottom) & (most <= top)]
                if len(surely) >= k:
                    bottom = max(bottom, np.partition(surely, len(surely) - k)[-k])
                wanted |= (most >= bottom) & (least <= top)
            rows, scores = rows[wanted], scores[wanted]
        return rows, scores


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width), dtype=np.int64)
    for row, vector in zip(out, vectors, strict=True):
        row[: len(vector)] = vector
    return out


def _in_blocks(rows: DataFrame, size: int, name: str) -> tuple[DataFrame, int]:
    blocks = max(1, math.ceil(rows.count() / size))
    return rows.withColumn(name, F.pmod("key", F.lit(blocks)).cast("int")), blocks


def _best(vectors: DataFrame, anchors: DataFrame, same_label: bool, k: int) -> DataFrame:
    """(key, window, id, score): the best ``k`` vectors for each window of each anchor, block by block, then over all."""
    vectors, vector_blocks = _in_blocks(vectors, VECTORS_IN_BLOCK, "block")
    anchors, anchor_blocks = _in_blocks(anchors, ANCHORS_IN_BLOCK, "other")
    left = vectors.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(anchor_blocks - 1))))
    right = anchors.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(vector_blocks - 1))))

    def search(rows: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        found = [np.empty((4, 0), np.int64)]
        if len(rows) and len(asked):
            width = int(max(rows["vector"].map(len).max(), asked["vector"].map(len).max()))
            block = Columns(rows, width)
            for anchor, query in zip(asked.itertuples(), _matrix(asked["vector"], width), strict=True):
                low, high = np.asarray(anchor.low, np.int64), np.asarray(anchor.high, np.int64)
                alive = ((block.labels == anchor.label) == same_label) & (block.ids != anchor.id)
                near, scores = block.scan(query, alive, low, high, k)
                ranked = np.lexsort((near, -scores))
                near, scores = near[ranked], scores[ranked]
                for window, (bottom, top) in enumerate(zip(low, high, strict=True)):
                    best = np.flatnonzero((scores >= bottom) & (scores <= top))[:k]
                    found.append(np.stack([np.full(len(best), anchor.key), np.full(len(best), window), block.ids[near[best]], scores[best]]))
        return pd.DataFrame(np.concatenate(found, axis=1).T, columns=["key", "window", "id", "score"])

    pair = ["block", "other"]
    best = left.groupBy(*pair).cogroup(right.groupBy(*pair)).applyInPandas(search, "key long, window long, id long, score long")
    place = F.row_number().over(Window.partitionBy("key", "window").orderBy(F.desc("score"), "id"))
    return best.withColumn("place", place).where(F.col("place") <= k)


def mine_hard_negatives(
    vectors: DataFrame,
    anchors: DataFrame,
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
    window_pct: tuple[int, int] = WINDOW_PCT,
) -> DataFrame:
    """Triplets (anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    Both tables have ``id``, ``label`` and ``vector``, an array of integers.  An
    anchor's positives are the ``positives`` vectors of its label with the highest
    inner product.  For each, the ``negatives`` best vectors of other labels are
    returned whose score lies between the two percentages of the positive's.
    Equal scores go to the smaller id.  A positive with no such vector gives no row.

    Rows with a null id, label, vector or component take no part, and shorter
    vectors count as filled up with zeros.  Rows that repeat count once, and
    vectors with an anchor's own id are neither its positives nor its negatives.
    Anchors that share an id but differ otherwise are answered each on its own.
    Other columns are ignored.
    """
    shared_root(vectors.sparkSession)
    whole = F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull() & ~F.exists("vector", lambda x: x.isNull())

    def usable(rows: DataFrame) -> DataFrame:
        kept = rows.where(whole).select(F.col("id").alias("id"), F.col("label").cast("long").alias("label"), F.col("vector").cast("array<long>").alias("vector"))
        return kept.distinct().withColumn("key", F.xxhash64("id", "label", "vector")).checkpoint()

    vectors, anchors = usable(vectors), usable(anchors)
    any_score = anchors.withColumns({"low": F.array(F.lit(-(2**62))), "high": F.array(F.lit(2**62))})
    nearest = _best(vectors, any_score, True, positives).checkpoint()
    low_pct, high_pct = window_pct
    least = -F.floor(-F.col("score") * low_pct / F.lit(100).cast("decimal(3,0)"))
    most = F.floor(F.col("score") * high_pct / F.lit(100).cast("decimal(3,0)"))
    listed = F.array_sort(F.collect_list(F.struct("place", least.cast("long").alias("low"), most.cast("long").alias("high"))))
    windows = nearest.groupBy("key").agg(listed.alias("windows"))  # at most ``positives`` for each anchor
    asked = anchors.join(windows, "key").withColumns({"low": F.col("windows.low"), "high": F.col("windows.high")}).drop("windows")
    found = _best(vectors, asked, False, negatives).withColumnsRenamed({"id": "negative_id", "score": "negative_score", "place": "rank"})
    pairs = nearest.select("key", (F.col("place") - 1).cast("long").alias("window"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    triplets = found.join(pairs, ["key", "window"]).join(anchors.select("key", F.col("id").alias("anchor_id")), "key")
    return triplets.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
