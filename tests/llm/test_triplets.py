"""Hard negatives against a search through all pairs."""

from __future__ import annotations

import random

import pytest

from tapeworks.llm import hard_negatives, jobs

SCHEMA = "id long, label int, vector array<long>, place string, score double"


def all_triplets(vectors, anchors, positives, negatives, low_pct, high_pct):
    def usable(rows):
        whole = [r for r in rows if r[0] is not None and r[1] is not None and r[2] is not None and None not in r[2]]
        return sorted({(r[0], r[1], tuple(r[2])) for r in whole})

    found = []
    for anchor, label, query in usable(anchors):
        scored = [(-sum(a * b for a, b in zip(query, v)), i, other) for i, other, v in usable(vectors) if i != anchor]
        near = sorted((s, i) for s, i, other in scored if other == label)[:positives]
        for score, positive in near:
            inside = sorted((s, i) for s, i, other in scored if other != label and low_pct * -score <= 100 * -s <= high_pct * -score)
            for rank, (negative_score, negative) in enumerate(inside[:negatives], 1):
                found.append((anchor, positive, rank, negative, -score, -negative_score))
    return sorted(found)


@pytest.mark.parametrize("seed", [1, 2])
def test_triplets_equal_a_search_through_all_pairs(spark, monkeypatch, seed):
    monkeypatch.setattr(hard_negatives, "VECTORS_IN_BLOCK", 60)
    monkeypatch.setattr(hard_negatives, "ANCHORS_IN_BLOCK", 20)
    random.seed(seed)
    rows = [(i, random.randrange(3), [random.randint(-9, 30) for _ in range(20)], "x", 0.5) for i in range(150)]
    rows += rows[:5]  # repeated rows
    rows += [(150 + i, 1, rows[7][2], "tie", None) for i in range(4)]
    rows += [(None, 1, [1], "x", 0.0), (900, None, [1], "x", 0.0), (901, 1, None, "x", 0.0), (902, 1, [None], "x", 0.0), (903, 2, [5, 5], "short", 0.0), (904, 2, [], "none", 0.0)]
    anchors = [row for row in rows if row[0] is None or row[0] % 4 == 0 or row[0] > 899]
    found = hard_negatives.mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(anchors, SCHEMA), 4, 3, (50, 95))
    assert sorted(tuple(r) for r in found.collect()) == all_triplets(rows, anchors, 4, 3, 50, 95)


def test_no_vectors_and_no_anchors_give_no_triplets(spark):
    none, some = spark.createDataFrame([], SCHEMA), spark.createDataFrame([(1, 1, [3], "x", 0.0)], SCHEMA)
    for vectors, anchors in [(none, none), (some, none), (none, some), (some, some)]:
        assert hard_negatives.mine_hard_negatives(vectors, anchors).count() == 0


def test_the_job_scales_vectors_and_leaves_out_unusable_ones(spark):
    random.seed(5)
    rows = [(i, [random.random() - 0.2 for _ in range(8)], random.randrange(2)) for i in range(120)]
    odd = [(200, [float("nan")] * 8, 1), (250, [float("inf")] * 8, 0), (300, None, 1), (350, [0.5] * 8, None)]
    found = jobs.mine_triplets(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int"))
    whole = [(i, label, [int(x * 256 // 1) for x in vector]) for i, vector, label in rows]
    assert sorted(tuple(r) for r in found.collect()) == all_triplets(whole, [r for r in whole if r[0] % 50 == 0], 5, 3, 50, 95)
