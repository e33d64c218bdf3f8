"""Near duplicates, shared lines, benchmark passages and top-k search against direct restatements."""

from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pytest

from tapeworks.llm import decontamination, line_dedup, simhash, top_k
from tapeworks.llm.components import connected_components


def smallest_reachable(nodes, links):
    root = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7), (200, 201), (201, 200), (None, 3)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 140)}, 200: 200, 201: 200}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.mark.parametrize("residents_at_once", [simhash.RESIDENTS_AT_ONCE, 3])
def test_links_of_up_to_four_bits_are_all_found(spark, residents_at_once):
    rng = random.Random(4)
    seeds = [rng.getrandbits(64) for _ in range(60)] + [0]
    prints = {s ^ sum(1 << b for b in rng.sample(range(64), n)) for s in seeds for n in range(6) for _ in range(4)}
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    links = simhash.link_fingerprints(spark.createDataFrame([(p,) for p in signed], "fingerprint long"), residents_at_once=residents_at_once)
    got = smallest_reachable(signed, [(r.a, r.b) for r in links.collect()])
    near = [(a, b) for a, b in combinations(signed, 2) if ((a ^ b) & (2**64 - 1)).bit_count() <= 4]
    assert got == smallest_reachable(signed, near)
    assert all(((r.a ^ r.b) & (2**64 - 1)).bit_count() <= 64 for r in links.collect())


def test_near_duplicates_with_odd_rows(spark):
    text = " ".join(f"word{i}" for i in range(300))
    rows = [(5, text, 1), (3, text.upper() + "  ", 1), (3, text, 1), (9, None, 1), (7, "", 1), (8, "alone here", 1), (None, text, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id long")
    got = sorted((r.doc_id or -1, r.component_id) for r in simhash.near_duplicates(docs).collect())
    assert got == [(-1, 3), (3, 3), (3, 3), (5, 3), (7, 7), (8, 8), (9, 7)]
    assert simhash.near_duplicates(docs.limit(0)).count() == 0
    assert simhash.fingerprint("a  B\tc") == simhash.fingerprint("A b C") != 0


def test_shared_lines_stay_once(spark):
    line = "one two three four five six seven eight nine ten"
    rows = [
        (2, f"Intro.\n{line}\nOutro.", "x"),
        (1, f"{line.upper()}  \nshort\nshort", "x"),
        (4, f"{line}\nend\n{line}", "x"),
        (None, line, "x"),
        (5, None, "x"),
        (6, "", "x"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, removed string")
    got = {r.doc_id: r for r in line_dedup.dedup_lines(docs).collect()}
    assert got[1].text == rows[1][1] and got[1].removed == []
    assert got[2].text == "Intro.\nOutro." and rows[0][1][got[2].removed[0].start : got[2].removed[0].end] == line
    assert got[4].text == "end\n" and len(got[4].removed) == 2
    assert got[None].text == "" and got[5].text is None and got[6].text == ""
    assert line_dedup.dedup_lines(docs.limit(0)).count() == 0


def test_short_lines_and_lines_without_spaces_stay_once(spark):
    shared = ["All rights reserved.", "本网站所有内容均受版权保护", "สงวนลิขสิทธิ์ทั้งหมด"]
    docs = spark.createDataFrame([(i, "\n".join([f"own text {i}", *shared, "}"])) for i in range(3)], "doc_id long, text string")
    got = {r.doc_id: r.text for r in line_dedup.dedup_lines(docs).collect()}
    assert got == {0: "\n".join(["own text 0", *shared, "}"]), 1: "own text 1\n}", 2: "own text 2\n}"}


def test_shared_passages_inside_lines_stay_once(spark):
    passage = "The ferry leaves the old harbour at seven every morning. Be early! Tickets are sold on board, and dogs travel free of charge. "
    texts = [
        f"Our town has much to offer to its guests in summer. {passage}Yes. No.",
        f"Ask anyone who lived on the island before the bridge. {passage}Yes. We did.\nlast",
        f"{passage}\nlast",
        "No. No. No. No. No. No. No. No. No. No. No. No. No. No.",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in line_dedup.dedup_lines(docs).collect()}
    assert got[0].text == texts[0] and got[2].text == "last" and got[3].text == texts[3]
    assert got[1].text == "Ask anyone who lived on the island before the bridge. We did.\nlast"
    assert "".join(texts[1][s.start : s.end] for s in got[1].removed) == f"{passage}Yes. "
    assert line_dedup._cut("a\nb", [{"start": 0, "end": 1}]) == "b"


WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def test_benchmark_passages_equal_a_full_scan(spark):
    rng = random.Random(8)
    vocabulary = ["the", "a", "é", "É", "x1", "of", "to", "cat", "dog"]
    say = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    items = [(i, say(n)) for i, n in enumerate([14, 12, 10, 3, 2, 25])] + [(6, None), (7, "..."), (None, "the a"), (8, "never seen words")]
    rows = [(i, say(rng.randrange(0, 60)) + ", " + (items[i % 6][1].upper() if i % 3 else "") + "! " + say(5), "x") for i in range(60)]
    rows += [(60, None, "x"), (61, "", "x"), (1, rows[1][1], "x"), (1, "The, a: of", "x"), (None, items[0][1], "x")]
    windows = {}
    for i, text in items:
        w = words(text)
        for k in range(max(1, len(w) - 9)) if w and i is not None else []:
            windows.setdefault(tuple(w[k : k + 10]), set()).add(str(i))
    expected = []
    for i, text, _ in rows:
        w, hit, found = words(text), set(), set()
        for k in range(len(w)):
            for window, ids in windows.items():
                if tuple(w[k : k + len(window)]) == window:
                    hit |= set(range(k, k + len(window)))
                    found |= ids
        expected.append((str(i), len(w), len(hit), sorted(found), bool(hit)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_hit string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = [(str(r.doc_id), r.n_words, r.n_hit, r.item_ids, r.contaminated) for r in decontamination.contamination(docs, bench).collect()]
    assert sorted(got) == sorted(expected)
    assert decontamination.contamination(docs, bench.limit(0)).where("contaminated").count() == 0
    assert decontamination.contamination(docs.limit(0), bench).count() == 0


@pytest.mark.parametrize("block", [top_k.VECTORS_IN_BLOCK, 40])
def test_top_k_equals_full_scoring(spark, monkeypatch, block):
    monkeypatch.setattr(top_k, "VECTORS_IN_BLOCK", block)
    monkeypatch.setattr(top_k, "QUERIES_IN_BLOCK", 5)
    monkeypatch.setattr(top_k, "STRIDE", 3)
    rng = np.random.default_rng(2)
    vectors = {i: rng.integers(-3, 4, 6).tolist() for i in range(150)}
    vectors[3], vectors[10] = [0] * 6, vectors[20]
    rows = [*vectors.items(), (500, None), (501, [1, None, 2]), (None, [1, 2])]
    frame = spark.createDataFrame(rows, "id long, vector array<long>")
    got = {}
    for r in top_k.top_k(frame, frame.where("id % 10 = 0 or id = 3"), 7).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    for q in [*range(0, 150, 10), 3]:
        scores = [(-int(np.dot(vectors[q], v)), i) for i, v in vectors.items() if i != q]
        assert got[q] == [(i, -s) for s, i in sorted(scores)[:7]]
    assert top_k.top_k(frame.limit(0), frame, 7).count() == 0
