"""The jobs' results, digests included, against direct restatements on small tables.

Texts, addresses and conversations are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from itertools import combinations

import pytest
import xxhash

from tapeworks.llm import jobs

WORDS = [f"word{i}" for i in range(40)]
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def prose(count: int) -> str:
    return " ".join(random.choices(WORDS, k=count))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    random.seed(11)
    items = [("i1", prose(14)), ("i10", prose(10)), ("i2", "Short ITEM é"), ("i3", None), ("i4", "...")]
    texts = [prose(random.randint(1, 60)) for _ in range(60)] + [None, "", "  ", "ÉA b\tC  d\ne"]
    texts += [f"{prose(5)}, {items[i % 2][1].upper()}! {prose(5)} short-item é {prose(2)}" for i in range(8)]
    texts += [texts[0], texts[0] + " more", prose(3) + " mail a.b@mail.example.org or 10.0.0.300 1.2.3.4, +1 (555) 010-9999; 4111 1111-1111 1111 x@y"]
    rows = [(i, text, random.choice(["en", "de", None]), "web") for i, text in enumerate(texts)]
    vectors = [(i, [random.uniform(-1, 1) for _ in range(6)]) for i in range(205)] + [(300, None), (400, [float("nan")] * 6)]
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame(vectors, "vec_id long, embedding array<double>").write.parquet(f"{folder}/embeddings.parquet")
    return folder, dict(enumerate(texts)), items, vectors


def test_benchmark_passages(spark, tables):
    folder, texts, items, _ = tables

    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))

    for r in jobs.find_benchmark_passages(spark, folder).collect():
        own, hit, found = words(texts[r.doc_id]), set(), set()
        for item_id, item in items:
            asked = words(item)
            for start in range(max(len(asked) - 9, 1) if asked else 0):
                window = asked[start : start + 10]
                for at in range(len(own) - len(window) + 1):
                    if own[at : at + len(window)] == window:
                        hit |= set(range(at, at + len(window)))
                        found.add(item_id)
        assert (r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated) == (len(own), len(hit), len(found), sha(",".join(sorted(found))), bool(hit))


def test_fingerprints_and_their_groups(spark, tables):
    folder, texts, _, _ = tables
    prints = {}
    for doc_id, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        shingles = [" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
        prints[doc_id] = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
    root = {i: i for i in texts}
    links = [(a, b) for a, b in combinations(texts, 2) if (prints[a] ^ prints[b]).bit_count() <= 4]
    for _ in texts:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in jobs.group_near_duplicates(spark, folder).collect()}
    assert got == {i: (f"{prints[i]:016x}", root[i]) for i in texts}


def test_language_holds_a_third_of_the_documents_out(spark, tables):
    folder, texts, _, _ = tables
    got = {r.doc_id: r for r in jobs.identify_languages(spark, folder).collect()}
    assert {i: r.held_out for i, r in got.items()} == {i: zlib.crc32(str(i).encode()) % 3 == 1 for i in texts}
    for i, r in got.items():
        assert r.lang_pred in (["en", "de"] if any(c.isalpha() for c in texts[i] or "") else ["und"]) and 0 <= r.score <= 1


def test_nearest_vectors(spark, tables):
    folder, _, _, vectors = tables
    whole = {i: [int(1024 * x // 1) for x in v] for i, v in vectors if v and v[0] == v[0]}
    want = []
    for query in (0, 100, 200):
        scored = sorted((-sum(a * b for a, b in zip(whole[query], v)), i) for i, v in whole.items() if i != query)
        want += [(query, rank, i, -score) for rank, (score, i) in enumerate(scored[:10], 1)]
    assert sorted(map(tuple, jobs.search_neighbours(spark, folder).collect())) == want


def test_personal_data(spark, tables):
    folder, texts, _, _ = tables
    *_, last = texts.items()
    got = {r.doc_id: r for r in jobs.find_personal_data(spark, folder).collect()}
    assert set(got) == set(texts)
    places = [(kind, last[1].index(part), len(part)) for kind, part in [("email", "a.b@mail.example.org"), ("ip", "1.2.3.4"), ("card", "4111 1111-1111 1111"), ("phone", "+1 (555) 010-9999")]]
    listed = ",".join(f"{kind}:{start}:{start + size}" for kind, start, size in places)
    row = got[last[0]]
    assert (row.n_email, row.n_ip, row.n_card, row.n_phone, row.base_sha256) == (1, 1, 1, 1, sha(listed))
    assert set(listed.split(",")) <= set(row.spans.split(","))
    assert all(got[i].base_sha256 == sha("") and got[i].n_ip == 0 for i, text in texts.items() if "@" not in (text or ""))


def test_conversations(spark):
    turns = [(1, 1, "assistant", "Sure </turn>\n"), (1, 0, "user", "Hi é"), (1, 2, "user", None), (1, 3, "assistant", "\\### 😀"), (2, 0, "user", "")]
    got = {r.conv_id: r for r in jobs.format_conversations(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")).collect()}
    for conv_id in (1, 2):
        own = sorted((turn, role, text or "") for c, turn, role, text in turns if c == conv_id)
        learned = "".join(text for _, role, text in own if role == "assistant")
        r = got[conv_id]
        assert (r.n_turns, r.turns_sha256) == (len(own), sha("".join(f"{role}\n{text}\n" for _, role, text in own)))
        assert (r.loss_chars, r.loss_sha256) == (len(learned), sha(learned))
