"""Packing and alignment of tokens against the tokenizers themselves."""

from __future__ import annotations

import hashlib
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tapeworks.llm import alignment, jobs, packing
from tapeworks.llm.sparse import Rows

ODD_TEXTS = [
    "It's  A\x1cB <|endoftext|> x<|ENDOFTEXT|>y  é́ ΟΔΟΣ İx 　a\x85b",
    "", None, " ", "  ", "\n", "\na", "a ", "a\n", "a \r\n b\r\nc", "\ta", "a\t b", "don't I'LL 12345 a_b --- <|x",
    "日本語 テキスト  😀😀 a", "　 x  y\xa0z", "▁x", "a\x00b", "<s> </s> <unk> <0x41>", "Größe übrigens ÄÖ, naïve!",
]  # made up to meet the odd cases of tokenizers


@pytest.fixture(scope="module")
def tokenizer_dir():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR names the folder with the tokenizer files")
    return folder


def random_texts(count: int) -> list[str]:
    letters = "aabcdeee  \n\t'.,!<|>0129éÉßñ日"
    return ["".join(random.choices(letters, k=random.randrange(400))) for _ in range(count)]


def test_words_encoded_once_give_the_ids_of_whole_texts(tokenizer_dir):
    random.seed(1)
    texts = ODD_TEXTS + random_texts(200)
    encoder = packing.WordEncoder(f"{tokenizer_dir}/word_bpe_49k.json")
    ids, lengths = encoder.encode(pa.array(texts))
    ends = np.cumsum(lengths)
    want = encoder.tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)
    assert [ids[end - n : end].tolist() for end, n in zip(ends, lengths)] == [w.ids for w in want]


@pytest.mark.parametrize("seed", range(6))
def test_a_plan_lays_every_piece_down_once_without_gaps(seed):
    random.seed(seed)
    counts = Counter(random.choice([random.randint(1, 64), random.randint(1, 9)]) for _ in range(random.choice([0, 1, 40, 3000])))
    plan = packing.plan_sequences(counts, 64)
    laid = defaultdict(list)
    for length, count in counts.items():
        for number in range(count):
            parts = plan.places(length, number)
            assert [p["from"] for p in parts] == list(np.cumsum([0] + [p["length"] for p in parts])[:-1])
            assert sum(p["length"] for p in parts) == length
            for part in parts:
                laid[part["sequence_id"]].append((part["offset"], part["length"]))
    for parts in laid.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 64 and end & (end - 1) == 0  # a power of two needs no padding


def test_the_gap_is_filled_as_closely_as_any_multiset_can():
    random.seed(3)
    for _ in range(60):
        counts = {random.randint(2, 30): random.randint(1, 3) for _ in range(5)}
        sums = {0}
        for length, count in counts.items():
            sums = {s + length * n for s in sums for n in range(count + 1)}
        chosen = packing.fill_gap(counts, 50)
        assert all(n <= counts[length] for length, n in chosen.items())
        assert sum(length * n for length, n in chosen.items()) == max(s for s in sums if s <= 50)


def test_packed_pieces_hold_the_documents_ids(spark, tokenizer_dir, tmp_path):
    random.seed(2)
    texts = ODD_TEXTS + random_texts(60) + ["same words again"] * 30 + ["very long text " * 4000]
    rows = [(i // 2 if i < 8 else i, text, i) for i, text in enumerate(texts)] + [(None, "no id", 1)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, length int")
    docs.repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    got = jobs.pack_documents(spark, str(tmp_path), tokenizer_dir).collect()
    tokenizer = packing.WordEncoder(f"{tokenizer_dir}/word_bpe_49k.json").tokenizer
    want = defaultdict(list)
    for doc_id, text, _ in rows:
        want[doc_id].append(tokenizer.encode(text or "", add_special_tokens=False).ids + [2])
    assert sum(r.length for r in got) == sum(len(ids) for several in want.values() for ids in several)
    for r in got:
        pieces = {zlib.crc32(np.array(ids[r.start : r.start + r.length], "<u4").tobytes()) for ids in want[r.doc_id] if len(ids) == r.doc_tokens}
        assert r.ids_crc32 in pieces
    assert len({(r.sequence_id, r.offset) for r in got}) == len(got)


def direct_alignment(aligner, text):
    """Groups and links of one text, token by token."""
    if not text:
        return [], []
    sides = aligner.a.encode(" " + text, add_special_tokens=False).ids, aligner.b.encode(text)
    spelled = [b"".join(names[i] for i in ids) for names, ids in zip((aligner.a_bytes, aligner.b_bytes), sides)]
    if spelled != [(" " + text).encode()] * 2:
        return [], []
    groups, links = [], []
    ends = [np.cumsum([len(names[i]) for i in ids]).tolist() for names, ids in zip((aligner.a_bytes, aligner.b_bytes), sides)]
    for cut in sorted(set(ends[0]) & set(ends[1])):
        a, b = ([i for i, end in zip(side, its) if cut >= end > (groups[-1][0] if groups else 0)] for side, its in zip(sides, ends))
        groups.append((cut, f"{','.join(map(str, a))}|{','.join(map(str, b))}"))
        links.append((a[-1], b[-1]))
    return [text for _, text in groups], links


def test_alignment_equals_a_walk_through_each_text(spark, tokenizer_dir, tmp_path):
    random.seed(4)
    texts = ODD_TEXTS + random_texts(80)
    docs = spark.createDataFrame([(i, text, 1) for i, text in enumerate(texts)], "doc_id long, text string, links int")
    docs.repartition(4).write.parquet(f"{tmp_path}/documents.parquet")
    aligner = alignment.word_aligner(f"{tokenizer_dir}/byte_bpe_50k.json", f"{tokenizer_dir}/piece_bpe_32k.model")
    want = [direct_alignment(aligner, text) for text in texts]
    counts = Counter(link for _, links in want for link in links)
    most = defaultdict(int)
    for (_, b), count in counts.items():
        most[b] = max(most[b], count)
    got = jobs.align_tokenizers(spark, str(tmp_path), tokenizer_dir).collect()
    assert len(got) == len(texts)
    for r in got:
        groups, links = want[r.doc_id]
        assert (r.n_groups, r.n_links) == (len(groups), len(links))
        assert r.groups_sha256 == (hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "")
        assert r.count_sum == sum(counts[link] for link in links)
        assert r.n_best == sum(counts[link] == most[link[1]] for link in links)


def test_empty_tables_give_no_rows(spark, tokenizer_dir, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert jobs.pack_documents(spark, str(tmp_path), tokenizer_dir).count() == 0
    assert jobs.align_tokenizers(spark, str(tmp_path), tokenizer_dir).count() == 0


def test_overlapping_tokens_are_linked_by_their_common_bytes():
    found = alignment.align_tokens(np.array([3, 2, 1]), np.array([1, 4, 1]))
    rows, columns, counts = found.overlaps.entries(), found.overlaps.columns, found.overlaps.counts
    assert list(zip(rows, columns, counts)) == [(0, 0, 1), (0, 1, 2), (1, 1, 2), (2, 2, 1)]
    assert list(zip(found.ends.entries(), found.ends.columns)) == [(1, 1), (2, 2)]
    assert found.group_of_a.tolist() == [0, 0, 1] and found.group_of_b.tolist() == [0, 0, 1]


def test_sparse_product_equals_the_dense_one():
    rng = np.random.default_rng(0)
    for _ in range(20):
        left, right = rng.random((5, 7)) < 0.4, rng.random((7, 6)) < 0.4
        product = Rows.of(*np.nonzero(left), 5, 7).times(Rows.of(*np.nonzero(right), 7, 6))
        dense = np.zeros((5, 6), int)
        dense[product.entries(), product.columns] = product.counts
        assert (dense == left.astype(int) @ right.astype(int)).all()
