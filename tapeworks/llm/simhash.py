"""SimHash near-duplicates: fingerprints linked at a few differing bits.

A fingerprint's 64 bits are cut into blocks of 22, 22 and 20.  Two
fingerprints that differ in at most four bits differ in at most one bit of
the first or of the second block, or agree on the third.  The first two blocks
are covered by the codewords of a code in which every value lies at most one
bit from a codeword, its anchor: 15 bits of Hamming code and 7 free bits.  Each
fingerprint lives at its own anchor and also visits the anchors, at most two
bits away, at which a value one bit from its own would live.  So every link
has an anchor where one end lives and the other visits, and only those are
compared, by the whole fingerprint.  Where very many live at one anchor, they
are dealt to blocks, and each block meets everyone there in a task of its own.

Equal fingerprints are one node.  Links found at an anchor leave it as stars,
at most one row for each fingerprint, so a large group of near copies never
turns into all of its pairs.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeworks.llm.components import connected_components
from tapeworks.llm.row_keys import join_by_document
from tapeworks.operators.joins import join_small
from tapeworks.session import shared_root

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42
#: Hashes whose bits are counted at once, and pairs compared at once.
HASHES_AT_ONCE = 1 << 16
PAIRS_AT_ONCE = 1 << 21
#: Fingerprints living at one anchor that one task compares.
RESIDENTS_AT_ONCE = 1 << 15

COVERED_BITS, FREE_BITS, LAST_BITS = 15, 7, 20
BLOCK_BITS = COVERED_BITS + FREE_BITS
#: Bits of an anchor's key: those of a block and two for its number.
KEY_BITS = BLOCK_BITS + 2


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Majority bits of the hashes of all word shingles; 0 without words.

    ASCII letters are lower-cased and words end at ASCII white space.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    shingles = max(1, len(words) - shingle_words + 1)
    last = ends[min(shingle_words, len(words)) - 1 :].tolist()
    hashes = (xxhash.xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in zip(starts[:shingles].tolist(), last, strict=True))
    hashes = np.fromiter(hashes, np.uint64, shingles)
    ones = np.zeros(64, dtype=np.int64)
    for i in range(0, shingles, HASHES_AT_ONCE):
        part = hashes[i : i + HASHES_AT_ONCE].astype(">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > shingles).tobytes(), "big")


def with_fingerprint(docs: DataFrame, name: str, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` with the fingerprint of ``text`` as a signed 64-bit integer."""

    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        found = np.fromiter((fingerprint(t, shingle_words) for t in texts), np.uint64, len(texts))
        return pd.Series(found.view(np.int64))

    return docs.withColumn(name, fingerprints("text"))


def _nearest_codeword(values: np.ndarray) -> np.ndarray:
    """The Hamming codeword at most one bit from each 15-bit value."""
    syndrome = np.zeros_like(values)
    for bit in range(COVERED_BITS):
        syndrome ^= ((values >> bit) & 1) * (bit + 1)
    return np.where(syndrome > 0, values ^ (1 << np.maximum(syndrome - 1, 0)), values)


def _anchor(block: np.ndarray) -> np.ndarray:
    """The anchor of each 22-bit value, at most one bit away."""
    covered = block & ((1 << COVERED_BITS) - 1)
    return (block ^ covered) | _nearest_codeword(covered)


def home_anchors(prints: np.ndarray) -> np.ndarray:
    """Keys of the anchors where fingerprints live, one for each of the three blocks."""
    bits = prints.view(np.uint64)
    mask = np.uint64((1 << BLOCK_BITS) - 1)
    first, second = (_anchor(((bits >> np.uint64(block * BLOCK_BITS)) & mask).astype(np.int64)) for block in (0, 1))
    return np.concatenate([first, second | 1 << BLOCK_BITS, (bits >> np.uint64(2 * BLOCK_BITS)).astype(np.int64) | 2 << BLOCK_BITS])


def anchor_places(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where fingerprints live and visit: (anchor key, index of the fingerprint, lives there)."""
    bits = prints.view(np.uint64)
    everyone = np.arange(len(prints))
    keys, who, lives = [], [], []
    for block in (0, 1):
        value = ((bits >> np.uint64(block * BLOCK_BITS)) & np.uint64((1 << BLOCK_BITS) - 1)).astype(np.int64)
        own = _anchor(value)
        near = np.stack([_anchor(value ^ (1 << bit)) for bit in range(BLOCK_BITS)], axis=1)
        near.sort(axis=1)
        fresh = near != own[:, None]
        fresh[:, 1:] &= near[:, 1:] != near[:, :-1]
        row, column = np.nonzero(fresh)
        keys += [own | block << BLOCK_BITS, near[row, column] | block << BLOCK_BITS]
        who += [everyone, row]
        lives += [np.ones(len(own), dtype=bool), np.zeros(len(row), dtype=bool)]
    last = (bits >> np.uint64(2 * BLOCK_BITS)).astype(np.int64)
    keys.append(last | 2 << BLOCK_BITS)
    who.append(everyone)
    lives.append(np.ones(len(last), dtype=bool))
    return np.concatenate(keys), np.concatenate(who), np.concatenate(lives)


def _stars(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the same nodes as ``a``-``b`` do, one for each node at most."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = ends[: len(a)], ends[len(a) :]
    label = np.arange(len(nodes))
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if (new == label).all():
            tied = label != np.arange(len(nodes))
            return nodes[tied], nodes[label[tied]]
        label = new


def _links(key: np.ndarray, prints: np.ndarray, lives: np.ndarray, max_bits: int):
    """Compare all that live at each anchor with all that are there; rows are sorted by key."""
    starts = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
    sizes = np.diff(np.append(starts, len(key)))
    here = np.repeat(np.arange(len(starts)), sizes)
    residents = np.flatnonzero(lives)
    others = sizes[here[residents]]  # comparisons that each resident needs
    upto = np.cumsum(others)
    done = 0
    while done < len(residents):
        spent = upto[done - 1] if done else 0
        stop = max(done + 1, int(np.searchsorted(upto, spent + PAIRS_AT_ONCE, side="right")))
        mine, n = residents[done:stop], others[done:stop]
        a = np.repeat(mine, n)
        b = np.arange(len(a)) - np.repeat(np.cumsum(n) - n, n) + np.repeat(starts[here[mine]], n)
        near = np.bitwise_count(prints[a] ^ prints[b]) <= max_bits
        near &= prints[a] != prints[b]
        if near.any():
            yield _stars(prints[a[near]].view(np.int64), prints[b[near]].view(np.int64))
        done = stop


def _crowds_split(places: DataFrame, prints: DataFrame, residents_at_once: int) -> DataFrame:
    """``places`` with each crowded anchor replaced by blocks: everyone is in all of them but lives in one."""

    def homes(batches):
        for batch in batches:
            yield pd.DataFrame({"anchor": home_anchors(batch["fingerprint"].to_numpy(np.int64))})

    living = prints.select("fingerprint").mapInPandas(homes, "anchor long").groupBy("anchor").agg(F.count("*").alias("living"))
    crowded = living.where(F.col("living") > residents_at_once)
    crowded = crowded.select("anchor", F.ceil(F.col("living") / residents_at_once).alias("blocks")).checkpoint()
    anchors = crowded.count()
    if not anchors:
        return places
    blocks = F.coalesce("blocks", F.lit(1))
    dealt = join_small(places, crowded, "anchor", "left", small_rows=anchors).select(
        "anchor", "fingerprint", "lives", F.pmod(F.xxhash64("fingerprint"), blocks).alias("own"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("block")
    )
    key = F.col("anchor") + F.shiftleft(F.col("block").cast("long"), KEY_BITS)
    return dealt.select(key.alias("anchor"), "fingerprint", (F.col("lives") & (F.col("own") == F.col("block"))).alias("lives"))


def link_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS, residents_at_once: int = RESIDENTS_AT_ONCE) -> DataFrame:
    """Links (a, b) that connect all distinct values of ``fingerprint`` at most ``max_bits`` apart."""
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"the anchors find links of up to {MAX_BITS} bits")

    def placed(batches):
        for batch in batches:
            values = batch["fingerprint"].to_numpy(np.int64)
            key, who, lives = anchor_places(values)
            yield pd.DataFrame({"anchor": key, "fingerprint": values[who], "lives": lives})

    def compared(batches):
        held = None  # the last anchor of a batch may go on in the next
        for batch in batches:
            held = batch if held is None else pd.concat([held, batch], ignore_index=True)
            cut = int(np.searchsorted(held["anchor"].to_numpy(), held["anchor"].iloc[-1])) if len(held) else 0
            yield from linked(held.iloc[:cut])
            held = held.iloc[cut:]
        if held is not None:
            yield from linked(held)

    def linked(rows):
        if len(rows):
            arrays = rows["anchor"].to_numpy(), rows["fingerprint"].to_numpy(np.int64).view(np.uint64), rows["lives"].to_numpy(bool)
            for a, b in _links(*arrays, max_bits):
                yield pd.DataFrame({"a": a, "b": b})

    places = prints.select("fingerprint").mapInPandas(placed, "anchor long, fingerprint long, lives boolean")
    shared_root(prints.sparkSession)
    places = _crowds_split(places, prints, residents_at_once)
    return places.repartition("anchor").sortWithinPartitions("anchor").mapInPandas(compared, "a long, b long").distinct()


def _grouped(docs: DataFrame, shingle_words: int, max_bits: int) -> DataFrame:
    """(doc_id, text_hash, fingerprint, root, component_id) for every row; ``root`` names its group."""
    shared_root(docs.sparkSession)
    marked = with_fingerprint(docs.select("doc_id", "text"), "fingerprint", shingle_words)
    marked = marked.select("doc_id", F.xxhash64("text").alias("text_hash"), "fingerprint").checkpoint()
    classes = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")).checkpoint()
    roots = connected_components(link_fingerprints(classes, max_bits))
    rooted = classes.join(roots, F.col("fingerprint") == F.col("node"), "left").withColumn("root", F.coalesce("root", "fingerprint"))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = rooted.join(smallest, "root").select("fingerprint", "root", "component_id").checkpoint()
    return marked.join(named, "fingerprint")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` among the documents reachable
    over links; null ids are never the smallest, and rows that repeat an id
    keep their own fingerprints.  Texts without words have fingerprint zero
    and link like any other.
    """
    return _grouped(docs, shingle_words, max_bits).select("doc_id", "fingerprint", "component_id")


def keep_one_of_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one row of each group of near copies.

    The row with the smallest ``doc_id`` stays, one without an id only where
    the group has no other.  Of rows that repeat both id and text, any one stays.
    """
    rows = _grouped(docs, shingle_words, max_bits).groupBy("root", "doc_id", "text_hash").agg(F.count("*").alias("copies"))
    rank = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash", "copies")
    firsts = rows.groupBy("root").agg(F.min(rank).alias("first")).select("first.*").checkpoint()
    kept = join_by_document(docs, firsts.where("copies = 1"), "left_semi")
    repeated = firsts.where("copies > 1")
    if repeated.isEmpty():
        return kept
    return kept.unionByName(join_by_document(docs, repeated, "left_semi").dropDuplicates(["doc_id", "text"]))
