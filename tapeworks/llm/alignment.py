"""Align the tokens that two tokenizers cut the same texts into.

Both tokenizers are lossless, so each token covers a range of the text's
bytes.  Each side is a sparse matrix of tokens by bytes; the product of one with
the other transposed gives every pair of tokens that overlap, and by how many
bytes.  Where a token of either side ends at the same byte, a group ends: both
sides spell the same bytes within it.  The matrices of tokens by the group that
they close give, by the same product, the tokens that end together.  Knowledge
about tokens, such as the probabilities of a teacher model, is carried over
along these links.

Neither tokenizer joins what lies before a space or line feed with what
follows, so texts are cut there and each distinct word is aligned once.
"""

from __future__ import annotations

import functools
import itertools
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeworks.llm.byte_level import byte_letters
from tapeworks.llm.ragged import Numbered, Ragged
from tapeworks.llm.sparse import Rows
from tapeworks.operators.joins import join_small
from tapeworks.session import run_folder

#: A word with the white space before it.  Both tokenizers may join a word with a tab or carriage return after it.
WORD = re.compile(r"[ \n][ \t-\r]*[^ \t-\r]*(?:[\t\v\f\r][ \t-\r]*[^ \t-\r]*)*")
#: White space that the word pattern doesn't know; texts with it are aligned as a whole.
OTHER_SPACE = re.compile(r"[\x85\xa0  -     　]")
BYTE_PIECE = re.compile(r"<0x([0-9A-F]{2})>")
#: Characters of text that are aligned at once, and aligned words remembered; beyond it the memory starts anew.
PORTION_CHARS, REMEMBERED_WORDS = 1 << 19, 1 << 17


@dataclass
class Alignment:
    """Links between tokens of two sides, as rows of side A with columns of side B."""

    overlaps: Rows
    ends: Rows
    group_of_a: np.ndarray
    group_of_b: np.ndarray


def _listed(values: np.ndarray, ascending: np.ndarray) -> np.ndarray:
    """Which values occur in a sorted list."""
    return np.searchsorted(ascending, values, side="right") > np.searchsorted(ascending, values, side="left")


def align_tokens(a_lengths: np.ndarray, b_lengths: np.ndarray) -> Alignment:
    """Align two cuts of the same bytes, given by the number of bytes of each token."""
    a_ends, b_ends = np.cumsum(a_lengths), np.cumsum(b_lengths)
    size = int(a_ends[-1]) if len(a_ends) else 0
    a_bytes = Rows.of(np.repeat(np.arange(len(a_ends)), a_lengths), np.arange(size), len(a_ends), size)
    bytes_b = Rows.of(np.arange(size), np.repeat(np.arange(len(b_ends)), b_lengths), size, len(b_ends))
    cuts = a_ends[_listed(a_ends, b_ends) & (np.diff(a_ends, prepend=-1) > 0)]
    group_of_a, group_of_b = np.searchsorted(cuts, a_ends), np.searchsorted(cuts, b_ends)
    a_last, b_last = np.flatnonzero(_listed(a_ends, cuts)), np.flatnonzero(_listed(b_ends, cuts))
    a_closes = Rows.of(a_last, group_of_a[a_last], len(a_ends), len(cuts))
    closed_b = Rows.of(group_of_b[b_last], b_last, len(cuts), len(b_ends))
    return Alignment(a_bytes.times(bytes_b), a_closes.times(closed_b), group_of_a, group_of_b)


class WordAligner:
    """Aligned words of a byte-level tokenizer (A) and a piece tokenizer (B) that writes a space before each text."""

    def __init__(self, a_path: str, b_path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task for each core
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_file(a_path)
        self.a.encode_special_tokens = True  # their strings in a text are ordinary text
        self.b = SentencePieceProcessor(model_file=b_path)
        code = {letter: byte for byte, letter in enumerate(byte_letters())}
        self.a_bytes = [b""] * self.a.get_vocab_size()
        for token, number in self.a.get_vocab().items():
            self.a_bytes[number] = bytes(code[c] for c in token) if all(c in code for c in token) else token.encode()
        self.b_bytes = [self._piece_bytes(self.b.id_to_piece(i)) for i in range(self.b.get_piece_size())]
        self.space = self.b.piece_to_id("▁")
        # Cuts are safe unless some piece reaches over one.
        self.by_word = not any(re.search(r"[^ \t-\r][ \n]", piece.decode(errors="replace")) for piece in self.b_bytes)
        ids = range(max(len(self.a_bytes), len(self.b_bytes)))
        self.written = np.array([[f"{i}{mark}" for i in ids] for mark in ",|;\n"], dtype=object)
        self.lengths = [np.array([len(token) for token in side], np.int64) for side in (self.a_bytes, self.b_bytes)]
        self._forget()

    @staticmethod
    def _piece_bytes(piece: str) -> bytes:
        byte = BYTE_PIECE.fullmatch(piece)
        return bytes([int(byte[1], 16)]) if byte else piece.replace("▁", " ").encode()

    def _forget(self) -> None:
        self.words, self.links, self.groups = Numbered(), Ragged(np.int64), []
        self.sizes = np.empty((0, 4), np.int64)  # tokens A, tokens B, groups, overlaps; -1 if not lossless

    def _b_ids(self, words: list[str]) -> list[list[int]]:
        """Tokens B of words; the space that the tokenizer writes first stands for their own or is taken off."""
        found = self.b.encode([w[1:] if w[0] == " " else w for w in words], num_threads=1)
        return [([self.space] if w == " " else ids) if w[0] == " " else ids[1:] for w, ids in zip(words, found, strict=True)]

    def _align(self, words: list[str]) -> None:
        """Align new words, all at once, and remember the results."""
        a_ids = [e.ids for e in self.a.encode_batch_fast(words, add_special_tokens=False)]
        b_ids = self._b_ids(words)
        for place in self._altered(words, a_ids, self.a_bytes) + self._altered(words, b_ids, self.b_bytes):
            a_ids[place] = b_ids[place] = []
        flat_a, flat_b = (np.array(list(itertools.chain.from_iterable(side)), np.int64) for side in (a_ids, b_ids))
        found = align_tokens(self.lengths[0][flat_a], self.lengths[1][flat_b])
        a_ends, b_ends = (np.cumsum([len(ids) for ids in side]) for side in (a_ids, b_ids))

        def per_word(rows: np.ndarray) -> np.ndarray:
            return np.bincount(np.searchsorted(a_ends, rows, side="right"), minlength=len(words))

        closing = found.ends.entries()
        self.links.add(flat_a[closing] * len(self.b_bytes) + flat_b[found.ends.columns], per_word(closing))
        group_ends = np.concatenate([[0], found.group_of_a + 1])[a_ends]
        counts = [a_ends, b_ends, group_ends, np.cumsum(per_word(found.overlaps.entries()))]
        sizes = np.diff(np.stack(counts, axis=1), axis=0, prepend=0)
        lossless = sizes[:, 0] > 0
        sizes[~lossless] = -1
        self.sizes = np.concatenate([self.sizes, sizes])
        written = iter(self._written(flat_a, flat_b, found, group_ends))
        self.groups += [next(written) if whole else "" for whole in lossless.tolist()]

    @staticmethod
    def _altered(words: list[str], ids: list[list[int]], token_bytes: list[bytes]) -> list[int]:
        """Places of the words that their tokens don't spell byte by byte."""
        spelled = [b"".join(map(token_bytes.__getitem__, tokens)) for tokens in ids]
        return [place for place, (word, text) in enumerate(zip(words, spelled, strict=True)) if word.encode() != text]

    def _written(self, flat_a: np.ndarray, flat_b: np.ndarray, found: Alignment, group_ends: np.ndarray) -> list[str]:
        """The groups of each word with tokens as text: ids joined by commas, sides by a bar, groups by semicolons."""
        side = np.concatenate([found.group_of_a * 2, found.group_of_b * 2 + 1])
        order = np.argsort(side, kind="stable")
        ids, side = np.concatenate([flat_a, flat_b])[order], side[order]
        same_side, same_group = side[:-1] == side[1:], side[:-1] // 2 == side[1:] // 2
        after = np.concatenate([np.where(same_side, 0, np.where(same_group, 1, 2)), [2]])[: len(ids)]
        after[np.searchsorted(side, group_ends[np.diff(group_ends, prepend=0) > 0] * 2) - 1] = 3
        return "".join(self.written[after, ids].tolist()).split("\n")

    def align(self, texts: list[str | None]) -> dict[str, pa.Array]:
        """Columns of ``align_documents`` for some texts."""
        if len(self.words) > REMEMBERED_WORDS:
            self._forget()
        cut = [self._cut(text) for text in texts]
        numbers = [np.fromiter(map(self.words.__getitem__, words), np.int64, len(words)) for words in cut]
        if self.words.fresh:
            self._align(self.words.fresh)
            self.words.fresh = []
        whole = [found if len(found) and self.sizes[found, 0].min() >= 0 else found[:0] for found in numbers]
        links, lengths = self.links.take(np.concatenate(whole))
        ends = np.cumsum([len(found) for found in whole])
        link_ends = np.concatenate([[0], np.cumsum(lengths)])[np.concatenate([[0], ends])]
        totals = np.stack([self.sizes[found].sum(axis=0) for found in whole])
        columns = {name: pa.array(totals[:, i]) for i, name in enumerate(["n_a", "n_b", "n_groups", "n_overlaps"])}
        columns["groups"] = pa.array([";".join(map(self.groups.__getitem__, found.tolist())) for found in whole], pa.string())
        pairs = [pa.array(side.astype(np.int32)) for side in np.divmod(links, len(self.b_bytes))]
        columns["links"] = pa.ListArray.from_arrays(pa.array(link_ends.astype(np.int32)), pa.StructArray.from_arrays(pairs, ["a", "b"]))
        return columns

    def _cut(self, text: str | None) -> list[str]:
        if not text:
            return []
        if not self.by_word or not text.isascii() and OTHER_SPACE.search(text):
            return [" " + text]
        return WORD.findall(" " + text)


@functools.cache
def word_aligner(a_path: str, b_path: str) -> WordAligner:
    """One aligner for each Python worker, whatever number of tasks it runs."""
    return WordAligner(a_path, b_path)


def _portions(batch: pa.RecordBatch) -> Iterator[tuple[pa.Array, list[str | None]]]:
    texts, first, chars = batch["text"].to_pylist(), 0, 0
    for place, text in enumerate(texts):
        chars += len(text or "")
        if chars >= PORTION_CHARS or place == len(texts) - 1:
            yield batch["doc_id"].slice(first, place + 1 - first), texts[first : place + 1]
            first, chars = place + 1, 0


def align_documents(docs: DataFrame, a_tokenizer: str, b_tokenizer: str) -> DataFrame:
    """Align both tokenizers' tokens of every document (doc_id, text).

    Returns (doc_id, n_a, n_b, n_groups, n_overlaps, groups, links).  ``groups``
    lists token ids as ``a1,a2|b1;a3|b2,b3``; ``links`` has the ids (a, b) of each
    two tokens that end together.  The tokenizers are paths that every worker can read.
    Null and empty texts and texts that a tokenizer doesn't give back byte by
    byte have no tokens.  Rows that share an id are aligned each on its own;
    other columns are ignored.
    """
    doc_type = docs.schema["doc_id"].dataType.simpleString()

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = word_aligner(a_tokenizer, b_tokenizer)
        for batch in batches:
            for ids, texts in _portions(batch):
                yield pa.RecordBatch.from_pydict({"doc_id": ids, **aligner.align(texts)})

    columns = f"doc_id {doc_type}, n_a long, n_b long, n_groups long, n_overlaps long, groups string, links array<struct<a: int, b: int>>"
    return docs.select("doc_id", "text").mapInArrow(align, columns)


def with_link_counts(aligned: DataFrame) -> DataFrame:
    """Replace ``links`` by how common they are in the whole corpus: ``n_best`` and ``count_sum``.

    A pair of tokens counts as often as it is linked in any document.  ``n_best``
    counts the links whose pair is the most common one of its token B, ties
    included; ``count_sum`` adds up the counts of all links.  ``aligned`` is
    computed once and stored in the shared folder.
    """
    folder = run_folder(aligned.sparkSession, "alignment")
    aligned.withColumn("row", F.monotonically_increasing_id()).write.parquet(folder)
    stored = aligned.sparkSession.read.parquet(folder)
    pair = F.shiftleft(F.col("link.a").cast("long"), 32) + F.col("link.b")
    links = stored.select("row", F.explode("links").alias("link")).select("row", "link.b", pair.alias("pair"))
    # Of two linked tokens, one ends with the bytes of the other, so there are
    # fewer pairs than both vocabularies have bytes, however large the corpus.
    pairs = links.groupBy("pair", "b").agg(F.count("*").alias("count")).checkpoint()
    most = pairs.groupBy("b").agg(F.max("count").alias("most"))
    rated = pairs.join(most, "b").select("pair", "count", (F.col("count") == F.col("most")).cast("long").alias("best"))
    by_row = join_small(links.select("row", "pair"), rated, "pair", small_rows=pairs.count()).groupBy("row")
    counted = stored.drop("links").join(by_row.agg(F.sum("best").alias("n_best"), F.sum("count").alias("count_sum")), "row", "left")
    return counted.drop("row").fillna(0, ["n_best", "count_sum"])
