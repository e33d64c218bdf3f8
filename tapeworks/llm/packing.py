"""Pack tokenized documents into training sequences with next to no padding.

Documents are cut at the sequence length; what remains of each is a piece of
some shorter length.  Pieces of one length are alike, so packing needs only
their counts, a table that never has more rows than a sequence has tokens.
Minimum bin slack fills one sequence after another from it: the longest piece
left goes in first, and a subset-sum search over the other lengths finds the
multiset that comes closest to filling the rest.  The search keeps all sums
within reach as bits of one integer, and steps back through its stages for the
number of pieces of each length.  A filling that leaves no gap is repeated as
often as the counts allow.  Pieces that fit into none are laid end to end and cut
wherever a sequence ends; the last sequences have lengths that are powers of
two, which need no padding.
"""

from __future__ import annotations

import functools
import os
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapeworks.llm.byte_level import byte_letters
from tapeworks.llm.ragged import Numbered, Ragged
from tapeworks.operators.joins import join_small
from tapeworks.session import run_folder

CAPACITY, END_ID = 4096, 2
#: Bytes of text that are tokenized at once; a longer text stands alone.
PORTION_BYTES = 1 << 22
#: Ids remembered for words met before; beyond it the memory starts anew.
REMEMBERED_IDS = 1 << 21
#: Words in lower case that need no normalising and hold no mark, and the parts that the tokenizer cuts them into.
PLAIN_WORD = re.compile(r"[!-;=-@\[-~ß-öø-ÿ]+")
PLAIN_PARTS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^a-zß-öø-ÿ0-9]+")


class WordEncoder:
    """Token ids of whole texts by a tokenizer that drops white space and case.

    No token of such a tokenizer spans white space, so each distinct word is
    encoded once and its ids are reused wherever it occurs.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task for each core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        letters = byte_letters()
        self.letters = {code: "".join(letters[byte] for byte in chr(code).encode()) for code in range(0xDF, 0x100)}
        self._forget()

    def _forget(self) -> None:
        self.words, self.ids = Numbered(), Ragged(np.uint32)

    def _encode_words(self, words: list[str]) -> None:
        model, encoded, others = self.tokenizer.model, [None] * len(words), []
        for place, word in enumerate(words):
            if PLAIN_WORD.fullmatch(word):
                parts = PLAIN_PARTS.findall(word)
                if not word.isascii():
                    parts = [part.translate(self.letters) for part in parts]
                encoded[place] = [token.id for part in parts for token in model.tokenize(part)]
            else:
                others.append(place)
        for place, found in zip(others, self.tokenizer.encode_batch([words[i] for i in others], add_special_tokens=False), strict=True):
            encoded[place] = found.ids
        self.ids.add(np.array([i for ids in encoded for i in ids], np.uint32), [len(ids) for ids in encoded])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, and the number of ids of each; a null text has none."""
        if len(self.ids.values) > REMEMBERED_IDS:
            self._forget()
        # Marks such as <|endoftext|> are known in lower case only, so texts that may have one keep their case.
        marked = pc.fill_null(pc.match_substring(texts, "<|"), False)
        words = pc.ascii_split_whitespace(pc.if_else(marked, texts, pc.ascii_lower(texts)))
        found = words.flatten().dictionary_encode()
        numbers = np.fromiter(map(self.words.__getitem__, found.dictionary.to_pylist()), np.int64, len(found.dictionary))
        if self.words.fresh:
            self._encode_words(self.words.fresh)
            self.words.fresh = []
        ids, lengths = self.ids.take(numbers[found.indices.to_numpy()])
        word_ends = np.cumsum(pc.fill_null(pc.list_value_length(words), 0).to_numpy())
        ends = np.concatenate([[0], np.cumsum(lengths)])[word_ends]
        return ids, np.diff(ends, prepend=0)


@functools.cache
def word_encoder(path: str) -> WordEncoder:
    """One encoder for each Python worker, whatever number of tasks it runs."""
    return WordEncoder(path)


def _portions(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    sizes = pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy().cumsum()
    first = 0
    while first < batch.num_rows:
        done = sizes[first - 1] if first else 0
        upto = max(first + 1, int(np.searchsorted(sizes, done + PORTION_BYTES, side="right")))
        yield batch.slice(first, upto - first)
        first = upto


def tokenized_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Documents as pieces of at most ``capacity`` ids, each document closed by ``end_id``.

    Returns (doc_id, doc_tokens, start, length, ids, part, number): ``ids`` holds
    the piece's ids as little-endian unsigned 32-bit integers, and ``number``
    counts the pieces of one length within a task's ``part``.
    """
    doc_type = docs.schema["doc_id"].dataType.simpleString()

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, met = word_encoder(tokenizer), TaskContext.get().partitionId(), Counter()
        for batch in batches:
            for rows in _portions(batch):
                ids, lengths = encoder.encode(rows["text"])
                ends = np.cumsum(lengths)
                closed = np.insert(ids, ends, end_id).astype("<u4")
                doc_tokens = lengths + 1
                pieces = -(-doc_tokens // capacity)
                doc = np.repeat(np.arange(rows.num_rows), pieces)
                start = (np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * capacity
                length = np.minimum(doc_tokens[doc] - start, capacity)
                numbers = np.empty(len(doc), np.int64)
                for place, size in enumerate(length.tolist()):
                    numbers[place] = met[size]
                    met[size] += 1
                # Pieces follow each other without gaps, so their ids are one buffer cut at their ends.
                offsets = np.concatenate([[0], np.cumsum(length * 4)]).astype(np.int64)
                packed = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(doc), [None, pa.py_buffer(offsets), pa.py_buffer(closed)])
                columns = {
                    "doc_id": rows["doc_id"].take(pa.array(doc)),
                    "doc_tokens": doc_tokens[doc],
                    "start": start,
                    "length": length,
                    "ids": packed.cast(pa.binary()),
                    "part": np.full(len(doc), part, np.int64),
                    "number": numbers,
                }
                yield pa.RecordBatch.from_pydict(columns)

    columns = f"doc_id {doc_type}, doc_tokens long, start long, length long, ids binary, part long, number long"
    return docs.select("doc_id", "text").mapInArrow(tokenize, columns)


def fill_gap(counts: dict[int, int], gap: int) -> Counter:
    """The multiset of lengths, none more often than counted, whose sum comes closest to ``gap`` from below."""
    reach, stages = 1, []
    for length in sorted((n for n in counts if n <= gap), reverse=True):
        left, step = min(counts[length], gap // length), 1
        while left and not reach >> gap & 1:
            copies = min(step, left)
            stages.append((length, copies, reach))
            reach |= (reach << length * copies) & ((1 << gap + 1) - 1)
            left, step = left - copies, step * 2
    total, chosen = reach.bit_length() - 1, Counter()
    for length, copies, before in reversed(stages):
        if not before >> total & 1:
            chosen[length] += copies
            total -= length * copies
    return chosen


@dataclass
class Plan:
    """Where the pieces of each length go, in the order of their numbers.

    ``runs`` has for each length its (first number, pieces in a sequence, first
    sequence, offset); pieces from ``loose_from`` on lie end to end from
    ``loose_at`` on, in a stream that starts at sequence ``stream_sequence``.
    """

    capacity: int
    runs: dict[int, list[tuple[int, int, int, int]]] = field(default_factory=dict)
    loose_from: dict[int, int] = field(default_factory=dict)
    loose_at: dict[int, int] = field(default_factory=dict)
    stream_sequence: int = 0
    stream_tokens: int = 0

    def sequence_in_stream(self, position: int) -> tuple[int, int, int]:
        """Number, start and end of the stream's sequence at a position."""
        whole = self.stream_tokens // self.capacity
        number, start, size = position // self.capacity, position // self.capacity * self.capacity, self.capacity
        if number == whole:
            left = self.stream_tokens - start
            size = 1 << left.bit_length() - 1
            while position >= start + size:
                number, start, left = number + 1, start + size, left - size
                size = 1 << left.bit_length() - 1
        return self.stream_sequence + number, start, start + size

    def places(self, length: int, number: int) -> list[dict]:
        """The parts that a piece is laid down in: from where, how long, in which sequence and where there."""
        if number < self.loose_from[length]:
            runs = self.runs[length]
            low, high = 0, len(runs)
            while high - low > 1:
                middle = (low + high) // 2
                low, high = (middle, high) if runs[middle][0] <= number else (low, middle)
            first, copies, sequence, offset = runs[low]
            turn, place = divmod(number - first, copies)
            return [{"from": 0, "length": length, "sequence_id": sequence + turn, "offset": offset + place * length}]
        begin = position = self.loose_at[length] + (number - self.loose_from[length]) * length
        parts = []
        while position < begin + length:
            sequence, start, end = self.sequence_in_stream(position)
            size = min(end, begin + length) - position
            parts.append({"from": position - begin, "length": size, "sequence_id": sequence, "offset": position - start})
            position += size
        return parts


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY) -> Plan:
    """Fill sequences from the number of pieces of each length."""
    left, plan, sequence = dict(counts), Plan(capacity), 0
    used, loose = Counter(), Counter()
    while left:
        longest = max(left)
        others = {n: count - (n == longest) for n, count in left.items() if count > (n == longest)}
        chosen = fill_gap(others, capacity - longest)
        chosen[longest] += 1
        if sum(n * copies for n, copies in chosen.items()) < capacity:
            loose[longest] = left.pop(longest)
            continue
        times = min(left[n] // copies for n, copies in chosen.items())
        offset = 0
        for n, copies in sorted(chosen.items(), reverse=True):
            plan.runs.setdefault(n, []).append((used[n], copies, sequence, offset))
            offset += n * copies
            used[n] += copies * times
            left[n] -= copies * times
            if not left[n]:
                del left[n]
        sequence += times
    plan.stream_sequence = sequence
    for n in sorted(counts, reverse=True):
        plan.loose_from[n], plan.loose_at[n] = used[n], plan.stream_tokens
        plan.stream_tokens += n * loose[n]
    return plan


def pack(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Lay all documents (doc_id, text) into sequences of at most ``capacity`` ids.

    Returns a row for each piece: (doc_id, start, length, ids, doc_tokens,
    sequence_id, offset), where ``ids`` holds little-endian unsigned 32-bit
    integers.  ``tokenizer`` is the path of a tokenizer file that every worker can
    read.  A null text counts as empty and has ``end_id`` alone.  Rows that share
    an id, or have none, are packed each on its own; other columns are ignored.
    """
    folder = run_folder(docs.sparkSession, "packing")
    tokenized_pieces(docs, tokenizer, capacity, end_id).write.option("compression", "zstd").parquet(folder)
    pieces = docs.sparkSession.read.parquet(folder)
    sizes = pieces.groupBy("part", "length").agg(F.count("*").alias("pieces")).checkpoint()
    # One row for each length: never more than ``capacity``.
    counts = {row["length"]: row["pieces"] for row in sizes.groupBy("length").agg(F.sum("pieces").alias("pieces")).collect()}
    plan = plan_sequences(counts, capacity)

    before = F.sum("pieces").over(Window.partitionBy("length").orderBy("part")) - F.col("pieces")
    earlier = sizes.select("part", "length", before.alias("before"))
    numbered = join_small(pieces, earlier, ["part", "length"], small_rows=sizes.count())

    @F.pandas_udf("array<struct<from: int, length: long, sequence_id: long, offset: long>>")
    def places(length: pd.Series, number: pd.Series) -> pd.Series:
        return pd.Series([plan.places(*piece) for piece in zip(length.tolist(), number.tolist(), strict=True)])

    placed = numbered.withColumn("place", F.explode(places("length", F.col("before") + F.col("number"))))
    return placed.select(
        "doc_id",
        (F.col("start") + F.col("place.from")).alias("start"),
        "place.length",
        F.substring("ids", F.col("place.from") * 4 + 1, (F.col("place.length") * 4).cast("int")).alias("ids"),
        "doc_tokens",
        "place.sequence_id",
        "place.offset",
    )
