"""Substring dedup: keep one copy of each line and sentence that documents share.

Lines are cut into sentences, so that a passage is also found inside longer
lines.  Sentences are normalised (case and white space), hashed, and grouped
over the whole corpus by their 128-bit digests.  Of equal ones the first by
document id and position stays; the others are removed, and their places in the
original text are kept with the result.
"""

from __future__ import annotations

import re

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeworks.llm.row_keys import join_by_document
from tapeworks.session import shared_root

#: Lines of fewer characters, such as brackets and list marks, repeat by chance and stay.
MIN_CHARS = 8
#: Shorter sentences inside a line only count together with their neighbours.
SENTENCE_CHARS = 40

SENTENCE_END = re.compile(r"""(?<=[.!?])["'”’»)\]]*+\s+|(?<=[。！？｡।۔])[」』”’）]*+\s*+""")

SPANS = "array<struct<start:int,end:int>>"


def _plain(text: str) -> str:
    return " ".join(text.lower().split())


def _sentences(line: str):
    """(start, end, text to hash) of the sentences of a line, which cover it without gaps.

    A short sentence is hashed with its neighbours and its place among them,
    so it repeats only where they do.
    """
    cuts = sorted({0, len(line), *(match.end() for match in SENTENCE_END.finditer(line))})
    parts = [_plain(line[a:b]) for a, b in zip(cuts, cuts[1:], strict=False)]
    if len(parts) == 1 or sum(map(len, parts)) < SENTENCE_CHARS:
        yield 0, len(line), _plain(line)
        return
    for i, part in enumerate(parts):
        first, last, size = i, i + 1, len(part)
        while size < SENTENCE_CHARS:
            if first:
                first -= 1
                size += len(parts[first])
            else:
                size += len(parts[last])
                last += 1
        yield cuts[i], cuts[i + 1], part if last - first == 1 else "\n".join([str(i - first), *parts[first:last]])


def _units(text: str | None, min_chars: int):
    """(start, end, digest) of each sentence of the lines with enough characters."""
    start = 0
    for line in (text or "").split("\n"):
        if len(_plain(line)) >= min_chars:
            for a, b, plain in _sentences(line):
                yield start + a, start + b, xxhash.xxh3_128_digest(plain.encode("utf-8", "surrogatepass"))
        start += len(line) + 1


def line_digests(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """(doc_id, text_hash, start, end, digest) of every sentence in lines of ``min_chars`` characters or more."""

    def hashed(batches):
        for batch in batches:
            rows = [(i, *unit) for i, text in enumerate(batch["text"]) for unit in _units(text, min_chars)]
            frame = pd.DataFrame(rows, columns=["row", "start", "end", "digest"])
            for name in ("doc_id", "text_hash"):
                frame[name] = batch[name].take(frame["row"].astype("int64")).array
            yield frame.drop(columns="row")

    ids = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    return rows.mapInPandas(hashed, f"start int, end int, digest binary, doc_id {ids}, text_hash long")


def repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """(doc_id, text_hash, removed): the spans of each document that repeat an earlier line or sentence."""
    shared_root(docs.sparkSession)
    lines = line_digests(docs, min_chars)  # hashed twice, as stored digests take as much room as the texts
    rank = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash", "start")
    groups = lines.groupBy("digest").agg(F.min(rank).alias("first"), F.count("*").alias("copies"))
    shared = groups.where("copies > 1").select("digest", "first").checkpoint()
    later = lines.join(shared, "digest").where(F.col("first") < rank)
    span = F.struct("start", "end")
    return later.groupBy("doc_id", "text_hash").agg(F.array_sort(F.collect_set(span)).alias("removed"))


def _cut(text: str | None, spans) -> str | None:
    """``text`` without ``spans``; a line that goes as a whole takes its line feed along."""
    if text is None or spans is None:
        return text
    joined = []
    for span in spans:
        if joined and joined[-1][1] == span["start"]:
            joined[-1][1] = span["end"]
        else:
            joined.append([span["start"], span["end"]])
    kept, at = [], 0
    for start, end in joined:
        kept.append(text[at:start])
        whole = (start == 0 or text[start - 1] == "\n") and text[end : end + 1] == "\n"
        at = end + whole
    return "".join([*kept, text[at:]])


def dedup_lines(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """``docs`` without repeated lines and sentences in ``text``, and with ``removed``.

    ``removed`` lists the spans (start, end) of what is removed, in code points
    of the original text; sentences that follow each other have one span each.  Null texts stay
    null.  Rows that repeat both id and text are one document: what is removed
    from one is removed from all.  Null ids rank last.
    """
    joined = join_by_document(docs.drop("removed"), repeated_lines(docs, min_chars).checkpoint(), "left")

    @F.pandas_udf("string")
    def without(texts: pd.Series, removed: pd.Series) -> pd.Series:
        return pd.Series(map(_cut, texts, removed), dtype="object")

    cut = F.when(F.col("removed").isNotNull(), without("text", "removed")).otherwise(F.col("text"))
    return joined.withColumn("text", cut).withColumn("removed", F.coalesce("removed", F.array().cast(SPANS)))
