"""Language ID: label the spans of each text by language, and the text as a whole.

Words are runs of letters.  A word's script leaves only the languages that use
it; its score for each of those is the log likelihood of its character
trigrams, hashed into a fixed number of buckets, so the model's size depends
on the number of languages alone.  Viterbi decoding with a penalty for each
switch turns the scores into spans: a foreign name doesn't end a span, a
foreign sentence does.

Neighbouring words that favour the same language are decoded as one: a best
path never has to switch between them.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeworks.llm.ngrams import FlatTexts, portions

BUCKET_BITS = 18
#: Log likelihood that a change of language must gain.
SWITCH_PENALTY = 12.0
#: A language uses the scripts that make up this share of its letters.
SCRIPT_SHARE = 0.01
UNKNOWN = "und"

#: First code point after the start of each script's ranges, with the script's name.
SCRIPTS = [
    (0x0000, "latin"),
    (0x0370, "greek"),
    (0x0400, "cyrillic"),
    (0x0530, "armenian"),
    (0x0590, "hebrew"),
    (0x0600, "arabic"),
    (0x0900, "indic"),
    (0x0E00, "thai"),
    (0x0E80, "other"),
    (0x1100, "hangul"),
    (0x1200, "other"),
    (0x1E00, "latin"),
    (0x1F00, "greek"),
    (0x2000, "other"),
    (0x3040, "kana"),
    (0x3100, "han"),
    (0xAC00, "hangul"),
    (0xD800, "other"),
    (0xF900, "han"),
    (0xFB00, "other"),
]
SCRIPT_NAMES = sorted({name for _, name in SCRIPTS})

_UNITS = [chr(i) for i in range(1 << 16)]
IS_LETTER = np.array([c.isalpha() for c in _UNITS])
LOWER = np.array([ord(c.lower()) if len(c.lower()) == 1 else ord(c) for c in _UNITS], dtype=np.uint16)
SCRIPT = np.array([SCRIPT_NAMES.index(name) for _, name in SCRIPTS], dtype=np.int8)[
    np.searchsorted([start for start, _ in SCRIPTS], np.arange(1 << 16), side="right") - 1
]


def _letters(units: np.ndarray) -> np.ndarray:
    """Which UTF-16 units belong to a letter; one above U+FFFF takes two units."""
    letter = IS_LETTER[units]
    first = np.flatnonzero((units[:-1] & 0xFC00) == 0xD800)
    if len(first):
        codes, which = np.unique(((units[first].astype(np.int64) - 0xD7C0) << 10) + (units[first + 1] & 0x3FF), return_inverse=True)
        letter[first] = letter[first + 1] = np.array([chr(code).isalpha() for code in codes])[which]
    return letter


class Words:
    """The words of several texts, with the trigram buckets of each."""

    def __init__(self, texts: list[str | None]):
        self.flat = flat = FlatTexts(texts)
        letter = _letters(flat.units)
        begins = letter & ~np.concatenate([[False], letter[:-1]])
        ends = ~letter & np.concatenate([[False], letter[:-1]])
        self.starts = np.flatnonzero(begins)
        self.stops = np.flatnonzero(ends)
        if len(self.stops) < len(self.starts):
            self.stops = np.append(self.stops, len(letter))
        units = np.where(letter, LOWER[flat.units], np.uint16(ord(" "))).astype(np.uint32)
        mixed = units * np.uint32(0x9E3779B1)
        mixed[1:] += units[:-1] * np.uint32(0x85EBCA77)
        mixed[2:] += units[:-2] * np.uint32(0xC2B2AE3D)
        mixed ^= mixed >> np.uint32(15)
        used = letter | ends  # the place after a word holds its ending
        self.buckets = (mixed[used] * np.uint32(0x27D4EB2F)) >> np.uint32(32 - BUCKET_BITS)
        lengths = self.stops - self.starts + (self.stops < len(letter))
        self.first_bucket = np.cumsum(lengths) - lengths
        self.script = SCRIPT[flat.units[self.starts]]
        self.text = np.searchsorted(flat.ends, self.starts, side="right")


@dataclass
class Model:
    """Log likelihoods (bucket, language) and the scripts (script, language) in use."""

    languages: list[str]
    scores: np.ndarray
    scripts: np.ndarray

    def word_scores(self, words: Words) -> np.ndarray:
        by_word = np.add.reduceat(self.scores[words.buckets], words.first_bucket, axis=0, dtype=np.float32)
        return np.where(self.scripts[words.script], by_word, by_word.min(axis=1, keepdims=True) - 100.0)


def train(texts: DataFrame, bucket_bits: int = BUCKET_BITS) -> Model:
    """Count the trigrams and scripts of each non-null ``lang`` over all its texts."""

    def counted(batches):
        for batch in batches:
            for lang, part in batch.groupby("lang"):
                for texts in portions(part["text"].tolist()):
                    words = Words(texts)
                    n = np.bincount(words.buckets, minlength=1 << bucket_bits)
                    letters = np.bincount(words.script, words.stops - words.starts, minlength=len(SCRIPT_NAMES))
                    found = np.concatenate([n, letters.astype(np.int64)])
                    place = np.flatnonzero(found)
                    yield pd.DataFrame({"lang": lang, "place": place, "n": found[place]})

    parts = texts.where("lang is not null and text is not null").select("lang", "text").mapInPandas(counted, "lang string, place long, n long")
    counts = parts.groupBy("lang", "place").agg(F.sum("n").alias("n")).toArrow().to_pandas()
    languages = sorted(counts["lang"].unique())
    table = np.zeros(((1 << bucket_bits) + len(SCRIPT_NAMES), len(languages)))
    table[counts["place"], np.searchsorted(languages, counts["lang"])] = counts["n"]
    grams, letters = table[: 1 << bucket_bits], table[1 << bucket_bits :]
    smoothed = grams + 0.1
    scripts = letters >= SCRIPT_SHARE * np.maximum(letters.sum(axis=0), 1)
    scripts[~scripts.any(axis=1)] = True  # no language is known to use it: none is ruled out
    return Model(languages, np.log(smoothed / smoothed.sum(axis=0)).astype(np.float32), scripts)


def viterbi(scores: np.ndarray, starts: np.ndarray, penalty: float) -> np.ndarray:
    """Best state of each row of ``scores``; a sequence begins at each of ``starts``.

    All sequences advance together, the longest first, so that those still
    running are always the front of the list.
    """
    lengths = np.diff(np.append(starts, len(scores)))
    by_length = np.argsort(-lengths, kind="stable")
    starts, lengths = starts[by_length], lengths[by_length]
    running = len(starts) - np.searchsorted(lengths[::-1], np.arange(lengths.max(initial=0)), side="right")
    came_from = np.empty(scores.shape, dtype=np.int16)
    states = np.arange(scores.shape[1], dtype=np.int16)
    best = np.zeros((len(starts), scores.shape[1]))
    for step, n in enumerate(running):
        rows = starts[:n] + step
        now = best[:n]
        top = now.argmax(axis=1)
        switched = now[np.arange(n), top][:, None] - penalty * (step > 0)
        stay = now >= switched
        came_from[rows] = np.where(stay, states, top[:, None])
        best[:n] = np.where(stay, now, switched) + scores[rows]
    path = np.empty(len(scores), dtype=np.int64)
    state = best.argmax(axis=1)
    for step in range(len(running) - 1, -1, -1):
        n = running[step]
        rows = starts[:n] + step
        path[rows] = state[:n]
        state[:n] = came_from[rows, state[:n]]
    return path


def label_texts(texts: list[str | None], model: Model, penalty: float = SWITCH_PENALTY) -> list[tuple[str, float, list]]:
    """(language, its share of the letters, spans) of each text."""
    words = Words(texts)
    out = [(UNKNOWN, 0.0, [])] * len(texts)
    if not len(words.starts) or not model.languages:
        return out
    scores = model.word_scores(words)
    favoured = scores.argmax(axis=1)
    new_run = np.concatenate([[True], (favoured[1:] != favoured[:-1]) | (words.text[1:] != words.text[:-1])])
    runs = np.flatnonzero(new_run)
    run_text = words.text[runs]
    first_run = np.flatnonzero(np.concatenate([[True], run_text[1:] != run_text[:-1]]))
    path = viterbi(np.add.reduceat(scores, runs, axis=0, dtype=np.float64), first_run, penalty)
    run_start, run_stop = words.starts[runs], words.stops[np.append(runs[1:], len(words.stops)) - 1]
    run_letters = np.add.reduceat(words.stops - words.starts, runs)
    letters = np.zeros((len(texts), len(model.languages)))
    np.add.at(letters, (run_text, path), run_letters)
    # neighbouring runs of one language are one span
    joint = np.flatnonzero(np.concatenate([[True], (path[1:] != path[:-1]) | (run_text[1:] != run_text[:-1])]))
    span_text, span_lang = run_text[joint], path[joint]
    span_stop = run_stop[np.append(joint[1:], len(path)) - 1]
    second_halves = np.concatenate([[0], np.cumsum((words.flat.units & 0xFC00) == 0xDC00)])  # units to code points
    point = lambda place, text: (place - words.flat.starts[text]) - (second_halves[place] - second_halves[words.flat.starts[text]])
    spans: dict[int, list] = {}
    columns = (span_text, point(run_start[joint], span_text), point(span_stop, span_text), span_lang)
    for text, start, stop, lang in zip(*(c.tolist() for c in columns), strict=True):
        spans.setdefault(text, []).append({"start": start, "end": stop, "lang": model.languages[lang]})
    top = letters.argmax(axis=1)
    share = letters.max(axis=1) / np.maximum(letters.sum(axis=1), 1)
    for text, found in spans.items():
        out[text] = (model.languages[top[text]], float(share[text]), found)
    return out


def with_language(docs: DataFrame, model: Model, name: str = "language", penalty: float = SWITCH_PENALTY) -> DataFrame:
    """``docs`` with the struct ``name``: (lang, score, spans) of ``text``.

    ``lang`` has most of the letters and ``score`` is its share of them;
    ``spans`` are (start, end, lang) in code points.  Texts without letters,
    null ones included, have language ``und``, score 0 and no spans.  Equal
    shares go to the language that comes first by name.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double, spans array<struct<start:int,end:int,lang:string>>")
    def labelled(texts: pd.Series) -> pd.DataFrame:
        rows = [row for portion in portions(texts.tolist()) for row in label_texts(portion, sent.value, penalty)]
        return pd.DataFrame(rows, columns=["lang", "score", "spans"])

    return docs.withColumn(name, labelled("text"))
