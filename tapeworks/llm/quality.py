"""Quality classifier: perplexity under a language model of trusted text.

The model is an interpolated modified Kneser-Ney model of character 4-grams.
Spark counts every 4-gram of the trusted texts and joins the count tables of
the four orders on their shared contexts and suffixes; what leaves that is one
table of log probabilities and one of back-off weights.  Both are cut into
shards of a bounded number of rows, by the last-but-one character, which all
entries needed at one position share.  Each shard is sent to the documents and
scores the positions that belong to it, so documents are never shuffled.

A document is accepted unless its perplexity lies above a high quantile of
trusted documents of its language.  Null and empty texts have no perplexity
and are rejected.  Rows are judged one by one, so repeated rows get equal
answers.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapeworks.llm.ngrams import UNIT_BITS, FlatTexts, portions
from tapeworks.operators.joins import join_small
from tapeworks.session import shared_root

ORDER = 4
ALPHABET = 1 << UNIT_BITS
#: Most table rows that one shard holds in a Python worker, 12 bytes each.
SHARD_ROWS = 4_000_000
#: One trusted text in so many is held out of the model and sets the limits.
HELD_OUT = 4
#: A language's limit is this quantile of its held-out texts ...
UPPER_QUANTILE = 0.99
#: ... raised by this share for one text and by less for more, as a quantile's own error shrinks with the root of their number.
ERROR_OF_ONE = 1.0
#: Characters of typical text added to each text, as a few characters prove little.
SHORT_TEXT = 20


def _mask(order: int) -> int:
    return (1 << (UNIT_BITS * order)) - 1


def count_grams(texts: DataFrame) -> DataFrame:
    """Number of times each character 4-gram occurs in the column ``text``."""

    def counted(batches):
        for batch in batches:
            for flat in map(FlatTexts, portions(batch["text"].tolist())):
                for begin, end in flat.windows():
                    grams = flat.packed(begin, end)
                    grams = grams[(grams & np.uint64(ALPHABET - 1)) != 0]
                    found, n = np.unique(grams, return_counts=True)
                    yield pd.DataFrame({"gram": found.view(np.int64), "n": n.astype(np.int64)})

    parts = texts.select("text").mapInPandas(counted, "gram long, n long")
    return parts.groupBy("gram").agg(F.sum("n").alias("n"))


def _discounts(counts: DataFrame) -> tuple[float, float, float]:
    """Modified Kneser-Ney discounts for counts of one, two and more."""
    row = counts.agg(*[F.count(F.when(F.col("n") == i, 1)).alias(f"n{i}") for i in range(1, 5)]).first()
    n1, n2, n3, n4 = (row[f"n{i}"] for i in range(1, 5))
    if not all((n1, n2, n3, n4)):
        return 0.5, 0.75, 0.9  # too little text for the estimate
    y = n1 / (n1 + 2 * n2)
    estimates = (1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3)
    return tuple(min(max(d, 0.05), i - 0.05) for i, d in enumerate(estimates, 1))


def _order_table(counts: DataFrame, order: int, lower: DataFrame | None) -> tuple[DataFrame, DataFrame]:
    """Interpolated probabilities of one order's n-grams, and its contexts' back-off weights."""
    d1, d2, d3 = _discounts(counts)
    n = F.col("n")
    discount = F.when(n == 1, d1).when(n == 2, d2).otherwise(d3)
    counts = counts.withColumn("context", F.shiftrightunsigned("gram", UNIT_BITS))
    contexts = counts.groupBy("context").agg((F.sum(discount) / F.sum("n")).alias("weight"), F.sum("n").alias("total"))
    joined = counts.join(contexts, "context")
    own = (n - discount) / F.col("total")
    if lower is None:
        p = own + F.col("weight") / ALPHABET
    else:
        suffixes = lower.select(F.col("gram").alias("suffix"), F.col("p").alias("lower_p"))
        joined = joined.withColumn("suffix", F.col("gram").bitwiseAND(F.lit(_mask(order - 1)))).join(suffixes, "suffix")
        p = own + F.col("weight") * F.col("lower_p")
    return joined.select("gram", p.alias("p")), contexts.select("context", "weight")


def train(texts: DataFrame) -> DataFrame:
    """The model of the column ``text``: rows (kind, units, key, value).

    ``kind`` is ``p`` for the log probability of the n-gram ``key`` of
    ``units`` characters, or ``w`` for the log back-off weight of the context
    ``key`` of an n-gram of ``units`` characters.
    """
    shared_root(texts.sparkSession)  # names the checkpoint folder
    counts = {ORDER: count_grams(texts).checkpoint()}
    for order in range(ORDER - 1, 0, -1):
        suffix = F.col("gram").bitwiseAND(F.lit(_mask(order))).alias("gram")
        counts[order] = counts[order + 1].select(suffix).groupBy("gram").agg(F.count("*").alias("n"))
    lower, parts = None, []
    for order in range(1, ORDER + 1):
        lower, weights = _order_table(counts[order], order, lower)
        parts.append(lower.select(F.lit("p").alias("kind"), F.lit(order).alias("units"), F.col("gram").alias("key"), F.log("p").alias("value")))
        parts.append(weights.select(F.lit("w").alias("kind"), F.lit(order).alias("units"), F.col("context").alias("key"), F.log("weight").alias("value")))
    model = parts[0]
    for part in parts[1:]:
        model = model.unionAll(part)
    return model.checkpoint()


@dataclass
class Shard:
    """Sorted keys and values of the entries for some last-but-one characters."""

    pivots: np.ndarray
    tables: dict[tuple[str, int], tuple[np.ndarray, np.ndarray]]

    def log_probs(self, grams: np.ndarray) -> np.ndarray:
        """Log probability of the last character of each 4-gram; 0 for other shards' positions."""
        out = np.zeros(len(grams), dtype=np.float32)
        left = np.flatnonzero(self.pivots[(grams >> np.uint64(UNIT_BITS)) & np.uint64(ALPHABET - 1)])
        grams = grams[left]
        for order in range(ORDER, 0, -1):
            own = grams & np.uint64(_mask(order))
            hit, value = self._find(("p", order), own)
            out[left[hit]] += value
            left, grams, own = left[~hit], grams[~hit], own[~hit]
            hit, value = self._find(("w", order), own >> np.uint64(UNIT_BITS))
            out[left[hit]] += value
        out[left] -= math.log(ALPHABET)
        return out

    def _find(self, table: tuple[str, int], wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        keys, values = self.tables[table]
        if not len(keys):
            return np.zeros(len(wanted), dtype=bool), values
        at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
        hit = keys[at] == wanted
        return hit, values[at[hit]]


def _shard_plan(model: DataFrame, shard_rows: int) -> tuple[Column, list[list[int]]]:
    """The pivot character of a model row, and the pivots of each shard."""
    in_gram = F.shiftrightunsigned("key", UNIT_BITS).bitwiseAND(F.lit(ALPHABET - 1))
    pivot = F.when(F.col("units") == 1, F.lit(-1)).when(F.col("kind") == "p", in_gram).otherwise(F.col("key").bitwiseAND(F.lit(ALPHABET - 1)))
    sizes = model.groupBy(pivot.alias("pivot")).count().where("pivot >= 0").orderBy("pivot").collect()  # at most 65,536 rows
    shards, room = [], 0
    for row in sizes:
        if row["count"] > room:
            shards.append([])
            room = shard_rows
        shards[-1].append(row["pivot"])
        room -= row["count"]
    return pivot, shards or [[]]


def load_shards(model: DataFrame, shard_rows: int = SHARD_ROWS):
    """The model's shards, one after the other."""
    pivot, plan = _shard_plan(model, shard_rows)
    rest = np.ones(ALPHABET, dtype=bool)
    for own in plan:
        rest[own] = False
    for i, own in enumerate(plan):
        pivots = np.zeros(ALPHABET, dtype=bool)
        pivots[own] = True
        if i == 0:
            pivots |= rest  # characters that trusted text lacks
        rows = model if len(plan) == 1 else model.where((pivot == -1) | pivot.between(min(own), max(own)))
        frame = rows.toArrow().to_pandas()
        tables = {}
        for kind in "pw":
            for order in range(1, ORDER + 1):
                part = frame[(frame["kind"] == kind) & (frame["units"] == order)]
                keys = part["key"].to_numpy(np.int64).view(np.uint64)
                by_key = np.argsort(keys)
                tables[kind, order] = keys[by_key], part["value"].to_numpy(np.float32)[by_key]
        yield Shard(pivots, tables)


def _scorer(sent: Broadcast):
    """UDF: mean log probability per character of the positions of one shard."""

    @F.pandas_udf("double")
    def log_likelihood(texts: pd.Series) -> pd.Series:
        means = [np.empty(0)]
        for flat in map(FlatTexts, portions(texts.tolist())):
            sums = np.zeros(len(flat.lengths))
            for begin, end in flat.windows():
                flat.add_sums(sums, sent.value.log_probs(flat.packed(begin, end)), begin, end)
            means.append(sums / np.maximum(flat.lengths, 1))
        return pd.Series(np.concatenate(means))

    return log_likelihood


def with_perplexity(docs: DataFrame, model: DataFrame, name: str, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """``docs`` with the column ``name``: the perplexity of ``text`` per character.

    One pass over the documents for each shard; between passes the rows are
    checkpointed, so that a worker never holds more than one shard.
    """
    total = f"_{name}_log"
    scored = docs.withColumn(total, F.lit(0.0))
    for i, shard in enumerate(load_shards(model, shard_rows)):
        if i:
            scored = scored.checkpoint()
        log_likelihood = _scorer(docs.sparkSession.sparkContext.broadcast(shard))
        scored = scored.withColumn(total, F.col(total) + log_likelihood("text"))
    return scored.withColumn(name, F.when(F.length("text") > 0, F.exp(-F.col(total)))).drop(total)


def trusted_rows(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents labelled as good and not toxic."""
    shared_root(docs.sparkSession)
    ids = labels.where("quality = 1 and toxic = 0").select("doc_id").distinct().checkpoint()
    return join_small(docs, ids, "doc_id", "left_semi", small_rows=ids.count())


def typical_range(scored: DataFrame) -> tuple[DataFrame, list[float] | None]:
    """Median and upper limit of ``perplexity`` for each ``lang``, and for all rows together."""
    found = F.percentile_approx("perplexity", [0.5, UPPER_QUANTILE], 10_000)
    margin = 1 + ERROR_OF_ONE / F.sqrt(F.greatest(F.count("*"), F.lit(1)))
    quantiles = F.when(F.count("*") > 0, F.array(found[0], found[1] * margin))
    # a filter before the checkpoint would make a second pass of the model over every text
    narrow = scored.select("lang", "perplexity").checkpoint().where("perplexity is not null")
    by_lang = narrow.groupBy("lang").agg(quantiles.alias("typical")).where("lang is not null")
    return by_lang.checkpoint(), narrow.agg(quantiles).first()[0]


def classify(docs: DataFrame, trusted: DataFrame, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """``docs`` with ``perplexity`` and ``accepted``, judged by the documents in ``trusted``.

    Both tables have ``text`` and ``lang``; columns of ``docs`` named like the
    two new ones are replaced.  One trusted text in ``HELD_OUT`` is kept from
    the model and sets the limits, as texts that the model has seen look more
    likely than equally good new ones.  A language without such texts, null
    included, is judged by the limits of all languages together; if there are
    none at all, every text that is not empty is accepted.
    """
    trusted = trusted.select("text", "lang")
    held_out = F.pmod(F.xxhash64("text"), F.lit(HELD_OUT)) == 0
    model = train(trusted.where(~held_out))
    ranges, overall = typical_range(with_perplexity(trusted.where(held_out), model, "perplexity", shard_rows))
    ranges = ranges.withColumnsRenamed({"lang": "_range_lang", "typical": "_range"})
    scored = with_perplexity(docs, model, "perplexity", shard_rows)
    joined = join_small(scored, ranges, F.col("lang") == F.col("_range_lang"), "left", small_rows=ranges.count())
    middle, upper = (F.coalesce(F.col("_range")[i], F.lit(overall[i] if overall else math.inf)) for i in (0, 1))
    evidence = F.length("text") / (F.length("text") + SHORT_TEXT)
    within = evidence * F.log(F.col("perplexity") / middle) <= F.log(upper / middle)
    accepted = F.coalesce(within, F.lit(False)) if overall else F.col("perplexity").isNotNull()
    return joined.withColumn("accepted", accepted).drop("_range_lang", "_range")
