"""Benchmark decontamination: find benchmark passages inside documents.

Every benchmark item is cut into windows of ten consecutive words; an item
with fewer words is one window.  A document contains a window only if it
contains the window's rarest word, so that one word is the prefix that must be
joined.  Rarity is counted over all documents.  At each place where a document
has such a word, the window's position and length must fit inside the
document, and then all its words are compared.

Only DataFrame functions are used; documents are not shuffled, and a common
passage yields one row for each occurrence of its rarest words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapeworks.operators.joins import join_small
from tapeworks.session import shared_root

WINDOW_WORDS = 10
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: What stands between words once A-Z are lower-cased: ASCII other than letters and digits.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: str) -> Column:
    """The words of a text column, with A-Z lower-cased; none for null."""
    value = F.coalesce(F.col(text), F.lit(""))
    ascii_only = F.octet_length(value) == F.length(value)
    lowered = F.when(ascii_only, F.lower(value)).otherwise(F.translate(value, UPPER, LOWER))
    return F.array_remove(F.split(lowered, BETWEEN_WORDS), "")


def item_windows(items: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """Distinct windows (window, window_words, item_ids) of all items that have an id and words."""
    words = items.where("item_id is not null").select(F.col("item_id").cast("string").alias("item_id"), words_of("text").alias("words"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - window_words + 1, F.lit(1)))
    windows = words.where(F.size("words") > 0).select("item_id", "words", F.explode(starts).alias("start"))
    windows = windows.withColumn("window_words", F.slice("words", F.col("start"), F.lit(window_words)))
    distinct = windows.groupBy("window_words").agg(F.collect_set("item_id").alias("item_ids"))
    return distinct.withColumn("window", F.array_join("window_words", " "))


def rarest_words(windows: DataFrame, docs: DataFrame) -> DataFrame:
    """For each word that is the rarest of some windows: (word, places).

    ``places`` holds those windows with the word's offset in each.
    """
    vocabulary = windows.select(F.explode("window_words").alias("word")).distinct().checkpoint()
    seen = docs.select(F.explode(words_of("text")).alias("word"))
    counts = join_small(seen, vocabulary, "word", small_rows=vocabulary.count()).groupBy("word").count()
    elements = windows.select("window", "window_words", F.posexplode("window_words").alias("offset", "word"))
    ranked = elements.join(counts, "word", "left").groupBy("window", "window_words").agg(
        F.min(F.struct(F.coalesce("count", F.lit(0)).alias("count"), "word", "offset")).alias("rarest")
    )
    occurring = ranked.where("rarest.count > 0")
    place = F.struct("window", "window_words", F.col("rarest.offset").alias("offset"))
    return occurring.groupBy(F.col("rarest.word").alias("word")).agg(F.collect_list(place).alias("places"))


def find_windows(docs: DataFrame, windows: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """Every occurrence (doc_id, text_hash, start, end, window) of a window in a document, by word position."""
    places = rarest_words(windows, docs).checkpoint()
    held = places.agg(F.sum(F.size("places"))).first()[0] or 0
    words = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), words_of("text").alias("words"))
    at = words.select("doc_id", "text_hash", "words", F.size("words").alias("n_words"), F.posexplode("words").alias("position", "word"))
    # a window around a word lies within window_words - 1 words of it: only these take part in the join
    first = F.greatest(F.col("position") - (window_words - 1), F.lit(0))
    around = F.slice("words", first + 1, F.lit(2 * window_words - 1))
    at = at.select("doc_id", "text_hash", "n_words", "position", "word", first.alias("first"), around.alias("around"))
    met = join_small(at, places, "word", small_rows=held)

    def fits(place: Column) -> Column:
        start = F.col("position") - place["offset"]
        length = F.size(place["window_words"])
        inside = (start >= 0) & (start + length <= F.col("n_words"))
        same = F.slice("around", F.greatest(start - F.col("first"), F.lit(0)) + 1, length) == place["window_words"]
        return F.when(inside, same).otherwise(False)

    found = met.select("doc_id", "text_hash", "position", F.explode(F.filter("places", fits)).alias("place"))
    start = F.col("position") - F.col("place.offset")
    end = start + F.size("place.window_words")
    return found.select("doc_id", "text_hash", start.alias("start"), end.alias("end"), "place.window").distinct()


def _join_rows(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
    """Join on (doc_id, text_hash), null ids included."""
    right = right.withColumnsRenamed({"doc_id": "_doc_id", "text_hash": "_text_hash"})
    same = F.col("doc_id").eqNullSafe(F.col("_doc_id")) & (F.col("text_hash") == F.col("_text_hash"))
    return left.join(right, same, how).drop("_doc_id", "_text_hash")


def contamination(docs: DataFrame, items: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """How much of each document lies inside benchmark windows.

    One row for each row of ``docs``: ``doc_id``, ``text_hash``, ``n_words``,
    ``n_hit`` (words inside any occurrence of a window), ``item_ids`` (sorted
    as text, of the items whose windows occur) and ``contaminated``.  Null and
    empty texts have no words; items without an id or without words are left
    out; rows that repeat an id are judged by their own text.
    """
    shared_root(docs.sparkSession)
    windows = item_windows(items, window_words).checkpoint()
    found = find_windows(docs, windows, window_words).checkpoint()
    key = ["doc_id", "text_hash"]
    before = F.max("end").over(Window.partitionBy(*key).orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1))
    new_words = F.greatest(F.col("end") - F.greatest("start", F.coalesce(before, F.lit(0))), F.lit(0))
    hits = found.withColumn("new_words", new_words).groupBy(*key).agg(F.sum("new_words").alias("n_hit"))
    owners = found.select(*key, "window").distinct().join(windows.select("window", F.explode("item_ids").alias("item_id")), "window")
    owners = owners.groupBy(*key).agg(F.array_sort(F.collect_set("item_id")).alias("item_ids"))
    results = _join_rows(hits, owners, "inner").checkpoint()
    every = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.size(words_of("text")).cast("long").alias("n_words"))
    return _join_rows(every, results, "left").select(
        *key,
        "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
        F.col("n_hit").isNotNull().alias("contaminated"),
    )
