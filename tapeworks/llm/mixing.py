"""Mix sources to target weights, repeating none more often than allowed.

A mix of a given number of words is shared among sources by weight.  Sources
whose share exceeds their size times the most epochs allowed are clamped
there, and what they cannot give is shared again among the others by weight,
until none is above its limit.  Each source's words are then taken as whole
repetitions of all its documents plus one more repetition of some: documents
in a seeded order, up to one that is taken in part, which makes the source
meet its target to the word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapeworks.operators.joins import join_small
from tapeworks.session import shared_root

WHITE_SPACE = r"[\x20\x09-\x0D]+"
SEED = 42
#: Each source's documents are cut by their order into so many slots; only the one where the order ends is sorted.
SLOT_BITS = 10


def _words(text: str) -> Column:
    return F.array_remove(F.split(F.coalesce(F.col(text), F.lit("")), WHITE_SPACE), "")


def _place(seed: int) -> Column:
    """A document's place in the seeded order: 63 bits of a hash of its id and text."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 1)


def water_fill(sources: DataFrame, total: float, max_epochs: float) -> DataFrame:
    """Add ``target`` to sources (source_size, weight): shares of ``total`` by weight, none above ``max_epochs`` sizes."""
    limit = F.col("source_size") * max_epochs
    level, before = 0.0, None
    while level != before:
        before = level
        clamped = limit <= F.col("weight") * level
        fixed, weight = sources.agg(F.sum(F.when(clamped, limit)), F.sum(F.when(~clamped, F.col("weight")))).first()
        level = (total - (fixed or 0.0)) / weight if weight else level
    return sources.withColumn("target", F.least(limit, F.col("weight") * level).cast("double"))


def _last_places(sized: DataFrame, sources: DataFrame) -> DataFrame:
    """Where each source's partial repetition ends: (source_key, last_place, last_words).

    Documents before ``last_place`` are taken once more, those at it with
    ``last_words`` words.
    """
    slot = F.shiftright("place", 63 - SLOT_BITS)
    slots = sized.groupBy("source", slot.alias("slot")).agg(F.sum("size").alias("words"))
    extra = sources.select(F.col("source").alias("_source"), "extra")
    upto = F.sum("words").over(Window.partitionBy("source").orderBy("slot"))
    ends = slots.withColumn("before", upto - F.col("words")).join(extra, F.col("source").eqNullSafe(F.col("_source")))
    ends = ends.where((F.col("before") <= F.col("extra")) & (F.col("extra") < F.col("before") + F.col("words")))
    ends = ends.select("_source", F.col("slot").alias("_slot"), (F.col("extra") - F.col("before")).alias("left")).checkpoint()
    near = join_small(sized.withColumn("slot", slot), ends, F.col("source").eqNullSafe(F.col("_source")) & (F.col("slot") == F.col("_slot")), small_rows=ends.count())
    places = near.groupBy("_source", "place", "left").agg(F.sum("size").alias("words"), F.count("*").alias("rows"))
    upto = F.sum("words").over(Window.partitionBy("_source").orderBy("place"))
    last = places.withColumn("before", upto - F.col("words")).where((F.col("before") <= F.col("left")) & (F.col("left") < F.col("before") + F.col("words")))
    return last.select("_source", F.col("place").alias("last_place"), F.floor((F.col("left") - F.col("before")) / F.col("rows")).alias("last_words"))


def mix(docs: DataFrame, weights: DataFrame, share: float, max_epochs: float, seed: int = SEED) -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target`` and ``taken``, all in words.

    ``weights`` has one row (source, weight) for each source, null included;
    sources missing there are not taken.  The mix has ``share`` times the
    words of all documents, or what the limits allow.  ``taken`` counts
    repetitions: 1.5 times a document's size is the document and half of it
    again.  Texts without words are never taken.  The same rows and seed give
    the same mix; columns of ``docs`` named like the four new ones are replaced.
    """
    shared_root(docs.sparkSession)
    size = F.size(_words("text")).cast("long")
    sized = docs.select("source", size.alias("size"), _place(seed).alias("place")).checkpoint()
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    given = weights.select(F.col("source").alias("_source"), "weight")
    sources = sizes.join(given, F.col("source").eqNullSafe(F.col("_source")), "left").withColumn("weight", F.coalesce("weight", F.lit(0)).cast("double")).drop("_source").checkpoint()
    total = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    sources = water_fill(sources, total, max_epochs).withColumn("epochs", epochs)
    sources = sources.withColumn("extra", F.floor(F.col("target") - F.col("epochs") * F.col("source_size"))).checkpoint()
    last = _last_places(sized, sources)
    plan = sources.select(F.col("source").alias("_key"), "source_size", "target", "epochs").join(last, F.col("_key").eqNullSafe(F.col("_source")), "left").drop("_source")
    plan = plan.withColumnsRenamed({"epochs": "_epochs", "last_place": "_last_place", "last_words": "_last_words"}).checkpoint()
    marked = docs.drop("size", "source_size", "target", "taken").withColumns({"size": size, "_place": _place(seed)})
    joined = join_small(marked, plan, F.col("source").eqNullSafe(F.col("_key")), small_rows=plan.count())
    again = F.when(F.col("_place") < F.col("_last_place"), F.col("size")).when(F.col("_place") == F.col("_last_place"), F.least("_last_words", "size")).otherwise(0)
    taken = F.col("size") * F.col("_epochs") + again
    return joined.withColumn("taken", taken.cast("long")).drop("_key", "_place", "_epochs", "_last_place", "_last_words")


def repeat_documents(mixed: DataFrame) -> DataFrame:
    """One row for each repetition that a mix takes, numbered from 1 in ``repetition``.

    A repetition taken in part has the text up to the last word taken.
    """
    times = F.ceil(F.col("taken") / F.col("size")).cast("int")
    rows = mixed.where("taken > 0").withColumn("repetition", F.explode(F.sequence(F.lit(1), times)))
    words = F.least(F.col("size"), F.col("taken") - (F.col("repetition") - 1) * F.col("size")).cast("int")
    with_space = F.regexp_extract_all("text", F.lit(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+"), F.lit(0))
    return rows.withColumn("text", F.when(words == F.col("size"), F.col("text")).otherwise(F.array_join(F.slice(with_space, F.lit(1), words), "")))
