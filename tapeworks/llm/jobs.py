"""The operators applied to the stored tables.

Each job takes a session and the folder with the tables ``documents``,
``labels``, ``benchmark``, ``conversations``, ``pages`` and ``embeddings``, and
returns one row for each document, page, conversation or hit.  Texts and lists
are summed up as digests, so that two runs are quick to compare.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapeworks.llm import (
    alignment,
    chat,
    decontamination,
    hard_negatives,
    language_id,
    line_dedup,
    mixing,
    packing,
    pii,
    quality,
    simhash,
    top_k,
    url_filter,
)
from tapeworks.session import read_table

#: Hosts and paths that are always blocked or always allowed.
URL_RULES = [
    url_filter.Rule("block", "net"),
    url_filter.Rule("allow", "example.net", "/en/"),
    url_filter.Rule("block", "example.com", "/de/"),
    url_filter.Rule("allow", "org", "/fr/"),
]
#: Weights of the sources in the order of their names, repeated as needed.
SOURCE_WEIGHTS = (3, 1, 2)
MIX_SHARE, MAX_EPOCHS = 1.5, 2.0
NEIGHBOURS, QUERY_EVERY, VECTOR_SCALE = 10, 100, 1024
ANCHOR_EVERY, TRIPLET_SCALE = 50, 256
#: Tokenizer files by what they are for, in the folder that TOKENIZER_DIR names.
PACKED_TOKENIZER, STUDENT_TOKENIZER, TEACHER_TOKENIZER = "word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"


def score_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Perplexity of every document under a model of trusted text, and whether it is accepted."""
    docs = read_table(spark, tables_dir, "documents")
    trusted = quality.trusted_rows(docs, read_table(spark, tables_dir, "labels"))
    return quality.classify(docs.select("doc_id", "lang", "source", "text"), trusted).drop("text")


def remove_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that an earlier document has, and where they were."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return line_dedup.dedup_lines(docs)


def find_benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document lie in passages of benchmark items, and of which."""
    found = decontamination.contamination(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def format_conversations(rows: DataFrame) -> DataFrame:
    """Render conversations (conv_id, turn, role, text) for training and sum up what reads back.

    ``loss_*`` describe the text that a model learns to write.
    """
    events = rows.select("conv_id", F.col("turn").alias("seq"), F.lit("message").alias("kind"), "role", "text")
    rendered = chat.render(chat.final_messages(events))
    turns = chat.read_turns(F.col("formatted"))
    learned = chat.read_learned(F.col("formatted"), F.col("loss_spans"))
    listed = F.array_join(F.transform(F.col("turns"), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return rendered.withColumns({"turns": turns, "learned": learned}).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(listed, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def judge_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page by its URL."""
    return url_filter.judge_urls(read_table(spark, tables_dir, "pages"), URL_RULES)


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of near copies it belongs to."""
    found = simhash.near_duplicates(read_table(spark, tables_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document; a third of the documents is held out of training."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    model = language_id.train(docs.where(~held_out))
    labelled = language_id.with_language(docs.select("doc_id", "text"), model)
    return labelled.select("doc_id", held_out.alias("held_out"), F.col("language.lang").alias("lang_pred"), "language.score", "language.spans")


def search_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten vectors with the highest inner product for every hundredth vector."""
    stored = read_table(spark, tables_dir, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    odd = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    finite = stored.where("vector is not null").where(~F.exists("vector", odd))
    scaled = finite.withColumn("vector", F.transform("vector", lambda x: F.floor(x.cast("double") * VECTOR_SCALE)))
    found = top_k.top_k(scaled, scaled.where(F.col("id") % QUERY_EVERY == 0), NEIGHBOURS)
    return found.withColumn("rank", F.col("rank").cast("int"))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def find_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document has personal data, counted by kind for the plain patterns."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = pii.with_personal_data(docs, pii.fit(pii.labelled_examples()))
    count = lambda kind: F.size(F.filter("personal.base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        *map(count, pii.KINDS),
        F.sha2(_listed(F.col("personal.base")), 256).alias("base_sha256"),
        _listed(F.col("personal.spans")).alias("spans"),
    )


def source_weights(docs: DataFrame) -> DataFrame:
    """``SOURCE_WEIGHTS`` dealt to the sources of ``docs`` by name, null last."""
    number = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    listed = F.array(*map(F.lit, SOURCE_WEIGHTS))
    return docs.select("source").distinct().select("source", F.get(listed, number % len(SOURCE_WEIGHTS)).alias("weight"))


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a mix by source weights takes of every document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    mixed = mixing.mix(docs, source_weights(docs), MIX_SHARE, MAX_EPOCHS)
    return mixed.select("doc_id", "source", "size", "source_size", "target", "taken")


def mine_triplets(labelled: DataFrame) -> DataFrame:
    """Hard negatives for every fiftieth of some labelled vectors (vec_id, embedding, label)."""
    odd = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    finite = labelled.where("embedding is not null").where(~F.exists("embedding", odd))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * TRIPLET_SCALE))
    vectors = finite.select(F.col("vec_id").alias("id"), "label", whole.alias("vector"))
    found = hard_negatives.mine_hard_negatives(vectors, vectors.where(F.col("id") % ANCHOR_EVERY == 0))
    return found.withColumn("rank", F.col("rank").cast("int"))


def _tokenizer(name: str, tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def pack_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of every document lies in the packed training sequences."""
    packed = packing.pack(read_table(spark, tables_dir, "documents"), _tokenizer(PACKED_TOKENIZER, tokenizer_dir))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def align_tokenizers(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How two tokenizers' tokens of every document align, and how common their links are in the corpus."""
    docs = read_table(spark, tables_dir, "documents")
    teacher = _tokenizer(TEACHER_TOKENIZER, tokenizer_dir)
    aligned = alignment.align_documents(docs, _tokenizer(STUDENT_TOKENIZER, tokenizer_dir), teacher)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    summed = aligned.select("doc_id", "n_a", "n_b", "n_groups", F.size("links").cast("long").alias("n_links"), digest.alias("groups_sha256"), "links")
    return alignment.with_link_counts(summed)
