"""From raw documents to a training mix, in five stages.

Each stage takes a session, the documents its predecessor kept and the folder
of the stored tables.  Between stages the documents are written to the shared
folder and read again, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeworks.llm import decontamination, jobs, mixing, pii, quality, simhash
from tapeworks.llm.row_keys import join_by_document
from tapeworks.session import read_table, run_folder


def _with_length(docs: DataFrame) -> DataFrame:
    """Count the characters of texts that a stage has changed."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def keep_good_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that read unlike trusted text."""
    trusted = quality.trusted_rows(docs, read_table(spark, tables_dir, "labels"))
    return quality.classify(docs, trusted).where("accepted").select(docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    return simhash.keep_one_of_group(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that contain a passage of a benchmark item."""
    found = decontamination.contamination(docs, read_table(spark, tables_dir, "benchmark"))
    return join_by_document(docs, found.where("contaminated"), "left_anti")


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    return _with_length(pii.mask_personal_data(docs, pii.fit(pii.labelled_examples()))).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat documents so that sources have the weights wanted."""
    mixed = mixing.mix(docs, jobs.source_weights(docs), jobs.MIX_SHARE, jobs.MAX_EPOCHS)
    return _with_length(mixing.repeat_documents(mixed))


STAGES = [
    ("quality", keep_good_text),
    ("near_copies", keep_one_of_near_copies),
    ("decontamination", drop_benchmark_passages),
    ("personal_data", mask_personal_data),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the stored documents."""
    docs = read_table(spark, tables_dir, "documents")
    folder = run_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
