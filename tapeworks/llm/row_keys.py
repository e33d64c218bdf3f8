"""Tie results back to documents when ids repeat or are missing.

A document is known by its id together with a hash of its text, so rows that
share an id but not a text keep their own results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_by_document(docs: DataFrame, found: DataFrame, how: str) -> DataFrame:
    """Join ``docs`` (doc_id, text) with results (doc_id, text_hash) of theirs, null ids included."""
    found = found.withColumnsRenamed({"doc_id": "_doc_id", "text_hash": "_text_hash"})
    same = F.col("doc_id").eqNullSafe(F.col("_doc_id")) & (F.xxhash64("text") == F.col("_text_hash"))
    return docs.join(found, same, how).drop("_doc_id", "_text_hash")
