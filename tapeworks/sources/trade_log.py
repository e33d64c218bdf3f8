"""Reading the collector's JSON-lines trade log.

The log arrives as text lines (``line_id``, ``file_name``, ``line``).  A line
is a trade record when it is a JSON object whose trade keys hold their
kinds; blank lines are skipped; every other line is set aside in
quarantine with its id and file, so that scan, quarantine and blank lines
account for every line once.  ``infer_schema`` gives the column types a
schema-less reader would settle on.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapeworks.operators.joins import join_small
from tapeworks.operators.profiling import QUARTILES
from tapeworks.operators.ranking import nearest_rank, with_global_position
from tapeworks.operators.rows import rows_where
from tapeworks.session import shared_root
from tapeworks.sources.files import write_parquet
from tapeworks.sources.json_fields import (
    BOOLEAN,
    INTEGER,
    STRING,
    TEXT_OR_NUMBER,
    Field,
    is_number_kind,
    last_key_wins,
    parsed,
    with_decoded,
)

# Parsed lines that an import report shows.
PREVIEW_LINES = 5

# Keys of a log record, in the collector's order, and their kinds.
LOG_FIELDS = (
    Field("symbol", "symbol", STRING),
    Field("trade_id", "trade_id", INTEGER),
    Field("price", "price", TEXT_OR_NUMBER),
    Field("quantity", "quantity", TEXT_OR_NUMBER),
    Field("is_buyer_maker", "is_buyer_maker", BOOLEAN),
    Field("timestamp", "timestamp", INTEGER),
    Field("collected_at", "collected_at", STRING),
)


def _blank():
    return F.trim(F.regexp_replace(F.col("line"), r"\s", " ")) == ""


def decoded_lines(lines: DataFrame) -> DataFrame:
    return with_decoded(lines, "line", LOG_FIELDS)


def scan_raw_jsonl(lines: DataFrame) -> DataFrame:
    """Trade records of the log with ``arrival = line_id`` and their file name."""
    d = F.col("_d")
    columns = [F.col("line_id").alias("arrival"), F.col("file_name"), *[d[f.name].alias(f.name) for f in LOG_FIELDS]]
    return rows_where(decoded_lines(lines), d["_kinds_ok"], columns)


def quarantine_raw_lines(lines: DataFrame) -> DataFrame:
    """Non-blank lines that are not trade records, exactly as stored."""
    d = F.col("_d")
    keep = ~d["_kinds_ok"] & ~_blank()
    return rows_where(decoded_lines(lines), keep, [F.col("line_id"), F.col("file_name"), F.col("line")])


@dataclass
class LogScan:
    """A scan of the log: the records, the quarantined lines and their count."""

    records: DataFrame
    quarantined: DataFrame

    def quarantined_count(self) -> int:
        return self.quarantined.count()


def scan_with_quarantine(lines: DataFrame, folder: str) -> LogScan:
    """Both halves of the log from one decoding, which is stored in ``folder``."""
    d = F.col("_d")
    columns = [F.col("line_id"), F.col("file_name"), F.when(~d["_kinds_ok"], F.col("line")).alias("line"), d.alias("record")]
    write_parquet(rows_where(decoded_lines(lines), d["_kinds_ok"] | ~_blank(), columns), folder)
    stored = lines.sparkSession.read.parquet(folder)
    fields = [f"record.{f.name}" for f in LOG_FIELDS]
    return LogScan(
        stored.where("record._kinds_ok").select(F.col("line_id").alias("arrival"), "file_name", *fields),
        stored.where("NOT record._kinds_ok").select("line_id", "file_name", "line"),
    )


def object_lines(lines: DataFrame) -> DataFrame:
    """Lines whose text is a JSON object, with the parsed value ``_v``."""
    with last_key_wins(lines.sparkSession):
        withv = lines.withColumn("_v", parsed(F.col("line")))
    return rows_where(withv, F.col("_v").isNotNull(), [F.col(c) for c in lines.columns] + [F.col("_v")])


def key_values(lines: DataFrame) -> DataFrame:
    """One row per (object line, key): ``line_id``, ``column_name`` and the value's kind."""
    entries = F.explode(F.try_variant_get(F.col("_v"), "$", "map<string,variant>"))
    return (
        object_lines(lines)
        .select("line_id", entries.alias("column_name", "_val"))
        .select("line_id", "column_name", F.schema_of_variant(F.col("_val")).alias("kind"))
    )


def _inferred_type(kinds):
    """SQL type from kind flags: boolean, bigint, double or string."""
    non_null = kinds["non_null"]
    return (
        F.when(non_null == 0, F.lit("string"))
        .when(kinds["booleans"] == non_null, F.lit("boolean"))
        .when(kinds["integers"] == non_null, F.lit("bigint"))
        .when(kinds["numbers"] == non_null, F.lit("double"))
        .otherwise(F.lit("string"))
    )


def key_kind_counts(lines: DataFrame) -> DataFrame:
    """Per key of the object lines: lines holding it, non-null values, booleans, integers, numbers.

    One pass: keys are exploded and counted with partial aggregation, so
    the shuffle carries a few counters per key and map task.
    """
    kind = F.col("kind")
    return key_values(lines).groupBy("column_name").agg(
        F.count(F.lit(1)).alias("lines_present"),
        F.count_if(kind != "VOID").alias("non_null"),
        F.count_if(kind == "BOOLEAN").alias("booleans"),
        F.count_if(kind.isin("TINYINT", "SMALLINT", "INT", "BIGINT")).alias("integers"),
        F.count_if(is_number_kind(kind)).alias("numbers"),
    )


def _with_type(counts: DataFrame) -> DataFrame:
    flags = {c: F.col(c) for c in ("non_null", "booleans", "integers", "numbers")}
    return counts.withColumn("data_type", _inferred_type(flags))


def infer_schema(lines: DataFrame) -> DataFrame:
    """Per key of the object lines: its inferred type and the number of lines holding it."""
    return (
        _with_type(key_kind_counts(lines))
        .select("column_name", "data_type", F.col("lines_present").cast("bigint"))
        .orderBy("column_name")
    )


def raw_import_profile(lines: DataFrame) -> DataFrame:
    """Per inferred column: type, parsed-line count, null count and share, has-nulls flag.

    A key is null on a parsed line when it is missing or JSON null, so its
    null count is the parsed lines less its non-null values, both from the
    same pass as the type.
    """
    parsed_lines = object_lines(lines).select(F.count(F.lit(1))).scalar()
    out = _with_type(key_kind_counts(lines)).select(
        "column_name",
        "data_type",
        parsed_lines.alias("row_count"),
        (parsed_lines - F.col("non_null")).alias("null_count"),
    )
    pct = F.round(F.try_divide(F.col("null_count") * F.lit(100.0), F.col("row_count")), 1)
    return out.select(
        "column_name",
        "data_type",
        F.col("row_count").cast("bigint"),
        F.col("null_count").cast("bigint"),
        pct.alias("null_pct"),
        (F.col("null_count") > 0).alias("has_nulls"),
    ).orderBy("column_name")


def typed_by_inference(lines: DataFrame, schema_rows: list[tuple[str, str]]) -> DataFrame:
    """The object lines as a table with one column per inferred key and type.

    ``schema_rows`` is the (small) collected result of ``infer_schema``.
    """
    v = F.col("_v")
    cols = [
        F.try_variant_get(v, "$['" + name.replace("'", "\\'") + "']", dtype).alias(name)
        for name, dtype in schema_rows
    ]
    return object_lines(lines).select("line_id", *cols)


def describe_keys(lines: DataFrame) -> DataFrame:
    """Statistics of every key of the object lines, as ``profile_describe`` gives them for columns.

    Values stay in one long table of keys and values, so a log may have any
    number of different keys.
    """
    types = infer_schema(lines).select("column_name", "data_type").checkpoint()
    entries = F.explode(F.try_variant_get(F.col("_v"), "$", "map<string,variant>"))
    values = join_small(object_lines(lines).select(entries.alias("column_name", "_val")), types, "column_name", small_rows=types.count())

    def typed(name: str) -> Column:
        return F.when(F.col("data_type") == name, F.try_variant_get(F.col("_val"), "$", name))

    numeric = F.col("data_type").isin("bigint", "double")
    text = F.when(~numeric, F.try_variant_get(F.col("_val"), "$", "string"))
    table = values.select("column_name", typed("bigint").alias("whole"), typed("double").alias("real"), text.alias("text"))
    value = F.coalesce(F.col("whole").cast("double"), "real")

    def extreme(pick) -> Column:
        return F.coalesce(pick("whole").cast("string"), pick("real").cast("string"), pick("text"))

    stats = table.groupBy("column_name").agg(
        (F.count("whole") + F.count("real") + F.count("text")).alias("count"),
        F.avg(value).alias("mean"),
        F.stddev_samp(value).alias("std"),
        extreme(F.min).alias("min"),
        extreme(F.max).alias("max"),
    )
    ranked = [nearest_rank(table, ["column_name"], kind, QUARTILES) for kind in ("whole", "real")]
    quartiles = [side.select("column_name", *[F.col(q).cast("string").alias(q) for q in QUARTILES]) for side in ranked]
    described = stats.join(quartiles[0].unionByName(quartiles[1]), "column_name", "left")
    parsed_lines = object_lines(lines).select(F.count(F.lit(1))).scalar()
    return described.select(
        "column_name", "count", (parsed_lines - F.col("count")).alias("null_count"), "mean", "std", "min", *QUARTILES, "max"
    ).orderBy("column_name")


def first_lines(lines: DataFrame, count: int = PREVIEW_LINES) -> DataFrame:
    """The first parsed lines as a table with a typed column for each key that any of them has."""
    first = object_lines(lines).orderBy("line_id").limit(count).select(*lines.columns).checkpoint()
    keys = key_values(first).select("column_name").distinct()
    types = infer_schema(lines).join(keys, "column_name", "left_semi").orderBy("column_name")
    return typed_by_inference(first, [(r.column_name, r.data_type) for r in types.collect()])


@dataclass
class ImportReport:
    """The import profile of a log, its first parsed lines and per-column statistics."""

    profile: DataFrame
    preview: DataFrame
    describe: DataFrame


def import_report(lines: DataFrame) -> ImportReport:
    """Profile, preview (first 5 parsed lines by ``line_id``) and describe of a schema-less read."""
    shared_root(lines.sparkSession)
    return ImportReport(profile=raw_import_profile(lines), preview=first_lines(lines), describe=describe_keys(lines))


def read_log_files(spark, path: str) -> DataFrame:
    """The collector's JSON-lines files under ``path`` as log lines.

    Returns ``line_id`` (1, 2, ... in log order), ``file_name`` (relative
    to ``path``) and ``line``.  Log order is file name order (one file per
    collector and UTC day), then line order within a file: each file split
    is read in order, so ``(file, split start, read position)`` sorts the
    lines exactly, and the sorted lines are numbered without a global
    window.  A missing path is an error.
    """
    root = path.rstrip("/") + "/"
    text = spark.read.option("recursiveFileLookup", "true").text(path)
    located = text.select(
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_start"),
        F.monotonically_increasing_id().alias("_read"),
        F.col("value").alias("line"),
    )
    ordered = located.orderBy("_path", "_start", "_read")
    numbered = with_global_position(ordered, "line_id")
    prefix = F.regexp_replace(F.col("_path"), r"^.*?" + re.escape(root.split("://")[-1]), "")
    return numbered.select("line_id", prefix.alias("file_name"), "line")
