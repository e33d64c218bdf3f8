"""Decoding of exchange frames into raw trade records.

A frame is kept when it is a JSON object whose ``s`` is non-empty text,
``t`` and ``T`` are integers, ``m`` is a boolean and ``p``/``q`` are text or
numbers (kept as written); all but ``s`` may be missing or null.  Other
frames (control replies, pings, torn text, error objects) are dropped, and
``decode_outcome`` says why.  Works the same on a batch table and on a
stream, as it is a per-row projection and filter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeworks.operators.rows import rows_where
from tapeworks.sources.json_fields import BOOLEAN, INTEGER, STRING, TEXT_OR_NUMBER, Field
from tapeworks.sources.json_fields import with_decoded as decode_fields

# Wire keys of a trade frame and the raw field each one fills.
WIRE_FIELDS = (
    Field("symbol", "s", STRING),
    Field("trade_id", "t", INTEGER),
    Field("price", "p", TEXT_OR_NUMBER),
    Field("quantity", "q", TEXT_OR_NUMBER),
    Field("is_buyer_maker", "m", BOOLEAN),
    Field("timestamp", "T", INTEGER),
)

RAW_COLUMNS = ("arrival", "symbol", "trade_id", "price", "quantity", "is_buyer_maker", "timestamp", "collected_at")


def collection_time_text(received_at: Column) -> Column:
    """Receipt time floored to the second as ``yyyy-MM-ddTHH:mm:ssZ`` in UTC, in any session zone.

    Built from epoch seconds with day and second-of-day arithmetic, which
    no time zone rule can shift.
    """
    secs = F.unix_seconds(received_at)
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(secs / 86400).cast("int"))
    tod = F.pmod(secs, F.lit(86400))

    def two(c):
        return F.lpad(c.cast("string"), 2, "0")

    return F.when(
        secs.isNotNull(),
        F.concat(
            F.date_format(day, "yyyy-MM-dd"),
            F.lit("T"),
            two(F.floor(tod / 3600)),
            F.lit(":"),
            two(F.floor(F.pmod(tod, F.lit(3600)) / 60)),
            F.lit(":"),
            two(F.pmod(tod, F.lit(60))),
            F.lit("Z"),
        ),
    )


def with_decoded(frames: DataFrame, value: str = "value") -> DataFrame:
    """Add the decoded struct ``_d`` to each frame."""
    return decode_fields(frames, value, WIRE_FIELDS)


def decode_outcome() -> Column:
    """Outcome of a decoded frame: malformed, no_symbol, empty_symbol or kept."""
    d = F.col("_d")
    return (
        F.when(~d["_kinds_ok"], F.lit("malformed"))
        .when(d["symbol"].isNull(), F.lit("no_symbol"))
        .when(d["symbol"] == "", F.lit("empty_symbol"))
        .otherwise(F.lit("kept"))
    )


def decode_messages(frames: DataFrame) -> DataFrame:
    """Raw trade rows from frames with ``seq``, ``received_at`` and ``value``."""
    d = F.col("_d")
    keep = d["_kinds_ok"] & d["symbol"].isNotNull() & (d["symbol"] != "")
    columns = [
        F.col("seq").alias("arrival"),
        *[d[f.name].alias(f.name) for f in WIRE_FIELDS],
        collection_time_text(F.col("received_at")).alias("collected_at"),
    ]
    return rows_where(with_decoded(frames), keep, columns)


def decode_audit(frames: DataFrame) -> DataFrame:
    """Frame count per decode outcome; outcomes with no frame give no row."""
    return (
        with_decoded(frames)
        .groupBy(decode_outcome().alias("outcome"))
        .agg(F.count(F.lit(1)).alias("frames"))
        .orderBy("outcome")
    )


def merge_feeds(feeds: list[DataFrame]) -> DataFrame:
    """Union of the decoded trades of a few feeds (batch or stream), duplicates kept.

    For many feeds stored as files, ``merge_feed_files`` reads them in a
    single scan instead of a union per feed.
    """
    if not feeds:
        raise ValueError("no feeds to merge")
    cols = ["seq", "received_at", "value"]
    merged = feeds[0].select(*cols)
    for other in feeds[1:]:
        merged = merged.unionByName(other.select(*cols))
    return decode_messages(merged)


def merge_feed_files(spark: SparkSession, feed_paths: list[str]) -> DataFrame:
    """Decoded trades of every feed stored under its own path, in one scan.

    One relation over all paths gives one scan, one decode and file splits
    balanced across feeds, however many feeds there are.
    """
    if not feed_paths:
        raise ValueError("no feeds to merge")
    frames = spark.read.schema("seq bigint, received_at timestamp, value string").parquet(*feed_paths)
    return decode_messages(frames)
