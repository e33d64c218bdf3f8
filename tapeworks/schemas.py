"""Schemas of the trade record at each stage of its life.

``RAW`` is the collector's log record: decimal text for price and quantity,
epoch milliseconds for the trade time and RFC 3339 text for the collection
time.  ``CLEAN`` is the typed record after cleaning.  ``FRAME`` is one
exchange message as received.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Column order of a trade record, shared by every stage.
TRADE_FIELDS = (
    "symbol",
    "trade_id",
    "price",
    "quantity",
    "is_buyer_maker",
    "timestamp",
    "collected_at",
)

RAW = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("trade_id", T.LongType()),
        T.StructField("price", T.StringType()),
        T.StructField("quantity", T.StringType()),
        T.StructField("is_buyer_maker", T.BooleanType()),
        T.StructField("timestamp", T.LongType()),
        T.StructField("collected_at", T.StringType()),
    ]
)

# The raw record plus its position in the log, which defines "first".
RAW_WITH_ARRIVAL = T.StructType([T.StructField("arrival", T.LongType())] + RAW.fields)

CLEAN = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("trade_id", T.LongType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("quantity", T.DoubleType()),
        T.StructField("is_buyer_maker", T.BooleanType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("collected_at", T.TimestampType()),
    ]
)

FRAME = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("feed", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)

LOG_LINE = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line", T.StringType()),
    ]
)

# Time formats of the log and of the cleaned JSON lines.
RFC3339_SECONDS = "yyyy-MM-dd'T'HH:mm:ss'Z'"
CLEAN_JSON_TIME_WRITE = "yyyy-MM-dd HH:mm:ss.SSS"
CLEAN_JSON_TIME_READ = "yyyy-MM-dd HH:mm:ss[.SSS]"
