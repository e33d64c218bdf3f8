"""Published minute candles that late trades correct.

A stored candle also keeps the places of its first and last trade, so late
trades are merged into it without reading its other trades again.  A correction
writes the changed candles as a new revision; the highest revision of a candle
stands for it, and the first shows it as it was published.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeworks.functions.ordering import trade_order_key
from tapeworks.functions.parsing import floor_to
from tapeworks.sources.files import write_parquet

KEY = ("symbol", "minute")
VALUES = ("open", "high", "low", "close", "volume", "trades")
CANDLE = "symbol string, minute timestamp, open double, high double, low double, close double, volume double, " \
    "trades long, first_trade decimal(38, 0), last_trade decimal(38, 0), final_at timestamp"


def candles_of(trades: DataFrame, *by: str) -> DataFrame:
    """Minute candles of cleaned trades, for each value of the columns ``by`` apart."""
    key = trade_order_key()
    return trades.groupBy("symbol", floor_to("minute", "timestamp").alias("minute"), *by).agg(
        F.min_by("price", key).alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", key).alias("close"),
        F.sum("quantity").alias("volume"),
        F.count("*").alias("trades"),
        F.min(key).alias("first_trade"),
        F.max(key).alias("last_trade"),
        F.max("collected_at").alias("final_at"),
    )


def merged(parts: DataFrame) -> DataFrame:
    """The candles that candles of separate trades make together."""
    return parts.groupBy(*KEY).agg(
        F.min_by("open", "first_trade").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", "last_trade").alias("close"),
        F.sum("volume").alias("volume"),
        F.sum("trades").alias("trades"),
        F.min("first_trade").alias("first_trade"),
        F.max("last_trade").alias("last_trade"),
        F.max("final_at").alias("final_at"),
    )


def revisions(spark: SparkSession, store: str) -> DataFrame:
    """Every stored version of every candle, numbered by ``revision`` from 0."""
    return spark.read.schema(f"{CANDLE}, revision int").parquet(store)


def current_candles(spark: SparkSession, store: str) -> DataFrame:
    """Each candle as it stands after the last correction."""
    stored = revisions(spark, store)
    row = F.struct(*[c for c in stored.columns if c not in KEY])
    return stored.groupBy(*KEY).agg(F.max_by(row, "revision").alias("last")).select(*KEY, "last.*")


def publish(candles: DataFrame, store: str) -> None:
    """Store the candles of a new store as first published."""
    write_parquet(candles, f"{store}/revision=0")


def correct(late: DataFrame, store: str) -> None:
    """Merge candles of trades that the store lacks; only candles that they change are written.

    One run at a time may correct a store.
    """
    spark = late.sparkSession
    columns = late.columns
    last = revisions(spark, store).agg(F.max("revision")).first()[0] or 0
    touched = current_candles(spark, store).join(late.select(*KEY), [*KEY], "left_semi")
    write_parquet(merged(touched.select(*columns).unionByName(late)), f"{store}/revision={last + 1}")


def corrections(spark: SparkSession, store: str) -> DataFrame:
    """Each corrected candle as it ended, beside what was published of it: nulls and no trades if it was not."""
    shown = ("close", "volume", "trades")
    published = revisions(spark, store).where("revision = 0").select(*KEY, *[F.col(c).alias(f"published_{c}") for c in shown])
    ended = current_candles(spark, store).where("revision > 0").join(published, [*KEY], "left")
    return ended.fillna(0, ["published_trades"]).select(*KEY, *[f"published_{c}" for c in shown], *VALUES, "final_at")
