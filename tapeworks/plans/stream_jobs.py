"""Streaming jobs over the frame table, each drained to completion and read back.

Every run keeps its stream output, checkpoint and counts in its own new
folder under the shared checkpoint folder; starting a collector again with
the same ``CollectorRun`` resumes it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeworks.functions.parsing import decimal_text_to_double
from tapeworks.plans.duckdb_sql import typed_select
from tapeworks.plans.message_jobs import DECODE_MESSAGES_SQL, WIRE_KEYS, json_decode_sql
from tapeworks.session import read_table, run_folder, stream_location, use_utc
from tapeworks.sources.frames import decode_messages
from tapeworks.streaming import collector, feed_watch, live


# Files taken per micro-batch: a drain over a large landing folder runs as
# many bounded batches instead of one batch holding every file.
FILES_PER_BATCH = 256
# Move within an hour, in percent of the lowest price, that raises an alert.
ALERT_MOVE_PCT = 1.0


def frames_stream(
    spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = FILES_PER_BATCH
) -> DataFrame:
    use_utc(spark)
    folder, glob = stream_location(spark, tables_dir, "wire_messages")
    return collector.frame_stream(spark, folder, glob, max_files_per_trigger)


def new_run(spark: SparkSession, name: str, log_format: str = "json") -> collector.CollectorRun:
    root = run_folder(spark, name)
    return collector.CollectorRun(
        log_dir=f"{root}/log", checkpoint_dir=f"{root}/checkpoint", counts_dir=f"{root}/counts", log_format=log_format
    )


def _collect(spark: SparkSession, tables_dir: str, log_format: str = "json") -> collector.CollectorRun:
    markets = read_table(spark, tables_dir, "markets")
    run = new_run(spark, "collector", log_format)
    return collector.run_collector(spark, frames_stream(spark, tables_dir), markets, run)


def collect_trade_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trade log the collector stream appends for all frames of the table."""
    return collector.read_log(spark, _collect(spark, tables_dir))


def stream_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows the collector stream wrote per micro-batch and in total."""
    return collector.batch_counts(spark, _collect(spark, tables_dir))


def stream_to_parquet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The collector stream with a Parquet log, read back after all input."""
    return collector.read_log(spark, _collect(spark, tables_dir, log_format="parquet"))


def stream_symbol_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running per-pair totals of the frame stream, after all input."""
    root = run_folder(spark, "symbol-totals")
    return live.run_symbol_totals(spark, frames_stream(spark, tables_dir), f"{root}/totals", f"{root}/checkpoint")


def live_candles_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minute candles of watched pairs built continuously from the frames, as they stand after all input."""
    markets = read_table(spark, tables_dir, "markets")
    trades = live.typed_stream_trades(collector.trade_log_rows(frames_stream(spark, tables_dir), markets))
    root = run_folder(spark, "live-candles")
    return live.run_newest(live.live_candles(trades), ["symbol", "minute"], f"{root}/candles", f"{root}/checkpoint")


def stream_price_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts for watched pairs whose price moved by one percent or more within an hour, after all input."""
    markets = read_table(spark, tables_dir, "markets")
    trades = collector.trade_log_rows(frames_stream(spark, tables_dir), markets).select(
        F.upper("symbol").alias("symbol"),
        decimal_text_to_double("price").alias("price"),
        F.timestamp_millis("timestamp").alias("event_time"),
    )
    usable = trades.where((F.col("price") > 0) & ~F.isnan("price") & F.col("event_time").isNotNull())
    root = run_folder(spark, "price-alerts")
    alerts = live.price_alerts(usable, ALERT_MOVE_PCT)
    return live.run_newest(alerts, ["symbol", "hour"], f"{root}/alerts", f"{root}/checkpoint")


def stream_dedup_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trades of the frame stream with repeats of (pair, trade id) dropped within the watermark."""
    trades = live.typed_stream_trades(decode_messages(frames_stream(spark, tables_dir)))
    root = run_folder(spark, "stream-dedup")
    live.run_to_parquet(live.dedup_trades(trades), f"{root}/trades", f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/trades")


def silent_feed_alarms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alarms for watched pairs whose feed was silent for an hour, raised while the frames stream in."""
    alarms = feed_watch.silent_feeds(frames_stream(spark, tables_dir), read_table(spark, tables_dir, "markets"))
    root = run_folder(spark, "silent-feeds")
    live.run_to_parquet(alarms, f"{root}/alarms", f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/alarms")


def repeated_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frames that the exchange delivered again, each with its first copy, found while they stream in."""
    repeats = feed_watch.repeated_frames(frames_stream(spark, tables_dir))
    root = run_folder(spark, "repeated-frames")
    live.run_to_parquet(repeats, f"{root}/repeats", f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/repeats")


COLLECT_TRADE_LOG_SQL = json_decode_sql(
    "wire_messages",
    "value",
    WIRE_KEYS,
    """SELECT seq AS arrival, symbol, trade_id, price, quantity, is_buyer_maker, timestamp,
       strftime(received_at, '%Y-%m-%dT%H:%M:%SZ') AS collected_at
FROM d WHERE _ok AND symbol IS NOT NULL AND symbol <> ''
  AND upper(symbol) IN (SELECT symbol FROM markets WHERE watched)""",
)

STREAM_SYMBOL_TOTALS_SQL = json_decode_sql(
    "wire_messages",
    "value",
    WIRE_KEYS,
    """SELECT symbol, count(*) AS trades, min(timestamp) AS first_trade_ms, max(timestamp) AS last_trade_ms
FROM d WHERE _ok AND symbol IS NOT NULL AND symbol <> '' GROUP BY symbol ORDER BY symbol""",
)

STREAM_PRICE_ALERTS_SQL = f"""
WITH log AS ({COLLECT_TRADE_LOG_SQL}), typed AS ({typed_select('log')}),
h AS (SELECT upper(symbol) AS symbol, date_trunc('hour', timestamp) AS hour, min(price) AS low_price, max(price) AS high_price
      FROM typed WHERE price > 0 AND NOT isnan(price) AND timestamp IS NOT NULL GROUP BY ALL)
SELECT *, 100 * (high_price - low_price) / low_price AS move_pct
FROM h WHERE 100 * (high_price - low_price) / low_price >= {ALERT_MOVE_PCT}"""


SILENT_FEED_ALARMS_SQL = """
WITH ends AS (SELECT unnest([min(received_at), max(received_at)]) AS received_at FROM wire_messages),
t AS (SELECT m.symbol, w.received_at FROM markets m JOIN wire_messages w USING (feed) WHERE m.watched
      UNION ALL SELECT m.symbol, e.received_at FROM markets m, ends e WHERE m.watched),
g AS (SELECT symbol, received_at, lead(received_at) OVER (PARTITION BY symbol ORDER BY received_at) AS next FROM t)
SELECT symbol, received_at AS silent_since, received_at + INTERVAL 1 HOUR AS alarm_at
FROM g WHERE next >= received_at + INTERVAL 1 HOUR"""

#: Walks through each trade's copies in order, carrying its first copy along.
REPEATED_FRAMES_SQL = f"""
WITH RECURSIVE kept AS ({DECODE_MESSAGES_SQL}),
c AS (SELECT k.symbol, k.trade_id, w.seq, w.received_at, w.value,
             row_number() OVER (PARTITION BY k.symbol, k.trade_id ORDER BY w.received_at, w.seq) AS n
      FROM kept k JOIN wire_messages w ON w.seq = k.arrival WHERE k.trade_id IS NOT NULL),
f AS (SELECT symbol, trade_id, n, seq, seq AS first_seq, received_at AS first_at, value AS first_value,
             received_at, value FROM c WHERE n = 1
      UNION ALL
      SELECT c.symbol, c.trade_id, c.n, c.seq,
             CASE WHEN c.received_at <= f.first_at + INTERVAL 1 HOUR THEN f.first_seq ELSE c.seq END,
             CASE WHEN c.received_at <= f.first_at + INTERVAL 1 HOUR THEN f.first_at ELSE c.received_at END,
             CASE WHEN c.received_at <= f.first_at + INTERVAL 1 HOUR THEN f.first_value ELSE c.value END,
             c.received_at, c.value
      FROM f JOIN c ON c.symbol = f.symbol AND c.trade_id = f.trade_id AND c.n = f.n + 1)
SELECT seq, symbol, trade_id, first_seq, (epoch_us(received_at) - epoch_us(first_at)) // 1000 AS delay_ms,
       value = first_value AS same_text
FROM f WHERE seq <> first_seq"""
