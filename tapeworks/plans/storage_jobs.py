"""Jobs that store cleaned trades and read them back.

Each run writes under its own new folder below the cluster's shared
checkpoint folder (``spark.checkpoint.dir``), so concurrent runs never meet
and executors lost mid-write are retried by Spark's commit protocol.  The
returned DataFrames read the written files lazily.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeworks.operators import aggregates, candles, cleaning, profiling
from tapeworks.plans.duckdb_sql import clean_ctes, typed_select
from tapeworks.plans.message_jobs import QUARANTINE_RAW_LINES_SQL, SCAN_RAW_JSONL_SQL
from tapeworks.plans.trade_reports import CLEAN_TRADES_SQL, _candles_sql, cleaned
from tapeworks.schemas import TRADE_FIELDS
from tapeworks.session import read_table, run_folder, use_utc
from tapeworks.sources import files, loaded_logs, trade_log


def clean_jsonl_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned trades written as cleaned JSON lines and read back with declared types."""
    out = run_folder(spark, "clean-jsonl")
    files.write_clean_jsonl(cleaned(spark, tables_dir), out)
    return files.read_clean_jsonl(spark, out)


CLEAN_JSONL_ROUNDTRIP_SQL = CLEAN_TRADES_SQL


def storage_footprint_of(clean: DataFrame, folder: str) -> DataFrame:
    """Bytes of ``clean`` as cleaned JSON lines and as Snappy Parquet, and their ratio."""
    spark = clean.sparkSession
    jsonl, parquet = f"{folder}/jsonl", f"{folder}/parquet"
    files.write_parquet(clean, parquet)
    files.write_clean_jsonl(spark.read.parquet(parquet), jsonl)
    j = files.data_file_bytes(spark, jsonl).select(F.col("bytes").alias("jsonl_bytes"))
    p = files.data_file_bytes(spark, parquet).select(F.col("bytes").alias("parquet_bytes"))
    return j.select(
        "jsonl_bytes",
        p.select("parquet_bytes").scalar().alias("parquet_bytes"),
    ).select("jsonl_bytes", "parquet_bytes", (F.col("jsonl_bytes") / F.col("parquet_bytes")).alias("ratio"))


def storage_footprint(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored size of the cleaned trades as JSON lines and as Snappy Parquet."""
    return storage_footprint_of(cleaned(spark, tables_dir), run_folder(spark, "footprint"))


def _columns_text(df: DataFrame) -> str:
    return ",".join(f"{f.name}:{f.dataType.simpleString()}" for f in df.schema.fields)


def multiset_difference(source: DataFrame, copy: DataFrame) -> DataFrame:
    """One row: rows of ``source`` missing from ``copy`` and rows of ``copy`` not in ``source``.

    Both sides are tagged, unioned and counted per distinct row in a
    single aggregation (one shuffle, with map-side partial counts), where
    two ``exceptAll`` calls would shuffle both sides twice.
    """
    cols = source.columns
    tagged = source.select(*cols, F.lit(1).alias("_src"), F.lit(0).alias("_cp")).unionByName(
        copy.select(*cols, F.lit(0).alias("_src"), F.lit(1).alias("_cp"))
    )
    per_row = tagged.groupBy(*cols).agg(F.sum("_src").alias("_s"), F.sum("_cp").alias("_c"))
    return per_row.agg(
        F.coalesce(F.sum(F.greatest(F.col("_s") - F.col("_c"), F.lit(0))), F.lit(0)).cast("bigint").alias("missing_rows"),
        F.coalesce(F.sum(F.greatest(F.col("_c") - F.col("_s"), F.lit(0))), F.lit(0)).cast("bigint").alias("extra_rows"),
    )


def roundtrip_report(source: DataFrame, copy: DataFrame) -> DataFrame:
    """Shape and types of ``copy`` and the rows that differ from ``source`` both ways (as multisets)."""
    diff = multiset_difference(source, copy)
    return diff.select(
        copy.select(F.count(F.lit(1))).scalar().alias("row_count"),
        F.lit(len(copy.columns)).alias("column_count"),
        F.lit(_columns_text(copy)).alias("columns"),
        "missing_rows",
        "extra_rows",
    )


def parquet_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned trades through Snappy Parquet and back, with a report of any difference."""
    out = run_folder(spark, "roundtrip")
    source = cleaned(spark, tables_dir)
    files.write_parquet(source, out)
    return roundtrip_report(source, spark.read.parquet(out))


PARQUET_ROUNDTRIP_SQL = f"""
WITH {clean_ctes()}
SELECT count(*) AS row_count, 7 AS column_count,
       'symbol:string,trade_id:bigint,price:double,quantity:double,is_buyer_maker:boolean,'
       || 'timestamp:timestamp,collected_at:timestamp' AS columns,
       0 AS missing_rows, 0 AS extra_rows
FROM clean"""


def partition_summary(dataset: DataFrame) -> DataFrame:
    """One row per stored (trade_date, symbol) partition: rows and time range."""
    return (
        dataset.groupBy("trade_date", "symbol")
        .agg(
            F.count(F.lit(1)).alias("trades"),
            F.min("timestamp").alias("first_trade"),
            F.max("timestamp").alias("last_trade"),
        )
        .orderBy("trade_date", "symbol")
    )


DATASET_SCHEMA = "symbol string, trade_id bigint, price double, quantity double, is_buyer_maker boolean, " \
    "timestamp timestamp, collected_at timestamp, trade_date date"


def write_trade_dataset(clean: DataFrame, path: str) -> None:
    """Store cleaned trades partitioned by UTC trade date and pair.

    The rebalance hint clusters rows by partition so each folder gets few
    files, while adaptive execution splits a hot pair's day across several
    tasks and merges small partitions, instead of one task per folder.
    """
    dated = clean.withColumn("trade_date", F.to_date("timestamp"))
    files.write_parquet(dated.hint("rebalance", "trade_date", "symbol"), path, partition_by=("trade_date", "symbol"))


def read_trade_dataset(spark: SparkSession, path: str) -> DataFrame:
    """Read the partitioned dataset with declared partition types (no type guessing)."""
    return spark.read.schema(DATASET_SCHEMA).parquet(path)


def write_partitioned_parquet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned trades stored by trade date and pair, summarised per partition from the stored copy."""
    out = run_folder(spark, "by-date-symbol")
    write_trade_dataset(cleaned(spark, tables_dir), out)
    return partition_summary(read_trade_dataset(spark, out))


WRITE_PARTITIONED_PARQUET_SQL = f"""
WITH {clean_ctes()}
SELECT CAST(timestamp AS DATE) AS trade_date, symbol, count(*) AS trades,
       min(timestamp) AS first_trade, max(timestamp) AS last_trade
FROM clean GROUP BY ALL ORDER BY trade_date, symbol"""


# --- the log-file path: trade_lines -> cleaned JSON lines -> reports ----------


@dataclass
class CleanLog:
    """A cleaned log run: where the cleaned lines are, and its side reports."""

    folder: str
    rows: DataFrame
    steps: DataFrame
    per_symbol: DataFrame
    preview: DataFrame


def clean_log(lines: DataFrame, folder: str) -> CleanLog:
    """Parse, clean and write the log as cleaned JSON lines; return the run's tables.

    The log is decoded once, into ``<folder>-records``, for cleaning and audit.
    """
    spark = lines.sparkSession
    files.write_parquet(trade_log.scan_raw_jsonl(lines), f"{folder}-records")
    records = spark.read.parquet(f"{folder}-records")
    files.write_clean_jsonl(cleaning.clean_trades(records, sort=False), folder)
    rows = files.read_clean_jsonl(spark, folder).orderBy(*cleaning.time_order())
    return CleanLog(
        folder=folder,
        rows=rows,
        steps=profiling.cleaning_audit(records),
        per_symbol=aggregates.symbol_counts(files.read_clean_jsonl(spark, folder)),
        preview=rows.limit(5),
    )


def clean_trade_log(spark: SparkSession, tables_dir: str, reports_dir: str | None = None) -> DataFrame:
    """The log lines cleaned, written as cleaned JSON lines and read back in time order.

    Row counts of each step and pair and the first rows are written to
    ``reports_dir`` as ``steps``, ``per_symbol`` and ``preview``.
    """
    use_utc(spark)
    run = clean_log(read_table(spark, tables_dir, "trade_lines"), run_folder(spark, "clean-log"))
    files.write_reports(reports_dir or run.folder + "-reports", steps=run.steps, per_symbol=run.per_symbol, preview=run.preview)
    return run.rows


_LOG_CLEAN = f"WITH {clean_ctes(source=f'({SCAN_RAW_JSONL_SQL})')}"
CLEAN_TRADE_LOG_SQL = f"{_LOG_CLEAN}\nSELECT * FROM clean ORDER BY timestamp, trade_id"


@dataclass
class TradeAggregates:
    candles: DataFrame
    by_symbol: DataFrame
    by_side: DataFrame

    def candle_count(self) -> int:
        return self.candles.count()


def aggregate_clean_log(clean_rows: DataFrame) -> TradeAggregates:
    return TradeAggregates(
        candles=candles.ohlcv(clean_rows, unit="minute"),
        by_symbol=aggregates.symbol_stats(clean_rows),
        by_side=aggregates.side_stats(clean_rows),
    )


def trade_aggregates_report(spark: SparkSession, tables_dir: str, reports_dir: str | None = None) -> DataFrame:
    """Minute candles from the cleaned log as read back from its JSON lines.

    The summaries ``by_symbol`` and ``by_side`` and ``candle_count`` are
    written to ``reports_dir``.
    """
    use_utc(spark)
    run = clean_log(read_table(spark, tables_dir, "trade_lines"), run_folder(spark, "clean-log"))
    report = aggregate_clean_log(files.read_clean_jsonl(spark, run.folder))
    candle_count = report.candles.agg(F.count("*").alias("candles"))
    files.write_reports(
        reports_dir or run.folder + "-reports", by_symbol=report.by_symbol, by_side=report.by_side, candle_count=candle_count
    )
    return report.candles


TRADE_AGGREGATES_REPORT_SQL = f"{_LOG_CLEAN}\n{_candles_sql('minute', 'minute')}"


@dataclass
class ParquetConversion:
    rows: DataFrame
    footprint: DataFrame
    check: DataFrame


def convert_clean_log(spark: SparkSession, jsonl_folder: str, parquet_folder: str) -> ParquetConversion:
    """Cleaned JSON lines to Snappy Parquet, with byte counts and a both-ways row check."""
    source = files.read_clean_jsonl(spark, jsonl_folder)
    files.write_parquet(source, parquet_folder)
    copy = spark.read.parquet(parquet_folder).select(*TRADE_FIELDS)
    j = files.data_file_bytes(spark, jsonl_folder).select(F.col("bytes").alias("jsonl_bytes"))
    p = files.data_file_bytes(spark, parquet_folder).select(F.col("bytes").alias("parquet_bytes")).scalar()
    footprint = j.select("jsonl_bytes", p.alias("parquet_bytes")).withColumn(
        "ratio", F.col("jsonl_bytes") / F.col("parquet_bytes")
    )
    return ParquetConversion(rows=copy, footprint=footprint, check=roundtrip_report(source, copy))


def parquet_conversion(spark: SparkSession, tables_dir: str, reports_dir: str | None = None) -> DataFrame:
    """The cleaned log converted to Snappy Parquet and read back.

    Byte counts and the comparison with the source are written to
    ``reports_dir`` as ``footprint`` and ``check``.
    """
    use_utc(spark)
    run = clean_log(read_table(spark, tables_dir, "trade_lines"), run_folder(spark, "clean-log"))
    conversion = convert_clean_log(spark, run.folder, run.folder + "-parquet")
    files.write_reports(reports_dir or run.folder + "-reports", footprint=conversion.footprint, check=conversion.check)
    return conversion.rows


PARQUET_CONVERSION_SQL = CLEAN_TRADE_LOG_SQL


def load_daily_logs(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """The log files that the trade store in ``store_dir`` lacked are loaded; what became of every file's lines."""
    use_utc(spark)
    store = store_dir or run_folder(spark, "trade-store")
    loaded_logs.load_new_files(read_table(spark, tables_dir, "trade_lines"), store)
    return loaded_logs.loaded_files(spark, store).drop("run")


LOAD_DAILY_LOGS_SQL = f"""
WITH r AS ({SCAN_RAW_JSONL_SQL}), m AS ({QUARANTINE_RAW_LINES_SQL}),
f AS (SELECT file_name, min(line_id) AS first_line, count(*) AS lines,
             count(*) FILTER (regexp_matches(line, '^\\s*$')) AS blank FROM trade_lines GROUP BY file_name),
o AS (SELECT r.*, row_number() OVER (PARTITION BY trade_id ORDER BY first_line, arrival) AS copy FROM r JOIN f USING (file_name)),
t AS ({typed_select('(SELECT * FROM o WHERE copy = 1)')}),
v AS (SELECT arrival FROM t WHERE price > 0 AND quantity > 0 AND symbol IS NOT NULL AND trade_id IS NOT NULL
      AND is_buyer_maker IS NOT NULL AND timestamp IS NOT NULL AND collected_at IS NOT NULL),
c AS (SELECT file_name, count(*) FILTER (copy > 1) AS repeated, count(*) FILTER (copy = 1 AND v.arrival IS NULL) AS invalid,
             count(v.arrival) AS loaded FROM o LEFT JOIN v USING (arrival) GROUP BY file_name)
SELECT f.file_name, lines, blank, (SELECT count(*) FROM m WHERE m.file_name = f.file_name) AS malformed,
       coalesce(repeated, 0) AS repeated, coalesce(invalid, 0) AS invalid, coalesce(loaded, 0) AS loaded
FROM f LEFT JOIN c USING (file_name)"""
