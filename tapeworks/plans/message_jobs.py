"""Jobs over exchange frames (``wire_messages``) and the JSON-lines log (``trade_lines``).

The constants ending in ``_SQL`` restate a job's result in DuckDB SQL over
the same tables, for its tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeworks.session import read_table, run_folder, use_utc
from tapeworks.sources import frames as frame_ops
from tapeworks.sources import trade_log
from tapeworks.sources.files import write_reports


def wire_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, "wire_messages")


def trade_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, "trade_lines")


def decode_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw trade rows decoded from every frame; undecodable and symbol-less frames dropped."""
    return frame_ops.decode_messages(wire_messages(spark, tables_dir))


def decode_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frames per decode outcome."""
    return frame_ops.decode_audit(wire_messages(spark, tables_dir))


def scan_raw_jsonl(spark: SparkSession, tables_dir: str, reports_dir: str | None = None) -> DataFrame:
    """Trade records of the log lines, in the raw schema with arrival and file name.

    Lines set aside and their number are written to ``reports_dir`` as
    ``quarantined`` and ``quarantined_count``.
    """
    folder = reports_dir or run_folder(spark, "log-scan")
    scan = trade_log.scan_with_quarantine(trade_lines(spark, tables_dir), f"{folder}/decoded")
    write_reports(folder, quarantined=scan.quarantined, quarantined_count=scan.quarantined.agg(F.count("*").alias("lines")))
    return scan.records


def quarantine_raw_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log lines that are not trade records."""
    return trade_log.quarantine_raw_lines(trade_lines(spark, tables_dir))


def infer_raw_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inferred type and presence count of every key of the log."""
    return trade_log.infer_schema(trade_lines(spark, tables_dir))


def raw_import_profile(spark: SparkSession, tables_dir: str, reports_dir: str | None = None) -> DataFrame:
    """Per inferred column of the log: type, row count, null count and share.

    The first parsed lines and each column's statistics are written to
    ``reports_dir`` as ``preview`` and ``describe``.
    """
    report = trade_log.import_report(trade_lines(spark, tables_dir))
    write_reports(reports_dir or run_folder(spark, "log-import"), preview=report.preview, describe=report.describe)
    return report.profile


# --- DuckDB restatements -------------------------------------------------------

_NUMBER_RE = r"\s*:\s*(-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?)"


def json_decode_sql(table: str, text: str, keys: list[tuple[str, str, str]], extra: str) -> str:
    """Kinds and values of ``keys`` (name, key, kind) of each row's JSON ``text``."""
    kinds = ",\n    ".join(
        f"CASE WHEN _obj THEN try(json_type({text}, '$.\"{key}\"')) END AS _k_{name}" for name, key, _ in keys
    )
    ok = []
    values = []
    for name, key, kind in keys:
        k = f"_k_{name}"
        if kind == "string":
            ok.append(f"coalesce({k} IN ('VARCHAR', 'NULL'), true)")
            values.append(f"CASE WHEN {k} = 'VARCHAR' THEN try(json_extract_string({text}, '$.\"{key}\"')) END AS {name}")
        elif kind == "integer":
            as_long = f"try_cast(try(json_extract({text}, '$.\"{key}\"'))::VARCHAR AS BIGINT)"
            ok.append(f"coalesce({k} = 'NULL' OR ({k} IN ('BIGINT', 'UBIGINT') AND {as_long} IS NOT NULL), true)")
            values.append(f"CASE WHEN {k} IN ('BIGINT', 'UBIGINT') THEN {as_long} END AS {name}")
        elif kind == "boolean":
            ok.append(f"coalesce({k} IN ('BOOLEAN', 'NULL'), true)")
            values.append(f"CASE WHEN {k} = 'BOOLEAN' THEN try(CAST(json_extract({text}, '$.\"{key}\"') AS BOOLEAN)) END AS {name}")
        else:
            ok.append(f"coalesce({k} IN ('VARCHAR', 'NULL', 'BIGINT', 'UBIGINT', 'DOUBLE'), true)")
            pattern = '[{,]\\s*"' + key + '"' + _NUMBER_RE
            values.append(
                f"CASE WHEN {k} = 'VARCHAR' THEN try(json_extract_string({text}, '$.\"{key}\"')) "
                f"WHEN {k} IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN regexp_extract({text}, '{pattern}', 1) END AS {name}"
            )
    return f"""
WITH o AS (SELECT *, coalesce(try(json_type({text})) = 'OBJECT', false) AS _obj FROM {table}),
k AS (SELECT *,
    {kinds}
  FROM o),
d AS (SELECT *, _obj AND {' AND '.join(ok)} AS _ok,
    {', '.join(values)}
  FROM k)
{extra}"""


WIRE_KEYS = [
    ("symbol", "s", "string"),
    ("trade_id", "t", "integer"),
    ("price", "p", "text_or_number"),
    ("quantity", "q", "text_or_number"),
    ("is_buyer_maker", "m", "boolean"),
    ("timestamp", "T", "integer"),
]

LOG_KEYS = [
    ("symbol", "symbol", "string"),
    ("trade_id", "trade_id", "integer"),
    ("price", "price", "text_or_number"),
    ("quantity", "quantity", "text_or_number"),
    ("is_buyer_maker", "is_buyer_maker", "boolean"),
    ("timestamp", "timestamp", "integer"),
    ("collected_at", "collected_at", "string"),
]

DECODE_MESSAGES_SQL = json_decode_sql(
    "wire_messages",
    "value",
    WIRE_KEYS,
    """SELECT seq AS arrival, symbol, trade_id, price, quantity, is_buyer_maker, timestamp,
       strftime(received_at, '%Y-%m-%dT%H:%M:%SZ') AS collected_at
FROM d WHERE _ok AND symbol IS NOT NULL AND symbol <> ''""",
)

DECODE_AUDIT_SQL = json_decode_sql(
    "wire_messages",
    "value",
    WIRE_KEYS,
    """SELECT CASE WHEN NOT _ok THEN 'malformed' WHEN symbol IS NULL THEN 'no_symbol'
            WHEN symbol = '' THEN 'empty_symbol' ELSE 'kept' END AS outcome, count(*) AS frames
FROM d GROUP BY 1 ORDER BY 1""",
)

SCAN_RAW_JSONL_SQL = json_decode_sql(
    "trade_lines",
    "line",
    LOG_KEYS,
    """SELECT line_id AS arrival, file_name, symbol, trade_id, price, quantity, is_buyer_maker, timestamp,
       collected_at
FROM d WHERE _ok""",
)

QUARANTINE_RAW_LINES_SQL = json_decode_sql(
    "trade_lines",
    "line",
    LOG_KEYS,
    "SELECT line_id, file_name, line FROM d WHERE NOT _ok AND NOT regexp_matches(line, '^\\s*$')",
)

INFER_RAW_SCHEMA_SQL = """
WITH o AS (SELECT line_id, line FROM trade_lines
           WHERE coalesce(try(json_type(line)) = 'OBJECT', false)),
kv AS (SELECT line_id, unnest(json_keys(line)) AS column_name, line FROM o),
t AS (SELECT column_name,
             CASE WHEN json_type(line, '$."' || column_name || '"') = 'UBIGINT'
                       AND try_cast(json_extract(line, '$."' || column_name || '"')::VARCHAR AS BIGINT) IS NULL
                  THEN 'DOUBLE' ELSE json_type(line, '$."' || column_name || '"') END AS kind FROM kv)
SELECT column_name,
       CASE WHEN count(*) FILTER (WHERE kind <> 'NULL') = 0 THEN 'string'
            WHEN count(*) FILTER (WHERE kind = 'BOOLEAN') = count(*) FILTER (WHERE kind <> 'NULL') THEN 'boolean'
            WHEN count(*) FILTER (WHERE kind IN ('BIGINT', 'UBIGINT')) = count(*) FILTER (WHERE kind <> 'NULL')
                 THEN 'bigint'
            WHEN count(*) FILTER (WHERE kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')) = count(*) FILTER (WHERE kind <> 'NULL')
                 THEN 'double'
            ELSE 'string' END AS data_type,
       count(*) AS lines_present
FROM t GROUP BY column_name ORDER BY column_name"""

RAW_IMPORT_PROFILE_SQL = f"""
WITH s AS ({INFER_RAW_SCHEMA_SQL.replace(' ORDER BY column_name', '')}),
o AS (SELECT line FROM trade_lines WHERE coalesce(try(json_type(line)) = 'OBJECT', false)),
kv AS (SELECT unnest(json_keys(line)) AS column_name, line FROM o),
f AS (SELECT column_name, count(*) FILTER (WHERE json_type(line, '$."' || column_name || '"') <> 'NULL') AS filled
      FROM kv GROUP BY column_name),
r AS (SELECT s.column_name, s.data_type, (SELECT count(*) FROM o) AS row_count, coalesce(f.filled, 0) AS filled
      FROM s LEFT JOIN f ON f.column_name = s.column_name)
SELECT column_name, data_type, row_count, row_count - filled AS null_count,
       CASE WHEN row_count = 0 THEN NULL ELSE round(100.0 * (row_count - filled) / row_count, 1) END AS null_pct,
       row_count - filled > 0 AS has_nulls
FROM r ORDER BY column_name"""
