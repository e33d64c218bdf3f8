"""Data-quality profiles of trade tables: shape, nulls, statistics and cleaning counts.

Each profile is one aggregate pass over the table producing a single wide
row, reshaped to one row per column with ``stack``; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tapeworks.operators.cleaning import (
    TRADE_ID_KEY,
    cast_trade_types,
    keep_first,
    no_null_fields,
    valid_trade,
)
from tapeworks.operators.ranking import nearest_rank
from tapeworks.schemas import TRADE_FIELDS

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}


def _row_count(df: DataFrame):
    """The table's row count as a scalar subquery column."""
    return df.select(F.count(F.lit(1))).scalar()


def profile_shape(df: DataFrame) -> DataFrame:
    """One row per column: position, name, SQL type name, and the table's row and column counts."""
    spark = df.sparkSession
    meta = spark.createDataFrame(
        [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)],
        "position int, column_name string, data_type string",
    )
    return meta.select(
        "position",
        "column_name",
        "data_type",
        _row_count(df).alias("row_count"),
        F.lit(len(df.columns)).cast("int").alias("column_count"),
    ).orderBy("position")


def _stack_expr(rows: list[list[str]], schema: str) -> str:
    body = ", ".join(", ".join(r) for r in rows)
    return f"stack({len(rows)}, {body}) as ({schema})"


def _lit(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def profile_nulls(df: DataFrame) -> DataFrame:
    """Per column: null count, percentage (one decimal, half up), has-nulls flag and the total."""
    cols = df.columns
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.count_if(F.col(_q(c)).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)]
    wide = df.agg(*aggs)
    total = sum((F.col(f"_n{i}") for i in range(len(cols))), F.lit(0).cast("bigint"))
    wide = wide.withColumn("_total", total)
    rows = [[_lit(c), f"_n{i}"] for i, c in enumerate(cols)]
    long = wide.selectExpr("_rows", "_total", _stack_expr(rows, "column_name, null_count"))
    pct = F.round(F.try_divide(F.col("null_count") * F.lit(100.0), F.col("_rows")), 1)
    return long.select(
        "column_name",
        F.col("null_count").cast("bigint").alias("null_count"),
        pct.alias("null_pct"),
        (F.col("null_count") > 0).alias("has_nulls"),
        F.col("_total").cast("bigint").alias("total_nulls"),
    )


_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
_NUMERIC = _INTEGRAL + (T.FloatType, T.DoubleType, T.DecimalType)


def profile_describe(df: DataFrame) -> DataFrame:
    """Describe every column as stored.

    Numeric columns get mean, sample std, nearest-rank quartiles, min and
    max (all but mean and std as text); other columns get min and max as
    text, strings compared in code-point order and booleans as
    ``false``/``true``.  Every column gets count and null count.
    """
    fields = df.schema.fields
    numeric = [f.name for f in fields if isinstance(f.dataType, _NUMERIC)]
    aggs = []
    for i, f in enumerate(fields):
        c = F.col(_q(f.name))
        aggs += [
            F.count(c).alias(f"_c{i}"),
            F.count_if(c.isNull()).alias(f"_z{i}"),
            F.min(c).cast("string").alias(f"_lo{i}"),
            F.max(c).cast("string").alias(f"_hi{i}"),
        ]
        if f.name in numeric:
            aggs += [F.avg(c).alias(f"_m{i}"), F.stddev_samp(c).alias(f"_s{i}")]
    wide = df.agg(*aggs)
    rows = []
    for i, f in enumerate(fields):
        name = _lit(f.name)
        mean = f"_m{i}" if f.name in numeric else "cast(null as double)"
        std = f"_s{i}" if f.name in numeric else "cast(null as double)"
        rows.append([name, f"_c{i}", f"_z{i}", mean, std, f"_lo{i}", f"_hi{i}"])
    stats = wide.selectExpr(_stack_expr(rows, "column_name, count, null_count, mean, std, min, max"))
    integral = [n for n in numeric if isinstance(df.schema[n].dataType, _INTEGRAL)]
    fractional = [n for n in numeric if n not in integral]
    parts = []
    for names, vtype in ((integral, "bigint"), (fractional, "double")):
        if not names:
            continue
        long = df.select(
            F.explode(
                F.array(*[F.struct(F.lit(n).alias("column_name"), F.col(_q(n)).cast(vtype).alias("v")) for n in names])
            ).alias("_e")
        ).select("_e.column_name", "_e.v")
        quart = nearest_rank(long, ["column_name"], "v", QUARTILES)
        parts.append(quart.select("column_name", *[F.col(k).cast("string").alias(k) for k in QUARTILES]))
    if parts:
        quart = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
        stats = stats.join(quart, "column_name", "left")
    else:
        stats = stats.select("*", *[F.lit(None).cast("string").alias(k) for k in QUARTILES])
    order = {f.name: i for i, f in enumerate(fields)}
    pos = F.create_map(*[x for n, i in order.items() for x in (F.lit(n), F.lit(i))])
    return stats.select(
        "column_name",
        F.col("count").cast("bigint").alias("count"),
        F.col("null_count").cast("bigint").alias("null_count"),
        F.col("mean").cast("double").alias("mean"),
        F.col("std").cast("double").alias("std"),
        F.col("min").cast("string").alias("min"),
        "q25",
        "q50",
        "q75",
        F.col("max").cast("string").alias("max"),
    ).orderBy(pos[F.col("column_name")])


def cast_null_report(raw: DataFrame, keys=TRADE_ID_KEY) -> DataFrame:
    """Nulls per trade field after keep-first dedup and typing, with their total."""
    typed = cast_trade_types(keep_first(raw, keys))
    wide = typed.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in TRADE_FIELDS])
    total = sum((F.col(c) for c in TRADE_FIELDS), F.lit(0).cast("bigint"))
    wide = wide.withColumn("_total", total)
    rows = ", ".join(f"'{c}', `{c}`" for c in TRADE_FIELDS)
    return wide.selectExpr(
        f"stack({len(TRADE_FIELDS)}, {rows}) as (column_name, nulls)", "_total as total_nulls"
    ).select("column_name", F.col("nulls").cast("bigint").alias("nulls"), F.col("total_nulls").cast("bigint"))


def cleaning_audit(raw: DataFrame, keys=TRADE_ID_KEY) -> DataFrame:
    """Rows before, removed and after the dedup, null and positivity steps.

    The three later counts come from one pass over the deduplicated rows;
    the raw count is a scalar subquery (a footer read for Parquet).
    """
    typed = cast_trade_types(keep_first(raw, keys))
    complete = no_null_fields()
    wide = typed.agg(
        F.count(F.lit(1)).alias("deduped"),
        F.count_if(complete).alias("complete"),
        F.count_if(complete & valid_trade()).alias("valid"),
    ).select(_row_count(raw).alias("raw"), "*")
    steps = wide.selectExpr(
        "stack(3, 1, 'dedup', raw, deduped, 2, 'nulls', deduped, complete, 3, 'positive', complete, valid)"
        " as (step_no, step, rows_before, rows_after)"
    )
    return steps.select(
        F.col("step_no").cast("int"),
        "step",
        F.col("rows_before").cast("bigint"),
        (F.col("rows_before") - F.col("rows_after")).cast("bigint").alias("rows_removed"),
        F.col("rows_after").cast("bigint"),
    ).orderBy("step_no")


def duplicate_trades(raw: DataFrame) -> DataFrame:
    """Trade ids seen in more than one row, with how many pairs and price texts their copies carry.

    Repeated ids are a few percent of all ids, so they are found first with
    a narrow partial aggregate; only their rows are then joined back and
    counted distinctly.  Expanding every raw row for the two distinct
    counts would shuffle each row three times over.
    """
    narrow = raw.filter(F.col("trade_id").isNotNull()).select("trade_id", "symbol", "price", "arrival")
    per_id = (
        narrow.groupBy("trade_id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("arrival").alias("first_arrival"),
            F.max("arrival").alias("last_arrival"),
        )
        .filter(F.col("copies") > 1)
    )
    repeated = narrow.join(per_id.select("trade_id"), "trade_id", "left_semi")
    kinds = repeated.groupBy("trade_id").agg(
        F.count_distinct("symbol").alias("symbols"),
        F.count_distinct("price").alias("price_texts"),
    )
    return (
        per_id.join(kinds, "trade_id")
        .select("trade_id", "copies", "symbols", "price_texts", "first_arrival", "last_arrival")
        .orderBy("trade_id")
    )
