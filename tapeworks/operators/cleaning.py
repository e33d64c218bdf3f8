"""Cleaning of the raw trade log.

The cleaning order is fixed: keep-first dedup, typing, null removal, the
positivity filter, then (only where ordered output is wanted) a sort by
event time.  Dedup runs first and, by default, on ``trade_id`` alone, so an
invalid earliest copy hides a valid later one and equal ids of different
pairs collide; ``keys=("symbol", "trade_id")`` keys on the pair as well.

"First" means smallest ``arrival`` (position in the log), never the row
order of a partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapeworks.functions.parsing import (
    decimal_text_to_double,
    epoch_millis_to_timestamp,
    rfc3339_to_timestamp,
)
from tapeworks.operators.rows import rows_where
from tapeworks.schemas import TRADE_FIELDS

TRADE_ID_KEY = ("trade_id",)
SYMBOL_TRADE_KEY = ("symbol", "trade_id")


def keep_first(df: DataFrame, keys: Sequence[str] = TRADE_ID_KEY, order: str = "arrival") -> DataFrame:
    """Keep, per distinct ``keys`` (null is one value), the row with the smallest ``order``.

    Planned as ``row_number() = 1``, which Spark turns into a group limit
    on both sides of the shuffle: a key held by many rows is cut to one row
    per map task before it is shuffled, so a hot key does not land whole in
    one task.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(order).asc())
    return df.withColumn("_first", F.row_number().over(w)).filter(F.col("_first") == 1).drop("_first")


def cast_trade_types(raw: DataFrame, strict: bool = False) -> DataFrame:
    """Type the raw record: price and quantity to double, both times to instants.

    ``strict=False`` turns text that is not a decimal number into null, for
    the null step to drop; ``strict=True`` fails the job on it instead.
    Columns other than the four typed ones pass through unchanged.
    """
    return raw.withColumns(
        {
            "price": decimal_text_to_double("price", strict),
            "quantity": decimal_text_to_double("quantity", strict),
            "timestamp": epoch_millis_to_timestamp("timestamp"),
            "collected_at": rfc3339_to_timestamp("collected_at"),
        }
    )


def drop_null_trades(df: DataFrame) -> DataFrame:
    """Drop rows with a null in any of the seven trade fields; other columns pass through.

    NaN is not null and stays; ``DataFrame.dropna`` would drop it too, so
    the test is spelled out.  It reads the typed columns once (see
    ``rows_where``) rather than re-parsing raw text inside the filter.
    """
    return rows_where(df, no_null_fields(), [F.col(f"`{c}`") for c in df.columns])


def filter_positive(df: DataFrame) -> DataFrame:
    """Keep ``price > 0 AND quantity > 0``; null fails and NaN passes."""
    return df.filter(valid_trade())


def valid_trade(price="price", quantity="quantity"):
    """The positivity test as a column, for counting rather than filtering."""
    return (F.col(price) > 0) & (F.col(quantity) > 0)


def no_null_fields():
    """True when none of the seven trade fields is null."""
    return _all_not_null(TRADE_FIELDS)


def time_order(keys: Sequence[str] = TRADE_ID_KEY) -> list:
    """Sort columns of the cleaned table: event time, then the dedup key."""
    tail = [k for k in keys if k != "trade_id"] + ["trade_id"]
    return [F.col("timestamp").asc(), *[F.col(k).asc() for k in tail]]


def clean_trades(
    raw: DataFrame,
    keys: Sequence[str] = TRADE_ID_KEY,
    strict: bool = False,
    sort: bool = True,
) -> DataFrame:
    """The full cleaning of a raw log with an ``arrival`` column.

    Returns the seven typed trade fields.  ``sort=False`` skips the global
    sort for callers that aggregate the result, where order is irrelevant
    and a sort would cost a full range shuffle.
    """
    # A row with a null key never survives the null step, and its key group
    # is its own, so dropping it first keeps it out of the dedup shuffle.
    keyed = raw.filter(_all_not_null(keys))
    cleaned = finish_cleaning(cast_trade_types(keep_first(keyed, keys), strict))
    return cleaned.orderBy(*time_order(keys)) if sort else cleaned


def finish_cleaning(typed: DataFrame) -> DataFrame:
    """Null removal and the positivity filter on typed rows, as the seven trade fields.

    The tests read the typed columns once (see ``rows_where``) instead of
    re-parsing the raw text for each test.
    """
    return rows_where(typed, no_null_fields() & valid_trade(), [F.col(c) for c in TRADE_FIELDS])


def _all_not_null(cols: Sequence[str]):
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond
