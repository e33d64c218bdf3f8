"""Derived trade fields and display labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def trade_side(maker_flag="is_buyer_maker") -> Column:
    """Aggressor side: a resting buyer means a sell; false or null is a buy."""
    flag = F.col(maker_flag) if isinstance(maker_flag, str) else maker_flag
    return F.when(flag, F.lit("sell")).otherwise(F.lit("buy"))


def notional(price="price", quantity="quantity") -> Column:
    """Price times quantity, the traded value in quote currency."""
    return F.col(price) * F.col(quantity)


def dollar_label(c) -> Column:
    """``$`` and the value rounded to a whole number with thousands separators.

    Halves round to even; a negative value reads ``$-1,234``.  Null or NaN
    gives null.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.isNotNull() & ~F.isnan(c), F.concat(F.lit("$"), F.format_number(c, 0)))
