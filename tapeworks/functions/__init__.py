"""Scalar column expressions used by the operators.

All of them are built-in Spark SQL expressions, so they compile into
whole-stage code generation and never leave the JVM.
"""

from tapeworks.functions.parsing import (
    decimal_text_to_double,
    epoch_millis_to_timestamp,
    floor_ntz,
    floor_to,
    rfc3339_to_timestamp,
)
from tapeworks.functions.labels import dollar_label, notional, trade_side

__all__ = [
    "decimal_text_to_double",
    "dollar_label",
    "epoch_millis_to_timestamp",
    "floor_ntz",
    "floor_to",
    "notional",
    "rfc3339_to_timestamp",
    "trade_side",
]
