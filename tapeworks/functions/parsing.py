"""Parsing of the text and integer fields of the trade log."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number with optional sign, point and exponent, surrounded by
# optional white space.  Group 1 is the number without the white space.
DECIMAL_TEXT = r"^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$"
NAN_TEXT = r"^\s*[nN][aA][nN]\s*$"
# Collection time exactly as the collector writes it: whole seconds, UTC.
RFC3339_Z_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decimal_text_to_double(c, strict: bool = False) -> Column:
    """Decimal text to the nearest double.

    White space around the number is ignored and ``NaN`` in any case gives
    NaN.  Other text gives null, or with ``strict=True`` fails the job, as a
    strict cast would.
    """
    c = _col(c)
    parsed = (
        F.when(c.rlike(DECIMAL_TEXT), F.regexp_extract(c, DECIMAL_TEXT, 1).cast("double"))
        .when(c.rlike(NAN_TEXT), F.lit(float("nan")))
    )
    if strict:
        parsed = parsed.when(
            c.isNotNull(),
            F.raise_error(F.concat(F.lit("not a decimal number: "), c)).cast("double"),
        )
    return parsed


def epoch_millis_to_timestamp(c) -> Column:
    """Epoch milliseconds to a UTC instant."""
    return F.timestamp_millis(_col(c))


def rfc3339_to_timestamp(c) -> Column:
    """``yyyy-MM-ddTHH:mm:ssZ`` text to its UTC instant; other text gives null.

    The zone letter is parsed as an offset, so the result does not depend
    on the session time zone.
    """
    c = _col(c)
    return F.when(
        c.rlike(RFC3339_Z_TEXT),
        F.try_to_timestamp(c, F.lit("yyyy-MM-dd'T'HH:mm:ssX")),
    )


# Bucket widths that are a fixed number of seconds on the UTC time line.
_FIXED_UNITS = {"second": 1, "minute": 60, "hour": 3600, "day": 86400}
# Calendar buckets, truncated on the UTC date.
_CALENDAR_UNITS = ("week", "month", "quarter", "year")
_DAY_MICROS = 86_400_000_000


def floor_to(unit: str, c) -> Column:
    """Floor a zoned timestamp to the UTC ``unit``: second, minute, hour, day, week, month, quarter, year.

    Fixed-width units are floored on epoch microseconds; calendar units
    truncate the UTC date (weeks start on Monday).  Neither depends on the
    session time zone.
    """
    c = _col(c)
    micros = F.unix_micros(c)
    if unit in _FIXED_UNITS:
        width = F.lit(_FIXED_UNITS[unit] * 1_000_000)
        return F.timestamp_micros(micros - F.pmod(micros, width))
    if unit not in _CALENDAR_UNITS:
        raise ValueError(f"unknown bucket unit {unit!r}")
    epoch = F.lit("1970-01-01").cast("date")
    day = F.date_add(epoch, F.floor(micros / _DAY_MICROS).cast("int"))
    start = F.datediff(F.trunc(day, unit), epoch)
    return F.timestamp_micros(start.cast("bigint") * F.lit(_DAY_MICROS))


def floor_ntz(unit: str, c) -> Column:
    """Floor a timestamp without time zone, returning one without time zone.

    ``date_trunc`` always returns a zoned timestamp, so the result is cast
    back to keep the column's wall-clock meaning.
    """
    return F.date_trunc(unit, _col(c)).cast("timestamp_ntz")
