"""Row comparison of a Spark result with a DuckDB result, as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import math


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _key(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (1, "nan")
        return (2, f"{v:.6e}")
    if isinstance(v, bool):
        return (3, str(v))
    if isinstance(v, int):
        return (2, f"{float(v):.6e}")
    return (4, str(v))


def _row_key(row: tuple):
    """Rows in order of their rounded values, then of their exact whole numbers."""
    return tuple(map(_key, row)), tuple(v for v in row if type(v) is int)


def _close(a, b, rel=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-12)
    return a == b


def _decimals(x: float) -> int:
    text = repr(float(x))
    if "e" in text or "." not in text:
        return 0
    return len(text.split(".")[1].rstrip("0"))


def _rounding_close(a, b) -> bool:
    """Equal, or one unit apart in the last rounded place (a midpoint rounded either way)."""
    if _close(a, b):
        return True
    if not isinstance(a, float) or not isinstance(b, float) or math.isnan(a) or math.isnan(b):
        return False
    unit = 10.0 ** -max(_decimals(a), _decimals(b))
    return abs(a - b) <= unit * 1.000001


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_duck(con, sql: str) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def assert_same_rows(
    got: list[tuple], want: list[tuple], rel: float = 1e-9, ordered: bool = False, rounded: bool = False
) -> None:
    assert len(got) == len(want), f"row counts differ: {len(got)} vs {len(want)}"
    if not ordered:
        got, want = sorted(got, key=_row_key), sorted(want, key=_row_key)
    for i, (g, w) in enumerate(zip(got, want)):
        assert len(g) == len(w), f"column counts differ at row {i}: {g} vs {w}"
        for j, (a, b) in enumerate(zip(g, w)):
            ok = _rounding_close(a, b) if rounded else _close(a, b, rel)
            assert ok, f"row {i} column {j}: {a!r} != {b!r}\n got {g}\nwant {w}"
