"""Cleaning and candles on random small logs against a brute-force restatement in Python.

The logs are generated for the test: few trade ids and few times, so ids
collide across pairs and trades tie within a millisecond, and price and
size texts drawn from the forms the raw log carries (padded, exponent,
NaN, empty, N/A, negative, zero, null).
"""

from __future__ import annotations

import datetime as dt
import math
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tapeworks.operators import candles, cleaning
from tapeworks.schemas import RAW_WITH_ARRIVAL

EPOCH = dt.datetime(1970, 1, 1)
BASE_MS = 1775450000000
DECIMAL = re.compile(r"^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$")
NAN = re.compile(r"^\s*nan\s*$", re.IGNORECASE)
STAMP = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z$")

TEXTS = ["1.50000000", " 2.25 ", "3e1", "0", "0.00000000", "", "N/A", "NaN", "-4.0", "7.0000000000000000000000000001", None]
STAMPS = ["2026-04-06T10:15:03Z", "2026-04-06T10:15:03.250Z", "2026-04-06 10:15:03", None]


def to_double(text):
    if text is None:
        return None
    m = DECIMAL.match(text)
    if m:
        return float(m.group(1))
    if NAN.match(text):
        return float("nan")
    return None


def to_stamp(text):
    if text is None or not STAMP.match(text):
        return None
    try:
        return dt.datetime.strptime(text, "%Y-%m-%dT%H:%M:%SZ")
    except ValueError:
        return None


def brute_clean(rows):
    first = {}
    for r in rows:
        key = r[2]
        if key not in first or r[0] < first[key][0]:
            first[key] = r
    out = []
    for arrival, sym, tid, p, q, m, ts, ca in first.values():
        price, qty = to_double(p), to_double(q)
        time = None if ts is None else EPOCH + dt.timedelta(milliseconds=ts)
        stamp = to_stamp(ca)
        fields = (sym, tid, price, qty, m, time, stamp)
        if any(v is None for v in fields):
            continue
        if not (price > 0 or math.isnan(price)) or not (qty > 0 or math.isnan(qty)):
            continue
        out.append(fields)
    return sorted(out, key=lambda f: (f[5], f[1]))


def brute_candles(clean):
    bars = {}
    for sym, tid, price, qty, _, time, _ in clean:
        minute = time.replace(second=0, microsecond=0)
        bars.setdefault((sym, minute), []).append((time, tid, price, qty))
    out = []
    for (sym, minute), trades in sorted(bars.items()):
        trades.sort()
        prices = [t[2] for t in trades]
        nan = any(math.isnan(x) for x in prices)
        high = float("nan") if nan else max(prices)
        low = min(x for x in prices if not math.isnan(x)) if not all(math.isnan(x) for x in prices) else float("nan")
        out.append((sym, minute, trades[0][2], high, low, trades[-1][2], sum(t[3] for t in trades), len(trades)))
    return out


def same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or math.isclose(a, b, rel_tol=1e-12)
    return a == b


row = st.tuples(
    st.sampled_from(["AAAUSDT", "BBBUSDT", "aaausdt"]),
    st.one_of(st.none(), st.integers(1, 6)),
    st.sampled_from(TEXTS),
    st.sampled_from(TEXTS),
    st.one_of(st.none(), st.booleans()),
    st.one_of(st.none(), st.integers(0, 4).map(lambda k: BASE_MS + k * 40_000)),
    st.sampled_from(STAMPS),
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, min_size=0, max_size=25), st.randoms())
def test_clean_and_candles_match_brute_force(spark, rows, rnd):
    arrivals = list(range(len(rows)))
    rnd.shuffle(arrivals)
    raw_rows = [(a, *r) for a, r in zip(arrivals, rows)]
    raw = spark.createDataFrame(raw_rows, RAW_WITH_ARRIVAL).repartition(3)
    want = brute_clean(raw_rows)
    got = [tuple(r) for r in cleaning.clean_trades(raw).collect()]
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert all(same(a, b) for a, b in zip(g, w)), (g, w)
    bars = [tuple(r) for r in candles.ohlcv(cleaning.clean_trades(raw, sort=False)).collect()]
    want_bars = brute_candles(want)
    assert len(bars) == len(want_bars)
    for g, w in zip(bars, want_bars):
        assert all(same(a, b) for a, b in zip(g, w)), (g, w)
