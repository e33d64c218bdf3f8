"""Approximate quartiles against a brute-force ranking of the same prices."""

from __future__ import annotations

import math
import os
from bisect import bisect_left, bisect_right

import pytest

from tapeworks.operators import cleaning, distribution
from tapeworks.session import read_table


def test_approx_quartiles_stay_within_the_rank_bound(spark):
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR not set")
    raw = read_table(spark, os.path.join(root, "sf0.01"), "trades_raw")
    clean = cleaning.clean_trades(raw, sort=False)
    got = {r.symbol: r for r in distribution.approx_price_quantiles(clean).collect()}
    prices: dict[str, list[float]] = {}
    for r in clean.select("symbol", "price").collect():
        if not math.isnan(r.price):
            prices.setdefault(r.symbol, []).append(r.price)
    assert set(got) == set(prices)
    for sym, values in prices.items():
        values.sort()
        n = len(values)
        row = got[sym]
        assert row.n == n and row.p25 <= row.p50 <= row.p75
        for q, v in ((0.25, row.p25), (0.5, row.p50), (0.75, row.p75)):
            target = math.ceil(q * n)
            lo, hi = bisect_left(values, v) + 1, bisect_right(values, v)
            assert hi >= lo, f"{sym}: {v} is not one of its prices"
            assert lo - 0.01 * n <= target <= hi + 0.01 * n, (sym, q, v, target, lo, hi)
