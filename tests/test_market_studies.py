"""Market studies against their SQL restatements."""

from __future__ import annotations

import pytest

from tapeworks.plans import market_studies as studies
from tests.compare import assert_same_rows, rows_of_duck, rows_of_spark
from tests.conftest import duck_for


@pytest.mark.parametrize("where", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "name",
    [
        "taker_orders",
        "missing_trade_ranges",
        "implausible_trades",
        "return_correlations",
        "rolling_24h_ticker",
        "candle_indicators",
        "trend_backtest",
        "collection_health_report",
    ],
)
def test_study_matches_sql(spark, sf001, odd_dir, name, where):
    tables = sf001 if where == "sf0.01" else odd_dir
    rows = rows_of_spark(getattr(studies, name)(spark, tables))
    assert_same_rows(rows, rows_of_duck(duck_for(tables), getattr(studies, f"{name.upper()}_SQL")))
