"""tapeworks: trade-tape analytics on Apache Spark.

The package turns exchange trade messages into a clean, typed trade table
and computes the reports a market-data team reads from it: per-pair
statistics, buy/sell balance, OHLCV candles, price histograms, trade shares
and data-quality profiles.  Every operator is a ``DataFrame -> DataFrame``
function built from Spark SQL expressions, so Catalyst plans, prunes and
pushes down the whole chain; the ``plans`` package wires the operators to
stored tables and the ``streaming`` package runs the collector as a
Structured Streaming query.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
