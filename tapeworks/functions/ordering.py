"""A total order on trades packed into one comparable value.

Open and close prices need the first and last trade of a bucket by
``(timestamp, trade_id)``.  ``min_by``/``max_by`` over a struct of the two
would force Spark into a sort-based aggregate; packing both into a single
``DECIMAL(38,0)`` keeps the aggregation buffer fixed-width, so Spark plans
a hash aggregate with map-side partial results instead.

The packed value is ``micros * 10^20 + (trade_id + 2^63)``: the id part is
always in ``[0, 10^20)``, so comparing packed values compares the pairs
lexicographically for any sign of either part.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_ID_SHIFT = 9223372036854775808
_TIME_SCALE = 10**20


def trade_order_key(ts="timestamp", trade_id="trade_id", null_time_as_zero: bool = False) -> Column:
    """Packed ``(timestamp, trade_id)`` order key; a null id sorts before every id.

    A null timestamp gives a null key (ignored by ``min_by``), unless
    ``null_time_as_zero`` is set, for buckets whose rows all lack a time and
    must then be ordered by id alone.
    """
    ts = F.col(ts) if isinstance(ts, str) else ts
    tid = F.col(trade_id) if isinstance(trade_id, str) else trade_id
    micros = F.unix_micros(ts.cast("timestamp"))
    if null_time_as_zero:
        micros = F.coalesce(micros, F.lit(0))
    shift = F.lit(str(_ID_SHIFT)).cast("decimal(20,0)")
    scale = F.lit(str(_TIME_SCALE)).cast("decimal(21,0)")
    id_part = F.coalesce(tid.cast("decimal(20,0)") + shift, F.lit(0).cast("decimal(20,0)"))
    return (micros.cast("decimal(20,0)") * scale + id_part).cast("decimal(38,0)")
