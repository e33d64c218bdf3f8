"""Shared pieces of the DuckDB statements that restate the jobs' results.

The jobs' tests run each statement in DuckDB over the same stored tables
(registered as views under their table names) and compare the rows.  These
fragments spell out the cleaning rules once, in SQL.
"""

# Decimal text, as the cleaning step accepts it: optional white space,
# sign, digits with an optional point, optional exponent.
DECIMAL_RE = r"^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$"
NAN_RE = r"^\s*[nN][aA][nN]\s*$"
RFC3339_Z_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z$"


def decimal_text(col: str) -> str:
    return (
        f"CASE WHEN regexp_matches({col}, '{DECIMAL_RE}') "
        f"THEN CAST(regexp_extract({col}, '{DECIMAL_RE}', 1) AS DOUBLE) "
        f"WHEN regexp_matches({col}, '{NAN_RE}') THEN CAST('NaN' AS DOUBLE) END"
    )


def typed_select(source: str) -> str:
    """SELECT typing the raw record of ``source`` (arrival kept)."""
    return f"""
    SELECT arrival, symbol, trade_id,
           {decimal_text('price')} AS price,
           {decimal_text('quantity')} AS quantity,
           is_buyer_maker,
           epoch_ms(timestamp) AS timestamp,
           CASE WHEN regexp_matches(collected_at, '{RFC3339_Z_RE}')
                THEN try_strptime(collected_at, '%Y-%m-%dT%H:%M:%SZ') END AS collected_at
    FROM {source}"""


def first_copy(source: str, keys: str = "trade_id") -> str:
    return f"""
    SELECT * EXCLUDE (_rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY {keys} ORDER BY arrival) AS _rn FROM {source}
    ) WHERE _rn = 1"""


def clean_ctes(keys: str = "trade_id", source: str = "trades_raw") -> str:
    """CTEs ``first_copy``, ``typed`` and ``clean`` over ``source`` (by default the view ``trades_raw``)."""
    return f"""
    first_copy AS ({first_copy(source, keys)}),
    typed AS ({typed_select('first_copy')}),
    clean AS (
        SELECT symbol, trade_id, price, quantity, is_buyer_maker, timestamp, collected_at
        FROM typed
        WHERE symbol IS NOT NULL AND trade_id IS NOT NULL AND price IS NOT NULL
          AND quantity IS NOT NULL AND is_buyer_maker IS NOT NULL
          AND timestamp IS NOT NULL AND collected_at IS NOT NULL
          AND price > 0 AND quantity > 0
    )"""
