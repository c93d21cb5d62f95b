"""DuckDB reference SQL for ``txnlens.queries.cleaning``."""

from txnlens.queries.inputs_sql import (
    AMOUNT,
    FEATURED_CTE,
    FILLED_CTE,
    parse_number_sql,
    missing_to_null_sql,
    parse_time_sql,
)
from txnlens.schemas import RAW_SCHEMA

_IS_MISSING = {
    name: f"({missing_to_null_sql(f'{name}::VARCHAR')}) IS NULL" for name in RAW_SCHEMA
}
_MISSING_PER_COLUMN = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, count(*) FILTER ({is_missing}) AS null_count,
               count(*) AS n_rows
        FROM merged_transactions""" for name, is_missing in _IS_MISSING.items()
)

NULL_COUNTS = f"""
SELECT column_name, null_count, (sum(null_count) OVER ())::BIGINT AS total_nulls, n_rows
FROM ({_MISSING_PER_COLUMN})
"""

FILL_MISSING_ZERO = f"WITH {FILLED_CTE} SELECT * FROM filled"

DROP_INCOMPLETE_ROWS = f"""
SELECT * FROM merged_transactions WHERE NOT ({" OR ".join(_IS_MISSING.values())})
"""

PARSE_CURRENCY = (
    f"SELECT id_x, amount AS amount_text, {AMOUNT} AS amount FROM merged_transactions"
)

INVALID_AMOUNTS = f"""
SELECT (row_number() OVER (ORDER BY id_x))::INTEGER AS example_no, id_x, amount AS amount_text,
       count(*) OVER () AS invalid_rows
FROM merged_transactions
WHERE ({AMOUNT}) IS NULL
QUALIFY example_no <= 5
"""

KEEP_NUMERIC_ROWS = f"""
SELECT * FROM (SELECT * REPLACE ({parse_number_sql("amount")} AS amount) FROM merged_transactions)
WHERE amount IS NOT NULL
"""

PARSE_TIMESTAMP = f"""
SELECT id_x, {parse_time_sql("date")} AS date, {parse_time_sql("timestamp")} AS timestamp FROM merged_transactions
"""

REQUIRE_TRANSACTION_DATE = (
    "SELECT * RENAME (date AS transaction_date) FROM merged_transactions"
)

SORT_BY_TIMESTAMP = f"""
SELECT * FROM (SELECT * REPLACE ({parse_time_sql("timestamp")} AS timestamp) FROM merged_transactions)
ORDER BY timestamp NULLS LAST, id_x
"""

SELECT_BY_TYPE = f"""
WITH {FEATURED_CTE}
SELECT * EXCLUDE (transaction_date, timestamp, channel, merchant_city, memo) FROM featured
"""
