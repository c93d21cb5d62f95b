"""DuckDB SQL equivalents of the queries in ``txnlens.queries.features``."""

from txnlens.queries.inputs_sql import (
    ELAPSED_DAYS,
    HOLIDAY,
    IS_LIVE,
    IS_WEEKEND,
    PAYMENTS_CTE,
    WEEKLY_AVG,
    ZSCORE,
)

_CLIENT_SPENDING = """avg(amount) OVER own AS avg_spending, min(amount) OVER own AS min_spending,
    max(amount) OVER own AS max_spending"""
_MERCHANT_SPENDING = """avg(amount) OVER own AS avg_merchant_spending,
    min(amount) OVER own AS min_merchant_spending, max(amount) OVER own AS max_merchant_spending"""
_PER_CLIENT = "WHERE client_id_x IS NOT NULL WINDOW own AS (PARTITION BY client_id_x)"
_PER_MERCHANT = "WHERE merchant_id IS NOT NULL WINDOW own AS (PARTITION BY merchant_id)"

CLIENT_SPENDING_STATS = f"""
WITH {PAYMENTS_CTE} SELECT id_x, client_id_x, amount, {_CLIENT_SPENDING} FROM payments {_PER_CLIENT}
"""

CLIENT_TRANSACTION_COUNT = f"""
WITH {PAYMENTS_CTE}
SELECT id_x, client_id_x, amount, count(*) OVER own AS transaction_count FROM payments {_PER_CLIENT}
"""

MERCHANT_SPENDING_STATS = f"""
WITH {PAYMENTS_CTE} SELECT id_x, merchant_id, amount, {_MERCHANT_SPENDING} FROM payments {_PER_MERCHANT}
"""

MERCHANT_TRANSACTION_COUNT = f"""
WITH {PAYMENTS_CTE}
SELECT id_x, merchant_id, amount, count(*) OVER own AS merchant_transaction_count
FROM payments {_PER_MERCHANT}
"""

CLIENT_MERCHANT_ENRICHMENT = f"""
WITH {PAYMENTS_CTE},
with_client AS (
    SELECT id_x, client_id_x, merchant_id, amount, {_CLIENT_SPENDING},
           count(*) OVER own AS transaction_count
    FROM payments {_PER_CLIENT}
)
SELECT *, count(*) OVER own AS merchant_transaction_count, {_MERCHANT_SPENDING}
FROM with_client {_PER_MERCHANT}
"""

ROLLING_AVERAGE = f"""
WITH {PAYMENTS_CTE}
SELECT id_x, client_id_x, transaction_date, amount, {WEEKLY_AVG} AS weekly_avg,
       count(transaction_date) OVER own AS transaction_frequency
FROM payments {_PER_CLIENT}
"""

TRANSACTION_FREQUENCY = (
    f"SELECT * EXCLUDE (amount, weekly_avg) FROM ({ROLLING_AVERAGE})"
)

CALENDAR_PARTS = f"""
WITH {PAYMENTS_CTE}
SELECT id_x, transaction_date, (isodow(transaction_date) - 1)::INTEGER AS day_of_week,
       hour(transaction_date)::INTEGER AS hour_of_day, month(transaction_date)::INTEGER AS month
FROM payments
"""

WEEKEND_FLAG = f"""
WITH {PAYMENTS_CTE} SELECT id_x, transaction_date, {IS_WEEKEND} AS is_weekend FROM payments
"""

HOLIDAY_FLAG = f"""
WITH {PAYMENTS_CTE} SELECT id_x, transaction_date, {HOLIDAY} AS holiday_indicator FROM payments
"""

DAYS_SINCE_START = f"""
WITH {PAYMENTS_CTE} SELECT id_x, transaction_date, {ELAPSED_DAYS} AS days_since_start FROM payments
"""

AMOUNT_ZSCORE = f"WITH {PAYMENTS_CTE} SELECT id_x, amount, {ZSCORE} AS amount_normalized FROM payments"

CATEGORY_CODES = """
SELECT id_x, client_id_x, merchant_id,
       if(client_id_x IS NULL, 0, dense_rank() OVER (ORDER BY client_id_x NULLS LAST)) - 1
           AS client_id_encoded,
       if(merchant_id IS NULL, 0, dense_rank() OVER (ORDER BY merchant_id NULLS LAST)) - 1
           AS merchant_id_encoded
FROM merged_transactions
"""


def _history_stats_sql(key: str) -> str:
    return f"""
    SELECT {key}, count(*) AS n, avg(amount) AS mean, row_number() OVER (ORDER BY {key}) - 1 AS code
    FROM history WHERE {key} IS NOT NULL GROUP BY {key}"""


FEATURES_FROM_HISTORY = f"""
WITH {PAYMENTS_CTE},
history AS (SELECT * FROM payments WHERE NOT {IS_LIVE}),
clients AS ({_history_stats_sql("client_id_x")}),
merchants AS ({_history_stats_sql("merchant_id")})
SELECT id_x, amount, coalesce(clients.n, 0) AS transaction_count, clients.mean AS avg_spending,
       coalesce(merchants.n, 0) AS merchant_transaction_count,
       merchants.mean AS avg_merchant_spending,
       (amount - (SELECT avg(amount) FROM history))
           / (SELECT if(min(amount) < max(amount), stddev_samp(amount), NULL) FROM history)
           AS amount_normalized,
       coalesce(clients.code, -1) AS client_id_encoded,
       coalesce(merchants.code, -1) AS merchant_id_encoded
FROM payments LEFT JOIN clients USING (client_id_x) LEFT JOIN merchants USING (merchant_id)
WHERE {IS_LIVE}
"""
