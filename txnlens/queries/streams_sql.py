"""DuckDB SQL that reproduces the final results of ``txnlens.queries.streams``."""

from txnlens.queries.inputs_sql import IS_LIVE, PAYMENTS_CTE
from txnlens.queries.jobs_sql import PREPROCESS_TRANSACTIONS
from txnlens.queries.spending_sql import DAILY_VOLUME
from txnlens.queries.upkeep_sql import VALID_VERDICTS_CTE, entity_stats_sql

STREAM_PREPROCESS = PREPROCESS_TRANSACTIONS

STREAM_DAILY_VOLUME = DAILY_VOLUME

STREAM_SPENDING_STATS = entity_stats_sql("merged_transactions")

STREAM_ROLLING_AVERAGE = f"""
WITH {PAYMENTS_CTE}
SELECT client_id_x, max(transaction_date) AS last_transaction,
       avg(amount) FILTER (recency <= 7) AS weekly_avg, count(*) AS transaction_frequency
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY client_id_x ORDER BY transaction_date DESC, id_x DESC) AS recency
    FROM payments
    WHERE client_id_x IS NOT NULL AND transaction_date IS NOT NULL AND amount IS NOT NULL
)
GROUP BY client_id_x
"""

STREAM_THRESHOLD_ALERTS = f"""
WITH {PAYMENTS_CTE}
SELECT DISTINCT * FROM (
    SELECT id_x, transaction_date, client_id_x, amount,
           (SELECT quantile_cont(amount, 0.99) FROM payments WHERE NOT {IS_LIVE}) AS threshold
    FROM payments WHERE {IS_LIVE}
)
WHERE amount > threshold
"""

STREAM_VERDICT_JOIN = f"""
WITH {PAYMENTS_CTE}, {VALID_VERDICTS_CTE}
SELECT DISTINCT id_x, reported_at, is_fraud, transaction_date, client_id_x, amount
FROM payments JOIN usable USING (id_x)
WHERE reported_at BETWEEN transaction_date AND transaction_date + INTERVAL 90 DAYS
"""
