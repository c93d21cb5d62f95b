"""DuckDB SQL equivalents of the queries in ``txnlens.queries.spending``."""

from txnlens.queries.deliveries_sql import ROUND_TRIP_TEXT_COLUMNS
from txnlens.queries.inputs_sql import HOLIDAY, IS_WEEKEND, PAYMENTS_CTE
from txnlens.queries.profiles_sql import chart_ctes

TOTAL_AMOUNT_EXPR = "coalesce(sum(amount), 0)"
THRESHOLD_SUBQUERY = "(SELECT quantile_cont(amount, 0.99) FROM payments)"

VOLUME_CTE = f"""
volume AS (
    SELECT transaction_date, {TOTAL_AMOUNT_EXPR} AS total_amount
    FROM payments WHERE transaction_date IS NOT NULL GROUP BY ALL
)"""

RANKED_CLIENTS_CTE = f"""
ranked_clients AS (
    SELECT client_id_x, {TOTAL_AMOUNT_EXPR} AS total_spending,
           (row_number() OVER (ORDER BY round({TOTAL_AMOUNT_EXPR}, 2) DESC, client_id_x))::INTEGER AS place
    FROM payments WHERE client_id_x IS NOT NULL GROUP BY client_id_x
)"""

AMOUNT_DISTRIBUTION_CTES = f"""
cells AS (SELECT 'amount' AS column_name, amount AS v FROM payments WHERE amount IS NOT NULL),
{chart_ctes("50")}"""

VOLUME_OVER_TIME = f"WITH {PAYMENTS_CTE}, {VOLUME_CTE} SELECT * FROM volume"

DAILY_VOLUME = f"""
WITH {PAYMENTS_CTE}
SELECT transaction_date::DATE AS transaction_day, count(*) AS transactions, {TOTAL_AMOUNT_EXPR} AS total_amount
FROM payments WHERE transaction_date IS NOT NULL GROUP BY ALL
"""

SPENDING_BY_CALENDAR = f"""
WITH {PAYMENTS_CTE}
SELECT (isodow(transaction_date) - 1)::INTEGER AS day_of_week,
       hour(transaction_date)::INTEGER AS hour_of_day,
       {HOLIDAY} AS holiday_indicator, {IS_WEEKEND} AS is_weekend,
       count(*) AS transactions, {TOTAL_AMOUNT_EXPR} AS total_amount, avg(amount) AS avg_amount
FROM payments WHERE transaction_date IS NOT NULL GROUP BY ALL
"""

CLIENT_TOTAL_SPENDING = f"""
WITH {PAYMENTS_CTE}, {RANKED_CLIENTS_CTE} SELECT client_id_x, total_spending FROM ranked_clients
"""

TOP_CLIENTS = f"WITH {PAYMENTS_CTE}, {RANKED_CLIENTS_CTE} SELECT * FROM ranked_clients WHERE place <= 20"

CATEGORY_SPENDING = f"""
WITH {PAYMENTS_CTE}
SELECT mcc, description, count(*) AS transactions, count(DISTINCT client_id_x) AS client_count,
       {TOTAL_AMOUNT_EXPR} AS total_amount, avg(amount) AS avg_amount
FROM payments LEFT JOIN merchant_categories USING (mcc) GROUP BY ALL
"""

AMOUNT_QUANTILES = f"""
WITH {PAYMENTS_CTE}
SELECT unnest([25, 50, 75, 99]) AS percentile_level, unnest(found) AS amount, n
FROM (
    SELECT quantile_cont(amount, [0.25, 0.5, 0.75, 0.99]) AS found, count(amount) AS n FROM payments
)
"""

AMOUNT_HISTOGRAM = f"WITH {PAYMENTS_CTE}, {AMOUNT_DISTRIBUTION_CTES} SELECT bin_no, lo, hi, n FROM histograms"

AMOUNT_DENSITY = f"""
WITH {PAYMENTS_CTE}, {AMOUNT_DISTRIBUTION_CTES} SELECT point_no, x, density, scaled FROM densities
"""

THRESHOLD_ANOMALIES = f"""
WITH {PAYMENTS_CTE}
SELECT * EXCLUDE (transaction_date), {THRESHOLD_SUBQUERY} AS threshold
FROM payments WHERE amount > {THRESHOLD_SUBQUERY}
"""

EXPORT_THRESHOLD_ANOMALIES = f"""
SELECT * EXCLUDE (threshold) REPLACE ({ROUND_TRIP_TEXT_COLUMNS}) FROM ({THRESHOLD_ANOMALIES})
"""

CLIENT_ANOMALY_SUMMARY = f"""
WITH {PAYMENTS_CTE}
SELECT client_id_x, count(*) AS transaction_count, avg(amount) AS avg_spending,
       count(*) FILTER (unusual) AS anomalies, sum(amount) FILTER (unusual) AS anomaly_amount,
       max(transaction_date) FILTER (unusual) AS last_anomaly
FROM (SELECT *, amount > {THRESHOLD_SUBQUERY} AS unusual FROM payments)
WHERE client_id_x IS NOT NULL GROUP BY client_id_x HAVING anomalies > 0
"""
