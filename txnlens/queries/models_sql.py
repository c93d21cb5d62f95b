"""DuckDB SQL equivalents of the queries in ``txnlens.queries.models`` that need no training."""

from txnlens.plans.model_features import FRAUD_FEATURES
from txnlens.queries.inputs_sql import MODEL_ROWS_CTE

EXPORT_FRAUD_LABELS = f"""
WITH {MODEL_ROWS_CTE}
SELECT transaction_date, client_id_x, amount_normalized, (target = 1)::INTEGER AS is_fraud
FROM model_rows
"""

_SQUARED_DISTANCE = " + ".join(
    f"pow(a.{name}::DOUBLE - b.{name}::DOUBLE, 2)" for name in FRAUD_FEATURES
)

# Brute-force search, only feasible on small tables. Rounding stops floating-point error from breaking ties.
MINORITY_NEIGHBOURS = f"""
WITH {MODEL_ROWS_CTE},
points AS MATERIALIZED (
    SELECT * FROM model_rows
    WHERE (target = 1) = (SELECT 2 * count(*) FILTER (target = 1) <= count(*) FROM model_rows)
    QUALIFY row_number() OVER (PARTITION BY id_x ORDER BY weekly_avg) = 1
),
pairs AS (
    SELECT a.id_x, b.id_x AS neighbour_id, sqrt({_SQUARED_DISTANCE}) AS distance
    FROM points a JOIN points b ON a.id_x <> b.id_x
)
SELECT id_x,
       (row_number() OVER (PARTITION BY id_x ORDER BY round(distance, 11), neighbour_id))::INTEGER
           AS place,
       neighbour_id, distance
FROM pairs QUALIFY place <= 5
"""
