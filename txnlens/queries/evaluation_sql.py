"""DuckDB SQL equivalents of the queries in ``txnlens.queries.evaluation``."""

from txnlens.queries.inputs_sql import MODEL_ROWS_CTE, PAYMENTS_CTE
from txnlens.queries.spending_sql import THRESHOLD_SUBQUERY

_LABELLED_CTE = f"""{PAYMENTS_CTE},
judged AS (SELECT amount, target FROM payments WHERE amount IS NOT NULL AND target IN (0, 1))"""

REGRESSION_METRICS = f"""
WITH {MODEL_ROWS_CTE}
SELECT count(*) AS n, avg(pow(amount - weekly_avg, 2)) AS mse, avg(abs(amount - weekly_avg)) AS mae,
       CASE WHEN n < 2 THEN NULL
            WHEN min(amount) = max(amount) THEN (mse = 0)::DOUBLE
            ELSE 1 - mse / var_pop(amount) END AS r2
FROM model_rows
"""

CONTAMINATION_FLAG = f"""
WITH {MODEL_ROWS_CTE},
scores AS (SELECT id_x, client_id_x, round(abs(amount - weekly_avg), 4) AS score FROM model_rows)
SELECT *, (score > threshold)::INTEGER AS is_anomaly
FROM (SELECT *, (SELECT quantile_cont(score, 0.98) FROM scores) AS threshold FROM scores)
"""

CLASSIFICATION_METRICS = f"""
WITH {_LABELLED_CTE}
SELECT count(*) FILTER (flagged AND target = 1) AS tp,
       count(*) FILTER (flagged AND target = 0) AS fp,
       count(*) FILTER (NOT flagged AND target = 1) AS fn,
       count(*) FILTER (NOT flagged AND target = 0) AS tn,
       coalesce((tp + tn) / nullif(count(*), 0), 0) AS accuracy,
       coalesce(tp / nullif(tp + fp, 0), 0) AS precision_score,
       coalesce(tp / nullif(tp + fn, 0), 0) AS recall_score,
       coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1_score
FROM (SELECT target, amount > {THRESHOLD_SUBQUERY} AS flagged FROM judged)
"""

# Compute AUC from the Mann-Whitney U statistic, using mid-ranks for ties.
ROC_AUC = f"""
WITH {_LABELLED_CTE},
ranked AS (
    SELECT target,
           rank() OVER (ORDER BY amount) + (count(*) OVER (PARTITION BY amount) - 1) / 2 AS mid_rank
    FROM judged
)
SELECT count(*) FILTER (target = 1) AS positives, count(*) FILTER (target = 0) AS negatives,
       (sum(mid_rank) FILTER (target = 1) - positives * (positives + 1) / 2)
           / nullif(positives * negatives, 0) AS roc_auc
FROM ranked
"""

ROC_CURVE = f"""
WITH {_LABELLED_CTE},
steps AS (
    SELECT amount AS threshold, [count(*) FILTER (target = 0), count(*) FILTER (target = 1)] AS step
    FROM judged GROUP BY amount
),
corners AS (
    SELECT threshold, (sum(step[1]) OVER down)::BIGINT AS fp, (sum(step[2]) OVER down)::BIGINT AS tp
    FROM steps
    WINDOW down AS (ORDER BY threshold DESC)
    QUALIFY row_number() OVER down = 1 OR step IS DISTINCT FROM lead(step) OVER down
    UNION ALL SELECT 'infinity'::DOUBLE, 0, 0
)
SELECT *, fp / nullif(max(fp) OVER (), 0) AS fpr, tp / nullif(max(tp) OVER (), 0) AS tpr
FROM corners
"""
