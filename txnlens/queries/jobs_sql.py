"""DuckDB SQL equivalents of the queries in ``txnlens.queries.jobs``."""

from txnlens import schemas
from txnlens.queries import profiles_sql
from txnlens.queries.inputs_sql import (
    FEATURED_CTE,
    MODEL_ROWS_CTE,
    PROCESSED_CTE,
    PROCESSED_PAYMENTS_CTE,
)
from txnlens.queries.spending_sql import (
    AMOUNT_DISTRIBUTION_CTES,
    RANKED_CLIENTS_CTE,
    THRESHOLD_SUBQUERY,
    VOLUME_CTE,
)

PREPROCESS_TRANSACTIONS = f"WITH {PROCESSED_CTE} SELECT * FROM processed"

BUILD_FEATURES = f"WITH {FEATURED_CTE} SELECT * FROM featured"

BUILD_MODEL_FEATURES = f"WITH {MODEL_ROWS_CTE} SELECT * FROM model_rows"

SPENDING_REPORT = f"""
WITH {PROCESSED_PAYMENTS_CTE}, {VOLUME_CTE}, {RANKED_CLIENTS_CTE}, {AMOUNT_DISTRIBUTION_CTES}
SELECT 'volume' AS section, transaction_date::VARCHAR AS item, total_amount AS figure FROM volume
UNION ALL SELECT 'histogram', bin_no::VARCHAR, n FROM histograms
UNION ALL SELECT 'density', point_no::VARCHAR, scaled FROM densities
UNION ALL
SELECT 'top_clients', client_id_x::VARCHAR, total_spending FROM ranked_clients WHERE place <= 20
UNION ALL SELECT 'anomalies', 'threshold', {THRESHOLD_SUBQUERY}
UNION ALL SELECT 'anomalies', 'count', count(*) FROM payments WHERE amount > {THRESHOLD_SUBQUERY}
"""

PROFILE_REPORT = f"""
WITH {profiles_sql.CELLS_CTE}, {profiles_sql.OVERVIEW_CTE}, {profiles_sql.CORRELATION_CTES},
{profiles_sql.chart_ctes(profiles_sql.AUTO_BIN_COUNT)}, {profiles_sql.box_plot_ctes("column_name")},
{profiles_sql.value_counts("featured")}
SELECT column_name, column_no, kind, non_null, null_count, least_v AS min_value, median_value,
       greatest_v AS max_value, bins, outliers, correlation AS target_correlation,
       category AS top_value, commonest.n AS top_count
FROM overview
LEFT JOIN layouts USING (column_name)
LEFT JOIN boxes USING (column_name)
LEFT JOIN (SELECT * FROM value_counts WHERE place = 1) AS commonest USING (column_name)
LEFT JOIN correlations ON col_a = column_name AND col_b = 'target'
"""

RUN_ALL_STAGES = f"""
WITH {MODEL_ROWS_CTE}
SELECT 'processed' AS dataset, count(*) AS n_rows, '{",".join(schemas.PROCESSED_SCHEMA)}' AS header
FROM processed
UNION ALL SELECT 'featured', count(*), '{",".join(schemas.FEATURED_SCHEMA)}' FROM featured
UNION ALL
SELECT 'threshold_anomalies', count(*), if(count(*) > 0, '{",".join(schemas.PROCESSED_SCHEMA)}', NULL)
FROM payments WHERE amount > {THRESHOLD_SUBQUERY}
UNION ALL
SELECT 'spending_trends', count(*), 'days_since_start,amount_normalized,predicted_amount'
FROM model_rows
UNION ALL
SELECT 'anomaly_flags', count(*), 'transaction_date,client_id_x,amount_normalized,is_anomaly'
FROM model_rows
UNION ALL
SELECT 'fraud_labels', count(*), 'transaction_date,client_id_x,amount_normalized,is_fraud'
FROM model_rows
"""
