"""DuckDB SQL equivalents of the queries in ``txnlens.queries.upkeep``."""

from txnlens.queries.inputs_sql import AMOUNT, PAYMENTS_CTE

_CURRENT_ROWS_CTES = """
winners AS (
    SELECT * FROM amendments
    QUALIFY row_number() OVER (PARTITION BY id_x ORDER BY amended_at DESC, amendment_id DESC) = 1
),
current_rows AS (
    SELECT DISTINCT *, NULL::BIGINT AS amendment_id, 'kept' AS change_kind
    FROM merged_transactions ANTI JOIN winners USING (id_x)
    UNION ALL BY NAME
    SELECT * EXCLUDE (amended_at),
           if(id_x IN (SELECT id_x FROM merged_transactions), 'updated', 'inserted') AS change_kind
    FROM winners
)"""

VALID_VERDICTS_CTE = """
usable AS (
    SELECT transaction_id AS id_x, reported_at,
           regexp_full_match(verdict, ' *[yY][eE][sS] *')::INTEGER AS is_fraud
    FROM fraud_verdicts WHERE regexp_full_match(verdict, ' *([yY][eE][sS]|[nN][oO]) *')
)"""

_LABELLED_CTES = f"""{PAYMENTS_CTE}, {VALID_VERDICTS_CTE},
standing AS (
    SELECT id_x, is_fraud AS verdict FROM usable
    QUALIFY row_number() OVER (
        PARTITION BY id_x ORDER BY reported_at DESC NULLS LAST, is_fraud DESC) = 1
),
labelled AS (
    SELECT *, coalesce(verdict, CASE WHEN target IN (0, 1) THEN target END) AS is_fraud,
           CASE WHEN verdict IS NOT NULL THEN 'verdict'
                WHEN target IN (0, 1) THEN 'export' ELSE 'none' END AS label_source
    FROM payments LEFT JOIN standing USING (id_x)
)"""


def entity_stats_sql(table: str) -> str:
    """Build the SQL for client and merchant spending statistics over a raw transaction table."""
    return f"""
    SELECT entity, entity_id, count(*) AS transaction_count, coalesce(sum(v), 0) AS total_spending,
           avg(v) AS avg_spending, min(v) AS min_spending, max(v) AS max_spending
    FROM (
        SELECT unnest(['client', 'merchant']) AS entity,
               unnest([client_id_x, merchant_id]) AS entity_id, {AMOUNT} AS v
        FROM {table}
    )
    WHERE entity_id IS NOT NULL GROUP BY ALL"""


UPSERT_AMENDMENTS = f"WITH {_CURRENT_ROWS_CTES} SELECT * FROM current_rows"

REFRESH_SPENDING_STATS = f"""
WITH {_CURRENT_ROWS_CTES},
versions AS (
    SELECT client_id_x, merchant_id FROM winners
    UNION ALL
    SELECT client_id_x, merchant_id FROM merged_transactions SEMI JOIN winners USING (id_x)
),
touched_keys AS (
    SELECT 'client' AS entity, client_id_x AS entity_id, true AS touched FROM versions
    UNION SELECT 'merchant', merchant_id, true FROM versions
)
SELECT * REPLACE (coalesce(touched, false) AS touched)
FROM ({entity_stats_sql("current_rows")}) LEFT JOIN touched_keys USING (entity, entity_id)
"""

MERGE_FRAUD_VERDICTS = (
    f"WITH {_LABELLED_CTES} SELECT id_x, is_fraud, label_source FROM labelled"
)

MERCHANT_FRAUD_RATES = f"""
WITH {_LABELLED_CTES}
SELECT merchant_id, count(*) AS transactions, count(is_fraud) AS labelled,
       count(*) FILTER (is_fraud = 1) AS frauds, avg(is_fraud) AS fraud_rate,
       coalesce(sum(amount) FILTER (is_fraud = 1), 0) AS fraud_amount
FROM labelled WHERE merchant_id IS NOT NULL GROUP BY merchant_id
"""

VERDICT_QUALITY = """
SELECT count(*) AS verdicts, count(*) FILTER (NOT usable) AS unusable,
       count(*) FILTER (NOT matched) AS unmatched,
       count(*) FILTER (usable AND matched) AS usable_matched
FROM (
    SELECT coalesce(regexp_full_match(verdict, ' *([yY][eE][sS]|[nN][oO]) *'), false) AS usable,
           transaction_id IN (SELECT id_x FROM merged_transactions) AS matched
    FROM fraud_verdicts
)
"""
