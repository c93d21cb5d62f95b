"""DuckDB SQL for the derived tables. Each ``*_CTE`` constant holds reusable CTE definitions."""

from txnlens.queries.inputs import LIVE_FROM


def missing_to_null_sql(column: str) -> str:
    """Return SQL that replaces missing-value markers in a string column with null."""
    return (
        f"CASE WHEN {column} NOT IN ('', 'NA', 'N/A', 'NaN', 'null') THEN {column} END"
    )


def parse_number_sql(expr: str) -> str:
    """Return SQL that parses a string as a finite decimal number, yielding null if invalid."""
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    value = f"try_cast({expr} AS DOUBLE)"
    is_valid = f"regexp_full_match({expr}, '{pattern}') AND isfinite({value})"
    return f"CASE WHEN {is_valid} THEN {value} END"


def parse_time_sql(expr: str) -> str:
    """Return SQL that parses a string as a timestamp, yielding null if invalid."""
    pattern = r"[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
    is_valid = f"regexp_full_match({expr}, '{pattern}') AND {expr} >= '0001'"
    return f"CASE WHEN {is_valid} THEN try_cast({expr} AS TIMESTAMP) END"


AMOUNT = parse_number_sql("replace(replace(amount, '$', ''), ',', '')")
IS_WEEKEND = "isodow(transaction_date) >= 6"
HOLIDAY = "(strftime(transaction_date, '%m-%d') IN ('12-25', '12-31'))::INTEGER"
IS_LIVE = f"transaction_date >= TIMESTAMP '{LIVE_FROM}'"
ZSCORE = """(amount - avg(amount) OVER ())
    / CASE WHEN min(amount) OVER () < max(amount) OVER () THEN stddev_samp(amount) OVER () END"""
ELAPSED_DAYS = (
    "date_diff('second', min(transaction_date) OVER (), transaction_date) // 86400"
)
WEEKLY_AVG = """avg(amount) OVER (
    PARTITION BY client_id_x ORDER BY transaction_date NULLS LAST, id_x ROWS 6 PRECEDING)"""

PAYMENTS_CTE = f"""
payments AS (
    SELECT * REPLACE ({AMOUNT} AS amount), {parse_time_sql("date")} AS transaction_date
    FROM merged_transactions
)"""

FILLED_CTE = f"""
filled AS (
    SELECT id_x, {missing_to_null_sql("date")} AS date,
           coalesce(client_id_x, 0) AS client_id_x, coalesce(merchant_id, 0) AS merchant_id,
           coalesce({missing_to_null_sql("amount")}, '0') AS amount, coalesce(mcc, 0) AS mcc,
           coalesce({missing_to_null_sql("channel")}, '0') AS channel,
           coalesce({missing_to_null_sql("merchant_city")}, '0') AS merchant_city,
           coalesce({missing_to_null_sql("memo")}, '0') AS memo,
           {missing_to_null_sql("timestamp")} AS timestamp, coalesce(target, 0) AS target
    FROM merged_transactions
)"""

PROCESSED_CTE = f"""{FILLED_CTE},
processed AS (SELECT * REPLACE ({parse_time_sql("timestamp")} AS timestamp) FROM filled)"""

PROCESSED_PAYMENTS_CTE = f"""{PROCESSED_CTE},
payments AS (
    SELECT id_x, {parse_time_sql("date")} AS transaction_date, client_id_x, merchant_id, {AMOUNT} AS amount,
           mcc, channel, merchant_city, memo, timestamp, target
    FROM processed
)"""

FEATURED_CTE = f"""{PROCESSED_PAYMENTS_CTE},
featured AS MATERIALIZED (
    SELECT *,
           avg(amount) OVER client AS avg_spending,
           min(amount) OVER client AS min_spending,
           max(amount) OVER client AS max_spending,
           (isodow(transaction_date) - 1)::INTEGER AS day_of_week,
           hour(transaction_date)::INTEGER AS hour_of_day,
           month(transaction_date)::INTEGER AS month,
           count(*) OVER client AS transaction_count,
           count(*) OVER merchant AS merchant_transaction_count,
           avg(amount) OVER merchant AS avg_merchant_spending,
           min(amount) OVER merchant AS min_merchant_spending,
           max(amount) OVER merchant AS max_merchant_spending,
           {ZSCORE} AS amount_normalized,
           dense_rank() OVER (ORDER BY client_id_x) - 1 AS client_id_encoded,
           dense_rank() OVER (ORDER BY merchant_id) - 1 AS merchant_id_encoded
    FROM payments
    WINDOW client AS (PARTITION BY client_id_x), merchant AS (PARTITION BY merchant_id)
)"""

MODEL_ROWS_CTE = f"""{FEATURED_CTE},
complete AS (SELECT * FROM featured WHERE COLUMNS(*) IS NOT NULL),
model_rows AS MATERIALIZED (
    SELECT id_x, transaction_date, client_id_x, merchant_id, amount, target, transaction_count,
           {ZSCORE} AS amount_normalized,
           {ELAPSED_DAYS} AS days_since_start,
           {WEEKLY_AVG} AS weekly_avg,
           count(*) OVER (PARTITION BY client_id_x) AS transaction_frequency,
           {IS_WEEKEND} AS is_weekend,
           {HOLIDAY} AS holiday_indicator
    FROM complete
)"""
