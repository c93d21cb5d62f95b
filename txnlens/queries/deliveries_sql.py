"""DuckDB SQL equivalents of the queries in ``txnlens.queries.deliveries``."""

from txnlens.queries.inputs_sql import parse_number_sql, missing_to_null_sql
from txnlens.schemas import CATEGORICAL_COLUMNS, RAW_SCHEMA, TIME_COLUMNS

_FIELD_PATTERN = '("([^"]|"")*"|[^",]*)'
_INTEGER_COLUMNS = [name for name, dtype in RAW_SCHEMA.items() if dtype != "string"]

_LINES_CTE = f"""
lines AS (
    SELECT *, line_no = min(line_no) OVER (PARTITION BY file_name) AS is_header,
           CASE WHEN regexp_full_match(line_text, '{_FIELD_PATTERN}(,{_FIELD_PATTERN})*') THEN [
               if(field LIKE '"%', replace(field[2:-3], '""', '"'), field[:-2])
               FOR field IN regexp_extract_all(line_text || ',', '{_FIELD_PATTERN},')
           ] END AS fields
    FROM csv_lines
),
headers AS (SELECT file_name, coalesce(fields, []) AS header FROM lines WHERE is_header),
records AS (
    SELECT * FROM lines JOIN headers USING (file_name) WHERE NOT is_header AND line_text <> ''
)"""


def _text_field_sql(column: str) -> str:
    return missing_to_null_sql(f"fields[list_position(header, '{column}')]")


def _parse_integer_sql(column: str) -> str:
    return f"""CASE WHEN regexp_full_match({column}, '[+-]?[0-9]+([.]0)?')
                    THEN try_cast(split_part({column}, '.', 1) AS BIGINT) END"""


_VALIDATED_CTE = f"""{_LINES_CTE},
texts AS (SELECT *, {", ".join(f"{_text_field_sql(name)} AS {name}" for name in RAW_SCHEMA)} FROM records),
judged AS (
    SELECT * REPLACE ({", ".join(f"{_parse_integer_sql(name)} AS {name}" for name in _INTEGER_COLUMNS)}),
           CASE WHEN fields IS NULL THEN 'bad_quoting'
                WHEN len(fields) > len(header) THEN 'too_many_fields'
                WHEN {" OR ".join(f"{n} IS NOT NULL AND {_parse_integer_sql(n)} IS NULL" for n in _INTEGER_COLUMNS)}
                THEN 'bad_integer' END AS reason
    FROM texts
)"""

CSV_SCAN = f"""
WITH {_VALIDATED_CTE} SELECT line_id, file_name, {", ".join(RAW_SCHEMA)} FROM judged WHERE reason IS NULL
"""

CSV_LINE_COUNTS = f"""
WITH {_VALIDATED_CTE}
SELECT l.file_name, count(*) - 1 AS data_lines,
       count(j.line_id) - count(reason) AS accepted_lines, count(reason) AS rejected_lines,
       count(*) FILTER (NOT l.is_header AND l.line_text = '') AS empty_lines
FROM lines l LEFT JOIN judged j ON l.line_id = j.line_id GROUP BY l.file_name
"""

CSV_REJECTED_LINES = f"""
WITH {_VALIDATED_CTE}
SELECT line_id, file_name, line_no, line_text, reason FROM judged WHERE reason IS NOT NULL
"""

CSV_INFER_SCHEMA = f"""
WITH {_LINES_CTE},
cells AS (
    SELECT file_name, generate_subscripts(fields, 1) AS column_no, unnest(fields) AS field
    FROM records WHERE len(fields) <= len(header)
),
named AS (
    SELECT file_name, generate_subscripts(header, 1) AS column_no, unnest(header) AS column_name
    FROM headers
)
SELECT file_name, column_no::INTEGER AS column_no, column_name,
       CASE WHEN count(field) = 0 THEN 'double'
            WHEN bool_and(regexp_full_match(field, ' *[+-]?[0-9]+ *')
                          AND try_cast(field AS BIGINT) IS NOT NULL) THEN 'bigint'
            WHEN count({parse_number_sql("field")}) = count(field) THEN 'double'
            ELSE 'string' END AS data_type,
       count(field) AS non_null
FROM named
LEFT JOIN (SELECT * FROM cells WHERE ({missing_to_null_sql("field")}) IS NOT NULL) USING (file_name, column_no)
GROUP BY ALL
"""

CSV_REQUIRED_COLUMNS = f"""
WITH {_LINES_CTE},
tasks AS (
    SELECT *,
           unnest(['sort', 'volume', 'distribution', 'anomalies', 'top_clients', 'features',
                   'target_profile']) AS task,
           unnest([['timestamp'], ['amount', 'date'], ['amount'], ['amount'],
                   ['amount', 'client_id_x'],
                   ['amount', 'client_id_x', 'date', 'id_x', 'merchant_id'], ['target']]) AS needs
    FROM headers
)
SELECT file_name, task,
       coalesce(array_to_string([n FOR n IN needs IF NOT list_contains(header, n)], ','), '')
           AS missing_columns,
       CASE WHEN list_has_all(header, needs) THEN 'run'
            WHEN task = 'features' THEN 'fail' ELSE 'skip' END AS outcome
FROM tasks
"""

ROUND_TRIP_TEXT_COLUMNS = ", ".join(
    f"{missing_to_null_sql(name)} AS {name}"
    for name in (*TIME_COLUMNS, *CATEGORICAL_COLUMNS)
)

CSV_ROUND_TRIP = f"""
SELECT * REPLACE ({ROUND_TRIP_TEXT_COLUMNS}, {missing_to_null_sql("amount")} AS amount) FROM merged_transactions
"""
