"""DuckDB SQL equivalents of the queries in ``txnlens.queries.profiles``."""

from txnlens import schemas
from txnlens.queries.inputs_sql import FEATURED_CTE, missing_to_null_sql

_KIND_BY_TYPE = {"timestamp_ntz": "time", "string": "text"}
_NUMERIC_COLUMNS = [
    name
    for name, dtype in schemas.FEATURED_SCHEMA.items()
    if dtype not in _KIND_BY_TYPE
]

_UNPIVOTED_VALUES = " UNION ALL ".join(
    f"SELECT row_no, id_x, target, '{name}' AS column_name, {name}::DOUBLE AS v FROM numbered"
    for name in _NUMERIC_COLUMNS
)

# Unpivot the feature table to one row per non-null numeric value.
CELLS_CTE = f"""{FEATURED_CTE},
numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS row_no FROM featured),
cells AS MATERIALIZED (SELECT * FROM ({_UNPIVOTED_VALUES}) WHERE v IS NOT NULL)"""

AUTO_BIN_COUNT = """CASE WHEN least_v = greatest_v THEN 1 ELSE ceil(greatest(log2(m) + 1, least(
    2 * sqrt(m), (greatest_v - least_v) * cbrt(m) / nullif(2 * (q3 - q1), 0)))) END"""


def chart_ctes(bin_count_sql: str) -> str:
    """Return CTEs that compute ``histograms`` and ``densities`` from ``cells``."""
    return f"""
shapes AS (
    SELECT column_name, count(*) AS m, min(v) AS least_v, max(v) AS greatest_v,
           quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3,
           stddev_samp(v) * pow(count(*), -0.2) AS bandwidth
    FROM cells GROUP BY column_name
),
layouts AS (
    SELECT *, ({bin_count_sql})::INTEGER AS bins,
           least_v - if(least_v = greatest_v, 0.5, 0) AS origin,
           if(least_v = greatest_v, 1, greatest_v - least_v) / bins AS width
    FROM shapes
),
bin_counts AS (
    SELECT column_name, least(floor((v - origin) / width + 1e-9), bins - 1) AS bin_no, count(*) AS n
    FROM cells JOIN layouts USING (column_name) GROUP BY ALL
),
histograms AS (
    SELECT column_name, bin_no::INTEGER AS bin_no, origin + bin_no * width AS lo,
           origin + (bin_no + 1) * width AS hi, coalesce(n, 0) AS n
    FROM (SELECT *, unnest(range(bins)) AS bin_no FROM layouts)
    LEFT JOIN bin_counts USING (column_name, bin_no)
),
curve_points AS (
    SELECT *, least_v + (greatest_v - least_v) * point_no / 199 AS x
    FROM (SELECT *, unnest(range(200)) AS point_no FROM layouts WHERE least_v < greatest_v)
),
heights AS (
    SELECT column_name, point_no, x, m, width,
           sum(times * exp(-0.5 * pow((x - v) / bandwidth, 2)) / (m * bandwidth * sqrt(2 * pi())))
               AS height
    FROM curve_points
    JOIN (SELECT column_name, v, count(*) AS times FROM cells GROUP BY ALL) USING (column_name)
    GROUP BY ALL
),
densities AS (
    SELECT column_name, point_no::INTEGER AS point_no, x,
           if(height < 1e-9 * max(height) OVER (PARTITION BY column_name), 0, height) AS density,
           density * m * width AS scaled
    FROM heights
)"""


def box_plot_ctes(group_columns: str) -> str:
    """Return CTEs that flag outliers in ``cells`` (``sided``) and summarize each group (``boxes``)."""
    return f"""
quartiles AS (
    SELECT {group_columns}, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median_value,
           quantile_cont(v, 0.75) AS q3
    FROM cells GROUP BY ALL
),
sided AS (
    SELECT *, CASE WHEN q1 - 1.5 * (q3 - q1) - v > (q3 - q1) / 1e9 THEN 'low'
                   WHEN v - (q3 + 1.5 * (q3 - q1)) > (q3 - q1) / 1e9 THEN 'high' END AS side
    FROM cells JOIN quartiles USING ({group_columns})
),
boxes AS (
    SELECT {group_columns}, count(*) AS n, q1, median_value, q3,
           least(q1, min(v) FILTER (side IS NULL)) AS whisker_low,
           greatest(q3, max(v) FILTER (side IS NULL)) AS whisker_high,
           count(side) AS outliers
    FROM sided GROUP BY {group_columns}, q1, median_value, q3
)"""


def value_counts(table: str) -> str:
    """Return the ``value_counts`` CTE for a table's categorical columns."""
    categories_sql = " UNION ALL ".join(
        f"SELECT '{name}' AS column_name, {missing_to_null_sql(name)} AS category FROM {table}"
        for name in schemas.CATEGORICAL_COLUMNS
    )
    return f"""
value_counts AS (
    SELECT column_name, category, count(*) AS n,
           row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, category) AS place
    FROM ({categories_sql}) WHERE category IS NOT NULL GROUP BY column_name, category
)"""


_COLUMN_SUMMARIES = " UNION ALL ".join(
    f"""SELECT {position} AS column_no, '{name}' AS column_name, '{dtype}' AS data_type,
               '{_KIND_BY_TYPE.get(dtype, "number")}' AS kind, count({name}) AS non_null, count(*) AS n_rows
        FROM featured"""
    for position, (name, dtype) in enumerate(schemas.FEATURED_SCHEMA.items(), start=1)
)

OVERVIEW_CTE = f"""
overview AS (
    SELECT * EXCLUDE (n_rows), (sum(n_rows - non_null) OVER ())::BIGINT AS total_nulls, n_rows,
           n_rows - non_null AS null_count
    FROM ({_COLUMN_SUMMARIES})
)"""

# Mean-centre the values first, because ``corr`` loses precision on IDs in the billions.
CORRELATION_CTES = f"""
centred AS MATERIALIZED (SELECT *, v - avg(v) OVER (PARTITION BY column_name) AS c FROM cells),
shared AS (
    SELECT a.column_name AS col_a, b.column_name AS col_b, count(*) AS n,
           CASE WHEN min(a.v) < max(a.v) AND min(b.v) < max(b.v) THEN corr(a.c, b.c) END
               AS correlation
    FROM centred a JOIN centred b USING (row_no) GROUP BY ALL
),
correlations AS (
    SELECT col_a, col_b, coalesce(n, 0) AS n, correlation
    FROM (SELECT col_a, unnest({_NUMERIC_COLUMNS}) AS col_b FROM (SELECT unnest({_NUMERIC_COLUMNS}) AS col_a))
    LEFT JOIN shared USING (col_a, col_b)
)"""

SCHEMA_OVERVIEW = f"WITH {FEATURED_CTE}, {OVERVIEW_CTE} SELECT * FROM overview"

SUMMARY_STATISTICS = f"""
WITH {CELLS_CTE}
SELECT column_name, count(v) AS n, if(abs(avg(v)) <= 1e-9, 0, avg(v)) AS mean_value,
       stddev_samp(v) AS std_dev, min(v) AS min_value, quantile_cont(v, 0.25) AS q1,
       quantile_cont(v, 0.5) AS median_value, quantile_cont(v, 0.75) AS q3, max(v) AS max_value
FROM (SELECT unnest({_NUMERIC_COLUMNS}) AS column_name) LEFT JOIN cells USING (column_name)
GROUP BY column_name
"""

NUMERIC_HISTOGRAMS = (
    f"WITH {CELLS_CTE}, {chart_ctes(AUTO_BIN_COUNT)} SELECT * FROM histograms"
)

NUMERIC_DENSITIES = (
    f"WITH {CELLS_CTE}, {chart_ctes(AUTO_BIN_COUNT)} SELECT * FROM densities"
)

BOX_STATS = f"WITH {CELLS_CTE}, {box_plot_ctes('column_name')} SELECT * FROM boxes"

BOX_OUTLIERS = f"""
WITH {CELLS_CTE}, {box_plot_ctes("column_name")}
SELECT id_x, column_name, v AS outlier_value, side FROM sided WHERE side IS NOT NULL
"""

BOX_STATS_BY_TARGET = f"""
WITH {CELLS_CTE}, {box_plot_ctes("column_name, target")} SELECT * FROM boxes WHERE column_name <> 'target'
"""

CORRELATION_MATRIX = f"WITH {CELLS_CTE}, {CORRELATION_CTES} SELECT * FROM correlations"

TARGET_DISTRIBUTION = """
SELECT target, count(*) AS n, (row_number() OVER (ORDER BY count(*) DESC, target))::INTEGER AS place
FROM merged_transactions WHERE target IS NOT NULL GROUP BY target
"""

CATEGORICAL_VALUE_COUNTS = (
    f"WITH {value_counts('merged_transactions')} SELECT * FROM value_counts"
)
