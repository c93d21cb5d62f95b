"""Helpers for order-insensitive table comparison with floating-point tolerance."""

import math
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

TABLES = (
    "merged_transactions",
    "csv_lines",
    "amendments",
    "fraud_verdicts",
    "merchant_categories",
)


def run_sql(sql: str, tables_dir: str) -> pa.Table:
    """Run SQL in an in-process DuckDB over a directory of Parquet tables."""
    with duckdb.connect() as conn:
        for name in TABLES:
            path = Path(tables_dir, f"{name}.parquet")
            if path.exists():
                pattern = path / "*.parquet" if path.is_dir() else path
                conn.read_parquet(str(pattern)).create_view(name)
        return conn.sql(sql).to_arrow_table()


def to_tuples(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as tuples, preserving their order."""
    arrow_table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(zip(*(column.to_pylist() for column in arrow_table.columns)))


def _sort_key(row: tuple) -> tuple:
    exact_values = [repr(None if isinstance(value, float) else value) for value in row]
    rounded_floats = [
        float(f"{value + math.pi:.7g}") for value in row if isinstance(value, float)
    ]
    return exact_values, [value is None for value in row], rounded_floats


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-7, abs_tol=1e-9)
    return left == right


def assert_same_rows(
    actual: DataFrame | list[tuple], expected: DataFrame | list[tuple]
) -> None:
    """Assert that two tables contain the same rows, counting duplicates and ignoring order."""
    left, right = (
        sorted(rows if isinstance(rows, list) else to_tuples(rows), key=_sort_key)
        for rows in (actual, expected)
    )
    assert len(left) == len(right), f"{len(left)} rows instead of {len(right)}"
    for actual_row, expected_row in zip(left, right):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def assert_matches_sql(actual: DataFrame | pa.Table, sql: str, tables_dir: str) -> None:
    """Assert that a result has the same column names, types and rows as the SQL query's result."""
    result = actual.toArrow() if isinstance(actual, DataFrame) else actual
    expected = run_sql(sql, tables_dir)
    assert result.schema.names == expected.schema.names, (
        result.schema.names,
        expected.schema.names,
    )
    assert result.schema.types == expected.schema.types, (
        result.schema.types,
        expected.schema.types,
    )
    assert_same_rows(to_tuples(result), to_tuples(expected))


def rank_auc(labels: pd.Series, scores: pd.Series) -> float:
    """Compute ROC AUC from the rank sum of the positive rows (Mann-Whitney U)."""
    n_positive = (labels == 1).sum()
    n_negative = (labels == 0).sum()
    u_statistic = scores.rank()[labels == 1].sum() - n_positive * (n_positive + 1) / 2
    return u_statistic / (n_positive * n_negative)
