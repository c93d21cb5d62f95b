"""Test that sketches and series approximations are within their error bounds of exact results."""

from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests import awkward
from tests.compare import to_tuples, run_sql
from txnlens.operators import sketches
from txnlens.queries import features, inputs, profiles, profiles_sql, spending
from txnlens.schemas import RAW_SCHEMA


@pytest.fixture(params=["larger_tables", "awkward_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


def assert_within_rank_error(
    values: np.ndarray, estimate: float, fraction: float
) -> None:
    assert np.isclose(values, estimate, rtol=1e-12, atol=0).any()
    tolerance = 1e-12 * abs(estimate)
    assert (values < estimate - tolerance).sum() <= (
        fraction + sketches.RANK_ERROR
    ) * len(values)
    assert (values <= estimate + tolerance).sum() >= (
        fraction - sketches.RANK_ERROR
    ) * len(values)


def test_approx_anomaly_threshold_is_within_rank_error(spark, tables):
    amounts = (
        inputs.load_payments(spark, tables).toArrow()["amount"].drop_null().to_numpy()
    )
    n, threshold, anomaly_count = spending.approx_anomaly_threshold(
        spark, tables
    ).first()
    assert_within_rank_error(amounts, threshold, 0.99)
    assert (n, anomaly_count) == (len(amounts), (amounts > threshold).sum())


def assert_frequent_values(estimates: dict, counts: dict) -> None:
    totals = Counter()
    for (column, _), count in counts.items():
        totals[column] += count
    assert {
        key for key, count in counts.items() if count > 0.002 * totals[key[0]]
    } <= set(estimates)
    for key, estimate in estimates.items():
        assert counts[key] >= 0.001 * totals[key[0]] >= abs(estimate - counts[key])


def test_approx_frequent_values_are_within_error_bounds(spark, tables):
    exact = to_tuples(run_sql(profiles_sql.CATEGORICAL_VALUE_COUNTS, tables))
    approx = to_tuples(profiles.approx_frequent_values(spark, tables))
    assert_frequent_values(
        {row[:2]: row[2] for row in approx}, {row[:2]: row[2] for row in exact}
    )


def test_approx_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    id_col = F.col("id")
    memo = F.when(id_col % 480 == 0, "above").when(id_col % 1100 == 1, "below")
    df = spark.range(400_000).select(
        memo.otherwise(id_col.cast("string")).alias("memo")
    )
    approx = to_tuples(sketches.approx_frequent_values(df, ["memo"]))
    counts = Counter(("memo", memo) for memo, in to_tuples(df))
    assert_frequent_values({row[:2]: row[2] for row in approx}, counts)


def test_approx_densities_are_within_tolerance(spark, tables):
    key = ["column_name", "point_no"]
    exact = (
        run_sql(profiles_sql.NUMERIC_DENSITIES, tables)
        .to_pandas()
        .set_index(key)
        .sort_index()
    )
    approx = (
        profiles.approx_densities(spark, tables).toPandas().set_index(key).sort_index()
    )
    assert approx.index.equals(exact.index)
    assert np.allclose(approx["x"], exact["x"])
    peaks = exact.groupby("column_name")["density"].transform("max")
    assert ((approx["density"] - exact["density"]).abs() <= 0.01 * peaks).all()
    assert (approx["density"] >= 0).all()


def test_approx_queries_handle_empty_input(spark, empty_tables):
    assert to_tuples(spending.approx_anomaly_threshold(spark, empty_tables)) == [
        (0, None, 0)
    ]
    summary = to_tuples(profiles.approx_summary_statistics(spark, empty_tables))
    assert [row[1:] for row in summary] == [(0, None, None, None, None, None)] * 20
    assert profiles.approx_densities(spark, empty_tables).isEmpty()
    assert profiles.approx_frequent_values(spark, empty_tables).isEmpty()


def test_extreme_amount_does_not_overflow_zscores_or_densities(spark, tmp_path):
    amounts = ["1e200", "$1.00", "$2.00", "$3.00"]
    rows = [{"id_x": i, "amount": amount} for i, amount in enumerate(amounts)]
    tables = awkward.write_tables(
        tmp_path, {"merged_transactions": awkward.to_arrow_table(rows, RAW_SCHEMA)}
    )
    scores = (
        features.amount_zscore(spark, tables)
        .orderBy("id_x")
        .toPandas()["amount_normalized"]
    )
    assert scores.tolist() == pytest.approx([1.5, -0.5, -0.5, -0.5])
    curve = spending.amount_density(spark, tables).toPandas()
    assert len(curve) == 200 and np.isfinite(curve).all(axis=None)
