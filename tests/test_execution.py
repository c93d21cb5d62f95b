"""Test query execution: column pruning, shuffle counts and recomputation after executor loss."""

import re

import pytest

from tests.compare import assert_matches_sql
from txnlens.queries import (
    evaluation,
    evaluation_sql,
    features,
    features_sql,
    profiles,
    spending,
    upkeep,
)


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    ("query", "columns", "shuffles"),
    [
        (spending.top_clients, {"client_id_x", "amount"}, 1),
        (spending.daily_volume, {"date", "amount"}, 1),
        (upkeep.merchant_fraud_rates, {"id_x", "merchant_id", "amount", "target"}, 1),
        (features.rolling_average, {"id_x", "date", "client_id_x", "amount"}, 1),
        (
            features.client_merchant_enrichment,
            {"id_x", "client_id_x", "merchant_id", "amount"},
            0,
        ),
        (profiles.approx_frequent_values, {"channel", "merchant_city", "memo"}, 1),
    ],
)
def test_final_plan_prunes_columns_and_limits_shuffles(
    spark, configure, sample_tables, query, columns, shuffles
):
    configure("spark.sql.maxMetadataStringLength", 1000)
    plan = get_executed_plan(query(spark, sample_tables))
    (schema,) = re.findall(r"merged_transactions.*ReadSchema: struct<(.*)>", plan)
    assert {field.split(":")[0] for field in schema.split(",")} == columns
    assert len(re.findall(r"\bExchange ", plan)) == shuffles
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", plan)


@pytest.mark.usefixtures("as_if_huge", "losing_executors")
@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (features.rolling_average, features_sql.ROLLING_AVERAGE),
        (features.category_codes, features_sql.CATEGORY_CODES),
        (evaluation.roc_curve, evaluation_sql.ROC_CURVE),
    ],
    ids=["blocks", "salted_joins", "running_totals"],
)
def test_shuffle_recomputation_does_not_drop_or_duplicate_rows(
    spark, awkward_tables, query, sql
):
    assert_matches_sql(query(spark, awkward_tables), sql, awkward_tables)
