"""Tests that joining results back to rows gives the same output with broadcast or shuffle joins."""

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.llm.corpus import with_conflicting_columns
from txnlens.llm.rows import join_results
from txnlens.operators.joins import BROADCAST_SETTING


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_join_results_matches_plain_join_above_broadcast_threshold(
    spark, configure, how
):
    configure(BROADCAST_SETTING, 600)
    input_df = spark.range(3000).select(
        F.when(F.col("id") > 5, F.least("id", F.lit(2000))).alias("id")
    )
    results_df = spark.range(0, 4000, 8)
    joined_df = join_results(
        with_conflicting_columns(input_df), results_df, {"id": F.col("id")}, how
    )
    assert_same_rows(joined_df.select("id"), input_df.join(results_df, "id", how))
