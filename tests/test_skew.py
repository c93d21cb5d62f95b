"""Test that skew-handling operators return exact results and spread hot keys across partitions."""

import math
import random
from fractions import Fraction
from itertools import accumulate

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, to_tuples
from txnlens.operators import joins, ordering, quantiles
from txnlens.operators.rolling import add_client_activity
from txnlens.queries import inputs
from txnlens.session import MIN_ROWS_PER_TASK_SETTING
from txnlens.sources.scratch import create_literal_df


def largest_partition_share(df) -> float:
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where 50% of rows are duplicates with key 0 and 10% have a null key."""
    key = F.when(F.col("id") % 2 == 0, 0).when(F.col("id") % 10 != 1, F.col("id"))
    return spark.range(6000, numPartitions=40).select(key.alias("key"))


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    lookup_df = spark.range(0, 6000, 3).selectExpr("int(id) AS key", "1 AS hit")
    assert_same_rows(
        joins.lookup_join(skewed, lookup_df, ["key"], how),
        skewed.join(lookup_df, "key", how),
    )


@pytest.mark.usefixtures("as_if_huge")
def test_salted_join_spreads_hot_key_across_partitions(spark, skewed):
    lookup_df = spark.range(6000).select(
        F.col("id").alias("key"), F.lit(1).alias("hit")
    )
    assert largest_partition_share(skewed.join(lookup_df, "key", "left")) > 0.5
    assert largest_partition_share(joins.lookup_join(skewed, lookup_df, ["key"])) < 0.35


def test_string_length_counts_towards_broadcast_threshold(spark, configure):
    configure(joins.BROADCAST_SETTING, 10_000)
    assert joins.fits_broadcast(spark.range(100).withColumn("text", F.lit("x")))
    assert not joins.fits_broadcast(
        spark.range(100).withColumn("text", F.lit("x" * 200))
    )


@pytest.mark.usefixtures("as_if_huge")
def test_positions_are_consecutive_and_duplicates_span_partitions(skewed):
    indexed_df = ordering.with_position(skewed, [F.asc_nulls_last("key")])
    keys = sorted(
        (key for key, in to_tuples(skewed)), key=lambda key: (key is None, key)
    )
    sorted_df = indexed_df.orderBy("position").select("position", "key")
    assert to_tuples(sorted_df) == list(enumerate(keys))
    partition_sizes_df = indexed_df.groupBy(F.input_file_name()).count()
    assert partition_sizes_df.agg(F.max("count")).first()[0] < 0.35 * len(keys)


@pytest.mark.usefixtures("as_if_huge")
def test_running_totals_accumulate_across_partitions(spark):
    df = spark.range(500).repartition(7)
    running_df, totals = ordering.with_running_totals(
        df, [F.desc("id")], {"sum": F.col("id")}
    )
    descending_ids = range(499, -1, -1)
    assert_same_rows(running_df, list(zip(descending_ids, accumulate(descending_ids))))
    assert totals == {"sum": sum(descending_ids)}


@pytest.mark.parametrize("rows", [1, 7, 30])
def test_blockwise_rolling_mean_matches_single_window_for_hot_client(
    spark, configure, awkward_tables, rows
):
    payments_df = inputs.load_payments(spark, awkward_tables)
    single_window_rows = to_tuples(add_client_activity(payments_df, rows=rows))
    configure(MIN_ROWS_PER_TASK_SETTING, 12)
    configure(ordering.BLOCK_SETTING, 5)
    assert_same_rows(
        add_client_activity(payments_df.repartition(6), rows=rows), single_window_rows
    )


def test_top_rows_per_key_applies_limit_before_shuffle(skewed):
    top_df = ordering.top_rows_per_key(
        skewed.withColumn("draw", F.hash("key")), ["key"], ["draw"], 3
    )
    assert (
        "row_number(), 3, Partial"
        in top_df._jdf.queryExecution().executedPlan().toString()
    )


def exact_quantile(values: list[float], fraction: float) -> float:
    sorted_values = sorted(values)
    position = Fraction(str(fraction)) * (len(values) - 1)
    lower = sorted_values[math.floor(position)]
    upper = sorted_values[math.ceil(position)]
    return float(Fraction(lower) + (Fraction(upper) - Fraction(lower)) * (position % 1))


def assert_exact_quantiles(spark, values):
    fractions = [0, 0.25, 0.29, 0.5, 0.99, 1]
    df = create_literal_df(
        spark, [(value,) for value in [*values, None, math.nan]], "x double"
    )
    actual = quantiles.quantiles(quantiles.unpivot_values(df, ["x"]), fractions).first()
    assert actual["n"] == len(values)
    expected = [exact_quantile(values, fraction) for fraction in fractions]
    cancellation_tolerance = 1e-15 * max(map(abs, values))
    assert actual["quantiles"] == pytest.approx(
        expected, rel=1e-12, abs=cancellation_tolerance
    )


@settings(
    max_examples=12,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(
        st.floats(min_value=-1e300, max_value=1e300, allow_subnormal=False), min_size=1
    )
)
def test_quantiles_are_exact_for_arbitrary_doubles(spark, values):
    assert_exact_quantiles(spark, values)


def test_quantiles_converge_on_clustered_values_over_multiple_passes(
    spark, monkeypatch
):
    monkeypatch.setattr(quantiles, "SLOTS", 8)
    rng = random.Random(0)
    clustered_values = [5e9 + rng.random() ** 6 for _ in range(1500)]
    assert_exact_quantiles(spark, clustered_values + [clustered_values[0]] * 700)


def test_quantile_at_integer_rank_returns_exact_value(spark):
    values_df = quantiles.unpivot_values(spark.range(101), ["id"])
    assert quantiles.quantile(values_df, 0.29) == 29
    assert quantiles.quantile(values_df, 1 - 0.07) == 93


def test_quantiles_when_group_count_exceeds_local_row_limit(spark):
    df = spark.range(24_000).select((F.col("id") % 6000).alias("group"), "id")
    quantiles_df = quantiles.quantiles(
        quantiles.unpivot_values(df, ["id"], by=["group"]), [0.5]
    )
    medians = [(group, group + 9000.0) for group in range(6000)]
    assert_same_rows(quantiles_df.select("group", F.col("quantiles")[0]), medians)
