"""Test column expressions on hand-picked values. The malformed strings are synthetic."""

import math
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.compare import to_tuples
from txnlens.functions import calendar, parsing
from txnlens.functions.draws import random_fraction
from txnlens.functions.money import money_mean, money_sum
from txnlens.sources.scratch import create_literal_df


def evaluate(spark, column_fn, texts):
    df = create_literal_df(
        spark, [(text,) for text in texts], "text string"
    ).repartition(1)
    return dict(to_tuples(df.select("text", column_fn(F.col("text")))))


@pytest.mark.parametrize("ansi", [True, False])
def test_to_amount_parses_currency_and_nulls_invalid_values(spark, configure, ansi):
    configure("spark.sql.ansi.enabled", ansi)
    valid = {"$1,130.00": 1130, "$-5.00": -5, "-$5.00": -5, "$ 7": 7, "4E+2$": 400}
    invalid = [
        "(3.00)",
        "9.10D",
        "12 USD",
        "$",
        ".",
        "NaN",
        "Infinity",
        "1e999",
        "5\n",
        "1 2",
        None,
    ]
    expected = valid | {"5.": 5, ".5": 0.5} | dict.fromkeys(invalid)
    assert evaluate(spark, parsing.to_amount, expected) == expected


def test_to_integer_preserves_64_bit_precision(spark):
    valid = {"12.0": 12, "+007": 7, "9223372036854775807.0": 2**63 - 1}
    expected = valid | dict.fromkeys(
        ["12.00", "12.5", " 1", "1e3", "9223372036854775808", ""]
    )
    assert evaluate(spark, parsing.to_integer, expected) == expected


def test_to_time_requires_valid_timestamp_in_exact_format(spark):
    valid = ["2024-02-29 23:59:59", "2024-03-10 02:30:00", "0001-01-01 00:00:00"]
    invalid = [
        "2023-02-29 10:00:00",
        "2024-01-01 24:00:00",
        "0000-01-01 00:00:00",
        "2024-01-01",
    ]
    expected = {text: datetime.fromisoformat(text) for text in valid} | dict.fromkeys(
        invalid
    )
    assert evaluate(spark, parsing.to_time, expected) == expected


def test_null_strings_are_matched_exactly(spark):
    near_matches = {text: text for text in (" ", "na", "NULL", "NA ")}
    expected = dict.fromkeys(parsing.NULL_STRINGS) | near_matches
    assert evaluate(spark, parsing.null_if_missing, expected) == expected


def test_calendar_features(spark):
    def build_calendar_features(text):
        timestamp = parsing.to_time(text)
        columns = calendar.calendar_parts(timestamp) | calendar.day_flags(timestamp)
        return F.array(*[column.cast("int") for column in columns.values()])

    expected = {
        "2023-12-24 23:00:00": [6, 23, 12, 1, 0],
        "2023-12-25 01:00:00": [0, 1, 12, 0, 1],
        "2023-12-31 12:00:00": [6, 12, 12, 1, 1],
        "2024-05-31 00:00:00": [4, 0, 5, 0, 0],
    }
    assert evaluate(spark, build_calendar_features, expected) == expected


def test_elapsed_days_counts_full_days_ignoring_dst(spark):
    def days_since_start(text):
        start = calendar.timestamp_ntz_literal("2024-03-09 23:00:00")
        return calendar.elapsed_days(start, parsing.to_time(text))

    expected = {
        "2024-03-10 01:00:00": 0,
        "2024-03-10 22:59:59": 0,
        "2024-03-10 23:00:00": 1,
    }
    assert evaluate(spark, days_since_start, expected) == expected


@pytest.mark.parametrize("partitions", [1, 7])
def test_money_aggregates_are_exact_regardless_of_partitioning(spark, partitions):
    amounts_df = spark.range(3000, numPartitions=partitions).select(
        F.lit(0.1).alias("amount")
    )
    aggregates = amounts_df.agg(
        money_sum(F.col("amount")), money_mean(F.col("amount"))
    ).first()
    assert tuple(aggregates) == (300.0, 0.1)


@pytest.mark.parametrize("values", [[1e-7, 2e-7], [1e307, 2e307], [0.125, -3.3333]])
def test_money_sum_preserves_sub_cent_and_very_large_amounts(spark, values):
    amounts_df = create_literal_df(
        spark, [(value,) for value in values], "amount double"
    )
    assert amounts_df.agg(money_sum(F.col("amount"))).first()[0] == pytest.approx(
        math.fsum(values)
    )


def test_random_fraction_is_uniform_and_independent_across_salts(spark):
    random_df = spark.range(50_000).select(
        *[random_fraction("id", name).alias(name) for name in "ab"]
    )
    minimum, maximum, mean = random_df.agg(F.min("a"), F.max("a"), F.avg("a")).first()
    assert 0 <= minimum < maximum < 1
    assert mean == pytest.approx(0.5, abs=0.01)
    assert abs(random_df.corr("a", "b")) < 0.02
