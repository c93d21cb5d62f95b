"""Test gradient boosting: weighted training, feature binning, leaf sizes and empty input."""

import math
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import functions as F

from tests import light
from tests.compare import assert_same_rows, to_tuples
from txnlens.models.boosting import TrainingSet, fit_classifier, fit_regressor
from txnlens.operators.labels import add_placeholder_label, summarize_verdicts
from txnlens.queries import models


def flip_labels(df, condition):
    label = F.col("is_fraud")
    return df.withColumn("is_fraud", F.when(condition, 1 - label).otherwise(label))


def test_training_on_weighted_bins_matches_training_on_all_rows(spark):
    df = spark.range(6000).selectExpr(
        "double(id % 9) AS a", "double(id % 7) AS b", "id"
    )
    df = df.withColumn("y", F.expr("sin(a) * b + a * a / 9 + pmod(hash(id), 100) / 50"))
    training_set = TrainingSet.for_regression(df, {"a": 64, "b": 64}, "y")
    assert tuple(training_set.cells.agg(F.count("*"), F.sum("weight")).first()) == (
        63,
        6000,
    )
    actual_df = fit_regressor(training_set, light.SMALL_TREE_SETTINGS).score(
        df, "prediction"
    )

    assembled_df = VectorAssembler(
        inputCols=["a", "b"], outputCol="features"
    ).transform(df)
    baseline = GBTRegressor(
        labelCol="y", maxIter=6, maxDepth=4, stepSize=0.3, minInstancesPerNode=20
    )
    expected_df = baseline.fit(assembled_df).transform(assembled_df)
    assert_same_rows(
        actual_df.select("id", "prediction"), expected_df.select("id", "prediction")
    )


def test_rare_flag_value_gets_separate_bin(spark):
    df = spark.range(10_000).selectExpr(
        "id % 400 = 0 AS flag", "int(id % 400 = 0) AS y"
    )
    model = fit_classifier(
        TrainingSet.for_classes(df, {"flag": 2}, "y"), light.SMALL_TREE_SETTINGS
    )
    scores = dict(to_tuples(model.score(df, "p").select("flag", "p").distinct()))
    assert scores[False] < 0.1 < 0.9 < scores[True]


def test_min_leaf_rows_is_enforced(spark):
    df = spark.range(200).selectExpr("id AS x", "double(id * id) AS y")
    single_tree_settings = replace(light.SMALL_TREE_SETTINGS, trees=1, max_depth=8)
    training_set = TrainingSet.for_regression(df, {"x": 64}, "y")
    scored_df = fit_regressor(training_set, single_tree_settings).score(df, "p")
    leaf_sizes = [size for _, size in scored_df.groupBy("p").count().collect()]
    assert len(leaf_sizes) > 4
    assert min(leaf_sizes) >= single_tree_settings.min_leaf_rows


def test_trend_queries_handle_empty_input(spark, empty_tables):
    assert models.spending_trend_model(spark, empty_tables).isEmpty()
    assert models.export_spending_trends(spark, empty_tables).isEmpty()
