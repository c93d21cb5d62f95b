"""Tests that block-based boosting matches MLlib's trees in few passes, regardless of data layout."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark import RDD, Broadcast
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array

from tests.compare import assert_same_rows
from tests.effort import measured
from txnlens.models.boosting import (
    TrainingSet,
    TreeSettings,
    fit_classifier,
    fit_regressor,
)

FEATURES = {"a": 255, "b": 255}
TREE_SETTINGS = TreeSettings(trees=4, max_depth=4, learning_rate=0.3)


@pytest.fixture(scope="module")
def rows(spark):
    features_df = spark.range(6000).selectExpr(
        "id", "double(id % 31) AS a", "double(id % 23) AS b"
    )
    return features_df.selectExpr(
        "*", "int(a * b + pmod(hash(id), 900) > 600) AS y", "int(id % 5) AS fold"
    )


@pytest.fixture(scope="module")
def training(rows):
    return TrainingSet.for_classes(rows, FEATURES, "y", kept=["fold"])


def test_classifier_matches_mllib_without_per_level_shuffle(spark, rows, training):
    with measured(spark) as single_tree_metrics:
        fit_classifier(training, replace(TREE_SETTINGS, trees=1))
    with measured(spark) as ensemble_metrics:
        model = fit_classifier(training, TREE_SETTINGS)
    assert ensemble_metrics.bytes_shuffled == single_tree_metrics.bytes_shuffled

    assembled_df = VectorAssembler(
        inputCols=list(FEATURES), outputCol="features"
    ).transform(rows)
    mllib_model = GBTClassifier(labelCol="y", maxIter=4, maxDepth=4, stepSize=0.3).fit(
        assembled_df
    )
    expected_df = mllib_model.transform(assembled_df).select(
        "id", vector_to_array("probability")[1]
    )
    assert_same_rows(model.score(rows, "p").select("id", "p"), expected_df)


def test_fitted_trees_are_broadcast_instead_of_serialized_with_tasks(
    monkeypatch, training
):
    map_funcs, original_map = [], RDD.map

    def map_spy(rdd, func):
        map_funcs.append(func)
        return original_map(rdd, func)

    monkeypatch.setattr(RDD, "map", map_spy)
    fit_regressor(training, replace(TREE_SETTINGS, trees=2))
    assert {type(arg) for func in map_funcs for arg in func.args} == {Broadcast}
