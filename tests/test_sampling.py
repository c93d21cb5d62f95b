"""Test placeholder labels, train/test splits and folds for size, randomness and reproducibility."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import awkward
from tests.compare import assert_matches_sql, assert_same_rows, to_tuples
from txnlens.operators.sampling import add_stratified_fold, mark_test_rows
from txnlens.plans.model_features import (
    FRAUD_FEATURES,
    build_model_features_from_export,
)
from txnlens.queries import inputs, jobs_sql, models, upkeep

FEATURES = list(FRAUD_FEATURES)


def make_collinear_df(
    spark, majority_count: int, minority_count: int, minority_label: int = 1
):
    label = F.when(F.col("id") < minority_count, minority_label).otherwise(
        1 - minority_label
    )
    return spark.range(majority_count + minority_count).select(
        F.col("id").alias("id_x"),
        F.col("id").alias("row_key"),
        F.col("id").alias("x"),
        (2 * F.col("id") + 1).alias("y"),
        label.alias("label"),
    )


def test_model_features_from_export_match_those_from_feature_table(
    spark, awkward_tables
):
    sql = f"SELECT * EXCLUDE (transaction_count) FROM ({jobs_sql.BUILD_MODEL_FEATURES})"
    features_df = build_model_features_from_export(inputs.export(spark, awkward_tables))
    assert_matches_sql(features_df.drop("row_key"), sql, awkward_tables)
    assert features_df.select("row_key").distinct().count() == features_df.count()


def test_placeholder_labels_depend_only_on_id(spark, sample_tables, larger_tables):
    labelled_rows = to_tuples(upkeep.placeholder_labels(spark, larger_tables))
    labels = dict(labelled_rows)
    assert len(labelled_rows) == inputs.export(spark, larger_tables).count()
    assert len(set(labelled_rows)) == len(labels)
    assert abs(sum(labels.values()) - 0.05 * len(labels)) <= 5 * math.sqrt(
        0.0475 * len(labels)
    )
    sample_labels = dict(to_tuples(upkeep.placeholder_labels(spark, sample_tables)))
    assert all(
        labels[id_x] == sample_labels[id_x]
        for id_x in labels.keys() & sample_labels.keys()
    )


def test_split_assigns_duplicates_independently_and_ignores_file_layout(
    spark, awkward_tables, tmp_path
):
    reordered = {
        "merged_transactions": awkward.to_arrow_table(awkward.make_transactions()[::-1])
    }
    split_rows = to_tuples(models.train_test_split(spark, awkward_tables))
    reordered_split_df = models.train_test_split(
        spark, awkward.write_tables(tmp_path, reordered, files=7)
    )
    assert_same_rows(reordered_split_df, split_rows)
    assert (
        15
        <= sum(
            is_test for id_x, _, is_test in split_rows if id_x == awkward.DUPLICATED_ID
        )
        <= 45
    )


@pytest.mark.parametrize(("rows", "expected"), [(0, 0), (1, 1), (15, 3), (16, 4)])
def test_test_set_size_is_rounded_up(spark, rows, expected):
    assert (
        mark_test_rows(spark.range(rows).toDF("row_key")).where("is_test").count()
        == expected
    )


@pytest.mark.usefixtures("as_if_huge")
def test_folds_are_stratified_and_deterministic(model_rows):
    folds_df = add_stratified_fold(model_rows, "is_fraud")
    fold_sizes = folds_df.toPandas().groupby(["is_fraud", "fold"]).size().unstack()
    assert list(fold_sizes) == [0, 1, 2, 3, 4]
    assert (fold_sizes.max(axis=1) - fold_sizes.min(axis=1) <= 1).all()
    assert_same_rows(
        add_stratified_fold(model_rows.repartition(11), "is_fraud"), folds_df
    )
