"""Test evaluation metrics against hand-computed values."""

import math

import pytest

from tests.compare import assert_same_rows, to_tuples
from txnlens.operators import metrics
from txnlens.sources.scratch import create_literal_df


@pytest.fixture
def scored(spark):
    rows = [(1, score) for score in (0.9, 0.8, 0.4)] + [
        (0, s) for s in (0.8, 0.6, 0.3, 0.2, 0.1)
    ]
    invalid_rows = [(None, 0.7), (2, 0.7), (1, None)]
    return create_literal_df(spark, rows + invalid_rows, "label int, score double")


@pytest.mark.parametrize(
    ("pairs", "expected"),
    [
        ([(1, 1), (2, 2), (3, 2), (4, 4.5), (5, None)], (4, 0.3125, 0.375, 0.75)),
        ([(0.1, 0.1)] * 3, (3, 0.0, 0.0, 1.0)),
        ([(2, 1), (2, 3)], (2, 1.0, 1.0, 0.0)),
        ([(2, 1)], (1, 1.0, 1.0, None)),
        ([], (0, None, None, None)),
    ],
)
def test_regression_metrics(spark, pairs, expected):
    df = create_literal_df(spark, pairs, "label double, prediction double")
    assert_same_rows(metrics.regression_metrics(df, "label", "prediction"), [expected])


def test_classification_metrics(scored):
    predictions_df = scored.selectExpr("label", "int(score > 0.5) AS prediction")
    metrics_df = metrics.classification_metrics(predictions_df, "label", "prediction")
    assert_same_rows(metrics_df, [(2, 2, 1, 3, 5 / 8, 1 / 2, 2 / 3, 4 / 7)])


@pytest.mark.usefixtures("as_if_huge")
def test_roc_counts_ties_as_half_and_drops_intermediate_points(scored):
    roc = metrics.RocCurve(scored, "label", "score")
    assert_same_rows(roc.area(), [(3, 5, 5 / 6)])
    points = to_tuples(roc.curve().select("threshold", "fp", "tp").orderBy("fp", "tp"))
    assert points[0] == (math.inf, 0, 0)
    assert points[1:] == [
        (0.9, 0, 1),
        (0.8, 1, 2),
        (0.6, 2, 2),
        (0.4, 2, 3),
        (0.1, 5, 3),
    ]


def test_roc_is_undefined_for_single_class(scored):
    roc = metrics.RocCurve(scored.where("label = 1"), "label", "score")
    assert to_tuples(roc.area()) == [(3, 0, None)]
    assert {fpr for fpr, in to_tuples(roc.curve().select("fpr"))} == {None}


def test_ties_at_contamination_threshold_are_not_flagged(spark):
    scores_df = create_literal_df(
        spark, [(1.0,)] * 90 + [(2.0,)] * 9 + [(3.0,)], "score double"
    )
    flagged_df = metrics.add_contamination_flag(scores_df, "score").where(
        "is_anomaly = 1"
    )
    assert to_tuples(flagged_df) == [(3.0, 2.0, 1)]
