"""Exact evaluation metrics for predictions and scores. Rows missing either input are ignored."""

import math
from collections import defaultdict
from fractions import Fraction

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from txnlens.operators.ordering import (
    POSITION,
    with_bounded_window_columns,
    with_running_totals,
)
from txnlens.operators.quantiles import unpivot_values, quantile
from txnlens.sources.scratch import create_literal_df

CONTAMINATION = 0.02


def regression_metrics(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """Return one row with ``n``, ``mse``, ``mae`` and ``r2``.

    For a constant label, ``r2`` is 1 if the prediction is perfect and 0 otherwise.
    """
    error = F.col(label) - F.col(prediction)
    mse = F.avg(error * error)
    r2 = (
        F.when(F.count("*") < 2, None)
        .when(F.min(label) == F.max(label), (mse == 0).cast("double"))
        .otherwise(1 - F.try_divide(mse, F.var_pop(label)))
    )
    return df.where(error.isNotNull()).agg(
        F.count("*").alias("n"),
        mse.alias("mse"),
        F.avg(F.abs(error)).alias("mae"),
        r2.alias("r2"),
    )


def classification_metrics(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """Return one row with the confusion matrix, accuracy, and class 1 precision, recall and F1."""
    outcomes = {"tp": (1, 1), "fp": (0, 1), "fn": (1, 0), "tn": (0, 0)}
    counts = [
        F.count_if((F.col(label) == actual) & (F.col(prediction) == predicted)).alias(
            name
        )
        for name, (actual, predicted) in outcomes.items()
    ]
    tp, fp, fn, tn = map(F.col, outcomes)

    def safe_divide(numerator: Column, denominator: Column) -> Column:
        return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))

    return df.agg(*counts).withColumns(
        {
            "accuracy": safe_divide(tp + tn, tp + fp + fn + tn),
            "precision_score": safe_divide(tp, tp + fp),
            "recall_score": safe_divide(tp, tp + fn),
            "f1_score": safe_divide(2 * tp, 2 * tp + fp + fn),
        }
    )


class RocCurve:
    """The receiver operating characteristic of a score against a 0/1 label, without binning.

    Rows are counted per distinct score, and those counts are accumulated across many tasks.
    """

    def __init__(self, df: DataFrame, label: str, score: str):
        score_counts = (
            df.where(F.col(label).isin(0, 1))
            .groupBy(F.col(score).cast("double").alias("threshold"))
            .agg(
                F.count_if(F.col(label) == 0).alias("fp_step"),
                F.count_if(F.col(label) == 1).alias("tp_step"),
            )
            .dropna(subset="threshold")
        )
        increments = {
            "fp": F.col("fp_step"),
            "tp": F.col("tp_step"),
            POSITION: F.lit(1),
        }
        self._points, totals = with_running_totals(
            score_counts, [F.desc("threshold")], increments
        )
        self.positives: int = totals["tp"]
        self.negatives: int = totals["fp"]

    def area(self) -> DataFrame:
        """Return the class counts and ``roc_auc``; ties count half, a single class gives null."""
        trapezoid_area = F.sum(F.col("fp_step") * (F.col("tp") - F.col("tp_step") / 2))
        num_pairs = float(self.positives * self.negatives)
        return self._points.agg(
            F.lit(self.positives).cast("bigint").alias("positives"),
            F.lit(self.negatives).cast("bigint").alias("negatives"),
            F.try_divide(trapezoid_area, F.lit(num_pairs)).alias("roc_auc"),
        )

    def curve(self) -> DataFrame:
        """Return the ROC points where the step changes, plus the origin at threshold infinity."""
        step = F.struct("fp_step", "tp_step")

        def flag_corners(window: WindowSpec) -> dict[str, Column]:
            step_changes = ~step.eqNullSafe(F.lead(step).over(window))
            return {"is_corner": step_changes | (F.col(POSITION) == 1)}

        origin = create_literal_df(
            self._points.sparkSession,
            [(math.inf, 0, 0)],
            "threshold double, fp bigint, tp bigint",
        )
        corners = with_bounded_window_columns(
            self._points, flag_corners, following=1
        ).where("is_corner")
        return origin.unionByName(corners.select(origin.columns)).withColumns(
            {
                "fpr": F.try_divide("fp", F.lit(self.negatives)),
                "tpr": F.try_divide("tp", F.lit(self.positives)),
            }
        )


def mean_roc_aucs(
    df: DataFrame, label: str, score: str, group: str, run: str
) -> dict[str, float]:
    """Compute the exact ROC AUC of each of a few groups, averaged over its runs; ties count half.

    Every run of every group must score the same rows, which must include both classes.
    """
    score_counts = df.groupBy(group, run, score).agg(
        F.count_if(F.col(label) == 0).alias("fp_step"),
        F.count_if(F.col(label) == 1).alias("tp_step"),
    )
    points, _ = with_running_totals(
        score_counts, [group, run, F.desc(score)], {"tp": F.col("tp_step")}
    )
    # Use integer arithmetic so that runs with equal scores have exactly equal AUCs.
    doubled_area = F.col("fp_step").cast("decimal(18, 0)") * (
        2 * F.col("tp") - F.col("tp_step")
    )
    prior_runs_tp = F.min(F.col("tp") - F.col("tp_step"))
    run_stats = points.groupBy(group, run).agg(
        F.sum(doubled_area), prior_runs_tp, F.sum("tp_step"), F.sum("fp_step")
    )
    aucs_by_group = defaultdict(list)
    for (
        name,
        _,
        doubled_area_sum,
        tp_offset,
        positives,
        negatives,
    ) in run_stats.collect():
        aucs_by_group[name].append(
            Fraction(
                int(doubled_area_sum) - 2 * tp_offset * negatives,
                2 * positives * negatives,
            )
        )
    return {name: float(sum(aucs) / len(aucs)) for name, aucs in aucs_by_group.items()}


def add_contamination_flag(
    scored: DataFrame, score: str, contamination: float = CONTAMINATION
) -> DataFrame:
    """Add ``threshold``, the score's exact upper quantile, and ``is_anomaly``: 1 strictly above it.

    Equal scores get equal flags, so ties can leave less than ``contamination`` flagged. The input
    is read several times, so materialize it first.
    """
    threshold = F.lit(
        quantile(unpivot_values(scored, [score]), 1 - contamination)
    ).cast("double")
    is_anomaly = F.coalesce(F.col(score) > threshold, F.lit(False)).cast("int")
    return scored.withColumns({"threshold": threshold, "is_anomaly": is_anomaly})
