"""Evaluation metrics for the rule-based baselines that the models are compared against."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnlens.operators import metrics
from txnlens.operators.spending import anomaly_threshold, is_above_threshold
from txnlens.plans.model_features import build_model_features_from_export
from txnlens.queries import inputs
from txnlens.sources.scratch import materialize


def regression_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Evaluate the client's rolling mean as a predictor of the payment amount."""
    features_df = build_model_features_from_export(inputs.export(spark, tables_dir))
    return metrics.regression_metrics(features_df, "amount", "weekly_avg")


def contamination_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flag the 2% of payments that deviate most from their client's rolling mean."""
    features_df = build_model_features_from_export(inputs.export(spark, tables_dir))
    score = F.round(F.abs(F.col("amount") - F.col("weekly_avg")), 4).alias("score")
    scored_df = materialize(features_df.select("id_x", "client_id_x", score), "scores")
    return metrics.add_contamination_flag(scored_df, "score")


def classification_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Evaluate a baseline that predicts fraud for amounts above the 99th percentile."""
    payments_df = inputs.load_payments(spark, tables_dir)
    predictions_df = payments_df.withColumn(
        "prediction", is_above_threshold(anomaly_threshold(payments_df)).cast("int")
    )
    return metrics.classification_metrics(predictions_df, "target", "prediction")


def roc_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute ROC AUC using the amount alone as the fraud score."""
    return metrics.RocCurve(
        inputs.load_payments(spark, tables_dir), "target", "amount"
    ).area()


def roc_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the true and false positive rates for fraud at each amount threshold."""
    return metrics.RocCurve(
        inputs.load_payments(spark, tables_dir), "target", "amount"
    ).curve()
