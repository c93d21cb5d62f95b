"""Source tables and derived datasets used as query inputs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnlens.functions.calendar import timestamp_ntz_literal
from txnlens.operators.cleaning import parse_payments
from txnlens.operators.labels import add_target_label
from txnlens.plans import features, preprocess
from txnlens.plans.model_features import build_model_features_from_export
from txnlens.sources.scratch import materialize, new_scratch_path
from txnlens.sources.tables import read_table, table_path

TRANSACTIONS = "merged_transactions"
VERDICTS = "fraud_verdicts"

# Cutoff timestamp for queries that fit on historical payments and apply the result to later ones.
LIVE_FROM = "2024-07-01 00:00:00"


def is_live(live_from: str) -> Column:
    """Return whether a payment is dated at or after ``live_from``, or null if it has no date."""
    return F.col("transaction_date") >= timestamp_ntz_literal(live_from)


def export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the raw merged transactions export."""
    return read_table(spark, tables_dir, TRANSACTIONS)


def load_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the export and parse its amount and date columns without filling nulls."""
    return parse_payments(export(spark, tables_dir))


def load_featured(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the feature table without writing intermediate results."""
    return features.build_features(preprocess.preprocess(export(spark, tables_dir)))


def load_model_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Materialize the model features and derive the ``is_fraud`` label from the export's target."""
    features_df = build_model_features_from_export(export(spark, tables_dir))
    return add_target_label(materialize(features_df, "model-rows"))


def write_processed_csv(spark: SparkSession, tables_dir: str) -> str:
    """Run the preprocessing job and return the path of its CSV output directory."""
    path = new_scratch_path(spark, "processed")
    preprocess.run(spark, table_path(tables_dir, TRANSACTIONS), path, gzip=True)
    return path


def write_featured_csv(spark: SparkSession, tables_dir: str) -> str:
    """Run the preprocessing and feature jobs and return the path of the feature CSV directory."""
    path = new_scratch_path(spark, "featured")
    features.run(spark, write_processed_csv(spark, tables_dir), path, gzip=True)
    return path
