"""Build the input shared by all models from the feature table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnlens.functions.calendar import day_flags, elapsed_days, timestamp_ntz_literal
from txnlens.models.boosting import FLAG_BINS, NUMBER_BINS, FeatureBins
from txnlens.operators.cleaning import is_complete, parse_payments
from txnlens.operators.rolling import add_client_activity
from txnlens.operators.sampling import ROW_KEY
from txnlens.operators.scaling import Scale, add_zscore
from txnlens.plans.preprocess import preprocess
from txnlens.schemas import CATEGORICAL_COLUMNS, FEATURED_SCHEMA, require_columns
from txnlens.session import run_concurrently
from txnlens.sources.csv import read_saved_csv
from txnlens.sources.scratch import materialize

REQUIRED_COLUMNS = ("id_x", "transaction_date", "client_id_x", "amount")
PASSTHROUGH_COLUMNS = (
    "id_x",
    "transaction_date",
    "client_id_x",
    "merchant_id",
    "amount",
    "target",
    "transaction_count",
)

ANOMALY_FEATURES = (
    "amount_normalized",
    "days_since_start",
    "weekly_avg",
    "transaction_frequency",
)

TREND_FEATURES: FeatureBins = {
    "days_since_start": NUMBER_BINS,
    "is_weekend": FLAG_BINS,
    "weekly_avg": NUMBER_BINS,
    "holiday_indicator": FLAG_BINS,
}
FRAUD_FEATURES: FeatureBins = {
    **dict.fromkeys(ANOMALY_FEATURES, NUMBER_BINS),
    "is_weekend": FLAG_BINS,
    "holiday_indicator": FLAG_BINS,
}


def get_earliest_time(payments: DataFrame) -> str | None:
    """Return the earliest ``transaction_date`` as a string to avoid time zone conversion."""
    return payments.agg(F.min("transaction_date").cast("string")).first()[0]


def add_days_since_start(payments: DataFrame, start: str | None) -> DataFrame:
    """Add ``days_since_start``, the number of full 24-hour periods since ``start``."""
    days = elapsed_days(timestamp_ntz_literal(start), F.col("transaction_date"))
    return payments.withColumn("days_since_start", days)


def build_model_features(features: DataFrame) -> DataFrame:
    """Drop incomplete rows and compute ``FRAUD_FEATURES`` over the remaining rows.

    Each row also gets a ``row_key`` for deterministic sampling. The key distinguishes duplicates
    and does not depend on input order or partitioning.
    """
    require_columns(features, REQUIRED_COLUMNS, "Preparing the model features")
    passthrough_cols = [
        name for name in PASSTHROUGH_COLUMNS if name in features.columns
    ]
    # Materialize before filtering, or Spark parses each value in both the filter and the select.
    projected = materialize(
        features.select(*passthrough_cols, is_complete(features).alias("kept")),
        "narrow",
    )
    complete_rows = projected.where("kept").drop("kept")
    with_activity, scale, start = run_concurrently(
        complete_rows.sparkSession,
        [
            lambda: add_client_activity(complete_rows),
            lambda: Scale.fit(complete_rows, "amount"),
            lambda: get_earliest_time(complete_rows),
        ],
    )
    return (
        add_days_since_start(with_activity, start)
        .withColumn("amount_normalized", scale.apply("amount"))
        .withColumns(day_flags(F.col("transaction_date")))
        .select(
            *passthrough_cols,
            *FRAUD_FEATURES,
            F.xxhash64("client_id_x", "payment_no").alias(ROW_KEY)
        )
    )


def read_model_features(spark: SparkSession, source: str) -> DataFrame:
    """Read the feature CSV directory, restoring timestamp types, and build the model features."""
    return build_model_features(read_saved_csv(spark, source, FEATURED_SCHEMA))


def preprocess_payments(export: DataFrame) -> DataFrame:
    """Preprocess an export, drop its categorical columns and parse its amount and date."""
    return parse_payments(preprocess(export).drop(*CATEGORICAL_COLUMNS))


def build_model_features_from_export(export: DataFrame) -> DataFrame:
    """Build model features from an export without reading text columns or joining entity stats.

    No model uses either, and in the feature table both are non-null whenever the amount is,
    so omitting them affects neither the features nor which rows are complete.
    """
    return build_model_features(add_zscore(preprocess_payments(export)))
