"""Queries for individual features, computed on the export without filling nulls."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnlens.functions import calendar
from txnlens.operators import enrichment, rolling
from txnlens.operators.scaling import add_zscore
from txnlens.plans.features import encode_ids
from txnlens.plans.model_features import add_days_since_start, get_earliest_time
from txnlens.queries import inputs
from txnlens.sources.scratch import new_scratch_path


def _select_with_entity_stats(
    payments_df: DataFrame, entity: str, stats: Sequence[str]
) -> DataFrame:
    selected_df = payments_df.select(
        "id_x", enrichment.ENTITY_COLUMNS[entity], "amount"
    )
    return enrichment.add_entity_stats(selected_df, entity, stats)


def _load_transaction_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inputs.load_payments(spark, tables_dir).select("id_x", "transaction_date")


def client_spending_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each payment with its client's mean, minimum and maximum amount."""
    return _select_with_entity_stats(
        inputs.load_payments(spark, tables_dir), "client", enrichment.SPENDING_STATS
    )


def client_transaction_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each payment with its client's transaction count."""
    return _select_with_entity_stats(
        inputs.load_payments(spark, tables_dir), "client", enrichment.COUNT_STATS
    )


def merchant_spending_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each payment with its merchant's mean, minimum and maximum amount."""
    return _select_with_entity_stats(
        inputs.load_payments(spark, tables_dir), "merchant", enrichment.SPENDING_STATS
    )


def merchant_transaction_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each payment with its merchant's transaction count."""
    return _select_with_entity_stats(
        inputs.load_payments(spark, tables_dir), "merchant", enrichment.COUNT_STATS
    )


def client_merchant_enrichment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enrich payments with client and merchant statistics, dropping rows missing either ID."""
    return enrichment.enrich_with_client_and_merchant(
        inputs.load_payments(spark, tables_dir)
    ).select(
        "id_x",
        "client_id_x",
        "merchant_id",
        "amount",
        "avg_spending",
        "min_spending",
        "max_spending",
        "transaction_count",
        "merchant_transaction_count",
        "avg_merchant_spending",
        "min_merchant_spending",
        "max_merchant_spending",
    )


def rolling_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each payment with its client's seven-payment rolling mean and transaction frequency."""
    payments_df = inputs.load_payments(spark, tables_dir)
    selected_df = payments_df.select(
        "id_x", "client_id_x", "transaction_date", "amount"
    )
    return rolling.add_client_activity(selected_df).drop("payment_no")


def transaction_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each payment with the count of its client's payments that have a valid date."""
    selected_df = inputs.load_payments(spark, tables_dir).select(
        "id_x", "client_id_x", "transaction_date"
    )
    return rolling.add_transaction_frequency(selected_df)


def calendar_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract the day of week, hour and month of each payment."""
    return _load_transaction_dates(spark, tables_dir).withColumns(
        calendar.calendar_parts(F.col("transaction_date"))
    )


def weekend_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flag payments made on a weekend."""
    flag = calendar.is_weekend(F.col("transaction_date"))
    return _load_transaction_dates(spark, tables_dir).withColumn("is_weekend", flag)


def holiday_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flag payments made on 25 or 31 December."""
    flag = calendar.holiday_indicator(F.col("transaction_date"))
    return _load_transaction_dates(spark, tables_dir).withColumn(
        "holiday_indicator", flag
    )


def days_since_start(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each payment with the number of whole days since the earliest payment."""
    dates_df = _load_transaction_dates(spark, tables_dir)
    return add_days_since_start(dates_df, get_earliest_time(dates_df))


def amount_zscore(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the z-score of each amount relative to all amounts."""
    return add_zscore(inputs.load_payments(spark, tables_dir).select("id_x", "amount"))


def category_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode client and merchant IDs as consecutive integers and save the dictionaries for reuse."""
    ids_df = inputs.export(spark, tables_dir).select(
        "id_x", "client_id_x", "merchant_id"
    )
    return encode_ids(ids_df, new_scratch_path(spark, "dictionaries"))


def features_from_history(
    spark: SparkSession, tables_dir: str, live_from: str = inputs.LIVE_FROM
) -> DataFrame:
    """Enrich payments at or after ``live_from`` using a saved profile fitted only on earlier ones."""
    payments_df = inputs.load_payments(spark, tables_dir)
    path = new_scratch_path(spark, "spending-profile")
    enrichment.SpendingProfile.fit(payments_df.where(~inputs.is_live(live_from))).save(
        path
    )
    profile = enrichment.SpendingProfile.load(spark, path)
    return profile.enrich(payments_df.where(inputs.is_live(live_from))).select(
        "id_x",
        "amount",
        "transaction_count",
        "avg_spending",
        "merchant_transaction_count",
        "avg_merchant_spending",
        "amount_normalized",
        "client_id_encoded",
        "merchant_id_encoded",
    )
