"""Spending queries on the raw export, with amounts and dates parsed but no null imputation."""

from pyspark.sql import DataFrame, SparkSession

from txnlens.operators import sketches, spending
from txnlens.operators.cleaning import parse_currency
from txnlens.operators.distributions import AMOUNT_BINS, Distributions
from txnlens.operators.quantiles import count_values, quantiles
from txnlens.plans.spending_report import export_anomalies
from txnlens.queries import inputs
from txnlens.sources import files
from txnlens.sources.csv import read_saved_csv
from txnlens.sources.scratch import create_literal_df, new_scratch_path
from txnlens.sources.tables import read_categories, table_path

PERCENTILE_LEVELS = (25, 50, 75, 99)


def volume_over_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the total amount per transaction timestamp."""
    return spending.volume_over_time(inputs.load_payments(spark, tables_dir))


def daily_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the payment count and total amount per calendar day."""
    return spending.daily_volume(inputs.load_payments(spark, tables_dir))


def spending_by_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aggregate spending by day of week, hour and holiday flag."""
    return spending.spending_by_calendar(inputs.load_payments(spark, tables_dir))


def client_total_spending(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the total spending per client."""
    return spending.client_total_spending(inputs.load_payments(spark, tables_dir))


def top_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the top 20 clients by total spending."""
    return spending.top_clients(inputs.load_payments(spark, tables_dir))


def category_spending(
    spark: SparkSession, tables_dir: str, categories_path: str | None = None
) -> DataFrame:
    """Aggregate spending by merchant category; ``categories_path`` overrides the lookup with JSON."""
    categories_df = read_categories(
        spark, categories_path or table_path(tables_dir, "merchant_categories")
    )
    return spending.category_spending(
        inputs.load_payments(spark, tables_dir), categories_df
    )


def amount_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the exact quartiles and 99th percentile of all amounts."""
    value_counts = count_values(inputs.load_payments(spark, tables_dir), ["amount"])
    result = quantiles(
        value_counts, [level / 100 for level in PERCENTILE_LEVELS]
    ).first()
    rows = [
        (level, result["quantiles"][index], result["n"]) if result else (level, None, 0)
        for index, level in enumerate(PERCENTILE_LEVELS)
    ]
    return create_literal_df(
        spark, rows, "percentile_level int, amount double, n bigint"
    )


def amount_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute a histogram of amounts with 50 equal-width bins."""
    distributions = Distributions(inputs.load_payments(spark, tables_dir), ["amount"])
    return distributions.histograms(AMOUNT_BINS).drop("column_name")


def amount_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate the density curve to overlay on the amount histogram."""
    distributions = Distributions(inputs.load_payments(spark, tables_dir), ["amount"])
    return distributions.densities(AMOUNT_BINS).drop("column_name")


def threshold_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the transactions above the 99th percentile of amounts and export them as CSV."""
    return _export_anomalies(
        spark, tables_dir, new_scratch_path(spark, "threshold-anomalies")
    )


def export_threshold_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export ``threshold_anomalies`` as CSV and read it back as a downstream consumer would."""
    path = new_scratch_path(spark, "threshold-anomalies")
    anomalies_df = _export_anomalies(spark, tables_dir, path).drop("threshold")
    if not files.exists(spark, path):
        return anomalies_df
    return read_saved_csv(spark, path, dict(anomalies_df.dtypes))


def client_anomaly_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarize above-threshold payments per client, alongside the client's average spending."""
    payments_df = inputs.load_payments(spark, tables_dir)
    return spending.client_anomaly_summary(
        payments_df, spending.anomaly_threshold(payments_df)
    )


def approx_anomaly_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate the 99th percentile with a quantile sketch and count the amounts above it."""
    return sketches.approx_anomaly_threshold(inputs.load_payments(spark, tables_dir))


def _export_anomalies(spark: SparkSession, tables_dir: str, path: str) -> DataFrame:
    payments_df = parse_currency(inputs.export(spark, tables_dir))
    return export_anomalies(payments_df, spending.anomaly_threshold(payments_df), path)
