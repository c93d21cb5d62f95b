"""Queries for export completeness and the individual cleaning steps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnlens.operators import cleaning, profiling
from txnlens.queries import inputs


def null_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count missing values per column of the raw export."""
    return profiling.null_counts(inputs.export(spark, tables_dir))


def fill_missing_zero(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fill the export's missing values with zero, except in the two time columns."""
    return cleaning.fill_missing_zero(inputs.export(spark, tables_dir))


def drop_incomplete_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the export rows that have no missing values."""
    return cleaning.drop_incomplete_rows(inputs.export(spark, tables_dir))


def parse_currency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each row's raw currency string and parsed amount."""
    raw_df = inputs.export(spark, tables_dir).withColumn("amount_text", F.col("amount"))
    return cleaning.parse_currency(raw_df).select("id_x", "amount_text", "amount")


def invalid_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the count of unparseable amounts, with the first five as examples."""
    return cleaning.find_invalid_amounts(inputs.export(spark, tables_dir))


def keep_numeric_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return rows whose amount is a plain number without a currency symbol."""
    return cleaning.keep_numeric_rows(inputs.export(spark, tables_dir))


def parse_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse each row's purchase and booking times; missing or malformed values become null."""
    raw_df = inputs.export(spark, tables_dir).select("id_x", "date", "timestamp")
    return cleaning.parse_timestamp(
        cleaning.parse_timestamp(raw_df, "date"), "timestamp"
    )


def require_transaction_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the export with the required ``date`` column renamed to ``transaction_date``."""
    return cleaning.require_transaction_date(inputs.export(spark, tables_dir))


def sort_by_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sort the export by parsed booking time, nulls last."""
    parsed_df = cleaning.parse_timestamp(inputs.export(spark, tables_dir), "timestamp")
    return cleaning.sort_by_timestamp(parsed_df)


def select_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Select the numeric columns of the feature table."""
    return cleaning.select_by_type(inputs.load_featured(spark, tables_dir), "number")
