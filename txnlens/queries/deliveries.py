"""Queries for ingesting and validating delivered CSV files, and exporting a table as CSV."""

from pyspark.sql import DataFrame, SparkSession

from txnlens.plans.ingest import load_lines
from txnlens.queries import inputs
from txnlens.schemas import RAW_SCHEMA
from txnlens.sources import deliveries
from txnlens.sources.csv import write_and_reload_csv
from txnlens.sources.scratch import new_scratch_path
from txnlens.sources.tables import read_table

LINES_TABLE = "csv_lines"


def csv_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the accepted lines from all delivered files as one typed transaction table."""
    return load_lines(
        read_table(spark, tables_dir, LINES_TABLE), new_scratch_path(spark, "load")
    ).accepted


def csv_rejected_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the quarantined lines from all delivered files, with their rejection reasons."""
    return load_lines(
        read_table(spark, tables_dir, LINES_TABLE), new_scratch_path(spark, "load")
    ).quarantine


def csv_line_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the accepted, rejected and empty lines in each delivered file."""
    lines = read_table(spark, tables_dir, LINES_TABLE)
    return deliveries.line_counts(lines, deliveries.validate_lines(lines, RAW_SCHEMA))


def csv_infer_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Infer each delivered file's schema from all of its values."""
    return deliveries.infer_file_schemas(read_table(spark, tables_dir, LINES_TABLE))


def csv_required_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report whether each analysis would run, be skipped or fail, given each file's columns."""
    return deliveries.check_required_columns(read_table(spark, tables_dir, LINES_TABLE))


def csv_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the export as CSV and read it back."""
    return write_and_reload_csv(
        inputs.export(spark, tables_dir), new_scratch_path(spark, "round-trip")
    )
