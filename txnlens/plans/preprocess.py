"""Preprocessing job: fill the merged export's missing values, parse booking times, sort and save."""

from pyspark.sql import DataFrame, SparkSession

from txnlens.operators.cleaning import (
    check_values,
    fill_missing_zero,
    parse_timestamp,
    sort_by_timestamp,
)
from txnlens.schemas import RAW_SCHEMA, PROCESSED_SCHEMA
from txnlens.sources.csv import read_csv, read_saved_csv, write_and_reload_csv
from txnlens.sources.scratch import materialize
from txnlens.sources.tables import is_table_path


def preprocess(export: DataFrame) -> DataFrame:
    """Fill missing values with zero and parse ``timestamp``, for batch or streaming input."""
    filled = fill_missing_zero(export)
    return (
        parse_timestamp(filled, "timestamp")
        if "timestamp" in filled.columns
        else filled
    )


def read_export(
    spark: SparkSession, source: str, *, infer: bool = False, multiline: bool = True
) -> DataFrame:
    """Read the merged export: Parquet if the path ends in ``.parquet``, else CSV with a header.

    CSV input uses the declared schema, or an inferred one if ``infer`` is set.
    """
    if is_table_path(source):
        return spark.read.parquet(source)
    return read_csv(
        spark, source, None if infer else RAW_SCHEMA, infer=infer, multiline=multiline
    )


def read_processed(spark: SparkSession, source: str) -> DataFrame:
    """Read this job's CSV output and materialize it so that it is parsed only once."""
    return materialize(read_saved_csv(spark, source, PROCESSED_SCHEMA), "processed")


def run(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    infer: bool = False,
    multiline: bool = True,
    strict: bool = False,
    gzip: bool = False,
) -> DataFrame:
    """Preprocess the export, sort by timestamp, overwrite ``output`` as CSV and return the result.

    Unknown columns pass through. Malformed timestamps are reported and set to null or, if
    ``strict``, fail the job before anything is written. ``gzip`` compresses the output files.
    """
    export = read_export(spark, source, infer=infer, multiline=multiline)
    if not is_table_path(source):
        # Materialize to parse the CSV only once. This also lets the output overwrite the input.
        export = materialize(export, "export")
    has_timestamp = "timestamp" in export.columns
    row_count = (
        check_values(export, "timestamp", strict=strict) if has_timestamp else None
    )
    return write_and_reload_csv(
        sort_by_timestamp(preprocess(export), rows=row_count), output, gzip=gzip
    )
