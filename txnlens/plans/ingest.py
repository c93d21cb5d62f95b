"""Ingest delivered CSV files into one typed table, quarantining invalid lines."""

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from txnlens.schemas import RAW_SCHEMA, ColumnTypes
from txnlens.session import run_concurrently
from txnlens.sources import deliveries
from txnlens.sources.scratch import materialize
from txnlens.sources.tables import write_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadResult:
    """The three tables written when a delivery is loaded."""

    accepted: DataFrame
    quarantine: DataFrame
    line_counts: DataFrame


def load_lines(
    lines: DataFrame, output: str, schema: ColumnTypes = RAW_SCHEMA
) -> LoadResult:
    """Parse raw CSV lines once and write the three ``LoadResult`` tables under ``output``."""
    validated = materialize(deliveries.validate_lines(lines, schema), "checked-lines")
    tables = {
        "accepted.parquet": deliveries.get_accepted_rows(validated),
        "quarantine.parquet": deliveries.get_rejected_lines(validated),
        "line_counts.parquet": deliveries.line_counts(lines, validated),
    }
    writes = [
        partial(write_table, table, f"{output}/{name}")
        for name, table in tables.items()
    ]
    result = LoadResult(*run_concurrently(lines.sparkSession, writes))
    totals = result.line_counts.drop("data_lines").groupBy().sum().fillna(0).first()
    log.info("Loaded %d lines, quarantined %d and skipped %d empty ones", *totals)
    return result


def run(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Load a directory of CSV files with headers and return the line counts per file."""
    return load_lines(deliveries.read_lines(spark, source), output).line_counts
