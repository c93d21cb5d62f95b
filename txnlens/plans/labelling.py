"""Assign each transaction its best available fraud label and report on verdict quality."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from txnlens.operators.labels import (
    reconcile_labels,
    merge_verdicts,
    summarize_verdicts,
    verdict_quality,
)
from txnlens.session import run_concurrently
from txnlens.sources.label_file import read_json_labels
from txnlens.sources.tables import write_table

log = logging.getLogger(__name__)


def label_transactions(
    transactions: DataFrame, verdicts: DataFrame, output: str
) -> DataFrame:
    """Write ``labelled`` and ``verdict_quality`` under ``output`` and return the labelled rows."""
    summary = summarize_verdicts(verdicts)
    tables = {
        "labelled": merge_verdicts(transactions, summary),
        "verdict_quality": verdict_quality(transactions, summary),
    }
    writes = [
        partial(write_table, table, f"{output}/{name}")
        for name, table in tables.items()
    ]
    labelled, quality = run_concurrently(transactions.sparkSession, writes)
    counts = quality.first()
    if counts["unusable"] or counts["unmatched"]:
        log.warning(
            "Of %d verdicts, %d are unusable and %d match no transaction", *counts[:3]
        )
    return labelled


def import_label_file(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Reconcile the labels in a JSON file, overwrite the table at ``output`` and return it.

    Nothing is written unless the file is a single complete JSON object.
    """
    return write_table(reconcile_labels(read_json_labels(spark, source)), output)
