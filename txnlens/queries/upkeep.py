"""Queries for late-arriving transaction data: amendments and fraud verdicts."""

from pyspark.sql import DataFrame, SparkSession

from txnlens.operators import labels
from txnlens.plans import amendments
from txnlens.plans.labelling import label_transactions
from txnlens.queries import inputs
from txnlens.sources.scratch import new_scratch_path
from txnlens.sources.tables import read_table

AMENDMENT_BATCHES = 2


def upsert_amendments(
    spark: SparkSession, tables_dir: str, num_batches: int = AMENDMENT_BATCHES
) -> DataFrame:
    """Upsert all amendments in batches and return the updated transaction table."""
    table = amendments.open_transaction_table(spark, new_scratch_path(spark, "ledger"))
    amendments.initialize_transactions(table, inputs.export(spark, tables_dir))
    amendments.merge_backlog(
        table, read_table(spark, tables_dir, "amendments"), num_batches
    )
    return table.read().drop("amended_at")


def refresh_spending_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return stored client and merchant statistics, refreshed for keys affected by amendments."""
    amendments_df = read_table(spark, tables_dir, "amendments")
    return amendments.run(
        inputs.export(spark, tables_dir),
        amendments_df,
        new_scratch_path(spark, "ledger"),
    )


def merge_fraud_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label each transaction with its latest fraud verdict, falling back to the export's label."""
    raw_df = inputs.export(spark, tables_dir)
    verdicts_df = read_table(spark, tables_dir, inputs.VERDICTS)
    labelled_df = label_transactions(
        raw_df, verdicts_df, new_scratch_path(spark, "labels")
    )
    return labelled_df.select("id_x", labels.LABEL, "label_source")


def verdict_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many verdicts cannot become labels, because they are unusable or match no transaction."""
    summary_df = labels.summarize_verdicts(
        read_table(spark, tables_dir, inputs.VERDICTS)
    )
    return labels.verdict_quality(inputs.export(spark, tables_dir), summary_df)


def merchant_fraud_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each merchant's fraud rate and fraudulent amount from the merged labels."""
    summary_df = labels.summarize_verdicts(
        read_table(spark, tables_dir, inputs.VERDICTS)
    )
    labelled_df = labels.merge_verdicts(
        inputs.load_payments(spark, tables_dir), summary_df
    )
    return labels.merchant_fraud_rates(labelled_df)


def placeholder_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Generate deterministic placeholder labels (5% positive) as a negative control for models."""
    return labels.add_placeholder_label(inputs.export(spark, tables_dir).select("id_x"))
