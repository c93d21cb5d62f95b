"""Fraud labels: from the export, from analysts' verdicts, or as a random placeholder."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnlens.functions.draws import DEFAULT_SEED, random_fraction
from txnlens.functions.money import money_sum
from txnlens.operators.joins import lookup_join
from txnlens.schemas import VERDICT_SCHEMA, require_columns
from txnlens.sources.scratch import materialize

LABEL = "is_fraud"
PLACEHOLDER_RATE = 0.05


def verdict_label(verdict: Column) -> Column:
    """Map ``yes`` to 1 and ``no`` to 0, ignoring ASCII case and surrounding spaces; else null."""
    return F.when(verdict.rlike(r"(?i)\A *yes *\z"), 1).when(
        verdict.rlike(r"(?i)\A *no *\z"), 0
    )


def export_label() -> Column:
    """Return the export's ``target`` where it is 0 or 1, else null."""
    return F.when(F.col("target").isin(0, 1), F.col("target").cast("int"))


def add_target_label(df: DataFrame) -> DataFrame:
    """Add ``is_fraud``: 1 where ``target`` is 1, and 0 for every other row."""
    require_columns(df, ["target"], "Labelling from the export")
    return df.withColumn(LABEL, F.col("target").eqNullSafe(1).cast("int"))


def add_placeholder_label(
    df: DataFrame, rate: float = PLACEHOLDER_RATE, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add a placeholder ``is_fraud`` with no signal; it depends only on ``id_x`` and the seed."""
    random_value = random_fraction(
        F.col("id_x").cast("bigint"), "placeholder label", seed
    )
    return df.withColumn(LABEL, (random_value < rate).cast("int"))


def summarize_verdicts(verdicts: DataFrame) -> DataFrame:
    """Materialize one row per ``id_x`` with its final ``verdict``, if any, and verdict counts.

    The latest usable verdict is final. A null timestamp counts as oldest; ties resolve to fraud.
    """
    require_columns(verdicts, VERDICT_SCHEMA, "Merging verdicts")
    label = F.col(LABEL)
    reported_at = F.col("reported_at")
    last_yes_at, last_no_at = (
        F.max(F.when(label == value, reported_at)) for value in (1, 0)
    )
    latest_is_no = last_no_at.isNotNull() & (
        last_yes_at.isNull() | (last_yes_at < last_no_at)
    )
    summary = (
        verdicts.withColumn(LABEL, verdict_label(F.col("verdict")))
        .groupBy(F.col("transaction_id").alias("id_x"))
        .agg(
            F.when(latest_is_no, 0).otherwise(F.max(label)).alias("verdict"),
            F.count("*").alias("given"),
            F.count(label).alias("usable"),
        )
    )
    return materialize(summary, "verdicts")


def merge_verdicts(transactions: DataFrame, summary: DataFrame) -> DataFrame:
    """Add ``is_fraud`` and its ``label_source``, by priority: ``verdict``, ``export``, ``none``."""
    verdict = F.col("_verdict")
    final_verdicts = summary.where(F.col("verdict").isNotNull()).select(
        "id_x", F.col("verdict").alias("_verdict")
    )
    fallback_label = (
        export_label() if "target" in transactions.columns else F.lit(None).cast("int")
    )
    source = (
        F.when(verdict.isNotNull(), "verdict")
        .when(fallback_label.isNotNull(), "export")
        .otherwise("none")
    )
    return (
        lookup_join(transactions, final_verdicts, ["id_x"])
        .withColumns(
            {LABEL: F.coalesce(verdict, fallback_label), "label_source": source}
        )
        .drop("_verdict")
    )


def verdict_quality(transactions: DataFrame, summary: DataFrame) -> DataFrame:
    """Return one row of counts: ``verdicts``, ``unusable``, ``unmatched`` and ``usable_matched``.

    Only the ids of transactions that have a verdict are shuffled.
    """
    reviewed = lookup_join(
        transactions.select("id_x"), summary.select("id_x"), ["id_x"], "left_semi"
    )
    matched_ids = reviewed.distinct().withColumn("known", F.lit(True))
    counts = summary.join(matched_ids, "id_x", "left").agg(
        F.sum("given").alias("verdicts"),
        F.sum(F.col("given") - F.col("usable")).alias("unusable"),
        F.sum(F.when(F.col("known").isNull(), F.col("given"))).alias("unmatched"),
        F.sum(F.when(F.col("known"), F.col("usable"))).alias("usable_matched"),
    )
    return counts.fillna(0)


def reconcile_labels(verdicts: DataFrame) -> DataFrame:
    """Aggregate undated verdicts per ``id_x`` into ``is_fraud``, ``status`` and ``entries``.

    The status is ``labelled`` if the usable verdicts agree, ``conflict`` if they do not, and
    ``unusable`` if there are none. ``is_fraud`` is null unless the status is ``labelled``.
    """
    min_label, max_label = F.min(LABEL), F.max(LABEL)
    status = (
        F.when(min_label == max_label, "labelled")
        .when(min_label < max_label, "conflict")
        .otherwise("unusable")
    )
    return (
        verdicts.withColumn(LABEL, verdict_label(F.col("verdict")))
        .groupBy("id_x")
        .agg(F.when(min_label == max_label, min_label), status, F.count("*"))
        .toDF("id_x", LABEL, "status", "entries")
    )


def merchant_fraud_rates(labelled: DataFrame) -> DataFrame:
    """Compute each merchant's fraud rate over its labelled payments, and its total fraud amount."""
    is_fraud = F.col(LABEL) == 1
    return (
        labelled.where(F.col("merchant_id").isNotNull())
        .groupBy("merchant_id")
        .agg(
            F.count("*").alias("transactions"),
            F.count(LABEL).alias("labelled"),
            F.count_if(is_fraud).alias("frauds"),
            F.avg(LABEL).alias("fraud_rate"),
            money_sum(F.when(is_fraud, F.col("amount"))).alias("fraud_amount"),
        )
    )
