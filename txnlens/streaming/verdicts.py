"""Join a stream of payments with a stream of fraud verdicts.

Matching rows can arrive months apart and in either order, so no watermark could safely expire
the state of a stream-stream join. Both sides are persisted to tables instead, and each batch
joins only its new rows against the relevant month partitions.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnlens.operators.cleaning import parse_payments
from txnlens.operators.joins import lookup_join
from txnlens.operators.labels import LABEL, verdict_label
from txnlens.session import run_concurrently
from txnlens.sources.scratch import materialize
from txnlens.sources.stored import AppendTable
from txnlens.streaming.jobs import StreamJob
from txnlens.streaming.repeats import StreamDeduplicator

VERDICT_WINDOW_DAYS = 90

_MIN_DAYS_PER_MONTH = 28
_PAYMENT_COLUMNS = ["id_x", "transaction_date", "client_id_x", "amount"]
_VERDICT_COLUMNS = ["id_x", "reported_at", LABEL]


def verdict_join_job(
    transactions_df: DataFrame,
    verdicts_df: DataFrame,
    output: str,
    window_days: int = VERDICT_WINDOW_DAYS,
) -> StreamJob:
    """Build a job that appends distinct, valid verdicts within ``window_days`` of payment to ``matches``."""
    spark = transactions_df.sparkSession
    payments_df = (
        parse_payments(transactions_df)
        .select(_PAYMENT_COLUMNS)
        .dropna(subset="transaction_date")
    )
    valid_verdicts_df = verdicts_df.select(
        F.col("transaction_id").alias("id_x"),
        "reported_at",
        verdict_label(F.col("verdict")).alias(LABEL),
    ).dropna()
    combined_df = valid_verdicts_df.unionByName(payments_df, allowMissingColumns=True)
    payment_store = StreamDeduplicator(
        payments_df, f"{output}/payments", ["id_x"], "transaction_date"
    )
    verdict_store = StreamDeduplicator(
        valid_verdicts_df, f"{output}/verdicts", _VERDICT_COLUMNS, "reported_at"
    )
    matches_table = AppendTable(spark, f"{output}/matches", combined_df.schema)
    paid_at = F.col("transaction_date")
    reported_at = F.col("reported_at")
    month_offsets = range(math.ceil(window_days / _MIN_DAYS_PER_MONTH) + 1)

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        deduped_df = materialize(batch_df.distinct(), "arrived")
        (new_payments_df, payment_months), (new_verdicts_df, verdict_months) = (
            run_concurrently(
                spark,
                [
                    lambda: payment_store.add(
                        deduped_df.where(paid_at.isNotNull()).select(_PAYMENT_COLUMNS),
                        batch_id,
                    ),
                    lambda: verdict_store.add(
                        deduped_df.where(reported_at.isNotNull()).select(
                            _VERDICT_COLUMNS
                        ),
                        batch_id,
                    ),
                ],
            )
        )
        candidate_verdicts_df = verdict_store.read(
            batch_id,
            {month + offset for month in payment_months for offset in month_offsets},
        )
        prior_payments_df = payment_store.read(
            batch_id - 1,
            {month - offset for month in verdict_months for offset in month_offsets},
        )
        matched_payments_df = lookup_join(
            prior_payments_df,
            new_verdicts_df.select("id_x").distinct(),
            ["id_x"],
            "left_semi",
        )
        joined_df = lookup_join(
            candidate_verdicts_df, new_payments_df, ["id_x"], "inner"
        ).unionByName(
            lookup_join(
                new_verdicts_df,
                materialize(matched_payments_df, "judged"),
                ["id_x"],
                "inner",
            )
        )
        is_within_window = reported_at.between(
            paid_at, paid_at + F.make_dt_interval(F.lit(window_days))
        )
        matches_table.append(
            joined_df.where(is_within_window).select(combined_df.columns), batch_id
        )

    return StreamJob(combined_df, output, matches_table, commit_batch)
