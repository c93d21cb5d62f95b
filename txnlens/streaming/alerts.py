"""Streaming alerts for payments above an anomaly threshold computed from historical data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnlens.functions.calendar import timestamp_ntz_literal
from txnlens.operators.cleaning import parse_payments
from txnlens.operators.spending import filter_above_threshold, anomaly_threshold
from txnlens.sources import files
from txnlens.sources.scratch import materialize
from txnlens.sources.stored import AppendTable
from txnlens.streaming.jobs import StreamJob
from txnlens.streaming.repeats import StreamDeduplicator


def load_or_compute_threshold(
    history_df: DataFrame, live_from: str, output: str
) -> float | None:
    """Return the 99th percentile of amounts dated before ``live_from``, computed on first use only.

    The threshold is persisted, so a restarted stream reuses it even if the history has grown.
    """
    spark = history_df.sparkSession
    path = f"{output}/threshold.json"
    state = files.read_json(spark, path)
    if state is None:
        baseline_df = parse_payments(history_df).where(
            F.col("transaction_date") < timestamp_ntz_literal(live_from)
        )
        state = {
            "threshold": anomaly_threshold(baseline_df),
            "amounts_before": live_from,
        }
        files.write_json(spark, path, state)
    return state["threshold"]


def alert_job(
    stream_df: DataFrame, output: str, history_df: DataFrame, live_from: str
) -> StreamJob:
    """Build a job that appends payments above the saved threshold to ``alerts``, from ``live_from`` on.

    Alerts are deduplicated by payment ID, no matter how late a duplicate arrives.
    """
    live_df = parse_payments(stream_df).where(
        F.col("transaction_date") >= timestamp_ntz_literal(live_from)
    )
    anomalies_df = filter_above_threshold(
        live_df, load_or_compute_threshold(history_df, live_from, output)
    ).select("id_x", "transaction_date", "client_id_x", "amount", "threshold")
    table = AppendTable(stream_df.sparkSession, f"{output}/alerts", anomalies_df.schema)
    deduplicator = StreamDeduplicator(
        anomalies_df, f"{output}/raised", ["id_x"], "transaction_date"
    )

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        alerts_df, _ = deduplicator.add(
            materialize(batch_df.dropDuplicates(["id_x"]), "alerts"), batch_id
        )
        table.append(alerts_df, batch_id)

    return StreamJob(anomalies_df, output, table, commit_batch)
