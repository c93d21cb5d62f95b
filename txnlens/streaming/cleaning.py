"""Streaming preprocessing of incoming transaction files."""

from pyspark.sql import DataFrame

from txnlens.operators.cleaning import check_values
from txnlens.plans.preprocess import preprocess
from txnlens.sources.stored import AppendTable
from txnlens.streaming.jobs import StreamJob


def preprocess_job(
    stream_df: DataFrame, output: str, strict: bool = False
) -> StreamJob:
    """Build a job that cleans incoming rows as the batch job does and appends them to ``processed``.

    Malformed timestamps are reported per micro-batch, or fail the stream if ``strict`` is set.
    """
    table = AppendTable(
        stream_df.sparkSession, f"{output}/processed", preprocess(stream_df).schema
    )

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        if "timestamp" in batch_df.columns:
            check_values(batch_df, "timestamp", strict=strict)
        table.append(preprocess(batch_df), batch_id)

    return StreamJob(stream_df, output, table, commit_batch)
