"""Queries that run each streaming job until all available input files are processed."""

from pyspark.sql import DataFrame, SparkSession

from txnlens import schemas
from txnlens.models.boosting import DEFAULT_CLASSIFIER_SETTINGS, TreeSettings
from txnlens.queries import inputs
from txnlens.sources.scratch import new_scratch_path
from txnlens.sources.tables import table_path
from txnlens.streaming import alerts, cleaning, recent, totals, verdicts
from txnlens.streaming.jobs import read_file_stream
from txnlens.streaming.replay import replay_in_order


def _read_table_stream(
    spark: SparkSession,
    tables_dir: str,
    table_name: str = inputs.TRANSACTIONS,
    schema: schemas.ColumnTypes = schemas.RAW_SCHEMA,
) -> DataFrame:
    # File streams require a directory or a glob. Using a glob also matches single-file tables.
    return read_file_stream(
        spark, table_path(tables_dir, "{" + table_name + "}"), schema
    )


def stream_preprocess(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the processed table by cleaning each file as it arrives."""
    output_path = new_scratch_path(spark, "stream")
    return cleaning.preprocess_job(
        _read_table_stream(spark, tables_dir), output_path
    ).catch_up()


def stream_daily_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute daily totals incrementally from the transaction stream."""
    output_path = new_scratch_path(spark, "stream")
    return totals.daily_volume_job(
        _read_table_stream(spark, tables_dir), output_path
    ).catch_up()


def stream_spending_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute client and merchant statistics incrementally from the transaction stream."""
    output_path = new_scratch_path(spark, "stream")
    return totals.spending_stats_job(
        _read_table_stream(spark, tables_dir), output_path
    ).catch_up()


def stream_rolling_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute a streaming rolling average over each client's seven latest payments."""
    output_path = new_scratch_path(spark, "stream")
    return (
        recent.rolling_average_job(_read_table_stream(spark, tables_dir), output_path)
        .catch_up()
        .drop("recent")
    )


def stream_threshold_alerts(
    spark: SparkSession, tables_dir: str, live_from: str = inputs.LIVE_FROM
) -> DataFrame:
    """Emit one alert per live payment above the 99th percentile of those before ``live_from``."""
    history_df = inputs.export(spark, tables_dir)
    output_path = new_scratch_path(spark, "stream")
    return alerts.alert_job(
        _read_table_stream(spark, tables_dir), output_path, history_df, live_from
    ).catch_up()


def stream_verdict_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Join each payment to the distinct verdicts reported for it within 90 days."""
    verdict_stream = _read_table_stream(
        spark, tables_dir, inputs.VERDICTS, schemas.VERDICT_SCHEMA
    )
    output_path = new_scratch_path(spark, "stream")
    return verdicts.verdict_join_job(
        _read_table_stream(spark, tables_dir), verdict_stream, output_path
    ).catch_up()


def stream_fraud_scoring(
    spark: SparkSession,
    tables_dir: str,
    settings: TreeSettings = DEFAULT_CLASSIFIER_SETTINGS,
    live_from: str = inputs.LIVE_FROM,
) -> DataFrame:
    """Train a model on payments before ``live_from``, then stream and score the rest in date order."""
    model_path = new_scratch_path(spark, "live-model")
    output_path = new_scratch_path(spark, "stream")
    raw_df = inputs.export(spark, tables_dir)
    recent.train_live_model(raw_df, live_from, model_path, settings)
    return replay_in_order(
        raw_df.select("id_x", "date", "client_id_x", "amount"),
        lambda stream: recent.fraud_scoring_job(
            stream, output_path, model_path, live_from
        ),
    )
