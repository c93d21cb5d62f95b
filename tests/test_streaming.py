"""Streaming results match batch results across micro-batches, restarts and crashes."""

from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests import awkward, light
from tests.compare import assert_matches_sql, assert_same_rows, rank_auc
from txnlens import cli
from txnlens.models.boosting import BoostedModel, with_prediction
from txnlens.queries import inputs, streams_sql
from txnlens.schemas import RAW_SCHEMA, VERDICT_SCHEMA
from txnlens.sources import files
from txnlens.sources.csv import write_csv
from txnlens.sources.stored import AppendTable
from txnlens.streaming import alerts, cleaning, recent, totals, verdicts
from txnlens.streaming.jobs import StreamJob, read_file_stream
from txnlens.streaming.replay import MIN_BATCHES, replay_in_order


def write_input_file(input_dir: Path, rows: list[dict], schema=RAW_SCHEMA) -> None:
    input_dir.mkdir(exist_ok=True)
    file_index = len(list(input_dir.iterdir()))
    pq.write_table(
        awkward.to_arrow_table(rows, schema), input_dir / f"{file_index}.parquet"
    )


def crash_after_commit(job: StreamJob, unfinished: str | None = None) -> None:
    """Simulate a crash after a micro-batch is written but before Spark checkpoints it.

    If ``unfinished`` names a table, delete its success marker to simulate a partial write.
    """

    def failing_commit(batch_df, batch_id):
        job.commit(batch_df, batch_id)
        if unfinished:
            Path(
                job.output, unfinished, f"commit={batch_id}", files.SUCCESS_MARKER
            ).unlink()
        raise OSError("power cut")

    with pytest.raises(StreamingQueryException, match="power cut"):
        replace(job, commit=failing_commit).catch_up()


@pytest.mark.parametrize(
    ("make_job", "sql"),
    [
        (cleaning.preprocess_job, streams_sql.STREAM_PREPROCESS),
        (totals.daily_volume_job, streams_sql.STREAM_DAILY_VOLUME),
        (totals.spending_stats_job, streams_sql.STREAM_SPENDING_STATS),
        (recent.rolling_average_job, streams_sql.STREAM_ROLLING_AVERAGE),
    ],
    ids=["preprocess", "daily_volume", "spending_stats", "rolling_average"],
)
def test_stream_matches_sql_across_restarts(
    spark, awkward_tables, tmp_path, make_job, sql
):
    def build_job():
        stream_df = read_file_stream(spark, str(tmp_path / "in"), files_per_batch=1)
        return make_job(stream_df, str(tmp_path / "out"))

    rows = awkward.make_transactions()
    write_input_file(tmp_path / "in", rows[:200])
    build_job().catch_up()
    for chunk in (rows[200:400], [], rows[400:]):
        write_input_file(tmp_path / "in", chunk)
    crash_after_commit(build_job())
    assert_matches_sql(build_job().catch_up().drop("recent"), sql, awkward_tables)


def test_alerts_persist_threshold_and_are_deduplicated(spark, awkward_tables, tmp_path):
    def build_job(history_df):
        stream_df = read_file_stream(spark, str(tmp_path / "in"), files_per_batch=1)
        return alerts.alert_job(
            stream_df, str(tmp_path / "out"), history_df, inputs.LIVE_FROM
        )

    rows = awkward.make_transactions()
    history_df = inputs.export(spark, awkward_tables)
    write_input_file(tmp_path / "in", rows[:300])
    crash_after_commit(build_job(history_df), unfinished="alerts")
    write_input_file(tmp_path / "in", rows[300:])
    write_input_file(tmp_path / "in", rows)
    alerts_df = build_job(history_df.limit(0)).catch_up()
    assert not alerts_df.isEmpty()
    assert_matches_sql(alerts_df, streams_sql.STREAM_THRESHOLD_ALERTS, awkward_tables)


@pytest.mark.usefixtures("as_if_huge")
def test_verdict_join_is_independent_of_arrival_order(spark, awkward_tables, tmp_path):
    def build_job():
        payments_df = read_file_stream(spark, str(tmp_path / "paid"))
        verdicts_df = read_file_stream(spark, str(tmp_path / "judged"), VERDICT_SCHEMA)
        return verdicts.verdict_join_job(
            payments_df, verdicts_df, str(tmp_path / "out")
        )

    def write_inputs(payment_rows, verdict_rows):
        write_input_file(tmp_path / "paid", payment_rows)
        write_input_file(tmp_path / "judged", verdict_rows, VERDICT_SCHEMA)

    payment_rows = awkward.make_transactions()
    verdict_rows = awkward.verdicts()
    write_inputs([], verdict_rows[:200])
    assert build_job().catch_up().isEmpty()
    write_inputs(payment_rows[:300], verdict_rows[100:300])
    crash_after_commit(build_job(), unfinished="matches")
    write_inputs(payment_rows[200:], [])
    build_job().catch_up()
    write_inputs([], verdict_rows)
    assert_matches_sql(
        build_job().catch_up(), streams_sql.STREAM_VERDICT_JOIN, awkward_tables
    )


def test_streaming_scores_match_batch_and_detect_fraud(spark, larger_tables, tmp_path):
    def build_job():
        stream_df = read_file_stream(spark, str(tmp_path / "in"))
        return recent.fraud_scoring_job(
            stream_df, str(tmp_path / "out"), model_path, inputs.LIVE_FROM
        )

    export_df = inputs.export(spark, larger_tables)
    model_path = str(tmp_path / "model")
    recent.train_live_model(
        export_df, inputs.LIVE_FROM, model_path, light.SMALL_TREE_SETTINGS
    )
    rows = export_df.orderBy("date", "id_x").toArrow().to_pylist()
    duplicate_index = max(i for i in range(len(rows) - 1000) if rows[i] == rows[i - 1])
    write_input_file(tmp_path / "in", rows[: len(rows) // 2])
    build_job().catch_up()
    write_input_file(tmp_path / "in", rows[len(rows) // 2 : duplicate_index][::-1])
    crash_after_commit(build_job(), unfinished="scores")
    write_input_file(tmp_path / "in", rows[duplicate_index:])
    streamed_df = build_job().catch_up()

    live_df = recent.compute_live_features(export_df).where(
        inputs.is_live(inputs.LIVE_FROM)
    )
    expected_df = with_prediction(
        BoostedModel.load(spark, model_path).score(live_df, "probability")
    )
    assert_same_rows(streamed_df, expected_df.select(streamed_df.columns))
    labelled_pdf = expected_df.where("target IN (0, 1)").toPandas()
    assert rank_auc(labelled_pdf["target"], labelled_pdf["probability"]) >= 0.75


def test_train_live_model_requires_both_classes(spark, sample_tables, tmp_path):
    non_fraud_df = inputs.export(spark, sample_tables).where("target = 0")
    with pytest.raises(ValueError, match="lack a class"):
        recent.train_live_model(
            non_fraud_df, inputs.LIVE_FROM, str(tmp_path), light.SMALL_TREE_SETTINGS
        )


def test_csv_stream_is_cleaned_and_logs_malformed_times(
    spark, awkward_tables, tmp_path, caplog
):
    write_csv(inputs.export(spark, awkward_tables), str(tmp_path / "in"))
    cli.main(
        [
            "stream-preprocess",
            str(tmp_path / "in"),
            str(tmp_path / "out"),
            "--format",
            "csv",
        ]
    )
    result_df = AppendTable(spark, str(tmp_path / "out" / "processed")).read()
    assert_matches_sql(result_df, streams_sql.STREAM_PREPROCESS, awkward_tables)
    assert "malformed timestamp" in caplog.text


def test_csv_stream_accepts_lf_and_crlf_line_endings(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "unix.csv").write_bytes(b'id_x,memo\n1,"a\r\nb"\n')
    (tmp_path / "in" / "windows.csv").write_bytes(b"id_x,memo\r\n2,c\r\n")
    schema = {"id_x": "bigint", "memo": "string"}
    stream_df = read_file_stream(spark, str(tmp_path / "in"), schema, file_format="csv")
    result_df = cleaning.preprocess_job(stream_df, str(tmp_path / "out")).catch_up()
    assert_same_rows(result_df, [(1, "a\r\nb"), (2, "c")])


def test_out_of_order_files_are_logged_and_replay_matches_batch(
    spark, sample_tables, tmp_path, caplog
):
    def build_job(stream_df, name="replayed"):
        return recent.fraud_scoring_job(
            stream_df, f"{tmp_path}/{name}", model_path, inputs.LIVE_FROM
        )

    inputs.export(spark, sample_tables).repartition(2).write.parquet(f"{tmp_path}/in")
    export_df = spark.read.parquet(f"{tmp_path}/in")
    model_path = f"{tmp_path}/model"
    recent.train_live_model(
        export_df, inputs.LIVE_FROM, model_path, light.SMALL_TREE_SETTINGS
    )
    replayed_df = replay_in_order(export_df, build_job)
    live_df = recent.compute_live_features(export_df).where(
        inputs.is_live(inputs.LIVE_FROM)
    )
    expected_df = with_prediction(
        BoostedModel.load(spark, model_path).score(live_df, "probability")
    )
    assert_same_rows(replayed_df, expected_df.select(replayed_df.columns))
    assert len(list((tmp_path / "replayed" / "scores").glob("commit=*"))) == MIN_BATCHES
    assert "out of date order" not in caplog.text
    build_job(
        read_file_stream(spark, f"{tmp_path}/in", files_per_batch=1), "unsorted"
    ).catch_up()
    assert "out of date order" in caplog.text
