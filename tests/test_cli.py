"""Tests that CLI commands run their jobs. The five stage commands are covered by the job tests."""

import pytest

from tests import awkward, light
from tests.compare import assert_matches_sql, assert_same_rows
from txnlens import cli
from txnlens.queries import inputs, streams_sql, upkeep_sql
from txnlens.sources.stored import AppendTable, KeyedTable
from txnlens.sources.tables import table_path
from txnlens.streaming import recent


@pytest.fixture
def run(spark, awkward_tables, tmp_path):
    def run_command(name, *options):
        cli.main(
            [
                name,
                table_path(awkward_tables, inputs.TRANSACTIONS),
                str(tmp_path),
                *options,
            ]
        )

    return run_command


def test_every_command_takes_input_and_output_arguments(capsys):
    for command in cli.COMMANDS:
        with pytest.raises(SystemExit):
            cli.main([command, "--help"])
        assert "input output" in " ".join(capsys.readouterr().out.split())


def test_ingest_prints_per_file_counts(spark, tmp_path, capsys):
    (tmp_path / "plain.csv").write_text("\n".join(awkward.CSV_FILES["plain.csv"]))
    cli.main(["ingest", str(tmp_path / "plain.csv"), str(tmp_path / "out")])
    assert "plain.csv" in capsys.readouterr().out


def test_label(spark, run, awkward_tables, tmp_path):
    run("label", "--verdicts", table_path(awkward_tables, inputs.VERDICTS))
    labelled_df = spark.read.parquet(f"{tmp_path}/labelled").select(
        "id_x", "is_fraud", "label_source"
    )
    assert_matches_sql(labelled_df, upkeep_sql.MERGE_FRAUD_VERDICTS, awkward_tables)


def test_subset_scores_match_full_export_scores(spark, run, awkward_tables, tmp_path):
    def run_scoring(df, name):
        output_path = f"{tmp_path}/{name}"
        df.write.parquet(f"{output_path}.parquet")
        cli.main(
            ["score", f"{output_path}.parquet", output_path, "--model", str(tmp_path)]
        )
        return spark.read.parquet(output_path)

    run(
        "train",
        "--verdicts",
        table_path(awkward_tables, inputs.VERDICTS),
        "--trees",
        "3",
    )
    export_df = inputs.export(spark, awkward_tables)
    subset_scores_df = run_scoring(export_df.where("id_x % 7 = 0"), "some")
    assert not subset_scores_df.isEmpty()
    assert_same_rows(
        subset_scores_df, run_scoring(export_df, "all").where("id_x % 7 = 0")
    )


def test_train_excludes_unlabelled_rows(spark, sample_tables, tmp_path):
    export_path = f"{tmp_path}/export.parquet"
    verdicts_path = f"{tmp_path}/verdicts.parquet"
    inputs.export(spark, sample_tables).where(
        "target = 1 OR target IS NULL"
    ).write.parquet(export_path)
    spark.read.parquet(table_path(sample_tables, inputs.VERDICTS)).limit(
        0
    ).write.parquet(verdicts_path)
    with pytest.raises(ValueError, match="none has label 0"):
        cli.main(
            ["train", export_path, f"{tmp_path}/model", "--verdicts", verdicts_path]
        )


def test_tune_prints_trials(spark, sample_tables, tmp_path, capsys):
    cli.main(
        [
            "tune",
            inputs.write_featured_csv(spark, sample_tables),
            str(tmp_path),
            "--trees",
            "2",
        ]
    )
    assert capsys.readouterr().out.count("|true") == 1


@pytest.mark.parametrize(
    ("command", "folder", "keys", "sql"),
    [
        (
            "daily-volume",
            "totals",
            ["transaction_day"],
            streams_sql.STREAM_DAILY_VOLUME,
        ),
        (
            "spending-stats",
            "totals",
            ["entity", "entity_id"],
            streams_sql.STREAM_SPENDING_STATS,
        ),
        (
            "rolling-average",
            "clients",
            ["client_id_x"],
            streams_sql.STREAM_ROLLING_AVERAGE,
        ),
    ],
    ids=["daily-volume", "spending-stats", "rolling-average"],
)
def test_streaming_output_is_readable_as_keyed_table(
    spark, run, awkward_tables, tmp_path, command, folder, keys, sql
):
    run(f"stream-{command}", "--files-per-batch", "2")
    output_df = KeyedTable(spark, f"{tmp_path}/{folder}", keys).read()
    assert_matches_sql(output_df.drop("recent"), sql, awkward_tables)


def test_stream_alerts(spark, run, awkward_tables, tmp_path):
    history_path = table_path(awkward_tables, inputs.TRANSACTIONS)
    run("stream-alerts", "--history", history_path, "--live-from", inputs.LIVE_FROM)
    alerts_df = AppendTable(spark, f"{tmp_path}/alerts").read()
    assert_matches_sql(alerts_df, streams_sql.STREAM_THRESHOLD_ALERTS, awkward_tables)


def test_stream_verdicts(spark, run, awkward_tables, tmp_path):
    run("stream-verdicts", "--verdicts", table_path(awkward_tables, inputs.VERDICTS))
    matches_df = AppendTable(spark, f"{tmp_path}/matches").read()
    assert_matches_sql(matches_df, streams_sql.STREAM_VERDICT_JOIN, awkward_tables)


def test_stream_scores(spark, run, awkward_tables, tmp_path):
    export_df = inputs.export(spark, awkward_tables)
    recent.train_live_model(
        export_df, inputs.LIVE_FROM, f"{tmp_path}/model", light.SMALL_TREE_SETTINGS
    )
    run(
        "stream-scores", "--model", f"{tmp_path}/model", "--live-from", inputs.LIVE_FROM
    )
    live_df = recent.get_valid_payments(export_df).where(
        inputs.is_live(inputs.LIVE_FROM)
    )
    assert AppendTable(spark, f"{tmp_path}/scores").read().count() == live_df.count()
