"""Test batch job side effects: output files, warnings and failures."""

import csv
from pathlib import Path

import pytest

from tests.compare import assert_same_rows, to_tuples
from txnlens import cli
from txnlens.operators.enrichment import SpendingProfile
from txnlens.plans import features, labelling, preprocess
from txnlens.plans.model_features import read_model_features
from txnlens.schemas import FEATURE_TYPES, VERDICT_SCHEMA, to_ddl
from txnlens.sources.csv import read_saved_csv
from txnlens.sources.scratch import create_literal_df
from txnlens.sources.tables import table_path

# Synthetic data with one malformed value each in amount, date and timestamp.
EXPORT_CSV = """\
id_x,date,client_id_x,merchant_id,amount,timestamp,till.no,tip
1,2023-12-24 23:00:00,10,7,$10.00,2023-12-26 00:00:00,007,1.5
2,2023-12-25 01:00:00,10,30,"$1,130.00",2023-12-25 02:00:00,A-1,2
3,someday,9.0,7,(3.00),later,,
4,2024-01-03 00:00:00,,NA,,,008,0.5
"""


def write_export(directory: Path, content: str = EXPORT_CSV) -> str:
    (directory / "export.csv").write_text(content)
    return str(directory / "export.csv")


def run_preprocessing(spark, directory: Path, content: str = EXPORT_CSV) -> str:
    preprocess.run(
        spark, write_export(directory, content), str(directory / "processed")
    )
    return str(directory / "processed")


def read_csv_records(directory: Path) -> list[dict]:
    """Read the records from all CSV part files in a directory, in file name order."""
    records = []
    for part_file in sorted(directory.glob("*.csv")):
        with part_file.open(newline="", encoding="utf-8") as f:
            records += csv.DictReader(f)
    return records


def list_subdirectories(parent: Path) -> set[str]:
    return {path.name for path in parent.iterdir() if path.is_dir()}


@pytest.mark.usefixtures("as_if_huge")
def test_preprocessing_sorts_by_timestamp_and_is_idempotent(
    spark, awkward_tables, tmp_path
):
    output_dir = tmp_path / "processed"
    preprocess.run(
        spark, table_path(awkward_tables, "merged_transactions"), str(output_dir)
    )
    records = read_csv_records(output_dir)
    assert len(list(output_dir.glob("*.csv"))) > 1
    sort_keys = [
        (not row["timestamp"], row["timestamp"], int(row["id_x"])) for row in records
    ]
    assert sort_keys == sorted(sort_keys)
    preprocess.run(spark, str(output_dir), str(output_dir))
    assert read_csv_records(output_dir) == records


def test_preprocessing_preserves_unknown_columns_and_logs_malformed_timestamps(
    spark, tmp_path, caplog
):
    cli.main(["preprocess", write_export(tmp_path), str(tmp_path / "out")])
    actual = [
        (row["id_x"], row["client_id_x"], row["till.no"])
        for row in read_csv_records(tmp_path / "out")
    ]
    assert actual == [
        ("2", "10", "A-1"),
        ("1", "10", "007"),
        ("3", "9", "0"),
        ("4", "0", "008"),
    ]
    assert "1 rows have a malformed timestamp, such as 'later'" in caplog.text


def test_preprocessing_supports_schema_inference(spark, tmp_path):
    processed_df = preprocess.run(
        spark, write_export(tmp_path), str(tmp_path / "out"), infer=True
    )
    assert dict(processed_df.dtypes).items() >= {
        ("tip", "double"),
        ("timestamp", "timestamp_ntz"),
    }
    features_df = features.run(spark, str(tmp_path / "out"), str(tmp_path / "featured"))
    assert_same_rows(
        features_df.select("id_x", "client_id_x"), [(1, 10), (2, 10), (3, 9), (4, 0)]
    )


def test_preprocessing_warns_on_missing_timestamp_column(spark, tmp_path, caplog):
    assert (
        len(
            read_csv_records(
                Path(run_preprocessing(spark, tmp_path, "id_x,amount\n2,\n1,5\n"))
            )
        )
        == 2
    )
    assert "no timestamp column" in caplog.text


def test_strict_jobs_fail_before_writing(spark, tmp_path):
    with pytest.raises(ValueError, match="malformed timestamp"):
        preprocess.run(
            spark, write_export(tmp_path), str(tmp_path / "out"), strict=True
        )
    with pytest.raises(ValueError, match="malformed date"):
        features.run(
            spark,
            run_preprocessing(spark, tmp_path),
            str(tmp_path / "out"),
            strict=True,
        )
    assert not (tmp_path / "out").exists()


def test_features_job_preserves_unknown_columns_and_logs_malformed_values(
    spark, tmp_path, caplog
):
    cli.main(["features", run_preprocessing(spark, tmp_path), str(tmp_path / "out")])
    rows_by_id = {row["id_x"]: row for row in read_csv_records(tmp_path / "out")}
    assert list(rows_by_id["1"])[6:] == ["till.no", "tip", *FEATURE_TYPES]
    assert (rows_by_id["1"]["till.no"], rows_by_id["1"]["avg_spending"]) == (
        "007",
        "570.0",
    )
    assert "'(3.00)' (id 3)" in caplog.text
    assert "malformed date, such as 'someday'" in caplog.text


def test_job_errors_list_missing_columns(spark, tmp_path):
    input_path = run_preprocessing(spark, tmp_path, "id_x,amount,client_id_x\n1,5,2\n")
    with pytest.raises(ValueError, match="lacks: date, merchant_id"):
        features.run(spark, input_path, str(tmp_path / "out"))
    with pytest.raises(ValueError, match="lacks: transaction_date"):
        read_model_features(spark, input_path)
    assert not (tmp_path / "out").exists()


def test_spending_report_writes_chart_data_and_anomalies(spark, tmp_path):
    cli.main(
        ["spending-report", run_preprocessing(spark, tmp_path), str(tmp_path / "out")]
    )
    charts = {"volume", "histogram", "density", "top_clients"}
    assert list_subdirectories(tmp_path / "out") == charts | {
        "summary",
        "threshold_anomalies",
    }
    (anomaly,) = read_csv_records(tmp_path / "out" / "threshold_anomalies")
    assert ",".join(anomaly) == EXPORT_CSV.splitlines()[0]
    assert (anomaly["id_x"], anomaly["amount"]) == ("2", "1130.0")


def test_encode_ids_saves_codes_assigned_in_numeric_order(spark, tmp_path):
    ids_df = create_literal_df(
        spark, [(10, 5), (9, None), (10, 5)], "client_id_x long, merchant_id long"
    )
    encoded_df = features.encode_ids(ids_df, str(tmp_path))
    assert_same_rows(encoded_df, [(10, 5, 1, 0), (9, None, 0, -1), (10, 5, 1, 0)])
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "client_codes")), [(9, 0), (10, 1)]
    )
    assert_same_rows(spark.read.parquet(str(tmp_path / "merchant_codes")), [(5, 0)])


def test_loading_partially_written_profile_fails(spark, tmp_path):
    (tmp_path / "amount_scale.json").write_text('{"mean": 1')
    with pytest.raises(FileNotFoundError):
        SpendingProfile.load(spark, str(tmp_path))


def test_labelling_preserves_columns_and_logs_unmatched_verdicts(
    spark, tmp_path, caplog
):
    verdict_rows = [
        (1, " YES ", None),
        (1, "unsure", None),
        (99, "no", None),
        (99, None, None),
    ]
    verdicts_df = create_literal_df(spark, verdict_rows, to_ddl(VERDICT_SCHEMA))
    export_df = read_saved_csv(
        spark, run_preprocessing(spark, tmp_path), {"id_x": "bigint"}
    )
    labelled_df = labelling.label_transactions(
        export_df, verdicts_df, str(tmp_path / "out")
    )
    assert labelled_df.columns == [*export_df.columns, "is_fraud", "label_source"]
    assert to_tuples(
        labelled_df.where("label_source != 'none'").select("id_x", "is_fraud")
    ) == [(1, 1)]
    assert "Of 4 verdicts, 2 are unusable and 2 match no transaction" in caplog.text
