"""Test CSV I/O, file ingestion, stored tables and the scratch directory. All data is synthetic."""

import csv
import json
from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import functions as F

from tests import awkward
from tests.compare import assert_same_rows, to_tuples
from txnlens.plans import ingest, labelling
from txnlens.queries.spending import category_spending
from txnlens.session import run_concurrently
from txnlens.sources import deliveries, files, scratch
from txnlens.sources.csv import (
    SPLIT_THRESHOLD_SETTING,
    read_csv,
    read_saved_csv,
    write_and_reload_csv,
    write_csv,
)
from txnlens.sources.scratch import create_literal_df
from txnlens.sources.stored import ROWS_PER_PARTITION_SETTING, AppendTable, KeyedTable
from txnlens.sources.tables import read_table

JOB_FAILURES = (PySparkException, Py4JJavaError)


@pytest.fixture(params=["whole", "split"])
def whole_or_split(request, configure):
    if request.param == "split":
        configure(SPLIT_THRESHOLD_SETTING, 0)
        configure("spark.sql.files.maxPartitionBytes", 16)


def test_writes_standard_csv_with_header_in_every_part_file(spark, tmp_path):
    rows = list(enumerate(awkward.EDGE_CASE_STRINGS))
    df = create_literal_df(spark, rows, "id bigint, memo string").repartition(3)
    for _ in range(2):
        assert_same_rows(write_and_reload_csv(df, str(tmp_path / "out")), rows)
    records = []
    for part_file in (tmp_path / "out").glob("*.csv"):
        with part_file.open(newline="", encoding="utf-8") as f:
            header, *data_rows = csv.reader(f)
        assert header == ["id", "memo"]
        records += [(int(row_id), memo) for row_id, memo in data_rows]
    assert sorted(records) == rows


@pytest.mark.parametrize(
    ("rows", "schema"),
    [([("a",), (None,), (" ",), ("#b",)], "memo string"), ([(1,), (None,)], "n int")],
)
def test_single_column_csv_preserves_null_and_blank_values(
    spark, tmp_path, rows, schema
):
    assert_same_rows(
        write_and_reload_csv(
            create_literal_df(spark, rows, schema), str(tmp_path / "out")
        ),
        rows,
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
@pytest.mark.parametrize("quote", ["", '"'])
@pytest.mark.usefixtures("whole_or_split")
def test_external_csv_uses_declared_and_inferred_types(
    spark, tmp_path, line_end, quote
):
    lines = [
        f"id,a.b,rate,none,{quote}note{quote}",
        "12.0, 3,1.5,,x",
        'NA,4,2,N/A,"y,z"',
        "",
    ]
    (tmp_path / "in.csv").write_bytes(line_end.join(lines).encode())
    df = read_csv(
        spark, str(tmp_path / "in.csv"), {"id": "bigint", "absent": "int"}, infer=True
    )
    assert dict(df.dtypes) == {
        "id": "bigint",
        "a.b": "bigint",
        "rate": "double",
        "none": "double",
        "note": "string",
    }
    assert to_tuples(df.orderBy("rate")) == [
        (12, 3, 1.5, None, "x"),
        (None, 4, 2.0, None, "y,z"),
    ]


@pytest.mark.parametrize("content", ["id,note\nabc,x\n", "id,note\n1,x,surplus\n"])
@pytest.mark.usefixtures("whole_or_split")
def test_read_csv_fails_on_malformed_record(spark, tmp_path, content):
    (tmp_path / "in.csv").write_text(content)
    with pytest.raises(JOB_FAILURES):
        read_csv(spark, str(tmp_path / "in.csv"), {"id": "bigint"}).collect()


def test_read_csv_fails_on_mismatched_headers(spark, tmp_path):
    (tmp_path / "1.csv").write_text("a,b\n1,2\n")
    (tmp_path / "2.csv").write_text("b,a\n2,1\n")
    with pytest.raises(JOB_FAILURES):
        read_csv(spark, str(tmp_path)).collect()


@pytest.mark.parametrize(
    ("second", "message"),
    [
        ("b,a\n2,1\n", "same header"),
        ('a,b\n1,5" disk\n', "never closed"),
        ('a,b\n1,5"\n2,3"\n', "properly quoted"),
    ],
)
def test_read_csv_rejects_files_that_cannot_be_split_safely(
    spark, configure, tmp_path, second, message
):
    configure(SPLIT_THRESHOLD_SETTING, 0)
    (tmp_path / "1.csv").write_text("a,b\n1,2\n")
    (tmp_path / "2.csv").write_text(second)
    with pytest.raises((ValueError, *JOB_FAILURES), match=message):
        read_csv(spark, str(tmp_path)).collect()


def test_label_file_is_parsed_across_input_splits(spark, configure, tmp_path):
    configure("spark.sql.files.maxPartitionBytes", 64)
    escaped_value = json.dumps('"7":"yes",}{\\' * 40 + "\\")
    members = f'"1":"Yes" ,\n"1" : " YES ","2":"no","2":"\\u0079es","3":{escaped_value},"3":null,"-4":"No"'
    (tmp_path / "labels.json").write_text(f" {{{members}}}\n")
    (tmp_path / "empty.json").write_text("{ }")
    assert_same_rows(
        labelling.import_label_file(
            spark, f"{tmp_path}/labels.json", f"{tmp_path}/out"
        ),
        [
            (1, 1, "labelled", 2),
            (2, None, "conflict", 2),
            (3, None, "unusable", 2),
            (-4, 0, "labelled", 1),
        ],
    )
    assert labelling.import_label_file(
        spark, f"{tmp_path}/empty.json", f"{tmp_path}/out"
    ).isEmpty()


@pytest.mark.parametrize(
    "content",
    [
        "",
        '{"1":"no"',
        '{"1":"n',
        '{"1":"no",}',
        '{"1":"no"},',
        '{},{"1":"no"}',
        '{"a":"no"}',
    ],
)
def test_malformed_label_file_fails_before_writing(spark, tmp_path, content):
    (tmp_path / "labels.json").write_text(content)
    with pytest.raises(ValueError, match="not one complete JSON object|never closed"):
        labelling.import_label_file(spark, f"{tmp_path}/labels.json", f"{tmp_path}/out")
    assert not (tmp_path / "out").exists()


def test_reading_missing_or_partially_written_dataset_fails(spark, tmp_path):
    with pytest.raises(AnalysisException):
        read_csv(spark, str(tmp_path / "out"))
    write_csv(spark.range(3), str(tmp_path / "out"))
    (tmp_path / "out" / files.SUCCESS_MARKER).unlink()
    with pytest.raises(FileNotFoundError, match="completely written"):
        read_saved_csv(spark, str(tmp_path / "out"))


def test_line_numbers_are_consecutive_across_input_splits(spark, configure, tmp_path):
    configure("spark.sql.files.maxPartitionBytes", 500)
    lines = [f"line {line_no}" if line_no % 9 else "" for line_no in range(1, 400)]
    (tmp_path / "big.csv").write_text("\n".join(lines))
    lines_df = deliveries.read_lines(spark, str(tmp_path)).orderBy("line_no")
    assert to_tuples(lines_df.select("line_no", "line_text")) == list(
        enumerate(lines, 1)
    )


def test_ingest_reconciles_line_counts_and_quarantines_malformed_lines(spark, tmp_path):
    (tmp_path / "in").mkdir()
    for name, lines in awkward.CSV_FILES.items():
        (tmp_path / "in" / name).write_text("".join(f"{line}\r\n" for line in lines))
    report_df = ingest.run(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    counts_by_file = {
        Path(name).name: tuple(counts) for name, _, *counts in to_tuples(report_df)
    }
    assert {name: sum(counts) for name, counts in counts_by_file.items()} == {
        name: len(lines) - 1 for name, lines in awkward.CSV_FILES.items()
    }
    assert counts_by_file["broken_header.csv"] == (0, 2, 1)
    accepted_df = read_table(spark, str(tmp_path / "out"), "accepted")
    reordered_df = accepted_df.where(F.col("file_name").endswith("shuffled.csv"))
    assert_same_rows(
        reordered_df.select("id_x", "memo", "amount"), [(1, "a", None), (3, "c", None)]
    )
    quarantine_df = read_table(spark, str(tmp_path / "out"), "quarantine")
    reasons = dict(to_tuples(quarantine_df.select("line_text", "reason")))
    assert reasons['1,"open'] == reasons['1,in"side'] == "bad_quoting"
    assert reasons["12.00"] == reasons["9223372036854775808"] == "bad_integer"
    assert reasons["1,2"] == "too_many_fields"


def test_category_lookup_can_be_read_from_json_object(spark, sample_tables, tmp_path):
    categories = dict(
        to_tuples(read_table(spark, sample_tables, "merchant_categories"))
    )
    (tmp_path / "codes.json").write_text(json.dumps(categories, indent=4))
    actual_df = category_spending(spark, sample_tables, str(tmp_path / "codes.json"))
    assert_same_rows(actual_df, category_spending(spark, sample_tables))


def test_appends_are_idempotent_and_incomplete_commits_are_ignored(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), "id bigint")
    assert to_tuples(table.read()) == []
    table.append(spark.range(2), 0)
    table.append(spark.range(50), 0)
    table.append(spark.range(10, 60), 1)
    (tmp_path / "commit=1" / files.SUCCESS_MARKER).unlink()
    assert_same_rows(table.read(), [(0,), (1,)])
    table.append(spark.range(2, 3), 1)
    assert_same_rows(table.read(), [(0,), (1,), (2,)])


def test_keyed_table_supports_time_travel_across_compactions(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), ["key"], "key int, value int", max_layers=3
    )
    state, snapshots = {}, []
    for commit in range(8):
        changes = [(commit % 4, commit, False), ((commit + 2) % 4, -1, commit % 3 == 0)]
        changes_df = create_literal_df(
            spark, changes, "key int, value int, gone boolean"
        )
        table.upsert(changes_df, commit, deleted_when="gone")
        for key, value, is_deleted in changes:
            state[key] = value
            if is_deleted:
                del state[key]
        snapshots.append(list(state.items()))
    assert table.latest() == 7
    assert len({Path(file).parent for file in table.read().inputFiles()}) <= 3
    for commit, expected in enumerate(snapshots):
        assert_same_rows(table.read(commit), expected)


def test_files_scanned_for_small_batch_do_not_grow_with_history(
    spark, configure, tmp_path
):
    configure(ROWS_PER_PARTITION_SETTING, 50)
    table = KeyedTable(spark, str(tmp_path), ["id"], max_layers=4)
    scanned_files = []
    batch_df = create_literal_df(spark, [(7,)], "id int")
    for commit in range(50):
        table.upsert(
            spark.range(10 * commit, 10 * commit + 12, numPartitions=1), commit
        )
        scanned_files.append(table.read_near(batch_df).inputFiles())
    assert (
        max(len({Path(file).parent for file in paths}) for paths in scanned_files) == 4
    )
    assert max(map(len, scanned_files[25:])) <= max(map(len, scanned_files[:10]))
    assert (7,) in to_tuples(table.read_near(batch_df))
    assert table.read_near(batch_df).count() < 150
    assert_same_rows(table.read(), spark.range(502))


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    file_path, *_ = scratch.materialize(spark.range(3), "numbers").inputFiles()
    assert spark.conf.get(scratch.CHECKPOINT_SETTING) in file_path


def test_scratch_scope_deletes_only_its_own_tables(spark):
    def write_scratch_table() -> str:
        return scratch.materialize(spark.range(3), "numbers").inputFiles()[0]

    unscoped_path = write_scratch_table()
    with scratch.scratch_scope(spark):
        scoped_paths = [
            write_scratch_table(),
            *run_concurrently(spark, [write_scratch_table]),
        ]
        assert all(files.exists(spark, path) for path in scoped_paths)
    assert not any(files.exists(spark, path) for path in scoped_paths)
    assert files.exists(spark, unscoped_path)


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(
        master="yarn", applicationId="other", getCheckpointDir=lambda: None
    )
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_SETTING):
        scratch.new_scratch_path(
            SimpleNamespace(sparkContext=context, conf={}), "anything"
        )


def test_only_small_summaries_become_local_relations(spark):
    assert scratch.materialize_summary(
        spark.range(scratch.MAX_LOCAL_ROWS), "small"
    ).isLocal()
    large_df = scratch.materialize_summary(
        spark.range(scratch.MAX_LOCAL_ROWS + 5), "large"
    )
    assert not large_df.isLocal()
    assert large_df.count() == scratch.MAX_LOCAL_ROWS + 5
