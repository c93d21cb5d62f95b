"""Tests that amendments produce the same tables regardless of batching, replays or interruptions."""

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_matches_sql, assert_same_rows, to_tuples
from txnlens import cli
from txnlens.plans import amendments
from txnlens.queries import inputs, upkeep_sql
from txnlens.sources.scratch import create_literal_df
from txnlens.sources.stored import MANIFEST_FILENAME
from txnlens.sources.tables import read_table, table_path


def test_handles_out_of_order_replayed_and_interrupted_batches(
    spark, awkward_tables, tmp_path
):
    transaction_table = amendments.open_transaction_table(spark, str(tmp_path))
    statistics_table = amendments.open_statistics_table(spark, str(tmp_path))
    amendments_df = read_table(spark, awkward_tables, "amendments")
    newest_df, middle_df, oldest_df = (
        amendments_df.where(F.day("amended_at").isin(days))
        for days in ([4], [2, 3], [1])
    )
    amendments.initialize_transactions(
        transaction_table, inputs.export(spark, awkward_tables)
    )
    amendments.merge_amendments(transaction_table, middle_df)
    (tmp_path / "transactions" / "commit=1" / MANIFEST_FILENAME).unlink()
    assert transaction_table.read().where("change_kind != 'kept'").isEmpty()
    for batch_df in (middle_df, newest_df, oldest_df, middle_df):
        amendments.run(inputs.export(spark, awkward_tables), batch_df, str(tmp_path))
    transactions_df = transaction_table.read().drop("amended_at")
    assert_matches_sql(transactions_df, upkeep_sql.UPSERT_AMENDMENTS, awkward_tables)
    expected_stats_sql = (
        f"SELECT * EXCLUDE (touched) FROM ({upkeep_sql.REFRESH_SPENDING_STATS})"
    )
    assert_matches_sql(
        statistics_table.read().drop("touched"), expected_stats_sql, awkward_tables
    )


def test_statistics_refresh_is_idempotent(spark, sample_tables, tmp_path):
    export_path = table_path(sample_tables, "merged_transactions")
    batch_path = table_path(sample_tables, "amendments")
    for _ in range(2):
        cli.main(["amend", batch_path, str(tmp_path), "--export", export_path])
        stats_df = amendments.open_statistics_table(spark, str(tmp_path)).read()
        assert_matches_sql(stats_df, upkeep_sql.REFRESH_SPENDING_STATS, sample_tables)


def test_reassigned_transaction_clears_old_stats_and_rewrites_only_affected_keys(
    spark, tmp_path
):
    schema = "id_x long, client_id_x long, merchant_id long, amount string"
    export_df = create_literal_df(
        spark, [(1, 10, 7, "900"), (2, 11, 7, "5"), (3, 12, 8, "6")], schema
    )
    amendment_df = create_literal_df(spark, [(1, 13, None, "1")], schema).selectExpr(
        "*", "1L AS amendment_id", "TIMESTAMP_NTZ '2025-01-01 00:00:00' AS amended_at"
    )
    stats_df = amendments.run(export_df, amendment_df, str(tmp_path))
    columns = ("entity_id", "transaction_count", "max_spending")
    assert_same_rows(
        stats_df.where("touched").select(*columns), [(7, 1, 5.0), (13, 1, 1.0)]
    )
    untouched_df = stats_df.where("NOT touched").select(*columns)
    assert_same_rows(untouched_df, [(8, 1, 6.0), (11, 1, 5.0), (12, 1, 6.0)])
    changed_keys_df = amendments.open_statistics_table(
        spark, str(tmp_path)
    ).changed_keys(0, 1)
    assert set(to_tuples(changed_keys_df)) == {
        ("client", 10),
        ("client", 13),
        ("merchant", 7),
    }


def test_merge_requires_initialized_table(spark, sample_tables, tmp_path):
    table = amendments.open_transaction_table(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError, match="Nothing has been committed"):
        amendments.merge_amendments(
            table, read_table(spark, sample_tables, "amendments")
        )
