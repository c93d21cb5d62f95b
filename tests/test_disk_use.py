"""Tests that jobs avoid unnecessary shuffles, writes and disk usage for wide rows."""

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, to_tuples
from tests.effort import measured
from txnlens.operators import joins
from txnlens.operators.cleaning import select_by_type
from txnlens.plans import amendments, features, preprocess
from txnlens.queries import inputs, profiles
from txnlens.schemas import FEATURED_SCHEMA
from txnlens.sources.csv import read_saved_csv
from txnlens.sources.scratch import materialize
from txnlens.sources.stored import ROWS_PER_PARTITION_SETTING
from txnlens.sources.tables import table_path

NUM_PAYMENTS = 30_000


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Write skewed synthetic payments, with 90% belonging to 20 clients and merchants."""
    tables_dir = str(tmp_path_factory.mktemp("payments"))
    timestamp_expr = (
        "string(TIMESTAMP_NTZ '2024-01-01 00:00:00' + make_dt_interval(0, 0, int(id)))"
    )
    spark.range(NUM_PAYMENTS, numPartitions=2).selectExpr(
        "id AS id_x",
        f"{timestamp_expr} AS date",
        "if(id % 10 = 0, id % 3000, id % 20) AS client_id_x",
        "if(id % 10 = 1, nullif(id % 3000, 1), id % 20) AS merchant_id",
        "concat('$', pmod(hash(id), 9999) / 100) AS amount",
        "sha2(string(id), 256) AS memo",
        f"{timestamp_expr} AS timestamp",
    ).write.parquet(table_path(tables_dir, inputs.TRANSACTIONS))
    return tables_dir


def input_size_bytes(df) -> int:
    return sum(Path(urlparse(uri).path).stat().st_size for uri in df.inputFiles())


def assert_hot_key_handling_reduces_shuffle(spark, configure, query):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure(joins.BROADCAST_SETTING, 0)
    with measured(spark) as no_broadcast_metrics:
        expected = to_tuples(query())
    configure(joins.BROADCAST_SETTING, 3000)
    with measured(spark) as hot_key_broadcast_metrics:
        assert_same_rows(query(), expected)
    assert (
        hot_key_broadcast_metrics.bytes_shuffled
        < no_broadcast_metrics.bytes_shuffled / 2
    )


def test_feature_joins_avoid_shuffling_hot_keys(spark, configure, tables):
    assert_hot_key_handling_reduces_shuffle(
        spark, configure, lambda: inputs.load_featured(spark, tables)
    )


def test_intermediate_feature_csv_is_compressed_and_round_trips(
    spark, tables, tmp_path
):
    processed_path = f"{tmp_path}/processed"
    featured_path = f"{tmp_path}/featured"
    preprocess.run(spark, table_path(tables, inputs.TRANSACTIONS), processed_path)
    features.run(spark, processed_path, featured_path)
    uncompressed_df = read_saved_csv(spark, featured_path, FEATURED_SCHEMA)
    compressed_df = read_saved_csv(
        spark, inputs.write_featured_csv(spark, tables), FEATURED_SCHEMA
    )
    assert input_size_bytes(compressed_df) < input_size_bytes(uncompressed_df) / 2
    assert_same_rows(compressed_df, uncompressed_df)


def test_scratch_tables_are_smaller_than_default_parquet(spark, tables):
    export_df = inputs.export(spark, tables)
    assert input_size_bytes(materialize(export_df, "export")) < 0.7 * input_size_bytes(
        export_df
    )


def test_initial_transaction_load_shuffles_and_writes_once(
    spark, configure, tables, tmp_path
):
    configure(ROWS_PER_PARTITION_SETTING, NUM_PAYMENTS // 3)
    export_df = inputs.export(spark, tables).withColumn(
        "id_x", F.nullif("id_x", F.lit(7))
    )
    with measured(spark) as single_shuffle_metrics:
        expected = to_tuples(export_df.repartition("id_x"))
    table = amendments.open_transaction_table(spark, str(tmp_path))
    with measured(spark) as load_metrics:
        amendments.initialize_transactions(
            table, export_df.union(export_df.where("nvl(id_x, 0) < 50"))
        )
    assert load_metrics.rows_written < 1.1 * NUM_PAYMENTS
    assert load_metrics.bytes_shuffled < 1.3 * single_shuffle_metrics.bytes_shuffled
    assert_same_rows(table.read().select(export_df.columns), expected)


def test_approx_densities_avoids_shuffling_hot_keys(spark, configure, tables):
    assert_hot_key_handling_reduces_shuffle(
        spark, configure, lambda: profiles.approx_densities(spark, tables)
    )
