"""Running aggregates backed by Spark's state store; each batch upserts only the changed keys."""

from pyspark.sql import DataFrame

from txnlens.operators.cleaning import parse_currency, parse_payments
from txnlens.operators.enrichment import ENTITY_KEY, spending_stats
from txnlens.operators.spending import daily_volume
from txnlens.sources.stored import KeyedTable
from txnlens.streaming.jobs import StreamJob

# Spark's default state store keeps all state on the executor heap. These settings apply unless
# the session already overrides them.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def daily_volume_job(stream_df: DataFrame, output: str) -> StreamJob:
    """Build a job that maintains daily payment counts and totals, with one state row per day."""
    return _build_upsert_job(
        daily_volume(parse_payments(stream_df)), ["transaction_day"], output
    )


def spending_stats_job(stream_df: DataFrame, output: str) -> StreamJob:
    """Build a job that maintains the count, total, mean, min and max per client and per merchant.

    State grows with the number of clients, so this defaults the session's state store to RocksDB.
    """
    conf = stream_df.sparkSession.conf
    for key, value in _ROCKSDB_STATE_SETTINGS.items():
        conf.set(key, conf.get(key, None) or value)
    return _build_upsert_job(
        spending_stats(parse_currency(stream_df)), ENTITY_KEY, output
    )


def _build_upsert_job(totals_df: DataFrame, keys: list[str], output: str) -> StreamJob:
    table = KeyedTable(
        totals_df.sparkSession, f"{output}/totals", keys, totals_df.schema
    )
    return StreamJob(totals_df, output, table, table.upsert, output_mode="update")
