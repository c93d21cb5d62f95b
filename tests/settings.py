"""Temporary Spark session config overrides for tests."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

from txnlens.operators import joins, neighbours, ordering
from txnlens.session import MIN_ROWS_PER_TASK_SETTING
from txnlens.sources.stored import ROWS_PER_PARTITION_SETTING
from txnlens.streaming.jobs import BATCH_BYTES_SETTING

# Force small tables through the large-scale code paths: no broadcast joins, hot key handling,
# and many slices, partitions and micro-batches.
LARGE_SCALE_SETTINGS = {
    joins.BROADCAST_SETTING: 0,
    MIN_ROWS_PER_TASK_SETTING: 20,
    ordering.BLOCK_SETTING: 4,
    neighbours.BOX_SETTING: 8,
    ROWS_PER_PARTITION_SETTING: 100,
    BATCH_BYTES_SETTING: 1,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.shuffle.partitions": 5,
}


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Apply session config overrides and restore the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
