"""Helpers for building a Spark session and running independent actions concurrently."""

import math
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

MAX_CONCURRENT_ACTIONS = 16

# Session config for the minimum row count that justifies a separate task. A key with at most this
# many rows is never split across tasks.
MIN_ROWS_PER_TASK_SETTING = "spark.txnlens.leastTaskRows"
DEFAULT_MIN_ROWS_PER_TASK = 25_000

# These settings do not affect results, so the library also works with an externally built session.
DEFAULT_SETTINGS: Mapping[str, str] = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "txnlens", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with library defaults; ``spark-submit`` sets master and resources."""
    config = {**DEFAULT_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName(app_name).config(map=config).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_min_rows_per_task(spark: SparkSession) -> int:
    """Return the session's ``MIN_ROWS_PER_TASK_SETTING`` value, or the default if unset."""
    return int(
        spark.conf.get(MIN_ROWS_PER_TASK_SETTING, str(DEFAULT_MIN_ROWS_PER_TASK))
    )


def estimate_num_partitions(spark: SparkSession, num_rows: int) -> int:
    """Estimate a partition count for ``num_rows``, between 1 and the shuffle partition count."""
    return max(
        1,
        min(
            math.ceil(num_rows / get_min_rows_per_task(spark)),
            get_shuffle_partitions(spark),
        ),
    )


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently and return their results in input order.

    This uses cores that a single action's short stages would leave idle. The threads inherit
    the caller's job group, so cancelling the group cancels every action. Exceptions propagate
    only after all actions have finished.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
