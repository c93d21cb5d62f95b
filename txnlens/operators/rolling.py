"""Per-client window features for payments: rolling mean and transaction frequency.

A regular client's payments fit in one task and use a single window. A hot client that would
overload a task (a corporate account can hold a third of all rows) is instead sorted across many
tasks and averaged in overlapping blocks. Both paths give identical results.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from txnlens.functions.money import money_mean
from txnlens.operators.joins import (
    SALT_COUNT,
    find_hot_keys,
    lookup_join,
    with_salt_count,
)
from txnlens.operators.ordering import (
    POSITION,
    with_bounded_window_columns,
    with_position,
)
from txnlens.schemas import require_columns
from txnlens.sources.scratch import materialize, materialize_summary

# Despite its name, ``weekly_avg`` covers seven payments, regardless of the time between them.
ROLLING_WINDOW_ROWS = 7

CLIENT_KEY = "client_id_x"
TIME_ORDER = ("transaction_date", "id_x")


def add_client_activity(
    payments: DataFrame,
    order: Sequence[str] = TIME_ORDER,
    rows: int = ROLLING_WINDOW_ROWS,
) -> DataFrame:
    """Add three client activity columns, dropping payments with a null client id.

    * ``weekly_avg``: the mean non-null amount of this and up to ``rows - 1`` preceding payments
      of the client, in ascending ``order`` with nulls last.
    * ``transaction_frequency``: the number of the client's payments that have a date.
    * ``payment_no``: the row number in that order, from 1. Duplicates get consecutive numbers.
    """
    require_columns(
        payments, [CLIENT_KEY, "amount", "transaction_date", *order], "The rolling mean"
    )
    if rows < 1:
        raise ValueError(f"A rolling mean needs at least one row, not {rows}")
    valid_df = payments.where(F.col(CLIENT_KEY).isNotNull())
    ordering = [F.asc_nulls_last(name) for name in order]
    hot_clients = find_hot_keys(valid_df, [CLIENT_KEY])
    if hot_clients is None:
        return _add_activity_single_window(valid_df, ordering, rows)
    tagged_df = with_salt_count(valid_df, [CLIENT_KEY], hot_clients)
    regular_df = _add_activity_single_window(
        tagged_df.where(F.col(SALT_COUNT) == 1).drop(SALT_COUNT), ordering, rows
    )
    tasks = sum(client[SALT_COUNT] for client in hot_clients.collect())
    hot_df = _add_activity_blockwise(
        tagged_df.where(F.col(SALT_COUNT) > 1).drop(SALT_COUNT), ordering, rows, tasks
    )
    return regular_df.unionByName(hot_df)


def add_rolling_average(
    payments: DataFrame,
    order: Sequence[str] = TIME_ORDER,
    rows: int = ROLLING_WINDOW_ROWS,
) -> DataFrame:
    """Add only the ``weekly_avg`` of ``add_client_activity``."""
    return add_client_activity(payments, order, rows).drop(
        "transaction_frequency", "payment_no"
    )


def add_transaction_frequency(payments: DataFrame) -> DataFrame:
    """Add only the ``transaction_frequency`` of ``add_client_activity``, which needs no sort."""
    require_columns(
        payments, [CLIENT_KEY, "transaction_date"], "The transaction frequency"
    )
    frequency = F.count("transaction_date").alias("transaction_frequency")
    counts = materialize(payments.groupBy(CLIENT_KEY).agg(frequency), "frequencies")
    return lookup_join(payments, counts, [CLIENT_KEY], "inner")


def _rolling_mean_column(window: WindowSpec, rows: int) -> dict[str, Column]:
    return {
        "weekly_avg": money_mean(F.col("amount"), over=window.rowsBetween(1 - rows, 0))
    }


def _add_activity_single_window(
    payments: DataFrame, ordering: Sequence[Column], rows: int
) -> DataFrame:
    window = Window.partitionBy(CLIENT_KEY).orderBy(*ordering)
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return payments.withColumns(
        {
            **_rolling_mean_column(window, rows),
            "transaction_frequency": F.count("transaction_date").over(unbounded_window),
            "payment_no": F.row_number().over(window).cast("bigint"),
        }
    )


def _add_activity_blockwise(
    payments: DataFrame, ordering: Sequence[Column], rows: int, tasks: int
) -> DataFrame:
    numbered = with_position(payments, [CLIENT_KEY, *ordering], tasks=tasks)
    client_stats = numbered.groupBy(CLIENT_KEY).agg(
        F.count("transaction_date").alias("transaction_frequency"),
        F.min(POSITION).alias("_start"),
    )
    averaged = with_bounded_window_columns(
        numbered,
        lambda window: _rolling_mean_column(window, rows),
        preceding=rows - 1,
        keys=[CLIENT_KEY],
    )
    return (
        lookup_join(
            averaged, materialize_summary(client_stats, "hot-clients"), [CLIENT_KEY]
        )
        .withColumn("payment_no", F.col(POSITION) - F.col("_start") + 1)
        .drop(POSITION, "_start")
    )
