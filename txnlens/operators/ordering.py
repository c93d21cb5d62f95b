"""Positions, running totals and sliding windows over a whole table, without a single-task sort.

A window without a partition key runs in one task. Here the table is range-partitioned, sorted and
materialized once; each partition then needs only the totals of the preceding partitions, one
small row per partition.
"""

from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from txnlens.functions.columns import integer_array, integer_divide
from txnlens.sources.scratch import materialize

POSITION = "position"

# Session setting: the number of consecutive rows per block in ``with_bounded_window_columns``.
BLOCK_SETTING = "spark.txnlens.windowBlockRows"
DEFAULT_BLOCK_ROWS = 4096

Order = Sequence[Column | str]

_SORTED_ROW_ID = "_sorted_row"
# ``monotonically_increasing_id`` stores the row number in this many bits, below the partition id.
_ROW_OFFSET_BITS = 33


def sort_balanced(df: DataFrame, order: Order, tasks: int | None = None) -> DataFrame:
    """Sort like ``orderBy``, but spread rows with equal sort keys over tasks to avoid skew.

    Spark sizes tasks by compressed bytes, and exact duplicates compress to almost nothing. Set the
    number of ``tasks`` explicitly if the input may contain many duplicates.
    """
    # Ties are broken by input partition, which stays the same when a task is retried.
    keys = [*order, "_origin"]
    with_origin = df.withColumn("_origin", F.spark_partition_id())
    partitioned = (
        with_origin.repartitionByRange(tasks, *keys)
        if tasks
        else with_origin.repartitionByRange(*keys)
    )
    return partitioned.sortWithinPartitions(*order).drop("_origin")


def _sort_into_partitions(
    df: DataFrame, order: Order, tasks: int | None = None
) -> DataFrame:
    numbered = sort_balanced(df, order, tasks).withColumn(
        _SORTED_ROW_ID, F.monotonically_increasing_id()
    )
    return materialize(numbered, "sorted")


def _partition_index() -> Column:
    return F.shiftright(_SORTED_ROW_ID, _ROW_OFFSET_BITS).cast("int")


def _partition_offset(totals: Sequence[tuple[int, int]]) -> Column:
    """Sum the amounts of all partitions before a row's, given (partition index, amount) pairs."""
    partition_totals = [0] * (max((index for index, _ in totals), default=0) + 1)
    for index, amount in totals:
        partition_totals[index] += amount
    return F.get(
        integer_array(accumulate(partition_totals, initial=0)), _partition_index()
    )


def with_position(
    df: DataFrame, order: Order, within: str | None = None, tasks: int | None = None
) -> DataFrame:
    """Add ``position``: a consecutive, zero-based row number in ``order``.

    With ``within``, the numbering restarts for every value of that column, which must come from
    a short fixed list such as column names. ``tasks`` is as in ``sort_balanced``. The result is
    backed by a materialized table.
    """
    groups = [within] if within else []
    sorted_df = _sort_into_partitions(df, [*groups, *order], tasks)
    segments = sorted(
        sorted_df.groupBy(_partition_index().alias("_slice"), *groups)
        .agg(F.count("*").alias("_size"), F.min(_SORTED_ROW_ID).alias("_first"))
        .collect(),
        key=lambda segment: segment["_first"],
    )
    position = _partition_offset(
        [(segment["_slice"], segment["_size"]) for segment in segments]
    )
    position += F.col(_SORTED_ROW_ID).bitwiseAND((1 << _ROW_OFFSET_BITS) - 1)
    if within and segments:
        group_offsets: dict[object, int] = {}
        for segment, offset in zip(
            segments, accumulate((segment["_size"] for segment in segments), initial=0)
        ):
            group_offsets.setdefault(segment[within], offset)
        offset_map = F.map_from_arrays(
            F.lit(list(group_offsets)), integer_array(group_offsets.values())
        )
        position -= F.try_element_at(offset_map, F.col(within))
    return sorted_df.withColumn(POSITION, position).drop(_SORTED_ROW_ID)


def with_running_totals(
    df: DataFrame, order: Order, totals: Mapping[str, Column]
) -> tuple[DataFrame, dict[str, int]]:
    """Add a cumulative sum column for each named integer expression in ``totals``.

    Also returns the grand totals, which need no extra pass.
    """
    sorted_df = _sort_into_partitions(df, order)
    sums = [
        F.coalesce(F.sum(amount), F.lit(0)).alias(name)
        for name, amount in totals.items()
    ]
    partition_totals = (
        sorted_df.groupBy(_partition_index().alias("_slice")).agg(*sums).collect()
    )
    running_window = (
        Window.partitionBy(_partition_index())
        .orderBy(_SORTED_ROW_ID)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {
        name: _partition_offset(
            [(row["_slice"], row[name]) for row in partition_totals]
        )
        + F.coalesce(F.sum(amount).over(running_window), F.lit(0))
        for name, amount in totals.items()
    }
    grand_totals = {name: sum(row[name] for row in partition_totals) for name in totals}
    return sorted_df.withColumns(running_totals).drop(_SORTED_ROW_ID), grand_totals


def with_bounded_window_columns(
    df: DataFrame,
    build_columns: Callable[[WindowSpec], Mapping[str, Column]],
    *,
    preceding: int = 0,
    following: int = 0,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add window columns whose frames span a bounded number of preceding or following rows.

    ``df`` must have a ``position`` column, by which it is split into blocks. Rows near a boundary
    are replicated to the adjacent block, so the result equals that of a window partitioned by
    ``keys``.
    """
    block_size = int(df.sparkSession.conf.get(BLOCK_SETTING, str(DEFAULT_BLOCK_ROWS)))
    position = F.col(POSITION)
    blocks = F.sequence(
        integer_divide(position - following, block_size),
        integer_divide(position + preceding, block_size),
    )
    return (
        df.withColumn("_block", F.explode(blocks))
        .withColumns(
            dict(build_columns(Window.partitionBy("_block", *keys).orderBy(POSITION)))
        )
        .where(F.col("_block") == integer_divide(position, block_size))
        .drop("_block")
    )


def top_rows(
    df: DataFrame, order: Order, limit: int, rank_col: str = "place"
) -> DataFrame:
    """Return the first ``limit`` rows in ``order``, ranked from 1. Each task emits only its top rows."""
    top_df = df.orderBy(*order).limit(limit).coalesce(1).sortWithinPartitions(*order)
    return top_df.withColumn(
        rank_col, (F.monotonically_increasing_id() + 1).cast("int")
    )


def top_rows_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Order,
    limit: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return each key's first ``limit`` rows in ``order``, ranked from 1.

    Spark applies the limit inside every input partition before it shuffles, so a hot key sends
    only ``limit`` rows per partition to its task.
    """
    ranked = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked.where(F.col(rank_col) <= limit)
