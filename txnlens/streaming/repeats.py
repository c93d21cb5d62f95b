"""Deduplication across micro-batches.

Spark's streaming deduplication would shuffle all duplicates of a row to one task and, without a
watermark, keep every key in executor state indefinitely. An anti join against a table partitioned
by month needs no streaming state, and reads only the months present in the batch.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnlens.sources.scratch import materialize
from txnlens.sources.stored import KeyedTable


class StreamDeduplicator:
    """Tracks a stream's distinct rows. Rows with the same ``keys`` must share a ``time_col`` value."""

    def __init__(
        self, template_df: DataFrame, path: str, keys: Sequence[str], time_col: str
    ):
        self._month = _month_index(time_col)
        self._table = KeyedTable(
            template_df.sparkSession, path, keys, template_df.schema, part=self._month
        )

    def add(self, batch_df: DataFrame, batch_id: int) -> tuple[DataFrame, set[int]]:
        """Record a deduplicated, materialized batch; return its new rows and all its month indexes."""
        months = set(batch_df.agg(F.collect_set(self._month)).first()[0])
        new_df = batch_df.join(
            self.read(batch_id - 1, months), self._table.keys, "left_anti"
        )
        new_df = materialize(new_df.select(batch_df.columns), "unseen")
        self._table.upsert(new_df, batch_id)
        return new_df, months

    def read(self, as_of: int, months: set[int]) -> DataFrame:
        """Read the given month partitions from the snapshot at commit ``as_of``."""
        return self._table.read(as_of, months)


def _month_index(time_col: str) -> Column:
    return F.year(time_col) * 12 + F.month(time_col) - 1
