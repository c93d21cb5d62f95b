"""Shared streaming infrastructure: file sources and exactly-once micro-batch commits.

Spark's checkpoint records which files belong to each batch ID and retries an interrupted batch.
Each job uses the batch ID as its table commit number and reads its own state as of the previous
commit. Retries are therefore idempotent: they complete any missing writes without creating
duplicates. No job uses a watermark, so late-arriving payments are never dropped.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from txnlens.schemas import RAW_SCHEMA, ColumnTypes, to_ddl
from txnlens.session import get_shuffle_partitions
from txnlens.sources import csv
from txnlens.sources.scratch import scratch_scope
from txnlens.sources.stored import AppendTable, KeyedTable

# Session config: maximum input bytes per micro-batch. A single larger file is still processed.
BATCH_BYTES_SETTING = "spark.txnlens.batchBytes"

_TASK_BYTES = 128 << 20


def read_file_stream(
    spark: SparkSession,
    path: str,
    column_types: ColumnTypes = RAW_SCHEMA,
    *,
    file_format: str = "parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files, or CSV files with headers, from a folder using an explicit schema.

    Each micro-batch reads up to ``files_per_batch`` files or, by default, about one task's worth
    of bytes per shuffle partition. Remaining files are deferred to later batches, not dropped.
    """
    reader = spark.readStream
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        default_max_bytes = _TASK_BYTES * get_shuffle_partitions(spark)
        max_bytes = spark.conf.get(BATCH_BYTES_SETTING, str(default_max_bytes))
        reader = reader.option("maxBytesPerTrigger", max_bytes)
    if file_format == "csv":
        raw_df = reader.options(**csv.READ_OPTIONS).csv(
            path, csv.build_string_schema(column_types)
        )
        return csv.apply_types(raw_df, column_types)
    return reader.format(file_format).schema(to_ddl(column_types)).load(path)


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame, its sink ``table``, and the callback that commits each micro-batch.

    ``commit`` must write to ``table`` last. The checkpoint is stored in ``output`` alongside the
    tables, because batch IDs are only meaningful relative to that checkpoint.
    """

    stream: DataFrame
    output: str
    table: AppendTable | KeyedTable
    commit: Callable[[DataFrame, int], None]
    output_mode: str = "append"

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the query, triggering every ``interval``; if omitted, process available files and stop."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.stream.writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.output}/checkpoint")
            .trigger(**trigger)
            .foreachBatch(self._commit_once)
            .start()
        )

    def catch_up(self) -> DataFrame:
        """Process all available files, stop, and return the table."""
        self.start().awaitTermination()
        return self.table.read()

    def _commit_once(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.table.has(batch_id):
            # Spark commits its state store only after the batch has been fully consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        with scratch_scope(batch_df.sparkSession):
            self.commit(batch_df, batch_id)
