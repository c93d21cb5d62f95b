"""Backfill a streaming job by replaying a stored export in date order."""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnlens.functions.columns import integer_divide
from txnlens.operators.ordering import POSITION, with_position
from txnlens.session import get_shuffle_partitions
from txnlens.sources import files
from txnlens.sources.scratch import new_scratch_path
from txnlens.streaming.jobs import StreamJob, read_file_stream

MIN_BATCHES = 3

_BATCH_ROWS_PER_TASK = 2_000_000
_UNLIMITED_FILES = 2**31 - 1


def replay_in_order(
    export_df: DataFrame,
    job_factory: Callable[[DataFrame], StreamJob],
    min_batches: int = MIN_BATCHES,
) -> DataFrame:
    """Replay rows in micro-batches ordered by ``date``, then ``id_x``, and return the job's table.

    The file source orders files by modification time, which write tasks do not control. Each
    batch's files are therefore published only after the job has processed the previous batch.
    """
    spark = export_df.sparkSession
    ordered_df = with_position(export_df, ["date", "id_x"])
    row_count = ordered_df.count()
    max_batch_rows = _BATCH_ROWS_PER_TASK * get_shuffle_partitions(spark)
    batch_rows = min(max(math.ceil(row_count / min_batches), 1), max_batch_rows)
    staging_path = new_scratch_path(spark, "staged")
    landing_path = new_scratch_path(spark, "arrived")
    batched_df = ordered_df.withColumn(
        POSITION, integer_divide(F.col(POSITION), batch_rows)
    )
    batched_df.write.partitionBy(POSITION).parquet(staging_path)

    column_types = dict(export_df.dtypes)
    job = job_factory(
        read_file_stream(
            spark, f"{landing_path}/*", column_types, files_per_batch=_UNLIMITED_FILES
        )
    )
    for batch_index in range(math.ceil(row_count / batch_rows)):
        files.publish_staged_folder(
            spark,
            f"{staging_path}/{POSITION}={batch_index}",
            f"{landing_path}/{batch_index}",
        )
        job.start().awaitTermination()
    return job.table.read()
