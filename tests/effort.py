"""Collect job, shuffle and output metrics for a block of code from Spark's status store."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass
class ExecutionMetrics:
    jobs: int = 0
    bytes_shuffled: int = 0
    bytes_written: int = 0
    rows_written: int = 0


@contextmanager
def measured(spark: SparkSession) -> Iterator[ExecutionMetrics]:
    """Measure the Spark jobs run inside the block. The yielded metrics are populated on exit."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    metrics = ExecutionMetrics()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    job_ids = tracker.getJobIdsForGroup(job_group)
    metrics.jobs = len(job_ids)
    for stage_id in {
        sid for job_id in job_ids for sid in tracker.getJobInfo(job_id).stageIds
    }:
        if tracker.getStageInfo(stage_id):
            stage = store.lastStageAttempt(stage_id)
            metrics.bytes_shuffled += stage.shuffleWriteBytes()
            metrics.bytes_written += stage.outputBytes()
            metrics.rows_written += stage.outputRecords()
