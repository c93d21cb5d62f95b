"""Intermediate results, written to shared cluster storage so that they survive executor loss.

The root folder is set by ``spark.checkpoint.dir``. Each application creates its own subfolder,
which is removed when the application ends.
"""

import re
import tempfile
import threading
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from txnlens.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Maximum number of rows that ``materialize_summary`` embeds in the plan as a local relation.
MAX_LOCAL_ROWS = 10_000

_LOCAL_MASTER_PATTERN = re.compile(r"local(\[.*\])?")
_run_folders: dict[str, str] = {}
_run_folders_lock = threading.Lock()
_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if _LOCAL_MASTER_PATTERN.fullmatch(sc.master):
        return Path(tempfile.gettempdir()).as_uri()
    raise RuntimeError(
        f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
    )


def _get_run_folder(spark: SparkSession) -> str:
    """Return this application's scratch folder, and set the checkpoint directory if it is unset."""
    sc = spark.sparkContext
    with _run_folders_lock:
        if sc.applicationId not in _run_folders:
            folder = files.TemporaryFolder(spark, _get_scratch_root(spark)).path
            if sc.getCheckpointDir() is None:
                sc.setCheckpointDir(f"{folder}/checkpoints")
            _run_folders[sc.applicationId] = folder
        return _run_folders[sc.applicationId]


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables created in this block on exit; they must not be read afterwards.

    Wrap each micro-batch, or each job in a pipeline, in its own scope so that scratch data does
    not accumulate in a long-running application.
    """
    folder = files.TemporaryFolder(spark, _get_run_folder(spark))
    token = _scope_folder.set(folder.path)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        folder.remove()


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path in the scratch folder."""
    return f"{_scope_folder.get() or _get_run_folder(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a scratch Parquet table and read it back.

    This truncates lineage, keeps generated row numbers stable, and enables column pruning on
    later reads.
    """
    path = new_scratch_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_summary(summary_df: DataFrame, name: str) -> DataFrame:
    """Materialize a summary as a local relation if it is small, otherwise as a scratch table."""
    head = summary_df.limit(MAX_LOCAL_ROWS + 1).toArrow()
    if head.num_rows > MAX_LOCAL_ROWS:
        return materialize(summary_df, name)
    return summary_df.sparkSession.createDataFrame(head, summary_df.schema)


def create_literal_df(
    spark: SparkSession, rows: Sequence[Sequence[object]], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from literal rows via Arrow, so reading it needs no Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
