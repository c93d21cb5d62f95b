"""File utilities for Hadoop-compatible file systems (HDFS, object stores, local)."""

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

# Spark writes this marker to an output folder once all of its data has been committed.
SUCCESS_MARKER = "_SUCCESS"


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a single file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def is_committed(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a folder with a ``_SUCCESS`` marker."""
    return exists(spark, f"{path}/{SUCCESS_MARKER}")


def list_committed_folders(spark: SparkSession, parent: str) -> list[str]:
    """Return the names of the folders in ``parent`` that have a ``_SUCCESS`` marker."""
    fs, pattern = _resolve_hadoop_path(spark, f"{parent}/*/{SUCCESS_MARKER}")
    return [
        marker.getPath().getParent().getName()
        for marker in fs.globStatus(pattern) or []
    ]


def compute_fingerprint(spark: SparkSession, path: str) -> str | None:
    """Fingerprint a dataset by its file paths, sizes and mtimes; return None if it is missing."""
    if not exists(spark, path):
        return None
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    metadata_hash = F.xxhash64("path", "length", "modificationTime")
    count, digest = files_df.agg(F.count("*"), F.bit_xor(metadata_hash)).first()
    return f"{count} files, digest {digest}, committed {is_committed(spark, path)}"


def read_last_byte(spark: SparkSession, path: str) -> bytes:
    """Read the last byte of a non-empty file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        stream.seek(fs.getFileStatus(hadoop_path).getLen() - 1)
        return bytes([stream.read()])
    finally:
        stream.close()


def publish_staged_folder(spark: SparkSession, staging_path: str, path: str) -> None:
    """Rename a staging folder to ``path``, which must not already exist."""
    (fs, source), (_, target) = _resolve_hadoop_path(
        spark, staging_path
    ), _resolve_hadoop_path(spark, path)
    fs.mkdirs(target.getParent())
    if fs.exists(target) or not fs.rename(source, target):
        raise OSError(f"Cannot publish {staging_path} as {path}")


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    """Write a small JSON document, overwriting any existing file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(json.dumps(document, indent=2).encode())
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> Any | None:
    """Read a small JSON document; return None if it is missing or invalid (e.g. truncated)."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        content = bytes(stream.readAllBytes())
    finally:
        stream.close()
    try:
        return json.loads(content)
    except json.JSONDecodeError:
        return None


class TemporaryFolder:
    """A uniquely named folder under ``parent``, deleted by ``remove`` or when Spark exits."""

    def __init__(self, spark: SparkSession, parent: str):
        self.path = f"{parent}/txnlens-{uuid.uuid4().hex}"
        self._system, self._location = _resolve_hadoop_path(spark, self.path)
        self._system.mkdirs(self._location)
        self._system.deleteOnExit(self._location)

    def remove(self) -> None:
        """Delete the folder immediately."""
        self._system.delete(self._location, True)
        self._system.cancelDeleteOnExit(self._location)
