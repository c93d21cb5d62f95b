"""Token id storage: fixed-size blocks, byte- or bit-shuffled and compressed with Zstandard.

The high bits of token ids are nearly constant and the low bits nearly random. Transposing a block
into one plane per byte or bit separates them, so each plane can be compressed independently.

A dataset is a directory with three parts. They are written through Spark, so any storage that Spark
supports will work, and failed tasks leave no partial output.

``chunks``
    One row per block, in uncompressed Parquet: its compressed ``planes``, a checksum, and the
    documents it overlaps. A *shard* is a range of ``doc_id``; only its last block may be partial.
``index``
    One row per chunk: the global offset of its first token, its size and its file.
``format.json``
    The layout and the start offset of each shard. It is written last.
"""

import zlib
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnlens.functions.columns import integer_array
from txnlens.llm.batches import from_bytes_and_offsets, map_slices
from txnlens.llm.rows import sanitize_text
from txnlens.llm.tokenization import TOKEN_ID_DTYPE, Encoder, concat_token_ids
from txnlens.operators.ordering import sort_balanced
from txnlens.schemas import require_columns
from txnlens.sources import files

# Offsets in a chunk are relative to the start of its shard.
_CHUNK_SCHEMA = (
    "first bigint, n_ids bigint, crc32 bigint, stored_bytes bigint, planes array<binary>,"
    " doc_ids array<bigint>, doc_bounds array<bigint>"
)
_SEGMENT_SCHEMA = (
    "doc_id bigint, start bigint, n_tokens bigint, position bigint, ids binary"
)
# Parquet's defaults assume small rows and would buffer thousands of chunks in memory.
_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "4",
}


@dataclass(frozen=True)
class Layout:
    """Block format settings: token ids per block, plane type (byte or bit) and zstd level."""

    block_ids: int = 1 << 18
    planes: str = "byte"
    level: int = 3

    def __post_init__(self) -> None:
        if self.block_ids < 1 or self.planes not in ("byte", "bit"):
            raise ValueError(
                f"Blocks need at least one id, and 'byte' or 'bit' planes: {self}"
            )

    def shuffle(self, ids: np.ndarray) -> list[bytes]:
        """Transpose a block into planes, least significant first, and compress each one."""
        planes = np.ascontiguousarray(
            ids.view(np.uint8).reshape(-1, TOKEN_ID_DTYPE.itemsize).T
        )
        if self.planes == "bit":
            planes = np.packbits(
                np.unpackbits(planes, axis=0, bitorder="little"), axis=1
            )
        compressor = zstandard.ZstdCompressor(level=self.level)
        return [compressor.compress(plane.tobytes()) for plane in planes]

    def unshuffle(self, compressed: list[bytes], n_ids: int) -> np.ndarray:
        """Decode the output of ``shuffle`` back into a block of token ids."""
        decompressed = b"".join(map(zstandard.decompress, compressed))
        planes = np.frombuffer(decompressed, np.uint8).reshape(len(compressed), -1)
        if self.planes == "bit":
            bits = np.unpackbits(planes, axis=1, count=n_ids)
            planes = np.packbits(bits, axis=0, bitorder="little")
        return np.ascontiguousarray(planes.T).ravel().view(TOKEN_ID_DTYPE)


DEFAULT_LAYOUT = Layout()


def write_token_files(
    documents: DataFrame, path: str, encoder: Encoder, layout: Layout = DEFAULT_LAYOUT
) -> "TokenFiles":
    """Overwrite the dataset at ``path`` with the token ids of all documents, sorted by ``doc_id``.

    Empty text is stored as just the end token. Null ``doc_id``s sort last, and rows with the same
    ``doc_id`` are all stored consecutively. Other columns are dropped. The sort shuffles the texts
    once; token ids never go through a Spark shuffle.
    """
    require_columns(documents, ["doc_id", "text"], "Writing token files")
    spark = documents.sparkSession
    texts = documents.select(
        F.col("doc_id").cast("bigint"), sanitize_text().alias("text")
    )
    encoder_bc = encoder.broadcast(spark)
    ordered = sort_balanced(texts, [F.col("doc_id").asc_nulls_last()])
    chunks = map_slices(
        ordered, partial(_encode_shard_chunks, encoder_bc, layout), _CHUNK_SCHEMA
    )
    chunks = chunks.withColumn("shard", F.spark_partition_id())
    files.write_json(spark, f"{path}/format.json", None)
    chunks.write.options(**_WRITE_OPTIONS).mode("overwrite").parquet(f"{path}/chunks")

    written_chunks = _read_chunks(spark, f"{path}/chunks")
    sizes = dict(written_chunks.groupBy("shard").agg(F.sum("n_ids")).collect())
    ordered_sizes = [sizes.get(shard, 0) for shard in range(max(sizes, default=-1) + 1)]
    shard_starts = list(accumulate(ordered_sizes, initial=0))
    written_chunks.select(
        (_shard_start_offset(shard_starts) + F.col("first")).alias("start"),
        "n_ids",
        "stored_bytes",
        F.col("_metadata.file_name").alias("file"),
    ).write.mode("overwrite").parquet(f"{path}/index")
    metadata = {
        "layout": asdict(layout),
        "end_id": encoder.end_id,
        "shard_starts": shard_starts,
    }
    files.write_json(spark, f"{path}/format.json", metadata)
    return TokenFiles(spark, path)


class TokenFiles:
    """Reader for a completed ``write_token_files`` dataset. Reading a corrupt chunk fails the job."""

    def __init__(self, spark: SparkSession, path: str):
        metadata = files.read_json(spark, f"{path}/format.json")
        if metadata is None:
            raise FileNotFoundError(f"No completely written token files at {path}")
        self._spark, self._path = spark, path
        self._shard_starts = metadata["shard_starts"]
        self.layout = Layout(**metadata["layout"])
        self.n_ids = self._shard_starts[-1]

    def index(self) -> DataFrame:
        """Return each chunk's ``start``, ``n_ids``, ``stored_bytes`` and ``file``."""
        return self._spark.read.parquet(f"{self._path}/index")

    def documents(self) -> DataFrame:
        """Return each document's ``doc_id``, ``start`` (global offset), ``n_tokens`` and ``ids``.

        Only documents that span a chunk boundary are shuffled for reassembly.
        """
        segments = self._segments(_read_chunks(self._spark, f"{self._path}/chunks"))
        is_complete = (
            F.octet_length("ids") == F.col("n_tokens") * TOKEN_ID_DTYPE.itemsize
        )
        sorted_segments = F.sort_array(F.collect_list(F.struct("position", "ids")))[
            "ids"
        ]
        reassembled = (
            segments.where(~is_complete)
            .groupBy("doc_id", "start", "n_tokens")
            .agg(concat_token_ids(sorted_segments))
        )
        return segments.where(is_complete).drop("position").union(reassembled)

    def read_range(self, start: int, stop: int) -> np.ndarray:
        """Read the token ids in ``[start, stop)``, decoding only the overlapping chunks."""

        def overlaps(chunk_start: Column) -> Column:
            return (chunk_start < stop) & (chunk_start + F.col("n_ids") > start)

        index_rows = self.index().where(overlaps(F.col("start"))).collect()
        if not index_rows or start >= stop:
            return np.empty(0, TOKEN_ID_DTYPE)
        chunks = _read_chunks(
            self._spark, *{f"{self._path}/chunks/{row.file}" for row in index_rows}
        )
        chunks = chunks.where(
            overlaps(_shard_start_offset(self._shard_starts) + F.col("first"))
        )
        segments = sorted(self._segments(chunks).select("position", "ids").collect())
        ids = np.frombuffer(
            b"".join(segment.ids for segment in segments), TOKEN_ID_DTYPE
        )
        return ids[max(start - segments[0].position, 0) : stop - segments[0].position]

    def _segments(self, chunks: DataFrame) -> DataFrame:
        with_offsets = chunks.withColumn(
            "shard_start", _shard_start_offset(self._shard_starts)
        )
        return with_offsets.mapInArrow(
            partial(_decode_chunk_segments, self.layout), _SEGMENT_SCHEMA
        )


def _read_chunks(spark: SparkSession, *paths: str) -> DataFrame:
    return spark.read.schema(f"{_CHUNK_SCHEMA}, shard int").parquet(*paths)


def _shard_start_offset(shard_starts: list[int]) -> Column:
    return F.get(integer_array(shard_starts), F.col("shard"))


def _encode_shard_chunks(
    encoder: Broadcast[Encoder], layout: Layout, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Stream a shard's sorted documents into chunks, buffering only the unfinished block's ids."""
    chunk_start, buffer = 0, np.empty(0, TOKEN_ID_DTYPE)
    doc_ids, doc_bounds = pa.array([], pa.int64()), np.zeros(1, np.int64)

    def flush_chunk() -> pa.RecordBatch:
        nonlocal chunk_start, buffer, doc_ids, doc_bounds
        block, buffer = buffer[: layout.block_ids], buffer[layout.block_ids :]
        planes, n_docs = layout.shuffle(block), int(
            np.searchsorted(doc_bounds, chunk_start + len(block))
        )
        chunk = {
            "first": [chunk_start],
            "n_ids": [len(block)],
            "crc32": [zlib.crc32(block)],
            "stored_bytes": [sum(map(len, planes))],
            "planes": [planes],
            "doc_ids": pa.ListArray.from_arrays([0, n_docs], doc_ids[:n_docs]),
            "doc_bounds": [doc_bounds[: n_docs + 1]],
        }
        chunk_start += len(block)
        n_completed = int(np.searchsorted(doc_bounds, chunk_start, side="right")) - 1
        doc_ids, doc_bounds = doc_ids[n_completed:], doc_bounds[n_completed:]
        return pa.record_batch(chunk)

    for batch in batches:
        ids, bounds = encoder.value.encode(batch["text"])
        buffer = np.concatenate([buffer, ids])
        doc_ids = pa.concat_arrays([doc_ids, batch["doc_id"]])
        doc_bounds = np.concatenate([doc_bounds, doc_bounds[-1] + bounds[1:]])
        while len(buffer) >= layout.block_ids:
            yield flush_chunk()
    if len(buffer):
        yield flush_chunk()


def _decode_chunk_segments(
    layout: Layout, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Decode each chunk into one segment per document that it overlaps."""
    for batch in batches:
        for row in range(len(batch)):
            (chunk,) = batch.slice(row, 1).to_pylist()
            chunk_start = chunk["shard_start"] + chunk["first"]
            ids = layout.unshuffle(chunk["planes"], chunk["n_ids"])
            if zlib.crc32(ids) != chunk["crc32"]:
                raise ValueError(
                    f"The chunk at position {chunk_start} does not match its checksum"
                )
            doc_bounds = np.array(chunk["doc_bounds"]) + chunk["shard_start"]
            segment_bounds = doc_bounds.clip(chunk_start, chunk_start + len(ids))
            segments = from_bytes_and_offsets(
                ids.view(np.uint8),
                (segment_bounds - chunk_start) * TOKEN_ID_DTYPE.itemsize,
            )
            yield pa.record_batch(
                {
                    "doc_id": pa.array(chunk["doc_ids"], pa.int64()),
                    "start": doc_bounds[:-1],
                    "n_tokens": np.diff(doc_bounds),
                    "position": segment_bounds[:-1],
                    "ids": segments.cast(pa.binary()),
                }
            )
