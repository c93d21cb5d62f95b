"""Vectorized processing of Arrow text batches within a task, in size-bounded slices."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

# Memory usage is a multiple of the input size, so a task processes about this much at a time.
SLICE_BYTES = 1 << 20

# Spark's default is 64 MB, and the JVM and the worker each hold several off-heap copies of a batch.
_ARROW_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

ASCII_WHITESPACE = b" \t\n\v\f\r"


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, text: Column
) -> Column:
    """Apply ``func`` as a scalar Arrow UDF over size-bounded slices; ``text`` must be non-null."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in iter_slices(texts):
                yield func(texts[row_slice])
        _release_arrow_memory()

    _limit_arrow_batch_size(SparkSession.active())
    # Mark the UDF non-deterministic so Spark does not inline it into a filter and run it twice.
    return F.arrow_udf(process_batches, return_type).asNondeterministic()(text)


def map_slices(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` over size-bounded slices; the ``text`` column must be non-null."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from func(
            batch[row_slice]
            for batch in batches
            for row_slice in iter_slices(batch["text"])
        )
        _release_arrow_memory()

    _limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(process_batches, schema)


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size at ``SLICE_BYTES``, unless the session already sets a limit."""
    if spark.conf.get(_ARROW_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_SETTING, SLICE_BYTES)


def _release_arrow_memory() -> None:
    """Release unused Arrow memory so that reused workers do not retain their peak allocation."""
    pa.default_memory_pool().release_unused()


def to_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array and its zero-based offsets."""
    binary_array = values.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = binary_array.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        binary_array.offset : binary_array.offset + len(binary_array) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes_and_offsets(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets; the inverse of ``to_bytes_and_offsets``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert element sizes to start offsets, followed by the end offset of the last element."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def group_into_lists(
    values: pa.Array | np.ndarray, list_indices: np.ndarray, num_lists: int
) -> pa.Array:
    """Group values into ``num_lists`` lists by ``list_indices``, which must be sorted ascending."""
    offsets = np.searchsorted(list_indices, np.arange(num_lists + 1))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def iter_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield consecutive row slices of about ``SLICE_BYTES`` each, never splitting a text."""
    offsets = to_bytes_and_offsets(texts)[1]
    start = 0
    while start < len(texts):
        stop = min(
            int(np.searchsorted(offsets, offsets[start] + SLICE_BYTES)), len(texts)
        )
        yield slice(start, stop)
        start = stop


def bytes_isin(data: np.ndarray, byte_values: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes in ``data`` that occur in ``byte_values``."""
    return np.isin(np.arange(256), list(byte_values)).take(data)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the SplitMix64 finalizer, which is bijective."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, flattened and dictionary-encoded.

    Word ``i`` is ``vocabulary[codes[i]]`` and spans bytes ``starts[i]`` to ``ends[i]`` of the
    concatenated texts. Text ``t`` contains the words from ``bounds[t]`` to ``bounds[t + 1]``.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, separators: bytes = ASCII_WHITESPACE) -> "Words":
        """Split texts into words on runs of the given ASCII separators."""
        data, text_offsets = to_bytes_and_offsets(texts)
        in_word = ~bytes_isin(data, separators)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[text_offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        encoded = from_bytes_and_offsets(
            data[in_word], sizes_to_offsets(ends - starts)
        ).dictionary_encode()
        bounds = np.searchsorted(starts, text_offsets)
        return cls(encoded.dictionary, encoded.indices.to_numpy(), bounds, starts, ends)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across tasks."""
        vocabulary_hashes = map(
            xxh3_64_intdigest, self.vocabulary.to_numpy(zero_copy_only=False)
        )
        return np.fromiter(vocabulary_hashes, np.uint64, len(self.vocabulary))[
            self.codes
        ]
