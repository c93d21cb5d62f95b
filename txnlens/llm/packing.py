"""Bin packing of documents into as few training sequences as possible, splitting only long ones.

Spark computes a histogram of piece lengths. From that histogram alone, the planner rounds large
lengths up within groups of equal cardinality, finds the best configurations of the few rounded
sizes, substitutes the actual lengths, and adds the small pieces by best fit. Spark then ranks all
pieces by length and looks up each rank's placement. The plan covers the whole corpus, so it does
not depend on how the rows are partitioned.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnlens.functions.columns import named, integer_divide
from txnlens.llm.batches import sizes_to_offsets, from_bytes_and_offsets, map_slices
from txnlens.llm.packing_plan import Run, plan_runs
from txnlens.llm.rows import sanitize_text
from txnlens.llm.tokenization import TOKEN_ID_DTYPE, Encoder, concat_token_ids
from txnlens.operators.ordering import POSITION, with_position
from txnlens.schemas import require_columns
from txnlens.sources.scratch import create_literal_df, materialize

DEFAULT_CAPACITY = 2048
DEFAULT_NUM_GROUPS = 512
# A piece is small if its length is at most this fraction of the sequence capacity.
DEFAULT_SMALL_FRACTION = 0.3

_PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
_PLACEMENT_SCHEMA = "length bigint, first bigint, stop bigint, sequence bigint, each bigint, offset bigint"


def split_into_pieces(
    documents: DataFrame, encoder: Encoder, capacity: int = DEFAULT_CAPACITY
) -> DataFrame:
    """Tokenize each document and return its pieces as ``doc_id, piece, start, length, ids``.

    A document that fits in ``capacity`` is one piece; an empty one contains only the end token.
    Longer documents are split into full-capacity pieces, except that the first may be shorter.
    ``start`` is the piece's token offset within its document.
    """
    require_columns(documents, ["doc_id", "text"], "Packing")
    if capacity < 1:
        raise ValueError(f"A sequence must hold at least one token, not {capacity}")
    texts = documents.select(
        F.col("doc_id").cast("bigint"), sanitize_text().alias("text")
    )
    broadcast_encoder = encoder.broadcast(documents.sparkSession)
    return map_slices(
        texts, partial(_encode_and_split, broadcast_encoder, capacity), _PIECE_SCHEMA
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = DEFAULT_CAPACITY,
    num_groups: int = DEFAULT_NUM_GROUPS,
    small_fraction: float = DEFAULT_SMALL_FRACTION,
) -> DataFrame:
    """Add each piece's ``sequence_id`` and its ``offset`` in that sequence, both contiguous from 0.

    Pieces of equal length are placed in order of ``doc_id`` and ``piece``, and duplicates are each
    placed separately. Raises ``ValueError`` if a ``length`` is null or not between 1 and
    ``capacity``. All other columns are carried through the sort, so pass only those you need.
    """
    require_columns(pieces, ["doc_id", "piece", "length"], "Packing")
    if num_groups < 1:
        raise ValueError(f"At least one group is needed, not {num_groups}")
    input_cols = [named(name) for name in pieces.drop("sequence_id", "offset").columns]
    materialized = materialize(
        pieces.select("length", F.struct(*input_cols).alias("own")), "pieces"
    )
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    counts = dict(materialized.groupBy(valid_length).count().collect())
    if None in counts:
        raise ValueError(f"{counts[None]} pieces have no length from 1 to {capacity}")

    runs = plan_runs(counts, capacity, num_groups, int(small_fraction * capacity))
    placements = create_literal_df(
        pieces.sparkSession, _build_placements(runs), _PLACEMENT_SCHEMA
    )
    ranked = with_position(materialized, ["length", "own.doc_id", "own.piece"])
    rank = F.col(POSITION) - F.col("first")
    pieces_per_sequence = F.col("each")
    return (
        ranked.join(F.broadcast(placements), "length")
        .where((rank >= 0) & (F.col(POSITION) < F.col("stop")))
        .select(
            "own.*",
            (F.col("sequence") + integer_divide(rank, pieces_per_sequence)).alias(
                "sequence_id"
            ),
            (F.col("offset") + rank % pieces_per_sequence * F.col("length")).alias(
                "offset"
            ),
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate pieces into one row per ``sequence_id``, with ``ids, doc_ids, offsets``."""
    sorted_parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    parts = F.col("parts")
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_parts.alias("parts"))
        .select(
            "sequence_id",
            concat_token_ids(parts["ids"]).alias("ids"),
            parts["doc_id"].alias("doc_ids"),
            parts["offset"].alias("offsets"),
        )
    )


def _encode_and_split(
    encoder: Broadcast[Encoder], capacity: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        token_ids, doc_offsets = encoder.value.encode(batch["text"])
        doc_lengths = np.diff(doc_offsets)
        piece_counts = -(-doc_lengths // capacity)
        doc_indices = np.repeat(np.arange(len(doc_lengths)), piece_counts)
        piece_indices = (
            np.arange(len(doc_indices)) - sizes_to_offsets(piece_counts)[doc_indices]
        )
        piece_lengths = np.where(
            piece_indices == 0, (doc_lengths[doc_indices] - 1) % capacity + 1, capacity
        )
        piece_offsets = sizes_to_offsets(piece_lengths)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "piece": piece_indices.astype(np.int32),
                "start": piece_offsets[:-1] - doc_offsets[doc_indices],
                "length": piece_lengths,
                "ids": from_bytes_and_offsets(
                    token_ids.view(np.uint8), piece_offsets * TOKEN_ID_DTYPE.itemsize
                ).cast(pa.binary()),
            }
        )


def _build_placements(runs: Sequence[Run]) -> list[tuple[int, ...]]:
    """Build ``_PLACEMENT_SCHEMA`` rows mapping ranks ``[first, stop)`` to consecutive sequences.

    There is one row per length in each run, so the row count is bounded in terms of the capacity.
    """
    slots_by_length = defaultdict(list)
    sequence_id = 0
    for run in runs:
        offset = 0
        for length, pieces_per_sequence in run.contents:
            slots_by_length[length].append(
                (
                    run.sequences * pieces_per_sequence,
                    sequence_id,
                    pieces_per_sequence,
                    offset,
                )
            )
            offset += length * pieces_per_sequence
        sequence_id += run.sequences
    placements, first_rank = [], 0
    for length in sorted(slots_by_length):
        for num_pieces, *placement in slots_by_length[length]:
            placements.append((length, first_rank, first_rank + num_pieces, *placement))
            first_rank += num_pieces
    return placements
