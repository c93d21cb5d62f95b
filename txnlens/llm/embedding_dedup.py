"""Near-duplicate embedding detection by LSH collision counting on random 1-D projections.

Each projection is sorted, and a vector collides with those inside a window centred on its own
value (Huang et al., 2015). Pairs that collide on enough projections are verified by exact cosine
similarity; the minimum collision count is derived from the target recall.

Each window contains a fixed fraction of all vectors, so counting over the whole table would be
quadratic. Vectors are therefore bucketed by the sign bits of additional projections in several
hash tables (the ``routing`` column), and collisions are counted within each bucket (``cell``). The
recall target accounts for this bucketing too. A pair is counted only in the first table where it
shares a bucket, and is never materialized: a task returns only each vector's link count and one
neighbour that preserves connectivity.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnlens.functions.draws import DEFAULT_SEED
from txnlens.llm.similarity import (
    TILE_KEY,
    mark_exact_duplicates,
    partition_into_tiles,
    assign_component_ids,
)
from txnlens.operators.joins import lookup_join
from txnlens.schemas import require_columns
from txnlens.sources.scratch import materialize

# Window half-width, as a multiple of the distance between two unit vectors at the threshold.
_WINDOW = 1.6
_QUERY_BATCH_SIZE = 128
_HUB_SAMPLE_SIZE = 1024
_NO_CLIQUE = -1
# Quantization steps per unit for bucketing. Integer sums are exact regardless of summation order.
_GRID = 1 << 18
_ROUTED_SCHEMA = "node bigint, copies bigint, cells array<bigint>, clump int"


@dataclass(frozen=True)
class LshSearch:
    """LSH search parameters, including the similarity threshold and target recall.

    A pair exactly at the cosine ``threshold`` is found with probability at least ``recall``, which
    rises for more similar pairs. A task compares two blocks of about ``block_vectors`` vectors.
    """

    threshold: float = 0.95
    recall: float = 0.999
    projections: int = 32
    block_vectors: int = 4096
    seed: int = DEFAULT_SEED

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold < 1
            and 0 < self.recall < 1
            and 8 <= self.projections <= 255
        ):
            raise ValueError(
                f"Shares must lie between 0 and 1, with 8 to 255 projections: {self}"
            )

    @property
    def half_window(self) -> float:
        """The maximum distance at which two projected values collide."""
        return _WINDOW * math.sqrt(2 - 2 * self.threshold)

    @property
    def least_collisions(self) -> int:
        """The highest collision threshold with a miss rate of at most ``(1 - recall) / 2``."""
        collision_prob = math.erf(_WINDOW / math.sqrt(2))
        trials = self.projections
        miss_prob = 0.0
        for count in range(trials):
            miss_prob += (
                math.comb(trials, count)
                * collision_prob**count
                * (1 - collision_prob) ** (trials - count)
            )
            if miss_prob > (1 - self.recall) / 2:
                return count
        return trials

    def routing(self, num_vectors: int) -> tuple[int, int]:
        """Return the number of hash tables and the number of sign bits per table.

        These target half-full blocks and use the other half of the ``1 - recall`` miss budget.
        """
        num_bits = math.ceil(math.log2(max(2 * num_vectors / self.block_vectors, 1)))
        same_bucket_prob = (1 - math.acos(self.threshold) / math.pi) ** num_bits
        return (
            math.ceil(math.log((1 - self.recall) / 2, 1 - same_bucket_prob))
            if num_bits
            else 1
        ), num_bits

    def directions(self, dimension: int, count: int, purpose: int) -> np.ndarray:
        """Return Gaussian directions as columns, identical across tasks, independent per purpose."""
        return np.random.default_rng([self.seed, purpose]).standard_normal(
            (dimension, count)
        )

    def cells(
        self, unit_vectors: np.ndarray, num_tables: int, num_bits: int
    ) -> np.ndarray:
        """Return each unit vector's bucket in every hash table, deterministically across tasks."""
        num_vectors, dimension = unit_vectors.shape
        hyperplanes = self.directions(dimension, num_tables * num_bits, purpose=0)
        sign_bits = np.rint(unit_vectors * _GRID) @ np.rint(hyperplanes * _GRID) > 0
        return sign_bits.reshape(num_vectors, num_tables, num_bits) @ (
            1 << np.arange(num_bits)
        ) + (dimension << num_bits)


DEFAULT_SEARCH = LshSearch()


def cluster_embeddings(
    vectors: DataFrame, search: LshSearch = DEFAULT_SEARCH
) -> DataFrame:
    """Return ``vec_id, n_links, component_id, kept`` for every row of ``(vec_id, embedding)``.

    ``n_links`` counts the other directly linked rows, ``component_id`` is the minimum id in the
    connected component, and ``kept`` marks one row with that id per component. Cosine similarity
    is computed in double precision, and no pair below the threshold is linked. Duplicate rows link
    to each other, and null ids sort last. A vector that is null, empty or zero, or has a null or
    non-finite element, has no links, and vectors of different dimensions are never linked. No
    other column is read.
    """
    require_columns(vectors, ["vec_id", "embedding"], "Embedding de-duplication")
    vector = F.col("embedding")
    is_valid = F.forall(vector, lambda x: F.abs(x) < math.inf) & F.exists(
        vector, lambda x: x != 0
    )
    digest = F.concat_ws(":", *[F.xxhash64(F.lit(salt), vector) for salt in (1, 2)])
    rows = vectors.select("vec_id", vector, F.when(is_valid, digest).alias("digest"))
    rows = mark_exact_duplicates(rows, "vectors")
    distinct_vectors = rows.where(
        (F.col("node") == F.col("original")) & F.col("digest").isNotNull()
    )

    num_vectors = distinct_vectors.count()
    neighbours = materialize(
        _find_neighbours(
            _route_vectors(distinct_vectors, num_vectors, search), num_vectors, search
        ),
        "neighbours",
    )
    link_counts = neighbours.groupBy(F.col("node").alias("original")).agg(
        F.sum("links").alias("links")
    )
    components = assign_component_ids(
        rows, neighbours.select("node", "neighbour").toDF("a", "b"), "vec_id"
    )
    n_links = F.coalesce("links", F.lit(0)) + F.col("copies") - 1
    with_link_counts = lookup_join(
        components, materialize(link_counts, "link-counts"), ["original"]
    )
    return with_link_counts.select(
        "vec_id", n_links.alias("n_links"), "component_id", "kept"
    )


def _route_vectors(
    distinct_vectors: DataFrame, num_vectors: int, search: LshSearch
) -> DataFrame:
    """Materialize the vectors with their bucket in every hash table and their clique id."""
    sample = (
        distinct_vectors.orderBy("digest")
        .limit(_HUB_SAMPLE_SIZE)
        .select("embedding")
        .toArrow()
    )
    assign_buckets = partial(
        _assign_cells,
        search,
        search.routing(num_vectors),
        _find_hubs(sample, num_vectors, search),
    )
    schema = f"{_ROUTED_SCHEMA}, embedding {distinct_vectors.schema['embedding'].dataType.simpleString()}"
    routed = distinct_vectors.select("node", "copies", "embedding").mapInArrow(
        assign_buckets, schema
    )
    return materialize(routed, "routed")


def _find_hubs(
    sample: pa.Table, num_vectors: int, search: LshSearch
) -> list[np.ndarray]:
    """Return unit centroids of near-duplicate groups estimated from a sample to exceed one block.

    All vectors within half the threshold angle of a hub form a clique (the ``clump`` column). By
    the triangle inequality they are all linked, so a large group needs no internal comparisons.
    """
    density_threshold = max(2, len(sample) * search.block_vectors / max(num_vectors, 1))
    hubs = []
    for _, unit_vectors in _group_by_dimension(sample):
        is_close = unit_vectors @ unit_vectors.T >= _clique_cosine_threshold(search)
        while is_close.sum(axis=1).max() > density_threshold:
            is_member = is_close[is_close.sum(axis=1).argmax()].copy()
            centroid = unit_vectors[is_member].mean(axis=0)
            hubs.append(centroid / np.linalg.norm(centroid))
            is_close[:, is_member] = False
    return hubs


def _clique_cosine_threshold(search: LshSearch) -> float:
    return math.cos(math.acos(search.threshold) / 2) + 1e-9


def _group_by_dimension(rows: pa.Table) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Yield the rows for each embedding dimension along with their L2-normalized vectors."""
    dimensions = pc.list_value_length(rows["embedding"])
    for dimension in pc.unique(dimensions):
        group = rows.filter(pc.equal(dimensions, dimension))
        values = (
            pc.list_flatten(group["embedding"])
            .to_numpy()
            .astype(float)
            .reshape(len(group), -1)
        )
        values /= np.abs(values).max(axis=1, keepdims=True)
        yield group, values / np.linalg.norm(values, axis=1, keepdims=True)


def _assign_cells(
    search: LshSearch,
    routing: tuple[int, int],
    hubs: list[np.ndarray],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    num_tables, num_bits = routing
    for batch in batches:
        for rows, unit_vectors in _group_by_dimension(pa.table(batch)):
            num_vectors, dimension = unit_vectors.shape
            buckets = search.cells(unit_vectors, num_tables, num_bits)
            clique_ids = np.full(num_vectors, _NO_CLIQUE, np.int32)
            for hub_index, hub in enumerate(hubs):
                if len(hub) == dimension:
                    clique_ids[
                        (clique_ids == _NO_CLIQUE)
                        & (unit_vectors @ hub >= _clique_cosine_threshold(search))
                    ] = hub_index
            bucket_lists = pa.ListArray.from_arrays(
                np.arange(num_vectors + 1) * num_tables, buckets.ravel()
            )
            routed = rows.add_column(2, "cells", [bucket_lists]).add_column(
                3, "clump", [clique_ids]
            )
            yield from routed.to_batches()


def _find_neighbours(
    routed: DataFrame, num_vectors: int, search: LshSearch
) -> DataFrame:
    """Return ``node, links, neighbour`` rows: partial link counts and edges for connectivity."""
    bucket_key = ["routing", "cell"]
    # Tiles recompute the other buckets: shuffling them would be quadratic in the number of tables.
    members = routed.select("*", F.posexplode("cells").alias(*bucket_key)).drop("cells")
    in_clique = F.col("clump") != _NO_CLIQUE
    dominant_cliques = (
        members.where(in_clique)
        .groupBy(*bucket_key)
        .agg(F.mode("clump").alias("main_clump"))
    )
    members = lookup_join(
        members, materialize(dominant_cliques, "main-clumps"), bucket_key
    )
    members = members.withColumn(
        "is_probe", ~F.col("clump").eqNullSafe(F.col("main_clump"))
    )
    tile_edges = (
        partition_into_tiles(
            members.drop("main_clump"), bucket_key, F.lit(1), search.block_vectors
        )
        .groupBy(*bucket_key, *TILE_KEY)
        .applyInArrow(
            lambda tile: _find_tile_edges(search, search.routing(num_vectors), tile),
            "node bigint, links bigint, neighbour bigint",
        )
    )
    clique_members = routed.where(in_clique)
    clique_stats = clique_members.groupBy("clump").agg(
        F.sum("copies").alias("all"), F.min("node").alias("least")
    )
    # Safe to broadcast: there are fewer cliques than sampled vectors.
    clique_edges = clique_members.join(F.broadcast(clique_stats), "clump")
    return tile_edges.union(
        clique_edges.select("node", F.col("all") - F.col("copies"), "least")
    )


def _find_tile_edges(
    search: LshSearch, routing: tuple[int, int], tile: pa.Table
) -> pa.Table:
    ((_, unit_vectors),) = _group_by_dimension(tile)
    nodes, copies, clique_ids = (
        tile[name].to_numpy() for name in ("node", "copies", "clump")
    )
    buckets = search.cells(unit_vectors, *routing)
    link_counts = np.zeros(len(tile), np.int64)
    roots = np.arange(len(tile))
    for queries, candidates, collision_mask in _iter_candidate_pairs(
        search, tile, unit_vectors
    ):
        is_linked = collision_mask & (
            unit_vectors[queries] @ unit_vectors[candidates].T >= search.threshold
        )
        is_linked &= (clique_ids[queries, None] != clique_ids[candidates]) | (
            clique_ids[candidates] == _NO_CLIQUE
        )
        for earlier_buckets in buckets.T[: tile["routing"][0].as_py()]:
            is_linked &= earlier_buckets[queries, None] != earlier_buckets[candidates]
        link_counts[queries] += is_linked @ copies[candidates]
        link_counts[candidates] += copies[queries] @ is_linked
        for row in np.flatnonzero(is_linked.any(axis=1)):
            merge_mask = np.zeros(len(roots), bool)
            merge_mask[roots[candidates[is_linked[row]]]] = True
            roots[merge_mask[roots]] = roots[queries[row]]
    has_links = link_counts > 0
    return pa.table(
        {
            "node": nodes[has_links],
            "links": link_counts[has_links],
            "neighbour": nodes[roots[has_links]],
        }
    )


def _iter_candidate_pairs(
    search: LshSearch, tile: pa.Table, unit_vectors: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield query indices, candidate indices and a mask of the pairs with enough collisions."""
    projections = (
        unit_vectors
        @ search.directions(unit_vectors.shape[1], search.projections, purpose=1)
    ).T
    rank_type = np.min_scalar_type(len(unit_vectors))
    ranks, window_starts, window_widths = np.empty((3, *projections.shape), rank_type)
    for i, (values, sorted_values) in enumerate(zip(projections, np.sort(projections))):
        ranks[i] = np.searchsorted(sorted_values, values)
        window_starts[i] = np.searchsorted(sorted_values, values - search.half_window)
        window_widths[i] = (
            np.searchsorted(sorted_values, values + search.half_window, "right")
            - window_starts[i]
        )

    low_block, high_block = (tile[key][0].as_py() for key in TILE_KEY)
    left, right = (
        np.flatnonzero(tile["block"].to_numpy() == block)
        for block in (low_block, high_block)
    )
    min_collisions = search.least_collisions
    for offset in range(0, len(left), _QUERY_BATCH_SIZE):
        queries = left[offset : offset + _QUERY_BATCH_SIZE]
        candidates = right[offset:] if low_block == high_block else right
        counts = np.zeros((len(queries), len(candidates)), np.uint8)
        for rank, start, width in zip(ranks, window_starts, window_widths):
            # Unsigned subtraction wraps for ranks below the window, so one test checks both bounds.
            counts += (
                rank[candidates] - start[queries, None] < width[queries, None]
            ).view(np.uint8)
        collision_mask = (
            np.triu(counts >= min_collisions, 1)
            if low_block == high_block
            else counts >= min_collisions
        )
        row_mask = collision_mask.any(axis=1)
        column_mask = collision_mask.any(axis=0)
        if row_mask.any():
            yield queries[row_mask], candidates[column_mask], collision_mask[row_mask][
                :, column_mask
            ]
