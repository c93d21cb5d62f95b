"""Near-duplicate text clustering using an exact Jaccard self-join on parity sketches.

1. Texts with identical shingle sets are deduplicated.
2. Similar sets share at least one sketch block (see ``parity_sketches``), so sketches are joined
   on block key within each size band. Prefix filtering drops up to ``spare`` of each sketch's most
   frequent blocks, which keeps boilerplate from making unrelated texts candidates.
3. Among the sets that share a block, one is selected as the *anchor*. All sets with the same
   anchor form a *candidate group*, so every similar pair appears in at least one group.
4. Members are verified against their anchor, which connects most near-duplicates in linear time.
   Only those still outside the anchor's cluster are then compared with their whole group: first by
   the Hamming distance of their sketches, then by their shingle sets.

A pair is skipped only if it is provably dissimilar or already connected, so the clusters match
those of the full join. Shingles are compared by 64-bit hashes.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from txnlens.llm.batches import group_into_lists, apply_text_udf
from txnlens.llm.parity_sketches import (
    JaccardSimilarity,
    to_signed_list_array,
    compact_sketches,
)
from txnlens.llm.rows import (
    DOCUMENT_KEY,
    alias_columns,
    join_results,
    document_key,
    sanitize_text,
)
from txnlens.llm.similarity import (
    TILE_KEY,
    mark_exact_duplicates,
    partition_into_tiles,
    assign_component_ids,
)
from txnlens.operators.components import connected_components, relabel
from txnlens.operators.joins import (
    SALT_COUNT,
    find_hot_keys,
    lookup_join,
    with_salt_count,
)
from txnlens.schemas import require_columns
from txnlens.sources.scratch import materialize

DEFAULT_SIMILARITY = JaccardSimilarity()
# Approximate number of shingles per tile block. Each comparison task holds two blocks.
BLOCK_SHINGLES = 1 << 18

_SKETCH_TYPE = (
    "struct<n_shingles: bigint, digest: binary,"
    " sketches: array<struct<keys: array<bigint>, spare: bigint>>>"
)
_BANDS_PER_SET = 2
# Fixed overhead of each set in a tile, measured in shingles.
_SET_OVERHEAD = 64


class CandidateGroups(NamedTuple):
    """Join candidates, grouped so that any two similar sets share at least one group.

    ``rows`` holds the documents as marked by ``mark_exact_duplicates``, ``members`` the distinct
    ``(anchor, node)`` pairs, and ``sets`` each member's ``node, n_shingles, shingles``.
    """

    rows: DataFrame
    members: DataFrame
    sets: DataFrame

    def tiles(self, members_df: DataFrame, block_shingles: int) -> GroupedData:
        """Join members to their shingle sets and group them into tiles of bounded size.

        ``members_df`` must include the ``class`` and ``is_probe`` columns.
        """
        weight = F.col("n_shingles") + _SET_OVERHEAD
        tiles = partition_into_tiles(
            members_df.join(self.sets, "node"), ["anchor"], weight, block_shingles
        )
        return tiles.groupBy("anchor", *TILE_KEY)


def jaccard_classes(
    documents: DataFrame,
    similarity: JaccardSimilarity = DEFAULT_SIMILARITY,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Cluster near-duplicates and return ``doc_id, n_shingles, component_id, kept`` for every row.

    Only ``doc_id`` and ``text`` are read. ``component_id`` is the minimum ``doc_id`` in the row's
    connected component of similar texts, with null ids sorted last. ``kept`` flags exactly one row
    with that id per cluster, even among duplicate rows. A text without words matches nothing, not
    even another text without words.
    """
    clusters = cluster_candidates(
        find_candidate_groups(documents, similarity), similarity, block_shingles
    )
    return clusters.select("doc_id", "n_shingles", "component_id", "kept")


def drop_near_duplicates(
    documents: DataFrame, similarity: JaccardSimilarity = DEFAULT_SIMILARITY
) -> DataFrame:
    """Return the rows that ``jaccard_classes`` flags as ``kept``, with all their columns."""
    keep_flags = (
        cluster_candidates(
            find_candidate_groups(documents, similarity), similarity, BLOCK_SHINGLES
        )
        .groupBy(*DOCUMENT_KEY)
        .agg(F.bool_and("kept").alias("all_stay"), F.bool_or("kept").alias("one_stays"))
    )
    duplicate_keys = materialize(
        keep_flags.where(~F.col("all_stay")), "near-duplicates"
    )
    unaffected_rows = join_results(
        documents, duplicate_keys.select(*DOCUMENT_KEY), document_key(), "left_anti"
    )
    keep_one_keys = duplicate_keys.where("one_stays").select(*DOCUMENT_KEY)
    if keep_one_keys.isEmpty():
        return unaffected_rows
    duplicate_rows = join_results(documents, keep_one_keys, document_key(), "left_semi")
    return unaffected_rows.union(duplicate_rows.dropDuplicates(["doc_id", "text"]))


def find_candidate_groups(
    documents: DataFrame, similarity: JaccardSimilarity
) -> CandidateGroups:
    """Compute each text's sketches and self-join them on block key to build candidate groups."""
    require_columns(documents, ["doc_id", "text"], "The Jaccard join")
    texts = documents.select(
        "doc_id", *alias_columns(document_key()), sanitize_text().alias("text")
    )
    sketch_col = apply_text_udf(
        partial(_compute_sketches, similarity), _SKETCH_TYPE, F.col("text")
    )
    rows = texts.withColumn("sketched", sketch_col).select(
        "doc_id", *DOCUMENT_KEY, "sketched.*"
    )
    rows = mark_exact_duplicates(rows, "sketches")
    canonical_rows = rows.where(F.col("node") == F.col("original"))

    groups = materialize(
        _group_by_anchor(materialize(_prefix_filter_blocks(canonical_rows), "blocks")),
        "circles",
    )
    members = canonical_rows.join(groups.select("node").distinct(), "node")
    members = materialize(
        members.select("node", *DOCUMENT_KEY, "n_shingles"), "members"
    )
    shingles = apply_text_udf(
        partial(_compute_shingles, similarity), "array<bigint>", F.col("text")
    )
    join_keys = {name: F.col(name) for name in DOCUMENT_KEY}
    # Deduplicate by node, since duplicate input rows would each emit the same shingle set.
    shingle_sets = join_results(texts, members, join_keys, "inner").dropDuplicates(
        ["node"]
    )
    shingle_sets = materialize(
        shingle_sets.select("node", "n_shingles", shingles.alias("shingles")), "sets"
    )
    return CandidateGroups(rows, groups, shingle_sets)


def cluster_candidates(
    candidates: CandidateGroups, similarity: JaccardSimilarity, block_shingles: int
) -> DataFrame:
    """Assign ``component_id`` and ``kept`` to each row, verifying only the pairs needed."""

    def find_edges(members_df: DataFrame) -> DataFrame:
        tile_edges = candidates.tiles(members_df, block_shingles).applyInArrow(
            lambda tile: _find_tile_edges(similarity, tile), "a bigint, b bigint"
        )
        return materialize(tile_edges, "links")

    members, node = candidates.members, F.col("node")
    edges = find_edges(
        members.withColumns({"class": node, "is_probe": node == F.col("anchor")})
    )
    unresolved = materialize(
        _find_unresolved_groups(members, connected_components(edges)), "unsettled"
    )
    if not unresolved.isEmpty():
        edges = edges.union(find_edges(unresolved))
    return assign_component_ids(candidates.rows, edges, "doc_id")


def find_similar_pairs_in_tile(
    similarity: JaccardSimilarity, tile: pa.Table, cluster_ids: np.ndarray
) -> Iterator[tuple[int, int]]:
    """Yield the index pairs of similar rows in a tile whose ``cluster_ids`` differ.

    The caller may merge clusters by updating ``cluster_ids`` in place during iteration.
    """
    shingle_sets = [row.values.to_numpy().view(np.uint64) for row in tile["shingles"]]
    sizes = tile["n_shingles"].to_numpy()
    sketches = compact_sketches(shingle_sets)
    low_block, high_block = (tile[name][0].as_py() for name in TILE_KEY)
    blocks = tile["block"].to_numpy()
    for probe in np.flatnonzero(blocks == low_block):
        candidates = np.flatnonzero(
            (blocks == high_block) & (cluster_ids != cluster_ids[probe])
        )
        candidates = (
            candidates[candidates > probe] if low_block == high_block else candidates
        )
        hamming = np.bitwise_count(sketches[candidates] ^ sketches[probe]).sum(
            axis=1, dtype=np.int64
        )
        lower_bound = np.maximum(hamming, np.abs(sizes[candidates] - sizes[probe]))
        for other in candidates[
            lower_bound
            <= similarity.allowed_difference(sizes[probe], sizes[candidates])
        ]:
            if cluster_ids[other] != cluster_ids[probe] and similarity.holds(
                shingle_sets[probe], shingle_sets[other]
            ):
                yield probe, other


def _compute_sketches(similarity: JaccardSimilarity, texts: pa.Array) -> pa.Array:
    shingle_sets = similarity.shingle_sets(texts)
    entries = [
        (i, *sketch)
        for i, shingles in enumerate(shingle_sets)
        for sketch in similarity.block_keys(shingles)
    ]
    row_indices, keys, spare_counts = zip(*entries) if entries else ((), (), ())
    sketches = pa.StructArray.from_arrays(
        [to_signed_list_array(list(keys)), pa.array(spare_counts, pa.int64())],
        ["keys", "spare"],
    )
    return pa.StructArray.from_arrays(
        [
            pa.array(map(len, shingle_sets), pa.int64()),
            pa.array(
                [
                    xxh3_128_digest(shingles) if len(shingles) else None
                    for shingles in shingle_sets
                ],
                pa.binary(),
            ),
            group_into_lists(sketches, np.array(row_indices), len(shingle_sets)),
        ],
        ["n_shingles", "digest", "sketches"],
    )


def _compute_shingles(similarity: JaccardSimilarity, texts: pa.Array) -> pa.Array:
    return to_signed_list_array(similarity.shingle_sets(texts))


def _prefix_filter_blocks(canonical_rows: DataFrame) -> DataFrame:
    """Return the blocks each sketch shares with another, excluding its ``spare`` most frequent.

    All sketches rank blocks in the same global order, so two similar sets both keep the rarest
    block they share. A sketch with enough unique blocks keeps none.
    """
    sketch_id = (F.col("node") * _BANDS_PER_SET + F.col("band")).alias("sketch")

    def explode_sketch_field(field: str) -> DataFrame:
        return canonical_rows.select(
            "node", F.posexplode(f"sketches.{field}").alias("band", field)
        )

    blocks = explode_sketch_field("keys").select(
        sketch_id, F.explode("keys").alias("key")
    )
    sketch_window = Window.partitionBy("sketch")
    return (
        _with_key_frequency(blocks)
        .where(F.col("frequency") > 1)
        .join(
            explode_sketch_field("spare").select(sketch_id, "node", "spare"), "sketch"
        )
        .withColumn(
            "rank",
            F.row_number().over(sketch_window.orderBy(F.desc("frequency"), "key")),
        )
        .withColumn("surplus", F.count("*").over(sketch_window) - F.col("spare"))
        .where(F.col("rank") > F.col("spare"))
        .select("key", "node", "surplus")
    )


def _with_key_frequency(blocks: DataFrame) -> DataFrame:
    """Add each key's ``frequency`` in one shuffle. Hot keys are salted and rank above the rest."""
    hot_keys = find_hot_keys(blocks, ["key"])
    if hot_keys is None:
        return blocks.withColumn(
            "frequency", F.count("*").over(Window.partitionBy("key"))
        )
    salt_count = F.col(SALT_COUNT).cast("bigint")
    block_count = F.count("*").over(
        Window.partitionBy("key", F.pmod(F.xxhash64("sketch"), salt_count))
    )
    frequency = F.when(salt_count > 1, F.shiftleft(salt_count, 40)).otherwise(
        block_count
    )
    return (
        with_salt_count(blocks, ["key"], hot_keys)
        .withColumn("frequency", frequency)
        .drop(SALT_COUNT)
    )


def _group_by_anchor(blocks: DataFrame) -> DataFrame:
    """Return the distinct ``(anchor, node)`` pairs.

    A block's anchor is the set with the highest ``surplus``, i.e. the least unique content.
    """
    anchor_col = F.max_by("node", F.struct("surplus", "node")).alias("anchor")
    anchors = blocks.groupBy("key").agg(anchor_col, F.count("*").alias("sets"))
    anchors = materialize(anchors.where(F.col("sets") > 1).drop("sets"), "anchors")
    return (
        lookup_join(blocks, anchors, ["key"], "inner")
        .select("anchor", "node")
        .distinct()
    )


def _find_unresolved_groups(members: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the groups with members outside their anchor's cluster, flagging those as probes."""
    labelled = members.withColumns({"class": F.col("node"), "home": F.col("anchor")})
    labelled = relabel(relabel(labelled, "class", labels), "home", labels)
    flagged = labelled.withColumn("is_probe", F.col("class") != F.col("home")).drop(
        "home"
    )
    unresolved_anchors = materialize(
        flagged.where("is_probe").select("anchor").distinct(), "open-circles"
    )
    return lookup_join(flagged, unresolved_anchors, ["anchor"], "left_semi")


def _find_tile_edges(similarity: JaccardSimilarity, tile: pa.Table) -> pa.Table:
    """Return a spanning forest of a tile's verified similar pairs (fewer edges than members)."""
    nodes = tile["node"].to_numpy()
    cluster_ids = tile["class"].to_numpy().copy()
    edges = []
    for probe, other in find_similar_pairs_in_tile(similarity, tile, cluster_ids):
        cluster_ids[cluster_ids == cluster_ids[other]] = cluster_ids[probe]
        edges.append((probe, other))
    src, dst = nodes[np.array(edges, np.int64).reshape(-1, 2).T]
    return pa.table({"a": src, "b": dst})
