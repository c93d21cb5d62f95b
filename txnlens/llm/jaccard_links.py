"""Per-document counts of similar documents, computed without materializing the Jaccard join.

Clustering needs only a few of the similar pairs, but counting needs all of them, so it costs more.
Jaccard distance satisfies the triangle inequality: the sets within half the allowed distance of a
given set form a *clique* of mutually similar sets, which are counted without being compared. Other
pairs are verified in bounded tiles and counted only in the first candidate group they share.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnlens.llm.jaccard_join import (
    BLOCK_SHINGLES,
    DEFAULT_SIMILARITY,
    CandidateGroups,
    cluster_candidates,
    find_candidate_groups,
    find_similar_pairs_in_tile,
)
from txnlens.llm.parity_sketches import JaccardSimilarity
from txnlens.operators.joins import lookup_join
from txnlens.sources.scratch import materialize

# Prevents floating-point error from admitting a set that lies just outside a clique's radius.
_MARGIN = 1e-6


def count_links(
    documents: DataFrame,
    similarity: JaccardSimilarity = DEFAULT_SIMILARITY,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return the ``jaccard_classes`` output plus ``n_links``, the number of other similar rows.

    Duplicate rows count as similar to each other. A text without words has no links.
    """
    candidates = find_candidate_groups(documents, similarity)
    nodes = materialize(_assign_cliques(candidates, similarity), "clumped")
    cross_clique_counts = candidates.tiles(
        _mark_probes(candidates.members, nodes), block_shingles
    ).applyInArrow(
        lambda tile: _count_links_in_tile(similarity, tile), "node bigint, links bigint"
    )
    clique_sizes = materialize(
        nodes.groupBy("class").agg(F.sum("copies").alias("all")), "clumps"
    )
    in_clique_counts = lookup_join(nodes, clique_sizes, ["class"]).select(
        "node", F.col("all") - F.col("copies")
    )
    totals = (
        cross_clique_counts.union(in_clique_counts)
        .groupBy("node")
        .agg(F.sum("links"))
        .toDF("original", "links")
    )

    clusters = cluster_candidates(candidates, similarity, block_shingles)
    with_counts = lookup_join(
        clusters, materialize(totals, "link-counts"), ["original"]
    )
    n_links = F.coalesce("links", F.lit(0)) + F.col("copies") - 1
    return with_counts.select(
        "doc_id", "n_shingles", "component_id", "kept", n_links.alias("n_links")
    )


def _assign_cliques(
    candidates: CandidateGroups, similarity: JaccardSimilarity
) -> DataFrame:
    """Return each member's ``anchors``, ``copies`` and clique centre (as ``class``).

    The centre is the anchor of the member's largest candidate group if that anchor is close
    enough, and otherwise the member itself.
    """
    group_sizes = materialize(
        candidates.members.groupBy("anchor").count(), "circle-sizes"
    )
    nodes = (
        lookup_join(candidates.members, group_sizes, ["anchor"])
        .groupBy("node")
        .agg(
            F.collect_list("anchor").alias("anchors"),
            F.max_by("anchor", F.struct("count", "anchor")).alias("hub"),
        )
    )
    hub_sets = candidates.sets.toDF("hub", "hub_size", "hub_shingles")
    intersection_size = F.size(F.array_intersect("shingles", "hub_shingles"))
    jaccard = intersection_size / (
        F.col("n_shingles") + F.col("hub_size") - intersection_size
    )
    is_within_radius = jaccard >= (1 + similarity.threshold) / 2 + _MARGIN
    centre = F.when(is_within_radius, F.col("hub")).otherwise(F.col("node"))
    return (
        lookup_join(
            nodes.join(candidates.sets, "node"), hub_sets, ["hub"], keys_from=nodes
        )
        .select("node", "anchors", centre.alias("class"))
        .join(candidates.rows.select("node", "copies"), "node")
    )


def _mark_probes(members: DataFrame, nodes: DataFrame) -> DataFrame:
    """Set ``is_probe`` for the members outside their candidate group's largest clique."""
    member_cliques = members.join(nodes, "node")
    largest_col = F.max_by("class", F.struct("count", "class")).alias("largest")
    largest_cliques = (
        member_cliques.groupBy("anchor", "class")
        .count()
        .groupBy("anchor")
        .agg(largest_col)
    )
    joined = lookup_join(
        member_cliques,
        materialize(largest_cliques, "main-clumps"),
        ["anchor"],
        keys_from=members,
    )
    return joined.withColumn("is_probe", F.col("class") != F.col("largest")).drop(
        "largest"
    )


def _count_links_in_tile(similarity: JaccardSimilarity, tile: pa.Table) -> pa.Table:
    anchor = tile["anchor"][0].as_py()
    anchor_sets = list(map(set, tile["anchors"].to_pylist()))
    copy_counts = tile["copies"].to_numpy()
    link_counts = np.zeros(len(tile), np.int64)
    for probe, other in find_similar_pairs_in_tile(
        similarity, tile, tile["class"].to_numpy()
    ):
        if min(anchor_sets[probe] & anchor_sets[other]) == anchor:
            link_counts[probe] += copy_counts[other]
            link_counts[other] += copy_counts[probe]
    return pa.table({"node": tile["node"], "links": link_counts}).filter(
        link_counts > 0
    )
