"""Connected components by iterative, per-partition graph contraction."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnlens.operators.joins import lookup_join
from txnlens.operators.ordering import POSITION, with_position
from txnlens.sources.scratch import create_literal_df, materialize

EDGES_PER_TASK = 500_000

_LABELS_SCHEMA = "node bigint, component bigint"


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each node of the undirected ``edges (a, b)`` with its connected ``component``.

    The label is one of the component's nodes; nodes with no edge to another node are omitted.
    In each iteration, every task contracts the connected nodes in its partition of the edges into
    the node with the lowest hash. Rehashing on each iteration stops long chains from contracting
    one edge at a time, so the number of iterations is logarithmic in the size of the graph.
    """
    label_history: list[DataFrame] = []
    while True:
        edges = with_position(_deduplicate_edges(edges), ["a", "b"])
        edge_count = edges.count()
        if edge_count == 0:
            break
        label_history.append(
            _merge_within_partitions(edges, edges_per_task, len(label_history))
        )
        if edge_count <= edges_per_task:
            break
        edges = relabel(
            relabel(edges.select("a", "b"), "a", label_history[-1]),
            "b",
            label_history[-1],
        )
    if not label_history:
        return create_literal_df(edges.sparkSession, [], _LABELS_SCHEMA)
    labels = label_history.pop()
    for previous_labels in reversed(label_history):
        labels = materialize(
            relabel(previous_labels, "component", labels), "components"
        )
    return labels


def relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace the nodes in ``column`` with their component labels; leave unmatched nodes as is."""
    lookup = labels.select(
        F.col("node").alias(column), F.col("component").alias("_label")
    )
    labelled = lookup_join(df, lookup, [column], part_of=labels)
    return labelled.withColumn(column, F.coalesce("_label", column)).drop("_label")


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.where(F.col("a") != F.col("b"))
    return non_loop_edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()


def _merge_within_partitions(
    edges: DataFrame, edges_per_task: int, iteration: int
) -> DataFrame:
    partitioned_edges = edges.select(
        F.floor(F.col(POSITION) / edges_per_task).alias("piece"),
        *[F.col(endpoint).cast("bigint") for endpoint in "ab"],
        *[
            F.xxhash64(F.lit(iteration), endpoint).alias(f"hash_{endpoint}")
            for endpoint in "ab"
        ],
    )
    local_labels = partitioned_edges.groupBy("piece").applyInArrow(
        _find_local_components, f"{_LABELS_SCHEMA}, hash bigint"
    )
    labels = local_labels.groupBy("node").agg(
        F.min_by("component", "hash").alias("component")
    )
    return materialize(labels, "components")


def _find_local_components(piece: pa.Table) -> pa.Table:
    endpoints = np.concatenate([piece["a"].to_numpy(), piece["b"].to_numpy()])
    endpoint_hashes = np.concatenate(
        [piece["hash_a"].to_numpy(), piece["hash_b"].to_numpy()]
    )
    hashes, first_indices, node_indices = np.unique(
        endpoint_hashes, return_index=True, return_inverse=True
    )
    a, b = node_indices.reshape(2, -1)
    root = np.arange(len(hashes))
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        for _ in range(math.ceil(math.log2(len(root)))):
            root = root[root]
    nodes = endpoints[first_indices]
    return pa.table({"node": nodes, "component": nodes[root], "hash": hashes[root]})
