"""Connected components for nodes of any orderable type, using only built-in Spark functions.

Uses local contraction (Łącki, Mirrokni and Włodarczyk, 2018): every node merges into the node
with the lowest hash within two hops, and the remaining edges are contracted again with new hashes.
A star of any size contracts in one iteration, and a path in a logarithmic number of iterations.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnlens.operators.components import relabel
from txnlens.operators.joins import lookup_join
from txnlens.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected ``edges (a, b)`` with its ``component``.

    A component is identified by one of its nodes. Self-loops and edges with a null endpoint are
    ignored, and nodes with no other edges are omitted.
    """
    contractions: list[DataFrame] = []
    while not (edges := materialize(_normalize_edges(edges), "edges")).isEmpty():
        contractions.append(
            materialize(_min_within_two_hops(edges, len(contractions)), "contracted")
        )
        edges = relabel(relabel(edges, "a", contractions[-1]), "b", contractions[-1])
    if not contractions:
        return edges.toDF("node", "component")
    labels = contractions.pop()
    for contraction in reversed(contractions):
        labels = materialize(relabel(contraction, "component", labels), "components")
    return labels


def _normalize_edges(edges: DataFrame) -> DataFrame:
    sorted_endpoints = [F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")]
    return edges.where(F.col("a") != F.col("b")).select(*sorted_endpoints).distinct()


def _min_within_two_hops(edges: DataFrame, iteration: int) -> DataFrame:
    def sort_key(node_col: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(iteration), node_col).alias("hash"),
            F.col(node_col).alias("node"),
        )

    directed_edges = edges.union(edges.select("b", "a")).toDF("node", "neighbour")
    one_hop_min = directed_edges.groupBy("node").agg(
        F.min(F.least(sort_key("node"), sort_key("neighbour"))).alias("lowest")
    )
    propagated = lookup_join(
        directed_edges, materialize(one_hop_min, "one-hop"), ["node"], "inner"
    )
    component = F.min("lowest")["node"].alias("component")
    return (
        propagated.groupBy("neighbour")
        .agg(component)
        .withColumnRenamed("neighbour", "node")
    )
