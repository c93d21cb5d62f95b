"""Exact grid-based density clustering (DBSCAN), following Gan and Tao (2015).

In dense data almost all nearby rows are neighbours, so neighbour pairs are never fully enumerated.
Space is partitioned into cells whose diagonal is the neighbourhood radius. A dense cell contains
only core points, and all core points in a cell share a cluster. Three small steps remain:

* run a k-nearest-neighbour search for points in sparse cells;
* connect nearby cells whose most central points are neighbours;
* run an exact nearest-neighbour check on nearby cells that are still disconnected.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnlens.operators.components import connected_components, relabel
from txnlens.operators.joins import lookup_join
from txnlens.operators.neighbours import find_nearest_neighbours
from txnlens.operators.ordering import POSITION, with_position
from txnlens.operators.scaling import standardize_columns
from txnlens.session import get_shuffle_partitions
from txnlens.sources.scratch import materialize

RADIUS = 0.5
MIN_POINTS = 5


def density_clusters(
    df: DataFrame,
    features: Sequence[str],
    radius: float = RADIUS,
    min_points: int = MIN_POINTS,
) -> DataFrame:
    """Cluster the rows of a materialized table on the z-scores of a few features."""
    return cluster_points(
        df, standardize_columns(df, list(features)), radius, min_points
    )


def cluster_points(
    df: DataFrame, coordinates: Sequence[Column], radius: float, min_points: int
) -> DataFrame:
    """Run DBSCAN and return ``(id_x, point_kind, cluster_id)`` for each input row.

    A point is ``core`` if at least ``min_points`` points, including itself, are within ``radius``.
    Otherwise it is ``border`` if it has a core neighbour, or ``noise`` if not. The cluster ID is
    the minimum ``id_x`` of the cluster's core points, and a border point takes the lowest cluster
    ID among its core neighbours. Each cell has about ``5 ** dimensions`` neighbouring cells, so
    this is only suitable for low-dimensional data.
    """
    dimensions = len(coordinates)
    cell_width = radius / math.sqrt(dimensions)
    points = materialize(
        df.select(
            F.monotonically_increasing_id().alias("id"),
            "id_x",
            F.array(*coordinates).alias("point"),
            F.array(
                *[F.floor(coordinate / cell_width) for coordinate in coordinates]
            ).alias("cell"),
        ),
        "points",
    )
    non_core = _find_non_core_points(points, dimensions, radius, min_points)
    core = lookup_join(points, non_core.select("id"), ["id"], "left_anti")
    clustered = _cluster_core_points(core, dimensions, radius)

    neighbour_pairs = non_core.select(
        F.col("id").alias("outsider"), F.explode("neighbours").alias("id")
    )
    border_points = (
        neighbour_pairs.join(clustered, "id")
        .groupBy("outsider")
        .agg(F.min("cluster_id"))
    )
    point_kind = F.when(F.col("cluster_id").isNull(), "noise").otherwise("border")
    non_core_labels = (
        lookup_join(points, non_core.select("id"), ["id"], "left_semi")
        .join(border_points.toDF("id", "cluster_id"), "id", "left")
        .select("id_x", point_kind.alias("point_kind"), "cluster_id")
    )
    core_labels = clustered.select(
        "id_x", F.lit("core").alias("point_kind"), "cluster_id"
    )
    return core_labels.unionByName(non_core_labels)


def _find_non_core_points(
    points: DataFrame, dimensions: int, radius: float, min_points: int
) -> DataFrame:
    """Return the ``id`` and all ``neighbours`` of each non-core point.

    Only points in sparse cells are queried, and only cells near a sparse cell are searched.
    """
    cells = materialize(points.groupBy("cell").count(), "cell-sizes")
    sparse_cells = cells.where(F.col("count") < min_points).select("cell")
    neighbour_cells = _explode_neighbour_cells(sparse_cells, F.col("cell"), dimensions)
    neighbour_cells = neighbour_cells.select(
        F.array(*[f"at_{axis}" for axis in range(dimensions)]).alias("cell")
    )
    target_cells = lookup_join(
        neighbour_cells, cells.select("cell"), ["cell"], "left_semi"
    )
    target_cells = materialize(target_cells.distinct(), "near-cells")
    queries = lookup_join(points, sparse_cells, ["cell"], "left_semi")
    targets = materialize(
        lookup_join(points, target_cells, ["cell"], "left_semi"), "reachable"
    )
    matches = find_nearest_neighbours(queries, targets, min_points, max_distance=radius)
    neighbour_lists = matches.groupBy("id").agg(
        F.collect_list("neighbour_id").alias("neighbours")
    )
    return materialize(
        neighbour_lists.where(F.size("neighbours") < min_points), "non-core"
    )


def _cluster_core_points(core: DataFrame, dimensions: int, radius: float) -> DataFrame:
    cells = _summarize_cells(core, dimensions, radius)
    pairs = materialize(
        _find_candidate_cell_pairs(cells, dimensions, radius), "cell-pairs"
    )
    groups = connected_components(pairs.where("is_linked"))
    cells = relabel(
        cells.select("cell", "id_x", F.col(POSITION).alias("group")), "group", groups
    )
    cells = materialize(cells, "cell-groups")

    edges = _find_edges_between_groups(
        core, cells, pairs.where(~F.col("is_linked")), groups, radius
    )
    cells = relabel(cells, "group", connected_components(edges))
    cluster_ids = materialize(
        cells.groupBy("group").agg(F.min("id_x").alias("cluster_id")), "clusters"
    )
    cell_clusters = materialize(
        lookup_join(cells, cluster_ids, ["group"]).select("cell", "cluster_id"),
        "cell-names",
    )
    return lookup_join(core, cell_clusters, ["cell"], "inner").select(
        "id", "id_x", "cluster_id"
    )


def _euclidean_norm(differences: Sequence[Column]) -> Column:
    return F.sqrt(
        sum((difference * difference for difference in differences), F.lit(0.0))
    )


def _summarize_cells(core: DataFrame, dimensions: int, radius: float) -> DataFrame:
    """Compute each cell's size, minimum ``id_x``, most central point, bounding box and index."""
    cell_width = radius / math.sqrt(dimensions)
    axes = range(dimensions)
    point, cell = F.col("point"), F.col("cell")
    distance_to_centre = _euclidean_norm(
        [point[axis] - (cell[axis] + 0.5) * cell_width for axis in axes]
    )
    cells = core.groupBy("cell").agg(
        F.count("*").alias("size"),
        F.min("id_x").alias("id_x"),
        F.min_by(point, distance_to_centre).alias("central"),
        F.array(*[F.min(point[axis]) for axis in axes]).alias("lows"),
        F.array(*[F.max(point[axis]) for axis in axes]).alias("highs"),
    )
    return with_position(cells, ["cell"])


def _explode_neighbour_cells(df: DataFrame, cell: Column, dimensions: int) -> DataFrame:
    """Explode each row into one per neighbouring cell ``(at_0, at_1, ...)``, including its own."""
    max_offset = math.ceil(math.sqrt(dimensions))
    for axis in range(dimensions):
        axis_range = F.sequence(cell[axis] - max_offset, cell[axis] + max_offset)
        df = df.withColumn(f"at_{axis}", F.explode(axis_range))
    return df


def _find_candidate_cell_pairs(
    cells: DataFrame, dimensions: int, radius: float
) -> DataFrame:
    """Find cell pairs that may contain neighbours; flag those with neighbouring central points."""
    axes = range(dimensions)
    a, b = F.col("first"), F.col("second")
    left_cells = cells.repartition(
        get_shuffle_partitions(cells.sparkSession), "cell"
    ).select(F.struct("*").alias("first"))
    left_cells = _explode_neighbour_cells(left_cells, a["cell"], dimensions)
    right_cells = cells.select(
        F.struct("*").alias("second"),
        *[F.col("cell")[axis].alias(f"at_{axis}") for axis in axes],
    )
    gaps = [
        F.greatest(
            a["lows"][axis] - b["highs"][axis],
            b["lows"][axis] - a["highs"][axis],
            F.lit(0),
        )
        for axis in axes
    ]
    central_distance = _euclidean_norm(
        [a["central"][axis] - b["central"][axis] for axis in axes]
    )
    # Emit each pair once, smaller cell first, since its points may become nearest-neighbour queries.
    is_smaller = F.array(a["size"], a[POSITION]) < F.array(b["size"], b[POSITION])
    return (
        left_cells.join(right_cells, [f"at_{axis}" for axis in axes])
        .where(is_smaller & (_euclidean_norm(gaps) <= radius))
        .select(
            a[POSITION].alias("a"),
            b[POSITION].alias("b"),
            a["cell"].alias("cell_a"),
            b["cell"].alias("cell_b"),
            (central_distance <= radius).alias("is_linked"),
        )
    )


def _find_edges_between_groups(
    core: DataFrame,
    cells: DataFrame,
    pairs: DataFrame,
    groups: DataFrame,
    radius: float,
) -> DataFrame:
    """Return edges ``(a, b)`` between distinct cell groups that have neighbouring core points."""
    cross_group_pairs = relabel(relabel(pairs, "a", groups), "b", groups).where(
        F.col("a") != F.col("b")
    )
    cross_group_pairs = materialize(cross_group_pairs, "open-pairs")
    query_cells = materialize(
        cross_group_pairs.select(F.col("cell_a").alias("cell"), "a", "b").distinct(),
        "asks",
    )
    target_cells = cells.join(
        cross_group_pairs, F.col("cell") == F.col("cell_b"), "left_semi"
    )
    target_cells = materialize(
        target_cells.select("cell", F.col("group").alias("b")), "asked"
    )
    # An extra dimension separates the groups by more than the radius, so each query only matches
    # points in its target group.
    augmented_point = F.array_append("point", F.col("b") * 2.0 * radius).alias("point")
    queries = materialize(
        lookup_join(core, query_cells, ["cell"], "inner").select(
            F.monotonically_increasing_id().alias("id"), augmented_point, "a", "b"
        ),
        "link-queries",
    )
    targets = materialize(
        lookup_join(core, target_cells, ["cell"], "inner").select(
            "id", augmented_point
        ),
        "targets",
    )
    matches = find_nearest_neighbours(queries, targets, 1, max_distance=radius)
    return queries.join(matches, "id", "left_semi").select("a", "b")
