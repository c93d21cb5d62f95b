"""Nearest neighbours by Euclidean distance, without comparing all pairs.

1. A bounded sample is used to partition the space into boxes with roughly equal point counts.
2. Every query searches its home box. The distance to its k-th candidate bounds the search radius.
3. A query then searches only the other boxes whose bounding box is within that radius.

Skew cannot overload a task: among duplicate points only the k lowest ids can ever be returned, so
only those are kept, and a box with many queries is salted over several tasks. The number of boxes
is bounded; a box that then holds too many points for a task is searched in slices.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnlens.functions.draws import random_fraction
from txnlens.operators.ordering import top_rows_per_key
from txnlens.operators.space import Boxes, PointIndex, as_matrix
from txnlens.session import get_shuffle_partitions
from txnlens.sources.scratch import create_literal_df, materialize

# Session setting: the minimum number of points that justifies a separate box, and so a task.
BOX_SETTING = "spark.txnlens.leastBoxPoints"
DEFAULT_MIN_BOX_POINTS = 500
MAX_BOXES = 1 << 16

_TASK_POINTS_MULTIPLIER = 200
_TARGET_POINTS_PER_NEIGHBOUR = 500
# The fraction of its search radius within which an approximate query searches other boxes.
_APPROX_RADIUS_FACTOR = 0.5
_SAMPLES_PER_BOX = 32
_QUERIES_PER_TASK = 200_000

_NEIGHBOURS_SCHEMA = "id bigint, place int, neighbour_id bigint, distance double"
_CANDIDATES_SCHEMA = "id bigint, point array<double>, box int, neighbour_ids array<bigint>, distances array<double>"


def find_nearest_neighbours(
    queries: DataFrame,
    points: DataFrame,
    k: int,
    *,
    max_distance: float = math.inf,
    exact: bool = True,
) -> DataFrame:
    """Find each query's ``k`` nearest ``points`` within ``max_distance``; ties go to lower ids.

    Both inputs have a bigint ``id``, unique among the queries, and a ``point`` array of doubles.
    ``points`` should be materialized. Returns ``(id, place, neighbour_id, distance)``.

    Unless ``exact``, a query skips boxes that are farther away than half its search radius.
    Regardless of the number of boxes, few neighbours are then missed, and each one returned is at
    most twice as far as the true neighbour of the same rank.
    """
    spark = points.sparkSession
    num_points, dimensions = points.agg(F.count("*"), F.max(F.size("point"))).first()
    if not num_points:
        return create_literal_df(spark, [], _NEIGHBOURS_SCHEMA)
    min_box_points = int(spark.conf.get(BOX_SETTING, str(DEFAULT_MIN_BOX_POINTS)))
    max_task_points = min_box_points * _TASK_POINTS_MULTIPLIER
    target_points = min(num_points // get_shuffle_partitions(spark), max_task_points)
    points_per_box = max(
        min_box_points,
        target_points,
        num_points // MAX_BOXES,
        0 if exact else k * _TARGET_POINTS_PER_NEIGHBOUR,
    )
    boxes = _partition_space(points, num_points, points_per_box)
    num_slices = math.ceil(points_per_box / max_task_points)
    eligible_points = top_rows_per_key(
        points.select("id", "point"), ["point"], ["id"], k
    )
    box_points = materialize(_assign_home_box(eligible_points, boxes), "residents")

    max_radius = F.lit(float(max_distance))
    kth_distance = F.get("distances", k - 1)
    candidates = _search_boxes(
        _assign_home_box(queries, boxes).withColumn("radius", max_radius),
        box_points,
        k,
        num_slices,
    )
    if not boxes.is_undivided:
        candidates = materialize(candidates, "home-finds")
        radius_queries = candidates.select(
            "id", "point", "box", kth_distance.alias("radius")
        )
        if num_slices > 1:
            radius_queries = radius_queries.groupBy("id", "point", "box").agg(
                F.min("radius").alias("radius")
            )
        radius_queries = radius_queries.withColumn(
            "radius", F.coalesce("radius", max_radius)
        )
        bounding_boxes = _fit_bounding_boxes(boxes, box_points, dimensions)
        replicated = _replicate_to_nearby_boxes(
            radius_queries,
            bounding_boxes,
            1.0 if exact else _APPROX_RADIUS_FACTOR,
            max_distance,
        )
        candidates = candidates.unionByName(
            _search_boxes(replicated, box_points, k, num_slices)
        )

    pairs = F.inline(F.arrays_zip("neighbour_ids", "distances")).alias(
        "neighbour_id", "distance"
    )
    nearest = top_rows_per_key(
        candidates.select("id", pairs), ["id"], ["distance", "neighbour_id"], k
    )
    return nearest.select("id", "place", "neighbour_id", "distance")


def knn_self_join(points: DataFrame, k: int, *, exact: bool = True) -> DataFrame:
    """Find each point's ``k`` nearest other points, as in ``find_nearest_neighbours``."""
    with_self = find_nearest_neighbours(points, points, k + 1, exact=exact)
    without_self = with_self.where(F.col("id") != F.col("neighbour_id"))
    return top_rows_per_key(without_self, ["id"], ["distance", "neighbour_id"], k)


def _partition_space(points: DataFrame, num_points: int, points_per_box: int) -> Boxes:
    if num_points <= points_per_box:
        return Boxes.cut(np.empty((0, 0)), 0)
    samples_per_box = min(_SAMPLES_PER_BOX, points_per_box)
    is_sampled = (
        random_fraction(F.struct("id", "point"), "boxes")
        < samples_per_box / points_per_box
    )
    sample = points.where(is_sampled).select("point").toArrow()
    return Boxes.cut(as_matrix(sample["point"]), samples_per_box)


def _assign_home_box(points: DataFrame, boxes: Boxes) -> DataFrame:
    @F.arrow_udf("int")
    def find_home_box(point: pa.Array) -> pa.Array:
        return pa.array(boxes.home(as_matrix(point)))

    box = F.lit(0) if boxes.is_undivided else find_home_box("point")
    return points.select("id", "point", box.alias("box"))


def _fit_bounding_boxes(boxes: Boxes, box_points: DataFrame, dimensions: int) -> Boxes:
    coordinates = [F.col("point")[axis] for axis in range(dimensions)]
    extents = box_points.groupBy("box").agg(
        F.array(*map(F.min, coordinates)), F.array(*map(F.max, coordinates))
    )
    box_ids, lower_bounds, upper_bounds = extents.toArrow().columns
    return boxes.around(
        box_ids.to_numpy(), as_matrix(lower_bounds), as_matrix(upper_bounds)
    )


def _replicate_to_nearby_boxes(
    queries: DataFrame, boxes: Boxes, radius_factor: float, max_distance: float
) -> DataFrame:
    """Replicate each query to every other box within ``radius_factor`` times its radius.

    A query with too few candidates has ``max_distance`` as its radius, which is not scaled.
    """

    def replicate(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            radii = batch["radius"].to_numpy()
            radii = np.where(radii < max_distance, radius_factor * radii, radii)
            row_indices, box_ids = boxes.within(as_matrix(batch["point"]), radii)
            is_other_box = box_ids != batch["box"].to_numpy()[row_indices]
            field_index = batch.schema.get_field_index("box")
            yield batch.take(row_indices[is_other_box]).set_column(
                field_index, "box", pa.array(box_ids[is_other_box])
            )

    return queries.mapInArrow(replicate, queries.schema)


def _search_boxes(
    queries: DataFrame, box_points: DataFrame, k: int, num_slices: int
) -> DataFrame:
    """Search each query's ``box``, returning id and distance arrays per slice, nearest first."""

    def search_box(query_table: pa.Table, point_table: pa.Table) -> pa.Table:
        distances = np.full((len(query_table), k), np.inf)
        ids = np.zeros((len(query_table), k), dtype=np.int64)
        if len(query_table) and len(point_table):
            index = PointIndex(
                as_matrix(point_table["location"]), point_table["resident"].to_numpy()
            )
            radii = query_table["radius"].to_numpy()
            distances, ids = index.nearest(as_matrix(query_table["point"]), radii, k)
        is_match = np.isfinite(distances)
        offsets = np.append(0, is_match.sum(axis=1).cumsum()).astype(np.int32)
        return (
            query_table.select(["id", "point", "box"])
            .append_column(
                "neighbour_ids", pa.ListArray.from_arrays(offsets, ids[is_match])
            )
            .append_column(
                "distances", pa.ListArray.from_arrays(offsets, distances[is_match])
            )
        )

    queries = materialize(queries, "queries")
    # Safe to broadcast: one row per box, and the number of boxes is bounded.
    salt_counts = F.broadcast(
        queries.groupBy("box").agg(
            F.ceil(F.count("*") / _QUERIES_PER_TASK).alias("shares")
        )
    )
    salted_queries = queries.join(salt_counts, "box").withColumn(
        "share", F.pmod(F.xxhash64("id"), "shares")
    )
    salted_queries = salted_queries.withColumn(
        "slice", F.explode(F.sequence(F.lit(0), F.lit(num_slices - 1)))
    )
    replicated_points = box_points.join(salt_counts, "box").select(
        F.col("box").alias("home"),
        F.explode(F.sequence(F.lit(0), F.col("shares") - 1)).alias("copy"),
        F.pmod(F.hash("id"), F.lit(num_slices)).alias("own_slice"),
        F.col("id").alias("resident"),
        F.col("point").alias("location"),
    )
    # Fix the partition count, because Spark would coalesce these CPU-heavy groups by byte size.
    num_partitions = get_shuffle_partitions(queries.sparkSession)
    query_keys = ("box", "share", "slice")
    point_keys = ("home", "copy", "own_slice")
    return (
        salted_queries.repartition(num_partitions, *query_keys)
        .groupBy(*query_keys)
        .cogroup(
            replicated_points.repartition(num_partitions, *point_keys).groupBy(
                *point_keys
            )
        )
        .applyInArrow(search_box, _CANDIDATES_SCHEMA)
    )
