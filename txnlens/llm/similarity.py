"""Shared near-duplicate search helpers: exact duplicate marking, tiling and component labelling."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnlens.operators.components import connected_components, relabel
from txnlens.operators.joins import lookup_join
from txnlens.sources.scratch import materialize

TILE_KEY = ("low_block", "high_block")


def mark_exact_duplicates(df: DataFrame, name: str) -> DataFrame:
    """Materialize rows with a unique ``node`` id and mark exact duplicates by ``digest``.

    Adds ``original``, the representative node for the row's digest, and ``copies``, the number of
    rows with that digest. A row with a null digest is treated as unique.
    """
    nodes = materialize(df.withColumn("node", F.monotonically_increasing_id()), name)
    duplicate_groups = (
        nodes.dropna(subset="digest")
        .groupBy("digest")
        .agg(F.min("node").alias("original"), F.count("*").alias("copies"))
        .where(F.col("copies") > 1)
    )
    return lookup_join(
        nodes, materialize(duplicate_groups, "copies"), ["digest"]
    ).withColumns(
        {
            "original": F.coalesce("original", "node"),
            "copies": F.coalesce("copies", F.lit(1)),
        }
    )


def partition_into_tiles(
    df: DataFrame, group_cols: Sequence[str], weight: Column, block_weight: int
) -> DataFrame:
    """Partition each group's comparisons into tiles of two blocks of about ``block_weight`` each.

    Each ``is_probe`` row is paired with every other row in its group under exactly one
    ``TILE_KEY``: within a ``block`` if the tile's two blocks are the same, otherwise across them.
    Pairs of non-probe rows need no comparison, so a large group with few probes has linear cost.
    """
    is_probe = F.col("is_probe")

    def count_blocks(condition: Column) -> Column:
        return F.ceil(F.sum(F.when(condition, weight).otherwise(0)) / block_weight)

    group_sizes = (
        df.groupBy(*group_cols)
        .agg(
            F.count("*").alias("_members"),
            F.count_if(is_probe).alias("_probes"),
            F.least(count_blocks(is_probe), F.count_if(is_probe)).alias(
                "_probe_blocks"
            ),
            count_blocks(~is_probe).alias("_other_blocks"),
        )
        .where((F.col("_members") > 1) & (F.col("_probes") > 0))
    )
    probe_blocks = F.col("_probe_blocks")
    other_blocks = F.col("_other_blocks")
    block = F.when(is_probe, F.pmod(F.xxhash64("node"), probe_blocks)).otherwise(
        probe_blocks + F.pmod(F.xxhash64("node"), other_blocks)
    )
    blocks_to_compare = F.when(is_probe, probe_blocks + other_blocks).otherwise(
        probe_blocks
    )
    return (
        lookup_join(df, materialize(group_sizes, "group-sizes"), group_cols, "inner")
        .withColumn("block", block)
        .withColumn("_partner", F.explode(F.sequence(F.lit(0), blocks_to_compare - 1)))
        .where((F.col("_partner") != F.col("block")) | (F.col("_probes") > 1))
        .select(
            *df.columns,
            "block",
            F.least("block", "_partner").alias(TILE_KEY[0]),
            F.greatest("block", "_partner").alias(TILE_KEY[1]),
        )
    )


def assign_component_ids(df: DataFrame, edges: DataFrame, id_column: str) -> DataFrame:
    """Label the output of ``mark_exact_duplicates`` with its connected components.

    ``edges (a, b)`` connect ``original`` nodes. ``component_id`` is the minimum id in the row's
    component, including its own, and ``kept`` marks one row with that id in each component.
    """
    labelled = df.withColumn("_class", F.col("original"))
    labelled = relabel(labelled, "_class", connected_components(edges))
    row_id = F.col(id_column)
    sort_key = F.struct(row_id.isNull(), row_id.alias("id"), "digest", "node")
    representatives = (
        labelled.groupBy("_class")
        .agg(F.min(sort_key).alias("first"), F.count("*").alias("size"))
        .where(F.col("size") > 1)
        .select(
            "_class",
            F.col("first.id").alias("_first_id"),
            F.col("first.node").alias("_first"),
        )
    )
    return lookup_join(
        labelled, materialize(representatives, "classes"), ["_class"]
    ).select(
        *df.columns,
        F.coalesce("_first_id", row_id).alias("component_id"),
        (F.coalesce("_first", "node") == F.col("node")).alias("kept"),
    )
