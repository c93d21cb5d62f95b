"""Exact quantiles of any number of columns, computed by histogram refinement instead of sorting.

Spark's ``percentile`` collects all distinct values of a column in one task. Here a first pass
counts the values in logarithmic bands to locate the band that holds each target rank. Every
further pass splits only those ranges into finer slots, until each rank lies in a range with a
single value. A double has 52 fraction bits and a pass resolves 16 of them, so about five passes
suffice for any data, and two are typical. No task sees more than one row per band or slot.

The operators take *values*: a long-format table ``(column_index, [group columns], value, n)`` in
which ``n`` is the value's frequency. Every pass must see the same values, so derive them from a
materialized table.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnlens.functions.columns import integer_array, named, integer_divide
from txnlens.operators.joins import lookup_join
from txnlens.sources.scratch import materialize, materialize_summary

COLUMN_INDEX = "column_index"
SLOTS = 1 << 16

_BANDS_PER_DOUBLING = 16
# The base-2 logarithm of the smallest positive double is -1074.
_LOG_SHIFT = 1100
_MAX_DENOMINATOR = 10**9


def unpivot_values(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Unpivot numeric columns to one row per non-null value, keeping the ``by`` columns."""
    value_array = F.array(*[named(name).cast("double") for name in columns]).cast(
        "array<double>"
    )
    occurrences = (F.col(weight) if weight else F.lit(1)).cast("bigint")
    unpivoted = df.select(
        *by,
        F.posexplode(value_array).alias(COLUMN_INDEX, "value"),
        occurrences.alias("n"),
    )
    return unpivoted.dropna(subset="value")


def count_values(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count each distinct value from ``unpivot_values`` in one scan and materialize the result."""
    grouped = unpivot_values(df, columns, by).groupBy(COLUMN_INDEX, *by, "value")
    return materialize(grouped.agg(F.count("*").alias("n")), "values")


def resolve_column_names(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace the column index in a result with the corresponding ``column_name``."""
    name = F.get(F.lit(list(columns)).cast("array<string>"), F.col(COLUMN_INDEX))
    return df.withColumn(COLUMN_INDEX, name).withColumnRenamed(
        COLUMN_INDEX, "column_name"
    )


def get_group_columns(values: DataFrame) -> list[str]:
    """Return the grouping columns that identify each distribution in a values table."""
    return [name for name in values.columns if name not in ("value", "n")]


def quantiles(
    values: DataFrame, fractions: Sequence[float], interpolate: bool = True
) -> DataFrame:
    """Compute exact quantiles of every distribution in ``values``.

    Returns the group columns, the number of values ``n``, and ``quantiles``, an array in the
    order of ``fractions``. A quantile lies at zero-based position ``fraction * (n - 1)`` of the
    sorted values. Between two values it is interpolated linearly, or is the lower value if
    ``interpolate`` is false.
    """
    if not fractions or not all(0 <= fraction <= 1 for fraction in fractions):
        raise ValueError(
            f"Quantile fractions must lie between 0 and 1: {list(fractions)}"
        )
    groups = get_group_columns(values)
    banded = values.withColumn("_band", _band(F.col("value")))
    ranks = materialize_summary(
        _locate_rank_bands(banded, groups, fractions, interpolate), "ranks"
    )
    while not ranks.where(F.col("_lo") < F.col("_hi")).isEmpty():
        ranks = materialize_summary(_narrow_rank_ranges(banded, ranks, groups), "ranks")

    lower = F.min("_lo")
    upper = F.max("_lo")
    weight = F.max("_weight")
    interpolated = F.when(lower == upper, lower).otherwise(
        lower + (upper - lower) * weight
    )
    quantile_df = (
        _to_single_partition(ranks)
        .groupBy(*groups, "n", "_fraction_no")
        .agg(interpolated.alias("value"))
    )
    sorted_quantiles = F.sort_array(F.collect_list(F.struct("_fraction_no", "value")))
    return quantile_df.groupBy(*groups, "n").agg(
        sorted_quantiles["value"].alias("quantiles")
    )


def quantile(values: DataFrame, fraction: float) -> float | None:
    """Return one exact, interpolated quantile of a single distribution, or None if it is empty."""
    row = quantiles(values, [fraction]).first()
    return row["quantiles"][0] if row else None


def _to_single_partition(ranks: DataFrame) -> DataFrame:
    """Coalesce a local relation to one partition so it can be grouped without a shuffle."""
    return ranks.coalesce(1) if ranks.isLocal() else ranks


def _band(value: Column) -> Column:
    magnitude = F.floor((F.log2(F.abs(value)) + _LOG_SHIFT) * _BANDS_PER_DOUBLING)
    return F.when(value > 0, magnitude).when(value < 0, -magnitude).otherwise(0)


def _count_subranges(
    values: DataFrame, parent_keys: Sequence[str], slot: Column | str
) -> DataFrame:
    """Count the values in each slot of a parent range, and those in the preceding slots."""
    ranges = values.groupBy(*parent_keys, slot).agg(
        F.sum("n").alias("_size"),
        F.min("value").alias("_lo"),
        F.max("value").alias("_hi"),
    )
    running_window = (
        Window.partitionBy(*parent_keys)
        .orderBy("_lo")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return ranges.withColumn(
        "_before", F.sum("_size").over(running_window) - F.col("_size")
    )


def _select_rank_ranges(candidates: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Keep the range that contains each rank, and make the rank relative to that range's start."""
    relative_ranks = candidates.withColumn("_rank", F.col("_rank") - F.col("_before"))
    return relative_ranks.where(
        (F.col("_rank") >= 0) & (F.col("_rank") < F.col("_size"))
    ).select(
        *groups, "n", "_fraction_no", "_weight", "_rank", "_band", "_lo", "_hi", "_size"
    )


def _locate_rank_bands(
    banded: DataFrame,
    groups: Sequence[str],
    fractions: Sequence[float],
    interpolate: bool,
) -> DataFrame:
    """Return one row per rank that a quantile needs, with the band that contains it."""
    # Use integer arithmetic, because in doubles 0.29 * 100 falls just short of position 29.
    ratios = [
        Fraction(fraction).limit_denominator(_MAX_DENOMINATOR) for fraction in fractions
    ]
    numerator = F.col("_numerator")
    denominator = F.get(
        integer_array(ratio.denominator for ratio in ratios), F.col("_fraction_no")
    )
    max_rank = F.col("n") - 1
    lower_rank = integer_divide(max_rank, denominator) * numerator + integer_divide(
        max_rank % denominator * numerator, denominator
    )
    weight = (
        (max_rank % denominator * numerator % denominator) / denominator
        if interpolate
        else F.lit(0.0)
    )
    numerators = integer_array(ratio.numerator for ratio in ratios)
    candidates = (
        _count_subranges(banded, groups, "_band")
        .withColumn("n", F.sum("_size").over(Window.partitionBy(*groups)))
        .select("*", F.posexplode(numerators).alias("_fraction_no", "_numerator"))
        .withColumns({"_lower": lower_rank, "_weight": weight})
        .withColumn(
            "_rank",
            F.explode(F.sequence("_lower", F.col("_lower") + F.ceil("_weight"))),
        )
    )
    return _select_rank_ranges(candidates, groups)


def _narrow_rank_ranges(
    banded: DataFrame, ranks: DataFrame, groups: Sequence[str]
) -> DataFrame:
    """Narrow each range that still has several distinct values to the slot containing its rank."""
    is_unresolved = F.col("_lo") < F.col("_hi")
    parent_renames = {"_lo": "_from", "_hi": "_to", "_size": "_inside"}
    unresolved = (
        _to_single_partition(ranks)
        .where(is_unresolved)
        .withColumnsRenamed(parent_renames)
    )
    parent_ranges = unresolved.select(
        *groups, "_band", "_from", "_to", "_inside"
    ).distinct()
    band_values = lookup_join(
        banded, parent_ranges, [*groups, "_band"], "inner", part_of=ranks
    )

    value = F.col("value")
    start = F.col("_from")
    end = F.col("_to")
    slot = F.when(F.col("_inside") <= SLOTS, value).otherwise(
        F.floor((value - start) / (end - start) * SLOTS)
    )
    parent_keys = [*groups, "_from"]
    slots = _count_subranges(
        band_values.where(value.between(start, end)), parent_keys, slot.alias("_slot")
    )
    narrowed = _select_rank_ranges(
        lookup_join(slots, unresolved, parent_keys, "inner", part_of=ranks), groups
    )
    return ranks.where(~is_unresolved).unionByName(narrowed)
