"""Approximate statistics from mergeable sketches, using one scan and a bounded-size shuffle."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnlens.operators.cleaning import missing_to_null
from txnlens.operators.distributions import QUARTILES
from txnlens.operators.profiling import category_values
from txnlens.operators.spending import ANOMALY_QUANTILE, is_above_threshold
from txnlens.session import get_shuffle_partitions

RANK_ERROR = 0.001
MIN_SUPPORT = 0.002

# A quantile sketch of size k has a standard error of about 1.2 / k in rank. This factor sizes the
# sketch so that the error tolerance equals ten standard errors.
_SKETCH_SIZE_FACTOR = 12
# A frequent-items sketch tracking k values has a count error of at most 3.5 / k of the total count.
_COUNT_ERROR_FACTOR = 3.5


def _limit_partitions(df: DataFrame) -> DataFrame:
    """Coalesce so that the number of partial sketches depends on cluster size, not input size."""
    return df.coalesce(get_shuffle_partitions(df.sparkSession))


def _sketch_quantiles(
    df: DataFrame,
    values: Sequence[Column],
    probabilities: Sequence[float],
    rank_error: float,
) -> DataFrame:
    """Return one row with a struct per expression: ``n``, min, max and approximate ``quantiles``.

    Each scan task builds a KLL sketch (Karnin, Lang and Liberty, 2016). The sketches are merged in
    two stages so that no single task receives them all.
    """
    sketch_size = math.ceil(_SKETCH_SIZE_FACTOR / rank_error)
    bucket = F.spark_partition_id() % get_shuffle_partitions(df.sparkSession)

    def build_partial_agg(value: Column) -> Column:
        fields = (
            F.count(value),
            F.min(value),
            F.max(value),
            F.kll_sketch_agg_double(value, sketch_size),
        )
        return F.struct(*fields).cast(
            "struct<n: bigint, low: double, high: double, kll: binary>"
        )

    def build_final_agg(partial: Column) -> Column:
        sketch = F.kll_merge_agg_double(partial["kll"], sketch_size)
        estimates = F.kll_sketch_get_quantile_double(sketch, F.lit(list(probabilities)))
        return F.struct(
            F.coalesce(F.sum(partial["n"]), F.lit(0)).alias("n"),
            F.min(partial["low"]).alias("min_value"),
            F.max(partial["high"]).alias("max_value"),
            F.when(F.sum(partial["n"]) > 0, estimates).alias("quantiles"),
        )

    names = [f"value_{index}" for index in range(len(values))]
    bucketed = df.select(bucket, *values).toDF("share", *names)
    partials = bucketed.groupBy("share").agg(
        *[build_partial_agg(F.col(name)).alias(name) for name in names]
    )
    return partials.agg(*[build_final_agg(F.col(name)).alias(name) for name in names])


def approx_anomaly_threshold(
    payments: DataFrame,
    probability: float = ANOMALY_QUANTILE,
    rank_error: float = RANK_ERROR,
) -> DataFrame:
    """Return the amount quantile within ``rank_error`` and the exact count of amounts above it."""
    (amount_stats,) = _sketch_quantiles(
        payments, [F.col("amount")], [probability], rank_error
    ).first()
    (threshold,) = amount_stats["quantiles"] or [None]
    return payments.agg(
        F.count("amount").alias("n"),
        F.lit(threshold).cast("double").alias("threshold"),
        F.count_if(is_above_threshold(threshold)).alias("anomalies"),
    )


def approx_summary_statistics(
    df: DataFrame, columns: Sequence[str], rank_error: float = RANK_ERROR
) -> DataFrame:
    """Return each numeric column's exact count, min and max, and quartiles within ``rank_error``."""
    values = [missing_to_null(df.schema[name]).cast("double") for name in columns]
    stats = _sketch_quantiles(df, values, list(QUARTILES.values()), rank_error)
    stats_by_column = F.map_from_arrays(F.lit(list(columns)), F.array(*stats.columns))
    quartiles = [
        F.col("own.quantiles")[index].alias(name)
        for index, name in enumerate(QUARTILES)
    ]
    return stats.select(F.explode(stats_by_column).alias("column_name", "own")).select(
        "column_name", "own.n", "own.min_value", *quartiles, "own.max_value"
    )


def approx_frequent_values(
    df: DataFrame, columns: Sequence[str], min_support: float = MIN_SUPPORT
) -> DataFrame:
    """Return each column's values with support above ``min_support``, with estimated counts.

    Values below half that threshold are excluded, and the count error is at most a quarter of it.
    """
    max_error = min_support / 4
    candidates = F.call_function(
        "approx_top_k",
        F.col("category"),
        F.lit(math.ceil(2 / min_support)),
        F.lit(math.ceil(_COUNT_ERROR_FACTOR / max_error)),
    )
    return (
        category_values(_limit_partitions(df), columns)
        .groupBy("column_name")
        .agg(candidates.alias("candidates"), F.count("*").alias("size"))
        .select("column_name", "size", F.inline("candidates"))
        .where(F.col("count") >= (min_support - max_error) * F.col("size"))
        .select(
            "column_name", F.col("item").alias("category"), F.col("count").alias("n")
        )
    )
