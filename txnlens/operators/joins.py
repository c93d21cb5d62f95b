"""Joining a large table to a lookup table when the join keys are skewed."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from txnlens.functions.columns import named
from txnlens.session import get_min_rows_per_task, get_shuffle_partitions
from txnlens.sources.scratch import create_literal_df

# Session setting: the largest estimated size, in bytes, at which ``lookup_join`` broadcasts a table.
# In memory a table takes several times that, so the default also leaves headroom on a small heap.
BROADCAST_SETTING = "spark.txnlens.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 << 20

SALT_COUNT = "_shares"

_BANDS_PER_DOUBLING = 8
_HEAP_PER_BROADCAST_BYTE = 128
_MAX_HOT_KEYS_PER_PARTITION = 4
_MIN_SAVED_FRACTION = 0.25
_MIN_SAMPLED_ROWS_PER_KEY = 100
_WORD_BYTES = 8


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Find the keys that would overload a task, and the number of salt values each needs.

    Only the most frequent keys are returned, at most four per shuffle partition, so the result is
    bounded and any other key holds at most about a quarter of an average task's rows. Keys are
    identified by a hash, which handles nulls and composite keys, and row counts are estimated.
    Both affect only load balancing, never correctness. Returns None if no key is hot.
    """
    spark = df.sparkSession
    min_rows = get_min_rows_per_task(spark)
    max_keys = _MAX_HOT_KEYS_PER_PARTITION * get_shuffle_partitions(spark)
    fraction = min(1.0, _MIN_SAMPLED_ROWS_PER_KEY / min_rows)
    top_keys = (
        df.select(_key_hash(keys).alias("key_hash"))
        .sample(fraction, seed=0)
        .groupBy("key_hash")
        .agg((F.count("*") / fraction).alias("rows"))
        .where(F.col("rows") > min_rows)
        .orderBy(F.desc("rows"), "key_hash")
        .take(max_keys)
    )
    if not top_keys:
        return None
    rows_per_salt = max(
        min_rows, sum(row_count for _, row_count in top_keys) / max_keys
    )
    salt_counts = [
        (key_hash, math.ceil(row_count / rows_per_salt))
        for key_hash, row_count in top_keys
    ]
    return create_literal_df(spark, salt_counts, f"_key_hash bigint, {SALT_COUNT} int")


def with_salt_count(
    df: DataFrame, keys: Sequence[str], hot_keys: DataFrame
) -> DataFrame:
    """Add the ``SALT_COUNT`` column from ``find_hot_keys``; it is 1 for keys that are not hot."""
    return (
        df.join(F.broadcast(hot_keys), _key_hash(keys) == F.col("_key_hash"), "left")
        .withColumn(SALT_COUNT, F.coalesce(SALT_COUNT, F.lit(1)))
        .drop("_key_hash")
    )


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    part_of: DataFrame | None = None,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Join ``facts`` to a lookup table that has one row, or a few, per key.

    The lookup table's size is estimated first. If it is small it is broadcast to avoid a shuffle.
    Otherwise both sides are shuffled, with each hot key's facts salted over several tasks and
    only those keys' lookup rows replicated. ``how`` is ``left``, ``inner``, ``left_semi`` or
    ``left_anti``. ``lookup`` is read more than once, so materialize it first.

    Two hints make the estimates cheaper: ``part_of`` is a superset of ``lookup`` to size instead,
    and ``keys_from`` is a table to sample for hot keys, such as the facts before an earlier join.
    """
    keys = list(keys)
    if fits_broadcast(lookup if part_of is None else part_of):
        joined = facts.join(F.broadcast(lookup), keys, how)
    elif (
        hot_keys := find_hot_keys(facts if keys_from is None else keys_from, keys)
    ) is None:
        joined = facts.join(lookup, keys, how)
    else:
        joined = _salted_join(facts, lookup, keys, how, hot_keys)
    added_columns = [name for name in joined.columns if name not in facts.columns]
    return joined.select([named(name) for name in facts.columns + added_columns])


def lookup_join_by_frequency(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    frequency_col: str,
    keys_from: DataFrame,
) -> DataFrame:
    """Run a left ``lookup_join`` using ``frequency_col``, the approximate fact count per key.

    If ``lookup`` is too large to broadcast, the most frequent keys that fit are still broadcast,
    and only the facts of the other keys are shuffled. The facts are then read twice, so derive
    them from a materialized table. ``frequency_col`` is dropped and never affects the result.
    """
    keys, payload = list(keys), lookup.drop(frequency_col)
    band = F.floor(F.log2(F.greatest(frequency_col, F.lit(1))) * _BANDS_PER_DOUBLING)
    band_stats = (
        lookup.groupBy(band)
        .agg(F.sum(_estimate_row_bytes(payload)), F.sum(frequency_col))
        .fillna(0)
        .collect()
    )
    remaining_bytes = get_broadcast_limit(lookup.sparkSession)
    broadcast_bands = {}
    for band_index, band_bytes, fact_count in sorted(band_stats, reverse=True):
        if (remaining_bytes := remaining_bytes - band_bytes) >= 0:
            broadcast_bands[band_index] = fact_count
    has_low_coverage = sum(broadcast_bands.values()) <= _MIN_SAVED_FRACTION * sum(
        count for _, _, count in band_stats
    )
    if has_low_coverage or remaining_bytes >= 0:
        return lookup_join(facts, payload, keys, keys_from=keys_from)

    is_frequent = band >= min(broadcast_bands)
    frequent = F.broadcast(lookup.where(is_frequent).drop(frequency_col))
    rare = lookup.where(~is_frequent).drop(frequency_col)
    rare_facts, rare_keys = (
        df.join(frequent, keys, "left_anti") for df in (facts, keys_from)
    )
    joined = facts.join(frequent, keys).unionByName(
        lookup_join(rare_facts, rare, keys, keys_from=rare_keys)
    )
    added_columns = [name for name in payload.columns if name not in facts.columns]
    return joined.select([named(name) for name in facts.columns + added_columns])


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the session's broadcast threshold in bytes (``BROADCAST_SETTING``)."""
    heap_limit = spark._jvm.Runtime.getRuntime().maxMemory() // _HEAP_PER_BROADCAST_BYTE
    return int(
        spark.conf.get(BROADCAST_SETTING, str(min(DEFAULT_BROADCAST_BYTES, heap_limit)))
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether ``df``, including its arrays and structs, is small enough to broadcast."""
    if df.isLocal():
        return True
    limit = get_broadcast_limit(df.sparkSession)
    return (df.agg(F.sum(_estimate_row_bytes(df))).first()[0] or 0) <= limit


def _estimate_row_bytes(df: DataFrame) -> Column:
    sizes = [
        _estimate_value_bytes(named(field.name), field.dataType) for field in df.schema
    ]
    return sum(sizes, _WORD_BYTES)


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    word_bytes = F.lit(_WORD_BYTES).cast("bigint")
    if isinstance(data_type, StringType | BinaryType):
        content_bytes = F.octet_length(value)
    elif isinstance(data_type, ArrayType):
        content_bytes = F.aggregate(
            value,
            2 * word_bytes,
            lambda acc, x: acc + _estimate_value_bytes(x, data_type.elementType),
        )
    elif isinstance(data_type, StructType):
        content_bytes = sum(
            (
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in data_type
            ),
            word_bytes,
        )
    else:
        return word_bytes
    return word_bytes + F.coalesce(content_bytes, F.lit(0))


def _key_hash(keys: Sequence[str]) -> Column:
    return F.xxhash64(*map(named, keys))


def _salted_join(
    facts: DataFrame, lookup: DataFrame, keys: list[str], how: str, hot_keys: DataFrame
) -> DataFrame:
    # Equal keys have the same hash only if their types match.
    key_casts = {key: named(key).try_cast(dict(facts.dtypes)[key]) for key in keys}
    # Derive the salt from the input partition: this spreads even exact duplicates, and stays
    # deterministic when a task is retried.
    salted = with_salt_count(facts, keys, hot_keys).withColumn(
        "_salt", F.pmod(F.hash(F.spark_partition_id()), F.col(SALT_COUNT))
    )
    replicated = with_salt_count(
        lookup.withColumns(key_casts), keys, hot_keys
    ).withColumn("_salt", F.explode(F.sequence(F.lit(0), F.col(SALT_COUNT) - 1)))
    return (
        salted.drop(SALT_COUNT)
        .join(replicated.drop(SALT_COUNT), [*keys, "_salt"], how)
        .drop("_salt")
    )
