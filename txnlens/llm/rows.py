"""Helpers for building document keys and joining results back to the input rows."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnlens.functions.columns import named
from txnlens.operators.joins import get_broadcast_limit, fits_broadcast, lookup_join

DOCUMENT_KEY = ("id_hash", "text_hash")

_BITMAP_ROW_BYTES = 24


def sanitize_text(column: str = "text") -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def document_key() -> dict[str, Column]:
    """Build the non-null ``DOCUMENT_KEY`` columns. Rows with the same id and text share a key."""
    return dict(
        zip(DOCUMENT_KEY, (F.xxhash64("doc_id"), F.xxhash64("text")), strict=True)
    )


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each expression with its name for use in ``select``."""
    return [expr.alias(name) for name, expr in columns.items()]


def join_results(
    df: DataFrame, results: DataFrame, keys: Mapping[str, Column], how: str = "left"
) -> DataFrame:
    """Join materialized ``results``, unique per key, to ``df`` on the ``keys`` computed from it.

    Input columns get temporary aliases to avoid collisions with the join keys. Non-key columns of
    ``results`` are appended, replacing any input columns with the same name.
    """
    result_cols = [name for name in results.columns if name not in keys]
    input_cols = [name for name in df.columns if name.lower() not in result_cols]
    aliases = {f"_own_{index}": name for index, name in enumerate(input_cols)}
    keyed = df.select(
        *[named(name).alias(alias) for alias, name in aliases.items()],
        *alias_columns(keys),
    )
    if how == "left" or fits_broadcast(results):
        joined = lookup_join(keyed, results, list(keys), how)
    else:
        candidates, unmatched = _split_by_bitmap_filter(keyed, results, list(keys))
        joined = lookup_join(candidates, results, list(keys), how)
        joined = joined.union(unmatched) if how == "left_anti" else joined
    return joined.select(
        *[F.col(alias).alias(name) for alias, name in aliases.items()], *result_cols
    )


def _split_by_bitmap_filter(
    df: DataFrame, results: DataFrame, keys: list[str]
) -> tuple[DataFrame, DataFrame]:
    """Split rows into join candidates and definite non-matches, which can skip the shuffle.

    When ``results`` is too large to broadcast, its hashed keys are summarized in a bitmap sized to
    the broadcast limit. Join keys must have the same types on both sides.
    """
    n_words = max(get_broadcast_limit(df.sparkSession) // _BITMAP_ROW_BYTES, 1)
    key_hash = F.xxhash64(*keys)
    word = F.pmod(key_hash, F.lit(n_words))
    bit = F.shiftrightunsigned(key_hash, 58).cast("int")
    bitmask = F.bit_or(
        F.call_function("shiftleft", F.lit(1).cast("bigint"), bit)
    ).alias("_marks")
    bitmap = results.groupBy(word.alias("_word")).agg(bitmask)
    joined = df.withColumn("_word", word).join(F.broadcast(bitmap), "_word", "left")
    is_candidate = F.getbit(F.coalesce("_marks", F.lit(0)), bit) == 1
    candidates = joined.where(is_candidate)
    unmatched = joined.where(~is_candidate)
    return candidates.select(df.columns), unmatched.select(df.columns)
