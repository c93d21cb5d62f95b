"""String parsers for missing values, numbers, monetary amounts and timestamps.

Every parser returns null for invalid input and never raises, with or without ANSI mode. Spark's
own casts are more lenient (they accept ``9.10D``, ``Infinity`` or a bare year), so input is
validated with a regex before it is cast.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strings treated as null in an export. Matching is case-sensitive and does not trim whitespace.
NULL_STRINGS = ("", "NA", "N/A", "NaN", "null")

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Inferred column types, from the narrowest to the widest.
INFERRED_TYPES = ("bigint", "double", "string")

_NUMBER_PATTERN = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
_INTEGER_PATTERN = r"\A[+-]?[0-9]++(?:\.0)?\z"
_PADDED_DIGITS_PATTERN = r"\A *+[+-]?[0-9]++ *+\z"
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
)


def is_present(text: Column) -> Column:
    """Return true if the text is not in ``NULL_STRINGS``, or null for null input."""
    # Generates much less code than ``isin``, so it can still be JIT-compiled for wide tables.
    return ~F.array_contains(F.expr(f"array{NULL_STRINGS}"), text)


def null_if_missing(text: Column) -> Column:
    """Replace any of ``NULL_STRINGS`` with null."""
    return F.when(is_present(text), text)


def _null_unless_matches(text: Column, pattern: str) -> Column:
    """Return the text if it matches, else null. Unlike ``when``, this evaluates ``text`` once."""
    return F.get(F.regexp_extract_all(text, F.lit(pattern), 0), 0)


def to_number(text: Column) -> Column:
    """Parse a finite decimal number, which may have an exponent and surrounding spaces."""
    number = _null_unless_matches(text, _NUMBER_PATTERN).try_cast("double")
    # Modulo infinity leaves finite values unchanged and turns overflowed values into NaN.
    return F.nanvl(number % math.inf, F.lit(None))


def to_amount(text: Column) -> Column:
    """Parse an amount such as ``$1,130.00`` or ``$-5.00`` after stripping ``$`` and ``,``."""
    return to_number(F.replace(F.replace(text, F.lit("$")), F.lit(",")))


def to_integer(text: Column) -> Column:
    """Parse a 64-bit integer. Accepts ``12.0``, the format exports use for id columns with nulls."""
    return F.substring_index(
        _null_unless_matches(text, _INTEGER_PATTERN), ".", 1
    ).try_cast("bigint")


def to_time(text: Column) -> Column:
    """Parse a valid timestamp that exactly matches ``TIME_FORMAT``; no time zone is applied."""
    return _null_unless_matches(text, _TIMESTAMP_PATTERN).try_cast("timestamp_ntz")


def is_malformed_time(text: Column) -> Column:
    """Return true if the text is neither missing nor a valid timestamp."""
    return is_present(text) & to_time(text).isNull()


def inferred_type(text: Column) -> Column:
    """Aggregate to the narrowest of ``INFERRED_TYPES`` that fits every value.

    Returns null if all values are missing.
    """
    is_integer = (
        text.rlike(_PADDED_DIGITS_PATTERN) & text.try_cast("bigint").isNotNull()
    )
    type_index = F.when(is_integer, 0).when(to_number(text).isNotNull(), 1).otherwise(2)
    return F.get(
        F.lit(list(INFERRED_TYPES)), F.max(F.when(is_present(text), type_index))
    )
