"""General-purpose helpers for building column expressions."""

import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from txnlens.schemas import quote_identifier

_OVERFLOW_SCALE = 2.0**600


def named(name: str) -> Column:
    """Reference a column by its exact name, even if it contains dots or backticks."""
    return F.col(quote_identifier(name))


def as_feature(name: str) -> Column:
    """Cast a numeric or boolean column to double, filling nulls (e.g. undefined z-scores) with 0."""
    return F.coalesce(named(name).cast("double"), F.lit(0.0))


def to_feature_array(feature_cols: Iterable[str]) -> Column:
    """Assemble the feature columns into an array of doubles."""
    return F.array(*map(as_feature, feature_cols))


def safe_stddev_samp(value: Column) -> Column:
    """Aggregate to the sample standard deviation, rescaling if the squared values overflow."""
    stddev = F.stddev_samp(value)
    scaled_stddev = F.stddev_samp(value / _OVERFLOW_SCALE)
    return F.when(stddev < math.inf, stddev).otherwise(scaled_stddev * _OVERFLOW_SCALE)


def integer_array(values: Iterable[int]) -> Column:
    """Build an ``array<bigint>`` literal from one SQL expression, avoiding a call per element."""
    literals = ", ".join(f"{int(value)}L" for value in values)
    return F.expr(f"array({literals})").cast("array<bigint>")


def interpolate(
    start: Column, end: Column, step: Column, num_steps: Column | int
) -> Column:
    """Interpolate linearly at ``step / num_steps``; the last step returns exactly ``end``."""
    return F.when(step == num_steps, end).otherwise(
        start + (end - start) * (step / num_steps)
    )


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division, which unlike ``/`` stays exact beyond 2**53."""
    return F.call_function("div", dividend, F.lit(divisor))
