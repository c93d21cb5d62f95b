"""Deterministic random values hashed from a row key, unaffected by partitioning or task retries.

Each caller passes its own salt so that draws with the same seed are independent. Otherwise, for
example, all rows with a placeholder fraud label would fall on the same side of a split.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42

_DOUBLE_BITS = 53


def random_bits(row_key: Column | str, salt: str, seed: int = DEFAULT_SEED) -> Column:
    """Return a pseudorandom 64-bit integer; sorting by it puts the rows in random order."""
    return F.xxhash64(F.lit(f"{salt}:{seed}"), row_key)


def random_fraction(
    row_key: Column | str, salt: str, seed: int = DEFAULT_SEED
) -> Column:
    """Return a uniformly distributed double in [0, 1)."""
    bits = F.shiftrightunsigned(random_bits(row_key, salt, seed), 64 - _DOUBLE_BITS)
    return bits / float(1 << _DOUBLE_BITS)
