"""Order-independent sums and means of monetary amounts.

Floating-point sums depend on row order, which would break ties between equal totals and make
reruns non-deterministic. Whole cents add exactly in a double (up to 2**53), so each amount is
split into cents and a sub-cent remainder, which are aggregated separately. Unlike a decimal type,
this neither truncates nor overflows on unusual amounts, and it keeps Spark's fast hash aggregation.
"""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

# Above this magnitude, a double cannot reliably represent individual cents.
_MAX_CENT_PRECISION_AMOUNT = 1e13


def _split_cents_and_remainder(amount: Column) -> tuple[Column, Column]:
    cents = F.when(F.abs(amount) > _MAX_CENT_PRECISION_AMOUNT, 0.0).otherwise(
        F.rint(amount * 100)
    )
    return cents, amount - cents / 100


def money_sum(amount: Column) -> Column:
    """Sum the non-null amounts in a group, returning 0 if there are none."""
    cents, remainder = _split_cents_and_remainder(amount)
    return F.coalesce(F.sum(cents) / 100 + F.sum(remainder), F.lit(0.0))


def money_mean(amount: Column, over: WindowSpec | None = None) -> Column:
    """Average the non-null amounts in a group, or in the window ``over`` if given."""
    avg_cents, avg_remainder = (
        F.avg(part) for part in _split_cents_and_remainder(amount)
    )
    if over is not None:
        avg_cents = avg_cents.over(over)
        avg_remainder = avg_remainder.over(over)
    return avg_cents / 100 + avg_remainder
