"""Calendar features and date arithmetic for ``timestamp_ntz`` columns."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Holidays as (month, day) pairs: Christmas Day and New Year's Eve.
HOLIDAYS = ((12, 25), (12, 31))

_SATURDAY = 5


def timestamp_ntz_literal(text: str | None) -> Column:
    """Build a ``timestamp_ntz`` literal from a string.

    A Python ``datetime`` would be shifted by the local time zone.
    """
    return F.lit(text).cast("timestamp_ntz")


def calendar_parts(timestamp: Column) -> dict[str, Column]:
    """Extract ``day_of_week`` (Monday is 0), ``hour_of_day`` and ``month`` (January is 1)."""
    return {
        "day_of_week": F.weekday(timestamp),
        "hour_of_day": F.hour(timestamp),
        "month": F.month(timestamp),
    }


def is_weekend(timestamp: Column) -> Column:
    """Return true if the timestamp falls on a Saturday or Sunday."""
    return F.weekday(timestamp) >= _SATURDAY


def holiday_indicator(
    timestamp: Column, holidays: Iterable[tuple[int, int]] = HOLIDAYS
) -> Column:
    """Return 1 if the timestamp falls on one of the (month, day) pairs in any year, else 0."""
    month_and_day = F.month(timestamp) * 100 + F.dayofmonth(timestamp)
    return month_and_day.isin([month * 100 + day for month, day in holidays]).cast(
        "int"
    )


def day_flags(timestamp: Column) -> dict[str, Column]:
    """Return the models' two calendar features, ``is_weekend`` and ``holiday_indicator``."""
    return {
        "is_weekend": is_weekend(timestamp),
        "holiday_indicator": holiday_indicator(timestamp),
    }


def elapsed_days(start: Column, end: Column) -> Column:
    """Count full 24-hour periods from ``start`` to ``end``: 23:00 to 01:00 the next day is 0."""
    return F.extract(F.lit("DAY"), end - start).cast("bigint")
