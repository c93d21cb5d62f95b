"""Missing value handling and parsing of currency and timestamp strings into typed columns."""

import logging
from collections.abc import Collection
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    FloatType,
    NumericType,
    StringType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from txnlens.functions.columns import named
from txnlens.functions.parsing import (
    is_malformed_time,
    null_if_missing,
    to_amount,
    to_number,
    to_time,
)
from txnlens.operators.ordering import sort_balanced, top_rows
from txnlens.schemas import TIME_COLUMNS, require_columns
from txnlens.session import estimate_num_partitions

log = logging.getLogger(__name__)

MAX_EXAMPLES = 5

_TYPES_BY_KIND = (
    ("number", (NumericType,)),
    ("text", (StringType,)),
    ("time", (TimestampNTZType, TimestampType, DateType)),
    ("flag", (BooleanType,)),
)


def column_kind(field: StructField) -> str:
    """Classify a column's data type as ``number``, ``text``, ``time``, ``flag`` or ``other``."""
    return next(
        (kind for kind, types in _TYPES_BY_KIND if isinstance(field.dataType, types)),
        "other",
    )


def columns_of_kind(df: DataFrame, kind: str) -> list[str]:
    """Return the names of the columns with the given ``column_kind``, in schema order."""
    return [field.name for field in df.schema if column_kind(field) == kind]


def select_by_type(df: DataFrame, kind: str) -> DataFrame:
    """Select the columns with the given ``column_kind``."""
    return df.select([named(name) for name in columns_of_kind(df, kind)])


def missing_to_null(field: StructField) -> Column:
    """Normalize a column's missing values (null, NaN, ``N/A`` and so on) to null."""
    value = named(field.name)
    if isinstance(field.dataType, StringType):
        return null_if_missing(value)
    if isinstance(field.dataType, DoubleType | FloatType):
        return F.when(~F.isnan(value), value)
    return value


def fill_missing_zero(
    df: DataFrame, exclude_cols: Collection[str] = TIME_COLUMNS
) -> DataFrame:
    """Fill missing numbers with 0, strings with ``'0'`` and booleans with false.

    Zero is not a meaningful date or timestamp, so missing values of those types are left as null,
    as are those in ``exclude_cols``.
    """

    def fill_column(field: StructField) -> Column:
        if field.name in exclude_cols or column_kind(field) in ("time", "other"):
            return missing_to_null(field)
        return F.coalesce(missing_to_null(field), F.lit(0).cast(field.dataType))

    return df.select([fill_column(field).alias(field.name) for field in df.schema])


def is_complete(df: DataFrame) -> Column:
    """Return a predicate that is true for rows of ``df`` with no missing values."""
    return reduce(and_, [missing_to_null(field).isNotNull() for field in df.schema])


def drop_incomplete_rows(df: DataFrame) -> DataFrame:
    """Drop rows with a missing value in any column."""
    return df.where(is_complete(df))


def _is_text(df: DataFrame, column: str) -> bool:
    return isinstance(df.schema[column].dataType, StringType)


def parse_currency(df: DataFrame, column: str = "amount") -> DataFrame:
    """Parse currency strings as doubles; invalid amounts become null."""
    require_columns(df, [column], "Parsing amounts")
    return df.withColumn(column, to_amount(named(column).cast("string")))


def keep_numeric_rows(df: DataFrame, column: str = "amount") -> DataFrame:
    """Keep rows where ``column`` is already a plain number, and cast it to double."""
    require_columns(df, [column], "Keeping numeric rows")
    parsed = df.withColumn(column, to_number(named(column).cast("string")))
    return parsed.where(named(column).isNotNull())


def parse_timestamp(df: DataFrame, column: str) -> DataFrame:
    """Parse ``column`` as ``timestamp_ntz``; invalid timestamps become null."""
    require_columns(df, [column], "Parsing times")
    timestamp = (
        to_time(named(column))
        if _is_text(df, column)
        else named(column).cast("timestamp_ntz")
    )
    return df.withColumn(column, timestamp)


def require_transaction_date(df: DataFrame) -> DataFrame:
    """Rename ``date`` to ``transaction_date``; raise ``ValueError`` if there is no such column."""
    require_columns(df, ["date"], "Dating the transactions")
    return df.withColumnRenamed("date", "transaction_date")


def parse_payments(df: DataFrame) -> DataFrame:
    """Parse a raw export into a double ``amount`` and a ``timestamp_ntz`` ``transaction_date``."""
    return parse_timestamp(
        require_transaction_date(parse_currency(df)), "transaction_date"
    )


def sort_by_timestamp(
    df: DataFrame,
    column: str = "timestamp",
    tiebreaker: str = "id_x",
    rows: int | None = None,
) -> DataFrame:
    """Sort by a timestamp column, nulls last; if it is absent, warn and return ``df`` unchanged.

    Triggers a count unless the row count is passed as ``rows``.
    """
    if column not in df.columns:
        log.warning(
            "There is no %s column, so the rows are not put in time order", column
        )
        return df
    sort_keys = [
        named(name).asc_nulls_last()
        for name in (column, tiebreaker)
        if name in df.columns
    ]
    return sort_balanced(
        df,
        sort_keys,
        estimate_num_partitions(df.sparkSession, df.count() if rows is None else rows),
    )


def check_values(
    df: DataFrame, time: str, amount: str | None = None, strict: bool = False
) -> int:
    """Log malformed timestamps and invalid amounts, counted in one scan; return the row count.

    If ``strict``, malformed timestamps raise ``ValueError``.
    """
    is_malformed = (
        is_malformed_time(named(time)) if _is_text(df, time) else F.lit(False)
    )
    is_invalid = (
        to_amount(named(amount).cast("string")).isNull() if amount else F.lit(False)
    )
    checks = df.select(
        F.when(is_malformed, named(time)).alias("time"), is_invalid.alias("amount")
    )
    row_count, malformed_count, example, invalid_count = checks.agg(
        F.count("*"), F.count("time"), F.min("time"), F.count_if("amount")
    ).first()
    if malformed_count:
        message = f"{malformed_count} rows have a malformed {time}, such as {example!r}"
        if strict:
            raise ValueError(message)
        log.warning("%s; it is read as null", message)
    if invalid_count:
        examples = df.where(is_invalid).select(named(amount), "id_x").take(MAX_EXAMPLES)
        formatted_examples = ", ".join(
            f"{text!r} (id {id_x})" for text, id_x in examples
        )
        log.warning(
            "%d amounts do not parse and are read as null, such as %s",
            invalid_count,
            formatted_examples,
        )
    return row_count


def find_invalid_amounts(
    df: DataFrame, column: str = "amount", max_examples: int = MAX_EXAMPLES
) -> DataFrame:
    """Return the first rows by ``id_x`` with an unparseable amount, and the total invalid count."""
    require_columns(df, ["id_x", column], "Listing invalid amounts")
    amount_text = named(column).cast("string")
    invalid_df = df.where(to_amount(amount_text).isNull()).select(
        "id_x", amount_text.alias("amount_text")
    )
    return top_rows(
        invalid_df, ["id_x", "amount_text"], max_examples, "example_no"
    ).select(
        "example_no",
        "id_x",
        "amount_text",
        F.lit(invalid_df.count()).cast("bigint").alias("invalid_rows"),
    )
