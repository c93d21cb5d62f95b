"""Schemas of the datasets shared between jobs."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

ColumnTypes = Mapping[str, str]

INTEGER_TYPES = ("int", "bigint")

# Schema of the raw merged export. Amounts and timestamps are unparsed strings.
RAW_SCHEMA: ColumnTypes = {
    "id_x": "bigint",
    "date": "string",
    "client_id_x": "bigint",
    "merchant_id": "bigint",
    "amount": "string",
    "mcc": "bigint",
    "channel": "string",
    "merchant_city": "string",
    "memo": "string",
    "timestamp": "string",
    "target": "int",
}

PROCESSED_SCHEMA: ColumnTypes = {**RAW_SCHEMA, "timestamp": "timestamp_ntz"}

# Columns added by the feature job, in output order.
FEATURE_TYPES: ColumnTypes = {
    "avg_spending": "double",
    "min_spending": "double",
    "max_spending": "double",
    "day_of_week": "int",
    "hour_of_day": "int",
    "month": "int",
    "transaction_count": "bigint",
    "merchant_transaction_count": "bigint",
    "avg_merchant_spending": "double",
    "min_merchant_spending": "double",
    "max_merchant_spending": "double",
    "amount_normalized": "double",
    "client_id_encoded": "bigint",
    "merchant_id_encoded": "bigint",
}

FEATURED_SCHEMA: ColumnTypes = {
    **{
        "transaction_date" if name == "date" else name: dtype
        for name, dtype in PROCESSED_SCHEMA.items()
    },
    "transaction_date": "timestamp_ntz",
    "amount": "double",
    **FEATURE_TYPES,
}

VERDICT_SCHEMA: ColumnTypes = {
    "transaction_id": "bigint",
    "verdict": "string",
    "reported_at": "timestamp_ntz",
}

TIME_COLUMNS = ("date", "timestamp")
CATEGORICAL_COLUMNS = ("channel", "merchant_city", "memo")

# Required columns per task. If one is missing, optional tasks are skipped and mandatory ones fail.
TASK_REQUIRED_COLUMNS: Mapping[str, tuple[str, ...]] = {
    "sort": ("timestamp",),
    "volume": ("amount", "date"),
    "distribution": ("amount",),
    "anomalies": ("amount",),
    "top_clients": ("amount", "client_id_x"),
    "features": ("amount", "client_id_x", "date", "id_x", "merchant_id"),
    "target_profile": ("target",),
}
MANDATORY_TASKS = ("features",)


def quote_identifier(name: str) -> str:
    """Quote a column name so that dots, spaces and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def to_ddl(schema: ColumnTypes) -> str:
    """Convert a column type mapping to a DDL schema string."""
    return ", ".join(
        f"{quote_identifier(name)} {dtype}" for name, dtype in schema.items()
    )


def find_missing_columns(df: DataFrame, required: Iterable[str]) -> list[str]:
    """Return the required columns missing from ``df``, sorted alphabetically."""
    return sorted(set(required) - set(df.columns))


def require_columns(df: DataFrame, required: Iterable[str], operation: str) -> None:
    """Raise ``ValueError`` if ``df`` is missing a column required by ``operation``."""
    missing = find_missing_columns(df, required)
    if missing:
        raise ValueError(
            f"{operation} needs columns that the input lacks: {', '.join(missing)}"
        )
