"""I/O helpers for Parquet tables and the merchant category lookup table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnlens.functions.parsing import to_integer


def table_path(folder: str, name: str) -> str:
    """Return the path of the table ``name`` in a folder of Parquet tables."""
    return f"{str(folder).rstrip('/')}/{name}.parquet"


def is_table_path(path: str) -> bool:
    """Return whether ``path`` has a ``.parquet`` suffix."""
    return path.rstrip("/").endswith(".parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table ``name`` from a folder of Parquet tables."""
    return spark.read.parquet(table_path(folder, name))


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and read it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_categories(spark: SparkSession, path: str) -> DataFrame:
    """Read the merchant category lookup table as ``(mcc, description)``.

    A path ending in ``.json`` is read as a single JSON object mapping codes to descriptions; any
    other path is read as a Parquet table.
    """
    if not path.lower().endswith(".json"):
        return spark.read.parquet(path).select("mcc", "description")
    entries = F.from_json("value", "map<string, string>", {"mode": "FAILFAST"})
    invalid_code_error = F.raise_error(
        F.concat(F.lit("Category code is not an integer: "), F.col("code"))
    )
    return (
        spark.read.text(path, wholetext=True)
        .select(F.explode(entries).alias("code", "description"))
        .select(
            F.coalesce(to_integer(F.col("code")), invalid_code_error).alias("mcc"),
            "description",
        )
    )
