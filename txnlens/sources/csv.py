"""Read and write CSV datasets with headers, the interchange format between jobs.

Values round-trip unchanged, including embedded commas, quotes, spaces and line breaks. Splitting
a multiline file across tasks requires an extra pass, so the writer keeps files small. Malformed
input always raises an error. To quarantine malformed lines instead, see
``txnlens.sources.deliveries``.
"""

from collections.abc import Collection, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnlens.functions.columns import named
from txnlens.functions.parsing import (
    TIME_FORMAT,
    inferred_type,
    is_present,
    null_if_missing,
    to_integer,
)
from txnlens.schemas import INTEGER_TYPES, ColumnTypes, to_ddl
from txnlens.sources import files
from txnlens.sources.records import read_records

RECORDS_PER_FILE = 1_000_000

# Session config for the maximum size, in bytes, of a CSV file read by a single task.
SPLIT_THRESHOLD_SETTING = "spark.txnlens.wholeFileBytes"
DEFAULT_SPLIT_THRESHOLD_BYTES = 128 << 20

# Embedded quotes are escaped by doubling. Writes use LF; reads detect each file's line ending.
_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
READ_OPTIONS = {
    **_DIALECT,
    "multiLine": True,
    "mode": "FAILFAST",
    "enforceSchema": False,
}
_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}

_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",\n]*+)'


def write_csv(df: DataFrame, path: str, *, gzip: bool = False) -> None:
    """Overwrite the CSV folder at ``path``, with a header in every file.

    Set ``gzip`` to compress the files; ``read_saved_csv`` handles both formats.
    """
    if len(df.columns) == 1:
        # A null would produce a blank line, which readers skip; empty strings are written quoted.
        df = df.select(F.coalesce(df[0].cast("string"), F.lit("")).alias(df.columns[0]))
    df.write.mode("overwrite").options(
        **_DIALECT,
        lineSep="\n",
        timestampNTZFormat=TIME_FORMAT,
        maxRecordsPerFile=RECORDS_PER_FILE,
    ).options(**(_GZIP_OPTIONS if gzip else {})).csv(path)


def write_and_reload_csv(df: DataFrame, path: str, *, gzip: bool = False) -> DataFrame:
    """Overwrite the CSV folder at ``path`` and read it back with the same schema."""
    write_csv(df, path, gzip=gzip)
    return _read_with_known_types(df.sparkSession, path, dict(df.dtypes), df.columns)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: ColumnTypes | None = None,
    *,
    infer: bool = False,
    multiline: bool = True,
) -> DataFrame:
    """Read a CSV file from any source, or a folder of CSV files with the same header.

    The header defines the columns and their order. Columns in ``schema`` are cast to the declared
    type. The rest remain strings or, with ``infer``, get a type inferred from all their values.

    Files too large for one task are split at unquoted line endings. This takes an extra pass,
    requires values containing quotes to be quoted, and does not preserve row order. If no value
    contains a line break, pass ``multiline=False`` to avoid this.
    """
    raw_df = spark.read.options(**{**READ_OPTIONS, "multiLine": multiline}).csv(path)
    if multiline and _has_large_file(spark, path):
        raw_df = _read_in_splits(spark, path, raw_df.columns)
    return apply_types(raw_df, _resolve_column_types(raw_df, schema or {}, infer))


def read_saved_csv(
    spark: SparkSession,
    path: str,
    schema: ColumnTypes | None = None,
    *,
    infer: bool = False,
) -> DataFrame:
    """Read like ``read_csv``, but require folders to be committed ``write_csv`` output."""
    if files.is_file(spark, path):
        return read_csv(spark, path, schema, infer=infer)
    if not files.is_committed(spark, path):
        raise FileNotFoundError(f"No completely written dataset at {path}")
    raw_df = spark.read.options(**READ_OPTIONS).csv(path)
    return _read_with_known_types(
        spark, path, _resolve_column_types(raw_df, schema or {}, infer), schema or ()
    )


def build_string_schema(columns: Iterable[str]) -> str:
    """Build the all-string DDL schema used to read ``columns`` before ``apply_types``."""
    return to_ddl(dict.fromkeys(columns, "string"))


def apply_types(df: DataFrame, schema: ColumnTypes) -> DataFrame:
    """Cast string columns to ``schema``; missing values become null, invalid ones fail the job."""
    return df.select(
        [
            _cast_column(name, schema[name]) if dtype == "string" else named(name)
            for name, dtype in df.dtypes
        ]
    )


def _has_large_file(spark: SparkSession, path: str) -> bool:
    max_bytes = int(
        spark.conf.get(SPLIT_THRESHOLD_SETTING, str(DEFAULT_SPLIT_THRESHOLD_BYTES))
    )
    return (
        not spark.read.format("binaryFile")
        .load(path)
        .where(F.col("length") > max_bytes)
        .isEmpty()
    )


def _read_in_splits(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Parse CSV files into string columns, using ``read_records`` to find record boundaries."""
    record, fields = F.col("record"), F.col("fields")
    records_df = (
        read_records(spark, path, "\n")
        .withColumn("record", F.regexp_replace(record, r"\r\z", ""))
        .where(F.col("is_first") | (F.trim(record) != ""))
    )
    is_valid = record.rlike(
        rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{len(columns) - 1}}}+\z"
    )
    error_prefix = F.lit(
        f"A record does not have {len(columns)} properly quoted values: "
    )
    parse_error = F.raise_error(F.concat(error_prefix, record.substr(1, 200)))
    valid_record = F.when(is_valid, record).otherwise(parse_error)
    raw_fields = F.regexp_extract_all(
        F.concat(valid_record, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),"), 1
    )
    parsed_df = records_df.withColumn("fields", F.transform(raw_fields, _unquote_field))
    headers = parsed_df.where("is_first").select(fields).distinct().take(2)
    if len(headers) != 1:
        raise ValueError(
            f"The files in {path} must begin with the same header, not {headers}"
        )
    select_exprs = [fields[index].alias(name) for index, name in enumerate(columns)]
    return parsed_df.where(~F.col("is_first")).select(select_exprs)


def _unquote_field(field: Column) -> Column:
    content = F.substr(field, F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(content, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def _resolve_column_types(
    raw_df: DataFrame, declared_types: ColumnTypes, infer: bool
) -> ColumnTypes:
    """Return each column's type in column order. All-null columns are inferred as double."""
    schema = {name: declared_types.get(name, "string") for name in raw_df.columns}
    undeclared = [name for name in raw_df.columns if name not in declared_types]
    if infer and undeclared:
        # Treat IDs such as ``12.0`` as integers, since a double would lose precision on large IDs.
        values = [
            F.coalesce(to_integer(v).cast("string"), v) for v in map(named, undeclared)
        ]
        inferred = raw_df.agg(*map(inferred_type, values)).first()
        schema |= {
            name: dtype or "double"
            for name, dtype in zip(undeclared, inferred, strict=True)
        }
    return schema


def _read_with_known_types(
    spark: SparkSession,
    path: str,
    schema: ColumnTypes,
    declared_columns: Collection[str],
) -> DataFrame:
    """Read with a known schema. Declared numeric columns need no cleanup, so Spark parses them."""
    read_schema = {
        name: (
            dtype
            if name in declared_columns and dtype in (*INTEGER_TYPES, "double")
            else "string"
        )
        for name, dtype in schema.items()
    }
    return apply_types(
        spark.read.options(**READ_OPTIONS).csv(path, to_ddl(read_schema)), schema
    )


def _cast_column(name: str, dtype: str) -> Column:
    raw_value = named(name)
    if dtype == "string":
        return null_if_missing(raw_value).alias(name)
    value = to_integer(F.trim(raw_value)) if dtype in INTEGER_TYPES else raw_value
    cast_error = F.raise_error(
        F.concat(F.lit(f"Column {name} must be {dtype} but holds: "), raw_value)
    )
    return F.when(
        is_present(raw_value), F.coalesce(value.try_cast(dtype), cast_error)
    ).alias(name)
