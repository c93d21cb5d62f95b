"""Parse and validate delivered CSV files that may have differing headers and malformed lines.

The operators take a DataFrame of lines, ``(line_id, file_name, line_no, line_text)``, with one
record per line and the header at each file's lowest line number. Lines are never repartitioned by
file: headers are extracted with a partial aggregation and attached with a lookup join, so a large
file is validated in parallel, with one task per split.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnlens.functions.parsing import inferred_type, null_if_missing, to_integer
from txnlens.operators.joins import lookup_join
from txnlens.schemas import (
    RAW_SCHEMA,
    INTEGER_TYPES,
    MANDATORY_TASKS,
    TASK_REQUIRED_COLUMNS,
    ColumnTypes,
)
from txnlens.sources.scratch import materialize

ACCEPTED = "accepted"
EMPTY = "empty"

# A field either contains no double quotes or is fully quoted, with embedded quotes doubled.
# Possessive quantifiers avoid backtracking and deep recursion on long lines.
_QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'
_UNQUOTED_TEXT_PATTERN = r'[^",]*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_TEXT_PATTERN}"|{_UNQUOTED_TEXT_PATTERN})'
_VALID_LINE_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
_FIELD_CAPTURE_PATTERN = (
    rf',"?((?<="){_QUOTED_TEXT_PATTERN}|{_UNQUOTED_TEXT_PATTERN})"?'
)


def split_fields(line: Column) -> Column:
    """Split a CSV line into unquoted fields, or return null if its quoting is malformed."""
    fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(_FIELD_CAPTURE_PATTERN)
    )
    unescaped = F.transform(
        fields, lambda field: F.replace(field, F.lit('""'), F.lit('"'))
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(_VALID_LINE_PATTERN), unescaped
    )


def read_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read a folder of text files into a DataFrame of lines, numbered from 1 within each file."""
    lines_df = materialize(
        spark.read.text(input_dir).select(
            F.monotonically_increasing_id().alias("line_id"),
            F.col("_metadata.file_path").alias("file_name"),
            F.col("_metadata.file_block_start").alias("split"),
            F.col("value").alias("line_text"),
        ),
        "lines",
    )
    # IDs are consecutive within a split, so a per-split offset converts them to line numbers.
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("file_name").orderBy("split")
    )
    offsets_df = (
        lines_df.groupBy("file_name", "split")
        .agg(F.count("*").alias("lines"), F.max("line_id").alias("last_id"))
        .select(
            "file_name", "split", (cumulative_lines - F.col("last_id")).alias("shift")
        )
    )
    return lookup_join(
        lines_df, materialize(offsets_df, "splits"), ["file_name", "split"]
    ).select(
        "line_id",
        "file_name",
        (F.col("line_id") + F.col("shift")).alias("line_no"),
        "line_text",
    )


def parse_file_headers(lines_df: DataFrame) -> DataFrame:
    """Return each file's ``header_no`` and column ``names`` (empty if the quoting is malformed)."""
    headers_df = lines_df.groupBy("file_name").agg(
        F.min(F.struct("line_no", "line_text")).alias("line")
    )
    names = F.coalesce(
        split_fields(F.col("line.line_text")), F.array().cast("array<string>")
    )
    return headers_df.select(
        "file_name", F.col("line.line_no").alias("header_no"), names.alias("names")
    )


def _parse_data_lines(lines_df: DataFrame, layouts_df: DataFrame) -> DataFrame:
    return (
        lookup_join(lines_df, layouts_df, ["file_name"], "inner")
        .where(F.col("line_no") > F.col("header_no"))
        .withColumn("fields", split_fields(F.col("line_text")))
    )


def validate_lines(lines_df: DataFrame, schema: ColumnTypes = RAW_SCHEMA) -> DataFrame:
    """Parse and validate each data line using its file's header.

    Returns the line identifiers, the ``schema`` columns (integers as ``bigint``, the rest as
    strings) and a ``status``: ``accepted``, ``empty``, or the first failed check among
    ``bad_quoting``, ``too_many_fields`` and ``bad_integer``. ``line_text`` is null for accepted
    lines. Columns missing from a header or a short line are null, and unknown columns are ignored.
    """
    positions = F.array(
        *[F.array_position("names", name).cast("int") - 1 for name in schema]
    )
    layouts_df = parse_file_headers(lines_df).select(
        "file_name",
        "header_no",
        F.size("names").alias("width"),
        positions.alias("places"),
    )
    selected_fields = F.transform(
        "places", lambda position: null_if_missing(F.get("fields", position))
    )
    string_exprs = {name: F.get("texts", index) for index, name in enumerate(schema)}
    integer_exprs = {
        name: to_integer(F.col(name))
        for name in schema
        if schema[name] in INTEGER_TYPES
    }
    cast_failures = [
        F.col(name).isNotNull() & expr.isNull() for name, expr in integer_exprs.items()
    ]
    status = (
        F.when(F.col("line_text") == "", EMPTY)
        .when(F.col("fields").isNull(), "bad_quoting")
        .when(F.size("fields") > F.col("width"), "too_many_fields")
        .when(reduce(or_, cast_failures, F.lit(False)), "bad_integer")
        .otherwise(ACCEPTED)
    )
    return (
        _parse_data_lines(lines_df, materialize(layouts_df, "layouts"))
        .withColumn("texts", selected_fields)
        .withColumns(string_exprs)
        .withColumn("status", status)
        .withColumns(integer_exprs)
        .withColumn(
            "line_text", F.when(F.col("status") != ACCEPTED, F.col("line_text"))
        )
        .select("line_id", "file_name", "line_no", "line_text", "status", *schema)
    )


def get_accepted_rows(validated_df: DataFrame) -> DataFrame:
    """Return the typed rows that passed validation."""
    return validated_df.where(F.col("status") == ACCEPTED).drop(
        "line_no", "line_text", "status"
    )


def get_rejected_lines(validated_df: DataFrame) -> DataFrame:
    """Return the lines that failed validation, with their original text and a ``reason``."""
    return validated_df.where(~F.col("status").isin(ACCEPTED, EMPTY)).select(
        "line_id", "file_name", "line_no", "line_text", F.col("status").alias("reason")
    )


def line_counts(lines_df: DataFrame, validated_df: DataFrame) -> DataFrame:
    """Count the total, accepted, rejected and empty lines per file, excluding the header."""
    status = F.col("status")
    counts_df = validated_df.groupBy("file_name").agg(
        F.count("*").alias("data_lines"),
        F.count_if(status == ACCEPTED).alias("accepted_lines"),
        F.count_if(~status.isin(ACCEPTED, EMPTY)).alias("rejected_lines"),
        F.count_if(status == EMPTY).alias("empty_lines"),
    )
    return (
        lines_df.select("file_name")
        .distinct()
        .join(counts_df, "file_name", "left")
        .fillna(0)
    )


def infer_file_schemas(lines_df: DataFrame) -> DataFrame:
    """Infer each file's column types from all of its values to detect schema drift."""
    headers_df = materialize(parse_file_headers(lines_df), "headers")
    layouts_df = headers_df.select(
        "file_name", "header_no", F.size("names").alias("width")
    )
    valid_fields = F.when(F.size("fields") <= F.col("width"), F.col("fields"))
    inferred_df = (
        _parse_data_lines(lines_df, layouts_df)
        .select("file_name", F.posexplode(valid_fields).alias("place", "text"))
        .groupBy("file_name", "place")
        .agg(
            inferred_type(F.col("text")).alias("data_type"),
            F.count(null_if_missing(F.col("text"))).alias("non_null"),
        )
    )
    return (
        headers_df.select(
            "file_name", F.posexplode("names").alias("place", "column_name")
        )
        .join(inferred_df, ["file_name", "place"], "left")
        .fillna({"data_type": "double", "non_null": 0})
        .withColumn("column_no", F.col("place") + 1)
        .select("file_name", "column_no", "column_name", "data_type", "non_null")
    )


def check_required_columns(lines_df: DataFrame) -> DataFrame:
    """Report the missing columns and outcome (``run``, ``skip`` or ``fail``) per file and task."""
    task_checks = [
        F.struct(
            F.lit(task).alias("task"),
            F.array_except(F.lit(sorted(required)), F.col("names")).alias("absent"),
        )
        for task, required in TASK_REQUIRED_COLUMNS.items()
    ]
    outcome = (
        F.when(F.size("absent") == 0, "run")
        .when(F.col("task").isin(*MANDATORY_TASKS), "fail")
        .otherwise("skip")
    )
    return (
        parse_file_headers(lines_df)
        .select("file_name", F.inline(F.array(*task_checks)))
        .select(
            "file_name",
            "task",
            F.array_join("absent", ",").alias("missing_columns"),
            outcome.alias("outcome"),
        )
    )
