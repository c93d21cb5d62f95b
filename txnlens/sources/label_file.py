"""Read fraud labels from an arbitrarily large JSON object mapping transaction IDs to verdicts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnlens.sources import files
from txnlens.sources.records import count_quotes, read_records
from txnlens.sources.scratch import materialize

# JSON token patterns (RFC 8259).
_WHITESPACE_PATTERN = r"[ \t\r\n]*+"
_STRING_PATTERN = r'"(?:[^"\\\x00-\x1F]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_SCALAR_PATTERN = rf"{_STRING_PATTERN}|null|true|false|-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"
_MEMBER_PATTERN = rf"{_WHITESPACE_PATTERN}{_STRING_PATTERN}{_WHITESPACE_PATTERN}:{_WHITESPACE_PATTERN}(?:{_SCALAR_PATTERN}){_WHITESPACE_PATTERN}"


def read_json_labels(spark: SparkSession, path: str) -> DataFrame:
    """Return one materialized ``(id_x, verdict)`` row per JSON member, including duplicate keys.

    The file is read in parallel, even if it is a single line. Raises ``ValueError`` unless it
    contains one complete object with integer keys and scalar values.
    """
    if not files.is_file(spark, path):
        raise FileNotFoundError(f"No label file at {path}")
    is_first = F.col("is_first")
    is_last = F.col("is_last")
    member_json = F.col("alone")
    wrapped_record = F.concat_ws(
        "", F.when(~is_first, "{"), "record", F.when(~is_last, "}")
    )
    is_valid_member = member_json.rlike(
        rf"\A{_WHITESPACE_PATTERN}\{{{_MEMBER_PATTERN}\}}{_WHITESPACE_PATTERN}\z"
    )
    is_empty_object = (
        is_first
        & is_last
        & member_json.rlike(
            rf"\A{_WHITESPACE_PATTERN}\{{{_WHITESPACE_PATTERN}\}}{_WHITESPACE_PATTERN}\z"
        )
    )
    entries = F.when(is_valid_member, F.from_json(member_json, "map<string, string>"))
    members_df = materialize(
        read_records(spark, path, ",", _count_unescaped_quotes)
        .withColumn("alone", wrapped_record)
        .select("*", F.explode_outer(entries).alias("name", "verdict"))
        .withColumn(
            "id_x", F.regexp_extract("name", r"\A-?[0-9]+\z", 0).try_cast("bigint")
        )
        .withColumn(
            "fault", F.when(F.isnull("id_x") & ~is_empty_object, F.col("record"))
        )
        .select("id_x", "verdict", F.left("fault", F.lit(80)).alias("fault")),
        "members",
    )
    num_rows, invalid_record = members_df.agg(F.count("*"), F.min("fault")).first()
    if (
        not num_rows
        or invalid_record is not None
        or files.read_last_byte(spark, path) == b","
    ):
        error_location = (
            "at its end" if invalid_record is None else f"at {invalid_record!r}"
        )
        raise ValueError(
            f"{path} is not one complete JSON object from ids to verdicts: {error_location}"
        )
    return members_df.dropna(subset="id_x").drop("fault")


def _count_unescaped_quotes(piece: Column) -> Column:
    return count_quotes(F.regexp_replace(piece, r"\\.", ""))
