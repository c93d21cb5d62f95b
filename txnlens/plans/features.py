"""Feature engineering job: client, merchant and calendar features, a z-score and dense ID codes."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnlens.functions.calendar import calendar_parts
from txnlens.functions.columns import named
from txnlens.operators.cleaning import check_values, parse_payments
from txnlens.operators.enrichment import (
    CODE_STATS,
    ENTITIES,
    SpendingProfile,
    join_entity_stats,
    select_entity_features,
    fit_codes,
)
from txnlens.plans.preprocess import read_processed
from txnlens.schemas import FEATURE_TYPES, TASK_REQUIRED_COLUMNS, require_columns
from txnlens.session import run_concurrently
from txnlens.sources.csv import write_and_reload_csv
from txnlens.sources.tables import write_table


def build_features(processed: DataFrame) -> DataFrame:
    """Parse ``amount`` and ``date`` (as ``transaction_date``); add the ``FEATURE_TYPES`` columns."""
    require_columns(processed, TASK_REQUIRED_COLUMNS["features"], "Building features")
    payments = parse_payments(processed)
    enriched = SpendingProfile.fit(payments).enrich(payments)
    features = enriched.withColumns(calendar_parts(F.col("transaction_date")))
    return features.select(*map(named, payments.columns), *FEATURE_TYPES)


def run(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    strict: bool = False,
    gzip: bool = False,
) -> DataFrame:
    """Build features from the processed CSV directory, overwrite ``output`` and return the result.

    Unknown columns pass through. Unparseable amounts and dates are reported and set to null;
    if ``strict``, malformed dates fail the job before anything is written. ``gzip`` compresses
    the output files.
    """
    processed = read_processed(spark, source)
    require_columns(processed, TASK_REQUIRED_COLUMNS["features"], "Building features")
    validate = partial(check_values, processed, "date", "amount", strict)
    features, _ = run_concurrently(
        spark, [partial(build_features, processed), validate]
    )
    return write_and_reload_csv(features, output, gzip=gzip)


def encode_ids(transactions: DataFrame, output: str) -> DataFrame:
    """Add dense client and merchant codes, and write both lookup tables under ``output``."""
    codes = fit_codes(transactions)
    for entity in ENTITIES:
        write_table(
            select_entity_features(codes, entity, CODE_STATS),
            f"{output}/{entity}_codes",
        )
    return join_entity_stats(transactions, codes, CODE_STATS)
