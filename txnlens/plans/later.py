"""Train a fraud classifier on one export and use it to score later exports.

Three features depend on other rows: the z-score, the rolling mean and the client's transaction
frequency. Their state is saved with the model, so a row's score does not depend on its batch.
"""

from dataclasses import asdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnlens.functions.calendar import day_flags, timestamp_ntz_literal
from txnlens.models.boosting import (
    DEFAULT_CLASSIFIER_SETTINGS,
    BoostedModel,
    FeatureBins,
    TreeSettings,
    with_prediction,
)
from txnlens.operators.cleaning import is_complete
from txnlens.operators.joins import fits_broadcast, lookup_join
from txnlens.operators.labels import LABEL, export_label, merge_verdicts
from txnlens.operators.ordering import top_rows_per_key
from txnlens.operators.rolling import (
    CLIENT_KEY,
    ROLLING_WINDOW_ROWS,
    TIME_ORDER,
    add_rolling_average,
)
from txnlens.operators.scaling import Scale
from txnlens.plans.fraud import train_classifier
from txnlens.plans.model_features import (
    FRAUD_FEATURES,
    REQUIRED_COLUMNS,
    get_earliest_time,
    build_model_features_from_export,
    preprocess_payments,
)
from txnlens.sources import files
from txnlens.sources.scratch import materialize
from txnlens.sources.tables import write_table

# Exclude the day index: its values for later transactions fall outside the training range.
TIME_INVARIANT_FEATURES: FeatureBins = {
    name: bins for name, bins in FRAUD_FEATURES.items() if name != "days_since_start"
}

_MISSING_TARGET = -1


def train(
    export: DataFrame,
    verdict_summary: DataFrame,
    model_path: str,
    before: str | None = None,
    settings: TreeSettings = DEFAULT_CLASSIFIER_SETTINGS,
) -> None:
    """Train and save a model on an export's labelled rows, with ``before`` as an optional cutoff.

    A verdict overrides the export's label, and rows with neither are excluded from training. All
    complete rows are saved as client history.
    """
    spark = export.sparkSession
    features = build_model_features_from_export(_preserve_missing_target(export))
    feature_cols = [
        name for name in TIME_INVARIANT_FEATURES if name != "amount_normalized"
    ]
    features = materialize(
        features.select(*REQUIRED_COLUMNS, "target", *feature_cols), "model-rows"
    )
    # Bin edges are actual data values, so z-scores must match exactly in training and scoring.
    scale = Scale.fit(features, "amount")
    features = features.withColumn("amount_normalized", scale.apply("amount"))
    train_df = (
        features
        if before is None
        else features.where(F.col("transaction_date") < timestamp_ntz_literal(before))
    )
    labelled = merge_verdicts(train_df, verdict_summary).select(
        *TIME_INVARIANT_FEATURES, LABEL
    )
    model = train_classifier(
        materialize(labelled, "labelled"), TIME_INVARIANT_FEATURES, settings
    )

    # Clear scale.json first and write it last, so artifacts from different saves are never mixed.
    files.write_json(spark, f"{model_path}/scale.json", None)
    model.save(spark, model_path)
    write_table(
        features.select(*REQUIRED_COLUMNS, "transaction_frequency"),
        f"{model_path}/history",
    )
    files.write_json(spark, f"{model_path}/scale.json", asdict(scale))


def score(export: DataFrame, model_path: str, output: str) -> DataFrame:
    """Score an export's complete rows, overwrite the table at ``output`` and return it.

    Z-score parameters and frequencies come from the saved history; new clients get a frequency
    of 1. The rolling mean is computed over the union of that history and the export.
    """
    spark = export.sparkSession
    if (scale_params := files.read_json(spark, f"{model_path}/scale.json")) is None:
        raise FileNotFoundError(f"No completely saved model at {model_path}")
    payments = preprocess_payments(_preserve_missing_target(export))
    # Materialize before filtering, or Spark parses each value in both the filter and the select.
    derived_cols = export_label().alias("target"), is_complete(payments).alias("kept")
    batch = (
        materialize(payments.select(*REQUIRED_COLUMNS, *derived_cols), "new")
        .where("kept")
        .drop("kept")
    )

    clients = materialize(batch.select(CLIENT_KEY).distinct(), "clients")
    history = spark.read.parquet(f"{model_path}/history")
    # Other clients' payments do not affect scores, so filter them out only if no shuffle is needed.
    if fits_broadcast(clients):
        history = lookup_join(history, clients, [CLIENT_KEY], "left_semi")
    frequencies = materialize(
        history.select(CLIENT_KEY, "transaction_frequency").distinct(), "frequencies"
    )
    incoming_ids = materialize(batch.select("id_x").distinct(), "ids")
    history_only = lookup_join(
        history.select(*REQUIRED_COLUMNS), incoming_ids, ["id_x"], "left_anti"
    )
    lookback = materialize(
        _filter_lookback_history(history_only, get_earliest_time(batch)), "history"
    )
    combined = batch.withColumn("is_new", F.lit(True)).unionByName(
        lookback, allowMissingColumns=True
    )
    features = (
        lookup_join(
            add_rolling_average(combined).where("is_new"),
            frequencies,
            [CLIENT_KEY],
            keys_from=batch,
        )
        .drop("is_new")
        .fillna({"transaction_frequency": 1})
        .withColumn("amount_normalized", Scale(**scale_params).apply("amount"))
        .withColumns(day_flags(F.col("transaction_date")))
    )
    scored = BoostedModel.load(spark, model_path).score(features, "probability")
    return write_table(with_prediction(scored), output)


def _filter_lookback_history(history: DataFrame, start: str | None) -> DataFrame:
    """Return the history needed for the rolling mean of payments at or after ``start``."""
    is_earlier = F.col("transaction_date") < timestamp_ntz_literal(start)
    latest_first = [F.desc(name) for name in TIME_ORDER]
    preceding = top_rows_per_key(
        history.where(is_earlier), [CLIENT_KEY], latest_first, ROLLING_WINDOW_ROWS - 1
    )
    return history.where(~is_earlier).unionByName(preceding.drop("place"))


def _preserve_missing_target(export: DataFrame) -> DataFrame:
    """Set missing targets to a sentinel so preprocessing does not fill them with 0 (not fraud)."""
    target = export_label() if "target" in export.columns else F.lit(None)
    return export.withColumn("target", F.coalesce(target, F.lit(_MISSING_TARGET)))
