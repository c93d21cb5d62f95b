"""Sampling, training and scoring queries that run on the model features."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnlens.functions.calendar import timestamp_ntz_literal
from txnlens.functions.parsing import to_time
from txnlens.models import clusters, oversampling, stacking
from txnlens.models.boosting import (
    DEFAULT_CLASSIFIER_SETTINGS,
    DEFAULT_REGRESSOR_SETTINGS,
    TreeSettings,
)
from txnlens.models.stacking import STACK, StackSettings
from txnlens.operators.labels import LABEL, merge_verdicts, summarize_verdicts
from txnlens.operators.sampling import ROW_KEY, add_stratified_fold
from txnlens.plans import anomaly_views, fraud, importance, later, modelling, tuning
from txnlens.plans.model_features import ANOMALY_FEATURES, FRAUD_FEATURES
from txnlens.queries import inputs
from txnlens.sources.csv import read_saved_csv
from txnlens.sources.scratch import new_scratch_path
from txnlens.sources.tables import read_table

_PAYMENT_COLUMNS = ("id_x", "transaction_date", "client_id_x", "amount_normalized")
_PREDICTION_COLUMNS = (LABEL, "is_test", "probability", "prediction")


def spending_trend_model(
    spark: SparkSession,
    tables_dir: str,
    settings: TreeSettings = DEFAULT_REGRESSOR_SETTINGS,
) -> DataFrame:
    """Return each payment's normalized amount and the boosted trend model's prediction."""
    output_dir = new_scratch_path(spark, "trend")
    result = modelling.spending_trend(
        inputs.load_model_rows(spark, tables_dir), output_dir, settings
    )
    return result.rows.select("id_x", *modelling.EXPORTS["spending_trends"])


def isolation_forest_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score payments with an isolation forest and flag the most anomalous 2%."""
    result = modelling.anomalies(
        inputs.load_model_rows(spark, tables_dir), new_scratch_path(spark, "anomalies")
    )
    return result.rows.select(*_PAYMENT_COLUMNS, "anomaly_score", "is_anomaly")


def stacked_fraud_model(
    spark: SparkSession, tables_dir: str, settings: StackSettings = STACK
) -> DataFrame:
    """Return the stacked model's fraud probability for each held-out payment."""
    output_dir = new_scratch_path(spark, "fraud")
    result = modelling.stacked_fraud(
        inputs.load_model_rows(spark, tables_dir), output_dir, settings
    )
    return result.rows.select(*_PAYMENT_COLUMNS, *_PREDICTION_COLUMNS)


def export_spending_trends(
    spark: SparkSession,
    tables_dir: str,
    settings: TreeSettings = DEFAULT_REGRESSOR_SETTINGS,
) -> DataFrame:
    """Export actual and predicted spending to CSV and read the output back."""
    output_dir = new_scratch_path(spark, "trend")
    result = modelling.spending_trend(
        inputs.load_model_rows(spark, tables_dir), output_dir, settings
    )
    return read_saved_csv(
        spark, f"{output_dir}/spending_trends", dict(result.rows.dtypes)
    )


def export_anomaly_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export anomaly flags to CSV and read the output back."""
    output_dir = new_scratch_path(spark, "anomalies")
    result = modelling.anomalies(inputs.load_model_rows(spark, tables_dir), output_dir)
    return read_saved_csv(
        spark, f"{output_dir}/anomaly_flags", dict(result.rows.dtypes)
    )


def export_fraud_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export fraud labels to CSV and read the output back."""
    features_df = inputs.load_model_rows(spark, tables_dir)
    return modelling.export(
        features_df, new_scratch_path(spark, "fraud"), "fraud_labels"
    )


def train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save an exact 80/20 train/test split and return each row's assignment."""
    split_df = fraud.save_split(
        inputs.load_model_rows(spark, tables_dir), new_scratch_path(spark, "split")
    )
    return split_df.select("id_x", LABEL, "is_test")


def minority_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the five exact nearest neighbours of each minority-class transaction."""
    features_df = inputs.load_model_rows(spark, tables_dir)
    return oversampling.Minority.of(features_df, FRAUD_FEATURES, LABEL).neighbours()


def approx_minority_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find five approximate nearest neighbours of each minority-class transaction, with high recall."""
    minority = oversampling.Minority.of(
        inputs.load_model_rows(spark, tables_dir), FRAUD_FEATURES, LABEL
    )
    return minority.neighbours(exact=False)


def smote_oversample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Balance the classes with SMOTE and return both original and synthetic rows."""
    return oversampling.smote(
        inputs.load_model_rows(spark, tables_dir), FRAUD_FEATURES, LABEL
    ).drop(ROW_KEY)


def boosted_fraud_classifier(
    spark: SparkSession,
    tables_dir: str,
    settings: TreeSettings = DEFAULT_CLASSIFIER_SETTINGS,
) -> DataFrame:
    """Return a single boosted classifier's fraud probability for each held-out payment."""
    output_dir = new_scratch_path(spark, "fraud")
    result = fraud.baseline_classifier(
        inputs.load_model_rows(spark, tables_dir), output_dir, settings
    )
    return result.rows.select("id_x", *_PREDICTION_COLUMNS)


def out_of_fold_scores(
    spark: SparkSession, tables_dir: str, settings: StackSettings = STACK
) -> DataFrame:
    """Return each payment's out-of-fold scores from the two base models."""
    folds_df = add_stratified_fold(
        inputs.load_model_rows(spark, tables_dir), LABEL, settings.folds
    )
    training_set = stacking.folded_training_set(folds_df, FRAUD_FEATURES, LABEL)
    scored_df = stacking.score_out_of_fold(
        folds_df, stacking.fit_fold_models(training_set, settings)
    )
    return scored_df.select("id_x", LABEL, "fold", *stacking.BASE_SCORES)


def score_later_transactions(
    spark: SparkSession,
    tables_dir: str,
    settings: TreeSettings = DEFAULT_CLASSIFIER_SETTINGS,
    live_from: str = inputs.LIVE_FROM,
) -> DataFrame:
    """Score payments at or after ``live_from`` with a saved model trained on verdicts for earlier ones."""
    verdicts_df = summarize_verdicts(read_table(spark, tables_dir, inputs.VERDICTS))
    export_df = inputs.export(spark, tables_dir)
    output_dir = new_scratch_path(spark, "later")
    later.train(export_df, verdicts_df, f"{output_dir}/model", live_from, settings)
    live_df = export_df.where(
        to_time(F.col("date")) >= timestamp_ntz_literal(live_from)
    )
    scored_df = merge_verdicts(
        later.score(live_df, f"{output_dir}/model", f"{output_dir}/scores"), verdicts_df
    )
    return scored_df.select(
        "id_x", "transaction_date", LABEL, "probability", "prediction"
    )


def fraud_feature_importance(
    spark: SparkSession, tables_dir: str, settings: StackSettings = STACK
) -> DataFrame:
    """Compute permutation feature importance as the drop in the stacked model's held-out ROC AUC."""
    features_df = inputs.load_model_rows(spark, tables_dir)
    return importance.explain_stack(
        features_df, new_scratch_path(spark, "importance"), settings
    )


def fraud_grid_search(
    spark: SparkSession,
    tables_dir: str,
    settings: TreeSettings = DEFAULT_CLASSIFIER_SETTINGS,
) -> DataFrame:
    """Return the classifier's held-out ROC AUC over a grid of tree depths and learning rates."""
    features_df = inputs.load_model_rows(spark, tables_dir)
    return tuning.tune_classifier(
        features_df, new_scratch_path(spark, "grid"), settings=settings
    )


def fraud_bayesian_search(
    spark: SparkSession,
    tables_dir: str,
    search: tuning.StackSearch = tuning.STACK_SEARCH,
) -> DataFrame:
    """Run a Bayesian hyperparameter search for the stacked model and return the trials."""
    features_df = inputs.load_model_rows(spark, tables_dir)
    return tuning.tune_stack(features_df, new_scratch_path(spark, "search"), search)


def principal_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the principal components of the anomaly features and save each row's 2D projection."""
    features_df = inputs.load_model_rows(spark, tables_dir)
    return anomaly_views.project_to_2d(features_df, new_scratch_path(spark, "plane"))


def density_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assign each payment to a density-based cluster on the anomaly features, or label it as noise."""
    return clusters.density_clusters(
        inputs.load_model_rows(spark, tables_dir), ANOMALY_FEATURES
    )


def detector_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure agreement between the amount threshold rule, the isolation forest and the labels."""
    return anomaly_views.compare_detectors(inputs.load_model_rows(spark, tables_dir))
