"""Profiling queries for the feature table's numeric columns and the export's categorical columns."""

from pyspark.sql import DataFrame, SparkSession

from txnlens.operators import correlation, density, distributions, profiling, sketches
from txnlens.operators.cleaning import select_by_type
from txnlens.plans import profile_report
from txnlens.queries import inputs
from txnlens.schemas import CATEGORICAL_COLUMNS


def _load_numeric_columns(
    spark: SparkSession, tables_dir: str
) -> tuple[DataFrame, list[str]]:
    numeric_df = select_by_type(inputs.load_featured(spark, tables_dir), "number")
    return numeric_df, numeric_df.columns


def schema_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the position, data type and null count of each column in the feature table."""
    return profiling.schema_overview(inputs.load_featured(spark, tables_dir))


def summary_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and exact quartiles of each numeric column."""
    return distributions.Distributions(
        *_load_numeric_columns(spark, tables_dir)
    ).summary()


def numeric_histograms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute a histogram of each numeric column, choosing the bin count automatically."""
    return distributions.Distributions(
        *_load_numeric_columns(spark, tables_dir)
    ).histograms()


def numeric_densities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute a kernel density estimate for each numeric column."""
    return (
        distributions.Distributions(*_load_numeric_columns(spark, tables_dir))
        .measure()
        .densities()
    )


def box_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the quartiles, whiskers and outlier count of each numeric column."""
    return distributions.Distributions(
        *_load_numeric_columns(spark, tables_dir)
    ).box_stats()


def box_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the values outside each column's box plot fences."""
    return distributions.Distributions(
        *_load_numeric_columns(spark, tables_dir)
    ).outliers()


def box_stats_by_target(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return box plot statistics per numeric feature and class; empty if there is no target column."""
    labelled_df = profile_report.classified_rows(
        inputs.load_featured(spark, tables_dir)
    )
    return profile_report.box_stats_by_target(labelled_df)


def correlation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the Pearson correlation of each ordered pair of numeric columns."""
    return correlation.correlation_matrix(*_load_numeric_columns(spark, tables_dir))


def target_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the export's row count per class; empty if there is no target column."""
    labelled_df = profile_report.classified_rows(inputs.export(spark, tables_dir))
    return profiling.target_distribution(labelled_df)


def categorical_value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the full frequency table for the export's channel, city and memo columns."""
    return profiling.categorical_value_counts(
        inputs.export(spark, tables_dir), CATEGORICAL_COLUMNS
    )


def approx_summary_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the exact min and max and the approximate quartiles of each numeric column."""
    return sketches.approx_summary_statistics(*_load_numeric_columns(spark, tables_dir))


def approx_densities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate the density curve of each numeric column from binned values."""
    return density.approx_densities(*_load_numeric_columns(spark, tables_dir))


def approx_frequent_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find frequent values in the export's channel, city and memo columns using a sketch."""
    return sketches.approx_frequent_values(
        inputs.export(spark, tables_dir), CATEGORICAL_COLUMNS
    )
