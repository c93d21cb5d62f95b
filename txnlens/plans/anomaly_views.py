"""Views for interpreting anomaly flags: a 2D PCA projection and a comparison with the labels."""

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnlens.models.projection import PrincipalComponents
from txnlens.operators.labels import LABEL
from txnlens.operators.spending import anomaly_threshold, is_above_threshold
from txnlens.plans.model_features import ANOMALY_FEATURES
from txnlens.plans.modelling import flag_anomalies
from txnlens.session import run_concurrently
from txnlens.sources.scratch import create_literal_df
from txnlens.sources.tables import write_table


def project_to_2d(df: DataFrame, output: str) -> DataFrame:
    """Write each row's projection onto the first two principal components; return all loadings."""
    pca = PrincipalComponents.fit(df, ANOMALY_FEATURES)
    coordinates = [
        pca.coordinate(component).alias(f"component_{component}")
        for component in (1, 2)
    ]
    write_table(df.select("id_x", *coordinates), output)
    return pca.describe(df.sparkSession)


def compare_detectors(labelled: DataFrame) -> DataFrame:
    """Count rows for each combination of threshold flag, isolation forest flag and label."""
    spark = labelled.sparkSession
    flagged, threshold = run_concurrently(
        spark, [lambda: flag_anomalies(labelled), lambda: anomaly_threshold(labelled)]
    )
    flags = flagged.select(
        is_above_threshold(threshold).cast("int").alias("above_threshold"),
        "is_anomaly",
        LABEL,
    )
    combinations = create_literal_df(
        spark, list(product((0, 1), repeat=3)), flags.schema
    )
    counts = flags.groupBy(flags.columns).agg(F.count("*").alias("transactions"))
    return combinations.join(counts, flags.columns, "left").fillna(0)
