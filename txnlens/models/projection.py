"""PCA on standardized features, for visualizing transactions in two dimensions."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnlens.operators.scaling import standardize_columns
from txnlens.sources.scratch import create_literal_df

# Loading magnitudes within this tolerance count as tied when choosing a component's sign.
_TIE_TOLERANCE = 1e-9


@dataclass(frozen=True)
class PrincipalComponents:
    """Unit-norm ``loadings`` (one row per component) and explained variance ratios, largest first.

    There are no components unless the input has at least two rows and a non-constant feature.
    """

    features: Sequence[str]
    zscores: Sequence[Column]
    loadings: np.ndarray
    variance_shares: np.ndarray

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str]) -> "PrincipalComponents":
        """Compute the covariance matrix in Spark and eigendecompose it on the driver."""
        zscores = standardize_columns(df, list(features))
        covariance_exprs = [
            F.coalesce(F.covar_samp(a, b), F.lit(0.0)) for a in zscores for b in zscores
        ]
        covariance = np.array(df.agg(*covariance_exprs).first()).reshape(
            len(features), len(features)
        )
        if not covariance.any():
            return cls(features, zscores, np.empty((0, len(features))), np.empty(0))
        variances, eigenvectors = np.linalg.eigh(covariance)
        variances = variances[::-1].clip(min=0)
        loadings = eigenvectors.T[::-1]
        magnitudes = np.abs(loadings)
        dominant_axes = (
            magnitudes >= magnitudes.max(axis=1, keepdims=True) - _TIE_TOLERANCE
        ).argmax(axis=1)
        signs = np.sign(loadings[np.arange(len(loadings)), dominant_axes])
        return cls(
            features, zscores, loadings * signs[:, None], variances / variances.sum()
        )

    def describe(self, spark: SparkSession) -> DataFrame:
        """Return the loading and explained variance ratio per component (1-based) and feature."""
        rows = [
            (
                component + 1,
                feature,
                float(self.loadings[component, axis]),
                float(variance_ratio),
            )
            for component, variance_ratio in enumerate(self.variance_shares)
            for axis, feature in enumerate(self.features)
        ]
        schema = "component int, feature string, loading double, variance_share double"
        return create_literal_df(spark, rows, schema)

    def coordinate(self, component: int) -> Column:
        """Project each row onto a component (1-based); return 0 if there is no such component."""
        if component > len(self.loadings):
            return F.lit(0.0)
        terms = zip(self.zscores, self.loadings[component - 1].tolist(), strict=True)
        return sum((zscore * loading for zscore, loading in terms), F.lit(0.0))
