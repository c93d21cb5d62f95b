"""Z-score scaling: fit a column's mean and standard deviation once and apply them as literals."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnlens.functions.columns import safe_stddev_samp
from txnlens.functions.money import money_mean


@dataclass(frozen=True)
class Scale:
    """A fitted mean and sample standard deviation; the latter is None if zero or undefined."""

    mean: float | None
    deviation: float | None

    @staticmethod
    def aggregate(column: str) -> Column:
        """Return an aggregate expression for a struct of the ``Scale`` constructor arguments."""
        value = F.col(column).cast("double")
        # Rounding error can give a constant column a tiny nonzero stddev, so compare min and max.
        stddev = F.when(F.min(value) < F.max(value), safe_stddev_samp(value))
        return F.struct(money_mean(value).alias("mean"), stddev.alias("deviation"))

    @classmethod
    def fit(cls, df: DataFrame, column: str) -> "Scale":
        """Compute the mean and standard deviation of a column's non-null values."""
        return cls(*df.agg(cls.aggregate(column)).first()[0])

    def apply(self, column: str) -> Column:
        """Return a column's z-score, or null if the value or standard deviation is missing."""
        if not self.deviation:
            return F.lit(None).cast("double")
        return (F.col(column).cast("double") - self.mean) / self.deviation


def add_zscore(
    df: DataFrame, column: str = "amount", output_col: str = "amount_normalized"
) -> DataFrame:
    """Add the z-score of ``column``, fitted on the whole DataFrame."""
    return df.withColumn(output_col, Scale.fit(df, column).apply(column))


def standardize_columns(df: DataFrame, columns: list[str]) -> list[Column]:
    """Return z-score expressions for ``columns``, fitted in one pass; undefined scores become 0."""
    column_stats = df.agg(*map(Scale.aggregate, columns)).first()
    return [
        F.coalesce(Scale(*stats).apply(column), F.lit(0.0))
        for column, stats in zip(columns, column_stats, strict=True)
    ]
