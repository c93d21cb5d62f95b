"""Exact-size, deterministic splits and folds, independent of row order and partitioning.

Rows are ordered by a hash of ``row_key``, a column that is unique even for duplicate rows, and
then assigned by position. ``DataFrame.randomSplit`` guarantees neither exact sizes nor stability.
"""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnlens.functions.draws import DEFAULT_SEED, random_bits
from txnlens.operators.ordering import POSITION, with_position
from txnlens.schemas import require_columns

ROW_KEY = "row_key"
TEST_FRACTION = 0.2
NUM_FOLDS = 5


def mark_test_rows(
    df: DataFrame, test_fraction: float = TEST_FRACTION, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add ``is_test``, true for a random ``test_fraction`` of rows, rounded up. Not stratified."""
    require_columns(df, [ROW_KEY], "Splitting")
    if not 0 < test_fraction < 1:
        raise ValueError(
            f"The test share must lie between 0 and 1, not {test_fraction}"
        )
    shuffled = with_position(df, [random_bits(ROW_KEY, "split", seed)])
    num_test_rows = math.ceil(Fraction(str(test_fraction)) * shuffled.count())
    return shuffled.withColumn("is_test", F.col(POSITION) < num_test_rows).drop(
        POSITION
    )


def split_train_test(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the output of ``mark_test_rows`` into training and test sets."""
    is_test = F.col("is_test")
    return df.where(~is_test).drop("is_test"), df.where(is_test).drop("is_test")


def add_stratified_fold(
    df: DataFrame, label: str, num_folds: int = NUM_FOLDS, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add a random zero-based ``fold``; within each class, fold sizes differ by at most one."""
    require_columns(df, [ROW_KEY, label], "Folding")
    if num_folds < 2:
        raise ValueError(f"At least two folds are needed, not {num_folds}")
    shuffled = with_position(df, [label, random_bits(ROW_KEY, "fold", seed)])
    return shuffled.withColumn("fold", (F.col(POSITION) % num_folds).cast("int")).drop(
        POSITION
    )
