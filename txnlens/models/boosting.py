"""Gradient-boosted trees with MLlib's losses and splits, trained on binned and pre-aggregated rows.

Boosting scans the training set once per tree level, about 600 times in total, but splits depend
only on each value's bin. Rows are therefore binned once and aggregated into weighted *cells*, one
per combination of bins. Every row still contributes, and rows that are indistinguishable to a tree
are read as a single record. ``txnlens.models.passes`` trains the trees on those cells.
"""

import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnlens.functions.columns import as_feature, named
from txnlens.functions.draws import DEFAULT_SEED
from txnlens.models.passes import MOST_GRID_POINTS, Learner, boost, boost_grid
from txnlens.models.trees import Predictor, Tree
from txnlens.operators.quantiles import COLUMN_INDEX, unpivot_values, quantiles
from txnlens.schemas import require_columns
from txnlens.sources import files
from txnlens.sources.scratch import materialize

# Maps each feature name to its number of quantile bins.
FeatureBins = Mapping[str, int]
NUMBER_BINS, FLAG_BINS = 255, 2

DECISION_THRESHOLD = 0.5


@dataclass(frozen=True)
class TreeSettings:
    """Hyperparameters for gradient-boosted trees."""

    trees: int
    max_depth: int
    learning_rate: float
    min_leaf_rows: int = 1
    seed: int = DEFAULT_SEED


DEFAULT_CLASSIFIER_SETTINGS = TreeSettings(trees=100, max_depth=6, learning_rate=0.3)
DEFAULT_REGRESSOR_SETTINGS = TreeSettings(
    trees=100, max_depth=10, learning_rate=0.1, min_leaf_rows=20
)

# A model to fit: its settings and its held-out ``fold``, if any.
FitSpec = tuple[TreeSettings, int | None]


def _input_columns(features: Iterable[str]) -> dict[str, Column]:
    return {f"_input_{index}": as_feature(name) for index, name in enumerate(features)}


@dataclass(frozen=True)
class TrainingSet:
    """Training rows aggregated into weighted cells, with the bucketizer used to bin them.

    ``cells`` has one representative value per feature, a ``label`` and a ``weight``, so a cell
    gets exactly the same score as each of its source rows.
    """

    cells: DataFrame
    features: Sequence[str]
    binning: Bucketizer
    is_grid: bool = False

    @classmethod
    def for_regression(
        cls, df: DataFrame, features: FeatureBins, label: str
    ) -> "TrainingSet":
        """Aggregate rows into cells with their mean label, which suffices for squared error."""
        return cls._collapse(df, features, label, [], None)

    @classmethod
    def for_classes(
        cls,
        df: DataFrame,
        features: FeatureBins,
        label: str,
        *,
        kept: Sequence[str] = (),
        weight: str | None = None,
    ) -> "TrainingSet":
        """Aggregate rows into cells grouped by feature bins, 0/1 label and the ``kept`` columns."""
        group_cols = [*map(F.col, kept), F.col(label).alias("_class")]
        return cls._collapse(df, features, label, group_cols, weight)

    @classmethod
    def _collapse(
        cls,
        df: DataFrame,
        features: FeatureBins,
        label: str,
        group_cols: Sequence[Column],
        weight: str | None,
    ) -> "TrainingSet":
        require_columns(df, [*features, label], "Training")
        inputs = _input_columns(features)
        df = df.where(F.col(label).isNotNull()).withColumns(inputs)
        bucketizer = _fit_bucketizer(
            df, dict(zip(inputs, features.values(), strict=True)), weight
        )
        row_weight = F.col(weight) if weight else F.lit(1)
        cells = (
            bucketizer.transform(df)
            .groupBy(*bucketizer.getOutputCols(), *group_cols)
            .agg(
                *[
                    F.min(input_col).alias(name)
                    for input_col, name in zip(inputs, features, strict=True)
                ],
                (F.sum(F.col(label) * row_weight) / F.sum(row_weight)).alias("label"),
                F.sum(row_weight).alias("weight"),
            )
            .drop(*bucketizer.getOutputCols(), "_class")
        )
        return cls(materialize(cells, "cells"), list(features), bucketizer)

    def where(self, condition: Column) -> "TrainingSet":
        """Filter the cells by a condition on a ``kept`` column."""
        return replace(self, cells=self.cells.where(condition))

    def as_grid(self) -> "TrainingSet":
        """Enable single-scan training if the bin grid is small enough, regardless of row count."""
        return replace(
            self, is_grid=math.prod(_bin_counts(self.binning)) <= MOST_GRID_POINTS
        )


def _fit_bucketizer(
    df: DataFrame, bin_counts: Mapping[str, int], weight: str | None
) -> Bucketizer:
    # Exact quantiles make the bins, and so the model, independent of partitioning. The maximum is
    # also a bin edge; otherwise a rare flag would fall in the same bin as the zeros.
    fractions_by_col = [
        [step / count for step in range(1, count + 1)] for count in bin_counts.values()
    ]
    fractions = sorted(set(chain(*fractions_by_col)))
    quantiles_df = quantiles(
        unpivot_values(df, list(bin_counts), weight=weight),
        fractions,
        interpolate=False,
    )
    edges = [[0.0] for _ in bin_counts]
    for row in quantiles_df.collect():
        quantile_values = dict(zip(fractions, row["quantiles"], strict=True))
        edges[row[COLUMN_INDEX]] = [
            quantile_values[fraction]
            for fraction in fractions_by_col[row[COLUMN_INDEX]]
        ]
    return Bucketizer(
        inputCols=list(bin_counts),
        outputCols=[f"{name}_bin" for name in bin_counts],
        splitsArray=[
            sorted({-math.inf, *inner_edges, math.inf}) for inner_edges in edges
        ],
    )


def _bin_columns(bucketizer: Bucketizer) -> list[Column]:
    return [F.col(name).cast("int") for name in bucketizer.getOutputCols()]


def _bin_counts(bucketizer: Bucketizer) -> list[int]:
    return [len(edges) - 1 for edges in bucketizer.getSplitsArray()]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        return 1 / (1 + np.exp(-x))


@dataclass(frozen=True)
class BoostedModel:
    """A fitted tree ensemble with its features, bucketizer and hyperparameters."""

    features: Sequence[str]
    settings: TreeSettings
    binning: Bucketizer
    trees: Sequence[Tree]
    is_classifier: bool

    def score(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add a classifier's class 1 probability, or a regressor's output, as ``output_col``."""
        require_columns(df, self.features, "Scoring")
        bin_counts = _bin_counts(self.binning)
        is_classifier = self.is_classifier
        predictors = [Predictor(tree, bin_counts) for tree in self.trees]

        @F.arrow_udf("double")
        def output(*columns: pa.Array) -> pa.Array:
            bins = np.stack([column.to_numpy() for column in columns], dtype=np.intp)
            raw_score = sum(predict(bins) for predict in predictors)
            return pa.array(_sigmoid(2 * raw_score) if is_classifier else raw_score)

        binned = self.binning.transform(df.withColumns(_input_columns(self.features)))
        # Mark the UDF nondeterministic so Spark does not inline it into a filter and run it twice.
        score = output.asNondeterministic()(*_bin_columns(self.binning))
        return binned.select(*map(named, df.columns), score.alias(output_col))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to the directory ``path``, overwriting any existing model."""
        # Clear the metadata first and write it last, so a partial save cannot be loaded.
        files.write_json(spark, f"{path}/model.json", None)
        self.binning.write().overwrite().save(f"{path}/binning")
        trees = [
            [tree.depth, *(nodes.tolist() for nodes in tree[1:])] for tree in self.trees
        ]
        files.write_json(spark, f"{path}/trees.json", trees)
        metadata = {
            "features": list(self.features),
            "settings": asdict(self.settings),
            "is_classifier": self.is_classifier,
        }
        files.write_json(spark, f"{path}/model.json", metadata)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "BoostedModel":
        """Load a model written by ``save``."""
        metadata = files.read_json(spark, f"{path}/model.json")
        if metadata is None:
            raise FileNotFoundError(f"No completely saved model at {path}")
        if (serialized_trees := files.read_json(spark, f"{path}/trees.json")) is None:
            raise FileNotFoundError(
                f"The model at {path} has no trees.json; train it again"
            )
        trees = [
            Tree(depth, *map(np.array, nodes)) for depth, *nodes in serialized_trees
        ]
        settings = TreeSettings(**metadata["settings"])
        bucketizer = Bucketizer.load(f"{path}/binning")
        return cls(
            metadata["features"], settings, bucketizer, trees, metadata["is_classifier"]
        )


def with_prediction(scored: DataFrame) -> DataFrame:
    """Add ``prediction``: 1 where ``probability`` exceeds ``DECISION_THRESHOLD``, else 0."""
    return scored.withColumn(
        "prediction", (F.col("probability") > DECISION_THRESHOLD).cast("int")
    )


def require_both_classes(
    df: DataFrame, label: str, dataset_name: str = "training rows"
) -> None:
    """Raise ``ValueError`` unless both label 0 and label 1 occur."""
    class_counts = df.agg(
        *[F.count_if(F.col(label) == value) for value in (0, 1)]
    ).first()
    if not all(class_counts):
        raise ValueError(
            f"The {dataset_name} lack a class: both fraud (1) and non-fraud (0) are needed,"
            f" but none has label {list(class_counts).index(0)}"
        )


def fit_classifier(
    training: TrainingSet, settings: TreeSettings = DEFAULT_CLASSIFIER_SETTINGS
) -> BoostedModel:
    """Fit a gradient-boosted classifier with log loss."""
    return fit_classifiers(training, [(settings, None)])[0]


def fit_regressor(
    training: TrainingSet, settings: TreeSettings = DEFAULT_REGRESSOR_SETTINGS
) -> BoostedModel:
    """Fit a gradient-boosted regressor with squared error loss."""
    return fit_regressors(training, [(settings, None)])[0]


def fit_classifiers(
    training: TrainingSet, specs: Sequence[FitSpec]
) -> list[BoostedModel]:
    """Fit several classifiers with the same number of trees, sharing passes over the data."""
    for fold in dict.fromkeys(fold for _, fold in specs):
        train_split = (
            training if fold is None else training.where(F.col("fold") != fold)
        )
        require_both_classes(train_split.cells, "label")
    return _fit_boosted_models(training, specs, is_classifier=True)


def fit_regressors(
    training: TrainingSet, specs: Sequence[FitSpec]
) -> list[BoostedModel]:
    """Fit several regressors with the same number of trees, sharing passes over the data."""
    return _fit_boosted_models(training, specs, is_classifier=False)


def _log_loss_negative_gradient(
    signed_label: np.ndarray, output: np.ndarray
) -> np.ndarray:
    return 4 * signed_label * _sigmoid(-2 * signed_label * output)


def _squared_error_negative_gradient(
    label: np.ndarray, output: np.ndarray
) -> np.ndarray:
    return 2 * (label - output)


def _fit_boosted_models(
    training: TrainingSet, specs: Sequence[FitSpec], *, is_classifier: bool
) -> list[BoostedModel]:
    for settings, _ in specs:
        if (
            settings.trees < 1
            or settings.max_depth < 0
            or not 0 < settings.learning_rate <= 1
        ):
            raise ValueError(
                f"Boosting needs a tree, a depth from 0 and a rate in (0, 1]: {settings}"
            )
    if len(tree_counts := {settings.trees for settings, _ in specs}) != 1:
        raise ValueError(
            f"Models that share passes need equally many trees, not {sorted(tree_counts)}"
        )
    bucketizer = training.binning
    label = F.col("label").cast("double")
    has_folds = any(fold is not None for _, fold in specs)
    cells = bucketizer.transform(
        training.cells.withColumns(_input_columns(training.features))
    ).select(
        F.array(*_bin_columns(bucketizer)).alias("bins"),
        (2 * label - 1 if is_classifier else label).alias("label"),
        "weight",
        (F.col("fold") if has_folds else F.lit(0)).alias("fold"),
    )
    ensembles = (boost_grid if training.is_grid else boost)(
        cells,
        _bin_counts(bucketizer),
        [
            Learner(
                settings.max_depth, settings.learning_rate, settings.min_leaf_rows, fold
            )
            for settings, fold in specs
        ],
        (
            _log_loss_negative_gradient
            if is_classifier
            else _squared_error_negative_gradient
        ),
        tree_counts.pop(),
    )
    return [
        BoostedModel(training.features, settings, bucketizer, trees, is_classifier)
        for (settings, _), trees in zip(specs, ensembles, strict=True)
    ]
