"""Document quality ranking from pairwise preferences (Bradley and Terry, 1952).

A document's *strength* is a weighted sum of its text features, and it is preferred to another with
probability ``sigmoid(strength - other strength)``. The weights minimize the logistic loss on the
feature differences of the preference pairs. This only determines a ranking, so the rejection
threshold is set at a quantile of the strengths over the whole corpus.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnlens.functions.draws import DEFAULT_SEED
from txnlens.llm.batches import apply_text_udf
from txnlens.llm.learning import labelled_sample, minimize, sigmoid
from txnlens.llm.quality_features import (
    NUM_DENSE_FEATURES,
    FEATURES_TYPE,
    WORD_BUCKETS,
    Features,
)
from txnlens.llm.rows import sanitize_text
from txnlens.operators.quantiles import unpivot_values, quantile
from txnlens.schemas import require_columns
from txnlens.sources import files
from txnlens.sources.scratch import create_literal_df, materialize

# Training set limits: labelled texts per class, and preference pairs.
TEXTS_PER_CLASS = 3000
MAX_PAIRS = 24_000

_REGULARIZATION = 1e-3
_MAX_ITERATIONS = 100
# Added to each dense feature's standard deviation so that scaling does not inflate rare features.
_MIN_FEATURE_STDDEV = 0.1


@dataclass(frozen=True)
class Ranker:
    """A linear ranking model with one fitted weight per feature."""

    weights: np.ndarray

    def strength(self, text: Column) -> Column:
        """Compute the strength of a non-null text. Empty text has strength 0."""

        def score_batch(texts: pa.Array) -> pa.Array:
            return pa.array(Features.of(texts).times(self.weights))

        return apply_text_udf(score_batch, "double", text)

    def save(self, spark: SparkSession, path: str) -> None:
        """Overwrite the JSON file ``path`` with this ranker."""
        files.write_json(spark, path, self.weights.tolist())

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Ranker":
        """Load a ranker written by ``save``."""
        if (weights := files.read_json(spark, path)) is None:
            raise FileNotFoundError(f"No completely saved ranker at {path}")
        return cls(np.array(weights))


def fit_ranker(
    documents: DataFrame, preferences: DataFrame, max_pairs: int = MAX_PAIRS
) -> Ranker:
    """Fit a ranker on up to ``max_pairs`` distinct ``(winner, loser)`` pairs of ``doc_id``s.

    Pairs with a null or unknown document are ignored. If no valid pairs remain, all strengths are 0.
    """
    require_columns(documents, ["doc_id", "text"], "Fitting a ranker")
    require_columns(preferences, ["winner", "loser"], "Fitting a ranker")
    pairs = preferences.select("winner", "loser").dropna().distinct()
    pairs = pairs.orderBy(F.xxhash64("winner", "loser")).limit(max_pairs).collect()
    id_rows = [(doc_id,) for doc_id in {doc_id for pair in pairs for doc_id in pair}]
    ids_df = create_literal_df(
        documents.sparkSession, id_rows, documents.select("doc_id").schema
    )
    features_col = apply_text_udf(
        lambda texts: Features.of(texts).to_arrow(), FEATURES_TYPE, F.col("text")
    )
    feature_table = (
        documents.join(F.broadcast(ids_df), "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(F.max(sanitize_text()).alias("text"))
        .select("doc_id", features_col.alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    index = {
        doc_id: row for row, doc_id in enumerate(feature_table["doc_id"].to_pylist())
    }
    index_pairs = [
        (index[winner], index[loser])
        for winner, loser in pairs
        if winner in index and loser in index
    ]
    if not index_pairs:
        return Ranker(np.zeros(NUM_DENSE_FEATURES + WORD_BUCKETS))
    features = Features.from_arrow(feature_table["features"].combine_chunks())
    return Ranker(_fit_bradley_terry(features, *np.array(index_pairs).T))


def fit_ranker_on_labels(
    documents: DataFrame, labels: DataFrame, texts_per_class: int = TEXTS_PER_CLASS
) -> Ranker:
    """Fit a ranker on random pairs that prefer a text with label 1 to one with label 0.

    Uses at most ``texts_per_class`` texts from each class, selected by ``labelled_sample``.
    """
    sample = labelled_sample(documents, labels, texts_per_class)
    labelled = sorted(sample.select("text_id", "label").collect())
    ids_by_class = [
        [text_id for text_id, label in labelled if label == target] for target in (1, 0)
    ]
    rng = np.random.default_rng(DEFAULT_SEED)
    shuffled_ids = [
        rng.permutation(np.resize(ids, MAX_PAIRS)).tolist() for ids in ids_by_class
    ]
    pairs = list(zip(*shuffled_ids)) if all(ids_by_class) else []
    preferences = create_literal_df(
        documents.sparkSession, pairs, "winner bigint, loser bigint"
    )
    return fit_ranker(sample.withColumnRenamed("text_id", "doc_id"), preferences)


def predict_strengths(documents: DataFrame, ranker: Ranker) -> DataFrame:
    """Compute and materialize ``doc_id, strength`` for every row."""
    require_columns(documents, ["doc_id", "text"], "Ranking")
    strength = ranker.strength(sanitize_text()).alias("strength")
    return materialize(documents.select("doc_id", strength), "strengths")


def estimate_reject_share(strengths: DataFrame, labels: DataFrame) -> float:
    """Estimate the fraction of the corpus that scores as low as the documents with label 0.

    Returns 0 if there are none. The label 0 rate is only used to find a cutoff within the labelled
    sample. Using it directly would carry over its sampling error and could reject good documents.
    """
    label = F.col("label").try_cast("double")
    valid_labels = (
        labels.where(label.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max(label).alias("label"))
    )
    labelled = materialize(
        strengths.distinct().join(valid_labels, "doc_id"), "labelled-strengths"
    )
    if not (level := _cutoff_quantile_level(labelled, label == 0)):
        return 0.0
    cutoff = strength_quantile(labelled, level)
    return _cutoff_quantile_level(strengths, F.col("strength") < cutoff)


def strength_quantile(strengths: DataFrame, level: float) -> float:
    """Return the exact strength quantile at ``level``, or 0 for empty input."""
    return quantile(unpivot_values(strengths, ["strength"]), level) or 0.0


def threshold_from_labels(strengths: DataFrame, labels: DataFrame) -> float:
    """Return the strength quantile at the rejection rate estimated from the labels."""
    return strength_quantile(strengths, estimate_reject_share(strengths, labels))


def quality_score(strength: Column, threshold: float) -> Column:
    """Return the win probability against a document at the threshold. Scores >= 0.5 pass."""
    return 1 / (1 + F.exp(threshold - strength))


def filter_by_quality(
    documents: DataFrame, ranker: Ranker, threshold: float
) -> DataFrame:
    """Return the rows whose strength is at or above the threshold, with columns unchanged."""
    return documents.where(
        quality_score(ranker.strength(sanitize_text()), threshold) >= 0.5
    )


def _cutoff_quantile_level(strengths: DataFrame, is_rejected: Column) -> float:
    """Return the quantile level midway between ranks n and n + 1, given n rejected rows."""
    n_rejected, n_rows = strengths.agg(F.count_if(is_rejected), F.count("*")).first()
    return min(max((n_rejected - 0.5) / max(n_rows - 1, 1), 0.0), 1.0)


def _fit_bradley_terry(
    features: Features, winners: np.ndarray, losers: np.ndarray
) -> np.ndarray:
    n_texts = len(features.dense)
    scale = np.append(
        1 / (features.dense.std(axis=0) + _MIN_FEATURE_STDDEV), np.ones(WORD_BUCKETS)
    )

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        strengths = features.times(weights * scale)
        margins = strengths[winners] - strengths[losers]
        errors = sigmoid(-margins) / len(margins)
        strength_grad = np.bincount(losers, errors, n_texts) - np.bincount(
            winners, errors, n_texts
        )
        loss = np.logaddexp(0, -margins).mean() + _REGULARIZATION / 2 * (
            weights @ weights
        )
        return loss, features.summed(strength_grad) * scale + _REGULARIZATION * weights

    return minimize(objective, np.zeros(len(scale)), _MAX_ITERATIONS) * scale
