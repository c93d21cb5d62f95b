"""Tag toxic spans with a linear-chain CRF and score documents from its marginals.

The tagger is fitted on a bounded number of short labelled snippets that Spark splits and samples.
It is then serialized with the tasks and applied to every token of every document without a shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnlens.llm.batches import group_into_lists, map_slices, apply_text_udf
from txnlens.llm.crf import Chains, Crf
from txnlens.llm.learning import labelled_sample, minimize, sigmoid
from txnlens.llm.rows import sanitize_text
from txnlens.llm.toxic_cues import mark_cue_spans, deduplicate_sample
from txnlens.llm.toxic_tokens import SPANS_TYPE, Tokens
from txnlens.schemas import require_columns
from txnlens.sources import files
from txnlens.sources.scratch import materialize

# Training set limits: labelled texts per class, and snippets per category (toxic, clean and
# hard examples).
TEXTS_PER_CLASS = 4000
SNIPPETS_PER_CLASS = 8000
SNIPPET_TOKENS = 16

_SNIPPET_SCHEMA = "words array<string>, tags array<boolean>"
_NUM_TOP_MARGINALS = 3
# The prior that the pooling is regularized towards: a weight per top marginal, then a bias.
_DEFAULT_DOCUMENT_WEIGHTS = (10.0, 0.0, 0.0, -5.0)
_REGULARIZATION = 0.1
_MAX_ITERATIONS = 100


@dataclass(frozen=True)
class Tagger:
    """A fitted CRF (tag 1 is toxic) with optional weights that pool its marginals into a score.

    Without ``pooling`` a text's score is its highest marginal. With it, the score is a logistic
    regression on the top marginals, fitted on document labels, which captures whether one isolated
    word makes a document toxic. Neither method penalizes a text for its length.
    """

    crf: Crf
    pooling: list[float] | None = None

    def judge(self, text: Column) -> Column:
        """Return a struct with the ``score`` and ``spans`` of a non-null text.

        A span is a run of tokens that are more likely toxic than not, covering the code points
        ``[start, end)``. A text without tokens scores 0.
        """
        return apply_text_udf(
            self._judge, f"struct<score: double, spans: {SPANS_TYPE}>", text
        )

    def pooled_for(self, sample: DataFrame) -> "Tagger":
        """Return a copy of this tagger with ``pooling`` fitted to a bounded labelled sample."""

        def extract_features(texts: pa.Array) -> pa.Array:
            tokens = Tokens.of(texts)
            return pa.array(
                _top_marginal_features(
                    tokens, self.crf.marginals(tokens.chains)
                ).tolist()
            )

        features_col = apply_text_udf(
            extract_features, "array<double>", F.col("text")
        ).alias("peaks")
        training_data = (
            sample.select("text_id", "label", features_col).toArrow().sort_by("text_id")
        )
        features = np.array(training_data["peaks"].to_pylist())
        labels = training_data["label"].to_numpy()

        def objective(delta: np.ndarray) -> tuple[float, np.ndarray]:
            logits = features @ (delta + _DEFAULT_DOCUMENT_WEIGHTS)
            loss = np.logaddexp(0, logits).sum() - labels @ logits
            gradient = (sigmoid(logits) - labels) @ features
            return (
                loss + _REGULARIZATION / 2 * (delta @ delta),
                gradient + _REGULARIZATION * delta,
            )

        delta = minimize(objective, np.zeros(features.shape[1]), _MAX_ITERATIONS)
        return Tagger(self.crf, (delta + _DEFAULT_DOCUMENT_WEIGHTS).tolist())

    def save(self, spark: SparkSession, path: str) -> None:
        """Write this tagger to ``path`` as JSON, overwriting any existing file."""
        features = self.crf.features.to_pylist()
        weights = self.crf.weights.tolist()
        payload = {"features": features, "weights": weights, "pooling": self.pooling}
        files.write_json(spark, path, payload)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Tagger":
        """Load a tagger written by ``save``."""
        if (payload := files.read_json(spark, path)) is None:
            raise FileNotFoundError(f"No completely saved tagger at {path}")
        crf = Crf(
            pa.array(payload["features"], pa.string()), np.array(payload["weights"])
        )
        return cls(crf, payload["pooling"])

    def _judge(self, texts: pa.Array) -> pa.Array:
        tokens = Tokens.of(texts)
        marginals = self.crf.marginals(tokens.chains)
        features = _top_marginal_features(tokens, marginals)
        scores = (
            sigmoid(features @ self.pooling) * (features[:, 0] > 0)
            if self.pooling
            else features[:, 0]
        )
        return pa.StructArray.from_arrays(
            [scores, tokens.spans(marginals)], ["score", "spans"]
        )


def fit_tagger(
    annotated: DataFrame, snippets_per_class: int = SNIPPETS_PER_CLASS
) -> Tagger:
    """Fit a tagger on texts with toxic ``spans``, an array of ``(start, end)`` in code points.

    The CRF is fitted on at most ``snippets_per_class`` distinct snippets with a toxic token and as
    many without. It is then refitted with as many hard examples added: the snippets with the
    largest errors, such as harmless words that resemble toxic ones. Null and empty spans are
    ignored; if there are no spans at all, the tagger tags nothing as toxic.
    """
    require_columns(annotated, ["text", "spans"], "Fitting a tagger")
    valid_spans = F.filter("spans", lambda span: span["start"] < span["end"])
    texts = annotated.select(sanitize_text(), F.coalesce(valid_spans, F.array())).toDF(
        "text", "spans"
    )
    snippets = materialize(
        map_slices(texts, _split_into_snippets, _SNIPPET_SCHEMA).distinct(), "snippets"
    )

    def take_snippets(df: DataFrame, *order_by: Column) -> pa.Table:
        selected = df.orderBy(*order_by, F.xxhash64("words", "tags")).limit(
            snippets_per_class
        )
        return selected.select("words", "tags").toArrow()

    is_toxic = F.array_contains("tags", True)
    initial_samples = [
        take_snippets(snippets.where(is_toxic)),
        take_snippets(snippets.where(~is_toxic)),
    ]
    initial_crf = Crf.fit(*_to_tagged_chains(pa.concat_tables(initial_samples)))

    def add_error(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chains, tags = _to_tagged_chains(pa.table(batch))
            errors = np.abs(initial_crf.marginals(chains) - tags)
            max_errors = np.maximum.reduceat(errors, np.flatnonzero(~chains.follows))
            yield batch.append_column("error", pa.array(max_errors))

    hard_examples = take_snippets(
        snippets.mapInArrow(add_error, f"{_SNIPPET_SCHEMA}, error double"),
        F.desc("error"),
    )
    return Tagger(
        Crf.fit(*_to_tagged_chains(pa.concat_tables([*initial_samples, hard_examples])))
    )


def fit_tagger_on_labels(
    documents: DataFrame, labels: DataFrame, texts_per_class: int = TEXTS_PER_CLASS
) -> Tagger:
    """Fit a tagger on document-level labels, where 1 means toxic.

    At most ``texts_per_class`` texts per label are used, sampled by ``labelled_sample``. Their
    token labels are derived as described in ``toxic_cues``.
    """
    sample = deduplicate_sample(labelled_sample(documents, labels, texts_per_class))
    tagger = fit_tagger(mark_cue_spans(sample))
    return tagger.pooled_for(sample) if len(tagger.crf.features) else tagger


def tag_toxicity(documents: DataFrame, tagger: Tagger) -> DataFrame:
    """Add a ``toxicity`` column with each row's score and spans; see ``Tagger.judge``."""
    require_columns(documents, ["text"], "Tagging")
    return documents.withColumn("toxicity", tagger.judge(sanitize_text()))


def drop_toxic_documents(documents: DataFrame, tagger: Tagger) -> DataFrame:
    """Return the rows with a toxicity score below 0.5, unchanged."""
    require_columns(documents, ["text"], "Tagging")
    return documents.where(tagger.judge(sanitize_text())["score"] < 0.5)


def _top_marginal_features(tokens: Tokens, marginals: np.ndarray) -> np.ndarray:
    """Build a feature row per text: its top marginals, descending and zero-padded, then a bias 1."""
    features = np.zeros((tokens.texts, _NUM_TOP_MARGINALS + 1))
    offsets = np.searchsorted(tokens.owners, np.arange(1, tokens.texts))
    for row, text_marginals in zip(features, np.split(marginals, offsets)):
        top_marginals = np.sort(text_marginals)[: -_NUM_TOP_MARGINALS - 1 : -1]
        row[: len(top_marginals)], row[-1] = top_marginals, 1
    return features


def _split_into_snippets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tokens = Tokens.of(batch["text"])
        positions = np.arange(len(tokens.owners)) - np.searchsorted(
            tokens.owners, tokens.owners
        )
        is_start = positions % SNIPPET_TOKENS == 0
        snippet_ids = np.cumsum(is_start) - 1
        count = np.count_nonzero(is_start)
        words = tokens.chains.vocabulary.take(tokens.chains.codes)
        tags = tokens.inside(batch["spans"])
        yield pa.record_batch(
            {
                "words": group_into_lists(words, snippet_ids, count),
                "tags": group_into_lists(tags, snippet_ids, count),
            }
        )


def _to_tagged_chains(snippets: pa.Table) -> tuple[Chains, np.ndarray]:
    words, tags = (snippets[name].combine_chunks() for name in ("words", "tags"))
    encoded = words.flatten().dictionary_encode()
    snippet_ids = words.value_parent_indices().to_numpy()
    chains = Chains.of(encoded.dictionary, encoded.indices.to_numpy(), snippet_ids)
    return chains, tags.flatten().to_numpy(zero_copy_only=False)
