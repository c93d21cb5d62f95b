"""Tests for the pairwise quality ranker and its corpus-wide quantile threshold."""

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, to_tuples
from tests.llm.corpus import make_documents_df, generate_text, with_conflicting_columns
from txnlens.llm import quality
from txnlens.llm.learning import labelled_sample, minimize
from txnlens.sources.scratch import create_literal_df

LABEL_SCHEMA = "doc_id bigint, label int"


def make_corrupted_text(seed, corruption_rate):
    """Generate synthetic text, replacing each word with junk with probability `corruption_rate`."""
    rng = random.Random(seed)
    return " ".join(
        "#$%" if rng.random() < corruption_rate else word
        for word in generate_text(seed, 150).split()
    )


def test_ranker_trained_on_preferences_generalizes_to_unseen_documents(spark, tmp_path):
    documents_df = make_documents_df(
        spark, [(n, make_corrupted_text(n, n / 300)) for n in range(200)]
    )
    rng = random.Random(0)
    pairs = [sorted(rng.sample(range(0, 200, 2), 2)) for _ in range(400)] + [
        (None, 2),
        (2, 999),
    ]
    preferences_df = create_literal_df(spark, pairs, "winner bigint, loser bigint")
    quality.fit_ranker(documents_df, preferences_df).save(
        spark, f"{tmp_path}/ranker.json"
    )
    ranker = quality.Ranker.load(spark, f"{tmp_path}/ranker.json")

    strengths_df = quality.predict_strengths(documents_df, ranker)
    strengths_pdf = strengths_df.toPandas()
    unseen_pdf = strengths_pdf[strengths_pdf.doc_id % 2 == 1]
    assert unseen_pdf.strength.rank().corr(unseen_pdf.doc_id) < -0.9
    threshold = quality.strength_quantile(strengths_df, 0.3)
    assert threshold == pytest.approx(strengths_pdf.strength.quantile(0.3))
    assert quality.filter_by_quality(documents_df, ranker, threshold).count() == 140


def test_rejection_rate_follows_corpus_not_label_distribution(spark):
    high_quality_rows = [(n, generate_text(n, 20 + n)) for n in range(150)] + [
        (150, generate_text(0, 30_000))
    ]
    high_quality_rows += [high_quality_rows[0], (None, generate_text(1000, 80))]
    low_quality_rows = [(200 + n, make_corrupted_text(n, 0.6)) for n in range(30)]
    documents_df = with_conflicting_columns(
        make_documents_df(spark, high_quality_rows + low_quality_rows)
    )
    labels = [(n, 1) for n in range(0, 150, 8)] + [(200 + n, 0) for n in range(20)]
    labels_df = create_literal_df(
        spark, [*labels, labels[0], (1, None), (2, 7), (None, 0)], LABEL_SCHEMA
    )

    ranker = quality.fit_ranker_on_labels(documents_df, labels_df)
    strengths_df = quality.predict_strengths(documents_df, ranker)
    threshold = quality.threshold_from_labels(strengths_df, labels_df)
    filtered_df = quality.filter_by_quality(documents_df, ranker, threshold)
    assert filtered_df.dtypes == documents_df.dtypes
    assert_same_rows(filtered_df.select("doc_id", "text"), high_quality_rows)

    blank_strengths_df = quality.predict_strengths(
        make_documents_df(spark, [(1, None), (2, "")]), ranker
    )
    assert to_tuples(blank_strengths_df.select("strength")) == [(0.0,), (0.0,)]


@pytest.mark.parametrize(
    "rows", [[], [(1, "a"), (2, None), (3, "#")]], ids=["empty", "one label"]
)
def test_all_scores_are_neutral_without_preference_pairs(spark, rows):
    documents_df = make_documents_df(spark, rows)
    labels_df = create_literal_df(spark, [(1, 0), (3, 0)], LABEL_SCHEMA)
    ranker = quality.fit_ranker_on_labels(documents_df, labels_df)
    strengths_df = quality.predict_strengths(documents_df, ranker)
    threshold = quality.threshold_from_labels(strengths_df, labels_df)
    scores_df = strengths_df.select(quality.quality_score(F.col("strength"), threshold))
    assert to_tuples(scores_df) == [(0.5,)] * len(rows)


def test_training_sample_is_capped_per_class_and_deduplicated(spark):
    rows = [(n, "copy") for n in range(50)] + [
        (n, generate_text(n, 9)) for n in range(50, 80)
    ]
    labels_df = create_literal_df(
        spark, [(n, int(n >= 52)) for n in range(80)], LABEL_SCHEMA
    )
    sample_pdf = labelled_sample(
        make_documents_df(spark, rows), labels_df, per_class=10
    ).toPandas()
    assert pd.Series(sample_pdf.label).value_counts().to_dict() == {1: 10, 0: 3}


def test_minimize_solves_least_squares():
    rng = np.random.default_rng(0)
    matrix = rng.standard_normal((40, 8))
    target = rng.standard_normal(40)

    def objective(weights):
        residuals = matrix @ weights - target
        return residuals @ residuals / 2, residuals @ matrix

    expected = np.linalg.lstsq(matrix, target)[0]
    assert minimize(objective, np.zeros(8), 100) == pytest.approx(expected, abs=2e-3)
