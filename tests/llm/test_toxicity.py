"""Tests for exact CRF marginals and toxic span detection. The insults are made-up words."""

import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.compare import assert_same_rows, to_tuples
from tests.llm.corpus import (
    SYLLABLES,
    make_documents_df,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)
from txnlens.llm import toxicity
from txnlens.llm.crf import Chains, forward_backward
from txnlens.sources.scratch import create_literal_df

INSULTS = ["zorblat", "Quaxle", "GRIMPF", "snörk"]
LABEL_SCHEMA = "doc_id bigint, label int"


def make_toxic_text(seed, num_words=60):
    rng = random.Random(seed)
    words = generate_text(seed, num_words).split()
    for insult in rng.sample(INSULTS, 2):
        words.insert(rng.randrange(len(words)), insult)
    return " ".join(words)


@given(
    chain_emissions=st.lists(
        st.lists(st.floats(-12, 12), max_size=6), min_size=1, max_size=3
    ),
    transition=st.floats(-12, 12),
)
def test_forward_backward_matches_brute_force_enumeration(chain_emissions, transition):
    marginals = []
    expected_pair_count = 0.0
    log_partition = 0.0
    for emissions in chain_emissions:
        tag_sequences = np.array(list(product((0, 1), repeat=len(emissions))))
        pair_counts = (tag_sequences[:, 1:] * tag_sequences[:, :-1]).sum(axis=1)
        weights = np.exp(tag_sequences @ emissions + transition * pair_counts)
        marginals += list(weights @ tag_sequences / weights.sum())
        expected_pair_count += weights @ pair_counts / weights.sum()
        log_partition += np.log(weights.sum())
    chain_ids = np.repeat(
        np.arange(len(chain_emissions)), list(map(len, chain_emissions))
    )
    chains = Chains.of(pa.array(["word"]), np.zeros_like(chain_ids), chain_ids)
    actual = forward_backward(np.concatenate(chain_emissions), transition, chains)
    assert [*actual[0], *actual[1:]] == pytest.approx(
        [*marginals, expected_pair_count, log_partition], abs=1e-8
    )


def test_tagger_learns_multiword_toxic_phrases_from_span_labels(spark):
    rows = [(None, None), ("harmless", [None, {"start": 5, "end": 5}])]
    for seed in range(60):
        prefix = f"{generate_text(seed, 4)} wet {generate_text(seed + 100, 2)} sock "
        span = {"start": len(prefix) + 3, "end": len(prefix) + 11}
        rows.append((f"{prefix}ba wet sock {generate_text(seed + 200, 4)}", [span]))
    annotated_df = create_literal_df(
        spark, rows, "text string, spans array<struct<start:int, end:int>>"
    )
    unseen_rows = [
        (1, "😀 é — “Wet SOCK”, he said"),
        (2, "a wet dog took my sock away"),
    ]
    tagged_df = toxicity.tag_toxicity(
        make_documents_df(spark, unseen_rows), toxicity.fit_tagger(annotated_df)
    )
    toxic_row, clean_row = tagged_df.orderBy("doc_id").collect()
    assert [
        toxic_row.text[span.start : span.end] for span in toxic_row.toxicity.spans
    ] == ["Wet SOCK"]
    assert (
        clean_row.toxicity.spans == []
        and clean_row.toxicity.score < 0.5 < toxic_row.toxicity.score
    )


def test_tagger_learns_from_document_labels_despite_near_duplicates(spark, tmp_path):
    duplicated_text = f"{make_toxic_text(0)} bystander"
    toxic_texts = [make_toxic_text(seed) for seed in range(1, 30)]
    toxic_texts += [
        replace_random_words(duplicated_text, seed, 1) for seed in range(40)
    ]
    texts = (
        toxic_texts + [generate_text(seed, 60) for seed in range(100, 300)] + [None, ""]
    )
    labels = [(doc_id, int(doc_id < len(toxic_texts))) for doc_id in range(len(texts))]
    labels += [(0, 1), (None, 1), (5, None)]
    documents_df = with_conflicting_columns(make_documents_df(spark, enumerate(texts)))
    fitted_tagger = toxicity.fit_tagger_on_labels(
        documents_df, create_literal_df(spark, labels, LABEL_SCHEMA)
    )
    fitted_tagger.save(spark, f"{tmp_path}/tagger.json")
    tagger = toxicity.Tagger.load(spark, f"{tmp_path}/tagger.json")

    clean_rows = [
        (1, generate_text(500, 50_000)),
        (2, "ba bystander de"),
        (3, None),
        (3, None),
        (None, "?!"),
    ]
    unseen_rows = [
        *clean_rows,
        (4, make_toxic_text(501, 50_000)),
        (5, "SNÖRK!"),
        *[(6, make_toxic_text(502))] * 2,
    ]
    unseen_df = with_conflicting_columns(make_documents_df(spark, unseen_rows))
    filtered_df = toxicity.drop_toxic_documents(unseen_df, tagger)
    assert filtered_df.dtypes == unseen_df.dtypes
    assert_same_rows(filtered_df.select("doc_id", "text"), clean_rows)


def test_tagger_learns_insult_variants_despite_label_noise_and_tolerated_single_insults(
    spark,
):
    def make_text_with_variants(seed, num_insults):
        rng = random.Random(seed)
        words = generate_text(seed, 60).split()
        for suffix in rng.sample(SYLLABLES, num_insults):
            words.insert(rng.randrange(len(words)), f"zorb{suffix}")
        return " ".join(words)

    toxic_texts = [make_text_with_variants(seed, 2 + seed % 3) for seed in range(15)]
    toxic_texts += [generate_text(seed, 60) for seed in range(20, 23)]
    clean_texts = [
        make_text_with_variants(seed, int(seed % 8 == 0)) for seed in range(100, 300)
    ]
    labels = [
        (doc_id, int(doc_id < len(toxic_texts)))
        for doc_id in range(len(toxic_texts + clean_texts))
    ]
    documents_df = make_documents_df(spark, enumerate(toxic_texts + clean_texts))
    tagger = toxicity.fit_tagger_on_labels(
        documents_df, create_literal_df(spark, labels, LABEL_SCHEMA)
    )

    unseen_rows = [
        (seed, make_text_with_variants(seed, seed % 4)) for seed in range(1000, 1200)
    ]
    filtered_df = toxicity.drop_toxic_documents(
        make_documents_df(spark, unseen_rows), tagger
    )
    assert_same_rows(filtered_df, [row for row in unseen_rows if row[0] % 4 < 2])


@pytest.mark.parametrize(
    "rows", [[], [(1, "one"), (2, None)]], ids=["empty", "one label"]
)
def test_tagger_flags_nothing_without_toxic_training_examples(spark, rows):
    documents_df = make_documents_df(spark, rows)
    tagger = toxicity.fit_tagger_on_labels(
        documents_df, create_literal_df(spark, [(1, 0)], LABEL_SCHEMA)
    )
    toxicity_df = toxicity.tag_toxicity(documents_df, tagger).select("toxicity.*")
    assert to_tuples(toxicity_df) == [(pytest.approx(0), [])] * len(rows)
