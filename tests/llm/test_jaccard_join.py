"""Tests that the parity-sketch join finds the same clusters as an all-pairs comparison."""

import random
import re
from collections import Counter
from fractions import Fraction
from itertools import chain, combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.compare import assert_same_rows, to_tuples
from tests.llm.corpus import (
    make_documents_df,
    replace_random_words,
    reference_components,
    generate_text,
    with_conflicting_columns,
)
from tests.settings import LARGE_SCALE_SETTINGS, session_settings
from txnlens.llm.batches import splitmix64
from txnlens.llm.jaccard_join import (
    BLOCK_SHINGLES,
    drop_near_duplicates,
    jaccard_classes,
)
from txnlens.llm.jaccard_links import count_links
from txnlens.llm.parity_sketches import JaccardSimilarity, compact_sketches


def make_edge_case_texts():
    """Generate duplicates, borderline near-duplicates, a transitive chain and shared boilerplate."""
    rng = random.Random(0)
    base = generate_text(1, 130)
    boilerplate = generate_text(2, 90)
    texts = [
        None,
        "",
        " \t\n",
        "One",
        "one ",
        "one two",
        "ONE\vtwo",
        "É",
        "é",
        "a\u00a0b",
        "a b",
    ]
    texts += [base] * 30 + [
        replace_random_words(base, seed, rng.randint(1, 5)) for seed in range(60)
    ]
    texts += [
        f"{boilerplate} {generate_text(100 + seed, rng.randint(1, 40))}"
        for seed in range(60)
    ]
    texts += [
        " ".join(generate_text(3, 400).split()[start : start + 60])
        for start in range(0, 120, 3)
    ]
    texts += [
        " ".join(f"w{n}" for n in range(size))
        for size in (11, 12, 20, 24, 33, 36, 62, 68)
    ]
    return texts + [
        generate_text(4, 20_000),
        replace_random_words(generate_text(4, 20_000), 0, 300),
    ]


def brute_force_clusters(texts, similarity):
    shingle_size = similarity.shingle_words
    threshold = Fraction(str(similarity.threshold))
    shingle_sets = []
    for text in texts:
        words = tuple(re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower()))
        shingle_sets.append(
            {
                words[i : i + shingle_size]
                for i in range(max(len(words) - shingle_size, 0) + 1)
            }
            - {()}
        )
    links = [
        (a, b)
        for (a, left), (b, right) in combinations(enumerate(shingle_sets), 2)
        if (shared := len(left & right))
        and shared >= threshold * (len(left) + len(right) - shared)
    ]
    cluster_ids = reference_components(range(len(shingle_sets)), links)
    n_links = Counter(chain(*links))
    return [
        (i, len(shingles), cluster_ids[i], cluster_ids[i] == i, n_links[i])
        for i, shingles in enumerate(shingle_sets)
    ]


@pytest.mark.parametrize(
    ("similarity", "settings", "block"),
    [
        (JaccardSimilarity(3, 0.9), {}, BLOCK_SHINGLES),
        (JaccardSimilarity(5, 0.8), LARGE_SCALE_SETTINGS, 1500),
    ],
    ids=["whole circles", "hot keys and tiles"],
)
def test_clusters_match_brute_force(spark, similarity, settings, block):
    texts = make_edge_case_texts()
    with session_settings(spark, settings):
        result = jaccard_classes(
            make_documents_df(spark, enumerate(texts)), similarity, block
        )
        assert_same_rows(
            result, [row[:-1] for row in brute_force_clusters(texts, similarity)]
        )


def test_link_counts_match_brute_force(spark):
    texts = make_edge_case_texts() + [
        replace_random_words(generate_text(5, 600), seed, 1 + seed % 8)
        for seed in range(80)
    ]
    documents = with_conflicting_columns(make_documents_df(spark, enumerate(texts)))
    assert_same_rows(
        count_links(documents, block_shingles=6000),
        brute_force_clusters(texts, JaccardSimilarity()),
    )


@given(
    shared=st.integers(1, 300),
    lopsided=st.floats(0, 1),
    threshold=st.sampled_from([0.5, 0.8, 0.9, 1.0]),
    seed=st.integers(0, 2**40),
)
def test_sets_at_threshold_share_a_blocking_key_under_any_key_order(
    shared, lopsided, threshold, seed
):
    similarity = JaccardSimilarity(1, threshold)
    n_unshared = int(shared / Fraction(str(threshold))) - shared
    hashes = splitmix64(np.arange(1, shared + n_unshared + 1, dtype=np.uint64) + seed)
    n_left_only = int(n_unshared * lopsided)
    left = np.sort(hashes[: shared + n_left_only])
    right = np.sort(hashes[n_left_only:])
    assert similarity.holds(left, right)

    def select_blocking_keys(shingles):
        sketches = similarity.block_keys(shingles)
        return {
            key
            for keys, n_droppable in sketches
            for key in np.sort(splitmix64(keys + seed))[n_droppable:]
        }

    assert select_blocking_keys(left) & select_blocking_keys(right)
    assert (
        np.bitwise_count(np.bitwise_xor(*compact_sketches([left, right]))).sum()
        <= n_unshared
    )


def test_keeps_one_row_per_cluster_with_duplicate_rows(spark):
    text = generate_text(1, 200)
    other_text = generate_text(2, 50)
    rows = [
        (5, text),
        (5, text),
        (9, replace_random_words(text, 0, 1)),
        (None, text),
        (9, other_text),
    ]
    passthrough_rows = [(1, None), (2, ""), (2, ""), (None, generate_text(3, 9))]
    documents = with_conflicting_columns(
        make_documents_df(spark, rows + passthrough_rows)
    )
    deduplicated = drop_near_duplicates(documents)
    assert deduplicated.dtypes == documents.dtypes
    assert_same_rows(
        deduplicated.select("doc_id", "text"),
        [(5, text), (9, other_text), *passthrough_rows],
    )


@pytest.mark.parametrize("join", [jaccard_classes, count_links])
def test_empty_table(spark, join):
    assert to_tuples(join(make_documents_df(spark, []))) == []
