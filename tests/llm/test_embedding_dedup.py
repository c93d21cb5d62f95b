"""Tests that LSH collision counting finds the brute-force pairs and none below the threshold."""

import math

import numpy as np
import pytest

from tests.compare import assert_same_rows, to_tuples
from tests.llm.corpus import reference_components, with_conflicting_columns
from tests.settings import LARGE_SCALE_SETTINGS, session_settings
from txnlens.llm.embedding_dedup import LshSearch, cluster_embeddings
from txnlens.sources.scratch import create_literal_df


def make_embeddings_df(spark, rows):
    return create_literal_df(
        spark, list(rows), "vec_id bigint, embedding array<double>"
    )


def normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def random_vectors_at_cosine(rng, vectors, cosine):
    """Return a random unit vector at the given cosine similarity to each input unit vector."""
    noise = rng.standard_normal(vectors.shape)
    orthogonal = normalize(
        noise - vectors * (noise * vectors).sum(axis=-1, keepdims=True)
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


@pytest.mark.parametrize(
    ("settings", "block"),
    [({}, 4096), (LARGE_SCALE_SETTINGS, 64)],
    ids=["one cell", "clumps and tiles"],
)
def test_link_counts_and_clusters_match_brute_force(spark, settings, block):
    rng = np.random.default_rng(0)
    base_vectors = normalize(rng.standard_normal((200, 24)))
    cluster_core = random_vectors_at_cosine(
        rng, np.tile(base_vectors[0], (200, 1)), rng.uniform(0.99, 1, (200, 1))
    )
    borderline = random_vectors_at_cosine(
        rng, np.tile(base_vectors[0], (60, 1)), rng.uniform(0.93, 0.99, (60, 1))
    )
    chain = [base_vectors[1]]
    for _ in range(20):
        chain.append(random_vectors_at_cosine(rng, chain[-1], 0.97))
    near_misses = random_vectors_at_cosine(rng, base_vectors[2:50], 0.9499)
    vectors = np.vstack(
        [
            base_vectors,
            cluster_core,
            borderline,
            borderline[:9],
            cluster_core[:9],
            chain,
            near_misses,
        ]
    )

    adjacency = (vectors @ vectors.T >= 0.95) & ~np.eye(len(vectors), dtype=bool)
    cluster_ids = reference_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    with session_settings(spark, settings):
        search = LshSearch(recall=0.999999, block_vectors=block)
        result = cluster_embeddings(
            make_embeddings_df(spark, enumerate((3 * vectors).tolist())), search
        )
        link_counts = adjacency.sum(axis=1).tolist()
        expected = [
            (i, count, cluster_ids[i], cluster_ids[i] == i)
            for i, count in enumerate(link_counts)
        ]
        assert_same_rows(result, expected)


def test_recall_at_threshold_matches_target(spark):
    rng = np.random.default_rng(1)
    base_vectors = normalize(rng.standard_normal((3000, 64)))
    vectors = np.vstack(
        [base_vectors, random_vectors_at_cosine(rng, base_vectors, 0.95001)]
    )
    search = LshSearch(recall=0.95, block_vectors=256)
    result = cluster_embeddings(
        make_embeddings_df(spark, enumerate(vectors.tolist())), search
    ).toPandas()
    assert result.n_links.max() == 1
    assert 0.94 <= result.n_links.mean() < 1


def test_invalid_and_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    valid_rows = [(20, [1e200, 1e200]), (21, [1e-200, 1e-200]), (21, [1e-200, 1e-200])]
    valid_rows += [(None, [1.0, 1.0]), (22, [1.0, 1.0, 0.0]), (23, [-1.0, -1.0])]
    embeddings = with_conflicting_columns(
        make_embeddings_df(spark, [*enumerate(invalid_vectors), *valid_rows])
    )
    singletons = [
        (vec_id, 0, vec_id, True) for vec_id in [*range(len(invalid_vectors)), 22, 23]
    ]
    clustered = [(vec_id, 3, 20, vec_id == 20) for vec_id in (20, 21, 21, None)]
    assert_same_rows(cluster_embeddings(embeddings), singletons + clustered)


def test_empty_table(spark):
    assert to_tuples(cluster_embeddings(make_embeddings_df(spark, []))) == []
