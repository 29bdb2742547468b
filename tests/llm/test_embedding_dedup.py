"""Test embedding near-duplicate detection against a brute-force cosine similarity matrix."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tests.compare import in_order
from tests.llm.corpus import create_embeddings_df
from visitmart.llm import queries
from visitmart.llm.embedding_dedup import HashTables, find_near_duplicate_vectors
from visitmart.llm.links import find_local_roots


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def generate_vectors_at_cosine(
    vectors: np.ndarray, cosine: float | np.ndarray, rng
) -> np.ndarray:
    noise = rng.standard_normal(vectors.shape)
    orthogonal = l2_normalize(
        noise - vectors * (noise * vectors).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def brute_force_duplicates(vectors: np.ndarray) -> list[tuple]:
    adjacency = l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.9
    roots = find_local_roots(len(vectors), *np.nonzero(adjacency)).tolist()
    return [
        (vec_id, int(adjacency[vec_id].sum()) - 1, root, vec_id == root)
        for vec_id, root in enumerate(roots)
    ]


def test_finds_pairs_just_above_threshold_but_not_below(spark):
    rng = np.random.default_rng(0)
    base = l2_normalize(rng.standard_normal((500, 64)))
    vectors = np.vstack(
        [
            base,
            3 * generate_vectors_at_cosine(base, 0.9001, rng),
            generate_vectors_at_cosine(base, 0.8999, rng),
        ]
    )
    actual = in_order(
        find_near_duplicate_vectors(
            create_embeddings_df(spark, list(enumerate(vectors.tolist())))
        )
    )
    link_counts = np.array([row[1] for row in actual])
    expected_link_counts = np.array([row[1] for row in brute_force_duplicates(vectors)])
    assert (link_counts <= expected_link_counts).all()
    assert link_counts.sum() >= 0.98 * expected_link_counts.sum() > 0


@pytest.mark.parametrize("sample_size", [0, 100])
def test_large_cluster_counts_are_exact_with_and_without_cliques(spark, sample_size):
    rng = np.random.default_rng(1)
    base = l2_normalize(rng.standard_normal((150, 16)))
    dense_cluster = generate_vectors_at_cosine(np.tile(base[0], (150, 1)), 0.999, rng)
    borderline = generate_vectors_at_cosine(
        np.tile(base[0], (70, 1)), rng.uniform(0.85, 0.99, (70, 1)), rng
    )
    vectors = np.vstack(
        [base, dense_cluster, borderline, np.tile(borderline[0], (40, 1)), base[5:9]]
    )
    embeddings_df = create_embeddings_df(spark, list(enumerate(vectors.tolist())))
    actual_df = find_near_duplicate_vectors(
        embeddings_df, recall=1 - 1e-9, block_size=48, sample_size=sample_size
    )
    assert in_order(actual_df) == brute_force_duplicates(vectors)


def test_handles_edge_case_vectors(splitting_spark):
    rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [1e200, 1e199]),
        (3, [1e-200]),
        (None, [2.0, -0.0]),
        (4, [-1.0, 0.0]),
        (5, None),
        (6, []),
        (7, [0.0, 0.0]),
        (8, [0.0, 0.0]),
        (9, [1.0, None]),
        (10, [1.0, math.nan]),
        (11, [math.inf, 0.0]),
    ]
    assert in_order(
        find_near_duplicate_vectors(create_embeddings_df(splitting_spark, rows))
    ) == [
        (1, 4, 1, True),
        (1, 4, 1, True),
        (2, 4, 1, False),
        (3, 4, 1, False),
        *((vec_id, 0, vec_id, True) for vec_id in range(4, 12)),
        (None, 4, 1, False),
    ]


@pytest.mark.parametrize("vectors", [10**4, 10**7])
def test_hash_tables_maintain_recall_and_limit_collisions_at_scale(vectors):
    rng = np.random.default_rng(2)
    tables = HashTables.sized_for(vectors, 64, threshold=0.9, recall=0.995, seed=0)
    base = l2_normalize(rng.standard_normal((2000, 64)))
    keys = tables.keys(base)
    assert (keys == tables.keys(generate_vectors_at_cosine(base, 0.9, rng))).any(
        axis=1
    ).mean() > 0.98
    bucket_sizes = np.concatenate(
        [np.unique(table, return_counts=True)[1] for table in keys.T]
    )
    collisions_per_vector = (
        (bucket_sizes * (bucket_sizes - 1)).sum() / keys.size / len(base) * vectors
    )
    assert collisions_per_vector < 500


def test_sample_data_matches_brute_force(spark, sample_dir):
    rows = in_order(queries.read_table(spark, sample_dir, "embeddings"))
    actual = in_order(queries.embedding_duplicates(spark, sample_dir))
    assert actual == brute_force_duplicates(np.array([row[1] for row in rows]))


def test_empty_input(spark):
    assert find_near_duplicate_vectors(create_embeddings_df(spark, [])).count() == 0
