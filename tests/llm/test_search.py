"""Test top-k inner product search against brute-force scoring of all pairs."""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import array_shapes, arrays

from tests.compare import assert_same_rows, in_order
from tests.llm.corpus import create_embeddings_df, run_sql
from visitmart.llm import queries, sql
from visitmart.llm.search import ImpactIndex, top_inner_products

COMPONENTS = st.integers(-3, 3) | st.integers(-(10**8), 10**8)


def brute_force_search(rows: list[tuple]) -> list[tuple]:
    quantized = [
        (vec_id, [math.floor(256 * Fraction(x)) for x in vector])
        for vec_id, vector in rows
    ]
    expected = []
    for query_id, query in dict(quantized).items():
        scores = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in quantized
            if vec_id != query_id
        ]
        for rank, (neg_score, vec_id) in enumerate(sorted(scores)[:5], 1):
            expected.append(
                (query_id, rank, vec_id, min(max(-neg_score, -(2**63)), 2**63 - 1))
            )
    return expected


@settings(deadline=None, database=None)
@given(
    arrays(
        np.int64, array_shapes(min_dims=2, max_dims=2, max_side=40), elements=COMPONENTS
    )
)
def test_index_is_exact_on_ties_zeros_and_outliers(vectors):
    scores = vectors @ vectors[0]
    expected = sorted(range(1, len(vectors)), key=lambda row: (-scores[row], row))[:5]
    top_ids, top_scores = ImpactIndex(np.arange(len(vectors)), vectors).top(
        vectors[0], 5, excluded_id=0
    )
    assert (top_ids.tolist(), top_scores.tolist()) == (
        expected,
        scores[expected].tolist(),
    )


def test_pruning_is_exact_with_arbitrary_precision_integers():
    small = np.random.default_rng(2).integers(-500, 500, (200, 8))
    large = small.astype(object) * 10**30
    for vectors, query in [(small, large[0]), (large, small[0]), (large, large[0])]:
        scores = vectors @ query
        expected = sorted(range(1, 200), key=lambda row: -scores[row])[:5]
        assert (
            ImpactIndex(np.arange(200), vectors).top(query, 5, 0)[0].tolist()
            == expected
        )


def test_index_prunes_most_vectors_before_scoring():
    vectors = np.floor(np.random.default_rng(0).normal(0, 32, (4000, 64))).astype(
        np.int64
    )
    index = ImpactIndex(np.arange(4000), vectors)
    for query in vectors[:20]:
        candidates = index.possible_members(query, 5, np.arange(20, 4000))
        assert set(20 + np.argsort(-(vectors[20:] @ query))[:5]) <= set(candidates)
        assert len(candidates) < 1000


def test_sample_data_matches_reference_sql(spark, sample_dir):
    actual = queries.nearest_vectors(spark, sample_dir).toArrow()
    assert_same_rows(actual, run_sql(sql.NEAREST_VECTORS, sample_dir, "embeddings"))


def test_handles_edge_case_vectors_across_shards_and_blocks(splitting_spark):
    rng = np.random.default_rng(1)
    valid_rows = list(
        enumerate(rng.choice([-0.3, -1e-9, 0.0, 0.01, 0.5], (90, 3)).tolist())
    )
    valid_rows += [
        (90, []),
        (91, [7.0]),
        (92, [0.5, 0.5, 0.5, 0.5]),
        (92, [0.5, 0.5, 0.5, 0.5]),
    ]
    valid_rows.append((96, [1e300]))
    invalid_rows = [
        (93, None),
        (94, [1.0, None]),
        (95, [math.nan]),
        (97, [math.inf]),
        (None, [9.0]),
    ]
    df = create_embeddings_df(splitting_spark, valid_rows + invalid_rows)
    actual_df = top_inner_products(df, df, shard_size=20, block_size=30)
    assert in_order(actual_df) == brute_force_search(valid_rows)


def test_scores_beyond_64_bits_are_ranked_exactly_across_shards(spark):
    values = [1e20, 3e38, 1e30, 1.7e308, 1e9, -0.5, 0.25]
    vectors = [(vec_id, [value, vec_id / 8]) for vec_id, value in enumerate(values)]
    df = create_embeddings_df(spark, vectors)
    assert in_order(top_inner_products(df, df, shard_size=2)) == brute_force_search(
        vectors
    )


def test_handles_fewer_than_k_candidates_and_empty_input(spark):
    df = create_embeddings_df(spark, [(1, [1.0]), (2, [-1.0])])
    assert in_order(top_inner_products(df, df)) == [
        (1, 1, 2, -65536),
        (2, 1, 1, -65536),
    ]
    assert top_inner_products(df.limit(0), df).count() == 0
    assert top_inner_products(df, df.limit(0)).count() == 0
