"""Tests for SimHash fingerprints, BK-tree search and grouping against brute-force references."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tests.compare import in_order, tuples
from tests.llm.corpus import EDGE_CASE_ROWS, split_words
from tests.made_up import create_df
from visitmart.llm import queries, simhash
from visitmart.llm.links import find_local_roots


def reference_simhash(text: str | None) -> int:
    words = [word.encode().lower() for word in split_words(text)]
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = np.array(
        [xxhash.xxh64(b" ".join(s), 42).intdigest() for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_connected_components(nodes, edges) -> dict:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def within(values, radius: int) -> list[tuple]:
    return [
        (a, b)
        for a, b in combinations(values, 2)
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]


def brute_force_duplicates(rows: list[tuple]) -> list[tuple]:
    fingerprinted = [(row[0], reference_simhash(row[1])) for row in rows]
    values = {value for _, value in fingerprinted}
    components = reference_connected_components(values, within(values, 2))
    with_ids = [
        (doc_id, value) for doc_id, value in fingerprinted if doc_id is not None
    ]
    return in_order(
        [
            (
                doc_id,
                value,
                min(
                    (n for n, other in with_ids if other in components[value]),
                    default=None,
                ),
            )
            for doc_id, value in fingerprinted
        ]
    )


def generate_clustered_fingerprints(count: int) -> np.ndarray:
    """Generate signed fingerprints, most within a small Hamming distance of another."""
    rng = random.Random(3)
    values = [rng.getrandbits(64) for _ in range(count // 50)]
    while len(values) < count:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        values.append(rng.choice([values[0], rng.choice(values)]) ^ flip_mask)
    return np.unique(np.array(values, np.uint64).view(np.int64))


@pytest.mark.parametrize("radius", [0, 2, 5])
def test_bk_tree_finds_exactly_the_nodes_within_radius(radius):
    values = generate_clustered_fingerprints(1500)
    nodes = values[::2]
    probes = np.append(values, ~values[0])
    matches = simhash.search_tree(nodes, simhash.build_tree(nodes), probes, radius)
    distances = np.bitwise_count((probes[:, None] ^ nodes).view(np.uint64))
    assert sorted(zip(*matches)) == sorted(zip(*np.nonzero(distances <= radius)))


def test_local_root_is_min_node_of_component():
    left, right = np.random.default_rng(1).integers(300, size=(2, 260))
    components = reference_connected_components(range(300), zip(left, right))
    assert find_local_roots(300, left, right).tolist() == [
        min(components[node]) for node in range(300)
    ]


def test_sharding_across_many_trees_preserves_connected_components(splitting_spark):
    values = generate_clustered_fingerprints(700).tolist()
    df = create_df(
        splitting_spark, "fingerprint bigint", [(value,) for value in values]
    )
    edges = tuples(simhash.hamming_edges(df, radius=2, tree_size=16))
    assert reference_connected_components(
        values, edges
    ) == reference_connected_components(values, within(values, 2))


def test_sample_matches_brute_force(spark, sample_dir, sample_docs):
    expected = brute_force_duplicates(
        [(doc_id, row["text"]) for doc_id, row in sample_docs.items()]
    )
    assert in_order(queries.simhash_duplicates(spark, sample_dir)) == [
        (doc_id, f"{value:016x}", group_id) for doc_id, value, group_id in expected
    ]


def test_edge_cases_match_brute_force(odd_docs):
    groups = tuples(simhash.assign_simhash_groups(odd_docs))
    actual = [(doc_id, value % 2**64, group_id) for doc_id, value, group_id in groups]
    assert in_order(actual) == brute_force_duplicates(EDGE_CASE_ROWS)
    assert {(doc_id, group_id) for doc_id, _, group_id in actual} >= {
        (102, 100),
        (107, 106),
        (None, None),
    }


def test_handles_empty_input(no_docs):
    assert simhash.assign_simhash_groups(no_docs).count() == 0
