"""Test connected components, random walks and set overlaps against brute-force references."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations, groupby, pairwise

import numpy as np
import pytest

from tests.compare import in_order, run_sql, tuples
from tests.made_up import create_df
from visitmart.analytics import queries
from visitmart.operators.components import assign_clusters
from visitmart.operators.overlap import find_overlapping_sets
from visitmart.operators.random_walks import page_rank, compute_removal_effects

EDGES_SCHEMA = "source string, target string, weight bigint"


def test_assign_clusters_handles_long_chain_star_and_isolated_nodes(spark):
    chain = random.Random(3).sample(range(100, 400), 300)
    edges = [
        *pairwise(chain),
        *((leaf, 50) for leaf in range(10, 90)),
        (5, 5),
        (7, 6),
        (6, 7),
    ]
    nodes = spark.range(400).toDF("node")
    clusters = assign_clusters(
        nodes, create_df(spark, "a bigint, b bigint", edges), "node"
    )
    expected = {node: (node, 1) for node in range(400)}
    for members in (range(100, 400), range(10, 90), range(6, 8)):
        expected |= dict.fromkeys(members, (members[0], len(members)))
    assert {
        node: (cluster_id, size) for node, cluster_id, size in tuples(clusters)
    } == expected


def reference_page_rank(nodes: list[str], edges: Counter) -> dict[str, float]:
    transitions = np.zeros((len(nodes), len(nodes)))
    for (source, target), weight in edges.items():
        transitions[nodes.index(source), nodes.index(target)] = weight
    transitions[transitions.sum(axis=1) == 0] = 1
    transitions /= transitions.sum(axis=1, keepdims=True)
    teleport = np.full(len(nodes), 0.15 / len(nodes))
    return dict(
        zip(
            nodes,
            np.linalg.solve(np.eye(len(nodes)) - 0.85 * transitions.T, teleport),
            strict=True,
        )
    )


def test_page_rank_handles_cycle_dangling_node_and_isolated_node(spark):
    edges = Counter({("a", "b"): 1, ("b", "a"): 1, ("c", "a"): 9, ("c", "d"): 1})
    nodes = create_df(spark, "node string", [(name,) for name in "abcde"])
    scores = page_rank(
        nodes,
        create_df(
            spark, EDGES_SCHEMA, [(*edge, weight) for edge, weight in edges.items()]
        ),
    )
    assert dict(tuples(scores)) == pytest.approx(
        reference_page_rank(list("abcde"), edges), rel=5e-4
    )


def load_journeys(data_dir: str, step_expr: str) -> list[list[str]]:
    visits = run_sql(
        f"""SELECT agrid20, {step_expr} AS step FROM wh_web_activity
            WHERE agrid20 IS NOT NULL AND activity_timestamp IS NOT NULL AND step IS NOT NULL
            ORDER BY agrid20, activity_timestamp, activity_id""",
        data_dir,
    )
    return [
        [row[1] for row in rows]
        for _, rows in groupby(tuples(visits), lambda row: row[0])
    ]


@pytest.fixture(params=["sample", "awkward"])
def data(request, spark, splitting_spark, sample_dir, awkward_dir):
    return (
        (spark, sample_dir)
        if request.param == "sample"
        else (splitting_spark, awkward_dir)
    )


def test_domain_rank(data):
    paths = load_journeys(data[1], "lower(domain)")
    edges = Counter(
        edge for path in paths for edge in pairwise(path) if edge[0] != edge[1]
    )
    expected = reference_page_rank(
        sorted({domain for path in paths for domain in path}), edges
    )
    ranked = tuples(queries.domain_rank(*data))
    assert {domain: score for domain, _, score in ranked} == pytest.approx(
        expected, rel=5e-4
    )
    in_weights = Counter(target for _, target in edges.elements())
    assert all(weight == in_weights[domain] for domain, weight, _ in ranked)


def reference_quote_probability(
    transitions: Counter, removed_state: str | None
) -> float:
    out_weights = Counter(source for source, _ in transitions.elements())
    states = list(out_weights)
    transient_probs = np.zeros((len(states), len(states)))
    quote_probs = np.zeros(len(states))
    for (source, target), count in transitions.items():
        if target == "quote":
            quote_probs[states.index(source)] = count / out_weights[source]
        elif target in out_weights and target != removed_state:
            transient_probs[states.index(source), states.index(target)] = (
                count / out_weights[source]
            )
    return np.linalg.solve(np.eye(len(states)) - transient_probs, quote_probs)[
        states.index(0)
    ]


def test_quote_removal_effect(data):
    transitions = Counter()
    for path in load_journeys(data[1], "page_level_cat1"):
        terminated_path = (
            path[: path.index("quote") + 1] if "quote" in path else [*path, 1]
        )
        transitions.update(pairwise([0, *terminated_path]))
    effects = tuples(queries.quote_removal_effect(*data))
    assert {row[0] for row in effects} == {source for source, _ in transitions} - {0}
    for category, baseline_prob, prob_after_removal in effects:
        assert baseline_prob == pytest.approx(
            reference_quote_probability(transitions, None)
        )
        assert prob_after_removal == pytest.approx(
            reference_quote_probability(transitions, category)
        )


def test_removal_effects_match_direct_solve_on_slowly_absorbing_chain(spark):
    transitions = Counter({(0, "a"): 3, (0, "c"): 1, ("a", "a"): 30_000, ("a", "b"): 2})
    transitions |= {("a", "quote"): 1, ("c", "quote"): 1, ("b", 1): 2}
    transitions |= {("b", "c"): 2000, ("c", "b"): 2000, ("c", "a"): 1}
    edges = [
        (str(source), str(target), weight)
        for (source, target), weight in transitions.items()
    ]
    effects = compute_removal_effects(
        create_df(spark, EDGES_SCHEMA, edges), "0", "quote"
    )
    expected = {
        state: reference_quote_probability(transitions, state) for state in "abc"
    }
    assert dict(tuples(effects)) == pytest.approx(expected, abs=1e-10)


@pytest.mark.parametrize("min_shared", [1, 3])
def test_overlaps_are_exact_with_skewed_memberships(splitting_spark, min_shared):
    rng = random.Random(2)
    pairs = {(rng.randrange(25), rng.randrange(30)) for _ in range(130)}
    pairs |= {(member, set_id) for member in (0, 1) for set_id in range(member, 40)}
    members = defaultdict(set)
    for member, set_id in pairs:
        members[set_id].add(member)
    expected = [
        (a, b, len(members[a]), len(members[b]), len(members[a] & members[b]))
        for a, b in combinations(sorted(members), 2)
        if len(members[a] & members[b]) >= min_shared
    ]
    memberships = create_df(splitting_spark, "member bigint, set bigint", sorted(pairs))
    assert (
        in_order(find_overlapping_sets(memberships, min_shared, sets_per_tile=3))
        == expected
    )
