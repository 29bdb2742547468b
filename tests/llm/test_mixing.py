"""Test mixing targets, flows and document sampling against reference and brute-force solutions."""

from __future__ import annotations

from collections import Counter
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, explode, expr, lit

from tests.compare import in_order, tuples
from tests.llm.corpus import EDGE_CASE_ROWS, split_words
from visitmart.llm import mixing, queries
from visitmart.llm.words import word_count


def reference_targets(sizes: dict) -> dict:
    weights = queries.rotating_weights(
        sorted(sizes, key=lambda name: (name is None, name))
    )
    capped: dict = {}
    while True:
        uncapped = {
            name: weight for name, weight in weights.items() if name not in capped
        }
        budget = 1.5 * sum(sizes.values()) - sum(capped.values())
        targets = {
            name: budget * weight / sum(uncapped.values())
            for name, weight in uncapped.items()
        }
        newly_capped = {
            name: 2 * sizes[name]
            for name in uncapped
            if targets[name] > 2 * sizes[name]
        }
        if not newly_capped:
            return targets | capped
        capped |= newly_capped


@settings(deadline=None, database=None, max_examples=40)
@given(st.tuples(*[st.integers(0, 30)] * 3), st.permutations(["ab", "bc", "a", "c"]))
def test_min_cost_flow_maximizes_allocation_and_minimizes_repetition(demands, patterns):
    size = mixing.STEPS_PER_PASS
    quotas = dict(zip("abc", demands))
    flow = mixing.min_cost_flow(
        {tuple(pattern): size for pattern in patterns}, quotas, max_passes=2
    )
    allocated = sum(flow.values(), Counter())
    assert all(flow[source].total() <= quota for source, quota in quotas.items())
    assert all(tokens >= 0 for arcs in flow.values() for tokens in arcs.values())

    # An allocation is feasible iff no subset of patterns supplies more than its sources demand.
    a, b, c = demands
    optimum = max(
        (ab + bc + only_a + only_c, -(ab**2 + bc**2 + only_a**2 + only_c**2))
        for ab, bc, only_a in product(range(2 * size + 1), repeat=3)
        if only_a <= a and ab + only_a <= a + b
        if (only_c := min(2 * size, c, b + c - bc, a + b + c - ab - bc - only_a)) >= 0
    )
    assert (
        allocated.total(),
        -sum(tokens**2 for tokens in allocated.values()),
    ) == optimum


def test_overlapping_sources_meet_their_quotas(splitting_spark):
    docs = splitting_spark.range(900).selectExpr("id AS doc_id", "'' AS text")
    sources = expr(
        "CASE WHEN doc_id < 500 THEN array('web')"
        " WHEN doc_id < 800 THEN array('web', 'code', 'web')"
        " WHEN doc_id < 880 THEN array('code', 'math') END"
    )
    weights = {"web": 10, "code": 7, "math": 3}
    mix = mixing.plan_mix(docs, sources, expr("5 + doc_id % 11"), weights)
    sampled_sizes = Counter()
    for row in mix.documents.collect():
        assert set(row.charged) <= set(row.sources) and len(row.charged) <= 2
        assert row.taken == row.size * len(row.charged)
        for source in row.charged:
            sampled_sizes[source] += row.size
    assert sampled_sizes == pytest.approx(
        {name: target for name, _, target in tuples(mix.quotas)}, abs=20
    )
    with pytest.raises(ValueError, match="patterns"):
        mixing.plan_mix(docs, sources, lit(1), weights, max_patterns=3)


def test_sample_data_meets_targets_with_whole_documents(spark, sample_dir, sample_docs):
    rows = queries.source_mix(spark, sample_dir).collect()
    assert {row.doc_id: row.size for row in rows} == {
        doc_id: len(split_words(doc["text"])) for doc_id, doc in sample_docs.items()
    }
    sizes, sampled_sizes = Counter(), Counter()
    for row in rows:
        sizes[row.source] += row.size
        sampled_sizes[row.source] += row.taken
    targets = reference_targets(sizes)
    for row in rows:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert row.taken in (0, row.size, 2 * row.size)
    assert sampled_sizes == pytest.approx(targets, rel=0.02)


def test_edge_case_mix_is_deterministic_per_seed_regardless_of_partitioning(odd_docs):
    mix_args = array("source"), word_count("text"), queries.rotating_weights
    mix, repartitioned_mix, reseeded_mix = (
        mixing.plan_mix(docs, *mix_args, seed=seed, **queries.MIX_LIMITS)
        for docs, seed in ((odd_docs, 0), (odd_docs.repartition(5), 0), (odd_docs, 1))
    )
    planned_rows = in_order(mix.documents.select("doc_id", "draw", "taken"))
    assert len(planned_rows) == len(EDGE_CASE_ROWS)
    assert planned_rows == in_order(
        repartitioned_mix.documents.select("doc_id", "draw", "taken")
    )
    assert planned_rows != in_order(
        reseeded_mix.documents.select("doc_id", "draw", "taken")
    )
    sizes = Counter()
    for _, text, _, source in EDGE_CASE_ROWS:
        sizes[source] += len(split_words(text))
    assert dict(tuples(mix.quotas.drop("source_size"))) == pytest.approx(
        reference_targets(sizes)
    )

    mixed_df = mixing.mix_documents(odd_docs, *mix_args, **queries.MIX_LIMITS)
    expected_df = mix.documents.select("doc_id", explode("charged"))
    assert in_order(mixed_df.select("doc_id", "source")) == in_order(expected_df)


def test_empty_input(no_docs):
    mix = mixing.plan_mix(no_docs, array("source"), word_count("text"), {"web": 1})
    assert mix.quotas.count() == mix.documents.count() == 0
