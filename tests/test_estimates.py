"""Tests comparing sketch estimates with exact values, and the preview with its source."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from tests.compare import run_sql, tuples
from visitmart.analytics import estimates, queries, sql
from visitmart.plans.queries import source_preview


@pytest.fixture(params=["large_sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def index_by_pair(rows) -> dict:
    return {row[:2]: row[2:] for row in tuples(rows)}


def test_approx_reach_is_within_tolerance(spark, data_dir):
    exact = index_by_pair(run_sql(sql.EXACT_REACH, data_dir))
    estimated = index_by_pair(queries.approx_reach(spark, data_dir))
    assert estimated.keys() == exact.keys()
    for group, (visits, *distinct_counts) in exact.items():
        assert estimated[group][0] == visits
        assert estimated[group][1:] == pytest.approx(distinct_counts, rel=0.05)


def test_approx_audience_overlap_is_within_tolerance(spark, data_dir):
    exact = index_by_pair(run_sql(sql.EXACT_AUDIENCE_OVERLAP, data_dir))
    estimated = index_by_pair(queries.approx_audience_overlap(spark, data_dir))
    assert estimated.keys() == exact.keys()
    for pair, sizes in exact.items():
        assert estimated[pair] == pytest.approx(sizes, abs=0.05 * sizes[0])


def test_overlap_is_within_tolerance_when_cardinality_exceeds_sketch_size(spark):
    visits = spark.range(600_000).selectExpr(
        "string(IF(id < 300000, id, id - 100000)) AS agrid20",
        "IF(id < 300000, 'a', 'b') AS page_level_cat1",
    )
    estimated = index_by_pair(estimates.approx_audience_overlap(visits))
    assert estimated["a", "b"] == pytest.approx((500_000, 100_000), abs=0.05 * 500_000)


def test_approx_price_quantiles_are_within_rank_tolerance(spark, data_dir):
    exact = dict(tuples(run_sql(sql.EXACT_PRICES_BY_STATE, data_dir)))
    estimated = tuples(queries.approx_price_quantiles(spark, data_dir))
    assert {row[0] for row in estimated} == exact.keys()
    for state, count, *quantiles in estimated:
        prices = exact[state]
        assert count == len(prices) and quantiles == sorted(quantiles)
        for probability, price in zip((0.1, 0.5, 0.9), quantiles, strict=True):
            ranks = range(
                bisect_left(prices, price) + 1, bisect_right(prices, price) + 1
            )
            assert any(
                abs(rank - probability * count) <= 0.01 * count + 1 for rank in ranks
            )


def test_preview_returns_100_source_rows(spark, awkward_dir):
    preview_counts = Counter(tuples(source_preview(spark, awkward_dir)))
    assert preview_counts.total() == 100
    assert preview_counts <= Counter(tuples(run_sql("FROM visit_feed", awkward_dir)))
