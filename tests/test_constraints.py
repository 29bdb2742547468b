"""Tests for constraint violations that do not occur in the sample tables."""

from __future__ import annotations

import pytest

from tests.compare import in_order
from tests.made_up import create_df
from visitmart.quality import constraints

SOURCES_SCHEMA = "source_id bigint, domain string, category string"


@pytest.mark.parametrize(
    ("extra", "expected"),
    [
        ([], []),
        ([(63, "a", None)], [("63", 2, 1)]),
        ([(-1, "b", None)], [("-1", 2, 2)]),
        ([(None, "a", None)], [(None, 1, 1)]),
    ],
)
def test_detects_single_surrogate_key_violation(spark, extra, expected):
    rows = [(key, "a", None) for key in range(-70, 200)] + extra
    tables = {"dim_source": create_df(spark, SOURCES_SCHEMA, rows)}
    assert (
        in_order(constraints.find_primary_key_violations(tables).drop("table_name"))
        == expected
    )
    invalid_row_count = sum(violation[1] for violation in expected)
    summary = constraints.summarize_violations(tables)
    assert in_order(summary) == [("dim_source", len(rows), invalid_row_count, 0, 0)]


def test_composite_keys(spark):
    rows = [(1, "a", "x"), (2, "a", "x"), (3, "a", None), (4, "a", None), (5, "b", "x")]
    df = create_df(spark, SOURCES_SCHEMA, rows)
    key_cols = ["domain", "category"]
    assert in_order(constraints.check_unique(df, key_cols)) == [
        ("a", "x", 2),
        ("a", None, 2),
    ]
    assert in_order(constraints.check_unique(df, key_cols, allow_null=True)) == [
        ("a", "x", 2)
    ]
    orphans = constraints.check_foreign_key(df, df.where("source_id > 3"), key_cols)
    assert in_order(orphans) == [("a", "x", 2)]


def test_length_check_counts_code_points_and_trailing_spaces(spark):
    values = ["\U0001f697\U0001f697", "ab ", "", None]
    df = create_df(spark, "state string", [(value,) for value in values])
    assert in_order(constraints.check_lengths(df, {"state": 2})) == [("state", 2, 1)]


def test_foreign_key_check_avoids_one_group_per_surrogate_key(spark, monkeypatch):
    missing_keys = [-64, -1, 0, 63, 64]
    int64_bounds = [-(2**63), 2**63 - 1]
    ids = spark.range(-3200, 3200).toDF("activity_id")
    extra = create_df(
        spark, "activity_id bigint", [(key,) for key in (63, None, *int64_bounds)]
    )
    visits = ids.where(~ids.activity_id.isin(missing_keys))
    visits = visits.selectExpr("*", "'c' AS agrid20", "'d' AS device_id")
    tables = dict.fromkeys(("web_activity", "consumers", "devices"), visits)
    original_group_by = type(ids).groupBy
    group_counts = []

    def group_by_spy(df, *keys):
        group_counts.append(original_group_by(df, *keys).count().count())
        return original_group_by(df, *keys)

    monkeypatch.setattr(type(ids), "groupBy", group_by_spy)
    orphans = constraints.find_foreign_key_violations(
        tables | {"geo_location": ids.union(extra)}
    )
    expected = [
        (str(key), 2 if key == 63 else 1) for key in (*missing_keys, *int64_bounds)
    ]
    assert in_order(orphans.select("key_value", "orphan_rows")) == in_order(expected)
    assert max(group_counts) <= 6400 // 64 + 3
