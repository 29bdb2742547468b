"""Test that fan-out joins are distributed and materialize nothing larger than their output.

This must hold at any input size. Tests use the project defaults: AQE and broadcast joins enabled.
"""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from tests.compare import in_order, tuples
from tests.made_up import SCHEMAS, create_df
from visitmart.operators.ordered import apply_group_scans, row_number
from visitmart.operators.overlap import find_overlapping_sets
from visitmart.operators.pairs import many_to_many_join, join_with_row_ids
from visitmart.operators.skew import HotKeys, shared_profiles
from visitmart.plans import builds, entities, rollups
from visitmart.sources.inputs import FEED_TABLE
from visitmart.sources.scratch import materialize


def create_feed_df(spark, num_rows: int, **column_exprs: str):
    """Create a feed DataFrame from SQL expressions over ``id``; most columns default to null."""
    column_exprs = {"datetime": "'3/5/2024 7:05'", "deviceid": "'d'"} | column_exprs
    columns = (
        f"string({column_exprs.get(name, 'NULL')}) AS {name}"
        for name in SCHEMAS[FEED_TABLE].names
    )
    return materialize(spark.range(0, num_rows, 1, 1).selectExpr(*columns))


@pytest.fixture
def largest_intermediate(spark):
    """Return a callable giving the row count of the largest scratch table the test has written."""
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_dirs = set(checkpoint_dir.iterdir())
    return lambda: max(
        sum(pq.read_metadata(file).num_rows for file in table_dir.glob("*.parquet"))
        for table_dir in set(checkpoint_dir.iterdir()) - existing_dirs
    )


def count_rows_per_partition(df, key: str) -> list[int]:
    """Return the row count per non-empty partition, asserting ``key`` is consecutive from 1."""
    partition_stats = tuples(
        df.groupBy(spark_partition_id()).agg(count("*"), F.sum(key), F.max(key))
    )
    _, counts, key_sums, max_keys = zip(*partition_stats, strict=True)
    assert (
        max(max_keys) == sum(counts)
        and sum(key_sums) == sum(counts) * (sum(counts) + 1) // 2
    )
    return list(counts)


def test_fan_out_joins_match_plain_join_with_consecutive_row_ids(splitting_spark):
    keys = ["hot"] * 30 + ["a", "a", "b", None]
    left = create_df(
        splitting_spark,
        "key string, x bigint",
        [(k, n % 9) for n, k in enumerate(keys)],
    )
    right = create_df(
        splitting_spark, "key string, y bigint", [(k, 1) for k in [*keys[20:], "c"]]
    )
    expected = in_order(left.join(right, "key"))
    numbered_rows = in_order(join_with_row_ids(left, right, ["key"], "pair", start=5))
    assert [row[0] for row in numbered_rows] == list(range(5, 5 + len(expected)))
    assert in_order([row[1:] for row in numbered_rows]) == expected
    assert in_order(many_to_many_join(left, right, ["key"])) == expected


def test_geo_location_distributes_hot_key_without_materializing_pairs(
    spark, largest_intermediate
):
    feed = create_feed_df(spark, 2000, agrid20="'c'", geocity="'Reno'")
    partition_sizes = count_rows_per_partition(
        entities.geo_location(feed, entities.web_activity(feed)), "geo_id"
    )
    assert (
        sum(partition_sizes) == 2000**2
        and max(partition_sizes) < sum(partition_sizes) / 4
    )
    # Only the two join inputs are materialized, never the joined pairs.
    assert largest_intermediate() == 2 * 2000


@pytest.mark.parametrize("visitors", [1, 1000])
def test_shared_email_fans_out_only_in_fact_rows(
    spark, warehouse, largest_intermediate, visitors
):
    feed = create_feed_df(
        spark,
        1000,
        agrid20="id",
        first_name="id",
        email="'none@x.example'",
        domain="'x.example'",
        pagelevelcategory1="'news'",
        geocity=f"IF(id < {visitors}, 'Ely', NULL)",
        geopostalcode="1",
    )
    builds.normalize_feed(feed, warehouse)
    tables = {name: warehouse.read(name) for name in warehouse.tables()}
    partition_sizes = count_rows_per_partition(
        builds.build_traced_fact(tables, warehouse), "fact_id"
    )
    assert sum(partition_sizes) == 1000 * visitors and max(partition_sizes) < 250_000

    table_names = (*builds.FACT_INPUTS, "dim_consumer", "dim_geography")
    total = (
        rollups.star_rollup(*map(warehouse.read, table_names))
        .where("level = 0")
        .first()
    )
    assert (total.fact_rows, total.profiles, total.places) == (1000 * visitors, 1000, 1)
    assert largest_intermediate() <= 1000


def test_overlap_pair_counting_is_distributed_for_skewed_members(spark, monkeypatch):
    memberships = materialize(
        spark.range(6000).selectExpr("id % 3 AS member", "id DIV 3 AS set")
    )
    original_group_by = type(memberships).groupBy
    partition_sizes = Counter()

    def spy_group_by(df, *keys):
        if "set_b" in df.columns:
            partition_sizes.update(
                dict(tuples(original_group_by(df, spark_partition_id()).count()))
            )
        return original_group_by(df, *keys)

    monkeypatch.setattr(type(memberships), "groupBy", spy_group_by)
    find_overlapping_sets(memberships, min_shared=3, sets_per_tile=340)
    assert (
        partition_sizes.total() == 2000 * 1999 // 2
        and max(partition_sizes.values()) < partition_sizes.total() / 4
    )


def test_hot_key_detection_runs_once_per_table_per_build(splitting_spark):
    df = materialize(splitting_spark.range(3000).selectExpr("id % 2 AS key", "id"))
    sc = splitting_spark.sparkContext
    with shared_profiles():
        HotKeys.of(df, "key")
        sc.setJobGroup("second search", "")
        HotKeys.of(df.select("key"), "key")
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert sc.statusTracker().getJobIdsForGroup("second search") == []


@pytest.mark.parametrize(
    ("key", "is_hot"), [("id DIV 3", False), ("least(id, 1500)", True)]
)
def test_window_computes_slice_boundaries_only_if_source_has_hot_key(
    splitting_spark, key, is_hot
):
    source_df = materialize(
        splitting_spark.range(3000).selectExpr(f"{key} AS key", "id")
    )
    df = source_df.where("id % 2 = 0")
    sc = splitting_spark.sparkContext
    with shared_profiles():
        HotKeys.of(source_df, "key")
        sc.setJobGroup(key, "")
        numbered_df = apply_group_scans(
            df, ["key"], ["id"], skewed_like=source_df, n=row_number()
        )
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert bool(sc.statusTracker().getJobIdsForGroup(key)) == is_hot
    expected_df = df.selectExpr("*", "row_number() OVER (PARTITION BY key ORDER BY id)")
    assert in_order(numbered_df) == in_order(expected_df)


def test_geo_location_with_low_fan_out_materializes_only_joined_pairs(
    spark, largest_intermediate
):
    feed = create_feed_df(spark, 100_000, agrid20="greatest(id, 1)", geocity="id")
    locations = entities.geo_location(feed, entities.web_activity(feed))
    assert (
        sum(count_rows_per_partition(locations, "geo_id"))
        == largest_intermediate()
        == 100_002
    )
    cross_matches = locations.where("activity_id <> geo_city + 1").select(
        "activity_id", "geo_city"
    )
    assert in_order(cross_matches) == [(1, "1"), (2, "0")]


def test_address_dates_are_parsed_after_deduplication(spark):
    addresses = entities.extract_addresses(
        create_feed_df(spark, 10, agrid20="id % 2", load_date="'2024-03-05'")
    )
    assert (
        addresses._jdf.queryExecution().optimizedPlan().toString().count("Aggregate [")
        == 2
    )
    load_dates = addresses.selectExpr("agrid20", "string(load_date)")
    assert in_order(load_dates) == [("0", "2024-03-05"), ("1", "2024-03-05")]
