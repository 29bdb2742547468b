"""Test sliced windows, salted joins and key generation against reference implementations."""

from __future__ import annotations

import random
from collections import Counter
from itertools import accumulate, groupby

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col, expr, spark_partition_id

from tests.compare import in_order, tuples
from tests.made_up import create_df
from visitmart.operators import ordered
from visitmart.operators.keys import assign_keys, surrogate_keys
from visitmart.operators.skew import HotKeys, salted_join
from visitmart.sources.scratch import materialize


def generate_skewed_rows(num_rows: int = 3000) -> list[tuple]:
    rng = random.Random(5)
    keys = ["hot"] * 6 + [None] * 3 + list("abcdefghi")
    values = [None] * 60 + [1, 2]
    return [
        (rng.choice(keys), rng.choice([None, *range(40)]), row_id, rng.choice(values))
        for row_id in range(num_rows)
    ]


@pytest.fixture(params=["whole", "sliced"])
def session(request, spark, splitting_spark):
    return spark if request.param == "whole" else splitting_spark


@pytest.fixture
def spread_out(splitting_spark):
    """Yield ``splitting_spark`` with many shuffle partitions and AQE sizes scaled to small inputs."""
    overrides = {
        "spark.sql.shuffle.partitions": "24",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    }
    original_conf = {name: splitting_spark.conf.get(name) for name in overrides}
    for name, value in overrides.items():
        splitting_spark.conf.set(name, value)
    yield splitting_spark
    for name, value in original_conf.items():
        splitting_spark.conf.set(name, value)


def max_partition_share(df) -> float:
    partition_sizes = Counter(
        df.withColumn("task", spark_partition_id()).toArrow()["task"].to_pylist()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def test_group_scans_match_sequential_reference(session):
    rows = generate_skewed_rows()
    scanned_df = ordered.apply_group_scans(
        create_df(session, "key string, time bigint, id bigint, value bigint", rows),
        ["key"],
        ["time", "id"],
        nth=ordered.row_number(),
        total=ordered.running_sum(col("id")),
        before=ordered.lag_row("value"),
        after=ordered.lead_row("id"),
        latest=ordered.last_non_null(col("value")),
    )
    expected = []
    for _, members in groupby(in_order(rows), key=lambda row: row[0]):
        group = list(members)
        columns = (
            range(1, len(group) + 1),
            accumulate(row[2] for row in group),
            [None] + [{"value": row[3]} for row in group[:-1]],
            [{"id": row[2]} for row in group[1:]] + [None],
            accumulate((row[3] for row in group), lambda acc, value: value or acc),
        )
        expected += [
            row + tuple(scan_values)
            for row, *scan_values in zip(group, *columns, strict=True)
        ]
    assert in_order(scanned_df) == expected


def test_scans_can_be_chained_across_filter_that_empties_slices(session):
    rows = generate_skewed_rows()
    df = create_df(session, "key string, time bigint, id bigint, value bigint", rows)
    scanned_df = (
        ordered.OrderedGroups.of(df, ["key"], ["id"])
        .scan(nth=ordered.row_number())
        .where("nth % 200 = 1")
        .scan(before=ordered.lag_row("nth"))
        .rows()
    )
    expected = [
        (key, row_num, row_num - 200 if row_num > 1 else None)
        for key, size in Counter(row[0] for row in rows).items()
        for row_num in range(1, size + 1, 200)
    ]
    assert in_order(
        scanned_df.select("key", "nth", col("before.nth").alias("b"))
    ) == in_order(expected)


def test_asof_join_selects_effective_version(session):
    visits = [
        ("a", 4, 1),
        ("a", 5, 2),
        ("a", 9, 3),
        ("a", None, 4),
        ("b", 9, 5),
        (None, 9, 6),
    ]
    versions = [
        ("a", 5, 1),
        ("a", 5, 2),
        ("a", 8, 0),
        ("a", None, 7),
        (None, 1, 8),
        ("c", 1, 9),
    ]
    joined_df = ordered.asof_join(
        create_df(session, "key string, time bigint, visit bigint", visits),
        create_df(session, "key string, since bigint, version bigint", versions),
        "key",
        "time",
        "since",
        tie_break="version",
    )
    version_by_visit = dict(tuples(joined_df.select("visit", "version")))
    assert version_by_visit == {1: None, 2: 2, 3: 0, 4: None, 5: None, 6: None}


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(splitting_spark, how):
    df = create_df(
        splitting_spark,
        "key string, time bigint, id bigint, value bigint",
        generate_skewed_rows(),
    )
    lookup_rows = [("hot", 1), ("hot", 1), ("a", 2), (None, 3), ("unused", 4)]
    lookup_df = create_df(splitting_spark, "key string, found bigint", lookup_rows)
    expected_df = df.join(lookup_df, "key", how)
    assert in_order(salted_join(df, lookup_df, "key", how)) == in_order(expected_df)


def test_salted_join_rejects_full_outer_join(spark):
    with pytest.raises(ValueError, match="copied lookup rows"):
        salted_join(spark.range(1), spark.range(1), "id", "full")


def test_salted_join_rejects_mismatched_key_types(splitting_spark):
    df = splitting_spark.range(500).selectExpr("1L AS key", "id")
    with pytest.raises(TypeError, match="one type"):
        salted_join(df, df.selectExpr("int(id) AS key"), "key")


def test_hot_key_is_split_across_partitions(spread_out):
    df = spread_out.range(120_000).selectExpr(
        "IF(id % 3 = 0, -1, id % 5000) AS key", "id"
    )
    lookup_df = df.groupBy("key").count()
    ranked_df = ordered.apply_group_scans(df, ["key"], ["id"], nth=ordered.row_number())
    assert max_partition_share(df.join(lookup_df, "key")) > 1 / 3
    assert max_partition_share(salted_join(df, lookup_df, "key")) < 0.1
    assert max_partition_share(ranked_df) < 0.1


def test_surrogate_keys_split_duplicate_rows_across_partitions(spread_out):
    df = spread_out.range(0, 120_000, 1, 24).selectExpr(
        "IF(id % 3 = 0, -1, id) AS value"
    )
    sorted_files = surrogate_keys(df, "key").inputFiles()
    assert (
        max(pq.read_metadata(path).num_rows for path in sorted_files) / 120_000 < 0.12
    )


def test_fan_out_join_is_balanced_by_output_size(spread_out):
    df = spread_out.range(20_000).selectExpr("IF(id < 100, -1, id) AS key", "id")
    df = df.withColumn("size", expr("IF(key = -1, 1000, 1)"))
    lookup_df = spread_out.range(-1000, 20_000).selectExpr("greatest(id, -1) AS key")
    joined_df = HotKeys.by_output(df, "key", "size").join(df, lookup_df)
    assert joined_df.count() == 119_900
    assert max_partition_share(joined_df) < 0.15


def test_assigned_keys_have_no_gaps_across_files(session):
    keyed_rows = tuples(
        assign_keys(session.range(0, 1000, 1, 7).where("id % 9 > 0"), "key", start=-3)
    )
    assert sorted(key for key, _ in keyed_rows) == list(range(-3, 885))
    assert len({value for _, value in keyed_rows}) == 888


@pytest.mark.parametrize("number", [assign_keys, surrogate_keys])
def test_keys_are_stable_when_task_retries_reorder_rows(spark, number):
    def reorder_and_fail_first_attempt(batches):
        for batch in batches:
            yield batch.take(random.sample(range(batch.num_rows), batch.num_rows))
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError

    keyed_df = number(
        spark.range(0, 900, 1, 3).mapInArrow(reorder_and_fail_first_attempt, "id long"),
        "key",
    )
    keys, values = zip(*in_order(keyed_df), strict=True)
    assert keys == tuple(range(1, 901)) and sorted(values) == list(range(900))
    assert in_order(keyed_df.select("*")) == list(zip(keys, values, strict=True))


@pytest.mark.parametrize("files", [1, 2])
def test_assign_keys_by_file_position_rejects_filtered_table(spark, files):
    materialized_df = materialize(spark.range(0, 100, 1, files))
    with pytest.raises(ValueError, match="every row"):
        assign_keys(materialized_df.where("id % 2 = 0"), "key", stored=True)


@pytest.mark.parametrize("files", [1, 5])
def test_surrogate_keys_are_independent_of_partitioning(spread_out, files):
    rows = [(key, time) for key, time, _, _ in generate_skewed_rows(900)]
    df = create_df(spread_out, "name string, time bigint", rows).repartition(files)
    expected = [(row_id, *row) for row_id, row in enumerate(in_order(rows), start=10)]
    assert in_order(surrogate_keys(df, "key", start=10)) == expected
