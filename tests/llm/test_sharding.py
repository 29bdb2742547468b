"""Tests that k-d tree sharding balances bytes across shards, even with tied values."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
from pyspark.sql.functions import expr, lit

from tests.compare import in_order
from tests.llm.corpus import EDGE_CASE_ROWS
from visitmart.llm import queries
from visitmart.llm.sharding import assign_shards, write_shards


def sum_bytes_per_shard(rows: list, size_col: str = "size") -> Counter:
    """Return the total bytes per shard, asserting that its slots are contiguous from zero."""
    sizes, slots = Counter(), Counter()
    for row in sorted(rows, key=lambda row: row.slot):
        assert row.slot == slots[row.shard]
        slots[row.shard] += 1
        sizes[row.shard] += row[size_col] or 0
    return sizes


def test_splits_square_grid_into_quadrants(spark):
    grid = spark.range(400).selectExpr(
        "id AS doc_id", "id % 20 x", "id DIV 20 * 1000 y", "3 size"
    )
    assignments = assign_shards(grid, "size", ["x", "y"], target_bytes=300).collect()
    assert sum_bytes_per_shard(assignments) == dict.fromkeys(range(4), 300)
    assert all(
        row.shard == 2 * (row.x >= 10) + (row.y >= 10_000) for row in assignments
    )


def test_deep_tree_produces_equal_sized_shards(spark):
    df = spark.range(2100).selectExpr(
        "id AS doc_id", "id x", "id * 37 % 2100 y", "1 size"
    )
    assignments = assign_shards(df, "size", ["x", "y"], target_bytes=7).collect()
    assert sum_bytes_per_shard(assignments) == dict.fromkeys(range(300), 7)


def test_splits_skewed_group_of_identical_points_evenly(splitting_spark, monkeypatch):
    # The row count is computed with the byte total, so skew detection must not count again.
    monkeypatch.delattr("visitmart.operators.skew._row_count")
    df = splitting_spark.range(3000).selectExpr(
        "id AS doc_id",
        "IF(id < 1500, -1, id DIV 2) AS text",
        "IF(id < 1500, 0, id) x",
        "10 size",
    )
    assignments = assign_shards(df, "size", ["x"], shards=5, group="text").collect()
    assert all(
        abs(size - 6000) <= 20 for size in sum_bytes_per_shard(assignments).values()
    )
    assert len({(row.text, row.shard) for row in assignments if row.text >= 0}) == 750


def test_sample_shards_are_balanced(spark, sample_dir, sample_docs):
    rows = queries.document_shards(spark, sample_dir).collect()
    texts = {doc_id: doc["text"].encode() for doc_id, doc in sample_docs.items()}
    assert sorted(row[:4] for row in rows) == [
        (doc_id, len(text) + 8, zlib.crc32(text), "bytes")
        for doc_id, text in sorted(texts.items())
    ]
    sizes = sum_bytes_per_shard(rows)
    max_doc_size = max(row.size for row in rows)
    assert sorted(sizes) == list(range(24))
    assert all(
        abs(size - sizes.total() / 24) <= max_doc_size for size in sizes.values()
    )
    by_text = defaultdict(list)
    for row in rows:
        by_text[texts[row.doc_id]].append(row)
    small_groups = [
        group
        for group in by_text.values()
        if len(group) * group[0].size <= max_doc_size
    ]
    assert all(len({row.shard for row in group}) == 1 for group in small_groups)


def test_edge_cases_are_sharded_deterministically_and_written_in_slot_order(
    odd_docs, tmp_path
):
    dimensions = [
        "lang",
        expr("IF(doc_id = 1, double('nan'), doc_id)"),
        lit(None).cast("int"),
    ]
    first, second = (
        assign_shards(docs.drop("text"), "n_chars", dimensions, shards=2)
        for docs in (odd_docs, odd_docs.repartition(5))
    )
    assert in_order(first) == in_order(second)
    assert sorted(first.columns) == sorted({*odd_docs.columns, "slot"} - {"text"})
    assert sum_bytes_per_shard(first.collect(), "n_chars").total() == sum(
        len(r[1] or "") for r in EDGE_CASE_ROWS
    )

    write_shards(odd_docs, first, str(tmp_path / "shards"))
    written = pq.read_table(tmp_path / "shards", columns=["doc_id", "text"])
    assert in_order(written) == in_order([row[:2] for row in EDGE_CASE_ROWS])
    for file in (tmp_path / "shards").glob("shard=*/*.parquet"):
        slots = pq.read_table(file)["slot"].to_pylist()
        assert slots == sorted(slots)


def test_handles_more_shards_than_rows_and_empty_input(spark):
    df = spark.range(2).selectExpr("id AS doc_id", "5 AS size")
    assignments = assign_shards(df, "size", ["size"], shards=4).collect()
    assert list(sum_bytes_per_shard(assignments).values()) == [5, 5]
    assert assign_shards(df.limit(0), "size", ["size"], shards=4).count() == 0
