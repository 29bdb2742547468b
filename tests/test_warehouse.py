"""Tests for warehouse commits, appends, upserts and scratch directories."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col

from tests.compare import in_order
from tests.made_up import create_df
from visitmart.schema import DIM_SOURCE
from visitmart.session import run_concurrently
from visitmart.sources.files import Folder
from visitmart.sources.scratch import materialize, scratch_scope, get_scratch_root
from visitmart.sources.updates import TOMBSTONE_COLUMN
from visitmart.sources.warehouse import LoadId, Warehouse


def test_replace_preserves_snapshot_for_existing_readers(spark, warehouse):
    original = warehouse.replace("numbers", spark.range(3))
    warehouse.replace("numbers", original.where("id > 0"))
    assert original.count() == 3
    assert in_order(Warehouse(spark, warehouse.root).read("numbers")) == [(1,), (2,)]
    (superseded_path,) = warehouse.superseded_folders()
    assert spark.read.parquet(superseded_path).count() == 3


def test_failed_write_is_not_committed(spark, warehouse):
    warehouse.replace("numbers", spark.range(3))
    failing_batch = spark.range(0, 100, 1, 4).where(
        assert_true(col("id") < 99).isNull()
    )
    with pytest.raises(PySparkException):
        warehouse.append("numbers", failing_batch, LoadId("monday"))
    assert warehouse.read("numbers").count() == 3
    assert not warehouse.has_applied("numbers", LoadId("monday"))


def test_load_is_idempotent_across_warehouse_instances(spark, warehouse):
    other_warehouse = Warehouse(spark, warehouse.root)
    warehouse.append("numbers", spark.range(3), LoadId("stream", 0))
    other_warehouse.append("numbers", spark.range(3), LoadId("stream", 0))
    other_warehouse.append("numbers", spark.range(2), LoadId("stream", 1))
    assert warehouse.read("numbers").count() == 5


def test_rebuild_resets_applied_loads_and_retry_preserves_them(spark, warehouse):
    for run_id in ("monday", "tuesday"):
        draft = warehouse.draft(run_id)
        draft.replace("numbers", spark.range(10))
        warehouse.publish(draft)
        warehouse.append("numbers", spark.range(3), LoadId("late rows"))
        warehouse.publish(warehouse.draft(run_id))
        assert warehouse.read("numbers").count() == 13


def test_raises_on_schema_mismatch_or_missing_table(spark, warehouse):
    warehouse.append("numbers", spark.range(3))
    with pytest.raises(ValueError, match="Cannot append"):
        warehouse.append("numbers", spark.range(3).selectExpr("string(id) AS id"))
    with pytest.raises(LookupError, match="No table"):
        warehouse.read("letters")


def test_commit_file_is_never_overwritten(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.add_text("1.json", "é")
    with pytest.raises(FileExistsError):
        folder.add_text("1.json", "other")
    assert folder.read_text("1.json") == "é"


def test_compaction_preserves_upserts(spark, warehouse, monkeypatch):
    monkeypatch.setattr("visitmart.sources.warehouse.COMPACT_AFTER", 2)
    warehouse.create("state", "key string, value bigint", key=["key"])
    updates = [
        [("a", 1, False), (None, 1, False), ("b", 1, False)],
        [("a", None, False), ("b", None, True)],
        [(None, 3, False), ("c", 3, False)],
        [("b", 4, False), ("c", 4, True)],
    ]
    expected_state = {}
    for batch_id, rows in enumerate(updates):
        changes = create_df(
            spark, f"key string, value bigint, {TOMBSTONE_COLUMN} boolean", rows
        )
        for attempt in (changes, changes.withColumn("value", col("value") + 50)):
            warehouse.upsert("state", attempt, LoadId("updates", batch_id))
        expected_state |= {key: (value, is_deleted) for key, value, is_deleted in rows}
        expected_rows = [
            (key, value)
            for key, (value, is_deleted) in expected_state.items()
            if not is_deleted
        ]
        warehouse.register_views()
        assert in_order(spark.table("state")) == in_order(expected_rows)
    assert len(warehouse.tables()["state"].folders) == 2


def test_scratch_scope_cleans_up_only_its_own_directories(spark):
    scratch_root = Path(get_scratch_root(spark))
    unscoped_data = materialize(spark.range(3))
    initial_paths = set(scratch_root.iterdir())
    with scratch_scope():
        run_concurrently(
            spark,
            lambda: materialize(unscoped_data),
            lambda: materialize(unscoped_data),
        )
        assert len(set(scratch_root.iterdir()) - initial_paths) == 2
    assert set(scratch_root.iterdir()) == initial_paths
    assert unscoped_data.count() == 3


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(sparkContext=spark_context, conf={}))
