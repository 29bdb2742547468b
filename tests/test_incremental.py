"""Test idempotency: rerunning a completed or interrupted update matches a single clean run."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from tests.compare import in_order
from visitmart.analytics import audiences
from visitmart.operators.keys import surrogate_keys
from visitmart.plans import star


def stop(*_args, **_kwargs):
    raise InterruptedError


def test_export_overwrites_previous_output_for_all_readers(spark, tmp_path):
    for num_rows, num_files in ((5, 3), (1, 1), (0, 1), (4, 4)):
        exported_df = audiences.export_audience(
            spark.range(0, num_rows, 1, num_files), str(tmp_path)
        )
        for actual in (
            exported_df,
            spark.read.parquet(str(tmp_path)),
            pq.read_table(tmp_path),
        ):
            assert in_order(actual) == [(row_id,) for row_id in range(num_rows)]
        assert (
            sum(pq.read_metadata(file).num_rows for file in tmp_path.rglob("*.parquet"))
            == num_rows
        )


def test_export_rejects_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    with pytest.raises(FileExistsError):
        audiences.export_audience(spark.range(1), str(tmp_path))
    assert [file.name for file in tmp_path.iterdir()] == ["notes.txt"]
