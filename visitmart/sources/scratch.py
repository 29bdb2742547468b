"""Materialize intermediate results to shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from visitmart.sources.files import ScratchFolder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Writer options for large tables of ids and ranks, which the default codec compresses poorly.
ZSTD_WRITE_OPTIONS = {"compression": "zstd"}

_scoped_folders: ContextVar[list[ScratchFolder] | None] = ContextVar(
    "made_in_scope", default=None
)
_folder_by_df: WeakKeyDictionary[DataFrame, ScratchFolder] = WeakKeyDictionary()


def get_scratch_root(spark: SparkSession) -> str:
    """Return the shared checkpoint directory. Only local mode falls back to a temp directory."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="visitmart-"))
    return sc.getCheckpointDir()


def _create_scoped_folder(spark: SparkSession) -> ScratchFolder:
    folder = ScratchFolder(spark, get_scratch_root(spark))
    tracked_folders = _scoped_folders.get()
    if tracked_folders is not None:
        tracked_folders.append(folder)
    return folder


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique directory path under the scratch root."""
    return _create_scoped_folder(spark).path


def materialize(df: DataFrame, **options: str) -> DataFrame:
    """Write ``df`` to scratch storage and return a DataFrame backed by the written files.

    This truncates lineage like ``checkpoint()``, but uses Parquet: later reads benefit from column
    pruning, counts read only footers, and joins are planned from the actual data size. ``options``
    are passed to the Parquet writer.
    """
    spark = df.sparkSession
    folder = _create_scoped_folder(spark)
    df.write.options(**options).parquet(folder.path)
    materialized_df = spark.read.schema(df.schema).parquet(folder.path)
    _folder_by_df[materialized_df] = folder
    return materialized_df


def replace_materialized(previous_df: DataFrame, df: DataFrame) -> DataFrame:
    """Materialize ``df`` and delete ``previous_df``, the last iteration's ``materialize`` output."""
    materialized_df = materialize(df)
    _folder_by_df.pop(previous_df).remove()
    return materialized_df


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Track the intermediate results created inside the block and delete them on exit."""
    tracked_folders: list[ScratchFolder] = []
    token = _scoped_folders.set(tracked_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in tracked_folders:
            folder.remove()
