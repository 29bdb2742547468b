"""Generate consecutive integer surrogate keys without a single-partition shuffle.

A row's key is derived from its position in stored Parquet files. Unlike its position in a
partition, this is stable across jobs and task retries.
"""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
    xxhash64,
)

from visitmart.functions.ordering import nulls_last
from visitmart.operators.skew import get_shuffle_partitions
from visitmart.sources.scratch import ZSTD_WRITE_OPTIONS, materialize

# File offsets (two numbers per file) are broadcast up to this many files, then shuffle-joined.
_MAX_BROADCAST_FILES = 2_000_000

# Key range sizes are summed per hash bucket of their owner, and the totals are broadcast. Use this
# many buckets, or one per shuffle partition if that is more.
_MIN_OWNER_BUCKETS = 4096


def assign_keys(
    rows: DataFrame, name: str, start: int = 1, stored: bool = False
) -> DataFrame:
    """Assign consecutive keys from ``start`` in arbitrary order, without shuffling the rows.

    ``stored=True`` skips the materialization that makes row positions stable. Use it only when
    ``rows`` is an unfiltered Parquet table or a projection of one.
    """
    indexed_df = _with_position(
        rows if stored else materialize(rows, **ZSTD_WRITE_OPTIONS), file_order=lit(0)
    )
    return indexed_df.select((col("_position") + start).alias(name), *rows.columns)


def surrogate_keys(rows: DataFrame, name: str, start: int = 1) -> DataFrame:
    """Assign consecutive keys from ``start``, ordered by all columns ascending with nulls last.

    This requires a sort, but the result does not depend on the input's physical layout.
    """
    # Break ties by source partition so that even a huge group of duplicates is split across tasks.
    sorted_df = rows.withColumn("_origin", spark_partition_id()).orderBy(
        *nulls_last(*rows.columns, "_origin")
    )
    stored_df = materialize(sorted_df.withColumn("_at", monotonically_increasing_id()))
    indexed_df = _with_position(stored_df, file_order=F.min("_at"))
    return indexed_df.select((col("_position") + start).alias(name), *rows.columns)


def reserve_key_ranges(
    rows: DataFrame, owner_col: str, size_col: str, name: str
) -> tuple[DataFrame, int]:
    """Reserve a contiguous key range per ``owner_col`` value, sized by its sum of ``size_col``.

    Returns the owners, each with its range's zero-based offset in column ``name``, and the total
    number of keys. ``rows`` is read twice.
    """
    bucketed_df = with_owner_bucket(rows, owner_col)
    offsets, total = compute_bucket_offsets(bucketed_df, size_col)
    bucket_window = Window.partitionBy("_bucket").orderBy(owner_col)
    range_offset = col("_before") + F.sum("size").over(bucket_window) - col("size")
    sizes = bucketed_df.groupBy("_bucket", owner_col).agg(F.sum(size_col).alias("size"))
    return (
        sizes.join(offsets, "_bucket").select(owner_col, range_offset.alias(name)),
        total,
    )


def with_owner_bucket(rows: DataFrame, *owner_cols: str) -> DataFrame:
    """Add ``_bucket``, the hash bucket of ``owner_cols``."""
    num_buckets = max(_MIN_OWNER_BUCKETS, get_shuffle_partitions(rows))
    return rows.withColumn("_bucket", pmod(xxhash64(*owner_cols), lit(num_buckets)))


def compute_bucket_offsets(rows: DataFrame, size_col: str) -> tuple[DataFrame, int]:
    """Return each ``_bucket``'s offset ``_before`` (prefix sum of ``size_col``) and the total."""
    buckets = (
        rows.groupBy("_bucket")
        .agg(F.sum(size_col).alias("size"))
        .toArrow()
        .sort_by("_bucket")
    )
    offsets = broadcast(_compute_offsets(rows.sparkSession, buckets, "_bucket"))
    return offsets, sum(buckets["size"].to_pylist())


def _compute_offsets(spark: SparkSession, sizes: pa.Table, key_col: str) -> DataFrame:
    """Return ``key_col`` and ``_before``, the exclusive prefix sum of ``size``."""
    offsets = pc.subtract(pc.cumulative_sum(sizes["size"]), sizes["size"])
    return spark.createDataFrame(
        pa.table({key_col: sizes[key_col], "_before": offsets})
    )


def _is_one_whole_file(stored: DataFrame) -> bool:
    """Return whether the plan is an unfiltered projection of a single file."""
    plan = stored.select(lit(1))._jdf.queryExecution().optimizedPlan()
    is_scan = (
        plan.nodeName() == "Project" and plan.child().nodeName() == "LogicalRelation"
    )
    return is_scan and len(stored.inputFiles()) == 1


def _with_position(stored: DataFrame, file_order: Column) -> DataFrame:
    """Add a zero-based ``_position``, ordering files by the ``file_order`` aggregate, then name."""
    indexed_df = stored.withColumn("_position", col("_metadata.row_index"))
    if _is_one_whole_file(stored):
        return indexed_df

    indexed_df = indexed_df.withColumn("_file", xxhash64("_metadata.file_path"))
    file_stats_df = indexed_df.groupBy("_file", "_metadata.file_name").agg(
        count("*").alias("size"),
        file_order.alias("order"),
        expr("count(*) = max(_position) + 1 AS whole"),
    )
    # Collects one small row per file, which is less than the file listing Spark already holds.
    file_stats = file_stats_df.toArrow()
    if not pc.all(file_stats["whole"], min_count=0).as_py():
        raise ValueError("Keys by file position need every row of the stored files")
    if pc.count_distinct(file_stats["_file"]).as_py() < file_stats.num_rows:
        raise ValueError("The paths of two stored files have the same hash")

    file_stats = file_stats.sort_by(
        [(column, "ascending") for column in ("order", "file_name", "_file")]
    )
    offsets = _compute_offsets(stored.sparkSession, file_stats, "_file")
    if file_stats.num_rows <= _MAX_BROADCAST_FILES:
        offsets = broadcast(offsets)
    return indexed_df.join(offsets, "_file").withColumn(
        "_position", expr("_before + _position")
    )
