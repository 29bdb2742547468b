"""Many-to-many joins that size their tasks by output row count rather than input size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when, xxhash64

from visitmart.operators.keys import (
    assign_keys,
    compute_bucket_offsets,
    with_owner_bucket,
)
from visitmart.operators.skew import HotKeys
from visitmart.sources.scratch import materialize

# Fan-out is negligible if a join outputs no more rows than it reads and no key produces more than
# this many pairs. Both conditions are estimated from a sample of each side.
_PAIRS_PER_KEY_THRESHOLD = 1_000_000
_SAMPLE_FRACTION = 1 / 32
_SAMPLE_SEED = 7


def _union_join_sides(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Union both sides with 0/1 flags ``_left`` and ``_right``, dropping rows with a null key."""
    union_df = left.selectExpr("*", "1 AS _left", "0 AS _right").unionByName(
        right.selectExpr("*", "0 AS _left", "1 AS _right"), allowMissingColumns=True
    )
    return union_df.dropna(subset=join_keys)


def many_to_many_join(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Inner-join two DataFrames of distinct rows on ``join_keys``. Both are read twice."""
    grouped = _union_join_sides(left, right, join_keys).groupBy(*join_keys)
    key_counts = grouped.agg(
        F.sum("_left").alias("_lefts"), F.sum("_right").alias("_rights")
    )
    return HotKeys.by_output(
        key_counts, join_keys, matches="_rights", copies="_lefts"
    ).join(left, right)


def _has_join_fanout(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str]
) -> bool:
    """Estimate whether the join outputs more rows than it reads, or too many for a single key."""
    keys_not_null = " AND ".join(f"`{key}` IS NOT NULL" for key in join_keys)
    key_hash = when(expr(keys_not_null), xxhash64(*join_keys)).alias("key")
    left_sample = left.sample(_SAMPLE_FRACTION, _SAMPLE_SEED).select(
        key_hash, lit(True).alias("is_left")
    )
    right_sample = right.sample(_SAMPLE_FRACTION, -_SAMPLE_SEED << 32).select(
        key_hash, lit(False)
    )
    key_counts = (
        left_sample.union(right_sample)
        .groupBy("key")
        .agg(
            expr("count(*) AS size"),
            expr(
                "count_if(is_left AND key IS NOT NULL) * count_if(NOT is_left) AS pairs"
            ),
        )
    )
    num_rows, num_pairs, max_pairs = key_counts.selectExpr(
        "sum(size)", "sum(pairs)", "max(pairs)"
    ).first()
    if not num_pairs:
        return False
    return (
        num_pairs > num_rows * _SAMPLE_FRACTION
        or max_pairs > _PAIRS_PER_KEY_THRESHOLD * _SAMPLE_FRACTION**2
    )


def join_with_row_ids(
    left: DataFrame,
    right: DataFrame,
    join_keys: Sequence[str],
    id_col: str,
    start: int = 1,
    keep_keys: bool = True,
) -> DataFrame:
    """Inner-join on ``join_keys`` and add consecutive row IDs from ``start`` as ``id_col``.

    To keep the IDs stable, either the output or the inputs are materialized, whichever is smaller.
    Materializing the output avoids a second shuffle of both sides, and uses less storage with
    ``keep_keys=False``.
    """
    drop_cols = () if keep_keys else join_keys
    if _has_join_fanout(left, right, join_keys):
        return _join_with_preallocated_ids(left, right, join_keys, id_col, start).drop(
            *drop_cols
        )
    return assign_keys(
        left.join(right, list(join_keys)).drop(*drop_cols), id_col, start
    )


def _join_with_preallocated_ids(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str], id_col: str, start: int
) -> DataFrame:
    """Implement ``join_with_row_ids`` for a join with fan-out.

    IDs are allocated before the join: each left row reserves a range with one ID per match, and
    each right row gets an offset within that range. The result can then be written directly to
    disk. One task numbers a key's k input rows, while many tasks produce its k * k pairs.
    """
    bucket_window = Window.partitionBy("_bucket").orderBy(*join_keys)
    key_window = bucket_window.rangeBetween(Window.currentRow, Window.currentRow)
    running_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    match_count = col("_matches")
    range_size = expr("_left * _matches")
    # A key's right rows are numbered consecutively, so the modulo gives each a unique offset.
    offset_in_range = F.sum("_right").over(running_window) % match_count
    id_offset = when(
        range_size > 0, F.sum(range_size).over(running_window) - range_size
    ).otherwise(offset_in_range)
    allocated_df = materialize(
        with_owner_bucket(_union_join_sides(left, right, join_keys), *join_keys)
        .withColumn("_matches", F.sum("_right").over(key_window))
        .where(match_count > 0)
        .withColumn("_place", id_offset)
    )
    left_ranges = allocated_df.where("_left = 1")
    bucket_offsets, total = compute_bucket_offsets(left_ranges, "_matches")
    joined_df = HotKeys.by_output(
        left_ranges, join_keys, "_matches", at_most=total
    ).join(
        left_ranges.join(bucket_offsets, "_bucket").selectExpr(
            *left.columns, "_before + _place AS _first"
        ),
        allocated_df.where("_right = 1").select(*right.columns, "_place"),
    )
    return joined_df.selectExpr(
        f"{start} + _first + _place AS {id_col}", "* EXCEPT (_first, _place)"
    )
