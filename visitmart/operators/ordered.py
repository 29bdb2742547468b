"""Skew-tolerant window functions.

A regular window sends each group to a single task. Here, hot groups are range-partitioned into
slices by sort key. The window runs within each slice, and the result is combined with a carry-over
from the other slices: their total, or their last or first value. Other groups form a single slice
and need no carry-over, so the rows are still shuffled only once.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    expr,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    sort_array,
    struct,
    when,
    xxhash64,
)

from visitmart.functions.ordering import nulls_last, sort_key
from visitmart.operators.skew import HotKeys, sample_groups, plan_slicing


class Scan(NamedTuple):
    """A window function decomposed so that it can be computed per slice.

    ``within`` evaluates the function over a slice's ordered rows. ``summary`` aggregates a slice,
    given each row's sort key. ``handed_on`` computes a slice's carry-over from the ordered
    summaries of its group, and ``combine`` merges that with the result of ``within``.
    """

    within: Callable[[WindowSpec], Column]
    summary: Callable[[Column], Column]
    handed_on: Callable[[str, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def _cumulative_frame(window: WindowSpec, offset: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, offset)


def running_sum(value: Column) -> Scan:
    """Compute the cumulative sum of a non-null ``value``, including the current row."""
    return Scan(
        lambda window: F.sum(value).over(_cumulative_frame(window, 0)),
        lambda key: F.sum(value),
        lambda summary, window: F.sum(summary).over(_cumulative_frame(window, -1)),
        lambda local_sum, carry: coalesce(local_sum + carry, local_sum),
    )


def row_number() -> Scan:
    """Compute the one-based row number as a 64-bit integer."""
    return running_sum(lit(1))._replace(
        within=lambda window: F.row_number().over(window).cast("long")
    )


def lag_row(*columns: str) -> Scan:
    """Get the previous row's ``columns`` as a struct, or null for a group's first row."""
    value = struct(*columns)
    return Scan(
        lambda window: lag(value).over(window),
        lambda key: max_by(value, key),
        lambda summary, window: lag(summary).over(window),
        coalesce,
    )


def lead_row(*columns: str) -> Scan:
    """Get the next row's ``columns`` as a struct, or null for a group's last row."""
    value = struct(*columns)
    return Scan(
        lambda window: lead(value).over(window),
        lambda key: min_by(value, key),
        lambda summary, window: lead(summary).over(window),
        coalesce,
    )


def last_non_null(value: Column) -> Scan:
    """Forward-fill ``value`` with the last non-null value up to and including the current row."""
    return Scan(
        lambda window: last(value, ignorenulls=True).over(_cumulative_frame(window, 0)),
        lambda key: max_by(value, when(value.isNotNull(), key)),
        lambda summary, window: last(summary, ignorenulls=True).over(
            _cumulative_frame(window, -1)
        ),
        coalesce,
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Grouped, ordered rows. Chained scans share one shuffle and can use earlier scans' columns."""

    _rows: DataFrame
    _by: Sequence[str]
    _order: Sequence[str]

    @classmethod
    def of(
        cls, df: DataFrame, partition_by: Sequence[str], order_by: Sequence[str]
    ) -> OrderedGroups:
        """Group ``df`` by ``partition_by`` and sort by ``order_by`` ascending, nulls last.

        Rows that tie on ``order_by`` stay in one slice, so it should end with a tie-breaker
        column. ``df`` is read more than once: pass a stored table, a filter or projection of one,
        or a materialized result.
        """
        return cls(
            _slice_hot_groups(df, partition_by, order_by), partition_by, order_by
        )

    def scan(self, **scans: Scan) -> OrderedGroups:
        """Add a column per scan."""
        df, partition_by = self._rows, self._by
        is_sliced = "_slice" in df.columns
        # Partitioning by _hot lets a later scan's summary run this window on hot groups only.
        window_keys = [*partition_by, "_hot", "_slice"] if is_sliced else partition_by
        slice_window = Window.partitionBy(*window_keys).orderBy(
            *nulls_last(*self._order)
        )
        scanned_df = df.withColumns(
            {name: scan.within(slice_window) for name, scan in scans.items()}
        )
        if not is_sliced:
            return replace(self, _rows=scanned_df)

        slice_id = struct(*partition_by, "_slice").alias("_slice_id")
        group_window = Window.partitionBy(*partition_by).orderBy("_slice")
        key = sort_key(*self._order)
        summaries = [scan.summary(key).alias(name) for name, scan in scans.items()]
        carry_cols = [
            scan.handed_on(name, group_window).alias(name)
            for name, scan in scans.items()
        ]
        carry_df = (
            df.where("_hot")
            .groupBy(*partition_by, "_slice")
            .agg(*summaries)
            .select(slice_id, struct(*carry_cols).alias("_handed_on"))
        )
        combined_cols = [
            scan.combine(col(name), col("_handed_on")[name]).alias(name)
            for name, scan in scans.items()
        ]
        # The broadcast has one row per hot group slice, so at most two per slice boundary.
        joined_df = scanned_df.select("*", slice_id).join(
            broadcast(carry_df), "_slice_id", "left"
        )
        return replace(self, _rows=joined_df.select(*df.columns, *combined_cols))

    def where(self, condition: Column | str) -> OrderedGroups:
        """Filter the rows for subsequent scans."""
        return replace(self, _rows=self._rows.where(condition))

    def rows(self) -> DataFrame:
        return self._rows.drop("_hot", "_slice")


def apply_group_scans(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[str],
    skewed_like: DataFrame | None = None,
    **scans: Scan,
) -> DataFrame:
    """Add a column per scan to ``df``; see ``OrderedGroups.of`` for the arguments.

    Skew detection on ``df`` is skipped if its source table, ``skewed_like``, has no hot groups.
    """
    skip_slicing = (
        skewed_like is not None and not HotKeys.of(skewed_like, partition_by).any
    )
    groups = (
        OrderedGroups(df, partition_by, order_by)
        if skip_slicing
        else OrderedGroups.of(df, partition_by, order_by)
    )
    return groups.scan(**scans).rows()


def _slice_hot_groups(
    df: DataFrame, partition_by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """If any group is hot, add a ``_hot`` flag and a ``_slice`` index that follows sort order."""
    slicing = plan_slicing(df)
    if slicing is None:
        return df
    # The result is correct for any boundaries, so groups with colliding hashes can share them.
    keyed_df = df.withColumns(
        {"_group": xxhash64(*partition_by), "_key": sort_key(*order_by)}
    )
    sample_df, samples_per_slice = sample_groups(
        keyed_df.select("_group", "_key"), slicing.rows
    )
    row_num = F.row_number().over(Window.partitionBy("_group").orderBy("_key"))
    bounds_df = (
        sample_df.withColumn("nth", row_num)
        .where(col("nth") % samples_per_slice == 0)
        .groupBy("_group")
        .agg(sort_array(collect_set("_key")).alias("_cuts"))
    )
    # There are about ``slicing.count`` boundaries in total. Collecting them freezes them, so a
    # row's slice depends only on its values and is stable across passes and retries.
    collected_bounds = bounds_df.toArrow()
    if collected_bounds.num_rows == 0:
        return df
    max_bounds = pc.max(pc.list_value_length(collected_bounds["_cuts"])).as_py()
    bounds_df = df.sparkSession.createDataFrame(collected_bounds, bounds_df.schema)

    # Binary search for the number of boundaries below the row's key, one projection per step.
    sliced_df = keyed_df.join(broadcast(bounds_df), "_group", "left").withColumn(
        "_slice", lit(0)
    )
    for bit in reversed(range(max_bounds.bit_length())):
        step_expr = (
            f"_slice + IF(get(_cuts, _slice + {2**bit - 1}) < _key, {2**bit}, 0)"
        )
        sliced_df = sliced_df.withColumn("_slice", expr(step_expr))
    return sliced_df.select(
        *df.columns, "_slice", col("_cuts").isNotNull().alias("_hot")
    )


def asof_join(
    df: DataFrame,
    versions: DataFrame,
    join_key: str,
    time_col: str,
    valid_from_col: str,
    tie_break: str,
) -> DataFrame:
    """Join each row to the version of its ``join_key`` that was effective at ``time_col``.

    The match is the version with the latest ``valid_from_col`` at or before ``time_col``, with ties
    resolved by the greatest ``tie_break``. Unmatched rows get nulls. The inputs are unioned into
    one timeline per key, so the cost scales with the sum of their sizes rather than the product.
    """
    version_cols = [column for column in versions.columns if column != join_key]
    changes_df = versions.dropna(subset=[join_key, valid_from_col]).select(
        join_key,
        col(valid_from_col).alias("_time"),
        lit(0).alias("_side"),
        col(tie_break).alias("_tie"),
        struct(*version_cols).alias("_version"),
    )
    events_df = df.withColumns(
        {"_time": col(time_col), "_side": lit(1), "_row": xxhash64(*df.columns)}
    )
    timeline = apply_group_scans(
        events_df.unionByName(changes_df, allowMissingColumns=True),
        [join_key],
        ["_time", "_side", "_tie", "_row"],
        _in_force=last_non_null(col("_version")),
    )
    effective_version = when(col(time_col).isNotNull(), col("_in_force"))
    return timeline.where("_side = 1").select(
        *df.columns,
        *(effective_version[column].alias(column) for column in version_cols),
    )
