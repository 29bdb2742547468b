"""Skew joins that use salting to spread hot keys across tasks.

Adaptive query execution splits a skewed join only when both sides come directly from a shuffle.
That is not the case when one side is an aggregate, as lookups usually are, so ``salted_join`` does
not rely on it. Sampling determines which keys are salted but never affects the join result.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Hashable, Iterator, Mapping, Sequence
from concurrent.futures import Future
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, field
from typing import NamedTuple, TypeVar

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    col,
    desc,
    explode,
    expr,
    from_json,
    get,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

T = TypeVar("T")

# Inputs below this size have no key large enough to be worth splitting.
SMALL_INPUT_SETTING = "spark.visitmart.smallInputBytes"
SMALL_INPUT_BYTES = 2 * 2**20

# Hot keys are split into slices several times smaller than a shuffle partition, so that tasks
# stay a normal size even when multiple slices hash to the same partition.
_SLICES_PER_PARTITION = 8
_SAMPLE_ROWS_PER_SLICE = 32
_SAMPLE_SEED = 7

# Sizing for fan-out joins: the minimum size of an output row and the target output per task.
_MIN_ROW_BYTES = 4
_OUTPUT_ROWS_PER_TASK = 5_000_000
_MIN_TASKS_FOR_HOT_KEYS = 16
_LOOKUP_ROWS_PER_GRID_CELL = 1_000

# Number of narrow rows that one task can sort or group without spilling.
_IN_MEMORY_ROWS_PER_TASK = 1_000_000

_profile_cache: ContextVar[dict[Hashable, Future] | None] = ContextVar(
    "profiles", default=None
)


@contextmanager
def shared_profiles() -> Iterator[None]:
    """Cache row counts (per table) and hot keys (per table and key) within this context."""
    token = _profile_cache.set({})
    try:
        yield
    finally:
        _profile_cache.reset(token)


def _get_or_compute_profile(df: DataFrame, compute: Callable[[], T]) -> T:
    """Return the cached profile for ``df``'s query plan, calling ``compute`` on a cache miss."""
    cache = _profile_cache.get()
    if cache is None:
        return compute()
    new_future: Future[T] = Future()
    cached_future = cache.setdefault(
        df._jdf.queryExecution().optimizedPlan().semanticHash(), new_future
    )
    if cached_future is new_future:
        try:
            new_future.set_result(compute())
        except BaseException as error:
            new_future.set_exception(error)
    return cached_future.result()


class Slicing(NamedTuple):
    """A split of an input into ``count`` slices of ``rows`` rows. A key with more rows is hot."""

    count: int
    rows: float


def _get_small_input_bytes(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get(SMALL_INPUT_SETTING, str(SMALL_INPUT_BYTES)))


def _estimate_size_bytes(rows: DataFrame) -> int:
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def is_small(rows: DataFrame) -> bool:
    """Return whether Spark's size estimate is below the small-input threshold. Triggers no job."""
    return _estimate_size_bytes(rows) < _get_small_input_bytes(rows)


def get_shuffle_partitions(rows: DataFrame) -> int:
    conf = rows.sparkSession.conf
    aqe_partitions = conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(aqe_partitions or conf.get("spark.sql.shuffle.partitions"))


def _row_count(rows: DataFrame) -> int:
    """Count rows like ``rows.count()``, but in one job without a shuffle."""
    projected_df = rows.select(lit(1))
    return _get_or_compute_profile(
        projected_df, lambda: projected_df._jdf.queryExecution().toRdd().count()
    )


def repartition_by_row_count(
    rows: DataFrame, keys: Sequence[str], row_count: int
) -> DataFrame:
    """Repartition about ``row_count`` rows by ``keys`` so that each partition fits in memory.

    Spark sizes tasks by compressed bytes, which underestimates highly repetitive rows.
    Windows and aggregations whose keys include ``keys`` need no further shuffle.
    """
    num_tasks = max(
        get_shuffle_partitions(rows), math.ceil(row_count / _IN_MEMORY_ROWS_PER_TASK)
    )
    return rows.repartition(num_tasks, *keys)


def plan_slicing(rows: DataFrame, row_count: int | None = None) -> Slicing | None:
    """Choose the slice count and size for splitting hot keys; return ``None`` for a small input.

    The slice count scales with ``spark.sql.shuffle.partitions`` rather than data size, and bounds
    the hot key metadata that is collected or broadcast. Passing ``row_count`` saves a job.
    """
    total_rows = (
        0 if row_count == 0 or is_small(rows) else row_count or _row_count(rows)
    )
    if total_rows == 0:
        return None
    num_slices = min(
        _SLICES_PER_PARTITION * get_shuffle_partitions(rows), math.isqrt(total_rows)
    )
    return Slicing(num_slices, total_rows / num_slices)


def sample_groups(rows: DataFrame, group_size: float) -> tuple[DataFrame, int]:
    """Return a sample that detects groups of ``group_size`` rows, and their expected size in it."""
    fraction = min(1.0, _SAMPLE_ROWS_PER_SLICE / group_size)
    return rows.sample(fraction, _SAMPLE_SEED), max(2, round(fraction * group_size))


def _as_list(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def _key_hash(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(f'`{key}`' for key in keys)})"


def _lookup_by_key_hash(
    keys: Sequence[str], values_by_hash: Mapping[int, int]
) -> Column:
    """Look up each row's key hash in ``values_by_hash``, defaulting to 1.

    The mapping is embedded as a literal hash table, so neither the expression tree nor the per-row
    cost grows with its size, and no broadcast job is needed.
    """
    buckets: list[list[int]] = [[] for _ in values_by_hash]
    for hash_value in values_by_hash:
        buckets[hash_value % len(buckets)].append(hash_value)
    key_hash = expr(_key_hash(keys))

    def get_bucket(table: list[list[int]], element_type: str) -> Column:
        table_literal = from_json(
            lit(json.dumps(table)), f"array<array<{element_type}>>"
        )
        return get(table_literal, pmod(key_hash, lit(len(buckets))).cast("int"))

    bucket_values = [[1, *map(values_by_hash.get, bucket)] for bucket in buckets]
    position = array_position(get_bucket(buckets, "long"), key_hash)
    return get(get_bucket(bucket_values, "int"), position.cast("int"))


@dataclass(frozen=True)
class HotKeys:
    """Skewed join key values, detected once and reusable across joins on the same columns.

    Each hot key is joined as a grid: both sides are salted into buckets, and each pair of buckets
    is joined exactly once.
    """

    _keys: list[str]
    _row_parts: Mapping[int, int] = field(default_factory=dict)
    _lookup_parts: Mapping[int, int] = field(default_factory=dict)
    _tasks: int | None = None

    @classmethod
    def of(
        cls, rows: DataFrame, keys: str | Sequence[str], row_count: int | None = None
    ) -> HotKeys:
        """Detect frequent keys in ``rows``, for joins to lookups with few rows per key."""
        keys = _as_list(keys)
        slicing = plan_slicing(rows, row_count)
        if slicing is None:
            return cls(keys)
        hashes = rows.selectExpr(f"{_key_hash(keys)} AS hash")
        sample_df, samples_per_slice = sample_groups(hashes, slicing.rows)
        frequent_df = (
            sample_df.groupBy("hash").count().where(col("count") >= samples_per_slice)
        )
        hot_counts = _get_or_compute_profile(
            hashes, lambda: frequent_df.orderBy(desc("count")).take(slicing.count)
        )
        return cls(
            keys,
            {
                key_hash: 1 + count // samples_per_slice
                for key_hash, count in hot_counts
            },
        )

    @classmethod
    def by_output(
        cls,
        rows: DataFrame,
        keys: str | Sequence[str],
        matches: str,
        copies: str = "1",
        at_most: int | None = None,
    ) -> HotKeys:
        """Detect the keys that dominate the output of a fan-out join.

        Spark sizes join tasks by their input, which ignores fan-out. Each row in ``rows``
        represents ``copies`` rows that each match ``matches`` lookup rows; both are SQL
        expressions. No data is read if ``at_most``, an upper bound on output rows, is small.
        """
        keys = _as_list(keys)
        small_output_rows = _get_small_input_bytes(rows) // _MIN_ROW_BYTES
        if at_most is not None and at_most <= small_output_rows:
            return cls(keys)
        output_sizes = rows.withColumn("_hash", expr(_key_hash(keys))).rollup("_hash")
        output_sizes = output_sizes.agg(
            expr(f"sum({copies} * {matches}) AS made"), expr(f"max({matches})")
        )
        max_hot_keys = _SLICES_PER_PARTITION * get_shuffle_partitions(rows)
        largest = (
            output_sizes.where("made > 0")
            .orderBy(desc("made"), "_hash")
            .take(max_hot_keys + 1)
        )
        total_rows = largest[0].made if largest else 0
        if total_rows <= small_output_rows:
            return cls(keys)

        num_tasks = max(
            get_shuffle_partitions(rows), total_rows // _OUTPUT_ROWS_PER_TASK
        )
        num_skew_tasks = max(num_tasks, _MIN_TASKS_FOR_HOT_KEYS)
        row_parts, lookup_parts = {}, {}
        for key_hash, output_rows, lookup_rows in largest[1:]:
            num_cells = min(
                output_rows,
                _SLICES_PER_PARTITION * num_skew_tasks * output_rows // total_rows,
            )
            if num_cells > 1:
                # Also salt the lookup if it is large or the left side has fewer rows than cells.
                required_parts = max(
                    lookup_rows / _LOOKUP_ROWS_PER_GRID_CELL,
                    num_cells * lookup_rows / output_rows,
                )
                if required_parts > 1:
                    lookup_parts[key_hash] = min(num_cells, math.ceil(required_parts))
                row_parts[key_hash] = math.ceil(
                    num_cells / lookup_parts.get(key_hash, 1)
                )
        return cls(
            keys, row_parts, lookup_parts, num_skew_tasks if row_parts else num_tasks
        )

    @property
    def any(self) -> bool:
        """Whether any key is hot."""
        return bool(self._row_parts or self._lookup_parts)

    @property
    def is_hot(self) -> Column:
        """A boolean column that is true for rows with a hot key."""
        hot_markers = dict.fromkeys([*self._row_parts, *self._lookup_parts], 2)
        return (
            _lookup_by_key_hash(self._keys, hot_markers) > 1
            if hot_markers
            else lit(False)
        )

    def join(self, rows: DataFrame, lookup: DataFrame, how: str = "inner") -> DataFrame:
        """Join on the key columns, distributing each hot key's grid cells across tasks."""
        if how not in ("inner", "left", "left_semi", "left_anti"):
            raise ValueError(f"A {how} join would return the copied lookup rows")
        if self._tasks and how != "inner":
            raise ValueError("Only an inner join can be spread by its output")
        join_keys = self._keys
        if (
            self.any
            and rows.select(*join_keys).dtypes != lookup.select(*join_keys).dtypes
        ):
            raise TypeError(
                f"The keys {join_keys} hash alike only if both sides give them one type"
            )
        if self._row_parts:
            rows, lookup = self._dealt(rows, lookup, self._row_parts, "_row_part")
            join_keys = [*join_keys, "_row_part"]
        if self._lookup_parts:
            lookup, rows = self._dealt(lookup, rows, self._lookup_parts, "_lookup_part")
            join_keys = [*join_keys, "_lookup_part"]
        if self._tasks:
            # Repartition both sides because Spark may choose to broadcast either one.
            rows, lookup = (
                side.repartition(self._tasks, *join_keys) for side in (rows, lookup)
            )
        return rows.join(lookup, join_keys, how).drop("_row_part", "_lookup_part")

    def _dealt(
        self,
        df: DataFrame,
        other_df: DataFrame,
        salt_counts: Mapping[int, int],
        salt_col: str,
    ) -> tuple[DataFrame, DataFrame]:
        """Salt each row of ``df`` and replicate each row of ``other_df`` per salt of its key."""
        num_salts = _lookup_by_key_hash(self._keys, salt_counts)
        # Unlike rand(), this salt is deterministic across task retries.
        salt = xxhash64(*df.columns, spark_partition_id())
        return (
            df.withColumn(salt_col, pmod(salt, num_salts).cast("int")),
            other_df.withColumn(salt_col, explode(sequence(lit(0), num_salts - 1))),
        )


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    skewed_like: DataFrame | None = None,
    row_count: int | None = None,
) -> DataFrame:
    """Join like ``rows.join(lookup, on, how)``, salting skewed keys in ``rows``, including null.

    Intended for lookups with few rows per key; use ``pairs.many_to_many_join`` for fan-out joins.
    The join keys must have the same types on both sides. Hot key detection scans ``rows``; if it is
    expensive to compute, pass its stored source table as ``skewed_like``. Pass the scanned table's
    ``row_count`` if it is already known.
    """
    # Spark broadcasts a lookup within the auto-broadcast threshold, so ``rows`` is not shuffled.
    if (
        _estimate_size_bytes(lookup)
        <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    ):
        return HotKeys(_as_list(on)).join(rows, lookup, how)
    profiled_df = rows if skewed_like is None else skewed_like
    return HotKeys.of(profiled_df, on, row_count).join(rows, lookup, how)
