"""Size-balanced shards clustered by metadata, using a k-d tree and only built-in Spark expressions.

Each tree node covers a range of shards. It splits its rows along the dimension with the widest
spread, at the weighted median that gives each child bytes in proportion to its shard count. All
nodes of a level are split together, and medians are found by iterative histogram refinement: rows
are neither sorted nor shuffled, and only a few values per node are collected to the driver.
"""

from __future__ import annotations

import json
import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    floor,
    from_json,
    get,
    lead,
    lit,
    pmod,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import NumericType

from visitmart.llm.draws import with_running_total
from visitmart.operators.skew import salted_join
from visitmart.sources.scratch import materialize, replace_materialized

# A row's split key has five digits: its coordinate, followed by four tiebreaker hash digits.
_DIGIT_BITS = 12
_TIE_BITS = 4 * _DIGIT_BITS
_NUM_CELLS = 2**_DIGIT_BITS

# As fractions of the shard size: the allowed median error and the size limit for unsplit groups.
_MEDIAN_TOLERANCE = 1e-4
_WHOLE_GROUP_TOLERANCE = 0.01


class _Node(NamedTuple):
    """A tree node, keyed by its first shard. ``bytes_before`` is the size of all earlier shards."""

    shards: int
    bytes_before: int


def _lookup_by_node(values: Mapping[int, int]) -> Column:
    """Look up each row's node in ``values`` (null if absent), using one literal for all nodes."""
    lookup_table = [values.get(node) for node in range(max(values, default=0) + 1)]
    return get(from_json(lit(json.dumps(lookup_table)), "array<long>"), "node")


def _split_key(split_dims: Mapping[int, int]) -> Column:
    coordinate = get("point", _lookup_by_node(split_dims).cast("int"))
    return shiftleft(coordinate, _TIE_BITS) + col("tie")


def _find_widest_dimensions(points: DataFrame, num_dims: int) -> dict[int, int]:
    spreads = [F.max(col("point")[d]) - F.min(col("point")[d]) for d in range(num_dims)]
    nodes = points.groupBy("node").agg(array(*spreads)).collect()
    return {node: spread.index(max(spread)) for node, spread in nodes}


def _compute_weighted_medians(
    keyed: DataFrame, target_weights: Mapping[int, int], tolerance: float
) -> dict[int, tuple[int, int]]:
    """Return each node's split key and the weight below it, closest to the node's target weight.

    Each pass refines the histogram by one more key digit, within the cell containing the median.
    """
    medians: dict[int, tuple[int, int]] = {}
    cells, weight_below = dict.fromkeys(target_weights, 0), dict.fromkeys(
        target_weights, 0
    )
    cell_window = Window.partitionBy("node").orderBy("cell")
    shift = _TIE_BITS
    while cells:
        remaining_weight = _lookup_by_node(
            {node: target_weights[node] - weight_below[node] for node in cells}
        )
        histogram = (
            keyed.where(
                shiftright("key", shift + _DIGIT_BITS) == _lookup_by_node(cells)
            )
            .groupBy("node", shiftright("key", shift).alias("cell"))
            .agg(
                F.sum("size").alias("size"),
                (F.min("key") == F.max("key")).alias("one_key"),
            )
            .withColumn("through", F.sum("size").over(cell_window))
            .withColumn("is_last", lead("cell").over(cell_window).isNull())
        )
        median_cells = (
            histogram.where((col("through") >= remaining_weight) | col("is_last"))
            .groupBy("node")
            .agg(F.min(struct("cell", "size", "through", "one_key")))
        )
        cells = {}
        for node, (
            cell,
            size,
            cumulative_size,
            has_single_key,
        ) in median_cells.collect():
            weight_below[node] += cumulative_size - size
            if not has_single_key and size > tolerance:
                cells[node] = cell
            elif target_weights[node] - weight_below[node] > size / 2:
                medians[node] = (cell + 1) << shift, weight_below[node] + size
            else:
                medians[node] = cell << shift, weight_below[node]
        shift -= _DIGIT_BITS
    return medians


def _assign_leaf_nodes(
    points: DataFrame, num_dims: int, shards: int, total_bytes: int
) -> DataFrame:
    """Materialize the points with ``node`` set to their leaf id, which is also their shard id."""
    points = materialize(points.withColumn("node", lit(0)))
    nodes = {0: _Node(shards, 0)}
    while nodes := {
        node_id: node for node_id, node in nodes.items() if node.shards > 1
    }:
        split_dims = _find_widest_dimensions(points, num_dims)
        right_child_ids = {
            node_id: node_id + node.shards // 2 for node_id, node in nodes.items()
        }
        # Target the ideal global boundary so that errors do not accumulate across levels.
        target_weights = {
            n: total_bytes * right_child_ids[n] // shards - node.bytes_before
            for n, node in nodes.items()
        }
        keyed = points.withColumn("key", _split_key(split_dims))
        medians = _compute_weighted_medians(
            keyed, target_weights, _MEDIAN_TOLERANCE * total_bytes / shards
        )

        in_right_child = col("key") >= _lookup_by_node(
            {node_id: split for node_id, (split, _) in medians.items()}
        )
        child_id = when(
            in_right_child, _lookup_by_node(right_child_ids).cast("int")
        ).otherwise(col("node"))
        # Materialize each level so that expressions do not grow with the tree depth.
        points = replace_materialized(
            points, keyed.withColumn("node", child_id).drop("key")
        )
        parents, nodes = nodes, {}
        for node_id, (_, left_bytes) in medians.items():
            shard_count, bytes_before = parents[node_id]
            nodes[node_id] = _Node(shard_count // 2, bytes_before)
            nodes[right_child_ids[node_id]] = _Node(
                shard_count - shard_count // 2, bytes_before + left_bytes
            )
    return points


def _encode_dimension(df: DataFrame, dimension: Column | str) -> Column:
    """Encode a dimension as a double, hashing categorical values so equal values stay together."""
    column = col(dimension) if isinstance(dimension, str) else dimension
    if not isinstance(df.select(column).schema[0].dataType, NumericType):
        return F.hash(column).cast("double")
    value = column.cast("double")
    return when(F.abs(value) < float("inf"), value)


def _quantize_coordinate(
    value: Column, min_value: float | None, max_value: float | None
) -> Column:
    """Min-max scale a value to a cell index using its global range. Nulls map to cell 0."""
    if min_value == max_value:
        return lit(0).cast("long")
    scaled = (value / 2 - min_value / 2) / (max_value / 2 - min_value / 2)
    return coalesce(floor(scaled * (_NUM_CELLS - 1)), lit(0))


def assign_shards(
    df: DataFrame,
    size: str,
    dimensions: Sequence[Column | str],
    target_bytes: int = 2**30,
    shards: int | None = None,
    group: str = "doc_id",
) -> DataFrame:
    """Add each row's ``shard`` and ``slot``, its consecutive position in the shard (both 0-based).

    ``df`` should hold only metadata: ``doc_id``, the byte count in ``size``, and the columns used
    by ``dimensions`` and ``group``. Leaves are split until they reach ``target_bytes``, or total
    bytes / ``shards`` if given. Each dimension is min-max scaled. Rows in one ``group`` share a
    point and a shard, unless their total size exceeds both the largest row and 1% of a shard.
    A shard's size deviates from its target by at most the larger of those two amounts.

    Null sizes count as 0, null is its own category, and null or non-finite numbers map to the
    minimum. Ties are broken by a hash of the id; duplicate rows share a shard but get distinct
    slots. Existing shard and slot columns are replaced. The result does not depend on input
    partitioning.
    """
    encoded = materialize(
        df.select(
            struct("*").dropFields("shard", "slot").alias("row"),
            coalesce(col(size).cast("long"), lit(0)).alias("size"),
            array(
                *(_encode_dimension(df, dimension) for dimension in dimensions)
            ).alias("measures"),
            xxhash64(group).alias("group"),
            xxhash64("doc_id", group, size).alias("draw"),
        )
    )
    dim_cols = [col("measures")[d] for d in range(len(dimensions))]
    row_count, total_bytes, max_row_bytes, *ranges = encoded.agg(
        count("*"),
        coalesce(F.sum("size"), lit(0)),
        coalesce(F.max("size"), lit(0)),
        *(array(F.min(dim_col), F.max(dim_col)) for dim_col in dim_cols),
    ).first()
    shards = shards or max(1, math.ceil(total_bytes / target_bytes))

    point = [
        F.min(_quantize_coordinate(dim_col, *bounds))
        for dim_col, bounds in zip(dim_cols, ranges)
    ]
    groups = encoded.groupBy("group").agg(
        array(*point).alias("point"),
        (
            F.sum("size")
            > max(max_row_bytes, _WHOLE_GROUP_TOLERANCE * total_bytes / shards)
        ).alias("heavy"),
    )
    # Salt only the low key digits of oversized groups, so they can be split but rarely are.
    row_salt = when(col("heavy"), pmod("draw", lit(_NUM_CELLS**2))).otherwise(0)
    tiebreaker = shiftrightunsigned("group", 64 - _TIE_BITS).bitwiseXOR(row_salt)
    joined = salted_join(encoded, groups, "group", row_count=row_count)
    points = joined.select("row", "size", "draw", "point", tiebreaker.alias("tie"))
    assignments = with_running_total(
        _assign_leaf_nodes(points, len(dimensions), shards, total_bytes), "node", lit(1)
    )
    return assignments.selectExpr("row.*", "node AS shard", "through - 1 AS slot")


def write_shards(docs: DataFrame, assignments: DataFrame, path: str) -> None:
    """Write ``docs`` as Parquet to a new directory, partitioned by shard and sorted by slot.

    ``assignments`` is the output of ``assign_shards``. Rows with the same ``doc_id``, including
    null, are all written to the lowest (shard, slot) assigned to that id.
    """
    join_key = struct("doc_id").alias("key")
    first_assignments = assignments.groupBy(join_key).agg(
        F.min(struct("shard", "slot")).alias("place")
    )
    (
        docs.select(join_key, struct("*").dropFields("shard", "slot").alias("row"))
        .join(first_assignments, "key")
        .select("row.*", "place.*")
        .repartitionByRange("shard", "slot")
        .sortWithinPartitions("shard", "slot")
        .write.partitionBy("shard")
        .parquet(path)
    )
