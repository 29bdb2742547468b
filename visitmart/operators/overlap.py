"""Set overlap join: exact intersection sizes for pairs of sets that meet a minimum overlap."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    ceil,
    coalesce,
    col,
    count,
    desc,
    expr,
    lit,
    when,
)

from visitmart.operators.skew import salted_join, get_shuffle_partitions
from visitmart.sources.scratch import materialize

_MASK_BITS = 63

# Aim for about one full tile per task, capped at this many tasks per shuffle partition.
_MAX_TASKS_PER_PARTITION = 16


def find_overlapping_sets(
    memberships: DataFrame, min_shared: int, sets_per_tile: int = 1_000
) -> DataFrame:
    """Return the pairs ``set_a`` < ``set_b`` with at least ``min_shared`` members in common.

    ``memberships`` is a stored table of distinct, non-null ``member`` and ``set`` pairs. The result
    includes the intersection size ``shared`` and the set sizes ``size_a`` and ``size_b``.

    A member of n sets generates O(n^2) candidate pairs, most of which share no other member. Three
    optimizations limit the cost without losing any results. Sets too small to qualify are pruned.
    The ``min_shared - 1`` highest-degree members generate no candidates, since a qualifying pair
    must also share another member; they are added to the counts afterwards from a per-set bitmask.
    The sets of other high-degree members are split into tiles, which bounds the pairs per task.
    """
    degrees = materialize(memberships.groupBy("member").agg(count("*").alias("degree")))
    sorted_degrees = degrees.orderBy(desc("degree"), "member")
    top_members = [
        row.member for row in sorted_degrees.take(min(min_shared - 1, _MASK_BITS))
    ]
    member_bits = (
        when(col("member") == member, 1 << bit)
        for bit, member in enumerate(top_members)
    )
    set_stats = memberships.groupBy("set").agg(
        count("*").alias("size"), bit_or(coalesce(*member_bits, lit(0))).alias("mask")
    )
    candidate_members = degrees.where(
        (col("degree") > 1) & ~col("member").isin(top_members)
    )
    tile_counts = candidate_members.select(
        "member", ceil(col("degree") / sets_per_tile).alias("tiles")
    )
    # Spark would size tasks by the input memberships, which are far fewer than the output pairs.
    full_tiles = (
        candidate_members.agg(F.sum((col("degree") / sets_per_tile) ** 2)).first()[0]
        or 0
    )
    num_partitions = get_shuffle_partitions(memberships)
    num_tasks = min(
        num_partitions + int(full_tiles), _MAX_TASKS_PER_PARTITION * num_partitions
    )
    tile_keys = ["member", "tile_a", "tile_b"]
    candidates_df = salted_join(
        memberships, set_stats.where(col("size") >= min_shared), "set"
    )
    candidates_df = salted_join(
        candidates_df, tile_counts, "member", skewed_like=memberships
    ).selectExpr(
        "*",
        "pmod(xxhash64(set), tiles) AS own_tile",
        "explode(sequence(0, tiles - 1)) AS any_tile",
    )

    def build_join_side(suffix: str, other_suffix: str) -> DataFrame:
        return candidates_df.selectExpr(
            "member",
            f"own_tile AS tile_{suffix}",
            f"any_tile AS tile_{other_suffix}",
            *(f"{column} AS {column}_{suffix}" for column in ("set", "size", "mask")),
        ).repartition(num_tasks, *tile_keys)

    pair_cols = ("set_a", "set_b", "size_a", "size_b")
    return (
        build_join_side("a", "b")
        .join(build_join_side("b", "a"), tile_keys)
        .where("set_a < set_b")
        .groupBy(*pair_cols, expr("bit_count(mask_a & mask_b) AS busiest"))
        .count()
        .selectExpr(*pair_cols, "count + busiest AS shared")
        .where(col("shared") >= min_shared)
    )
