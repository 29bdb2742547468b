"""Running totals in seeded random order over groups of any size, using only built-in expressions."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, shiftright

from visitmart.operators.skew import get_shuffle_partitions


def with_running_total(
    df: DataFrame, group_key: str, value: Column, *tiebreakers: str
) -> DataFrame:
    """Add ``through``, the inclusive running total of ``value`` per group, ordered by ``draw``.

    ``draw`` is a 64-bit hash, so its leading bits split each group into evenly sized buckets, about
    one per shuffle partition. Each task computes a running total within a bucket and offsets it by
    the totals of the preceding buckets. ``df`` is scanned twice, and ``group_key`` must not be null.
    """
    bucket_bits = max(1, math.ceil(math.log2(get_shuffle_partitions(df))))
    bucketed_df = df.withColumn("stripe", shiftright("draw", 64 - bucket_bits))
    preceding_total = F.sum("total").over(
        Window.partitionBy(group_key).orderBy("stripe")
    ) - col("total")
    offsets = (
        bucketed_df.groupBy(group_key, "stripe")
        .agg(F.sum(value).alias("total"))
        .select(group_key, "stripe", preceding_total.alias("earlier"))
    )
    bucket_window = Window.partitionBy(group_key, "stripe").orderBy(
        "draw", *tiebreakers
    )
    bucket_running_total = F.sum(value).over(
        bucket_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    joined_df = bucketed_df.join(offsets, [group_key, "stripe"])
    return joined_df.select(
        *df.columns, (col("earlier") + bucket_running_total).alias("through")
    )
