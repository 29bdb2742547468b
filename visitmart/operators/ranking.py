"""Top-k selection with deterministic tie-breaking."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, desc, row_number

from visitmart.functions.ordering import nulls_last


def top_k(df: DataFrame, measure: str, k: int) -> DataFrame:
    """Return the top ``k`` rows by ``measure`` descending, breaking ties on the other columns."""
    tie_break_cols = [column for column in df.columns if column != measure]
    return df.orderBy(desc(measure), *nulls_last(*tie_break_cols)).limit(k)


def top_k_per_group(
    df: DataFrame, partition_by: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return each group's first ``k`` rows by ``order_by``, with a one-based ``position``.

    Spark also applies the limit in every task before the shuffle, so a large group is never
    shuffled in full to a single task.
    """
    position = row_number().over(Window.partitionBy(*partition_by).orderBy(*order_by))
    return (
        df.withColumn("position", position)
        .where(col("position") <= k)
        .withColumn("position", col("position").cast("long"))
    )
