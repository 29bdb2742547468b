"""Merge-on-read upserts and deletes for keyed tables. Each update stores only changed rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, max_by

# True for rows that mark their key as deleted.
TOMBSTONE_COLUMN = "_removed"
_UPDATE_NUMBER_COLUMN = "_update"


def with_update_metadata(df: DataFrame, update_number: int) -> DataFrame:
    """Add the tombstone flag (false if absent) and ``update_number`` to ``df`` for storage."""
    is_deleted = col(TOMBSTONE_COLUMN) if TOMBSTONE_COLUMN in df.columns else lit(False)
    columns = [column for column in df.columns if column != TOMBSTONE_COLUMN]
    return df.select(
        *columns,
        is_deleted.alias(TOMBSTONE_COLUMN),
        lit(update_number).alias(_UPDATE_NUMBER_COLUMN),
    )


def merge_updates(
    updates_df: DataFrame, key_columns: Sequence[str], overlapping: bool = True
) -> DataFrame:
    """Return the latest row for each key, excluding keys whose latest row is a tombstone."""
    if overlapping:
        value_columns = [
            column for column in updates_df.columns if column not in key_columns
        ]
        latest_values = (
            max_by(column, _UPDATE_NUMBER_COLUMN).alias(column)
            for column in value_columns
        )
        updates_df = (
            updates_df.groupBy(*key_columns)
            .agg(*latest_values)
            .select(*updates_df.columns)
        )
    return updates_df.where(~col(TOMBSTONE_COLUMN)).drop(
        TOMBSTONE_COLUMN, _UPDATE_NUMBER_COLUMN
    )
