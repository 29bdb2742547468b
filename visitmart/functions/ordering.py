"""Library-wide sort order: ascending, strings by code point, nulls last."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import asc_nulls_last, expr


def nulls_last(*columns: str) -> list[Column]:
    """Return ascending, nulls-last sort expressions for ``orderBy``."""
    return [asc_nulls_last(column) for column in columns]


def sort_key(*columns: str) -> Column:
    """Build a struct that sorts in ``nulls_last`` order, with each column as a named field.

    ``F.min(sort_key(...))`` selects a group's first row using partial aggregation, whereas a window
    would shuffle the whole group to one task.
    """
    fields = ", ".join(f"`{column}` IS NULL, `{column}`" for column in columns)
    return expr(f"struct({fields})")
