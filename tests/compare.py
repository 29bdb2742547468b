"""Helpers for comparing Spark and DuckDB results on the same Parquet tables."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from visitmart.schema import ENTITY_TABLES
from visitmart.sources.inputs import (
    DELIVERIES_TABLE,
    ENTITY_PREFIX,
    FEED_TABLE,
    UNSCREENED_TABLE,
    table_path,
)

INPUT_TABLES = (
    FEED_TABLE,
    DELIVERIES_TABLE,
    UNSCREENED_TABLE,
    *(ENTITY_PREFIX + name for name in ENTITY_TABLES),
)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in INPUT_TABLES:
            path = table_path(data_dir, table)
            path_glob = f"{path}/*.parquet" if Path(path).is_dir() else path
            connection.read_parquet(path_glob).create_view(table)
        return connection.sql(sql).to_arrow_table()


def tuples(rows: pa.Table | DataFrame) -> list[tuple]:
    table = rows.toArrow() if isinstance(rows, DataFrame) else rows
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def in_order(rows: pa.Table | DataFrame | list[tuple]) -> list[tuple]:
    """Sort rows with nulls last, using floats only as tiebreakers since they may differ slightly."""

    def sort_key(row: tuple) -> tuple:
        exact_key = [
            (value is None, 0.0 if isinstance(value, float) else value) for value in row
        ]
        return exact_key, [value for value in row if isinstance(value, float)]

    return sorted(rows if isinstance(rows, list) else tuples(rows), key=sort_key)


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(
    actual: pa.Table, expected: pa.Table, ordered: bool = False
) -> None:
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    to_rows = tuples if ordered else in_order
    for left, right in zip(to_rows(actual), to_rows(expected), strict=True):
        assert all(map(_values_match, left, right)), f"{left} != {right}"
