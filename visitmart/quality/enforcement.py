"""Enforce the entity tables' declared constraints by quarantining the rows that violate them."""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    expr,
    lit,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from visitmart.operators.skew import salted_join
from visitmart.schema import ENTITY_TABLES, Table
from visitmart.session import run_concurrently, submit
from visitmart.sources.scratch import materialize, scratch_scope
from visitmart.sources.warehouse import TableSnapshot, Warehouse

REJECTED_PREFIX = "rejected_"
KEPT = "kept"


def _count_nulls(table: Table) -> Column:
    return expr(" + ".join(f"int({column} IS NULL)" for column in table.columns))


def with_outcome(
    table: Table, df: DataFrame, parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Add each row's validation ``outcome``, given the valid rows of the table's ``parents``.

    The outcome is the first failed check: ``null_key``, ``too_long`` or ``orphan``. The remaining
    rows are deduplicated by key: one with the fewest nulls is marked ``kept`` and the rest
    ``duplicate_key``.
    """
    df = checked = table.conform(df)
    for column, parent in table.parents.items():
        parent_keys = parents[parent].selectExpr(column, f"true AS has_{parent}")
        checked = salted_join(checked, parent_keys, column, "left", skewed_like=df)
    length_checks = (
        f"length({column}) > {limit}" for column, limit in table.limits.items()
    )
    orphan_checks = (
        f"{key} IS NOT NULL AND has_{name} IS NULL"
        for key, name in table.parents.items()
    )
    violation_expr = f"""CASE WHEN {table.key} IS NULL THEN 'null_key'
                     WHEN {" OR ".join(length_checks)} THEN 'too_long'
                     WHEN {" OR ".join(orphan_checks) or "false"} THEN 'orphan' END"""
    # The hash breaks ties independently of partitioning, and the id distinguishes exact duplicates.
    dedup_order = struct(
        _count_nulls(table), xxhash64(*table.columns), monotonically_increasing_id()
    )
    checked = materialize(
        checked.select(
            *table.columns,
            expr(violation_expr).alias("fault"),
            dedup_order.alias("merit"),
        )
    )
    duplicate_keys = materialize(
        checked.where("fault IS NULL")
        .groupBy(table.key)
        .agg(F.min("merit").alias("best"), count("*").alias("rivals"))
        .where("rivals > 1")
    )
    return salted_join(checked, duplicate_keys, table.key, "left").selectExpr(
        *table.columns,
        f"coalesce(fault, IF(merit > best, 'duplicate_key', '{KEPT}')) AS outcome",
    )


def enforce_constraints(
    entity_tables: Mapping[str, DataFrame], warehouse: Warehouse
) -> DataFrame:
    """Overwrite the eight entity tables with valid rows, and ``rejected_<entity>`` with the rest.

    Values are never modified. Rejections cascade to rows that reference a rejected row. Returns the
    ``row_count``, ``distinct_keys`` and ``null_values`` of the stored data per table and outcome.
    """
    futures: dict[str, Future[list[TableSnapshot]]] = {}

    def validate_and_write(table: Table) -> list[TableSnapshot]:
        parents = table.parents.values()
        valid_parents = {
            name: warehouse.scan(futures[name].result()[0]) for name in parents
        }
        with scratch_scope():
            checked = with_outcome(table, entity_tables[table.name], valid_parents)
            is_valid = col("outcome") == KEPT
            return run_concurrently(
                warehouse.spark,
                lambda: warehouse.write(
                    table.name, checked.where(is_valid).drop("outcome")
                ),
                lambda: warehouse.write(
                    REJECTED_PREFIX + table.name, checked.where(~is_valid)
                ),
            )

    with ThreadPoolExecutor(len(ENTITY_TABLES)) as pool:
        for name, table in ENTITY_TABLES.items():
            futures[name] = submit(
                warehouse.spark, pool, partial(validate_and_write, table)
            )
    warehouse.commit(
        replace=[
            snapshot for future in futures.values() for snapshot in future.result()
        ]
    )
    return reduce(
        DataFrame.union,
        (_summarize_outcomes(warehouse, table) for table in ENTITY_TABLES.values()),
    )


def _summarize_outcomes(warehouse: Warehouse, table: Table) -> DataFrame:
    valid_rows = warehouse.read(table.name).withColumn("outcome", lit(KEPT))
    return (
        valid_rows.union(warehouse.read(REJECTED_PREFIX + table.name))
        .groupBy(lit(table.name).alias("table_name"), "outcome")
        .agg(
            count("*").alias("row_count"),
            count_distinct(table.key).alias("distinct_keys"),
            F.sum(_count_nulls(table)).alias("null_values"),
        )
    )
