"""Detect violations of the constraints declared in ``visitmart.schema``.

The ``check_`` functions accept any DataFrame. The others take warehouse tables by name and apply
their declared constraints. All of them pre-aggregate counts per key before shuffling or joining.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, every, expr, lit, shiftright

from visitmart.operators.skew import salted_join
from visitmart.schema import TABLES
from visitmart.session import run_concurrently
from visitmart.sources.scratch import materialize


def _union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.union, dfs)


def _key_violation_predicate(key: Sequence[str], allow_null: bool) -> str:
    has_null = " OR ".join(f"`{column}` IS NULL" for column in key)
    return (
        f"row_count > 1 AND NOT ({has_null})"
        if allow_null
        else f"row_count > 1 OR {has_null}"
    )


def check_unique(
    df: DataFrame, key: Sequence[str], allow_null: bool = False
) -> DataFrame:
    """Return duplicate ``key`` values, and null ones unless allowed, with their ``row_count``."""
    return (
        df.groupBy(*key)
        .agg(count("*").alias("row_count"))
        .where(_key_violation_predicate(key, allow_null))
    )


def check_foreign_key(
    child: DataFrame, parent: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return non-null child ``key`` values missing from the parent, with their ``orphan_rows``."""
    child_keys = child.dropna(subset=key).select(*key, lit(True).alias("_is_child"))
    # Union and aggregate once: a join would hold two aggregations and two sorts in every task.
    return (
        child_keys.union(parent.select(*key, lit(False)))
        .groupBy(*key)
        .agg(count("*").alias("orphan_rows"), every("_is_child").alias("_is_orphan"))
        .where("_is_orphan")
        .select(
            *(col(name).cast(dtype) for name, dtype in child_keys.dtypes[:-1]),
            "orphan_rows",
        )
    )


def _count_too_long_expr(column: str, limit: int) -> str:
    return f"count_if(length(`{column}`) > {limit})"


def check_lengths(df: DataFrame, limits: Mapping[str, int]) -> DataFrame:
    """Return ``max_length`` and the violation count per column in ``limits``, in a single pass."""
    stack_args = ", ".join(
        f"'{column}', {limit}L, {_count_too_long_expr(column, limit)}"
        for column, limit in limits.items()
    )
    return df.selectExpr(
        f"stack({len(limits)}, {stack_args}) AS (column_name, max_length, violations)"
    )


def _key_bitmask_expr(key: str) -> str:
    """Return the SQL for an integer key's bitmask within its 64-bit bitmap word."""
    return f"shiftleft(1L, int({key} & 63))"


def _prefilter_key_violations(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Return each table, emptied if a cheap bitmap check proves its primary key is valid.

    Generated keys rarely have violations, and their tables are the largest. With 64 consecutive
    keys packed into each bitmap word, the key is valid if every word has as many set bits as rows.
    """

    def prefilter_table(name: str, df: DataFrame) -> DataFrame:
        key = TABLES[name].key
        if not TABLES[name].generated_key:
            return df
        bit_count_expr = f"bit_count(bit_or({_key_bitmask_expr(key)}))"
        word_checks = df.groupBy(shiftright(key, 6)).agg(
            expr(f"{bit_count_expr} <=> count(*) AS holds")
        )
        return df.where("false") if word_checks.where("NOT holds").isEmpty() else df

    spark = next(iter(tables.values())).sparkSession
    prefiltered = run_concurrently(
        spark, *(partial(prefilter_table, *item) for item in tables.items())
    )
    return dict(zip(tables, prefiltered, strict=True))


def _find_key_conflicts(name: str, df: DataFrame) -> DataFrame:
    key = TABLES[name].key
    return (
        df.groupBy(*df.columns)
        .count()
        .groupBy(key)
        .agg(F.sum("count").alias("row_count"), count("*").alias("distinct_rows"))
        .where(_key_violation_predicate([key], allow_null=False))
        .selectExpr(
            f"'{name}' AS table_name",
            f"string({key}) AS key_value",
            "row_count",
            "distinct_rows",
        )
    )


def find_primary_key_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return null and duplicate primary keys. ``distinct_rows`` is 1 for exact duplicates."""
    return _union_all(
        _find_key_conflicts(name, df)
        for name, df in _prefilter_key_violations(tables).items()
    )


def _find_orphan_keys(
    tables: Mapping[str, DataFrame], name: str, key: str
) -> DataFrame:
    """Return the ``check_foreign_key`` result for one declared foreign key of table ``name``.

    A generated key has one distinct value per row, so these keys are compared as bitmaps, 64 at a
    time. Only the values missing from the parent are then counted individually.
    """
    parent_table = TABLES[TABLES[name].parents[key]]
    child = tables[name].select(key)
    parent = tables[parent_table.name].select(key)
    if not (
        parent_table.generated_key
        and child.dtypes == parent.dtypes == [(key, "bigint")]
    ):
        return check_foreign_key(child, parent, [key])
    word_expr = f"shiftright({key}, 6) AS word"
    child_bits = child.selectExpr(
        word_expr, f"{_key_bitmask_expr(key)} AS used", "0L AS known"
    )
    by_word = child_bits.union(
        parent.selectExpr(word_expr, "0L", _key_bitmask_expr(key))
    ).groupBy("word")
    missing_bits = by_word.agg(expr("bit_or(used) & ~bit_or(known) AS lacking")).where(
        "lacking <> 0"
    )
    candidates = salted_join(
        child.selectExpr(word_expr, key), materialize(missing_bits), "word"
    )
    orphans = candidates.where(f"lacking & {_key_bitmask_expr(key)} <> 0")
    return orphans.groupBy(key).agg(count("*").alias("orphan_rows"))


def find_foreign_key_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the values of declared foreign keys that are missing from their parent table."""
    return _union_all(
        _find_orphan_keys(tables, name, column).selectExpr(
            f"'{name}' AS child_table",
            f"'{column}' AS key_column",
            f"string({column}) AS key_value",
            "orphan_rows",
        )
        for name in tables
        for column in TABLES[name].parents
    )


def count_length_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the values that exceed the limit in every column with a declared maximum length."""
    return _union_all(
        check_lengths(df, TABLES[name].limits).selectExpr(
            f"'{name}' AS table_name", "*"
        )
        for name, df in tables.items()
        if TABLES[name].limits
    )


def summarize_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count each table's rows, key violations, orphan values and length violations."""
    metrics = ("row_count", "key_violations", "orphan_values", "long_values")

    def select_metrics(df: DataFrame, name: str, **metric_exprs: str) -> DataFrame:
        values = (
            f"bigint({metric_exprs.get(metric, 0)}) AS {metric}" for metric in metrics
        )
        return df.selectExpr(f"'{name}' AS table_name", *values)

    results = []
    prefiltered = _prefilter_key_violations(tables)
    for name, df in tables.items():
        table = TABLES[name]
        too_long_expr = (
            " + ".join(_count_too_long_expr(*limit) for limit in table.limits.items())
            or "0"
        )
        results.append(
            select_metrics(df, name, row_count="count(*)", long_values=too_long_expr)
        )
        key_violations = [check_unique(prefiltered[name], [table.key])]
        key_violations += [
            check_unique(df, [column], allow_null=True) for column in table.unique
        ]
        results += [
            select_metrics(keys, name, key_violations="row_count")
            for keys in key_violations
        ]
        for column in table.parents:
            orphans = _find_orphan_keys(tables, name, column)
            results.append(select_metrics(orphans, name, orphan_values="orphan_rows"))
    totals = (F.sum(metric).alias(metric) for metric in metrics)
    return _union_all(results).groupBy("table_name").agg(*totals)


def is_clean(summary: DataFrame) -> bool:
    """Return whether a ``summarize_violations`` result has no violations."""
    return summary.where("key_violations + orphan_values + long_values > 0").isEmpty()
