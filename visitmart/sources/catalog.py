"""Expose warehouse tables in the Spark catalog for sessions that do not use this library."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, expr, inline, lit, struct

from visitmart.session import run_concurrently
from visitmart.sources.files import Folder
from visitmart.sources.warehouse import Warehouse


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def publish_views(warehouse: Warehouse, schema: str, tables: Sequence[str]) -> None:
    """Create or replace a permanent view in ``schema`` over each table's current data files.

    Republish after the tables change. With a metastore, the views persist indefinitely; otherwise
    they are available to all sessions of this application until it exits.
    """
    spark = warehouse.spark
    metadata = warehouse.tables()
    root = Folder(spark, warehouse.root).qualified_path()
    if any(metadata[name].update_key for name in tables):
        raise ValueError(
            "A table that is updated by key cannot be read from its files alone"
        )

    def publish_view(name: str) -> None:
        paths = (
            _quote_identifier(f"{root}/{folder}") for folder in metadata[name].folders
        )
        columns = ", ".join(
            _quote_identifier(field["name"])
            for field in metadata[name].schema["fields"]
        )
        query = " UNION ALL ".join(
            f"SELECT {columns} FROM parquet.{path}" for path in paths
        )
        if not query:
            dtypes = warehouse.read(name).dtypes
            null_exprs = (
                f"CAST(NULL AS {dtype}) AS {_quote_identifier(column)}"
                for column, dtype in dtypes
            )
            query = f"SELECT {', '.join(null_exprs)} WHERE false"
        spark.sql(
            f"CREATE OR REPLACE VIEW {_quote_identifier(schema)}.{_quote_identifier(name)} AS {query}"
        )

    location = f"{root}/_catalog".replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(
        f"CREATE SCHEMA IF NOT EXISTS {_quote_identifier(schema)} LOCATION '{location}'"
    )
    run_concurrently(spark, *(partial(publish_view, name) for name in tables))


def describe_schema(spark: SparkSession, schema: str) -> DataFrame:
    """Return the data type, row count and null count of every table column in a catalog schema."""

    def describe_table(name: str) -> DataFrame:
        df = spark.table(f"{_quote_identifier(schema)}.{_quote_identifier(name)}")
        column_stats = (
            struct(
                lit(column).alias("column_name"),
                lit(position).cast("long").alias("position"),
                lit(dtype).alias("data_type"),
                expr("count(*) AS row_count"),
                expr(f"count(*) - count({_quote_identifier(column)}) AS null_rows"),
            )
            for position, (column, dtype) in enumerate(df.dtypes, start=1)
        )
        stats_df = df.agg(array(*column_stats).alias("columns"))
        return stats_df.select(lit(name).alias("table_name"), inline("columns"))

    tables = (
        spark.sql(f"SHOW TABLES IN {_quote_identifier(schema)}")
        .where("NOT isTemporary")
        .collect()
    )
    stats_dfs = run_concurrently(
        spark, *(partial(describe_table, table.tableName) for table in tables)
    )
    return reduce(DataFrame.union, stats_dfs)
