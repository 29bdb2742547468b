"""Readers for raw feeds and the input tables in a data directory.

A data directory contains ``visit_feed.parquet`` (the denormalized source),
``visit_deliveries.parquet`` (incremental visits, all columns as strings),
``unscreened_visits.parquet`` (page views before bot filtering) and one ``wh_<entity>.parquet`` per
previously loaded entity. Each may be a single file or a directory of files.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession

from visitmart.schema import ENTITY_TABLES

FEED_TABLE = "visit_feed"
DELIVERIES_TABLE = "visit_deliveries"
UNSCREENED_TABLE = "unscreened_visits"
ENTITY_PREFIX = "wh_"


def read_source(
    spark: SparkSession, location: str, source_format: str = "parquet", **options: str
) -> DataFrame:
    """Read files in any Spark format, or a catalog table with the format ``table``."""
    if source_format == "table":
        return spark.read.options(**options).table(location)
    if source_format == "csv":
        options = {"header": "true", **options}
    return spark.read.load(location, format=source_format, **options)


def require_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Lowercase the column names of ``df``, raising if any required column is missing."""
    lowercase_columns = [name.lower() for name in df.columns]
    missing_columns = [name for name in columns if name not in lowercase_columns]
    if missing_columns:
        raise ValueError(f"The source lacks the columns {', '.join(missing_columns)}")
    return df if lowercase_columns == df.columns else df.toDF(*lowercase_columns)


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_source(spark, table_path(data_dir, FEED_TABLE))


def read_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_source(spark, table_path(data_dir, DELIVERIES_TABLE))


def read_unscreened(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_source(spark, table_path(data_dir, UNSCREENED_TABLE))


def read_entity(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an entity table with its declared schema."""
    return spark.read.schema(ENTITY_TABLES[name].ddl).parquet(
        table_path(data_dir, ENTITY_PREFIX + name)
    )


class _EntityTables(Mapping[str, DataFrame]):
    def __init__(
        self, spark: SparkSession, data_dir: str, names: Sequence[str]
    ) -> None:
        self._names = names
        self._read = cache(partial(read_entity, spark, data_dir))

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._names:
            raise KeyError(name)
        return self._read(name)

    def __iter__(self) -> Iterator[str]:
        return iter(self._names)

    def __len__(self) -> int:
        return len(self._names)


def read_entities(
    spark: SparkSession, data_dir: str, *names: str
) -> Mapping[str, DataFrame]:
    """Return the named entity tables (all eight by default), loaded lazily on first access."""
    return _EntityTables(spark, data_dir, names or list(ENTITY_TABLES))
