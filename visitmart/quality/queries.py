"""Entry points that run the data quality checks and audits on the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, lit

from visitmart.plans import star
from visitmart.quality import audits, constraints, enforcement, fact_audit, quarantine
from visitmart.sources.inputs import (
    ENTITY_PREFIX,
    read_deliveries,
    read_entities,
    read_entity,
    read_feed,
)
from visitmart.sources.warehouse import Warehouse


def _add_entity_prefix(df: DataFrame, column: str) -> DataFrame:
    return df.withColumn(column, concat(lit(ENTITY_PREFIX), column))


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null and duplicate entity keys, distinguishing exact duplicates from conflicts."""
    violations_df = constraints.find_primary_key_violations(
        read_entities(spark, data_dir)
    )
    return _add_entity_prefix(violations_df, "table_name")


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign key values in the entity tables that have no parent row."""
    violations_df = constraints.find_foreign_key_violations(
        read_entities(spark, data_dir)
    )
    return _add_entity_prefix(violations_df, "child_table")


def check_text_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count length violations in each entity column with a declared maximum length."""
    violations_df = constraints.count_length_violations(read_entities(spark, data_dir))
    return _add_entity_prefix(violations_df, "table_name")


def enforce_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the entity tables into valid and rejected rows, and return counts by outcome."""
    tables = read_entities(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    return _add_entity_prefix(
        enforcement.enforce_constraints(tables, warehouse), "table_name"
    )


def quarantine_bad_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split deliveries into accepted and quarantined rows; return the numeric columns of both."""
    warehouse = Warehouse.scratch(spark)
    quarantine.quarantine_bad_numbers(read_deliveries(spark, data_dir), warehouse)
    quarantined_df = quarantine.cast_numeric_columns(
        warehouse.read(quarantine.QUARANTINED_TABLE)
    )
    df = quarantined_df.unionByName(
        warehouse.read(quarantine.ACCEPTED_TABLE), allowMissingColumns=True
    )
    return df.select("agrid20", "received_at", *quarantine.NUMBER_TYPES, "bad_columns")


def date_parse_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the feed's dates and timestamps that fail to parse and are loaded as null."""
    return audits.date_parse_audit(read_feed(spark, data_dir))


def feed_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each feed column's null count, distinct count and maximum string length."""
    feed_df = read_feed(spark, data_dir)
    return audits.column_profile(
        feed_df.toDF(*(name.lower() for name in feed_df.columns))
    )


def email_hash_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the stored email hashes match the email address in the same row."""
    return audits.email_hash_audit(read_entity(spark, data_dir, "consumers"))


def feed_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each consumer as new, changed, unchanged or absent from the feed."""
    consumers_df = read_entity(spark, data_dir, "consumers")
    return audits.feed_change_report(read_feed(spark, data_dir), consumers_df)


def feed_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in the domain and category distributions between the feed and stored visits."""
    web_activity_df = read_entity(spark, data_dir, "web_activity")
    return audits.feed_drift(read_feed(spark, data_dir), web_activity_df)


def geo_match_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report why feed rows get no match or multiple matches in the geolocation load."""
    return audits.geo_match_audit(read_feed(spark, data_dir))


def fact_join_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report dropped visits and fan-out at each lookup join of the fact table."""
    tables = read_entities(spark, data_dir)
    return fact_audit.fact_join_audit(
        tables["web_activity"],
        tables["consumers"],
        tables["geo_location"],
        tables["properties"],
        star.profiles(tables["consumers"], tables["demographics"], tables["interests"]),
        star.places(
            tables["geo_location"], tables["web_activity"], tables["addresses"]
        ),
    )
