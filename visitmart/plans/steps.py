"""Standalone relational steps of the loads, run over the full tables in a data directory.

When a load produces an unexpected row count, use these to inspect a single projection, join or
aggregation in isolation.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from visitmart.functions.dates import day_of_week
from visitmart.functions.ordering import nulls_last
from visitmart.operators import ranking
from visitmart.operators.pairs import join_with_row_ids
from visitmart.operators.skew import salted_join
from visitmart.plans import builds, entities, star
from visitmart.schema import ADDRESSES, ENTITY_TABLES, TABLES
from visitmart.session import run_concurrently
from visitmart.sources import tables
from visitmart.sources.inputs import (
    read_deliveries,
    read_entities,
    read_entity,
    read_feed,
)
from visitmart.sources.warehouse import Warehouse


def create_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create all thirteen tables and load the stored entities, leaving the star schema empty."""
    warehouse = Warehouse.scratch(spark)
    for table in TABLES.values():
        tables.create_table(warehouse, table)
    entity_tables = read_entities(spark, data_dir)
    run_concurrently(
        spark,
        *(
            partial(warehouse.append, name, entity_tables[name])
            for name in ENTITY_TABLES
        ),
    )
    return warehouse.row_counts(list(TABLES))


def insert_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert addresses from the feed, then from the deliveries, continuing the key sequence."""
    warehouse = Warehouse.scratch(spark)
    for source in (read_feed(spark, data_dir), read_deliveries(spark, data_dir)):
        tables.insert_select(warehouse, ADDRESSES, entities.extract_addresses(source))
    return warehouse.read(ADDRESSES.name)


def project_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the feed's page views using the activity table's column names."""
    return entities.extract_page_views(read_feed(spark, data_dir))


def filter_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the device id and type of every feed row with a non-null device id."""
    return (
        read_feed(spark, data_dir)
        .select("deviceid", "devicetype")
        .where("deviceid IS NOT NULL")
    )


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored consumers with exact duplicates removed."""
    return read_entity(spark, data_dir, "consumers").distinct()


def join_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join each visit to every type recorded for its device."""
    visits = read_entity(spark, data_dir, "web_activity").select(
        "device_id", "activity_id"
    )
    return salted_join(visits, read_entity(spark, data_dir, "devices"), "device_id")


def join_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each visit to its consumer's property prices; unmatched visits appear once."""
    visits = read_entity(spark, data_dir, "web_activity").select(
        "agrid20", "activity_id"
    )
    prices = read_entity(spark, data_dir, "properties").select(
        "agrid20", "purchase_price"
    )
    return salted_join(visits, prices, "agrid20", "left")


def join_composite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join locations to geography entries on city and postal code."""
    entity_tables = read_entities(
        spark, data_dir, "geo_location", "web_activity", "addresses"
    )
    locations = entity_tables["geo_location"].select(*star.LOCATION_KEYS, "activity_id")
    return salted_join(
        locations,
        star.rename_geography_keys(star.places(**entity_tables)),
        star.LOCATION_KEYS,
    )


def join_computed_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join page views to the feed's cities on consumer, device and parsed timestamp."""
    feed = read_feed(spark, data_dir)
    views = entities.extract_page_views(feed).select(*entities.VISIT_JOIN_KEYS, "page")
    cities = entities.extract_visit_locations(feed).select(
        *entities.VISIT_JOIN_KEYS, "geo_city"
    )
    return join_with_row_ids(views, cities, entities.VISIT_JOIN_KEYS, "pair").drop(
        "pair"
    )


def join_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the joined rows that make up the fact table, without surrogate keys or ranks."""
    return builds.build_traced_fact(
        read_entities(spark, data_dir), Warehouse.scratch(spark)
    ).selectExpr(
        "activity_id",
        "agrid20",
        "domain",
        "category AS page_level_cat1",
        "email",
        "income_code",
        "city AS geo_city",
        "zip AS geo_postal_code",
        "state",
        "CAST(purchase_price AS decimal(15, 2))",
    )


def group_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the address rows with a non-null consumer id per city and state."""
    by_city = read_entity(spark, data_dir, "addresses").groupBy("city", "state")
    return by_city.agg(count("agrid20").alias("resident_count"))


def group_by_expression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count visits per day of the week."""
    weekday = day_of_week(col("activity_timestamp")).alias("day_of_week")
    by_weekday = read_entity(spark, data_dir, "web_activity").groupBy(weekday)
    return by_weekday.agg(count("activity_id").alias("total_visits"))


def sort_ascending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort all visits by timestamp, nulls last."""
    order_by = ("activity_timestamp", "activity_id")
    return (
        read_entity(spark, data_dir, "web_activity")
        .select(*order_by)
        .orderBy(*nulls_last(*order_by))
    )


def top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most visited sites."""
    by_site = read_entity(spark, data_dir, "web_activity").groupBy("domain")
    return ranking.top_k(by_site.agg(count("*").alias("visits")), "visits", 10)
