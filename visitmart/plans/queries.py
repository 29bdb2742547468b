"""Entry points that run the loads, builds and reports on the tables in a data directory.

Queries that write tables use a new scratch warehouse in the cluster's shared directory and return
results read back from it. To retain the tables, call ``builds`` or ``incremental`` with your own
warehouse.
"""

from __future__ import annotations

import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from visitmart.operators import keys
from visitmart.operators.skew import salted_join
from visitmart.plans import (
    builds,
    entities,
    history,
    reports,
    rollups,
    star,
)
from visitmart.schema import (
    ENTITY_TABLES,
    FACT_MARKETING,
    STAGING,
    TABLES,
    WEB_ACTIVITY,
)
from visitmart.session import run_concurrently
from visitmart.sources.catalog import describe_schema
from visitmart.sources.inputs import (
    DELIVERIES_TABLE,
    FEED_TABLE,
    read_deliveries,
    read_entities,
    read_entity,
    read_feed,
)
from visitmart.sources.scratch import materialize, scratch_scope
from visitmart.sources.warehouse import Warehouse

PREVIEW_ROWS = 100


def source_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to ``PREVIEW_ROWS`` arbitrary feed rows for inspection before loading."""
    return read_feed(spark, data_dir).limit(PREVIEW_ROWS)


def stage_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the feed unchanged into the staging table."""
    return builds.stage_snapshot(read_feed(spark, data_dir), Warehouse.scratch(spark))


def normalize_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the feed, write the eight entity tables and return their row counts."""
    return builds.normalize_feed(read_feed(spark, data_dir), Warehouse.scratch(spark))


def build_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dimension and fact tables from the stored entities and return their row counts."""
    return builds.build_star_schema(
        read_entities(spark, data_dir), Warehouse.scratch(spark)
    )


def build_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline from feed to star schema and return row counts for all fourteen tables."""
    return builds.build_warehouse(read_feed(spark, data_dir), Warehouse.scratch(spark))


def publish_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse in a new catalog schema and describe its columns from a new session."""
    schema = f"visitmart_{uuid.uuid4().hex}"
    builds.publish_catalog(read_feed(spark, data_dir), Warehouse.scratch(spark), schema)
    return describe_schema(spark.newSession(), schema)


def resume_warehouse_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the entity tables, then resume the run, reusing them to build the star schema."""
    feed = read_feed(spark, data_dir)
    initial_warehouse = Warehouse.scratch(spark)
    run_id = "two-sittings"
    builds.store_tables(
        initial_warehouse.draft(run_id), {builds.SOURCE: feed}, builds.ENTITY_LAYER
    )
    return builds.resume_warehouse_build(
        feed, Warehouse(spark, initial_warehouse.root), run_id
    )


def strict_warehouse_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse, publish it only if all constraints hold and return the check results."""
    return builds.strict_warehouse_build(
        read_feed(spark, data_dir), Warehouse.scratch(spark)
    )


def feed_to_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all five reports from the raw feed."""
    return builds.feed_to_reports(read_feed(spark, data_dir), Warehouse.scratch(spark))


def _load_entity_tables(spark: SparkSession, data_dir: str, *tables: str) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    builds.store_tables(warehouse, {STAGING: read_feed(spark, data_dir)}, tables)
    return warehouse


def load_consumers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load distinct consumer identities from the feed."""
    return _load_entity_tables(spark, data_dir, "consumers").read("consumers")


def load_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load distinct device id and type pairs from the feed."""
    return _load_entity_tables(spark, data_dir, "devices").read("devices")


def load_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load distinct addresses from the feed, with parsed dates and surrogate keys."""
    return _load_entity_tables(spark, data_dir, "addresses").read("addresses")


def load_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load distinct household demographics from the feed."""
    return _load_entity_tables(spark, data_dir, "demographics").read("demographics")


def load_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load distinct property records from the feed."""
    return _load_entity_tables(spark, data_dir, "properties").read("properties")


def load_interests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load distinct interest list memberships from the feed."""
    return _load_entity_tables(spark, data_dir, "interests").read("interests")


def load_web_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all page views from the feed, with parsed timestamps and surrogate keys."""
    return _load_entity_tables(spark, data_dir, "web_activity").read("web_activity")


def load_geo_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load visit locations from the feed and return them joined to their activities."""
    warehouse = _load_entity_tables(spark, data_dir, "web_activity", "geo_location")
    locations_df = warehouse.read("geo_location")
    activities_df = warehouse.read("web_activity").select(
        "activity_id", *entities.VISIT_JOIN_KEYS
    )
    return salted_join(locations_df, activities_df, "activity_id").select(
        "geo_id", *activities_df.columns, *star.LOCATION_KEYS, "geo_lat", "geo_long"
    )


def _build_star_tables(spark: SparkSession, data_dir: str, *tables: str) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    builds.store_tables(warehouse, read_entities(spark, data_dir), tables)
    return warehouse


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension from distinct visit dates."""
    return _build_star_tables(spark, data_dir, "dim_date").read("dim_date")


def dim_consumer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the consumer dimension from distinct profiles."""
    return _build_star_tables(spark, data_dir, "dim_consumer").read("dim_consumer")


def dim_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the geography dimension from visit locations and their visitors' home states."""
    return _build_star_tables(spark, data_dir, "dim_geography").read("dim_geography")


def dim_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the source dimension from distinct domain and page category pairs."""
    return _build_star_tables(spark, data_dir, "dim_source").read("dim_source")


def fact_marketing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fact table and its dimensions, and return fact rows with dimension attributes."""
    warehouse = Warehouse.scratch(spark)
    fact_df = materialize(
        builds.build_traced_fact(read_entities(spark, data_dir), warehouse)
    )
    warehouse.replace(FACT_MARKETING.name, FACT_MARKETING.conform(fact_df))
    return fact_df


def visit_grain_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a fact table with exactly one row per visit."""
    tables = read_entities(
        spark, data_dir, "web_activity", "geo_location", "properties"
    )
    return Warehouse.scratch(spark).replace(
        "visit_grain_fact", star.visit_grain_fact(**tables)
    )


def star_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fact totals by year, quarter, state and category, with subtotals."""
    warehouse = _build_star_tables(spark, data_dir, "dim_consumer", "dim_geography")
    return rollups.star_rollup(
        **read_entities(spark, data_dir, *builds.FACT_INPUTS),
        dim_consumer=warehouse.read("dim_consumer"),
        dim_geography=warehouse.read("dim_geography"),
    )


def stored_star_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema from the feed, then compute the rollup from the stored tables."""
    warehouse = Warehouse.scratch(spark)
    builds.build_warehouse(read_feed(spark, data_dir), warehouse)
    return rollups.stored_star_rollup(
        *map(warehouse.read, ("fact_marketing", "dim_geography", "dim_source"))
    )


def income_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count consumers per income code."""
    return reports.income_distribution(read_entity(spark, data_dir, "demographics"))


def monthly_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count visits per calendar month."""
    return reports.monthly_visits(read_entity(spark, data_dir, "web_activity"))


def device_brand_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count visits from Apple, Android and other devices."""
    tables = read_entities(spark, data_dir, "web_activity", "devices")
    return reports.device_brand_sessions(**tables)


def top_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten states by resident count."""
    return reports.top_states(read_entity(spark, data_dir, "addresses"))


def top_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten cities by resident count."""
    return reports.top_cities(read_entity(spark, data_dir, "addresses"))


def publish_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all five reports in a single DataFrame."""
    return reports.build_all_reports(
        **read_entities(spark, data_dir, *reports.REPORT_INPUTS)
    )


def surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a deterministic, gapless surrogate key to every feed row."""
    visits_df = read_feed(spark, data_dir).select(
        "agrid20", "deviceid", "datetime", "domain", "page"
    )
    return keys.surrogate_keys(visits_df, "visit_key")


def consumer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the SCD Type 2 history of the consumer profiles in the feed."""
    versions_df = history.consumer_history(read_feed(spark, data_dir))
    return Warehouse.scratch(spark).replace("consumer_history", versions_df)


def golden_consumers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one golden record per consumer in the feed, with the latest known attributes."""
    return history.golden_consumers(read_feed(spark, data_dir))


def _seed_warehouse(spark: SparkSession, data_dir: str, *names: str) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    tables = read_entities(spark, data_dir, *names)
    run_concurrently(
        spark, *(partial(warehouse.replace, *table) for table in tables.items())
    )
    return warehouse


def _with_previous_id(table: DataFrame, key: str, previous_max_id: int) -> DataFrame:
    previous_id = when(col(key) <= previous_max_id, col(key)).alias("previous_id")
    return table.select(key, previous_id, *table.columns[1:])
