"""Normalize the flat visit feed into eight typed entity tables.

Deduplication compares whole rows after type conversion and treats nulls as equal. It does not
guarantee unique keys: a consumer with two emails has two rows. Strings are copied unchanged,
unparseable dates become null, and numeric overflow fails the load.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from visitmart.functions.dates import parse_compact_date, parse_date, parse_timestamp
from visitmart.functions.numbers import (
    cast_decimal,
    cast_int,
    cast_text,
    flag_to_boolean,
)
from visitmart.operators.keys import assign_keys, surrogate_keys
from visitmart.operators.pairs import join_with_row_ids
from visitmart.schema import CONSUMERS, GEO_LOCATION, INTEREST_LISTS

ADDRESS_CODES = ("zip4", "barcode", "dpv")
ADDRESS_DATES = ("load_date", "update_date", "ncoa_date")
VISIT_JOIN_KEYS = ("agrid20", "device_id", "activity_timestamp")


def parse_visit_time() -> Column:
    """Parse a feed row's timestamp. All loads share this expression so their join keys match."""
    return parse_timestamp(col("datetime")).alias("activity_timestamp")


def consumers(staging: DataFrame) -> DataFrame:
    """Return distinct consumer identities. Email hashes are copied, not recomputed."""
    return staging.select(*CONSUMERS.columns).distinct()


def devices(staging: DataFrame) -> DataFrame:
    """Return distinct device id and type pairs, excluding null ids."""
    devices_df = staging.selectExpr(
        "deviceid AS device_id", "devicetype AS device_type"
    )
    return devices_df.dropna(subset="device_id").distinct()


def extract_addresses(staging: DataFrame) -> DataFrame:
    """Return distinct addresses without a surrogate key. Rows differing only by date are kept."""
    address_columns = ("agrid20", "street_address", "city", "state", "zip")
    # Addresses repeat on every visit, so deduplicate first to parse their dates only once. Use a
    # filtered count because the optimizer would remove a plain distinct() below the final one.
    return (
        staging.withColumnRenamed("address", "street_address")
        .groupBy(*address_columns, *ADDRESS_CODES, *ADDRESS_DATES)
        .count()
        .where("count > 0")
        .select(
            *address_columns,
            *(cast_text(col(name)).alias(name) for name in ADDRESS_CODES),
            *(parse_date(col(name)).alias(name) for name in ADDRESS_DATES),
        )
        .distinct()
    )


def addresses(staging: DataFrame) -> DataFrame:
    """Return ``extract_addresses`` rows with surrogate keys assigned from 1 in sort order."""
    return surrogate_keys(extract_addresses(staging), "address_id")


def demographics(staging: DataFrame) -> DataFrame:
    """Return distinct household demographics, with length of residence rounded to whole years."""
    return staging.select(
        "agrid20",
        col("demo_estimatedincomecode").alias("estimated_income_code"),
        col("demo_homeownerprobabilitymodel").alias("homeowner_probability"),
        cast_int(col("demo_lengthofresidence")).alias("length_of_residence"),
        col("demo_presenceofchildren").alias("presence_of_children"),
        col("demo_personmaritalstatus").alias("marital_status"),
    ).distinct()


def properties(staging: DataFrame) -> DataFrame:
    """Return distinct properties, with prices rounded to two decimals and start dates parsed."""
    start_date = parse_compact_date(cast_text(col("prop_ownership_start_date")))
    return staging.select(
        "agrid20",
        start_date.alias("ownership_start_date"),
        cast_decimal(col("prop_purchase_price"), 15, 2).alias("purchase_price"),
        cast_int(col("prop_residential_props_owned")).alias("residential_props_owned"),
        cast_int(col("prop_commercial_props_owned")).alias("commercial_props_owned"),
    ).distinct()


def interests(staging: DataFrame) -> DataFrame:
    """Return distinct interest list memberships as non-null boolean flags."""
    flags = (flag_to_boolean(col(name)).alias(name) for name in INTEREST_LISTS)
    return staging.select("agrid20", *flags).distinct()


def extract_page_views(staging: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the page view columns and ``extra_columns``, without deduplicating or adding a key."""
    return staging.select(
        "agrid20",
        col("deviceid").alias("device_id"),
        parse_visit_time(),
        "domain",
        "page",
        col("query").alias("query_string"),
        col("ipaddress").alias("ip_address"),
        col("pagelevelcategory1").alias("page_level_cat1"),
        col("pagelevelcategory2").alias("page_level_cat2"),
        *extra_columns,
    )


def web_activity(staging: DataFrame) -> DataFrame:
    """Return ``extract_page_views`` rows with surrogate keys assigned from 1.

    ``staging`` must be the stored table: ids are derived from its files, so the largest entity is
    loaded without a shuffle or an intermediate copy.
    """
    return assign_keys(extract_page_views(staging), "activity_id", stored=True)


def extract_visit_locations(staging: DataFrame) -> DataFrame:
    """Return each feed row's location, with the three join keys for ``web_activity``."""
    return staging.select(
        "agrid20",
        col("deviceid").alias("device_id"),
        parse_visit_time(),
        col("geocity").alias("geo_city"),
        cast_text(col("geopostalcode")).alias("geo_postal_code"),
        cast_decimal(col("geolat"), 10, 8).alias("geo_lat"),
        cast_decimal(col("geolong"), 11, 8).alias("geo_long"),
    )


def geo_location(
    staging: DataFrame, web_activity: DataFrame, first_id: int = 1
) -> DataFrame:
    """Join each feed row's location to every activity with the same consumer, device and minute.

    The feed has no row id, so the join is many-to-many: k visits with the same join key produce
    k * k rows. Visits with a null consumer, device or timestamp are dropped.
    """
    activities_df = web_activity.select("activity_id", *VISIT_JOIN_KEYS)
    locations_df = extract_visit_locations(staging)
    joined_df = join_with_row_ids(
        activities_df,
        locations_df,
        VISIT_JOIN_KEYS,
        "geo_id",
        first_id,
        keep_keys=False,
    )
    return joined_df.select(*GEO_LOCATION.columns)
