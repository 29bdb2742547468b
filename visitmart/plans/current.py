"""Deduplicate entities to one row per join key to prevent join fan-out.

Each selection is an aggregation, so Spark partially aggregates before the shuffle and hot keys do
not cause skew. Nulls sort first within a struct, so ``max`` prefers a row with a non-null date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import min_by, struct


def get_current_addresses(addresses: DataFrame, *columns: str) -> DataFrame:
    """Return ``columns`` of the last updated address per ``agrid20``, breaking ties by highest id."""
    latest_address = F.max(struct("update_date", "address_id", *columns)).alias(
        "address"
    )
    latest_df = (
        addresses.dropna(subset="agrid20").groupBy("agrid20").agg(latest_address)
    )
    return latest_df.select("agrid20", *(f"address.{column}" for column in columns))


def get_current_prices(properties: DataFrame) -> DataFrame:
    """Return the latest non-null purchase price per ``agrid20``, breaking ties by highest price."""
    latest_property = F.max(struct("ownership_start_date", "purchase_price")).alias(
        "property"
    )
    priced_df = properties.dropna(subset=["agrid20", "purchase_price"])
    return (
        priced_df.groupBy("agrid20")
        .agg(latest_property)
        .select("agrid20", "property.purchase_price")
    )


def get_max_income_codes(demographics: DataFrame) -> DataFrame:
    """Return the maximum ``income_code`` per ``agrid20``, or null if it has none."""
    max_income_code = F.max("estimated_income_code").alias("income_code")
    return demographics.dropna(subset="agrid20").groupBy("agrid20").agg(max_income_code)


def get_first_locations(geo_location: DataFrame, *columns: str) -> DataFrame:
    """Return ``columns`` of the location with the lowest ``geo_id`` per ``activity_id``."""
    first_location = min_by(struct(*columns), "geo_id").alias("place")
    return (
        geo_location.groupBy("activity_id")
        .agg(first_location)
        .select("activity_id", "place.*")
    )
