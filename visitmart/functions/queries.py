"""Queries that each apply one load or report conversion to a full table in a data directory.

Each returns every distinct ``value`` of a column, its converted result and its ``row_count``. Use
them to preview a conversion on a new feed before loading it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count

from visitmart.functions import dates, numbers, text
from visitmart.sources.inputs import read_entity, read_feed


def _convert_distinct_values(df: DataFrame, column: str, *results: Column) -> DataFrame:
    value_counts = df.groupBy(col(column).alias("value")).agg(
        count("*").alias("row_count")
    )
    result_columns = results if len(results) > 1 else [results[0].alias("converted")]
    return value_counts.select("value", *result_columns, "row_count")


def _convert_visit_timestamps(
    spark: SparkSession, data_dir: str, *results: Column
) -> DataFrame:
    return _convert_distinct_values(
        read_entity(spark, data_dir, "web_activity"), "activity_timestamp", *results
    )


def cast_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast numeric postal codes to strings."""
    postal_code = numbers.cast_text(col("value"))
    return _convert_distinct_values(
        read_feed(spark, data_dir), "geopostalcode", postal_code
    )


def cast_int(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round years of residence to integers."""
    years = numbers.cast_int(col("value"))
    return _convert_distinct_values(
        read_feed(spark, data_dir), "demo_lengthofresidence", years
    )


def cast_decimal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round purchase prices to two decimal places."""
    price = numbers.cast_decimal(col("value"), 15, 2)
    return _convert_distinct_values(
        read_feed(spark, data_dir), "prop_purchase_price", price
    )


def decimal_to_double(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast latitudes to doubles, as stored in the star schema."""
    locations = read_entity(spark, data_dir, "geo_location")
    return _convert_distinct_values(locations, "geo_lat", col("value").cast("double"))


def flag_to_boolean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the vehicle-owner flag to a boolean."""
    return _convert_distinct_values(
        read_feed(spark, data_dir), "il_vin", numbers.flag_to_boolean(col("value"))
    )


def boolean_to_yn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the veteran flag to Y or N."""
    interests = read_entity(spark, data_dir, "interests")
    return _convert_distinct_values(
        interests, "il_veterans", text.boolean_to_yn(col("value"))
    )


def device_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map device types to brands."""
    devices = read_entity(spark, data_dir, "devices")
    return _convert_distinct_values(
        devices, "device_type", text.device_brand(col("value"))
    )


def parse_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse mixed-format address update dates."""
    return _convert_distinct_values(
        read_feed(spark, data_dir), "update_date", dates.parse_date(col("value"))
    )


def parse_compact_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse ownership start dates from eight-digit numbers."""
    start_date = dates.parse_compact_date(numbers.cast_text(col("value")))
    return _convert_distinct_values(
        read_feed(spark, data_dir), "prop_ownership_start_date", start_date
    )


def parse_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse visit timestamps from strings."""
    return _convert_distinct_values(
        read_feed(spark, data_dir), "datetime", dates.parse_timestamp(col("value"))
    )


def cast_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast visit timestamps to dates."""
    return _convert_visit_timestamps(spark, data_dir, col("value").cast("date"))


def date_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert visit timestamps to date dimension keys."""
    return _convert_visit_timestamps(spark, data_dir, dates.date_key(col("value")))


def date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the year, month and quarter from visit timestamps."""
    return _convert_visit_timestamps(spark, data_dir, *dates.date_parts(col("value")))


def day_of_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the day of the week from visit timestamps."""
    return _convert_visit_timestamps(spark, data_dir, dates.day_of_week(col("value")))


def month_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate visit timestamps to the month."""
    return _convert_visit_timestamps(spark, data_dir, dates.month_start(col("value")))
