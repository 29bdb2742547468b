"""The five standard reports. They count entity rows, not distinct consumers or sessions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, row_number, when

from visitmart.functions.dates import month_start
from visitmart.functions.ordering import nulls_last
from visitmart.functions.text import device_brand
from visitmart.operators.ranking import top_k

REPORT_INPUTS = ("demographics", "web_activity", "devices", "addresses")


def _count_consumers_by_income(demographics: DataFrame) -> DataFrame:
    known_income_df = demographics.where("estimated_income_code IS NOT NULL")
    return known_income_df.groupBy("estimated_income_code").agg(
        count("agrid20").alias("consumer_count")
    )


def income_distribution(demographics: DataFrame) -> DataFrame:
    """Count rows with a consumer id per non-null income code, sorted by code."""
    return _count_consumers_by_income(demographics).orderBy("estimated_income_code")


def count_visits_by_month(web_activity: DataFrame) -> DataFrame:
    """Count visits per calendar month without sorting. Supports batch and streaming input."""
    month = month_start(col("activity_timestamp")).alias("activity_date")
    return web_activity.groupBy(month).agg(count("*").alias("total_visits"))


def monthly_visits(web_activity: DataFrame) -> DataFrame:
    """Visits per calendar month in time order; visits without a time come last."""
    return count_visits_by_month(web_activity).orderBy(*nulls_last("activity_date"))


def device_brand_sessions(
    web_activity: DataFrame, devices: DataFrame, *group_columns: str
) -> DataFrame:
    """Count visits by device brand and any ``group_columns`` from ``web_activity``.

    A visit counts once per matching ``devices`` row, so visits from unknown devices are excluded.
    Both sides are pre-aggregated by device to avoid join fan-out on shared device ids.
    """
    visit_counts_df = web_activity.groupBy(*group_columns, "device_id").agg(
        count("*").alias("visits")
    )
    brand = device_brand(col("device_type")).alias("device_brand")
    device_counts_df = devices.groupBy("device_id", brand).agg(
        count("*").alias("listings")
    )
    session_count = F.sum(col("visits") * col("listings")).alias("session_count")
    return (
        visit_counts_df.join(device_counts_df, "device_id")
        .groupBy(*group_columns, "device_brand")
        .agg(session_count)
    )


def _top_areas_by_residents(
    addresses: DataFrame, area_columns: list[str], k: int
) -> DataFrame:
    resident_counts_df = addresses.groupBy(*area_columns).agg(
        count("agrid20").alias("resident_count")
    )
    return top_k(resident_counts_df, "resident_count", k)


def top_states(addresses: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` states by number of address rows with a consumer id."""
    return _top_areas_by_residents(addresses, ["state"], k)


def top_cities(addresses: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` (city, state) pairs by number of address rows with a consumer id."""
    return _top_areas_by_residents(addresses, ["city", "state"], k)


def build_all_reports(
    demographics: DataFrame,
    web_activity: DataFrame,
    devices: DataFrame,
    addresses: DataFrame,
) -> DataFrame:
    """Union the five reports into one schema for charting: report, label, state, position, total."""
    monthly_df = count_visits_by_month(web_activity).selectExpr(
        "left(string(activity_date), 7) AS label", "total_visits AS total"
    )
    brands_df = device_brand_sessions(web_activity, devices)
    reports = {
        "income_distribution": _count_consumers_by_income(demographics).toDF(
            "label", "total"
        ),
        "monthly_visits": monthly_df,
        "device_brand_sessions": brands_df.toDF("label", "total"),
        "top_states": top_states(addresses).toDF("label", "total"),
        "top_cities": top_cities(addresses).toDF("label", "state", "total"),
    }
    combined_df = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        (df.withColumn("report", lit(name)) for name, df in reports.items()),
    )
    report = col("report")
    ranked_total = when(report.isin("top_states", "top_cities"), col("total"))
    window = Window.partitionBy(report).orderBy(
        ranked_total.desc(), *nulls_last("label", "state")
    )
    position = when(report != "device_brand_sessions", row_number().over(window))
    return combined_df.select(
        report, "label", "state", position.cast("long").alias("position"), "total"
    )
