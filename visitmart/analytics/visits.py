"""Shared helpers for selecting and ordering consumer visits in journey analyses."""

from __future__ import annotations

from pyspark.sql import DataFrame

from visitmart.operators.ordered import OrderedGroups

# Timestamps have minute precision, so ties are common; the activity ID is the tiebreaker.
VISIT_ORDER = ("activity_timestamp", "activity_id")

# The page category that counts as a conversion.
QUOTE_CATEGORY = "quote"


def select_timestamped_visits(web_activity: DataFrame, *columns: str) -> DataFrame:
    """Select visits with a non-null consumer ID and timestamp, adding SQL expressions ``columns``."""
    visits = web_activity.selectExpr("agrid20", *VISIT_ORDER, *columns)
    return visits.where("agrid20 IS NOT NULL AND activity_timestamp IS NOT NULL")


def select_categorised_visits(web_activity: DataFrame) -> DataFrame:
    """Select visits with a non-null consumer ID, timestamp and ``category``."""
    return select_timestamped_visits(web_activity, "page_level_cat1 AS category").where(
        "category IS NOT NULL"
    )


def order_visits_by_consumer(visits: DataFrame) -> OrderedGroups:
    """Group visits by consumer in chronological order."""
    return OrderedGroups.of(visits, ["agrid20"], VISIT_ORDER)
