"""Entry points that train and apply each model on the entity tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from visitmart.models import forecast, income, propensity, recommend, segments
from visitmart.sources.inputs import read_entities, read_entity


def vehicle_owner_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each consumer's probability of owning a vehicle."""
    tables = read_entities(
        spark, data_dir, "interests", "demographics", "properties", "web_activity"
    )
    return propensity.vehicle_owner_propensity(**tables)


def impute_income_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an income code for every consumer, imputing missing values."""
    tables = read_entities(spark, data_dir, "demographics", "properties", "addresses")
    return income.impute_income_code(**tables)


def consumer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster consumers into six segments by browsing interests."""
    return segments.consumer_segments(read_entity(spark, data_dir, "web_activity"))


def forecast_daily_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and forecast daily visits per category for the last four weeks."""
    return forecast.forecast_daily_visits(read_entity(spark, data_dir, "web_activity"))


def recommend_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten unvisited domains per consumer, holding out their latest new domain."""
    first_visits = recommend.get_first_domain_visits(
        read_entity(spark, data_dir, "web_activity")
    )
    return recommend.recommend_domains(recommend.hold_out_latest(first_visits))
