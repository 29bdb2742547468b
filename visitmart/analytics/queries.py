"""Entry points that run each analysis on the entity tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from visitmart.analytics import (
    attribution,
    audiences,
    automation,
    estimates,
    identity,
    journeys,
    places,
    screening,
    traffic,
)
from visitmart.sources.inputs import read_entities, read_entity, read_unscreened
from visitmart.sources.scratch import materialize, new_scratch_path

CAMPAIGN_START = "2024-01-01 00:00"


def consumer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per consumer with identity, current address and browsing metrics."""
    tables = read_entities(spark, data_dir, "consumers", "addresses", "web_activity")
    return audiences.consumer_profile(**tables)


def household_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count consumers, vehicle owners and visits per household."""
    tables = read_entities(spark, data_dir, "consumers", "interests", "web_activity")
    return audiences.household_summary(**tables)


def price_by_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean and median property prices per income code."""
    tables = read_entities(spark, data_dir, "properties", "demographics")
    return audiences.price_by_income(**tables)


def interest_list_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute page category affinity for the members of each interest list."""
    tables = read_entities(spark, data_dir, "interests", "web_activity")
    return audiences.interest_list_affinity(**tables)


def export_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export and return email hashes of vehicle owners with recent financing or quote visits."""
    tables = read_entities(spark, data_dir, "interests", "web_activity", "consumers")
    audience = audiences.campaign_audience(**tables, since=CAMPAIGN_START)
    return audiences.export_audience(audience, new_scratch_path(spark))


def top_domains_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five domains by reach among each state's residents."""
    tables = read_entities(spark, data_dir, "web_activity", "addresses")
    return traffic.top_domains_per_state(**tables)


def daily_traffic_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily visits with the average of the preceding seven days and flag surges."""
    return traffic.daily_traffic_trend(read_entity(spark, data_dir, "web_activity"))


def campaign_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count visits and consumers per traffic source and campaign."""
    return traffic.campaign_traffic(read_entity(spark, data_dir, "web_activity"))


def domain_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find domain pairs with shared visitors."""
    return traffic.domain_affinity(read_entity(spark, data_dir, "web_activity"))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly consumer retention by first-visit cohort."""
    return traffic.cohort_retention(read_entity(spark, data_dir, "web_activity"))


def visit_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group page views into sessions."""
    return journeys.visit_sessions(read_entity(spark, data_dir, "web_activity"))


def category_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate transitions between consecutive page categories."""
    return journeys.category_transitions(read_entity(spark, data_dir, "web_activity"))


def frequent_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent page category sequences in consumer journeys."""
    return journeys.frequent_journeys(read_entity(spark, data_dir, "web_activity"))


def quote_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count consumers at each funnel stage: research, listings, financing and quote."""
    return journeys.quote_funnel(read_entity(spark, data_dir, "web_activity"))


def domain_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each domain's PageRank from consumer transitions between domains."""
    return journeys.domain_rank(read_entity(spark, data_dir, "web_activity"))


def quote_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute quote conversions to the domains visited before them."""
    return attribution.quote_attribution(read_entity(spark, data_dir, "web_activity"))


def quote_removal_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each page category's removal effect on quote conversion probability."""
    return attribution.quote_removal_effect(
        read_entity(spark, data_dir, "web_activity")
    )


def address_at_visit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each visit to the home address effective on the visit date."""
    tables = read_entities(spark, data_dir, "web_activity", "addresses")
    return places.address_at_visit(**tables)


def residents_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct consumers by current state of residence."""
    return places.residents_per_state(read_entity(spark, data_dir, "addresses"))


def state_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count moves between states in the address history."""
    return places.state_moves(read_entity(spark, data_dir, "addresses"))


def travel_between_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the distances between each consumer's consecutive visits."""
    tables = read_entities(spark, data_dir, "web_activity", "geo_location")
    return places.travel_between_visits(**tables)


def visit_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contiguous areas of dense traffic."""
    return places.visit_hotspots(read_entity(spark, data_dir, "geo_location"))


def identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster consumer IDs linked by shared emails and devices."""
    tables = read_entities(spark, data_dir, "consumers", "web_activity")
    return identity.identity_clusters(**tables)


def match_consumers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match consumer records to find IDs that belong to the same person."""
    tables = read_entities(spark, data_dir, "consumers", "addresses")
    return identity.match_consumers(**tables)


def approx_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct consumers and devices per month and page category."""
    return estimates.approx_reach(read_entity(spark, data_dir, "web_activity"))


def approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate audience union and intersection sizes for each pair of page categories."""
    return estimates.approx_audience_overlap(
        read_entity(spark, data_dir, "web_activity")
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate property price quantiles per state of residence."""
    tables = read_entities(spark, data_dir, "properties", "addresses")
    return estimates.approx_price_quantiles(**tables)


def approx_frequent_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequently visited pages."""
    return estimates.approx_frequent_pages(read_entity(spark, data_dir, "web_activity"))


def flag_automated_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score consumers, devices and IP addresses for automated traffic or shared use."""
    tables = read_entities(spark, data_dir, "web_activity", "geo_location", "devices")
    return automation.flag_automated_traffic(**tables)


def monthly_human_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count monthly visits with and without traffic from automated or shared IDs."""
    flagged_visitors = flag_automated_traffic(spark, data_dir).where("flagged")
    web_activity = read_entity(spark, data_dir, "web_activity")
    return automation.monthly_human_visits(web_activity, materialize(flagged_visitors))


def screen_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each unscreened page view for bot activity."""
    return screening.screen_visits(read_unscreened(spark, data_dir))
