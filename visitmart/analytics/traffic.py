"""Traffic metrics by day, campaign, cohort, state and domain pair."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    date_add,
    desc,
    expr,
    lower,
)

from visitmart.functions.dates import first_of_month
from visitmart.functions.text import extract_query_parameter
from visitmart.operators.overlap import find_overlapping_sets
from visitmart.operators.ranking import top_k_per_group
from visitmart.operators.skew import salted_join
from visitmart.plans.current import get_current_addresses
from visitmart.sources.scratch import materialize


def daily_traffic_trend(
    web_activity: DataFrame, baseline_days: int = 7, surge_factor: int = 2
) -> DataFrame:
    """Return gap-filled daily visit and consumer counts with a trailing average and surge flag."""
    daily_counts = (
        web_activity.where("activity_timestamp IS NOT NULL")
        .groupBy(col("activity_timestamp").cast("date").alias("day"))
        .agg(count("*").alias("visits"), count_distinct("agrid20").alias("consumers"))
    )
    # Explode each day's visits into the following days' baselines to avoid a global sort.
    rolling_counts = (
        daily_counts.withColumn("ahead", expr(f"explode(sequence(0, {baseline_days}))"))
        .groupBy(date_add("day", "ahead").alias("visit_date"))
        .agg(
            expr("sum(IF(ahead = 0, visits, 0)) AS visits"),
            expr("sum(IF(ahead = 0, consumers, 0)) AS consumers"),
            expr("sum(IF(ahead > 0, visits, 0)) AS earlier"),
        )
    )
    calendar = web_activity.selectExpr(
        "posexplode(sequence(date(min(activity_timestamp)), date(max(activity_timestamp))))"
        " AS (age, visit_date)"
    )
    has_baseline = f"age >= {baseline_days}"
    return (
        calendar.join(rolling_counts, "visit_date", "left")
        .fillna(0)
        .selectExpr(
            "visit_date",
            "visits",
            "consumers",
            f"IF({has_baseline}, earlier / {baseline_days}, NULL) AS baseline",
            f"{has_baseline} AND visits * {baseline_days} > earlier * {surge_factor} AS surge",
        )
    )


def campaign_traffic(web_activity: DataFrame) -> DataFrame:
    """Count visits and consumers per lowercased ``utm_source`` and ``utm_campaign``."""
    query_string = col("tags")
    return (
        web_activity.select("agrid20", lower("query_string").alias("tags"))
        .groupBy(
            extract_query_parameter(query_string, "utm_source").alias("source"),
            extract_query_parameter(query_string, "utm_campaign").alias("campaign"),
        )
        .agg(count("*").alias("visits"), count_distinct("agrid20").alias("consumers"))
    )


def cohort_retention(web_activity: DataFrame) -> DataFrame:
    """Compute monthly retention for consumer cohorts defined by first-visit month.

    Both windows have at most one row per calendar month in each partition, regardless of how many
    visits a consumer has.
    """
    month = first_of_month(col("activity_timestamp")).alias("month")
    active_months = web_activity.select("agrid20", month).dropna().distinct()
    months_since = (
        "(year(month) - year(cohort_month)) * 12L + month(month) - month(cohort_month)"
    )
    return (
        active_months.withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("agrid20"))
        )
        .groupBy("cohort_month", expr(months_since).alias("months_since"))
        .agg(count("*").alias("active_consumers"))
        .withColumn(
            "cohort_size",
            F.max("active_consumers").over(Window.partitionBy("cohort_month")),
        )
        .withColumn("retention", col("active_consumers") / col("cohort_size"))
    )


def _select_domain_visitors(web_activity: DataFrame) -> DataFrame:
    valid_visits = web_activity.where("agrid20 IS NOT NULL AND domain IS NOT NULL")
    return valid_visits.selectExpr("agrid20", "lower(domain) AS domain")


def top_domains_per_state(
    web_activity: DataFrame, addresses: DataFrame, k: int = 5
) -> DataFrame:
    """Return the top ``k`` domains by reach among each state's current residents."""
    visitors = (
        _select_domain_visitors(web_activity).groupBy("agrid20", "domain").count()
    )
    current_addresses = get_current_addresses(addresses, "state").where(
        "state IS NOT NULL"
    )
    reach = (
        salted_join(visitors, current_addresses, "agrid20", skewed_like=web_activity)
        .groupBy("state", "domain")
        .agg(count("*").alias("consumers"), F.sum("count").alias("visits"))
    )
    top_domains = top_k_per_group(
        reach, ["state"], [desc("consumers"), desc("visits"), "domain"], k
    )
    return top_domains.select("state", "position", "domain", "consumers", "visits")


def domain_affinity(web_activity: DataFrame, min_shared: int = 3) -> DataFrame:
    """Compute Jaccard index and lift for domain pairs sharing at least ``min_shared`` visitors."""
    visitors = materialize(
        _select_domain_visitors(web_activity).distinct().toDF("member", "set")
    )
    total_visitors = visitors.select("member").distinct().count()
    return find_overlapping_sets(visitors, min_shared).selectExpr(
        "set_a AS domain_a",
        "set_b AS domain_b",
        "shared AS shared_consumers",
        "shared / (size_a + size_b - shared) AS jaccard",
        f"double(shared) * {total_visitors} / (double(size_a) * size_b) AS lift",
    )
