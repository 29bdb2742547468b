"""Audience analytics: consumer profiles, list affinities, prices and campaign audiences."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
    struct,
)

from visitmart.analytics.visits import QUOTE_CATEGORY
from visitmart.operators.ordered import apply_group_scans, running_sum
from visitmart.operators.skew import salted_join
from visitmart.plans.current import (
    get_current_addresses,
    get_current_prices,
    get_max_income_codes,
)
from visitmart.schema import INTEREST_LISTS
from visitmart.sources.exports import write_export
from visitmart.sources.scratch import materialize

AUDIENCE = "audience"
BUYING_CATEGORIES = ("financing", QUOTE_CATEGORY)


def consumer_profile(
    consumers: DataFrame, addresses: DataFrame, web_activity: DataFrame
) -> DataFrame:
    """Return one row per consumer with email count, current city and state, and visit metrics."""
    email_counts = (
        consumers.where("agrid20 IS NOT NULL")
        .groupBy("agrid20")
        .agg(count_distinct("email").alias("emails"))
    )
    visit_stats = web_activity.groupBy("agrid20").agg(
        count("*").alias("visits"),
        count_distinct("device_id").alias("devices"),
        F.min("activity_timestamp").alias("first_visit"),
        F.max("activity_timestamp").alias("last_visit"),
    )
    top_categories = (
        web_activity.where("page_level_cat1 IS NOT NULL")
        .groupBy("agrid20", "page_level_cat1")
        .count()
        .groupBy("agrid20")
        .agg(
            expr("min(struct(-count, page_level_cat1)).page_level_cat1 AS top_category")
        )
    )
    return (
        email_counts.join(
            get_current_addresses(addresses, "city", "state"), "agrid20", "left"
        )
        .join(visit_stats, "agrid20", "left")
        .join(top_categories, "agrid20", "left")
        .fillna(0, subset=["visits", "devices"])
    )


def household_summary(
    consumers: DataFrame, interests: DataFrame, web_activity: DataFrame
) -> DataFrame:
    """Aggregate consumers, vehicle owners and visits by household, the unit used for mailings.

    A consumer who is listed under two households counts in both.
    """
    members = consumers.select("agrid15", "agrid20").dropna().distinct()
    owner_flags = interests.groupBy("agrid20").agg(bool_or("il_vin").alias("owner"))
    visit_stats = web_activity.groupBy("agrid20").agg(
        count("*").alias("visits"), F.max("activity_timestamp").alias("last_visit")
    )
    consumer_stats = owner_flags.join(visit_stats, "agrid20", "full")
    return (
        salted_join(members, consumer_stats, "agrid20", "left", skewed_like=consumers)
        .groupBy("agrid15")
        .agg(
            count("*").alias("consumers"),
            count_if("owner").alias("vehicle_owners"),
            expr("sum(coalesce(visits, 0)) AS visits"),
            F.max("last_visit").alias("last_visit"),
        )
    )


def price_by_income(properties: DataFrame, demographics: DataFrame) -> DataFrame:
    """Compute mean and exact median property price per income code, counting each consumer once.

    Spark's exact percentile holds a group's values in one task. To avoid that, count rows per
    price and use the cumulative count to find the one or two middle values.
    """
    owners = get_current_prices(properties.where("purchase_price > 0")).join(
        get_max_income_codes(demographics), "agrid20", "left"
    )
    # Wrap the income code in a struct to make the join key null-safe.
    price_counts = materialize(
        owners.groupBy(struct("income_code").alias("band"), "purchase_price").count()
    )
    band_stats = price_counts.groupBy("band").agg(
        F.sum("count").alias("consumers"),
        expr("double(sum(purchase_price * count)) / sum(count) AS mean_price"),
    )
    cumulative_counts = apply_group_scans(
        price_counts, ["band"], ["purchase_price"], up_to=running_sum(col("count"))
    )
    return (
        salted_join(cumulative_counts, band_stats, "band", skewed_like=price_counts)
        .where("2 * (up_to - count) <= consumers AND consumers <= 2 * up_to")
        .groupBy("band.income_code", "consumers", "mean_price")
        .agg(avg("purchase_price").cast("double").alias("median_price"))
    )


def interest_list_affinity(interests: DataFrame, web_activity: DataFrame) -> DataFrame:
    """Compute each interest list's lift in page category reach over the overall population."""
    list_columns = list(INTEREST_LISTS)
    memberships = interests.groupBy("agrid20").agg(
        *(bool_or(c).alias(c) for c in list_columns)
    )
    # Also count every visit under a null category, whose row provides the population totals.
    category_visits = web_activity.selectExpr(
        "agrid20", "explode(array(page_level_cat1, NULL)) category"
    )
    category_counts = materialize(
        salted_join(
            category_visits.distinct(), memberships, "agrid20", skewed_like=web_activity
        )
        .groupBy("category")
        .agg(
            count("*").alias("everyone"), *(count_if(c).alias(c) for c in list_columns)
        )
    )
    list_counts = category_counts.unpivot(
        ["category", "everyone"], list_columns, "list_name", "visitors"
    )
    list_sizes = list_counts.where("category IS NULL").selectExpr(
        "list_name", "visitors AS members", "everyone AS population"
    )
    # Safe to broadcast: list_sizes has one row per interest list.
    return (
        list_counts.where("category IS NOT NULL AND visitors > 0")
        .join(broadcast(list_sizes), "list_name")
        .selectExpr(
            "list_name",
            "category",
            "members",
            "visitors",
            "(visitors / members) / (everyone / population) AS affinity",
        )
    )


def campaign_audience(
    interests: DataFrame,
    web_activity: DataFrame,
    consumers: DataFrame,
    since: str,
    categories: Sequence[str] = BUYING_CATEGORIES,
) -> DataFrame:
    """Return valid email hashes of vehicle owners who visited ``categories`` at or after ``since``.

    The result has no names, plaintext emails or consumer IDs, so it can be sent to an ad platform.
    """
    is_recent = col("activity_timestamp") >= lit(since).cast("timestamp_ntz")
    shoppers = (
        web_activity.where(is_recent & col("page_level_cat1").isin(*categories))
        .groupBy("agrid20")
        .agg(F.max("activity_timestamp").alias("last_visit"))
        .join(interests.where("il_vin").select("agrid20").distinct(), "agrid20")
    )
    email_hashes = (
        consumers.where(col("sha256_email").rlike(r"\A[0-9a-fA-F]{64}\z"))
        .selectExpr(
            "agrid20", "translate(sha256_email, 'ABCDEF', 'abcdef') AS sha256_email"
        )
        .distinct()
    )
    return (
        salted_join(email_hashes, shoppers, "agrid20", skewed_like=consumers)
        .groupBy("sha256_email")
        .agg(count("*").alias("consumers"), F.max("last_visit").alias("last_visit"))
    )


def export_audience(audience: DataFrame, output_dir: str) -> DataFrame:
    """Export ``audience`` to ``output_dir``, replacing any previous export, and read it back."""
    return write_export(audience, output_dir, AUDIENCE)
