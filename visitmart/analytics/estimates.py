"""Sketch-based aggregations that avoid shuffling one row per consumer or page."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    least,
    percentile_approx,
    spark_partition_id,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    theta_union_agg,
    when,
    xxhash64,
)

from visitmart.functions.dates import first_of_month
from visitmart.operators.keys import assign_keys
from visitmart.operators.skew import salted_join
from visitmart.plans.current import get_current_addresses
from visitmart.sources.scratch import materialize

# Sketches of 2 ** 14 entries have a standard error of 0.8%, so a 5% error is about six sigma.
_SKETCH_BITS = 14

# Number of salt buckets in which a group's partial sketches are merged before the final merge.
_MERGE_GROUPS = 512

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1_000

# Ratio of the frequent-page threshold to the average visit count per hash bucket.
_BUCKET_HEADROOM = 32


def _hash_for_sketch(column: str) -> Column:
    """Hash non-null values so that empty strings, which sketches otherwise skip, are counted."""
    return when(isnotnull(column), xxhash64(column))


def _merge_salt() -> Column:
    """Return a salt that distributes the merge of a group's partial sketches (one per split)."""
    return spark_partition_id() % _MERGE_GROUPS


def approx_reach(web_activity: DataFrame) -> DataFrame:
    """Return visits and HyperLogLog distinct consumer and device counts per month and category."""
    month = first_of_month(col("activity_timestamp")).alias("visit_month")
    return (
        web_activity.withColumn("part", _merge_salt())
        .groupBy(month, col("page_level_cat1").alias("category"), "part")
        .agg(
            count("*").alias("visits"),
            hll_sketch_agg(_hash_for_sketch("agrid20"), _SKETCH_BITS).alias(
                "consumers"
            ),
            hll_sketch_agg(_hash_for_sketch("device_id"), _SKETCH_BITS).alias(
                "devices"
            ),
        )
        .groupBy("visit_month", "category")
        .agg(
            F.sum("visits").alias("visits"),
            hll_sketch_estimate(hll_union_agg("consumers")).alias("consumers"),
            hll_sketch_estimate(hll_union_agg("devices")).alias("devices"),
        )
    )


def approx_audience_overlap(web_activity: DataFrame) -> DataFrame:
    """Estimate the consumer union and intersection sizes for each pair of page categories.

    A single scan builds one theta sketch per category. The cost of pairing the sketches scales
    with the number of output rows, not the number of visits.
    """
    sketches = (
        web_activity.where("agrid20 IS NOT NULL AND page_level_cat1 IS NOT NULL")
        .withColumn("part", _merge_salt())
        .groupBy("page_level_cat1", "part")
        .agg(
            theta_sketch_agg(_hash_for_sketch("agrid20"), _SKETCH_BITS).alias("sketch")
        )
        .groupBy("page_level_cat1")
        .agg(theta_union_agg("sketch", _SKETCH_BITS).alias("sketch"))
    )
    indexed_sketches = assign_keys(sketches, "number")
    left_sketches = indexed_sketches.toDF("own_number", "one", "one_sketch").where(
        "own_number > 1"
    )
    pairs = left_sketches.withColumn(
        "number", expr("explode(sequence(1, own_number - 1))")
    ).join(indexed_sketches.toDF("number", "other", "other_sketch"), "number")
    union_size = theta_sketch_estimate(
        theta_union("one_sketch", "other_sketch", _SKETCH_BITS)
    )
    intersection_size = theta_sketch_estimate(
        theta_intersection("one_sketch", "other_sketch")
    )
    return pairs.select(
        least("one", "other").alias("category_a"),
        greatest("one", "other").alias("category_b"),
        union_size.alias("either_consumers"),
        least(intersection_size, union_size).alias("both_consumers"),
    )


def approx_price_quantiles(properties: DataFrame, addresses: DataFrame) -> DataFrame:
    """Estimate the 10th, 50th and 90th percentiles of property prices per current home state."""
    prices = properties.where("purchase_price > 0").select("agrid20", "purchase_price")
    quantiles = percentile_approx("purchase_price", [0.1, 0.5, 0.9], _QUANTILE_ACCURACY)
    return (
        salted_join(
            prices, get_current_addresses(addresses, "state"), "agrid20", "left"
        )
        .groupBy("state")
        .agg(count("*").alias("prices"), quantiles.alias("at"))
        .selectExpr("state", "prices", "at[0] AS p10", "at[1] AS p50", "at[2] AS p90")
    )


def approx_frequent_pages(
    web_activity: DataFrame, min_share: float = 0.0006
) -> DataFrame:
    """Return pages with at least ``min_share`` of the visits, without shuffling the long tail.

    The first pass counts visits in a fixed number of hash buckets. A bucket's count is an upper
    bound for each of its pages, so the second pass only counts pages in buckets that meet the
    threshold. The result is exact.
    """
    num_buckets = int(_BUCKET_HEADROOM / min_share)
    pages = web_activity.where("domain IS NOT NULL AND page IS NOT NULL").selectExpr(
        "domain", "page", f"pmod(xxhash64(domain, page), {num_buckets}) AS bucket"
    )
    bucket_counts = materialize(pages.groupBy("bucket").count())
    min_visits = round(
        min_share * (bucket_counts.agg(F.sum("count")).first()[0] or 0), 6
    )
    # Safe to broadcast: at most 1 / min_share buckets can meet the threshold.
    candidate_buckets = broadcast(
        bucket_counts.where(col("count") >= min_visits).select("bucket")
    )
    return (
        pages.join(candidate_buckets, "bucket", "left_semi")
        .groupBy("domain", "page")
        .agg(count("*").alias("visits"))
        .where(col("visits") >= min_visits)
    )
