"""Segment consumers by browsing interests."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, expr

from visitmart.models.features import count_category_visits, compute_category_shares
from visitmart.operators.skew import salted_join
from visitmart.sources.scratch import materialize


def consumer_segments(
    web_activity: DataFrame, num_segments: int = 6, seed: int = 1
) -> DataFrame:
    """Cluster consumers by k-means on each page category's share of their visits.

    ``distance`` is the squared Euclidean distance to the centroid of the consumer's ``segment``,
    over all categories.
    """
    visit_counts = materialize(count_category_visits(web_activity))
    shares, num_categories = compute_category_shares(visit_counts)
    if num_categories == 0:
        return shares.selectExpr("agrid20", "visits", "0L AS segment", "0D AS distance")
    vectors = materialize(shares)
    model = KMeans(featuresCol="shares", k=num_segments, seed=seed, tol=1e-2).fit(
        vectors
    )
    assignments = model.transform(vectors).selectExpr(
        "agrid20", "visits", "bigint(prediction) segment"
    )
    return _with_centroid_distances(materialize(assignments), visit_counts)


def _with_centroid_distances(
    assignments: DataFrame, visit_counts: DataFrame
) -> DataFrame:
    """Add each consumer's squared ``distance`` to their segment's centroid.

    Only visited categories have rows. The centroid's squared norm accounts for the rest.
    """
    shares = salted_join(visit_counts, assignments, "agrid20").withColumn(
        "share", expr("count / visits")
    )
    segment_sizes = assignments.groupBy("segment").agg(count("*").alias("size"))
    # Both broadcast tables have only one row per segment.
    centroids = materialize(
        shares.groupBy("segment", "category")
        .agg(F.sum("share").alias("total"))
        .join(broadcast(segment_sizes), "segment")
        .selectExpr("segment", "category", "total / size AS mean")
    )
    squared_norms = centroids.groupBy("segment").agg(expr("sum(mean * mean) AS length"))
    category_means = centroids.withColumnRenamed("segment", "mean_of")
    return (
        salted_join(shares, category_means, "category", skewed_like=visit_counts)
        .where("mean_of = segment")
        .groupBy(*assignments.columns)
        .agg(expr("sum(share * (share - 2 * mean)) AS own"))
        .join(broadcast(squared_norms), "segment")
        .selectExpr(*assignments.columns, "greatest(own + length, 0D) AS distance")
    )
