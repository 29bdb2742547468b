"""Recommend domains using collaborative filtering."""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Normalizer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, desc, lit, lower

from visitmart.operators.keys import surrogate_keys
from visitmart.operators.ordered import apply_group_scans, row_number
from visitmart.operators.ranking import top_k_per_group
from visitmart.operators.skew import salted_join, get_shuffle_partitions
from visitmart.sources.scratch import materialize


def get_first_domain_visits(web_activity: DataFrame) -> DataFrame:
    """Return the first activity id (``first_visit``) per ``agrid20`` and lowercased ``domain``."""
    return (
        web_activity.where("agrid20 IS NOT NULL AND domain IS NOT NULL")
        .groupBy("agrid20", lower("domain").alias("domain"))
        .agg(F.min("activity_id").alias("first_visit"))
    )


def hold_out_latest(first_visits: DataFrame, min_sites: int = 3) -> DataFrame:
    """Drop the latest new domain of consumers with at least ``min_sites``, for use in evaluation."""
    latest_visits = first_visits.groupBy("agrid20").agg(
        F.max("first_visit").alias("first_visit"), count("*").alias("sites")
    )
    holdout = latest_visits.where(col("sites") >= min_sites)
    return first_visits.join(holdout, ["agrid20", "first_visit"], "left_anti")


def recommend_domains(first_visits: DataFrame, k: int = 10, seed: int = 1) -> DataFrame:
    """Return up to ``k`` unvisited domains per consumer, with ``position`` by descending ``score``.

    Implicit ALS learns user factors from all interactions, and k-means clusters those factors. A
    domain's score is the number of consumers in the cluster who visited it, with ties broken by
    global popularity. Domains are ranked once per cluster, and a consumer with n visited domains
    only needs the top n + k. The cost therefore scales with the number of interactions, with no
    cross join between consumers and domains.
    """
    first_visits = materialize(first_visits)
    # Use the popularity rank as the site id: it breaks ties and is more compact than the domain.
    popularity = first_visits.groupBy("domain").agg((-count("*")).alias("rarity"))
    site_ids = materialize(
        surrogate_keys(popularity.select("rarity", "domain"), "site").drop("rarity")
    )
    user_ids = surrogate_keys(first_visits.select("agrid20").distinct(), "person")
    interactions = apply_group_scans(
        first_visits, ["agrid20"], ["first_visit"], nth=row_number()
    )
    interactions = salted_join(
        interactions, user_ids, "agrid20", skewed_like=first_visits
    )
    interactions = salted_join(
        interactions, site_ids, "domain", skewed_like=first_visits
    )
    interactions = materialize(interactions.select("agrid20", "person", "site", "nth"))
    interactions = materialize(
        salted_join(
            interactions,
            _assign_preference_clusters(interactions, user_ids.count(), seed),
            "person",
        )
    )

    cluster_popularity = materialize(
        interactions.groupBy("taste", "site").agg((-count("*")).alias("rarity"))
    )
    ranked_sites = apply_group_scans(
        cluster_popularity, ["taste"], ["rarity", "site"], place=row_number()
    )
    # For a consumer with n visited domains, the top n + k include at least k unvisited ones.
    candidate_ranks = interactions.selectExpr(
        "agrid20",
        "taste",
        f"explode(IF(nth = 1, sequence(1L, {k + 1}L), array(nth + {k}))) place",
    )
    candidates = (
        salted_join(candidate_ranks, ranked_sites, ["taste", "place"])
        .selectExpr("agrid20", "site", "double(-rarity) AS score", "false AS visited")
        .union(candidate_ranks.selectExpr("agrid20", "place", "0D", "false"))
        .union(interactions.selectExpr("agrid20", "site", "0D", "true"))
        .groupBy("agrid20", "site")
        .agg(F.max("score").alias("score"), bool_or("visited").alias("visited"))
        .where("NOT visited")
    )
    top_candidates = top_k_per_group(
        candidates, ["agrid20"], [desc("score"), "site"], k
    )
    recommendations = salted_join(
        top_candidates, site_ids, "site", skewed_like=interactions
    )
    return recommendations.select("agrid20", "position", "domain", "score")


def _assign_preference_clusters(
    interactions: DataFrame, num_users: int, seed: int
) -> DataFrame:
    """Assign each ``person`` to one of about ``sqrt(num_users)`` clusters, in column ``taste``."""
    if num_users < 4:
        return interactions.selectExpr("person", "0 AS taste").distinct()
    als = ALS(
        userCol="person",
        itemCol="site",
        ratingCol="visited",
        implicitPrefs=True,
        rank=16,
        alpha=10.0,
        maxIter=6,
        seed=seed,
    ).setNumBlocks(math.isqrt(get_shuffle_partitions(interactions)))
    user_factors = als.fit(interactions.withColumn("visited", lit(1.0))).userFactors
    vectors = user_factors.select(
        "id", array_to_vector(col("features")).alias("factors")
    )
    normalizer = Normalizer(inputCol="factors", outputCol="features")
    unit_vectors = materialize(normalizer.transform(vectors).drop("factors"))
    model = KMeans(k=math.isqrt(num_users), maxIter=12, seed=seed).fit(unit_vectors)
    return model.transform(unit_vectors).selectExpr(
        "bigint(id) AS person", "prediction AS taste"
    )
