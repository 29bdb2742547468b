"""Audit the row loss and fan-out caused by each join in the fact table build."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from visitmart.operators.skew import salted_join
from visitmart.plans.star import LOCATION_KEYS, rename_geography_keys

# Row count per activity after each join, computed from its match counts.
_ROWS_AFTER_JOIN = {
    "web_activity": "1",
    "consumers": "identities",
    "dim_consumer": "profiles",
    "geo_location": "profiles * locations",
    "dim_geography": "profiles * entries",
    "dim_source": "profiles * entries * sources",
    "properties": "profiles * entries * sources * greatest(homes, 1)",
}


def fact_join_audit(
    web_activity: DataFrame,
    consumers: DataFrame,
    geo_location: DataFrame,
    properties: DataFrame,
    dim_consumer: DataFrame,
    dim_geography: DataFrame,
) -> DataFrame:
    """Return the row count, remaining activities and maximum rows per activity after each join.

    The audit multiplies match counts, so its cost does not grow with join fan-out. Run it before a
    build to find out how large the fact table will be. The dimensions do not need surrogate keys.
    """
    profile_counts = dim_consumer.groupBy("email").agg(count("*").alias("profiles"))
    per_consumer = (
        salted_join(
            consumers.select("agrid20", "email"), profile_counts, "email", "left"
        )
        .groupBy("agrid20")
        .agg(count("*").alias("identities"), F.sum("profiles").alias("profiles"))
        .join(
            properties.groupBy("agrid20").agg(count("*").alias("homes")),
            "agrid20",
            "left",
        )
    )
    entry_counts = (
        rename_geography_keys(dim_geography)
        .groupBy(*LOCATION_KEYS)
        .agg(count("*").alias("entries"))
    )
    per_activity = (
        salted_join(
            geo_location.select("activity_id", *LOCATION_KEYS),
            entry_counts,
            LOCATION_KEYS,
            "left",
        )
        .groupBy("activity_id")
        .agg(count("*").alias("locations"), F.sum("entries").alias("entries"))
    )
    # The source dimension is built from these visits, so every non-null join key matches one row.
    visits = web_activity.selectExpr(
        "activity_id",
        "agrid20",
        "int(domain IS NOT NULL AND page_level_cat1 IS NOT NULL) sources",
    )
    visit_groups = (
        visits.join(per_activity, "activity_id", "left")
        .groupBy("agrid20", "locations", "entries", "sources")
        .agg(count("*").alias("visits"))
        .join(per_consumer, "agrid20", "left")
        .fillna(0)
    )
    stack_args = ", ".join(
        f"""{step}L, '{table}', coalesce(sum(visits * {fanout_expr}), 0),
            coalesce(sum(visits) FILTER (WHERE {fanout_expr} > 0), 0), coalesce(max({fanout_expr}), 0L)"""
        for step, (table, fanout_expr) in enumerate(_ROWS_AFTER_JOIN.items())
    )
    output_columns = "step, matched_table, row_count, activities, max_rows_per_activity"
    return visit_groups.selectExpr(
        f"stack({len(_ROWS_AFTER_JOIN)}, {stack_args}) AS ({output_columns})"
    )
