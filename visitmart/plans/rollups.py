"""Roll up the fact table by year, quarter, state and category, with subtotals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    count,
    expr,
    lit,
    shiftright,
    when,
)

from visitmart.functions.dates import date_parts
from visitmart.operators.skew import salted_join
from visitmart.plans.star import (
    LOCATION_KEYS,
    SITE_KEYS,
    rename_geography_keys,
    count_email_matches,
)
from visitmart.sources.scratch import materialize

_LEVELS = ("year", "quarter", "state", "category")


def stored_star_rollup(
    fact_marketing: DataFrame, dim_geography: DataFrame, dim_source: DataFrame
) -> DataFrame:
    """Roll up fact row, distinct profile and distinct location counts from the stored star schema.

    ``level`` is the number of grouping columns, which distinguishes subtotals from null values.
    """
    dated_fact_df = fact_marketing.select("*", *date_parts(col("visit_timestamp")))
    grouped = dated_fact_df.groupBy(
        "year", "quarter", "consumer_id", "geo_id", "source_id"
    )
    counts_df = grouped.agg(count("*").alias("fact_rows"))
    states_df = dim_geography.select("geo_id", "state")
    categories_df = dim_source.select("source_id", "category")
    counts_df = salted_join(counts_df, states_df, "geo_id", skewed_like=fact_marketing)
    counts_df = materialize(
        salted_join(counts_df, categories_df, "source_id", skewed_like=fact_marketing)
    )
    return _roll_up(counts_df, counts_df.withColumn("profiles", lit(1)))


def star_rollup(
    web_activity: DataFrame,
    consumers: DataFrame,
    geo_location: DataFrame,
    properties: DataFrame,
    dim_consumer: DataFrame,
    dim_geography: DataFrame,
) -> DataFrame:
    """Compute the same result as ``stored_star_rollup`` without building the fact table.

    Visits are pre-aggregated by email and location, so joins multiply counts instead of rows.
    Profiles that share an email always occur together, so the first one represents the group.
    """
    visits_df = web_activity.dropna(subset=["agrid20", *SITE_KEYS]).select(
        "activity_id",
        "agrid20",
        *date_parts(col("activity_timestamp")),
        col("page_level_cat1").alias("category"),
    )
    group_columns = ("year", "quarter", "category", *LOCATION_KEYS)
    locations_df = geo_location.select("activity_id", *LOCATION_KEYS).dropna()
    locations_df = salted_join(
        locations_df, visits_df, "activity_id", skewed_like=geo_location
    )
    counts_df = locations_df.groupBy("agrid20", *group_columns).count()
    email_matches_df = count_email_matches(consumers, dim_consumer, properties)
    counts_df = materialize(
        salted_join(counts_df, email_matches_df, "agrid20", skewed_like=web_activity)
        .groupBy(*group_columns, col("first_profile").alias("consumer_id"), "profiles")
        .agg(expr("sum(count * email_rows * profiles * prices) AS fact_rows"))
    )

    geography_df = rename_geography_keys(dim_geography).select(
        *LOCATION_KEYS, "state", "geo_id"
    )
    location_counts_df = counts_df.groupBy(*group_columns).agg(
        F.sum("fact_rows").alias("fact_rows")
    )
    return _roll_up(
        salted_join(geography_df, location_counts_df, LOCATION_KEYS),
        salted_join(counts_df, geography_df.drop("geo_id").distinct(), LOCATION_KEYS),
    )


def _roll_up(locations_df: DataFrame, profiles_df: DataFrame) -> DataFrame:
    """Roll up exact distinct counts using bitmaps of 64 consecutive dimension keys each.

    Bitmaps merge with bitwise OR, so every level is derived from the finest grain instead of from
    five copies of the input. Each key in ``profiles_df`` is weighted by its ``profiles`` column.
    """

    def build_bitmaps(df: DataFrame, key_column: str, weight_expr: str) -> DataFrame:
        return df.groupBy(
            *_LEVELS,
            lit(key_column).alias("key"),
            shiftright(key_column, 6).alias("word"),
            expr(f"bigint({weight_expr}) AS weight"),
        ).agg(
            expr(f"bit_or(shiftleft(1L, int({key_column} & 63))) AS bits"),
            F.sum("fact_rows").alias("fact_rows"),
        )

    bitmaps_df = build_bitmaps(locations_df, "geo_id", "1").union(
        build_bitmaps(
            profiles_df.withColumn("fact_rows", lit(0)), "consumer_id", "profiles"
        )
    )
    rollup_columns = [
        when(col("level") > depth, col(name)).alias(name)
        for depth, name in enumerate(_LEVELS)
    ]
    return (
        bitmaps_df.withColumn("level", expr(f"explode(sequence(0L, {len(_LEVELS)}L))"))
        .groupBy("level", *rollup_columns, "key", "word", "weight")
        .agg(
            bit_count(bit_or("bits")).alias("keys"),
            F.sum("fact_rows").alias("fact_rows"),
        )
        .groupBy("level", *_LEVELS)
        .agg(
            F.sum("fact_rows").alias("fact_rows"),
            expr("sum(keys * weight) FILTER (WHERE key = 'consumer_id') AS profiles"),
            expr("sum(keys) FILTER (WHERE key = 'geo_id') AS places"),
        )
    )
