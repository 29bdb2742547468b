"""Star schema: four dimensions and the ranked visit fact table.

The fact grain is one row per combination of join matches, not per visit. Profiles are joined on
email only and geography on city and postal code only, so a shared email or a location associated
with several home states fans out a visit, and a null in any of those join keys drops it.
``visitmart.quality.fact_audit`` measures both effects; ``visit_grain_fact`` has one row per visit.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    monotonically_increasing_id,
    struct,
    when,
)

from visitmart.functions.dates import date_key, date_parts, day_of_week
from visitmart.functions.text import boolean_to_yn
from visitmart.operators.keys import reserve_key_ranges, surrogate_keys
from visitmart.operators.ordered import apply_group_scans, row_number, running_sum
from visitmart.operators.skew import HotKeys, salted_join
from visitmart.plans.current import get_current_prices, get_first_locations
from visitmart.session import run_concurrently
from visitmart.sources.scratch import ZSTD_WRITE_OPTIONS, materialize

LOCATION_KEYS = ("geo_city", "geo_postal_code")
SITE_KEYS = ("domain", "page_level_cat1")

# Natural values behind a fact row's surrogate keys. Used for tracing and not persisted.
TRACE_COLUMNS = (
    "activity_id",
    "agrid20",
    "email",
    "income_code",
    "city",
    "state",
    "zip",
    "domain",
    "category",
)
ORIGIN_COLUMNS = TRACE_COLUMNS[:2]

# Use a regular lookup join as long as no location has more geography entries than this.
_GEO_ENTRIES_THRESHOLD = 64


def dim_date(web_activity: DataFrame) -> DataFrame:
    """Return one row per visit date, plus an all-null row if any visit has no timestamp."""
    day = col("full_date")
    days = web_activity.select(
        col("activity_timestamp").cast("date").alias("full_date")
    )
    return days.distinct().select(
        date_key(day).alias("date_id"),
        day,
        *date_parts(day),
        day_of_week(day).alias("day_of_week"),
    )


def profiles(
    consumers: DataFrame, demographics: DataFrame, interests: DataFrame
) -> DataFrame:
    """Return the distinct combinations of name, email, income, marital and veteran status."""
    person_columns = ("first_name", "last_name", "email")
    # The result is distinct, so each input can be deduplicated first to limit join fan-out.
    people = consumers.select("agrid20", *person_columns).distinct()
    household = demographics.selectExpr(
        "agrid20", "estimated_income_code AS income_code", "marital_status"
    ).distinct()
    veteran = interests.select("agrid20", "il_veterans").distinct()
    details = household.join(veteran, "agrid20", "full")
    is_veteran = boolean_to_yn(col("il_veterans")).alias("is_veteran")
    return (
        salted_join(people, details, "agrid20", "left", skewed_like=consumers)
        .select(*person_columns, "income_code", "marital_status", is_veteran)
        .distinct()
    )


def dim_consumer(
    consumers: DataFrame, demographics: DataFrame, interests: DataFrame
) -> DataFrame:
    """Return ``profiles`` with surrogate keys assigned from 1 in sort order."""
    return surrogate_keys(profiles(consumers, demographics, interests), "consumer_id")


def places(
    geo_location: DataFrame, web_activity: DataFrame, addresses: DataFrame
) -> DataFrame:
    """Return the distinct visit locations, each paired with every home state of its visitors."""
    location = struct(*LOCATION_KEYS, "geo_lat", "geo_long").alias("spot")
    # Carry a numeric id instead of the location struct through the visit-grain joins.
    locations = geo_location.select(*LOCATION_KEYS, "geo_lat", "geo_long").distinct()
    locations = materialize(
        locations.select(location, monotonically_increasing_id().alias("spot_id"))
    )
    visit_locations = salted_join(
        geo_location.select("activity_id", location), locations, "spot"
    ).drop("spot")
    visitors = web_activity.select("activity_id", "agrid20").dropna()
    visitor_locations = salted_join(
        visit_locations, visitors, "activity_id", skewed_like=geo_location
    )
    home_states = addresses.select("agrid20", "state").distinct()
    visitor_locations = visitor_locations.drop("activity_id").distinct()
    return (
        salted_join(visitor_locations, home_states, "agrid20", skewed_like=web_activity)
        .select("spot_id", "state")
        .distinct()
        .join(locations, "spot_id")
        .select("spot.*", "state")
        .selectExpr(
            "geo_city AS city",
            "state",
            "geo_postal_code AS zip",
            "double(geo_lat) AS latitude",
            "double(geo_long) AS longitude",
        )
        .distinct()
    )


def dim_geography(
    geo_location: DataFrame, web_activity: DataFrame, addresses: DataFrame
) -> DataFrame:
    """Return ``places`` with surrogate keys assigned from 1 in sort order."""
    return surrogate_keys(places(geo_location, web_activity, addresses), "geo_id")


def get_distinct_sites(web_activity: DataFrame) -> DataFrame:
    """Return the distinct pairs of domain and page category, including nulls."""
    return web_activity.selectExpr("domain", "page_level_cat1 AS category").distinct()


def dim_source(web_activity: DataFrame) -> DataFrame:
    """Return the distinct sites with surrogate keys assigned from 1 in sort order."""
    return surrogate_keys(get_distinct_sites(web_activity), "source_id")


def count_email_matches(
    consumers: DataFrame, dim_consumer: DataFrame, properties: DataFrame
) -> DataFrame:
    """Count the fact join matches for each consumer id and email.

    A visit fans out to ``email_rows * profiles * prices`` rows through that email, and
    ``first_profile`` is the minimum key of those profiles. Matches are counted rather than joined,
    so a widely shared email costs no more here than any other.
    """
    email_counts = consumers.groupBy("agrid20", "email").agg(
        count("*").alias("email_rows")
    )
    profile_counts = dim_consumer.groupBy("email").agg(
        count("*").alias("profiles"), F.min("consumer_id").alias("first_profile")
    )
    property_counts = properties.groupBy("agrid20").agg(
        count("*").alias("property_rows")
    )
    matched = salted_join(email_counts, profile_counts, "email", skewed_like=consumers)
    return salted_join(
        matched, property_counts, "agrid20", "left", skewed_like=consumers
    ).withColumn("prices", expr("coalesce(property_rows, 1)"))


def rename_geography_keys(dim_geography: DataFrame) -> DataFrame:
    """Rename the dimension's city and postal code columns to match the location join keys."""
    return dim_geography.withColumnsRenamed(
        {"city": "geo_city", "zip": "geo_postal_code"}
    )


def fact_marketing(
    web_activity: DataFrame,
    consumers: DataFrame,
    geo_location: DataFrame,
    properties: DataFrame,
    dim_consumer: DataFrame,
    dim_geography: DataFrame,
    dim_source: DataFrame,
    *,
    traced: bool = False,
) -> DataFrame:
    """Build the fact table, ranked by time per consumer id. ``traced`` adds ``TRACE_COLUMNS``."""
    tables = (web_activity, consumers, geo_location, properties)
    fact = FactBlocks.of(
        *tables, dim_consumer, dim_geography, dim_source, with_sites=traced
    )
    return fact.rows(*(TRACE_COLUMNS if traced else ()))


@dataclass(frozen=True)
class FactBlocks:
    """Compact form of the fact table, with ranks and ids reserved before join fan-out.

    The fact table can be thousands of times larger than the visits. Each visit-location pair is a
    block that expands to its consumer's matches times its location's geography entries. A running
    sum over the blocks reserves the ranks, and a row's offset within its block is derived from its
    match and entry numbers. Ids are assigned the same way, within a range reserved per consumer.
    Expanded rows are never sorted or materialized in intermediate steps, and no step produces more
    of them than the fact table contains.
    """

    blocks: DataFrame
    matches: DataFrame
    row_count: int
    id_count: int
    by_consumer: HotKeys
    _with_entries: Callable[[DataFrame], DataFrame]

    @classmethod
    def of(
        cls,
        web_activity: DataFrame,
        consumers: DataFrame,
        geo_location: DataFrame,
        properties: DataFrame,
        dim_consumer: DataFrame,
        dim_geography: DataFrame,
        dim_source: DataFrame,
        *,
        with_sites: bool = False,
        needs_ids: Column | None = None,
    ) -> FactBlocks:
        """Reserve ranks for all visits, and ids from 1 for all or those matching ``needs_ids``."""
        spark = web_activity.sparkSession
        geo_entries = rename_geography_keys(dim_geography).select(
            *LOCATION_KEYS, "geo_id", "state"
        )
        entry_counts = geo_entries.groupBy(*LOCATION_KEYS).agg(
            expr("min(geo_id) place"), expr("count(*) entries")
        )
        entry_counts = materialize(entry_counts)
        running_sums = {"ranks_end": running_sum(col("entries"))}
        if needs_ids is not None:
            running_sums["ids_end"] = running_sum(
                when(needs_ids, col("entries")).otherwise(0)
            )

        def rank_blocks() -> DataFrame:
            visit_locations = _join_visit_locations(
                web_activity, geo_location, entry_counts, dim_source
            )
            visit_locations = materialize(
                visit_locations if with_sites else visit_locations.drop(*SITE_KEYS),
                **ZSTD_WRITE_OPTIONS,
            )
            order_by = ["activity_timestamp", "activity_id", "place"]
            return materialize(
                apply_group_scans(
                    visit_locations, ["agrid20"], order_by, **running_sums
                ),
                **ZSTD_WRITE_OPTIONS,
            )

        def number_entries() -> DataFrame:
            numbered = apply_group_scans(
                geo_entries, LOCATION_KEYS, ["geo_id"], entry=row_number()
            )
            keyed = salted_join(
                numbered,
                entry_counts.drop("entries"),
                LOCATION_KEYS,
                skewed_like=geo_entries,
            )
            return materialize(keyed)

        email_counts, blocks, numbered_entries = run_concurrently(
            spark,
            lambda: materialize(
                count_email_matches(consumers, dim_consumer, properties)
            ),
            rank_blocks,
            number_entries,
        )
        ids_end = (
            col("ranks_end") if needs_ids is None else when(needs_ids, col("ids_end"))
        )
        blocks = blocks.withColumn("ids_end", ids_end)
        consumer_stats = materialize(
            _aggregate_blocks_by_consumer(blocks, email_counts)
        )
        (id_ranges, id_count), (row_count, max_entries) = run_concurrently(
            spark,
            lambda: reserve_key_ranges(consumer_stats, "agrid20", "ids", "ids_before"),
            consumer_stats.selectExpr(
                "nvl(sum(matches * entries), 0)", "nvl(max(widest), 0)"
            ).first,
        )
        match_counts = consumer_stats.select("agrid20", "matches")
        is_low_fanout = max_entries <= _GEO_ENTRIES_THRESHOLD

        def build_entry_lookup() -> Callable[[DataFrame], DataFrame]:
            if is_low_fanout:
                return partial(
                    salted_join, lookup=numbered_entries, on="place", skewed_like=blocks
                )
            blocks_with_counts = salted_join(blocks, match_counts, "agrid20")
            location_hot_keys = HotKeys.by_output(
                blocks_with_counts, "place", "entries", "matches", row_count
            )
            return partial(location_hot_keys.join, lookup=numbered_entries)

        consumer_ranges = id_ranges.join(match_counts, "agrid20")
        weight_column = "entries" if is_low_fanout else "blocks"
        matches, consumer_hot_keys, with_entries = run_concurrently(
            spark,
            lambda: _number_consumer_matches(
                email_counts,
                consumer_ranges,
                consumers,
                dim_consumer,
                properties,
                row_count,
            ),
            lambda: HotKeys.by_output(
                consumer_stats, "agrid20", "matches", weight_column, row_count
            ),
            build_entry_lookup,
        )
        return cls(
            blocks, matches, row_count, id_count, consumer_hot_keys, with_entries
        )

    def rows(self, *extra_columns: str) -> DataFrame:
        """Expand ``blocks`` into fact rows, with extra block, match or geography entry columns."""
        offset_expr = "match * entries + entry"
        expanded = self._with_entries(self.by_consumer.join(self.blocks, self.matches))
        return expanded.withColumnsRenamed(
            {
                "geo_city": "city",
                "geo_postal_code": "zip",
                "page_level_cat1": "category",
            }
        ).selectExpr(
            f"ids_before + (ids_end - entries) * matches + {offset_expr} AS fact_id",
            "consumer_id",
            "geo_id",
            "source_id",
            "double(purchase_price) AS purchase_price",
            "activity_timestamp AS visit_timestamp",
            f"(ranks_end - entries) * matches + {offset_expr} AS user_visit_rank",
            *extra_columns,
        )


def _join_visit_locations(
    web_activity: DataFrame,
    geo_location: DataFrame,
    entry_counts: DataFrame,
    dim_source: DataFrame,
) -> DataFrame:
    """Join visits to their locations, adding the source, ``place`` key and ``entries`` count."""
    visits = salted_join(
        web_activity.select("activity_id", "agrid20", "activity_timestamp", *SITE_KEYS),
        dim_source.withColumnRenamed("category", "page_level_cat1"),
        SITE_KEYS,
    ).dropna(subset="agrid20")
    locations = salted_join(
        geo_location.select("activity_id", *LOCATION_KEYS), entry_counts, LOCATION_KEYS
    ).drop(*LOCATION_KEYS)
    return salted_join(locations, visits, "activity_id", skewed_like=geo_location)


def _aggregate_blocks_by_consumer(
    blocks: DataFrame, email_counts: DataFrame
) -> DataFrame:
    """Count the blocks, entries, matches and required ids for each consumer with fact rows."""
    block_stats = blocks.groupBy("agrid20").agg(
        count("*").alias("blocks"),
        F.sum("entries").alias("entries"),
        F.max("entries").alias("widest"),
        F.max("ids_end").alias("ids_end"),
    )
    match_counts = email_counts.groupBy("agrid20").agg(
        expr("sum(email_rows * profiles * prices) matches")
    )
    return block_stats.join(match_counts, "agrid20").withColumn(
        "ids", expr("nvl(ids_end, 0) * matches")
    )


def _number_consumer_matches(
    email_counts: DataFrame,
    id_ranges: DataFrame,
    consumers: DataFrame,
    dim_consumer: DataFrame,
    properties: DataFrame,
    fact_row_count: int,
) -> DataFrame:
    """Return the profile-price pairs per consumer in ``id_ranges``, indexed from 0 as ``match``."""
    profiles = dim_consumer.select("email", "consumer_id", "income_code")
    null_prices = (
        email_counts.where("property_rows IS NULL")
        .selectExpr("agrid20", "NULL", "1L")
        .distinct()
    )
    price_counts = (
        properties.groupBy("agrid20", "purchase_price").count().union(null_prices)
    )
    email_matches_expr = "email_rows * profiles"
    email_running_sum = running_sum(expr(email_matches_expr))
    price_running_sum = running_sum(col("count"))

    def number_emails() -> DataFrame:
        numbered = apply_group_scans(
            email_counts,
            ["agrid20"],
            ["email"],
            consumers,
            emails_end=email_running_sum,
        )
        return materialize(
            salted_join(numbered, id_ranges, "agrid20", skewed_like=consumers)
        )

    numbered_emails, numbered_profiles, numbered_prices = run_concurrently(
        email_counts.sparkSession,
        number_emails,
        lambda: apply_group_scans(
            profiles, ["email"], ["consumer_id"], consumers, profile=row_number()
        ),
        lambda: apply_group_scans(
            materialize(price_counts),
            ["agrid20"],
            ["purchase_price"],
            prices_end=price_running_sum,
        ),
    )
    email_hot_keys, consumer_hot_keys = run_concurrently(
        email_counts.sparkSession,
        lambda: HotKeys.by_output(
            numbered_emails, "email", "profiles", "email_rows", fact_row_count
        ),
        lambda: HotKeys.by_output(
            numbered_emails, "agrid20", "prices", email_matches_expr, fact_row_count
        ),
    )
    exploded_emails = numbered_emails.withColumn(
        "copy", expr("explode(sequence(1, email_rows))")
    )
    exploded_prices = numbered_prices.withColumn(
        "price", expr("explode(sequence(prices_end - count, prices_end - 1))")
    )
    return consumer_hot_keys.join(
        email_hot_keys.join(exploded_emails, numbered_profiles), exploded_prices
    ).selectExpr(
        "agrid20",
        "ids_before",
        "matches",
        *profiles.columns,
        "purchase_price",
        "(emails_end - copy * profiles + profile - 1) * prices + price AS match",
    )


def visit_grain_fact(
    web_activity: DataFrame, geo_location: DataFrame, properties: DataFrame
) -> DataFrame:
    """Return exactly one fact row per visit with its date key, first location and current price."""
    visits = web_activity.select(
        "activity_id",
        "agrid20",
        date_key(col("activity_timestamp")).alias("date_id"),
        col("activity_timestamp").alias("visit_timestamp"),
        "domain",
        col("page_level_cat1").alias("category"),
    )
    first_locations = get_first_locations(geo_location, *LOCATION_KEYS).toDF(
        "activity_id", "city", "zip"
    )
    return (
        salted_join(visits, get_current_prices(properties), "agrid20", "left")
        .join(first_locations, "activity_id", "left")
        .select(*visits.columns, "city", "zip", "purchase_price")
    )
