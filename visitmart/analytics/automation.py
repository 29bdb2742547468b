"""Detection of automated or shared consumer IDs, devices and IP addresses."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    expr,
    greatest,
    lit,
    minute,
    when,
)

from visitmart.analytics.places import get_visit_coordinates
from visitmart.functions.dates import hour_start
from visitmart.functions.geo import great_circle_km
from visitmart.functions.text import OPT_OUT_DEVICE
from visitmart.operators.skew import salted_join
from visitmart.plans.reports import count_visits_by_month
from visitmart.sources.scratch import materialize

# Visitor kind -> identifier column.
VISITOR_COLUMNS = {"consumer": "agrid20", "device": "device_id", "ip": "ip_address"}

# Maximum plausible value of each signal for one person or household. Signals are measured over at
# most a day so that long histories are not penalized; only far_apart_hours is summed across days.
HUMAN_LIMITS = {
    "peak_per_minute": 20,
    "peak_per_hour": 200,
    "most_hours_in_day": 18,
    "far_apart_hours": 3,
    "consumers": 10,
    "devices": 10,
    "unknown_devices": 5,
}
PERSON_LIMITS = HUMAN_LIMITS | {"devices": 4}

# Impossible-travel threshold for visits within the same hour.
FAR_APART_KM = 900


def flag_automated_traffic(
    web_activity: DataFrame,
    geo_location: DataFrame,
    devices: DataFrame,
    limits: Mapping[str, int] = HUMAN_LIMITS,
    consumer_limits: Mapping[str, int] = PERSON_LIMITS,
) -> DataFrame:
    """Return one row per ``kind`` and ``visitor`` with its signals, ``score`` and ``reasons``.

    Bursts and round-the-clock activity indicate a bot. Impossible travel and high counts of
    consumers, devices or unregistered devices indicate an ID shared by several people. The score
    rises from 0 towards 1 with the strongest signal and exceeds 0.5 when that signal exceeds its
    limit. The visitor is then ``flagged``, and ``reasons`` lists the signals over their limits.

    Visits by flagged consumers are excluded from the signals of devices and IP addresses, which
    others may share. The opt-out device ID is excluded from device counts.
    """
    registered_devices = devices.select(
        "device_id", lit(True).alias("registered")
    ).distinct()
    visits = web_activity.select(
        "activity_id", "activity_timestamp", *VISITOR_COLUMNS.values()
    )
    visits = salted_join(visits, registered_devices, "device_id", "left")
    visits = materialize(
        visits.join(get_visit_coordinates(geo_location), "activity_id", "left")
    )
    consumer_visits = visits.withColumn("counts", lit(True))
    consumer_scores = materialize(
        _score_visitors(consumer_visits, ["consumer"], consumer_limits)
    )
    flagged_consumers = consumer_scores.where("flagged").selectExpr(
        "visitor AS agrid20", "false AS counts"
    )
    device_ip_visits = salted_join(visits, flagged_consumers, "agrid20", "left").fillna(
        {"counts": True}
    )
    return consumer_scores.union(
        _score_visitors(device_ip_visits, ["device", "ip"], limits)
    )


def _score_visitors(
    visits: DataFrame, kinds: Sequence[str], limits: Mapping[str, int]
) -> DataFrame:
    """Score visitors of the given kinds, using only visits where ``counts`` is true."""
    stack_args = ", ".join(f"'{kind}', {VISITOR_COLUMNS[kind]}" for kind in kinds)
    events = visits.selectExpr(
        "*", f"stack({len(kinds)}, {stack_args}) AS (kind, visitor)"
    )
    events = events.where("visitor IS NOT NULL")
    eligible_events = events.where("counts AND activity_timestamp IS NOT NULL")
    signals = (
        events.groupBy("kind", "visitor")
        .agg(count("*").alias("visits"))
        .join(
            _compute_cooccurrence_signals(eligible_events), ["kind", "visitor"], "left"
        )
        .join(_compute_rate_signals(eligible_events), ["kind", "visitor"], "left")
        .fillna(0)
    )
    return with_score_and_flags(signals, limits)


def with_score_and_flags(signals: DataFrame, limits: Mapping[str, float]) -> DataFrame:
    """Add ``score``, ``flagged`` and ``reasons`` by comparing signal columns to ``limits``."""
    max_ratio = greatest(
        lit(0.0), *(col(signal) / limit for signal, limit in limits.items())
    )
    violations = (when(col(signal) > limit, signal) for signal, limit in limits.items())
    return (
        signals.withColumn("score", max_ratio**2 / (1 + max_ratio**2))
        .withColumn("flagged", max_ratio > 1)
        .withColumn("reasons", when(col("flagged"), concat_ws(",", *violations)))
    )


def _compute_cooccurrence_signals(events: DataFrame) -> DataFrame:
    """Compute each visitor's maximum daily counts of distinct consumers and devices."""
    cooccurrences = events.selectExpr(
        "kind",
        "visitor",
        "date(activity_timestamp) AS day",
        "agrid20",
        "registered",
        f"nullif(device_id, '{OPT_OUT_DEVICE}') AS device_id",
    ).distinct()
    daily_counts = cooccurrences.groupBy("kind", "visitor", "day").agg(
        count_distinct("agrid20").alias("consumers"),
        count_distinct("device_id").alias("devices"),
        expr("count(DISTINCT IF(registered, NULL, device_id)) AS unknown_devices"),
    )
    return daily_counts.groupBy("kind", "visitor").agg(
        *(F.max(c).alias(c) for c in daily_counts.columns[3:])
    )


def _compute_rate_signals(events: DataFrame) -> DataFrame:
    """Compute peak activity and travel signals per visitor from minute, hour and day rollups."""
    bbox_aggs = (("south", F.min), ("north", F.max), ("west", F.min), ("east", F.max))
    event_time = col("activity_timestamp")
    minute_stats = (
        events.selectExpr(
            "*", "lat AS south", "lat AS north", "long AS west", "long AS east"
        )
        .groupBy(
            "kind", "visitor", hour_start(event_time).alias("hour"), minute(event_time)
        )
        .agg(
            count("*").alias("visits"),
            *(agg_fn(bound).alias(bound) for bound, agg_fn in bbox_aggs),
        )
    )
    hourly_stats = minute_stats.groupBy("kind", "visitor", "hour").agg(
        F.max("visits").alias("peak"),
        F.sum("visits").alias("visits"),
        *(agg_fn(bound).alias(bound) for bound, agg_fn in bbox_aggs),
    )
    bbox_diagonal_km = great_circle_km(
        expr("struct(south AS lat, west AS long)"),
        expr("struct(north AS lat, east AS long)"),
    )
    daily_stats = hourly_stats.groupBy("kind", "visitor", col("hour").cast("date")).agg(
        F.max("peak").alias("per_minute"),
        F.max("visits").alias("per_hour"),
        count("*").alias("hours"),
        count_if(bbox_diagonal_km > FAR_APART_KM).alias("far_apart"),
    )
    return daily_stats.groupBy("kind", "visitor").agg(
        F.max("per_minute").alias("peak_per_minute"),
        F.max("per_hour").alias("peak_per_hour"),
        F.max("hours").alias("most_hours_in_day"),
        F.sum("far_apart").alias("far_apart_hours"),
    )


def exclude_flagged_visits(web_activity: DataFrame, flags: DataFrame) -> DataFrame:
    """Filter out visits whose consumer, device or IP address is flagged in ``flags``.

    The opt-out device ID is ignored: it is always flagged because many people share it.
    """
    flags = flags.where(f"NOT (kind = 'device' AND visitor = '{OPT_OUT_DEVICE}')")

    def anti_join_flagged(visits: DataFrame, kind: str) -> DataFrame:
        join_key = VISITOR_COLUMNS[kind]
        flagged = flags.where(col("flagged") & (col("kind") == kind))
        flagged_ids = flagged.select(col("visitor").alias(join_key))
        return salted_join(
            visits, flagged_ids, join_key, "left_anti", skewed_like=web_activity
        )

    return reduce(anti_join_flagged, VISITOR_COLUMNS, web_activity).select(
        *web_activity.columns
    )


def monthly_human_visits(web_activity: DataFrame, flags: DataFrame) -> DataFrame:
    """Return monthly visit totals with ``human_visits``, which excludes flagged visitors."""
    total_counts = count_visits_by_month(web_activity).selectExpr(
        "*", "0L AS human_visits"
    )
    visits = web_activity.select("activity_timestamp", *VISITOR_COLUMNS.values())
    human_counts = count_visits_by_month(exclude_flagged_visits(visits, flags))
    return (
        total_counts.union(
            human_counts.selectExpr("activity_date", "0L", "total_visits")
        )
        .groupBy("activity_date")
        .agg(
            *(
                F.sum(column).alias(column)
                for column in ("total_visits", "human_visits")
            )
        )
    )
