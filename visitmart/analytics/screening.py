"""Visit-level bot detection.

Blocking by ID would be too coarse: a bot may reuse a person's ID or a household's IP address, and
may rotate one of its own IDs. Each visit therefore gets three composite keys (``trail``), one per
pair of consumer ID, device ID and IP address. A bot that rotates one ID keeps the key formed by the
other two, and a bot that reuses an ID shares no key with its owner. Visits are split into sessions
(``stint``) per key on inactivity gaps, and a session is flagged if its view rate, active hours or
distinct consumer, device or city count exceeds what is plausible for a human.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    explode,
    expr,
    isnull,
    least,
    lit,
    make_dt_interval,
    minute,
    nullif,
    struct,
    upper,
    when,
    xxhash64,
)

from visitmart.analytics.automation import VISITOR_COLUMNS, with_score_and_flags
from visitmart.functions.dates import hour_start
from visitmart.functions.text import OPT_OUT_DEVICE
from visitmart.operators.ordered import OrderedGroups, lag_row, running_sum
from visitmart.operators.skew import salted_join
from visitmart.sources.scratch import materialize

# Maximum plausible values for a single human session.
SESSION_LIMITS = {
    "peak_per_minute": 6,
    "active_hours": 10,
    "consumers": 3,
    "devices": 3,
    "cities": 3,
}
SESSION_GAP_HOURS = 4
SHARED_ID_THRESHOLD = 3

_ID_COLUMNS = tuple(VISITOR_COLUMNS.values())


def screen_visits(
    visits: DataFrame,
    limits: Mapping[str, int] = SESSION_LIMITS,
    gap_hours: int = SESSION_GAP_HOURS,
    shared_id_threshold: int = SHARED_ID_THRESHOLD,
) -> DataFrame:
    """Return one row per visit with ``visit_id``, signals, ``score``, ``flagged`` and ``reasons``.

    Each signal is the maximum across the visit's sessions, or 0 if it has no timestamp or no IDs.
    ``scripted_share`` is the fraction of timestamped views with the same three IDs that exceed a
    limit; above 0.5, the remaining visits with those IDs are flagged too. Duplicate page views are
    counted once, and cities are compared case-insensitively.

    An ID is considered shared (e.g. a carrier IP address) if, on a single day, it occurs with more
    than ``shared_id_threshold`` distinct values of each other ID type. Shared IDs and the opt-out
    device ID are treated as null, so a bot that rotates two IDs every few visits is not detected.
    """
    timestamp = col("activity_timestamp")
    normalised_visits = visits.select(
        "visit_id",
        "agrid20",
        "ip_address",
        nullif("device_id", lit(OPT_OUT_DEVICE)).alias("device_id"),
        (hour_start(timestamp) + make_dt_interval(mins=minute(timestamp))).alias(
            "minute"
        ),
        upper("geo_city").alias("city"),
        xxhash64("domain", "page").alias("view"),
    )
    keyed_visits = materialize(
        _nullify_shared_ids(normalised_visits, shared_id_threshold).select(
            "visit_id",
            "view",
            struct(*_ID_COLUMNS).alias("visitor"),
            struct("minute", "city").alias("moment"),
        )
    )
    key_cols = ["visitor", "moment"]
    view_counts = materialize(
        keyed_visits.where("moment.minute IS NOT NULL")
        .groupBy(*key_cols)
        .agg(count_distinct("view").alias("views"))
    )
    session_signals = materialize(
        _compute_session_signals(materialize(_sessionize(view_counts, gap_hours)))
    )
    scripted_shares = (
        with_score_and_flags(session_signals, limits)
        .groupBy("visitor")
        .agg(expr("sum(IF(flagged, views, 0)) / sum(views) AS scripted_share"))
        .where("scripted_share > 0")
    )
    enriched_visits = salted_join(keyed_visits, session_signals, key_cols, "left")
    enriched_visits = salted_join(
        enriched_visits, scripted_shares, "visitor", "left", skewed_like=keyed_visits
    )
    signal_cols = [*SESSION_LIMITS, "scripted_share"]
    return with_score_and_flags(
        enriched_visits.select("visit_id", *signal_cols).fillna(0, signal_cols),
        {**limits, "scripted_share": 0.5},
    )


def _nullify_shared_ids(visits: DataFrame, shared_id_threshold: int) -> DataFrame:
    daily_ids = visits.select(
        *_ID_COLUMNS, col("minute").cast("date").alias("day")
    ).dropna(subset="day")
    stack_args = ", ".join(
        f"'{id_col}', {id_col}, {_ID_COLUMNS[i - 1]}, {_ID_COLUMNS[i - 2]}"
        for i, id_col in enumerate(_ID_COLUMNS)
    )
    shared_ids = materialize(
        daily_ids.distinct()
        .selectExpr(
            "day", f"stack({len(_ID_COLUMNS)}, {stack_args}) AS (kind, id, one, other)"
        )
        .groupBy("kind", "id", "day")
        .agg(least(count_distinct("one"), count_distinct("other")).alias("company"))
        .where(col("company") > shared_id_threshold)
        .select("kind", "id")
        .distinct()
    )
    cleaned_visits = visits
    for id_col in _ID_COLUMNS:
        shared_id_lookup = shared_ids.where(col("kind") == id_col).selectExpr(
            f"id AS {id_col}", "true AS pooled"
        )
        joined = salted_join(
            cleaned_visits, shared_id_lookup, id_col, "left", skewed_like=visits
        )
        cleaned_visits = joined.withColumn(
            id_col, when(isnull("pooled"), col(id_col))
        ).drop("pooled")
    return cleaned_visits


def _sessionize(view_counts: DataFrame, gap_hours: int) -> DataFrame:
    """Explode rows by ID pair (``trail``), drop all-null pairs and number sessions (``stint``)."""
    id_pairs = [
        expr(
            f"struct({pair_index} AS kind, visitor.{first_col} AS one, visitor.{second_col} AS other)"
        )
        for pair_index, (first_col, second_col) in enumerate(
            combinations(_ID_COLUMNS, 2)
        )
    ]
    exploded_views = view_counts.withColumn("trail", explode(array(*id_pairs)))
    identified_views = exploded_views.where(
        "coalesce(trail.one, trail.other) IS NOT NULL"
    )
    exceeds_gap = f"moment.minute - before.moment.minute > INTERVAL {gap_hours} HOURS"
    return (
        OrderedGroups.of(identified_views, ["trail"], ["moment", "visitor"])
        .scan(before=lag_row("moment"))
        .scan(stint=running_sum(expr(f"IF({exceeds_gap}, 1, 0)")))
        .rows()
        .drop("before")
    )


def _compute_session_signals(sessions: DataFrame) -> DataFrame:
    """Return the maximum of each signal across sessions, per ``visitor`` and ``moment``."""
    session_keys = ["trail", "stint"]
    peak_rates = (
        sessions.groupBy(*session_keys, "moment.minute")
        .agg(F.sum("views").alias("views"))
        .groupBy(*session_keys)
        .agg(F.max("views").alias("peak_per_minute"))
    )
    distinct_counts = sessions.groupBy(*session_keys).agg(
        count_distinct(hour_start(col("moment.minute"))).alias("active_hours"),
        count_distinct("visitor.agrid20").alias("consumers"),
        count_distinct("visitor.device_id").alias("devices"),
        count_distinct("moment.city").alias("cities"),
    )
    return (
        salted_join(
            sessions, peak_rates.join(distinct_counts, session_keys), session_keys
        )
        .groupBy("visitor", "moment", "views")
        .agg(*(F.max(signal).alias(signal) for signal in SESSION_LIMITS))
    )
