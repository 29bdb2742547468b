"""Sessionization and per-consumer state, handling late, out-of-order and duplicate visits."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    expr,
    floor,
    isnotnull,
    sha2,
    struct,
    to_json,
    unhex,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from visitmart.analytics.journeys import SESSION_GAP_MINUTES
from visitmart.functions.dates import epoch_seconds
from visitmart.plans.entities import parse_visit_time
from visitmart.schema import FEED_COLUMNS
from visitmart.sources.scratch import materialize
from visitmart.sources.updates import TOMBSTONE_COLUMN
from visitmart.sources.warehouse import LoadId, Warehouse
from visitmart.streaming.runner import (
    filter_by_batch_keys,
    deduplicate_across_batches,
    start,
)

SESSIONS_TABLE = "sessions"
CONSUMER_STATE_TABLE = "consumer_state"
SEEN_DELIVERIES_TABLE = "seen_deliveries"


def stream_sessions(
    deliveries: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    gap_minutes: int = SESSION_GAP_MINUTES,
) -> list[StreamingQuery]:
    """Sessionize visits per consumer. A late visit can extend an existing session or merge two.

    ``session_window`` either needs a watermark, which drops late visits, or rewrites every session
    in every batch. This job upserts only the sessions that each batch changes.
    """
    schema = "agrid20 string, session_start timestamp_ntz, session_end timestamp_ntz, visits long"
    warehouse.create(SESSIONS_TABLE, schema, key=["agrid20", "session_start"])

    def upsert_sessions(batch_df: DataFrame, load: LoadId) -> None:
        # Visits in a time bucket as wide as the gap always share a session. With the default gap,
        # pre-aggregating leaves at most two rows per consumer per hour, regardless of volume.
        event_time = col("activity_timestamp")
        time_bucket = floor(
            epoch_seconds(event_time).cast("long") / (gap_minutes * 60)
        ).alias("slot")
        intervals = batch_df.groupBy("agrid20", time_bucket).agg(
            F.min(event_time).alias("session_start"),
            F.max(event_time).alias("session_end"),
            count("*").alias("visits"),
        )
        incoming = materialize(intervals.drop("slot"))
        existing = warehouse.read(
            SESSIONS_TABLE,
            lambda df: _filter_within_session_gap(df, incoming, gap_minutes),
        )
        warehouse.upsert(
            SESSIONS_TABLE,
            _compute_session_changes(existing, incoming, gap_minutes),
            load,
        )

    visits = deliveries.select("agrid20", parse_visit_time()).dropna()
    return [start(visits, warehouse, SESSIONS_TABLE, upsert_sessions, every=every)]


def _filter_within_session_gap(
    existing: DataFrame, incoming: DataFrame, gap_minutes: int
) -> DataFrame:
    """Return sessions ending at most ``gap_minutes`` before the consumer's earliest new visit.

    Sessions only grow, so if an older version passes this filter, the latest version does too.
    """
    cutoff = F.min("session_start") - expr(f"INTERVAL {gap_minutes} MINUTES")
    consumer_cutoffs = incoming.groupBy(col("agrid20").alias("consumer")).agg(
        cutoff.alias("reach")
    )
    return existing.join(
        consumer_cutoffs,
        expr("agrid20 = consumer AND session_end >= reach"),
        "left_semi",
    )


def _compute_session_changes(
    existing: DataFrame, incoming: DataFrame, gap_minutes: int
) -> DataFrame:
    """Return new and updated sessions, plus tombstones for existing sessions merged into them."""
    intervals = existing.selectExpr("*", "false AS new").union(
        incoming.selectExpr("*", "true AS new")
    )
    consumer_window = Window.partitionBy("agrid20").orderBy("session_start", "new")
    prev_max_end = F.max("session_end").over(
        consumer_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    within_gap = col("session_start") - prev_max_end <= expr(
        f"INTERVAL {gap_minutes} MINUTES"
    )
    cumulative_window = consumer_window.rowsBetween(Window.unboundedPreceding, 0)
    session_window = Window.partitionBy("agrid20", "session")
    return (
        intervals.withColumn("opens", ~within_gap.eqNullSafe(True))
        .withColumn("session", count_if("opens").over(cumulative_window))
        .withColumns(
            {
                "session_end": F.max("session_end").over(session_window),
                "visits": F.sum("visits").over(session_window),
                "changed": bool_or("new").over(session_window),
                TOMBSTONE_COLUMN: col("session_start")
                > F.min("session_start").over(session_window),
            }
        )
        .where(f"changed AND (opens OR {TOMBSTONE_COLUMN} AND NOT new)")
        .select(*incoming.columns, TOMBSTONE_COLUMN)
    )


def stream_consumer_state(
    deliveries: DataFrame, warehouse: Warehouse, every: str | None = None
) -> list[StreamingQuery]:
    """Maintain each consumer's visit count, first and last visit times, and latest email.

    Redelivered rows are deduplicated across all batches using the row hashes in
    ``SEEN_DELIVERIES_TABLE``. ``email_time`` prevents a late visit from overwriting a newer email.
    """
    schema = """agrid20 string, visits long, first_visit timestamp_ntz, last_visit timestamp_ntz,
                 email string, email_time timestamp_ntz"""
    warehouse.create(CONSUMER_STATE_TABLE, schema, key=["agrid20"])

    def upsert_consumer_state(batch_df: DataFrame, load: LoadId) -> None:
        visits = deduplicate_across_batches(
            batch_df, warehouse, SEEN_DELIVERIES_TABLE, load
        ).selectExpr(
            "agrid20",
            "1L AS visits",
            "activity_timestamp AS first_visit",
            "activity_timestamp AS last_visit",
            "email",
            "activity_timestamp AS email_time",
        )
        incoming = materialize(_merge_consumer_states(visits))
        existing = warehouse.read(
            CONSUMER_STATE_TABLE,
            lambda df: filter_by_batch_keys(df, incoming, "agrid20"),
        )
        warehouse.upsert(
            CONSUMER_STATE_TABLE,
            _merge_consumer_states(existing.unionByName(incoming)),
            load,
        )

    digest = unhex(sha2(to_json(array(*FEED_COLUMNS)), 256)).alias("digest")
    hashed_visits = deliveries.where("agrid20 IS NOT NULL").select(
        digest, "agrid20", parse_visit_time(), "email"
    )
    return [
        start(
            hashed_visits,
            warehouse,
            CONSUMER_STATE_TABLE,
            upsert_consumer_state,
            every=every,
        )
    ]


def _merge_consumer_states(states: DataFrame) -> DataFrame:
    """Merge partial states into one row per consumer. The merge is commutative and associative."""
    sort_key = -epoch_seconds(col("email_time"))
    email_candidate = when(
        isnotnull("email") & sort_key.isNotNull(),
        struct(sort_key, "email", "email_time"),
    )
    merged = states.groupBy("agrid20").agg(
        F.sum("visits").alias("visits"),
        F.min("first_visit").alias("first_visit"),
        F.max("last_visit").alias("last_visit"),
        F.min(email_candidate).alias("newest"),
    )
    return merged.select("*", "newest.email", "newest.email_time").drop("newest")
