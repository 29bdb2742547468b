"""Multi-touch attribution of quotes to domains and page categories."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, least, lit

from visitmart.analytics.visits import (
    QUOTE_CATEGORY,
    select_categorised_visits,
    order_visits_by_consumer,
    select_timestamped_visits,
)
from visitmart.operators.ordered import (
    lead_row,
    apply_group_scans,
    row_number,
    running_sum,
)
from visitmart.operators.random_walks import compute_removal_effects
from visitmart.sources.scratch import materialize

# Timeline event types, in tie-break order for equal timestamps: the attribution window includes
# touches at its start but excludes those in the same minute as the quote.
_WINDOW_OPENS, _WINDOW_CLOSES, _TOUCH = 0, 1, 2

# Markov chain states. The category prefix prevents collisions with the three reserved states.
_START = "start"
_SUCCESS = "success"
_FAILURE = "failure"
_CATEGORY = "in:"


def quote_attribution(web_activity: DataFrame, window_hours: int = 168) -> DataFrame:
    """Attribute each quote to the domains visited in its lookback window, using three models.

    ``first_touch`` and ``last_touch`` credit one visit; ``linear_credit`` splits credit equally.
    Joining quotes to touches would be quadratic in a consumer's row count. Instead, touches are
    numbered so that each window is an index range. A quote's share is added at the start of the
    range and subtracted after its end, and a running sum gives each touch's total credit.
    """
    timeline = materialize(_build_touch_timeline(web_activity, window_hours))
    windows = (
        timeline.where(col("event") != _TOUCH)
        .groupBy("agrid20", "activity_id")
        .agg((F.min("touch") + 1).alias("first"), F.max("touch").alias("last"))
        .where("first <= last")
        # Use decimals so that the added and subtracted shares cancel exactly.
        .withColumn("share", expr("CAST(1D / (last - first + 1) AS decimal(26, 24))"))
    )
    boundary_deltas = windows.selectExpr(
        "agrid20",
        "stack(3, first, 1, 0, share, last, 0, 1, NULL, last + 1, 0, 0, -share)"
        " AS (touch, firsts, lasts, change)",
    )
    touch_deltas = boundary_deltas.groupBy("agrid20", "touch").agg(
        *(F.sum(column).alias(column) for column in ("firsts", "lasts", "change"))
    )
    touches = timeline.where(col("event") == _TOUCH).select(
        "agrid20", "touch", "domain"
    )
    touch_credits = apply_group_scans(
        materialize(touches.join(touch_deltas, ["agrid20", "touch"], "left").fillna(0)),
        ["agrid20"],
        ["touch"],
        credit=running_sum(col("change")),
    )
    return (
        touch_credits.where("credit > 0")
        .groupBy("domain")
        .agg(
            F.sum("firsts").alias("first_touch"),
            F.sum("lasts").alias("last_touch"),
            F.sum("credit").cast("double").alias("linear_credit"),
        )
    )


def _build_touch_timeline(web_activity: DataFrame, window_hours: int) -> DataFrame:
    """Return touch and quote window boundary events with a running touch count per consumer."""
    is_quote = f"page_level_cat1 <=> '{QUOTE_CATEGORY}'"
    events = select_timestamped_visits(
        web_activity.where(f"{is_quote} OR domain IS NOT NULL"),
        "domain",
        f"explode(IF({is_quote}, array({_WINDOW_OPENS}, {_WINDOW_CLOSES}), array({_TOUCH}))) event",
    )
    lookback = (
        f"IF(event = {_WINDOW_OPENS}, INTERVAL {window_hours} HOURS, INTERVAL 0 HOURS)"
    )
    timeline = apply_group_scans(
        events.withColumn("time", expr(f"activity_timestamp - {lookback}")),
        ["agrid20"],
        ["time", "event", "activity_id"],
        touch=running_sum((col("event") == _TOUCH).cast("long")),
    )
    return timeline.select("agrid20", "activity_id", "event", "domain", "touch")


def quote_removal_effect(web_activity: DataFrame) -> DataFrame:
    """Compute the quote conversion probability with and without each page category.

    Journeys end at their first quote. Their transition counts define a first-order Markov chain,
    in which entering the removed category counts as a failure.
    """
    is_quote = (col("category") == QUOTE_CATEGORY).cast("long")
    visits = (
        order_visits_by_consumer(select_categorised_visits(web_activity))
        .scan(
            place=row_number(), quotes=running_sum(is_quote), after=lead_row("category")
        )
        .rows()
    )

    def to_state_sql(column: str) -> str:
        state_sql = f"IF({column} = '{QUOTE_CATEGORY}', '{_SUCCESS}', '{_CATEGORY}' || {column})"
        return f"coalesce({state_sql}, '{_FAILURE}')"

    transitions = visits.selectExpr(f"""stack(2,
            IF(place = 1, '{_START}', NULL), {to_state_sql("category")},
            IF(quotes = 0, {to_state_sql("category")}, NULL), {to_state_sql("after.category")}
        ) AS (source, target)""").where("source IS NOT NULL")
    edges = materialize(
        transitions.groupBy("source", "target").agg(count("*").alias("weight"))
    )

    conversion_count, journey_count = edges.selectExpr(
        f"sum(IF(target = '{_SUCCESS}', weight, 0))",
        f"sum(IF(source = '{_START}', weight, 0))",
    ).first()
    base_probability = lit(conversion_count / journey_count if journey_count else 0.0)
    return compute_removal_effects(edges, _START, _SUCCESS).select(
        expr(f"substring(state, {len(_CATEGORY) + 1})").alias("category"),
        base_probability.alias("base_probability"),
        least("probability", base_probability).alias("probability_without"),
    )
