"""Consumer journey analysis across domains and page categories."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_distinct,
    expr,
    lit,
    struct,
)

from visitmart.analytics.visits import (
    QUOTE_CATEGORY,
    VISIT_ORDER,
    select_categorised_visits,
    order_visits_by_consumer,
    select_timestamped_visits,
)
from visitmart.functions.dates import seconds_between
from visitmart.operators.ordered import lead_row, lag_row, row_number, running_sum
from visitmart.operators.random_walks import page_rank
from visitmart.operators.skew import HotKeys, salted_join
from visitmart.sources.scratch import materialize

SESSION_GAP_MINUTES = 30
FUNNEL_STAGES = ("research", "listings", "financing", QUOTE_CATEGORY)


def visit_sessions(
    web_activity: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES
) -> DataFrame:
    """Sessionize each consumer's visits on gaps over ``gap_minutes``, numbering sessions from 1."""
    time_col = "activity_timestamp"
    gap_interval = f"INTERVAL {gap_minutes} MINUTES"
    is_session_start = expr(
        f"before IS NULL OR {time_col} - before.{time_col} > {gap_interval}"
    )
    is_session_end = expr(
        f"after IS NULL OR after.{time_col} - {time_col} > {gap_interval}"
    )
    visits = (
        order_visits_by_consumer(select_timestamped_visits(web_activity, "domain"))
        .scan(before=lag_row(time_col), after=lead_row(time_col))
        .scan(session_no=running_sum(is_session_start.cast("long")))
        .rows()
    )
    domain_stats = visits.groupBy("agrid20", "session_no", "domain").agg(
        F.min(time_col).alias("first"),
        F.max(time_col).alias("last"),
        count("*").alias("visits"),
        bool_or(is_session_start).alias("opens"),
        bool_or(is_session_end).alias("closes"),
    )
    return domain_stats.groupBy("agrid20", "session_no").agg(
        F.min("first").alias("session_start"),
        F.max("last").alias("session_end"),
        F.sum("visits").alias("visits"),
        count("domain").alias("domains"),
        expr("max(IF(opens, domain, NULL)) AS entry_domain"),
        expr("max(IF(closes, domain, NULL)) AS exit_domain"),
    )


def category_transitions(web_activity: DataFrame) -> DataFrame:
    """Compute the count, distinct consumers, mean duration and share per category transition."""
    transitions = (
        order_visits_by_consumer(select_categorised_visits(web_activity))
        .scan(before=lag_row("category", "activity_timestamp"))
        .rows()
        .where("before IS NOT NULL")
    )
    seconds = seconds_between(
        col("before.activity_timestamp"), col("activity_timestamp")
    )
    transition_stats = transitions.groupBy(
        col("before.category").alias("from_category"),
        col("category").alias("to_category"),
    ).agg(
        count("*").alias("transitions"),
        count_distinct("agrid20").alias("consumers"),
        (avg(seconds.cast("double")) / 60).alias("mean_minutes"),
    )
    outgoing_total = F.sum("transitions").over(Window.partitionBy("from_category"))
    return transition_stats.withColumn("share", col("transitions") / outgoing_total)


def quote_funnel(
    web_activity: DataFrame, stages: Sequence[str] = FUNNEL_STAGES
) -> DataFrame:
    """Count consumers reaching each of ``stages`` in order, with mean hours since the first."""
    visits = select_categorised_visits(web_activity).select(
        "agrid20", "category", struct(*VISIT_ORDER).alias("moment")
    )
    hot_consumers = HotKeys.of(web_activity, "agrid20")

    def filter_visits(category: str) -> DataFrame:
        return visits.where(col("category") == category).drop("category")

    first_stage = (
        filter_visits(stages[0])
        .groupBy("agrid20")
        .agg(F.min("moment").alias("reached"))
    )
    stage_dfs = [first_stage.withColumn("began", col("reached.activity_timestamp"))]
    for category in stages[1:]:
        later_visits = hot_consumers.join(filter_visits(category), stage_dfs[-1]).where(
            "moment > reached"
        )
        stage_dfs.append(
            later_visits.groupBy("agrid20", "began").agg(
                F.min("moment").alias("reached")
            )
        )

    seconds = seconds_between(col("began"), col("reached.activity_timestamp")).cast(
        "double"
    )
    summaries = (
        stage_df.agg(
            lit(stage).cast("long").alias("stage"),
            lit(category).alias("category"),
            count("*").alias("consumers"),
            (avg(seconds) / 3600).alias("mean_hours"),
        )
        for stage, (category, stage_df) in enumerate(
            zip(stages, stage_dfs, strict=True), start=1
        )
    )
    return reduce(DataFrame.union, summaries)


def frequent_journeys(web_activity: DataFrame, min_percent: int = 5) -> DataFrame:
    """Mine sequential patterns of two or three categories with at least ``min_percent`` support.

    Steps need not be consecutive. Patterns are matched by position to avoid collecting a journey
    into one row: it contains (a, b) if b follows the first a, and (a, b, c) if the last c follows
    the earliest such b. Only frequent categories and pairs are extended, which bounds the category
    count of the longest journey at ``100 / min_percent`` times the average.
    """
    steps = (
        order_visits_by_consumer(select_categorised_visits(web_activity))
        .scan(place=row_number())
        .rows()
    )
    steps = materialize(steps.select("agrid20", "category", "place"))
    journey_count = steps.where("place = 1").count()

    def find_frequent_patterns(df: DataFrame, *pattern_cols: str) -> DataFrame:
        pattern_counts = df.groupBy(*pattern_cols).agg(count("*").alias("consumers"))
        return pattern_counts.where(
            col("consumers") * 100 >= journey_count * min_percent
        )

    spans = steps.groupBy("agrid20", "category").agg(
        F.min("place").alias("first"), F.max("place").alias("last")
    )
    frequent_categories = materialize(find_frequent_patterns(spans, "category"))
    spans = salted_join(
        spans, frequent_categories, "category", "left_semi", skewed_like=steps
    )

    first_steps = spans.selectExpr("agrid20", "category AS step_1", "first")
    earliest_pairs = materialize(
        salted_join(steps, first_steps, "agrid20")
        .where("place > first")
        .groupBy("agrid20", "step_1", col("category").alias("step_2"))
        .agg(F.min("place").alias("place"))
    )
    frequent_pairs = find_frequent_patterns(earliest_pairs, "step_1", "step_2")
    candidate_triples = (
        salted_join(earliest_pairs, frequent_pairs, ["step_1", "step_2"], "left_semi")
        .join(spans.selectExpr("agrid20", "category AS step_3", "last"), "agrid20")
        .where("last > place")
    )
    frequent_triples = find_frequent_patterns(
        candidate_triples, "step_1", "step_2", "step_3"
    )
    patterns = frequent_triples.unionByName(frequent_pairs, allowMissingColumns=True)
    return patterns.withColumn("support", col("consumers") / max(journey_count, 1))


def domain_rank(web_activity: DataFrame) -> DataFrame:
    """Compute each domain's PageRank in the graph of consumer transitions between domains."""
    visits = select_timestamped_visits(web_activity, "lower(domain) AS target").where(
        "target IS NOT NULL"
    )
    steps = order_visits_by_consumer(visits).scan(before=lag_row("target")).rows()
    edges = materialize(
        steps.groupBy(expr("nullif(before.target, target) AS source"), "target").agg(
            count("*").alias("weight")
        )
    )
    nodes = edges.groupBy(col("target").alias("node")).agg(
        expr("sum(IF(source IS NULL, 0, weight)) AS in_weight")
    )
    scores = page_rank(nodes, edges.where("source IS NOT NULL"))
    return nodes.join(scores, "node").withColumnRenamed("node", "domain")
