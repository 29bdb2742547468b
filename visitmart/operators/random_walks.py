"""Random walks on a graph given as distinct ``source``, ``target``, ``weight`` rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, greatest, lit

from visitmart.operators.pairs import many_to_many_join
from visitmart.operators.skew import HotKeys, salted_join
from visitmart.sources.scratch import materialize, replace_materialized

# Iterations to run in one query plan before truncating lineage and checking convergence.
_STEPS_PER_PASS = 5

# Stop extending walks once no n-step transition probability exceeds this threshold.
_EPSILON = 1e-15


def _with_transition_probabilities(edges: DataFrame) -> DataFrame:
    totals = edges.groupBy("source").agg(F.sum("weight").alias("total"))
    return salted_join(edges, totals, "source").selectExpr(
        "source", "target", "weight / total AS share"
    )


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 4e-4
) -> DataFrame:
    """Compute each ``node``'s weighted PageRank ``score`` within relative error ``tolerance``.

    Dangling nodes redistribute their score the same way as teleportation, so they only scale the
    solution of ``score = teleport + damping * inflow``, and normalizing to a sum of 1 accounts for
    them. Iteration stops when the implied teleport term varies between nodes by less than
    ``tolerance``, which guarantees that the scores are within ``tolerance`` of the exact solution.
    """
    # Zero-probability self-loops retain nodes with no incoming edges and carry the previous score.
    self_loops = nodes.selectExpr("node AS source", "node AS target", "0D AS share")
    transitions = materialize(_with_transition_probabilities(edges).union(self_loops))
    hot_keys = HotKeys.of(transitions, "source")

    scores = transitions.where("share = 0").selectExpr("source", "1D AS score")
    teleport = 1 - damping
    checkpoint = None
    while True:
        for _ in range(_STEPS_PER_PASS):
            # The scores are already partitioned by node, so each iteration needs only one shuffle.
            scores = (
                hot_keys.join(
                    transitions, scores.select("source", "score").hint("shuffle_hash")
                )
                .groupBy(col("target").alias("source"))
                .agg(
                    expr(f"{teleport!r}D + {damping!r}D * sum(share * score) AS score"),
                    expr("max(IF(share = 0, score, NULL)) AS before"),
                )
            )
        scores = checkpoint = (
            materialize(scores)
            if checkpoint is None
            else replace_materialized(checkpoint, scores)
        )
        implied_teleport = teleport - (col("score") - col("before"))
        min_teleport, max_teleport, mean_teleport, total_score = scores.agg(
            F.min(implied_teleport),
            F.max(implied_teleport),
            avg(implied_teleport),
            F.sum("before"),
        ).first()
        if total_score is None or max_teleport <= min_teleport * (1 + tolerance):
            return scores.select(
                col("source").alias("node"),
                (col("before") / (total_score or 1.0)).alias("score"),
            )
        teleport = mean_teleport


def compute_removal_effects(edges: DataFrame, start: str, goal: str) -> DataFrame:
    """Compute the ``probability`` of reaching ``goal`` from ``start`` with each ``state`` removed.

    Every edge source except ``start`` is evaluated in turn. Every walk must be able to reach an
    absorbing state: ``goal`` or another state with no outgoing edges.
    """
    # Self-loops do not affect absorption probabilities, so drop them and renormalize.
    transitions = materialize(
        _with_transition_probabilities(edges.where("source <> target"))
    )
    visits = _compute_expected_visits(transitions)
    goal_transitions = transitions.where(col("target") == goal).selectExpr(
        "source AS target", "share"
    )
    terms = salted_join(visits, goal_transitions, "target", "left").select(
        "source", "target", "visits", expr("visits * coalesce(share, 0) AS success")
    )
    start_terms = terms.where(col("source") == start)
    baseline_prob = start_terms.agg(F.sum("success")).first()[0] or 0.0
    states = terms.where(col("source") != start).groupBy(col("source").alias("state"))
    states = states.agg(
        expr("sum(success) AS success"),
        expr("max(IF(source = target, visits, 0)) AS returns"),
    )
    # Removing a state subtracts the probability of reaching it and then reaching the goal.
    lost_prob = expr("coalesce(visits, 0) / returns * success")
    return states.join(
        start_terms.selectExpr("target AS state", "visits"), "state", "left"
    ).select(
        "state", greatest(baseline_prob - lost_prob, lit(0.0)).alias("probability")
    )


def _compute_expected_visits(transitions: DataFrame) -> DataFrame:
    """Compute expected ``visits`` from ``source`` to each ``target``, counting the initial state.

    Each iteration tracks the visits in the first n steps and the n-step transition probability
    (``there``), then doubles n with one matrix product. Even very long walks need few iterations.
    """
    identity = transitions.selectExpr(
        "source", "source AS target", "1D AS visits", "0D AS there"
    ).distinct()
    walks = materialize(
        identity.union(transitions.selectExpr("source", "target", "0D", "share"))
    )
    while not walks.where(col("there") > _EPSILON).isEmpty():
        n_step_probs = walks.where("there > 0").selectExpr(
            "source AS via", "target", "there AS chance"
        )
        extended_walks = many_to_many_join(
            walks.withColumnRenamed("target", "via"), n_step_probs, ["via"]
        ).selectExpr("source", "target", "visits * chance", "there * chance")
        grouped = (
            walks.withColumn("there", lit(0.0))
            .union(extended_walks)
            .groupBy("source", "target")
        )
        walks = replace_materialized(
            walks, grouped.sum("visits", "there").toDF(*walks.columns)
        )
    return walks
