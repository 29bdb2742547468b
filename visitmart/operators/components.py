"""Connected components by local contraction (Lacki, Mirrokni and Wlodarczyk, 2018).

Each iteration merges every node into the node with the lowest hash within two hops. A star of any
size contracts in one iteration, and a chain takes a logarithmic number of iterations, each over
fewer edges than the last.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr

from visitmart.operators.skew import HotKeys, salted_join
from visitmart.sources.scratch import materialize, replace_materialized


def build_star_edges(
    members: DataFrame, node_col: str, group_cols: Sequence[str]
) -> DataFrame:
    """Build edges (``a``, ``b``) that connect each group's minimum node to every member.

    This produces one edge per member instead of one per pair. ``members`` is read twice.
    """
    centres = (
        members.groupBy(*group_cols)
        .agg(F.min(node_col).alias("a"), F.max(node_col).alias("greatest"))
        .where("a <> greatest")
        .drop("greatest")
    )
    return salted_join(members, centres, group_cols).select(
        "a", F.col(node_col).alias("b")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the ``component`` of each ``node`` linked to another by ``edges`` (``a``, ``b``).

    Each component is identified by one of its nodes.
    """
    leader_mappings: list[DataFrame] = []
    edges = materialize(_normalize_edges(edges))
    while not edges.isEmpty():
        hot_keys = HotKeys.of(edges, "a")
        leaders = materialize(
            _elect_leaders(edges, hot_keys, seed=len(leader_mappings))
        )
        leader_mappings.append(leaders)
        # Relabel one endpoint, swap the endpoints, then relabel the other.
        relabelled = hot_keys.join(edges.where("a < b"), leaders).selectExpr(
            "b AS a", "leader AS b"
        )
        contracted = hot_keys.join(relabelled, leaders).selectExpr("leader AS a", "b")
        edges = replace_materialized(edges, _normalize_edges(contracted))
    if not leader_mappings:
        return edges.toDF("node", "component")

    # Propagate labels from the last (smallest) iteration back to the first.
    labels = leader_mappings.pop()
    for mapping in reversed(leader_mappings):
        joined = salted_join(mapping, labels.toDF("leader", "final"), "leader", "left")
        labels = joined.selectExpr("a", "coalesce(final, leader) AS leader")
    return labels.toDF("node", "component")


def _normalize_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops, add the reverse of each edge, and deduplicate."""
    return edges.where("a <> b").selectExpr("stack(2, a, b, b, a) AS (a, b)").distinct()


def _elect_leaders(edges: DataFrame, hot_keys: HotKeys, seed: int) -> DataFrame:
    a, b = (
        f"struct(xxhash64({seed}, {col}) AS hash, {col} AS leader)"
        for col in ("a", "b")
    )
    one_hop_min = edges.groupBy("a").agg(expr(f"min(least({a}, {b})) AS lowest"))
    two_hop_candidates = hot_keys.join(edges, one_hop_min).groupBy(
        F.col("b").alias("a")
    )
    return two_hop_candidates.agg(F.min("lowest")["leader"].alias("leader"))


def assign_clusters(
    nodes: DataFrame, edges: DataFrame, node_col: str, weight: str = "1"
) -> DataFrame:
    """Add ``cluster_id`` and ``cluster_size`` to ``nodes``, which must be distinct.

    The cluster id is the cluster's minimum node, and isolated nodes form singleton clusters. The
    size is the sum of the SQL expression ``weight``.
    """
    components = connected_components(edges).toDF(node_col, "component")
    labelled_nodes = materialize(
        nodes.join(components, node_col, "left").withColumn(
            "component", coalesce("component", node_col)
        )
    )
    cluster_stats = labelled_nodes.groupBy("component").agg(
        F.min(node_col).alias("cluster_id"), expr(f"sum({weight}) AS cluster_size")
    )
    clustered_nodes = salted_join(labelled_nodes, cluster_stats, "component")
    return clustered_nodes.select(*nodes.columns, "cluster_id", "cluster_size")
