"""Group near-duplicates into connected components without enumerating all pairs in a component."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from visitmart.operators.components import connected_components
from visitmart.operators.skew import salted_join
from visitmart.sources.scratch import materialize


def find_local_roots(num_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the root (lowest connected node) of each node in a task-local graph.

    The edges are ``left[i]``-``right[i]``. Replacing them with one edge from each node to its root
    preserves the connected components.
    """
    roots = np.arange(num_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(compressed := roots[roots], roots):
            roots = compressed
        left, right = roots[left], roots[right]
        unmerged = left != right
        left, right = left[unmerged], right[unmerged]
    return roots


def with_component_minimum(
    df: DataFrame, node_col: str, edges_df: DataFrame, value: Column
) -> DataFrame:
    """Add a ``minimum`` column with the smallest ``value`` in each row's connected component.

    Multiple rows may share a node. ``df`` is evaluated more than once.
    """
    components_df = materialize(
        connected_components(edges_df).toDF(node_col, "component")
    )
    labelled_df = materialize(
        salted_join(df, components_df, node_col, "left").withColumn(
            "component", coalesce("component", node_col)
        )
    )
    # Spark can split moderately skewed keys itself when joining a stored table, but not an aggregate.
    minima_df = materialize(
        labelled_df.groupBy("component").agg(F.min(value).alias("minimum"))
    )
    return salted_join(labelled_df, minima_df, "component").drop("component")
