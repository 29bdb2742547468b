"""Mix overlapping sources to target weights using min-cost flow.

A document may belong to several sources, but each copy counts toward only one source's quota.
Documents are therefore aggregated by their membership *pattern*, and a flow network allocates each
pattern's tokens to its sources. Making r passes over a pattern costs its size times r squared, so
repetition is spread as evenly as the memberships allow. Whole documents are then sampled in a
seeded order. Only the per-pattern totals are collected to the driver.
"""

from __future__ import annotations

from collections import Counter, defaultdict, deque
from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_repeat,
    array_sort,
    broadcast,
    coalesce,
    col,
    count,
    expr,
    get,
    lit,
    row_number,
    struct,
    transform,
    when,
    xxhash64,
)

from visitmart.llm.batches import rows_to_table
from visitmart.llm.draws import with_running_total
from visitmart.operators.ranking import top_k_per_group
from visitmart.sources.scratch import materialize

Source = str | None
Pattern = tuple[Source, ...]
Weights = Mapping[Source, float] | Callable[[Sequence[Source]], Mapping[Source, float]]

# Segments per pass over a pattern in the piecewise-linear approximation of the quadratic cost.
STEPS_PER_PASS = 8

# Number of documents past a pattern's cutoff that are considered for filling the remaining gap.
_GAP_CANDIDATES = 64

_QUOTAS_SCHEMA = pa.schema(
    {"source": pa.string(), "source_size": pa.int64(), "target": pa.float64()}
)
_ROUTES_SCHEMA = pa.schema(
    {
        "pattern": pa.int64(),
        "sources": pa.list_(pa.string()),
        "tokens": pa.int64(),
        "passes": pa.int64(),
        "rest": pa.int64(),
        "takers": pa.list_(pa.string()),
        "handovers": pa.list_(pa.int64()),
    }
)


class MixPlan(NamedTuple):
    """Per-source quotas and per-document sampling decisions for a mix.

    ``quotas`` has each ``source`` with its ``source_size`` and ``target``. ``documents`` has each
    row's ``doc_id``, ``sources`` and ``size``, the source each copy is assigned to (``charged``),
    and the total tokens sampled from it (``taken``).
    """

    quotas: DataFrame
    documents: DataFrame


def compute_capped_targets(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    budget: float,
    max_passes: int,
) -> dict[Source, float]:
    """Split ``budget`` by weight, cap each source at ``max_passes`` and redistribute the excess."""
    targets = dict.fromkeys(sizes, 0.0)
    active_sources = [source for source in sizes if weights.get(source, 0) > 0]
    remaining_weight = sum(weights[source] for source in active_sources)
    for source in sorted(
        active_sources, key=lambda source: sizes[source] / weights[source]
    ):
        share = budget * weights[source] / max(remaining_weight, weights[source])
        targets[source] = float(min(share, max_passes * sizes[source]))
        budget -= targets[source]
        remaining_weight -= weights[source]
    return targets


def min_cost_flow(
    sizes: Mapping[Pattern, int], quotas: Mapping[Source, int], max_passes: int
) -> dict[Source, Counter[Pattern]]:
    """Return the tokens allocated to each source from each pattern, as a min-cost maximum flow.

    Uses successive shortest paths. Only the edges into patterns have a cost, and the n-th step has
    the same per-token cost for every pattern, so the shortest paths are those that start in the
    lowest step that still has an augmenting path.
    """
    flow: dict[Source, Counter[Pattern]] = defaultdict(Counter)
    demand, allocated = Counter(quotas), Counter()
    # Sources that cannot reach an unfilled quota. Later augmentations never change that.
    pruned: set[Source] = set()
    for step in range(1, max_passes * STEPS_PER_PASS + 1):
        for pattern, size in sizes.items():
            while (residual := size * step // STEPS_PER_PASS - allocated[pattern]) > 0:
                path = _find_augmenting_path(pattern, flow, demand, pruned)
                if not path:
                    break
                reverse_edges = [
                    (supplier, source)
                    for (_, source), (supplier, _) in zip(path, path[1:])
                ]
                bottleneck = min(
                    residual,
                    demand[path[-1][1]],
                    *(flow[s][p] for p, s in reverse_edges),
                )
                for supplier, source in path:
                    flow[source][supplier] += bottleneck
                for supplier, source in reverse_edges:
                    flow[source][supplier] -= bottleneck
                allocated[pattern] += bottleneck
                demand[path[-1][1]] -= bottleneck
    return flow


def _find_augmenting_path(
    start: Pattern, flow: Mapping[Source, Counter], demand: Counter, pruned: set[Source]
) -> list[tuple[Pattern, Source]]:
    """Find a path from ``start`` to an unfilled quota by breadth-first search.

    Each edge frees the next pattern to supply another source. If there is no path, adds the visited
    sources to ``pruned`` and returns an empty list.
    """
    visited: set[Source] = set()
    queue = deque([(start, [])])
    while queue:
        pattern, path = queue.popleft()
        frontier = [
            source
            for source in pattern
            if source not in visited and source not in pruned
        ]
        visited.update(frontier)
        for source in frontier:
            if demand[source] > 0:
                return [*path, (pattern, source)]
        for source in frontier:
            next_path = [*path, (pattern, source)]
            queue.extend(
                (supplier, next_path)
                for supplier, tokens in flow[source].items()
                if tokens
            )
    pruned.update(visited)
    return []


def _fill_gap(candidates: pa.Table) -> pa.Table:
    """Greedily select documents that fit a pattern's gap, plus one more if it reduces the error."""
    rows = candidates.sort_by("through").to_pylist()
    gap = rows[0]["rest"] - (rows[0]["through"] - rows[0]["size"])
    selected, skipped = [], []
    for row in rows:
        if row["size"] <= gap:
            gap -= row["size"]
            selected.append(row)
        else:
            skipped.append(row)
    smallest = min(skipped, key=lambda row: row["size"])
    if smallest["size"] < 2 * gap:
        selected.append(smallest)
    fillers = pa.array([[row["through"] for row in selected]], pa.list_(pa.int64()))
    return pa.table({"pattern": [rows[0]["pattern"]], "fillers": fillers})


def _sample_documents(doc_sizes_df: DataFrame, routes_df: DataFrame) -> DataFrame:
    """Convert each pattern's token allocation into copies of its documents.

    Documents are cycled through in seeded order, and each source gets a contiguous token range.
    """
    cumulative_df = with_running_total(
        doc_sizes_df, "sources", col("size"), "doc_id", "size"
    )
    routed_df = materialize(cumulative_df).join(broadcast(routes_df), "sources")
    candidates_df = routed_df.where("rest > 0 AND through > rest AND size > 0").select(
        "pattern", "through", "size", "rest"
    )
    fillers_df = (
        top_k_per_group(candidates_df, ["pattern"], ["through"], _GAP_CANDIDATES)
        .groupBy("pattern")
        .applyInArrow(_fill_gap, "pattern long, fillers array<long>")
    )
    in_last_pass = expr(
        "rest > 0 AND (through <= rest OR array_contains(fillers, through))"
    )
    num_copies = col("passes") + when(in_last_pass, 1).otherwise(0)

    def assign_source(_: Column, copy_idx: Column) -> Column:
        midpoint = copy_idx * col("tokens") + col("through") - col("size") / 2
        source_idx = F.size(
            F.filter("handovers", lambda boundary: boundary <= midpoint)
        )
        return get("takers", source_idx)

    # Safe to broadcast: like the routes, the fillers have at most one small row per pattern.
    return routed_df.join(broadcast(fillers_df), "pattern", "left").select(
        "doc_id",
        "sources",
        "size",
        "draw",
        transform(array_repeat(lit(0), num_copies.cast("int")), assign_source).alias(
            "charged"
        ),
        (num_copies * col("size")).alias("taken"),
    )


def _sampling_hash(sources: Column, seed: int) -> Column:
    return xxhash64(lit(seed), "doc_id", "text", sources).alias("draw")


def plan_mix(
    docs_df: DataFrame,
    sources: Column,
    size: Column,
    weights: Weights,
    budget_share: float = 1.0,
    max_passes: int = 2,
    max_patterns: int = 200_000,
    seed: int = 0,
) -> MixPlan:
    """Compute how many times to sample each row of ``docs_df`` (doc_id, text).

    ``sources`` is an array of the row's sources, where null is a valid source, and ``size`` is its
    token count. The budget, ``budget_share`` of all tokens, is split among sources by ``weights``:
    a mapping, or a function that builds one from the sorted source names (null last). No document
    is sampled more than ``max_passes`` times; if overlapping sources cannot all meet their quotas
    under that cap, as many tokens as possible are sampled. Each pattern's sampled tokens are within
    half a document of its allocation, and a given ``seed`` gives the same mix for any partitioning.

    Rows without a source or weight are never sampled, a null size counts as 0, duplicate rows are
    separate documents, and other columns are ignored. Raises ``ValueError`` if there are more than
    ``max_patterns`` patterns.
    """
    spark = docs_df.sparkSession
    memberships = array_sort(array_distinct(sources.cast("array<string>")))
    doc_sizes_df = materialize(
        docs_df.select(
            "doc_id",
            coalesce(memberships, array()).alias("sources"),
            coalesce(size.cast("long"), lit(0)).alias("size"),
            _sampling_hash(sources, seed),
        )
    )
    pattern_rows = (
        doc_sizes_df.groupBy("sources")
        .agg(F.sum("size"))
        .orderBy("sources")
        .take(max_patterns + 1)
    )
    if len(pattern_rows) > max_patterns:
        raise ValueError(
            f"The documents have more than {max_patterns} patterns of sources"
        )
    pattern_sizes = {tuple(pattern): tokens for pattern, tokens in pattern_rows}

    source_sizes: Counter[Source] = Counter()
    for pattern, tokens in pattern_sizes.items():
        source_sizes.update(dict.fromkeys(pattern, tokens))
    source_names = sorted(source_sizes, key=lambda source: (source is None, source))
    budget = budget_share * sum(pattern_sizes.values())
    weights = weights(source_names) if callable(weights) else weights
    targets = compute_capped_targets(source_sizes, weights, budget, max_passes)
    flow = min_cost_flow(
        pattern_sizes, {name: round(targets[name]) for name in source_names}, max_passes
    )

    routes = []
    for pattern_id, (pattern, tokens) in enumerate(pattern_sizes.items()):
        assigned_sources = [source for source in pattern if flow[source][pattern]]
        boundaries = list(
            accumulate(flow[source][pattern] for source in assigned_sources)
        )
        passes, remainder = divmod(boundaries[-1], tokens) if boundaries else (0, 0)
        routes.append(
            (
                pattern_id,
                pattern,
                tokens,
                passes,
                remainder,
                assigned_sources,
                boundaries[:-1],
            )
        )
    quotas = [(name, source_sizes[name], targets[name]) for name in source_names]
    return MixPlan(
        spark.createDataFrame(rows_to_table(quotas, _QUOTAS_SCHEMA)),
        _sample_documents(
            doc_sizes_df, spark.createDataFrame(rows_to_table(routes, _ROUTES_SCHEMA))
        ),
    )


def mix_documents(
    docs_df: DataFrame,
    sources: Column,
    size: Column,
    weights: Weights,
    seed: int = 0,
    **limits: float,
) -> DataFrame:
    """Return the input rows, shuffled and repeated as many times as ``plan_mix`` samples them."""
    plan_df = plan_mix(docs_df, sources, size, weights, seed=seed, **limits).documents
    non_null_id = coalesce("doc_id", lit(0)).alias("named")
    join_keys = ["named", "draw"]
    copy_counts_df = (
        plan_df.where(F.size("charged") > 0)
        .groupBy(non_null_id, "draw")
        .agg(F.sum(F.size("charged")).alias("copies"))
    )
    # Duplicate rows share a join key, so distribute its copies among them round-robin.
    key_window = Window.partitionBy(*join_keys).orderBy("draw")
    return (
        docs_df.select(
            non_null_id, _sampling_hash(sources, seed), struct("*").alias("row")
        )
        .join(copy_counts_df, join_keys)
        .withColumns(
            {"nth": row_number().over(key_window), "alike": count("*").over(key_window)}
        )
        .where("nth <= copies")
        .selectExpr("draw", "row", "explode(sequence(nth, copies, alike)) AS copy")
        .repartition("draw", "copy")
        .select("row.*")
    )
