"""Near-duplicate text detection using SimHash (Charikar, 2002) and BK-trees.

Fingerprints are deduplicated, then sharded so that any pair within the Hamming radius shares a
shard: when split into radius + 2 blocks, the pair must match on at least two. Each shard is indexed
by BK-trees of bounded size, and every tree is replicated to all tasks that probe its shard. This
fan-out runs between executors, so fingerprints are never collected on a single node.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    isnull,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from visitmart.llm.batches import batches_to_rows, values_of
from visitmart.llm.links import find_local_roots, with_component_minimum
from visitmart.llm.words import encode_utf8
from visitmart.operators.skew import salted_join
from visitmart.sources.scratch import materialize

_HASH_SEED = 42
_FINGERPRINT_BITS = 64
_NUM_DISTANCES = _FINGERPRINT_BITS + 1
_SHINGLE_BATCH_SIZE = 2**15
_PROBE_BATCH_SIZE = 512


def simhash(text: bytes, shingle_words: int) -> int:
    """Compute a signed 64-bit SimHash, setting each bit set in over half of the shingle hashes."""
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(shingle_size)))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(_FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, _FINGERPRINT_BITS).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
    )


def _fingerprint_column(shingle_words: int) -> Column:
    @arrow_udf("long")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [simhash(text, shingle_words) for text in values_of(texts)], pa.int64()
        )

    return compute_fingerprints(encode_utf8("text")).alias("fingerprint")


def _hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.intp)


def build_tree(nodes: np.ndarray) -> np.ndarray:
    """Build a BK-tree rooted at the first fingerprint and return each other node's parent edge.

    Edges are encoded as parent index * 65 + distance to the parent. The tree is built level by
    level and is identical to the one produced by sequential insertion.
    """
    edges = np.zeros(len(nodes), np.int32)
    pending = np.arange(1, len(nodes))
    parents = np.zeros_like(pending)
    while len(pending):
        candidate_edges = parents * _NUM_DISTANCES + _hamming_distance(
            nodes[pending], nodes[parents]
        )
        unique_edges, first_idx, inverse = np.unique(
            candidate_edges, return_index=True, return_inverse=True
        )
        edges[pending[first_idx]] = unique_edges
        parents = pending[first_idx][inverse]
        pending, parents = pending[pending != parents], parents[pending != parents]
    return edges[1:]


def search_tree(
    nodes: np.ndarray, edges: np.ndarray, probes: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the probe and node indices of all pairs within Hamming distance ``radius``.

    By the triangle inequality, a probe at distance d from a node only needs to follow edges
    labelled d - radius through d + radius.
    """
    children = np.zeros((len(nodes), _NUM_DISTANCES + 2 * radius), np.int32)
    children[edges // _NUM_DISTANCES, edges % _NUM_DISTANCES + radius] = np.arange(
        1, len(nodes)
    )
    child_windows = np.lib.stride_tricks.sliding_window_view(
        children, 2 * radius + 1, axis=1
    )
    matches = []
    for start in range(0, len(probes), _PROBE_BATCH_SIZE):
        probe_idx = np.arange(start, min(start + _PROBE_BATCH_SIZE, len(probes)))
        node_idx = np.zeros_like(probe_idx)
        while len(probe_idx):
            distance = _hamming_distance(probes[probe_idx], nodes[node_idx])
            matches.append(
                np.stack([probe_idx[distance <= radius], node_idx[distance <= radius]])
            )
            candidates = child_windows[node_idx, distance]
            row_idx, edge_idx = np.nonzero(candidates)
            probe_idx = probe_idx[row_idx]
            node_idx = candidates[row_idx, edge_idx]
    return tuple(np.concatenate(matches, axis=1))


def _build_shard_trees(
    fingerprints: DataFrame, radius: int, tree_size: int
) -> DataFrame:
    """Return one row per BK-tree: ``shard``, its ``trees`` count, ``tree``, ``nodes``, ``edges``."""
    blocks = [
        sum(1 << bit for bit in range(offset, _FINGERPRINT_BITS, radius + 2))
        for offset in range(radius + 2)
    ]
    masks = np.array([a | b for a, b in combinations(blocks, 2)], np.uint64).view(
        np.int64
    )
    num_shards = max(1, math.ceil(2 * len(masks) * fingerprints.count() / tree_size))
    shard_keys = [
        pmod(xxhash64(lit(mask), col("fingerprint").bitwiseAND(mask)), lit(num_shards))
        for mask in masks.tolist()
    ]
    sharded = fingerprints.withColumn(
        "shard", explode(array_distinct(array(*shard_keys)))
    )
    oversized_shards = materialize(
        sharded.groupBy("shard")
        .agg(ceil(count("*") / tree_size).alias("trees"))
        .where("trees > 1")
    )

    @arrow_udf("array<int>")
    def build_tree_edges(trees: pa.Array) -> pa.Array:
        return pa.array(
            [build_tree(nodes) for nodes in values_of(trees)], pa.list_(pa.int32())
        )

    return (
        salted_join(sharded, oversized_shards, "shard", "left")
        .fillna({"trees": 1})
        .groupBy("shard", "trees", pmod(xxhash64("fingerprint"), "trees").alias("tree"))
        .agg(sort_array(collect_list("fingerprint")).alias("nodes"))
        .withColumn("edges", build_tree_edges("nodes"))
    )


def hamming_edges(
    fingerprints: DataFrame, radius: int, tree_size: int = 1024
) -> DataFrame:
    """Return edges ``a``, ``b`` connecting ``fingerprint`` values within Hamming ``radius``.

    Each tree search emits at most one edge per fingerprint, regardless of the number of matches.
    """
    unique_fingerprints = materialize(fingerprints.select("fingerprint").distinct())
    trees = materialize(_build_shard_trees(unique_fingerprints, radius, tree_size))
    # Each tree's nodes also form a probe block, joined to that tree and the shard's earlier trees.
    replicated_trees = trees.withColumn(
        "block", expr("explode(sequence(tree, trees - 1))")
    )
    probe_blocks = trees.selectExpr("shard", "tree AS block", "nodes AS probes")

    def probe_trees(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for nodes, edges, probes in batches_to_rows(batches):
            probe_idx, node_idx = search_tree(nodes, edges, probes, radius)
            pairs = np.stack([probes[probe_idx], nodes[node_idx]])
            vertices, endpoints = np.unique(
                pairs[:, pairs[0] != pairs[1]], return_inverse=True
            )
            if len(vertices):
                roots = find_local_roots(len(vertices), *endpoints.reshape(2, -1))
                yield pa.record_batch({"a": vertices, "b": vertices[roots]})

    joined = replicated_trees.join(probe_blocks.hint("merge"), ["shard", "block"])
    return joined.select("nodes", "edges", "probes").mapInArrow(
        probe_trees, "a long, b long"
    )


def assign_simhash_groups(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (its group's minimum id).

    Groups are connected components of fingerprints that differ by at most ``radius`` bits. Shingles
    come from the full ``text`` after ASCII lowercasing. A text shorter than ``shingle_words`` is a
    single shingle, and null or empty text has fingerprint 0. Duplicate rows are preserved, null ids
    are ignored when choosing the component id, and other columns are ignored.
    """
    fingerprints = materialize(
        docs.select("doc_id", _fingerprint_column(shingle_words))
    )
    components = with_component_minimum(
        fingerprints, "fingerprint", hamming_edges(fingerprints, radius), col("doc_id")
    )
    return components.select(
        "doc_id", "fingerprint", col("minimum").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group found by ``assign_simhash_groups``.

    The row with the smallest ``doc_id`` is kept. Null ids sort last, and ties on id are broken by
    the text hash.
    """
    key_exprs = {
        "unnamed": isnull("doc_id"),
        "named": coalesce("doc_id", lit(0)),
        "digest": xxhash64("text"),
    }
    key_names = list(key_exprs)
    key_cols = [column.alias(name) for name, column in key_exprs.items()]
    fingerprints = materialize(
        docs.select(*key_cols, _fingerprint_column(shingle_words))
    )
    components = with_component_minimum(
        fingerprints,
        "fingerprint",
        hamming_edges(fingerprints, radius),
        struct(*key_names),
    )
    return (
        docs.select(*key_cols, struct("*").alias("row"))
        .join(components.select("minimum.*").distinct(), key_names)
        .dropDuplicates(key_names)
        .select("row.*")
    )
