"""Near-duplicate embedding detection with p-stable LSH (Datar, Immorlica, Indyk and Mirrokni, 2004).

For unit vectors, a minimum cosine similarity is equivalent to a maximum Euclidean distance. Each
hash table buckets the vectors by quantized Gaussian projections, and vectors in the same bucket are
compared by exact cosine similarity. A pair is counted only in the first table where it collides, so
tasks return counts and spanning edges instead of pairs. Three optimizations keep large duplicate
clusters cheap:

- Identical vectors are deduplicated before hashing and weighted by their count.
- Vectors within half the threshold angle of a centroid form a *clique*: by the triangle inequality,
  they all match each other. The centroids of the largest clusters are estimated from a sample.
- An oversized bucket is split into blocks, and each block pair to compare is a separate *tile*.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    exists,
    expr,
    isnull,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    signum,
    size,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from visitmart.llm.links import find_local_roots, with_component_minimum
from visitmart.llm.vectors import as_matrix, is_finite
from visitmart.operators.skew import salted_join
from visitmart.sources.scratch import materialize

# Projection cell width, as a multiple of the distance threshold. The paper finds 4 near-optimal.
_CELL_WIDTH = 4.0
_MIN_PROJECTIONS = 4
_FALSE_POSITIVES_PER_BUCKET = 256

_NO_CLIQUE = -1
_MIN_SAMPLED_MEMBERS = 4

_MATCHES_SCHEMA = pa.schema(dict.fromkeys(("node", "root", "links"), pa.int64()))


def _collision_probability(distance: float, width: float) -> float:
    """Return the probability that a projection maps two points ``distance`` apart to one cell."""
    ratio = width / distance
    boundary_term = -math.expm1(-(ratio**2) / 2) * math.sqrt(2 / math.pi) / ratio
    return math.erf(ratio / math.sqrt(2)) - boundary_term


@dataclass(frozen=True)
class HashTables:
    """LSH parameters: a direction, offset and bucket key multiplier per table and projection."""

    directions: np.ndarray
    offsets: np.ndarray
    factors: np.ndarray
    width: float

    @classmethod
    def sized_for(
        cls,
        num_vectors: int,
        dimensions: int,
        threshold: float,
        recall: float,
        seed: int,
    ) -> HashTables:
        """Build enough tables for ``recall``, and enough projections to separate unrelated vectors."""
        radius = max(math.sqrt(2 - 2 * threshold), 1e-3)
        width = _CELL_WIDTH * radius
        log_target_rate = math.log(_FALSE_POSITIVES_PER_BUCKET / max(num_vectors, 1))
        p_unrelated = _collision_probability(max(math.sqrt(2), 2 * radius), width)
        num_projections = max(
            _MIN_PROJECTIONS, math.ceil(log_target_rate / math.log(p_unrelated))
        )
        p_match = _collision_probability(radius, width) ** num_projections
        shape = math.ceil(math.log1p(-recall) / math.log1p(-p_match)), num_projections
        rng = np.random.default_rng(seed)
        directions = _quantize(rng.standard_normal((dimensions, *shape)))
        offsets = rng.uniform(0, width, shape)
        factors = rng.integers(2**63, size=shape)
        return cls(directions, offsets, factors, width)

    def units(self, vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
        matrix = as_matrix(vectors, len(self.directions), np.float64)
        # Rescale first so that squaring extreme components does not overflow or underflow.
        matrix /= np.abs(matrix).max(axis=1, keepdims=True)
        return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)

    def keys(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the bucket key of each vector (rows) in each table (columns)."""
        projected = np.tensordot(_quantize(unit_vectors), self.directions, axes=1)
        cells = np.floor((projected + self.offsets) / self.width).astype(np.int64)
        return (cells * self.factors).sum(axis=2)


def _quantize(values: np.ndarray) -> np.ndarray:
    """Round to fixed precision so projections are exact and bucket keys agree across tasks."""
    return np.round(values * 2**20) / 2**20


def _clique_cosine(threshold: float) -> float:
    return math.cos(math.acos(threshold) / 2) + 1e-9


def _find_dense_centroids(sample: np.ndarray, threshold: float) -> np.ndarray:
    """Return the normalized centroids of the sample's dense clusters, largest first."""
    is_neighbor = sample @ sample.T >= _clique_cosine(threshold)
    unassigned = np.ones(len(sample), bool)
    centroids = []
    for idx in np.argsort(-is_neighbor.sum(axis=1), kind="stable"):
        members = is_neighbor[idx] & unassigned
        if unassigned[idx] and members.sum() >= _MIN_SAMPLED_MEMBERS:
            vector_sum = sample[members].sum(axis=0)
            centroids.append(vector_sum / np.linalg.norm(vector_sum))
            unassigned &= ~members
    return np.reshape(centroids, (-1, sample.shape[1]))


def _assign_buckets(
    nodes_df: DataFrame, tables: HashTables, threshold: float, sample_size: int
) -> DataFrame:
    """Add each vector's LSH ``buckets`` and ``clique`` id."""
    sample_df = (
        nodes_df.select("embedding").orderBy(xxhash64("embedding")).limit(sample_size)
    )
    centroids = _find_dense_centroids(
        tables.units(sample_df.toArrow()["embedding"]), threshold
    )

    @arrow_udf("clique long, buckets array<long>")
    def hash_vectors(vectors: pa.Array) -> pa.Array:
        unit_vectors = tables.units(vectors)
        cliques = np.full(len(unit_vectors), _NO_CLIQUE)
        for clique in reversed(range(len(centroids))):
            cliques[unit_vectors @ centroids[clique] >= _clique_cosine(threshold)] = (
                clique
            )
        buckets = pa.array(list(tables.keys(unit_vectors)), pa.list_(pa.int64()))
        return pa.StructArray.from_arrays([cliques, buckets], ["clique", "buckets"])

    return nodes_df.withColumn("place", hash_vectors("embedding")).select(
        *nodes_df.columns, "place.*"
    )


def _assign_tiles(hashed_df: DataFrame, num_entries: int, block_size: int) -> DataFrame:
    """Return one row per vector and ``tile``, with the tile's ``bundle`` as the grouping key.

    In an oversized bucket, the largest clique's blocks are numbered last and are not paired with
    each other. ``side`` is 0 for a single-block tile, otherwise -1 or 1. Small buckets are batched
    into shared bundles.
    """
    exploded_df = hashed_df.select("*", posexplode("buckets").alias("table", "bucket"))
    clique_size = when(col("clique") != _NO_CLIQUE, col("count"))
    max_clique_size = coalesce(F.max(clique_size), lit(0))
    oversized_buckets_df = materialize(
        exploded_df.groupBy("table", "bucket", "clique")
        .count()
        .groupBy("table", "bucket")
        .agg(
            F.sum("count").alias("size"),
            max_by("clique", clique_size).alias("core"),
            ceil(max_clique_size / block_size).alias("core_blocks"),
            ceil((F.sum("count") - max_clique_size) / block_size).alias("other_blocks"),
        )
        .where(col("size") > block_size)
    )
    block_pairs_df = (
        salted_join(exploded_df, oversized_buckets_df, ["table", "bucket"], "left")
        .fillna({"core_blocks": 0, "other_blocks": 1})
        .where("other_blocks > 0")
        .selectExpr(
            "*",
            "IF(clique = core, other_blocks + pmod(xxhash64(node), core_blocks),"
            " pmod(xxhash64(node), other_blocks)) AS block",
            "explode(sequence(0, other_blocks + IF(clique = core, 0, core_blocks) - 1)) AS partner",
        )
    )
    tile = expr(
        "xxhash64(`table`, bucket, least(block, partner), greatest(block, partner))"
    )
    num_bundles = lit(1 + num_entries // block_size)
    bundle = when(isnull("size"), pmod(tile, num_bundles)).otherwise(tile)
    return block_pairs_df.select(
        "node",
        "copies",
        "clique",
        "embedding",
        "table",
        tile.alias("tile"),
        bundle.alias("bundle"),
        signum(col("block") - col("partner")).cast("byte").alias("side"),
    )


def _compare_tiles(
    bundle: pa.Table, tables: HashTables, threshold: float
) -> Iterator[pa.RecordBatch]:
    """Yield each matched vector's weighted count of new ``links`` and local ``root``, per tile."""
    unit_vectors = tables.units(bundle["embedding"])
    nodes, copies, cliques, table_ids, tiles, sides = (
        bundle[name].to_numpy()
        for name in ("node", "copies", "clique", "table", "tile", "side")
    )
    order = np.argsort(tiles)
    for rows in np.split(order, np.flatnonzero(np.diff(tiles[order])) + 1):
        if len(rows) < 2:
            continue
        left = rows[sides[rows] <= 0]
        right = rows[sides[rows] >= 0]
        a, b = np.divmod(
            np.flatnonzero(unit_vectors[left] @ unit_vectors[right].T >= threshold),
            len(right) or 1,
        )
        a, b = left[a], right[b]
        no_shared_clique = (cliques[a] != cliques[b]) | (cliques[a] == _NO_CLIQUE)
        pairs = np.stack([a, b])[:, no_shared_clique & ((a < b) | (sides[a] != 0))]
        if pairs.size == 0:
            continue
        matched_rows, endpoints = np.unique(pairs, return_inverse=True)
        a, b = endpoints.reshape(2, -1)
        for earlier_keys in tables.keys(unit_vectors[matched_rows]).T[
            : table_ids[rows[0]]
        ]:
            is_new = earlier_keys[a] != earlier_keys[b]
            a, b = a[is_new], b[is_new]
        degrees = np.zeros(len(matched_rows), np.int64)
        np.add.at(degrees, a, copies[matched_rows[b]])
        np.add.at(degrees, b, copies[matched_rows[a]])
        roots = matched_rows[find_local_roots(len(matched_rows), a, b)]
        columns = [
            column[degrees > 0]
            for column in (nodes[matched_rows], nodes[roots], degrees)
        ]
        yield pa.record_batch(columns, schema=_MATCHES_SCHEMA)


def find_near_duplicate_vectors(
    vectors_df: DataFrame,
    threshold: float = 0.9,
    recall: float = 0.995,
    block_size: int = 1024,
    sample_size: int = 2048,
    seed: int = 0,
) -> DataFrame:
    """Cluster rows (``vec_id``, ``embedding``) whose cosine similarity is at least ``threshold``.

    Returns each row's ``vec_id``, ``n_links`` (number of other rows it matches directly),
    ``component_id`` (minimum id in its connected component) and ``kept`` (whether it has that id).
    Similarity is computed in double precision, with no false positives. A pair exactly at the
    threshold is found with probability ``recall``, and closer pairs with higher probability.
    Cliques are detected from ``sample_size`` vectors; clusters they miss are compared in tiles.

    Vectors that are null, zero or non-finite, or contain a null, match nothing. Shorter vectors are
    zero-padded. Duplicate rows match each other, a null id is never kept, and other columns are
    ignored.
    """
    is_valid = is_finite("embedding") & exists("embedding", lambda x: x != 0)
    valid_df = vectors_df.where(is_valid).select("vec_id", "embedding")
    nodes_df = materialize(
        valid_df.groupBy("embedding")
        .agg(count("*").alias("copies"))
        .withColumn("node", monotonically_increasing_id())
    )
    num_nodes, dimensions = nodes_df.agg(count("*"), F.max(size("embedding"))).first()
    tables = HashTables.sized_for(num_nodes, dimensions or 1, threshold, recall, seed)
    hashed_df = materialize(_assign_buckets(nodes_df, tables, threshold, sample_size))
    tile_matches_df = (
        _assign_tiles(hashed_df, num_nodes * len(tables.offsets), block_size)
        .groupBy("bundle")
        .applyInArrow(
            lambda bundle: pa.Table.from_batches(
                _compare_tiles(bundle, tables, threshold), _MATCHES_SCHEMA
            ),
            from_arrow_schema(_MATCHES_SCHEMA),
        )
    )
    members_df = hashed_df.where(col("clique") != _NO_CLIQUE)
    # Safe to broadcast: there are fewer cliques than sampled vectors.
    cliques_df = members_df.groupBy("clique").agg(
        expr("min(node) root"), expr("sum(copies) size")
    )
    clique_matches_df = members_df.join(broadcast(cliques_df), "clique")
    matches_df = materialize(
        tile_matches_df.union(
            clique_matches_df.selectExpr("node", "root", "size - copies")
        )
    )

    degrees_df = nodes_df.join(
        matches_df.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
    )
    link_counts_df = materialize(
        salted_join(valid_df, degrees_df, "embedding").selectExpr(
            "vec_id", "node", "copies - 1 + coalesce(links, 0) AS n_links"
        )
    )
    edges_df = matches_df.selectExpr("node AS a", "root AS b")
    clustered_df = with_component_minimum(
        link_counts_df, "node", edges_df, col("vec_id")
    )
    invalid_df = vectors_df.where(~is_valid).selectExpr("vec_id", "0L", "vec_id")
    return (
        clustered_df.selectExpr("vec_id", "n_links", "minimum AS component_id")
        .union(invalid_df)
        .withColumn("kept", expr("coalesce(vec_id = component_id, false)"))
    )
