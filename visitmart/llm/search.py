"""Exact top-k search by inner product, score-at-a-time over an impact-ordered index.

Each dimension has a posting list of its nonzero entries, segmented by descending quantised
magnitude (Anh and Moffat, 2006). A query accumulates segments in descending order of impact.
An upper bound on the contribution of the unread segments prunes most vectors from the top k,
and the remaining candidates are rescored exactly.

Vectors are indexed in shards and queries are processed in blocks to bound memory per task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from visitmart.llm.batches import rows_to_table
from visitmart.llm.vectors import as_matrix, is_finite
from visitmart.operators.ranking import top_k_per_group

_LEVELS = 64

# Fractions of a query's postings after which to prune and check for early termination.
_PRUNING_CHECKPOINTS = (0.25, 0.55, 0.7, 0.85, 1.0)
# Stop early once rescoring costs at most this fraction of scanning the remaining postings.
_RESCORING_SHARE = 0.5

# By Cauchy-Schwarz, inner products of vectors up to this norm cannot overflow int64.
_MAX_SHORT_LENGTH = 2.0**30
_LOWEST, _HIGHEST = -(2**63), 2**63 - 1
# Large enough for any inner product of scaled doubles.
_EXACT_BYTES = 300

_HITS_SCHEMA = pa.schema(
    {**dict.fromkeys(("query_id", "vec_id", "score"), pa.int64()), "exact": pa.binary()}
)


class ImpactIndex:
    """Impact-ordered index over one shard of integer ``vectors``, sorted by ascending ``ids``.

    Vectors and queries may be int64 arrays or object arrays of arbitrary-precision Python ints.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        self._ids, self._vectors = ids, vectors
        magnitudes = np.abs(vectors.T)
        step = max(1, -(-int(magnitudes.max(initial=0)) // _LEVELS))
        # Segment 0 of a posting list has the highest level. Zeros sort after the last segment.
        segments = (_LEVELS + -magnitudes // step).astype(np.uint8)
        self._rows = np.argsort(segments, axis=1, kind="stable")
        self._values = np.take_along_axis(vectors.T, self._rows, axis=1)
        sizes = np.array(
            [
                np.bincount(segment_ids, minlength=_LEVELS + 1)
                for segment_ids in segments
            ]
        )
        self._sizes = sizes[:, :_LEVELS]
        levels = np.arange(_LEVELS, 0, -1).astype(vectors.dtype)
        self._ceilings = np.where(self._sizes > 0, step * levels, 0)

    def top(
        self, query: np.ndarray, k: int, excluded_id: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top ``k`` vectors, breaking ties by smallest id."""
        candidates = self.possible_members(
            query, k, np.flatnonzero(self._ids != excluded_id)
        )
        scores = self._vectors[candidates] @ query
        top_k = np.argsort(-scores, kind="stable")[:k]
        return self._ids[candidates[top_k]], scores[top_k]

    def possible_members(
        self, query: np.ndarray, k: int, candidates: np.ndarray
    ) -> np.ndarray:
        """Prune the row indices in ``candidates`` to those that could still be in the top ``k``."""
        impacts = np.abs(query)[:, None] * self._ceilings
        if len(candidates) <= k or not impacts.any():
            return candidates[:k]
        order = np.argsort(-impacts, axis=None)[: np.count_nonzero(impacts)]
        cum_postings = self._sizes.ravel()[order].cumsum()
        accumulators = np.zeros(len(self._ids), impacts.dtype)
        weights = query[:, None]
        offsets = np.zeros(len(query), np.intp)
        for fraction in _PRUNING_CHECKPOINTS:
            scan_mask = (
                impacts
                >= impacts.flat[
                    order[np.searchsorted(cum_postings, fraction * cum_postings[-1])]
                ]
            )
            # Impacts decrease along each posting list, so the segments to scan are contiguous.
            end_offsets = (self._sizes * scan_mask).sum(axis=1)
            for dimension in np.flatnonzero(end_offsets > offsets):
                span = dimension, slice(offsets[dimension], end_offsets[dimension])
                np.add.at(
                    accumulators,
                    self._rows[span],
                    self._values[span] * weights[dimension],
                )
            offsets = end_offsets

            # Any k vectors give a lower bound on the k-th score; the current top k give a good one.
            partial_scores = accumulators[candidates]
            current_top_k = candidates[np.argpartition(partial_scores, -k)[-k:]]
            threshold = int((self._vectors[current_top_k] @ query).min())
            max_remaining = sum(np.where(scan_mask, 0, impacts).max(axis=1).tolist())
            candidates = candidates[partial_scores >= threshold - max_remaining]
            if len(candidates) * len(query) <= _RESCORING_SHARE * (
                cum_postings[-1] - offsets.sum()
            ):
                break
        return candidates


def _quantize_vectors(
    rows: pa.Table, num_dims: int, scale: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield ids and quantised vectors: int64-safe rows, then rows needing arbitrary precision."""
    ids = rows["id"].to_numpy()
    matrix = as_matrix(rows["vector"], num_dims, np.float64)
    fits_int64 = (
        np.abs(matrix).max(axis=1) <= _MAX_SHORT_LENGTH / math.sqrt(num_dims) / scale
    )
    if fits_int64.any():
        yield ids[fits_int64], np.floor(scale * matrix[fits_int64]).astype(np.int64)
    if not fits_int64.all():
        quantize_exact = np.vectorize(
            lambda x: math.floor(scale * Fraction(x)), otypes=[object]
        )
        yield ids[~fits_int64], quantize_exact(matrix[~fits_int64])


def _encode_score(score: int) -> tuple[int, bytes | None]:
    """Return the score clamped to int64 and, at either limit, its exact bytes as a tiebreaker."""
    if _LOWEST < score < _HIGHEST:
        return score, None
    return _HIGHEST if score > 0 else _LOWEST, score.to_bytes(
        _EXACT_BYTES, "big", signed=True
    )


def _search_shard(
    shard: pa.Table, queries: pa.Table, k: int, scale: int
) -> Iterator[tuple]:
    if shard.num_rows == 0 or queries.num_rows == 0:
        return
    max_lengths = (
        pc.max(pc.list_value_length(table["vector"])).as_py()
        for table in (shard, queries)
    )
    num_dims = max(1, *max_lengths)
    indexes = [
        ImpactIndex(*rows)
        for rows in _quantize_vectors(shard.sort_by("id"), num_dims, scale)
    ]
    for index, (query_ids, query_vectors) in product(
        indexes, _quantize_vectors(queries, num_dims, scale)
    ):
        for query_id, query in zip(query_ids.tolist(), query_vectors):
            for vec_id, score in zip(*index.top(query, k, query_id)):
                yield query_id, vec_id, *_encode_score(int(score))


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    return vectors.where(col("vec_id").isNotNull() & is_finite("embedding")).select(
        col("vec_id").cast("long").alias("id"), col("embedding").alias("vector")
    )


def top_inner_products(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    scale: int = 256,
    shard_size: int = 8192,
    block_size: int = 4096,
) -> DataFrame:
    """Return each query's top ``k`` vectors: ``query_id``, 1-based ``rank``, ``vec_id``, ``score``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. Each component x is
    quantised to floor(scale * x), shorter vectors are zero-padded, and the score is the integer
    inner product. Ties are broken by smallest id, and a query never matches its own id. Rows with
    a null id, a null vector, or a null or non-finite component are dropped. Scores that overflow
    int64 are ranked exactly but clamped in the output. Duplicate rows are separate candidates, and
    queries with the same id share one result list.
    """
    num_shards = max(1, math.ceil(vectors.count() / shard_size))
    num_blocks = max(1, math.ceil(queries.count() / block_size))
    num_tasks = min(
        num_shards * num_blocks,
        int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    task_id = expr(f"int((bigint(block) * {num_shards} + shard) % {num_tasks})")

    def bucket_and_replicate(
        df: DataFrame,
        bucket_col: str,
        num_buckets: int,
        replica_col: str,
        num_replicas: int,
    ) -> DataFrame:
        return (
            df.withColumn(
                bucket_col, pmod(xxhash64("id"), lit(num_buckets)).cast("int")
            )
            .withColumn(replica_col, explode(sequence(lit(0), lit(num_replicas - 1))))
            .withColumn("task", task_id)
            # Cost scales with queries * vectors, so Spark must not coalesce partitions by size.
            .repartitionById(num_tasks, "task")
        )

    vector_shards = bucket_and_replicate(
        _filter_valid_vectors(vectors), "shard", num_shards, "block", num_blocks
    )
    query_blocks = bucket_and_replicate(
        _filter_valid_vectors(queries).distinct(),
        "block",
        num_blocks,
        "shard",
        num_shards,
    )
    hits = (
        vector_shards.groupBy("task", "shard", "block")
        .cogroup(query_blocks.groupBy("task", "shard", "block"))
        .applyInArrow(
            lambda shard, block: rows_to_table(
                _search_shard(shard, block, k, scale), _HITS_SCHEMA
            ),
            from_arrow_schema(_HITS_SCHEMA),
        )
    )
    top_k = top_k_per_group(
        hits, ["query_id"], [desc("score"), desc("exact"), "vec_id"], k
    )
    return top_k.select(
        "query_id", col("position").cast("int").alias("rank"), "vec_id", "score"
    )
