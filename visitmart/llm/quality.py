"""A quality classifier: logistic regression on hashed word n-grams, trained with FTRL-Proximal.

The update rule follows McMahan et al., "Ad Click Prediction: a View from the Trenches" (2013).
Updates are sequential, so each epoch trains on fixed shards of the examples in parallel and then
averages the shard states. Scoring is one sparse dot product per text, without a shuffle.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, col, lit, pmod, xxhash64

from visitmart.llm.batches import batches_to_rows, values_of
from visitmart.llm.words import hash_ngrams, encode_utf8, hash_words

# The model has 2**FEATURE_BITS weights regardless of corpus size, which bounds the broadcast size.
FEATURE_BITS = 20

# Word shapes preserve punctuation and map letters and digits to their character class.
_CHAR_SHAPE_TABLE = bytes.maketrans(
    (string.ascii_lowercase + string.ascii_uppercase + string.digits).encode()
    + bytes(range(128, 256)),
    b"a" * 26 + b"A" * 26 + b"0" * 10 + b"a" * 128,
)

# Unigrams, bigrams, trigrams and word shapes. The two low bits of a hash encode the family.
_NUM_FEATURE_FAMILIES = 4
_BIAS_SLOT = _NUM_FEATURE_FAMILIES
_FIRST_LENGTH_SLOT = _BIAS_SLOT + 1


def hashed_features(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and values of a text's sparse feature vector.

    An n-gram's value is the square root of its relative frequency, so long and short texts have
    similar norms. Extra features hold each family's repetition rate, the bias and a length bucket.
    """
    words = hash_words(text.lower().split())
    shapes = hash_words(text.translate(_CHAR_SHAPE_TABLE).split())
    families = (words, hash_ngrams(words, 2), hash_ngrams(words, 3), ~shapes)
    tagged = np.concatenate(
        [ngrams * _NUM_FEATURE_FAMILIES + tag for tag, ngrams in enumerate(families)]
    )
    ngrams, counts = np.unique(tagged, return_counts=True)
    total = max(len(words), 1)
    repeat_rates = (
        np.bincount(
            (ngrams % _NUM_FEATURE_FAMILIES).astype(np.intp),
            counts - 1,
            _NUM_FEATURE_FAMILIES,
        )
        / total
    )
    fixed_indices = [
        *range(_NUM_FEATURE_FAMILIES),
        _BIAS_SLOT,
        _FIRST_LENGTH_SLOT + len(words).bit_length(),
    ]
    indices = np.concatenate(
        [(ngrams >> (64 - FEATURE_BITS)).astype(np.intp), fixed_indices]
    )
    return indices, np.concatenate([np.sqrt(counts / total), repeat_rates, [1.0, 1.0]])


def _sigmoid(margin: float) -> float:
    return 0.5 + 0.5 * math.tanh(margin / 2)


@dataclass(frozen=True)
class Ftrl:
    """FTRL-Proximal optimizer. The rows of a state array are ``z`` and ``n`` from the paper."""

    alpha: float = 2.0
    beta: float = 1.0
    l1: float = 0.001
    l2: float = 0.001

    def weights(self, state: np.ndarray) -> np.ndarray:
        """Compute the weights that minimise the regularised FTRL objective for ``state``."""
        z, n = state
        thresholded = np.clip(z, -self.l1, self.l1) - z
        return thresholded / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def update(
        self, state: np.ndarray, indices: np.ndarray, values: np.ndarray, label: int
    ) -> None:
        active_state = state.take(indices, axis=1)
        weights = self.weights(active_state)
        n = active_state[1]
        gradient = (_sigmoid((weights * values).sum()) - label) * values
        sigma = (np.sqrt(n + gradient**2) - np.sqrt(n)) / self.alpha
        np.add.at(state[0], indices, gradient - sigma * weights)
        np.add.at(state[1], indices, gradient**2)


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 40_000,
    shard_examples: int = 2_000,
    epochs: int = 3,
    max_tasks: int = 10,
    ftrl: Ftrl = Ftrl(),
    seed: int = 0,
) -> np.ndarray:
    """Train model weights on ``docs`` (doc_id, text) and ``labels`` (doc_id, quality 0 or 1).

    At most ``max_examples`` labels are sampled by a seeded hash of their id. Other label values
    and null ids are ignored, labels are deduplicated, and null text is treated as empty.
    Without examples all weights are zero. The result does not depend on input partitioning.

    Shards run on up to ``max_tasks`` tasks, each returning 8 MB of deltas to the driver per epoch.
    """
    sampled_labels = (
        labels.where(col("doc_id").isNotNull() & col("quality").isin(0, 1))
        .select(xxhash64(lit(seed), "doc_id").alias("draw"), "doc_id", "quality")
        .distinct()
        .orderBy("draw", "doc_id", "quality")
        .limit(max_examples)
        .toArrow()
    )
    state = np.zeros((2, 2**FEATURE_BITS))
    num_shards = math.ceil(sampled_labels.num_rows / shard_examples)
    if num_shards == 0:
        return ftrl.weights(state)

    examples = (
        docs.select("doc_id", encode_utf8("text").alias("text"))
        .join(broadcast(docs.sparkSession.createDataFrame(sampled_labels)), "doc_id")
        .withColumn("shard", pmod("draw", lit(num_shards)).cast("int"))
        .repartitionById(min(num_shards, max_tasks), "shard")
        .sortWithinPartitions("shard", "draw", "quality", "text")
        .select("shard", "text", "quality")
        .persist(StorageLevel.DISK_ONLY)
    )
    try:
        for _ in range(epochs):
            state = state + _sum_shard_updates(examples, state, ftrl) / num_shards
    finally:
        examples.unpersist()
    return ftrl.weights(state)


def _sum_shard_updates(
    examples: DataFrame, state: np.ndarray, ftrl: Ftrl
) -> np.ndarray:
    """Train each shard for one epoch starting from ``state`` and return the summed deltas."""
    broadcast_state = examples.sparkSession.sparkContext.broadcast(state)

    def train_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        deltas = np.zeros_like(broadcast_state.value)
        for _, shard in groupby(batches_to_rows(batches), itemgetter(0)):
            local_state = broadcast_state.value.copy()
            for _, text, label in shard:
                ftrl.update(local_state, *hashed_features(text), label)
            deltas += local_state - broadcast_state.value
        yield pa.record_batch({"changes": [deltas.astype("<f4").tobytes()]})

    total = np.zeros_like(state)
    for deltas in examples.mapInArrow(train_partition, "changes binary").toArrow()[
        "changes"
    ]:
        total += np.frombuffer(deltas.as_buffer(), "<f4").reshape(state.shape)
    broadcast_state.destroy()
    return total


def score_quality(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """Add ``score``, the predicted probability that the full ``text`` is of good quality.

    The score depends only on the row's text, and null text is treated as empty. An existing
    ``score`` column is replaced and all other columns are preserved.
    """
    broadcast_weights = docs.sparkSession.sparkContext.broadcast(weights)

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        vectors = map(hashed_features, values_of(texts))
        margins = (
            (broadcast_weights.value[indices] * values).sum()
            for indices, values in vectors
        )
        return pa.array(map(_sigmoid, margins), pa.float64())

    return docs.withColumn("score", score(encode_utf8("text")))
