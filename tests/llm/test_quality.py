"""Test the quality classifier's FTRL updates, held-out accuracy and training data handling."""

from __future__ import annotations

import math
import zlib
from collections import defaultdict

import numpy as np
import pytest

from tests.compare import tuples
from tests.llm.corpus import EDGE_CASE_ROWS, generate_text
from tests.made_up import create_df
from visitmart.llm import quality, queries

LABELS_SCHEMA = "doc_id bigint, quality bigint"


def test_ftrl_matches_published_per_coordinate_update():
    ftrl = quality.Ftrl(alpha=0.3, beta=1.0, l1=0.4, l2=0.1)
    rng = np.random.default_rng(0)
    state = np.zeros((2, 12))
    z = defaultdict(float)
    n = defaultdict(float)

    def compute_weight(i: int) -> float:
        denominator = (ftrl.beta + math.sqrt(n[i])) / ftrl.alpha + ftrl.l2
        return (
            0.0
            if abs(z[i]) <= ftrl.l1
            else (math.copysign(ftrl.l1, z[i]) - z[i]) / denominator
        )

    for _ in range(40):
        indices, values, label = rng.permutation(12)[:4], rng.random(4), rng.integers(2)
        ftrl.update(state, indices, values, label)
        error = (
            1
            / (
                1
                + math.exp(-sum(compute_weight(i) * x for i, x in zip(indices, values)))
            )
            - label
        )
        for i, gradient in zip(indices, error * values):
            sigma = (math.sqrt(n[i] + gradient**2) - math.sqrt(n[i])) / ftrl.alpha
            z[i], n[i] = z[i] + gradient - sigma * compute_weight(i), n[i] + gradient**2
    assert ftrl.weights(state) == pytest.approx([compute_weight(i) for i in range(12)])
    assert 0 < np.count_nonzero(ftrl.weights(state)) < 12


def test_per_class_recall_on_held_out_documents(spark, sample_dir, sample_docs):
    labels_df = queries.read_table(spark, sample_dir, "labels")
    labels = dict(tuples(labels_df.select("doc_id", "quality")))
    rows = queries.quality_scores(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(sample_docs)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    assert all(row.predicted == (row.score >= 0.3) for row in rows)
    for label, min_recall in ((0, 0.85), (1, 0.98)):
        held_out_rows = [
            row for row in rows if row.held_out and labels.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in held_out_rows]) >= min_recall


def test_edge_cases_are_scored_and_training_ignores_partitioning_and_invalid_labels(
    odd_docs,
):
    labels = [(doc_id, int(lang == "ka")) for doc_id, _, lang, _ in EDGE_CASE_ROWS[:42]]
    dirty_labels = [*reversed(labels), labels[0], (None, 1), (108, None), (109, 7)]
    weights, repartitioned_weights = (
        quality.train_quality_model(
            docs,
            create_df(docs.sparkSession, LABELS_SCHEMA, label_rows),
            shard_examples=15,
        )
        for docs, label_rows in (
            (odd_docs, labels),
            (odd_docs.repartition(5), dirty_labels),
        )
    )
    assert np.array_equal(weights, repartitioned_weights)

    scored_df = quality.score_quality(odd_docs, weights)
    scores = tuples(scored_df.select("doc_id", "score"))
    assert scored_df.columns == odd_docs.columns and len(scores) == len(EDGE_CASE_ROWS)
    assert all(0 <= score <= 1 for _, score in scores)
    scores = dict(scores)
    assert scores[100] == scores[101] == scores[102]
    assert scores[109] > 0.5 > scores[200]


def test_feature_hashing_does_not_truncate_long_text():
    text = generate_text(0, 30_000).encode()
    assert len(quality.hashed_features(text + b" last!")[0]) > len(
        quality.hashed_features(text)[0]
    )


def test_scores_default_to_one_half_without_training_data(no_docs, odd_docs):
    for labels in ([], [(1, 1)]):
        weights = quality.train_quality_model(
            no_docs, create_df(no_docs.sparkSession, LABELS_SCHEMA, labels)
        )
        assert not weights.any()
    assert set(tuples(quality.score_quality(odd_docs, weights).select("score"))) == {
        (0.5,)
    }
    assert quality.score_quality(no_docs, weights).count() == 0
