"""Tests for substring deduplication against a brute-force sliding-window scan."""

from __future__ import annotations

import random
import tracemalloc

import pytest

from tests.compare import assert_same_rows, in_order
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    run_sql,
    split_words,
)
from visitmart.llm import queries, sql, substring_dedup
from visitmart.llm.substring_dedup import Excerpt, remove_repeated_passages


def brute_force_dedup(rows: list[tuple], window: int) -> list[tuple]:
    seen, results = set(), []
    for doc_id, text in in_order([row[:2] for row in rows]):
        words, removed = split_words(text), set()
        for start in range(len(words) - window + 1):
            ngram = tuple(words[start : start + window])
            if ngram in seen:
                removed.update(range(start, start + window))
            seen.add(ngram)
        remaining_words = [word for pos, word in enumerate(words) if pos not in removed]
        results.append(
            (doc_id, len(words), len(removed), remaining_words, sorted(removed))
        )
    return in_order(results)


def summarize_results(rows: list) -> list[tuple]:
    return in_order(
        [
            (
                row.doc_id,
                row.n_words,
                row.n_removed,
                split_words(row.text),
                [pos for span in row.removed for pos in range(*span)],
            )
            for row in rows
        ]
    )


def test_sample_matches_reference_sql(spark, sample_dir):
    actual = queries.repeated_passages(spark, sample_dir).toArrow()
    assert_same_rows(actual, run_sql(sql.REPEATED_PASSAGES, sample_dir, "documents"))
    assert sum(actual["n_removed"].to_pylist()) > 0


def test_edge_cases_match_brute_force_and_preserve_extra_columns(odd_docs):
    result = remove_repeated_passages(odd_docs, part_bytes=50_000, crowded=10)
    deduped_rows = result.collect()
    assert summarize_results(deduped_rows) == brute_force_dedup(EDGE_CASE_ROWS, 20)
    assert result.columns == [*odd_docs.columns, "n_removed", "removed"]
    assert {(row["row"], row["part"], row["a.b"]) for row in deduped_rows} == {
        ("mine",) * 3
    }
    unchanged = {(row.doc_id, row.text) for row in deduped_rows if row.n_removed == 0}
    assert unchanged <= {row[:2] for row in EDGE_CASE_ROWS} and (100, None) in unchanged


@pytest.mark.parametrize(("window", "crowded"), [(1, 1000), (7, 1), (8, 6), (9, 1000)])
def test_small_vocabulary_matches_brute_force_across_skew_thresholds(
    spark, window, crowded
):
    rng = random.Random(window)
    rows = [
        (n, " ".join(rng.choices(["a", "ab", "b"], k=rng.randrange(60))))
        for n in range(120)
    ]
    deduped_df = remove_repeated_passages(documents(spark, rows), window, 2000, crowded)
    assert summarize_results(deduped_df.collect()) == brute_force_dedup(rows, window)


def test_batched_key_scan_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(substring_dedup, "_EXCERPTS_AT_ONCE", 3)
    rng = random.Random(0)
    rows = [(n, " ".join(rng.choices(["a", "ab", "b"], k=40))) for n in range(120)]
    deduped_df = remove_repeated_passages(
        documents(spark, rows), 8, part_bytes=2000, crowded=30
    )
    assert summarize_results(deduped_df.collect()) == brute_force_dedup(rows, 8)


def test_memory_is_bounded_when_many_partitions_share_a_window():
    def measure_peak_bytes(num_partitions: int) -> int:
        excerpts = (
            Excerpt(7, part, part, 0, 5, 7, b"common window")
            for part in range(num_partitions)
        )
        tracemalloc.start()
        try:
            assert (
                sum(1 for _ in substring_dedup._locate_repeats(excerpts, 2))
                == num_partitions - 1
            )
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    assert measure_peak_bytes(120_000) < 1.2 * measure_peak_bytes(40_000)


@pytest.mark.parametrize("doc_id", [7, None])
def test_heavily_duplicated_row_is_spread_across_partitions(spark, doc_id):
    rows = [(n, generate_text(n, 30)) for n in range(100)] + [
        (doc_id, generate_text(500, 30))
    ] * 400
    docs = documents(spark, rows)
    partitioned_df, num_partitions = substring_dedup._partition_docs(
        docs, part_bytes=10_000
    )
    assert (
        max(row["count"] for row in partitioned_df.groupBy("part").count().collect())
        < 2 * 500 / num_partitions
    )
    deduped_df = remove_repeated_passages(docs, part_bytes=10_000)
    assert summarize_results(deduped_df.collect()) == brute_force_dedup(rows, 20)


def test_preserves_whitespace_of_remaining_words(spark):
    passage = generate_text(1, 20)
    rows = [
        (1, passage),
        (2, f" one\n\ntwo  {passage}\tthree\n"),
        (3, f"four\n{passage}\n"),
    ]
    deduped_df = remove_repeated_passages(documents(spark, rows)).select(
        "doc_id", "text"
    )
    assert in_order(deduped_df) == [
        (1, passage),
        (2, " one\n\ntwo  three\n"),
        (3, "four"),
    ]


def test_handles_empty_input(no_docs):
    assert remove_repeated_passages(no_docs).count() == 0
