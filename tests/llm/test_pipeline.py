"""Per-stage and end-to-end tests for the corpus pipeline."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.compare import tuples
from tests.llm.corpus import EDGE_CASE_ROWS, PASSAGE, generate_text
from visitmart.llm.tokens import ID_BYTES
from visitmart.sources.scratch import materialize, get_scratch_root

ALL_IDS = Counter(row[0] for row in EDGE_CASE_ROWS)


@pytest.fixture
def apply(odd_docs, sample_dir):
    def apply_stage(stage) -> list:
        result_df = materialize(stage(odd_docs.sparkSession, odd_docs, sample_dir))
        assert result_df.dtypes == odd_docs.dtypes
        return result_df.collect()

    return apply_stage


def get_dropped_ids(rows: list) -> Counter:
    return ALL_IDS - Counter(row.doc_id for row in rows)


def list_stored_files(spark) -> set[Path]:
    return set(Path(get_scratch_root(spark)).rglob("*.parquet"))


def test_language_filter_drops_only_unidentified_texts(apply, odd_docs):
    rows = apply(corpus_pipeline.filter_languages)
    assert get_dropped_ids(rows) == Counter([100, 101, 102, 103])
    assert set(rows) <= set(odd_docs.collect())


def test_deduplicate_keeps_one_row_per_group(apply, odd_docs):
    rows = apply(corpus_pipeline.deduplicate)
    assert get_dropped_ids(rows) == Counter([101, 102, 107, 110, *range(201, 225)])
    assert set(rows) <= set(odd_docs.collect())


def test_substring_dedup_keeps_only_first_occurrence(apply):
    rows = apply(corpus_pipeline.cut_repeated_passages)
    assert get_dropped_ids(rows) == Counter([110, *range(201, 225)])
    texts = {row.doc_id: row.text for row in rows}
    assert [doc_id for doc_id, text in texts.items() if PASSAGE in (text or "")] == [-5]
    assert (texts[100], texts[107], texts[108]) == (
        None,
        generate_text(1002, 25, "sch"),
        "na",
    )
    assert all(row.n_chars == len(row.text) for row in rows if row.text is not None)
    assert {(row.n_words, row.rest) for row in rows} == {("mine", "mine")}


def test_source_mixing_upsamples_whole_rows(apply, odd_docs):
    rows = apply(corpus_pipeline.mix_sources)
    input_counts = Counter(odd_docs.collect())
    assert all(count <= 2 * input_counts[row] for row, count in Counter(rows).items())
    assert len(rows) > len(EDGE_CASE_ROWS) and any(row.source is None for row in rows)


def test_every_row_is_packed(odd_docs, sample_dir):
    pieces_df = corpus_pipeline.pack(odd_docs.sparkSession, odd_docs, sample_dir)
    assert (
        Counter(row.doc_id for row in pieces_df.where("start = 0").collect()) == ALL_IDS
    )


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_empty_input(no_docs, sample_dir, name):
    stage = dict(corpus_pipeline.STAGES)[name]
    assert stage(no_docs.sparkSession, no_docs, sample_dir).count() == 0


def test_pipeline_deduplicates_and_densely_packs_sample_data(
    spark, sample_dir, sample_docs
):
    files_before = list_stored_files(spark)
    pieces_df = corpus_pipeline.run(spark, sample_dir)
    assert not any(
        "text" in pq.read_schema(file).names
        for file in list_stored_files(spark) - files_before
    )
    doc_ids, starts, lengths, sequence_ids = zip(
        *tuples(pieces_df.select("doc_id", "start", "length", "sequence_id"))
    )
    doc_counts = Counter(doc_id for doc_id, start in zip(doc_ids, starts) if start == 0)
    assert len({sample_docs[doc_id]["text"] for doc_id in doc_counts}) == len(
        doc_counts
    )
    assert len(doc_counts) > 0.7 * len(sample_docs) and set(doc_counts.values()) == {
        1,
        2,
    }
    assert sum(lengths) > 0.98 * 4096 * len(set(sequence_ids))


def test_cli_writes_padded_sequences_and_rejects_existing_output(
    spark, sample_dir, tmp_path
):
    files_before = list_stored_files(spark)
    arguments = [sample_dir, str(tmp_path / "sequences")]
    corpus_pipeline.main(arguments, spark)
    assert list_stored_files(spark) == files_before
    with pytest.raises(SystemExit):
        corpus_pipeline.main(arguments, spark)
    output_rows = tuples(
        pq.read_table(tmp_path / "sequences", columns=["n_tokens", "token_ids"])
    )
    padded_sequences = [
        ids for n_tokens, ids in output_rows if n_tokens.bit_count() > 1
    ]
    assert {len(ids) for ids in padded_sequences} == {4096 * ID_BYTES}
