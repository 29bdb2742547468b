"""Test cross-parsing against naive substring search, and language ID accuracy on held-out texts."""

from __future__ import annotations

import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import tuples
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from visitmart.llm import language, queries


def reference_phrase_count(text: bytes, sample: bytes) -> int:
    num_phrases, start = 0, 0
    for end in range(len(text)):
        if end == 0 or text[start : end + 1] not in sample:
            num_phrases, start = num_phrases + 1, end
    return num_phrases


@settings(deadline=None, database=None)
@given(
    st.text("abé ", min_size=1, max_size=80),
    st.lists(st.text("abcé ", min_size=1), min_size=1),
)
def test_automaton_finds_longest_matches(sample, texts):
    sample, texts = sample.encode(), [text.encode() * 40 for text in texts]
    phrase_counts = language.count_phrases(texts, [language.compile_sample(sample)])
    assert phrase_counts[:, 0].tolist() == [
        reference_phrase_count(text, sample) for text in texts
    ]


def test_phrases_span_lanes_even_if_parses_never_synchronize():
    passage = language.normalize_text(generate_text(1, 400))
    sample = b"a" * 7 + passage
    texts = [
        passage,
        b"a" * 512,
        b"a" * 70_000,
        language.normalize_text(generate_text(2, 3000)),
    ]
    phrase_counts = language.count_phrases(texts, [language.compile_sample(sample)])
    assert phrase_counts[:, 0].tolist() == [
        1,
        74,
        10_000,
        reference_phrase_count(texts[-1], sample),
    ]


def test_accuracy_on_held_out_documents(spark, sample_dir, sample_docs):
    rows = queries.document_languages(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(sample_docs)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    is_correct = [
        row.lang_pred == sample_docs[row.doc_id]["lang"] for row in rows if row.held_out
    ]
    assert np.mean(is_correct) >= 0.98


@pytest.fixture(scope="module")
def model(odd_docs):
    return language.train_language_model(odd_docs.where("doc_id BETWEEN 0 AND 105"))


def test_handles_edge_case_rows(odd_docs, model):
    predictions_df = language.identify_language(odd_docs, model)
    rows = predictions_df.collect()
    assert sorted(predictions_df.columns) == sorted([*odd_docs.columns, "lang_pred"])
    assert len(rows) == len(EDGE_CASE_ROWS)
    for row in rows:
        if row.doc_id in (100, 101, 102, 103):
            assert (row.lang_pred, row.score) == ("und", 0)
        else:
            assert row.lang_pred == row.lang and 0 < row.score <= 1


def test_predicts_from_full_text_and_rejects_unknown_script(spark, model):
    texts = [
        f"{generate_text(1, 3000)} {generate_text(2, 6000, 'sch')}",
        "язык которого нет в образце",
        None,
    ]
    docs = documents(spark, list(enumerate(texts)))
    assert (
        language.identify_language(docs, model).where("doc_id = 0").first().lang_pred
        == "sch"
    )
    assert tuples(language.filter_by_language_score(docs, model).select("doc_id")) == [
        (0,)
    ]


def test_training_sample_is_bounded_and_independent_of_partitioning(odd_docs):
    baseline_model, repartitioned_model = (
        language.train_language_model(docs, sample_texts=4, sample_bytes=500)
        for docs in (odd_docs, odd_docs.repartition(5))
    )
    assert list(baseline_model) == ["eau", "ka", "sch"]
    for lang, (length, _, table) in baseline_model.items():
        assert length <= 500 and np.array_equal(table, repartitioned_model[lang][2])
    with pytest.raises(ValueError, match="languages"):
        language.train_language_model(odd_docs, sample_bytes=2**21)


def test_empty_model_predicts_undetermined_and_keeps_texts_with_letters(
    no_docs, odd_docs, model
):
    assert language.train_language_model(no_docs) == {}
    assert set(
        tuples(language.identify_language(odd_docs, {}).select("lang_pred"))
    ) == {("und",)}
    assert (
        language.filter_by_language_score(odd_docs, {}).count()
        == len(EDGE_CASE_ROWS) - 4
    )
    assert language.identify_language(no_docs, model).count() == 0
