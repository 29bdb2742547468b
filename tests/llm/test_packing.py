"""Test that sequence packing preserves every document's token IDs and needs little padding."""

from __future__ import annotations

import os
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import rand
from tokenizers import Tokenizer

from tests.compare import in_order
from tests.llm.corpus import EDGE_CASE_ROWS
from visitmart.llm import packing, queries
from visitmart.llm.tokens import Encoder, pack_ids

FRAGMENTS = [*"aZé \n ́.,!)'7Σİ😀\0", "'s", "ing", "<|endoftext|>", "<|ENDOFTEXT|>"]


@pytest.fixture(scope="module")
def ids_of(tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


def sequence_lengths(pieces: list) -> list[int]:
    lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id] and piece.length > 0
        lengths[piece.sequence_id] += piece.length
    return list(lengths.values())


def test_encoding_by_word_matches_tokenizer(tokenizer_file, ids_of):
    encoder = Encoder(Path(tokenizer_file).read_text("utf-8"), by_word=True)

    @settings(deadline=None, database=None, max_examples=500)
    @given(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text())
    def assert_ids_match(text):
        assert encoder.encode(text.encode()) == pack_ids(ids_of(text)[:-1])

    assert_ids_match()


def test_encoding_by_word_rejects_whitespace_preserving_tokenizer():
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text(
        "utf-8"
    )
    assert Encoder(tokenizer_json).encode(b"a  b") != Encoder(tokenizer_json).encode(
        b"a b"
    )
    with pytest.raises(ValueError, match="word by word"):
        Encoder(tokenizer_json, by_word=True)


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 700)), st.sampled_from([0, 0.05, 1]))
def test_packs_every_token_once_within_capacity(doc_lengths, slack):
    documents = [
        packing.Piece(doc_id, size, 0, pack_ids(range(size)))
        for doc_id, size in enumerate(doc_lengths)
    ]
    sequences = list(packing.harmonic_bin_pack(documents, 256, 8, slack))
    packed_lengths = [sum(piece.length for piece in pieces) for pieces in sequences]
    assert all(0 < length <= 256 for length in packed_lengths)
    assert all(length >= (1 - slack) * (256 - 8) for length in packed_lengths[:-1])
    ids_by_doc = defaultdict(bytes)
    for piece in sorted(piece for pieces in sequences for piece in pieces):
        ids_by_doc[piece.doc_id] += piece.ids
    assert list(ids_by_doc.values()) == [document.ids for document in documents]


def test_sequence_of_size_class_j_holds_j_pieces():
    sizes = [40, 30, 60, 26, 34, 33]
    documents = [
        packing.Piece(doc_id, size, 0, pack_ids([0] * size))
        for doc_id, size in enumerate(sizes)
    ]
    sequences = packing.harmonic_bin_pack(documents, capacity=100, classes=4, slack=1)
    assert [[piece.length for piece in pieces] for pieces in sequences] == [
        [60],
        [40, 34],
        [30, 26, 33],
    ]


def test_sample_data_packs_losslessly_with_little_padding(
    spark, sample_dir, sample_docs, ids_of
):
    pieces = queries.packed_pieces(spark, sample_dir).collect()
    expected = {doc_id: ids_of(row["text"]) for doc_id, row in sample_docs.items()}
    token_counts = Counter()
    for piece in sorted(pieces):
        ids = expected[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (token_counts[piece.doc_id], len(ids))
        assert piece.ids_crc32 == zlib.crc32(
            pack_ids(ids[piece.start :][: piece.length])
        )
        token_counts[piece.doc_id] += piece.length
    assert token_counts == {doc_id: len(ids) for doc_id, ids in expected.items()}
    lengths = sequence_lengths(pieces)
    assert max(lengths) <= 4096 and sum(lengths) > 0.99 * 4096 * len(lengths)


def test_edge_case_rows_round_trip_through_assembled_sequences(
    odd_docs, tokenizer_file, ids_of
):
    packed_df = packing.pack_documents(odd_docs, tokenizer_file, end_id=2, capacity=512)
    assembled_df = packing.assemble_sequences(packed_df, pad_id=9, capacity=512)
    sequences = {row.sequence_id: row for row in assembled_df.collect()}
    actual = Counter()
    for piece in packed_df.collect():
        ids = memoryview(sequences[piece.sequence_id].token_ids).cast("I")
        indexed_ids = enumerate(ids[piece.offset :][: piece.length], piece.start)
        actual.update((piece.doc_id, *indexed_id) for indexed_id in indexed_ids)
    assert actual == Counter(
        (row[0], *indexed_id)
        for row in EDGE_CASE_ROWS
        for indexed_id in enumerate(ids_of(row[1]))
    )
    for row in sequences.values():
        padding = 0 if row.n_tokens.bit_count() == 1 else 512 - row.n_tokens
        assert row.token_ids[4 * row.n_tokens :] == pack_ids([9] * padding)


def test_packing_is_independent_of_row_order_within_partitions(
    odd_docs, tokenizer_file
):
    baseline, reordered = (
        in_order(packing.pack_documents(docs, tokenizer_file, end_id=2, by_word=True))
        for docs in (odd_docs, odd_docs.sortWithinPartitions(rand()))
    )
    assert baseline == reordered


def test_empty_input(no_docs, tokenizer_file):
    assert packing.pack_documents(no_docs, tokenizer_file, end_id=2).count() == 0
