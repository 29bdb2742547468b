"""Pack documents into training sequences with Harmonic bin packing (Lee and Lee, 1985).

A piece larger than 1/(j + 1) and at most 1/j of the capacity is in size class j, and a sequence of
class j holds exactly j pieces. Pieces never need to be compared, so each task tokenizes and packs
its own partition in a streaming pass, with no shuffle.

Standard Harmonic can leave up to half of a sequence as padding. Here, a piece that would leave much
of its slot empty is split to fill a slot of the next class, and the remainder is reclassified.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import chain, count
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    rpad,
    sort_array,
    struct,
    when,
    xxhash64,
)

from visitmart.llm.batches import map_rows
from visitmart.llm.tokens import ID_BYTES, Encoder, pack_ids
from visitmart.llm.words import encode_utf8

_PIECES_SCHEMA = pa.schema(
    {
        **dict.fromkeys(
            ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset"),
            pa.int64(),
        ),
        "token_ids": pa.binary(),
    }
)


class Piece(NamedTuple):
    """A contiguous slice of a document's token ids, beginning at token offset ``start``."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: bytes

    @property
    def length(self) -> int:
        return len(self.ids) // ID_BYTES

    def part(self, start: int, length: int) -> Piece:
        ids = self.ids[start * ID_BYTES : (start + length) * ID_BYTES]
        return Piece(self.doc_id, self.doc_tokens, self.start + start, ids)


def _split_document(
    document: Piece, capacity: int, classes: int, slack: float
) -> Iterator[Piece]:
    """Split a document into pieces that nearly fill a slot or are too small for any size class."""
    start = 0
    while (remaining := document.length - start) > 0:
        size_class = capacity // remaining
        fills_slot = size_class > 0 and remaining >= (1 - slack) * (
            capacity // size_class
        )
        length = (
            remaining
            if fills_slot or size_class > classes
            else capacity // (size_class + 1)
        )
        yield document.part(start, length)
        start += length


def harmonic_bin_pack(
    documents: Iterable[Piece], capacity: int, classes: int, slack: float
) -> Iterator[list[Piece]]:
    """Yield the pieces of each packed sequence, keeping at most one open bin per size class.

    Pieces too small for any class, and those left in open bins at the end, are concatenated and
    split at sequence boundaries. Only the final sequence can have more than ``slack`` padding.
    """
    bins: dict[int, list[Piece]] = defaultdict(list)
    mixed_bin: list[Piece] = []
    remaining_capacity = capacity

    def pack_contiguously(piece: Piece) -> Iterator[list[Piece]]:
        nonlocal mixed_bin, remaining_capacity
        if piece.length >= remaining_capacity:
            yield [*mixed_bin, piece.part(0, remaining_capacity)]
            piece, mixed_bin, remaining_capacity = (
                piece.part(remaining_capacity, capacity),
                [],
                capacity,
            )
        if piece.length:
            mixed_bin.append(piece)
            remaining_capacity -= piece.length

    for document in documents:
        for piece in _split_document(document, capacity, classes, slack):
            size_class = capacity // piece.length
            if size_class > classes:
                yield from pack_contiguously(piece)
                continue
            bins[size_class].append(piece)
            if len(bins[size_class]) == size_class:
                yield bins.pop(size_class)
    for piece in chain.from_iterable(bins.values()):
        yield from pack_contiguously(piece)
    if mixed_bin:
        yield mixed_bin


def pack_documents(
    docs_df: DataFrame,
    tokenizer_file: str,
    end_id: int,
    capacity: int = 4096,
    classes: int = 32,
    slack: float = 0.03,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, and pack the ids into sequences of ``capacity``.

    Returns one row per piece: ``doc_id``, ``start`` and ``length`` within the document's
    ``doc_tokens`` tokens, ``sequence_id`` (unique but not consecutive), ``offset`` in that sequence,
    and ``token_ids`` as little-endian 32-bit integers. A null or empty text yields only ``end_id``.
    Duplicate rows are packed separately, null ids are preserved, and other columns are ignored.

    ``slack`` is the fraction of its slot that a piece may leave empty; 1 gives standard Harmonic,
    with the fewest splits. ``by_word`` is several times faster for the tokenizers listed in
    ``Encoder``.
    """
    tokenizer_definition = Path(tokenizer_file).read_text("utf-8")
    worker_cache = docs_df.sparkSession.sparkContext.broadcast(
        {"definition": tokenizer_definition}
    )
    eos_bytes = pack_ids([end_id])

    def pack_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        # Cache the encoder in the broadcast value, which a worker reuses across the job's tasks.
        if "encoder" not in worker_cache.value:
            worker_cache.value["encoder"] = Encoder(
                worker_cache.value["definition"], by_word
            )
        encode = worker_cache.value["encoder"].encode
        encoded = ((doc_id, encode(text) + eos_bytes) for doc_id, text in rows)
        documents = (
            Piece(doc_id, len(ids) // ID_BYTES, 0, ids) for doc_id, ids in encoded
        )
        sequence_ids = count(TaskContext.get().partitionId() << 32)
        for sequence_id, pieces in zip(
            sequence_ids, harmonic_bin_pack(documents, capacity, classes, slack)
        ):
            offset = 0
            for piece in pieces:
                doc_id, doc_tokens, start, ids = piece
                yield doc_id, start, piece.length, doc_tokens, sequence_id, offset, ids
                offset += piece.length

    # Sort deterministically so that a retried task produces the same sequences.
    sorted_df = docs_df.select(
        "doc_id", encode_utf8("text").alias("text")
    ).sortWithinPartitions(xxhash64("doc_id"), "doc_id", "text")
    return map_rows(sorted_df, pack_partition, _PIECES_SCHEMA)


def assemble_sequences(
    pieces_df: DataFrame, pad_id: int, capacity: int = 4096
) -> DataFrame:
    """Return ``n_tokens``, piece ``offsets`` and padded ``token_ids`` for each ``sequence_id``.

    A sequence whose length is a power of two is left unpadded.
    """
    sequences_df = pieces_df.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list(struct("offset", "token_ids"))).alias("pieces"),
    )
    ids = aggregate("pieces.token_ids", lit(b""), lambda acc, x: concat(acc, x))
    padded_ids = rpad(ids, capacity * ID_BYTES, lit(pack_ids([pad_id])))
    return sequences_df.select(
        "sequence_id",
        "n_tokens",
        col("pieces.offset").alias("offsets"),
        when(bit_count("n_tokens") == 1, ids).otherwise(padded_ids).alias("token_ids"),
    )
