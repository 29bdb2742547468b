"""Exact substring deduplication with sharded Aho-Corasick automata.

The duplicate n-grams of a large corpus do not fit in one automaton, and streaming every document
through every shard would be quadratic. Instead, text is routed to the only shard that can match it:

1. A window's *anchor* (minimizer) is the minimum hash of its half-length n-grams. Identical windows
   have the same anchor, and adjacent windows usually do too.
2. Anchors are counted across the corpus. A window whose anchor occurs once has no duplicates.
3. Each remaining span of each document is shuffled, as an *excerpt*, to its anchor's shard.
4. Each shard finds duplicate n-grams by comparing words, builds an automaton from them, and scans
   its excerpts in corpus order. Every match after an n-gram's first occurrence is a duplicate.

Hashes are only used for routing, so the result is exact. A hot (``crowded``) anchor, such as one
from a licence line, would overload its shard. Its excerpts are first deduplicated within their
partition, and only the first occurrence of each window is shuffled, keyed by the window's own hash.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from itertools import batched, count, groupby, islice
from operator import attrgetter, itemgetter
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from visitmart.llm.batches import map_rows, batches_to_rows, rows_to_table, values_of
from visitmart.llm.words import hash_ngrams, hash_words
from visitmart.sources.scratch import materialize

# Keep automata small, because pyahocorasick searches a node's children linearly.
_SHARD_EXCERPTS = 64
_EXCERPTS_AT_ONCE = 2**14

_ROW_OVERHEAD_BYTES = 64
_LAST_RANK = 2**63 - 1


class Excerpt(NamedTuple):
    """The word range ``[start, stop)`` of a document. Sorts in corpus order within each ``key``.

    An excerpt whose ``text`` is None marks the range for removal.
    """

    key: int
    rank: int
    part: int
    row: int
    start: int
    stop: int
    text: bytes | None


_EXCERPTS = pa.schema(
    zip(Excerpt._fields, [pa.int64()] * 2 + [pa.int32()] * 4 + [pa.binary()])
)
_ANCHOR_COUNTS = "part int, band int, anchors array<long>, counts array<int>"
_CLEANED = pa.schema(
    {
        "text": pa.binary(),
        "n_words": pa.int64(),
        "n_removed": pa.int64(),
        "removed": pa.list_(pa.struct({"start": pa.int32(), "stop": pa.int32()})),
    }
)


def remove_repeated_passages(
    docs: DataFrame, window: int = 20, part_bytes: int = 4 * 2**20, crowded: int = 1000
) -> DataFrame:
    """Remove from ``text`` every sequence of ``window`` words that also occurs earlier.

    An occurrence is earlier if it has a smaller ``doc_id`` or starts earlier in the same text.
    Matching uses the original input. The result keeps all rows and columns of ``docs`` and adds or
    overwrites ``n_words`` (before removal), ``n_removed`` and ``removed`` (word position ranges).
    Remaining words keep their spacing, and null, empty and short texts are unchanged. Null ids sort
    last. Rows that share an id are treated as separate documents in unspecified order, so only one
    copy of a duplicated row stays intact.

    ``part_bytes`` is the amount of text a task holds at a time, and an anchor with more than
    ``crowded`` occurrences is treated as a hot key. Neither affects the result. The texts are
    shuffled once and read three times.
    """
    partitioned_docs, num_parts = _partition_docs(docs, part_bytes)
    num_bands = math.ceil(num_parts / 2)
    docs_by_part = partitioned_docs.groupBy("part")

    recurring_anchors = (
        docs_by_part.applyInArrow(
            lambda part: _count_anchors(part, window, num_bands), _ANCHOR_COUNTS
        )
        .groupBy("band")
        .applyInArrow(
            lambda band: _find_recurring_anchors(band, crowded + 1), _ANCHOR_COUNTS
        )
    )
    excerpts = docs_by_part.cogroup(recurring_anchors.groupBy("part")).applyInArrow(
        lambda part, counts: rows_to_table(
            _route_excerpts(part, counts, window, crowded), _EXCERPTS
        ),
        from_arrow_schema(_EXCERPTS),
    )
    duplicates = map_rows(
        excerpts.repartition("key").sortWithinPartitions(*Excerpt._fields[:5]),
        lambda rows: _locate_repeats(map(Excerpt._make, rows), window),
        _EXCERPTS,
    )
    spans = duplicates.select("part", "row", "start", "stop")
    cleaned = docs_by_part.cogroup(spans.groupBy("part")).applyInArrow(
        _clean_partition,
        from_arrow_schema(_CLEANED).add(partitioned_docs.schema["row"]),
    )
    row = col("row").withField("text", col("text").cast("string"))
    for name in ("n_words", "n_removed", "removed"):
        row = row.withField(name, col(name))
    return cleaned.select(row.alias("row")).select("row.*")


def _partition_docs(docs: DataFrame, part_bytes: int) -> tuple[DataFrame, int]:
    """Return the rows with a ``part`` id that is stable across passes, and the partition count."""
    row_bytes = (
        coalesce(octet_length("text"), lit(0)).cast("long") + _ROW_OVERHEAD_BYTES
    )
    content_hash = xxhash64("doc_id", "text")
    sizes = docs.groupBy(content_hash).agg(
        F.sum(row_bytes).alias("total"), F.max(row_bytes).alias("one")
    )
    total_bytes, max_duplicate_bytes = sizes.selectExpr(
        "sum(total)", "coalesce(max(total - one), 0)"
    ).first()
    num_parts = math.ceil((total_bytes or 1) / part_bytes)

    def assign_partitions(key: Column) -> DataFrame:
        return docs.select(
            pmod(key, lit(num_parts)).cast("int").alias("part"),
            coalesce("doc_id", lit(_LAST_RANK)).alias("rank"),
            col("text").cast("binary").alias("text"),
            struct("*").withField("text", lit("")).alias("row"),
        )

    if max_duplicate_bytes <= part_bytes:
        return assign_partitions(content_hash), num_parts
    # Duplicates of one row would overflow its partition, so partition by row position instead.
    # Positions are nondeterministic, so materialize the result to keep the assignment stable.
    return (
        materialize(assign_partitions(xxhash64(monotonically_increasing_id()))),
        num_parts,
    )


def _sort_partition(part: pa.Table) -> pa.Table:
    """Sort a partition so that row indices are stable across passes and task retries."""
    return part.sort_by([("rank", "ascending"), ("text", "ascending")])


def _find_window_anchors(
    words: list[bytes], window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's anchor and the word position where the anchor's n-gram starts."""
    if len(words) < window:
        return np.empty(0, np.int64), np.empty(0, np.intp)
    ngram_size = math.ceil(window / 2)
    hashes = hash_ngrams(hash_words(words), ngram_size).view(np.int64)
    offsets = np.lib.stride_tricks.sliding_window_view(
        hashes, window - ngram_size + 1
    ).argmin(axis=1)
    positions = offsets + np.arange(len(offsets))
    return hashes[positions], positions


def _find_run_starts(values: np.ndarray) -> np.ndarray:
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start.nonzero()[0]


def _pack_anchor_counts(
    part: np.ndarray, band: np.ndarray, anchors: np.ndarray, counts: np.ndarray
) -> pa.Table:
    """Pack anchor counts into one row per ``part`` and ``band``, one of which must be constant."""
    order = np.argsort(part + band, kind="stable")
    starts = _find_run_starts((part + band)[order])
    offsets = np.append(starts, len(order)).astype(np.int32)
    return pa.table(
        {
            "part": part[order[starts]].astype(np.int32),
            "band": band[order[starts]].astype(np.int32),
            "anchors": pa.ListArray.from_arrays(offsets, anchors[order]),
            "counts": pa.ListArray.from_arrays(offsets, counts[order].astype(np.int32)),
        }
    )


def _unpack_anchor_counts(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return tuple(
        pc.list_flatten(table[name]).to_numpy() for name in ("anchors", "counts")
    )


def _count_anchors(part: pa.Table, window: int, num_bands: int) -> pa.Table:
    """Count the distinct positions at which each anchor occurs in a partition."""
    doc_anchors = []
    for text in values_of(part["text"]):
        anchors, positions = _find_window_anchors((text or b"").split(), window)
        doc_anchors.append(anchors[_find_run_starts(positions)])
    anchors, counts = np.unique(np.concatenate(doc_anchors), return_counts=True)
    return _pack_anchor_counts(
        np.full(len(anchors), part["part"][0].as_py()),
        anchors % num_bands,
        anchors,
        counts,
    )


def _find_recurring_anchors(band: pa.Table, max_count: int) -> pa.Table:
    """Return each partition's recurring anchors, with corpus counts capped at ``max_count``."""
    anchors, counts = _unpack_anchor_counts(band)
    inverse = np.unique(anchors, return_inverse=True)[1]
    totals = np.minimum(np.bincount(inverse, counts), max(max_count, 2))[inverse]
    lengths = pc.list_value_length(band["anchors"]).to_numpy()
    part_ids, band_ids = (
        np.repeat(band[name].to_numpy(), lengths) for name in ("part", "band")
    )
    return _pack_anchor_counts(
        *(column[totals > 1] for column in (part_ids, band_ids, anchors, totals))
    )


def _route_excerpts(
    part: pa.Table, recurring_anchors: pa.Table, window: int, crowded: int
) -> Iterator[Excerpt]:
    """Yield a partition's excerpts to shuffle, plus local removal spans for hot anchors."""
    if recurring_anchors.num_rows == 0:
        return
    anchor_counts = dict(
        zip(*(column.tolist() for column in _unpack_anchor_counts(recurring_anchors)))
    )
    hot_excerpts = []
    documents = batches_to_rows(
        _sort_partition(part).select(["part", "rank", "text"]).to_batches()
    )
    for row, (part_id, rank, text) in enumerate(documents):
        words = (text or b"").split()
        anchors, _ = _find_window_anchors(words, window)
        starts = _find_run_starts(anchors)
        bounds = [*starts.tolist(), len(anchors)]
        for anchor, start, next_start in zip(
            anchors[starts].tolist(), bounds, bounds[1:]
        ):
            if anchor in anchor_counts:
                stop = next_start + window - 1
                passage = b" ".join(words[start:stop])
                candidate = Excerpt(anchor, rank, part_id, row, start, stop, passage)
                if anchor_counts[anchor] > crowded:
                    hot_excerpts.append(candidate)
                else:
                    yield candidate

    for excerpt, duplicate_starts in _scan_excerpts(sorted(hot_excerpts), window):
        yield from _emit_removal_spans(excerpt, duplicate_starts, window)
        yield from _emit_unseen_windows(excerpt, set(duplicate_starts), window)


def _emit_unseen_windows(
    excerpt: Excerpt, duplicate_starts: set[int], window: int
) -> Iterator[Excerpt]:
    words = excerpt.text.split()
    for offset, start in enumerate(range(excerpt.start, excerpt.stop - window + 1)):
        if start not in duplicate_starts:
            text = b" ".join(words[offset : offset + window])
            key = xxhash.xxh3_64_intdigest(text) >> 1
            yield excerpt._replace(key=key, start=start, stop=start + window, text=text)


def _scan_excerpts(
    excerpts: Iterable[Excerpt], window: int
) -> Iterator[tuple[Excerpt, list[int]]]:
    """Yield each of the sorted excerpts with the start positions of its duplicate windows.

    A frequent window arrives once from every partition, so each key is scanned in batches. Between
    batches, the shard retains only the distinct texts of the excerpts already scanned.
    """
    shard: list[Excerpt] = []
    num_scanned = 0
    for _, key_group in groupby(excerpts, attrgetter("key")):
        for batch in batched(key_group, _EXCERPTS_AT_ONCE):
            shard.extend(batch)
            if len(batch) == _EXCERPTS_AT_ONCE:
                yield from islice(_scan_shard(shard, window), num_scanned, None)
                shard = list({excerpt.text: excerpt for excerpt in shard}.values())
                num_scanned = len(shard)
        if len(shard) >= _SHARD_EXCERPTS:
            yield from islice(_scan_shard(shard, window), num_scanned, None)
            shard, num_scanned = [], 0
    yield from islice(_scan_shard(shard, window), num_scanned, None)


def _scan_shard(
    shard: list[Excerpt], window: int
) -> Iterator[tuple[Excerpt, list[int]]]:
    # Encode each word as one character to keep the trie shallow and prevent mid-word matches.
    word_to_char = defaultdict(map(chr, count(1)).__next__)
    sequences = [
        "".join(map(word_to_char.__getitem__, (e.text or b"").split())) for e in shard
    ]
    ngram_counts = Counter(
        [seq[i : i + window] for seq in sequences for i in range(len(seq) - window + 1)]
    )
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for ngram_id, (ngram, occurrences) in enumerate(ngram_counts.items()):
        if occurrences > 1:
            automaton.add_word(ngram, ngram_id)
    automaton.make_automaton()

    seen = set()
    for excerpt, seq in zip(shard, sequences):
        duplicate_starts = []
        for end, ngram_id in automaton.iter(seq) if len(automaton) else ():
            if ngram_id in seen:
                duplicate_starts.append(excerpt.start + end + 1 - window)
            seen.add(ngram_id)
        yield excerpt, duplicate_starts


def _merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent spans. The input must be sorted by start position."""
    merged: list[tuple[int, int]] = []
    for start, stop in spans:
        if not merged or start > merged[-1][1]:
            merged.append((start, stop))
        elif stop > merged[-1][1]:
            merged[-1] = (merged[-1][0], stop)
    return merged


def _emit_removal_spans(
    excerpt: Excerpt, duplicate_starts: list[int], window: int
) -> Iterator[Excerpt]:
    _, rank, part, row, *_ = excerpt
    for start, stop in _merge_spans(
        [(start, start + window) for start in duplicate_starts]
    ):
        # Key by document to spread a hot anchor's removal spans across all shards.
        yield Excerpt(part << 32 | row, rank, part, row, start, stop, None)


def _locate_repeats(excerpts: Iterable[Excerpt], window: int) -> Iterator[Excerpt]:
    for excerpt, duplicate_starts in _scan_excerpts(excerpts, window):
        if excerpt.text is None:
            yield excerpt
        elif duplicate_starts:
            yield from _emit_removal_spans(excerpt, duplicate_starts, window)


def _clean_partition(part: pa.Table, spans: pa.Table) -> pa.Table:
    sorted_spans = spans.drop_columns("part").sort_by(
        [("row", "ascending"), ("start", "ascending")]
    )
    spans_by_row = {
        row: _merge_spans(span[1:] for span in row_spans)
        for row, row_spans in groupby(
            batches_to_rows(sorted_spans.to_batches()), itemgetter(0)
        )
    }
    part = _sort_partition(part)
    cleaned = (
        _remove_spans(text, spans_by_row.get(row, []))
        for row, text in enumerate(values_of(part["text"]))
    )
    return (
        rows_to_table(cleaned, _CLEANED)
        .append_column("row", part["row"])
        .combine_chunks()
    )


def _remove_spans(text: bytes | None, spans: list[tuple[int, int]]) -> tuple:
    """Remove the words in ``spans`` and their trailing whitespace. Return a ``_CLEANED`` row."""
    if not spans:
        return text, len((text or b"").split()), 0, spans
    codes = np.frombuffer(b" " + text, np.uint8)
    is_whitespace = (codes == ord(" ")) | ((codes >= ord("\t")) & (codes <= ord("\r")))
    word_starts = np.append(
        np.flatnonzero(is_whitespace[:-1] & ~is_whitespace[1:]), len(text)
    )
    bounds = [0, *word_starts[np.ravel(spans)], len(text)]
    cleaned_text = b"".join(
        text[start:stop] for start, stop in zip(bounds[::2], bounds[1::2])
    )
    if bounds[-2] == len(text):
        cleaned_text = cleaned_text.rstrip()
    return (
        cleaned_text,
        len(word_starts) - 1,
        sum(stop - start for start, stop in spans),
        spans,
    )
