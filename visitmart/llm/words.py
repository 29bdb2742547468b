"""Word-level text utilities. Words are delimited by ASCII whitespace, as in ``bytes.split``."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, regexp_replace, trim

from visitmart.llm.batches import values_of

# Base of the polynomial n-gram hash: the odd integer nearest to 2^64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def encode_utf8(text: Column | str) -> Column:
    """Encode text as UTF-8 bytes, treating null as an empty string."""
    return coalesce(text, lit("")).cast("binary")


def normalize_whitespace(text: Column | str) -> Column:
    """Collapse each run of whitespace to a single space and trim the result."""
    return trim(regexp_replace(coalesce(text, lit("")), r"\s{2,}|[\t-\r]", " "))


def word_count(text: Column | str) -> Column:
    """Return the number of words, or 0 for null text."""

    @arrow_udf("long")
    def count_words(texts: pa.Array) -> pa.Array:
        return pa.array([len(text.split()) for text in values_of(texts)], pa.int64())

    return count_words(encode_utf8(text))


def hash_words(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def hash_ngrams(word_hashes: np.ndarray, n: int) -> np.ndarray:
    """Combine word hashes into one hash per n-gram."""
    if len(word_hashes) < n:
        return word_hashes[:0]
    return np.correlate(word_hashes, np.full(n, _HASH_MULTIPLIER).cumprod())
