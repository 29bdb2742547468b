"""Encode text as token ids using the ``tokenizers`` library."""

from __future__ import annotations

import struct
from collections.abc import Sequence

from tokenizers import Tokenizer

ID_BYTES = 4

# An encoder clears its cache when it reaches this many words (about 180 MB).
_MAX_CACHED_WORDS = 1_300_000
_MAX_CACHED_WORD_LENGTH = 64

_CLOSING_PUNCTUATION = b".,;:!?)*#$%&"
_PROBE_TEXT = (
    "It's A  probe:\n\tcafé, 12.5% of (Unbelievably)!! mixed-up words.".encode()
)


def pack_ids(ids: Sequence[int]) -> bytes:
    """Pack token ids as little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


class Encoder(dict[bytes, bytes]):
    """Encode UTF-8 text as packed token ids, without adding special tokens.

    With ``by_word``, each distinct word is tokenized once and cached. This produces the same ids
    only if the tokenizer lowercases, drops whitespace and splits letters from punctuation. Other
    tokenizers are rejected with a ``ValueError``.
    """

    def __init__(self, definition: str, by_word: bool = False) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._split_letters = self._tokenizer.model.tokenize
        self._by_word = by_word
        if self.encode(_PROBE_TEXT) != self._encode_whole(_PROBE_TEXT):
            raise ValueError("This tokenizer cannot be applied word by word")

    def encode(self, text: bytes) -> bytes:
        if not self._by_word:
            return self._encode_whole(text)
        return b"".join(map(self.__getitem__, text.split()))

    def _encode_whole(self, text: bytes) -> bytes:
        texts = [text.decode(errors="replace")]
        return pack_ids(
            self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)[0].ids
        )

    def __missing__(self, word: bytes) -> bytes:
        stripped = word.rstrip(_CLOSING_PUNCTUATION)
        if word.isalpha():
            # ASCII letters can skip normalization and pre-tokenization, which dominate the runtime.
            ids = pack_ids(
                [token.id for token in self._split_letters(word.lower().decode())]
            )
        elif stripped != word and stripped[-1:].isalpha():
            ids = self[stripped] + self[word[len(stripped) :]]
        else:
            ids = self._encode_whole(word)
        if len(self) >= _MAX_CACHED_WORDS:
            self.clear()
        if len(word) <= _MAX_CACHED_WORD_LENGTH:
            self[word] = ids
        return ids
