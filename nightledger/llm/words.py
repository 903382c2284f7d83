"""Whitespace tokenization of text batches, and 64-bit hashing of words and word n-grams."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import xxhash

from nightledger.functions.arrays import MIX_MULTIPLIERS, mix64
from nightledger.llm.arrays import flatten_to_bytes, overlapping_view

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_LEADING_BYTE_MASKS = np.array(
    [(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64
)
_SHORT_WORD_BYTES = 32


def rolling_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash every full sliding window of ``window_size`` consecutive values."""
    n_windows = max(len(hashes) - window_size + 1, 0)
    window_hashes = hashes[:n_windows].copy()
    for offset in range(1, window_size):
        window_hashes ^= window_hashes >> 29
        window_hashes *= MIX_MULTIPLIERS[0]
        window_hashes += hashes[offset : offset + n_windows]
    return window_hashes


@dataclass(frozen=True)
class TokenizedBatch:
    """The matches of ``WORD_PATTERN`` in a batch of texts.

    Attributes:
        data: the concatenated bytes of the texts.
        starts, ends: the byte offsets of each word in ``data``.
        first: the index of each text's first word, followed by the total word count.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        """Tokenize the texts. A null text has no words."""
        data, offsets = flatten_to_bytes(texts)
        in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        return cls(
            data,
            starts,
            np.flatnonzero(in_word & ~continues_word[1:]) + 1,
            np.searchsorted(starts, offsets),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.first)

    def hashes(self) -> np.ndarray:
        """Hash each word. Short words are hashed in vectorized passes, eight bytes at a time."""
        lengths = self.ends - self.starts
        uint64_view = overlapping_view(self.data, "<u8")
        hashes = mix64(
            mix64(lengths.astype(np.uint64))
            ^ (uint64_view[self.starts] & _LEADING_BYTE_MASKS[np.minimum(lengths, 8)])
        )
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _SHORT_WORD_BYTES, 8):
            remaining_bytes = lengths[pending] - offset
            chunks = (
                uint64_view[self.starts[pending] + offset]
                & _LEADING_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
            )
            hashes[pending] = mix64(hashes[pending] ^ chunks)
            pending = pending[remaining_bytes > 8]
        for word_index in pending:
            hashes[word_index] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[word_index] : self.ends[word_index]]
            )
        return hashes
