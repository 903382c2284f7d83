"""Near-optimal compression of non-decreasing integer sequences, with random access (Elias 1974, Fano 1971).

Each of n values up to u is split into two parts. The low log2(u / n) bits are bit-packed. The high part is
unary-encoded: the i-th value sets bit ``high + i`` in a bit vector of fewer than 3n bits. Reading the i-th value is a
*select* query (find the i-th set bit), which a rank directory of one 32-bit count per 512 bits narrows to one block.
"""

import struct
from bisect import bisect_left
from dataclasses import dataclass
from typing import BinaryIO, Self

import numpy as np

_BLOCK_SIZE_BYTES = 64
_BLOCK_SIZE_BITS = 8 * _BLOCK_SIZE_BYTES
# Header fields: number of values, number of blocks, bit width of the low parts.
_HEADER = struct.Struct("<IIB")

_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)
_SET_BITS_OF_BYTE = np.argsort(1 - _BITS_OF_BYTE, axis=1, kind="stable")


@dataclass(frozen=True)
class EliasFano:
    """An Elias-Fano encoded sequence.

    Attributes:
        low: the bit-packed low parts, ``low_bits`` bits each.
        high: the unary-encoded high parts, one block per row.
        ones_before: the rank directory, holding the number of set bits before each block.
    """

    n_values: int
    low_bits: int
    low: np.ndarray
    high: np.ndarray
    ones_before: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> Self:
        """Encode non-decreasing unsigned 64-bit values. Duplicates and empty input are allowed."""
        values = np.asarray(values, np.uint64)
        if (values[1:] < values[:-1]).any():
            raise ValueError("The values must not decrease")
        max_value = int(values.max(initial=0))
        low_bits = max((max_value // max(len(values), 1)).bit_length() - 1, 0)
        bits = np.unpackbits(
            values.astype("<u8").view(np.uint8).reshape(-1, 8),
            axis=1,
            bitorder="little",
        )
        unary = np.zeros(
            (
                (len(values) + (max_value >> low_bits)) // _BLOCK_SIZE_BITS + 1,
                _BLOCK_SIZE_BITS,
            ),
            bool,
        )
        unary.ravel()[
            (values >> low_bits).astype(np.int64) + np.arange(len(values))
        ] = True
        popcounts = unary.sum(axis=1)
        low = np.packbits(bits[:, :low_bits], bitorder="little")
        high = np.packbits(unary, axis=1, bitorder="little")
        return cls(
            len(values),
            low_bits,
            low,
            high,
            (np.cumsum(popcounts) - popcounts).astype("<u4"),
        )

    def __len__(self) -> int:
        return self.n_values

    def __getitem__(self, rank: int) -> int:
        return int(self.take(np.array([rank]))[0])

    def select(self, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the set bit with each rank by locating its block, then its byte, then the bit."""
        blocks = self.ones_before.searchsorted(ranks, "right") - 1
        rank_in_block = ranks - self.ones_before[blocks]
        cumulative_popcounts = np.bitwise_count(self.high[blocks]).cumsum(
            axis=1, dtype=np.int16
        )
        byte_offsets = (cumulative_popcounts <= rank_in_block[:, None]).sum(axis=1)
        byte_values = self.high[blocks, byte_offsets]
        rank_in_byte = (
            rank_in_block
            - cumulative_popcounts[np.arange(len(ranks)), byte_offsets]
            + np.bitwise_count(byte_values)
        )
        return (
            blocks * _BLOCK_SIZE_BITS
            + byte_offsets * 8
            + _SET_BITS_OF_BYTE[byte_values, rank_in_byte]
        )

    def take(self, ranks: np.ndarray) -> np.ndarray:
        """Decode only the values at the given indices, which need not be sorted."""
        if ((ranks < 0) | (ranks >= self.n_values)).any():
            raise IndexError(f"The sequence has {self.n_values} values")
        bit_offsets = ranks[:, None] * self.low_bits + np.arange(self.low_bits)
        bits = _BITS_OF_BYTE[self.low[bit_offsets >> 3], bit_offsets & 7].astype(
            np.uint64
        )
        low = (bits << np.arange(self.low_bits, dtype=np.uint64)).sum(
            axis=1, dtype=np.uint64
        )
        return (self.select(ranks) - ranks).astype(np.uint64) << self.low_bits | low

    def count_below(self, value: int) -> int:
        """Return the number of values less than ``value``."""
        return bisect_left(self, value)

    def to_bytes(self) -> bytes:
        """Serialize the header, rank directory, high parts and low parts, in that order."""
        header = _HEADER.pack(self.n_values, len(self.high), self.low_bits)
        return header + b"".join(
            part.tobytes() for part in (self.ones_before, self.high, self.low)
        )

    @classmethod
    def read(cls, stream: BinaryIO) -> Self:
        """Deserialize the output of :meth:`to_bytes`, leaving the stream positioned immediately after it."""
        n_values, n_blocks, low_bits = _HEADER.unpack(stream.read(_HEADER.size))
        ones_before = np.frombuffer(stream.read(4 * n_blocks), "<u4", n_blocks)
        high = np.frombuffer(
            stream.read(_BLOCK_SIZE_BYTES * n_blocks), np.uint8
        ).reshape(n_blocks, _BLOCK_SIZE_BYTES)
        low = np.frombuffer(stream.read((n_values * low_bits + 7) // 8), np.uint8)
        return cls(n_values, low_bits, low, high, ones_before)
