"""Elias-Fano encoding of sorted integers with random access, in about ``2 + log2(largest / count)`` bits each.

The low bits of the values are bit-packed. The high bits of value ``i`` are unary-coded by setting bit
``(value >> low_width) + i``, so decoding requires finding the ``i``-th set bit. A sparse index of set-bit
positions gives the starting point for the scan (Vigna, "Quasi-succinct indices", 2013).
"""

import struct
from typing import NamedTuple, Self

import numpy as np

ONES_PER_SAMPLE = 64

# Value count, length of the high-bit array in bytes, and low-bit width.
HEADER = "<IIB"

# Lookup table: entry [b, k] is the position of the k-th set bit of byte b.
SELECT_IN_BYTE = np.argsort(
    1 - ((np.arange(256)[:, None] >> np.arange(8)) & 1), axis=1, kind="stable"
)


class EliasFano(NamedTuple):
    size: int
    low_width: int
    samples: np.ndarray
    high: np.ndarray
    low: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> Self:
        """Encode a non-decreasing sequence of unsigned 64-bit integers."""
        values = np.asarray(values, np.uint64)
        if np.any(values[1:] < values[:-1]):
            raise ValueError("the values must be in ascending order")
        size = len(values)
        max_value = int(values.max(initial=0))
        low_width = max((max_value // max(size, 1)).bit_length() - 1, 0)
        low = (values[:, None] >> np.arange(low_width, dtype=np.uint64)) & 1
        set_bit_positions = (values >> low_width).astype(np.int64) + np.arange(size)
        high = np.zeros((max_value >> low_width) + size, bool)
        high[set_bit_positions] = True
        packed = (
            np.packbits(bits, bitorder="little") for bits in (high, low.astype(bool))
        )
        return cls(
            size, low_width, set_bit_positions[::ONES_PER_SAMPLE].astype("<u4"), *packed
        )

    @classmethod
    def from_buffer(cls, buffer) -> Self:
        """Load the output of ``to_bytes`` without copying or decompressing it."""
        size, high_bytes, low_width = struct.unpack_from(HEADER, buffer)
        body = np.frombuffer(buffer, np.uint8)[struct.calcsize(HEADER) :]
        sample_bytes = 4 * len(range(0, size, ONES_PER_SAMPLE))
        samples, high, low = np.split(body, [sample_bytes, sample_bytes + high_bytes])
        return cls(size, low_width, samples.view("<u4"), high, low)

    def to_bytes(self) -> bytes:
        header = struct.pack(HEADER, self.size, len(self.high), self.low_width)
        return b"".join([header, self.samples, self.high, self.low])

    def select(self, positions) -> np.ndarray:
        """Decode the values at the given positions."""
        positions = np.asarray(positions, np.int64)
        if np.any((positions < 0) | (positions >= self.size)):
            raise IndexError(f"positions must be from 0 to {self.size - 1}")
        values = (self._find_ones(positions) - positions).astype(
            np.uint64
        ) << self.low_width
        for bit in range(self.low_width):
            bit_offsets = positions * self.low_width + bit
            values |= ((self.low[bit_offsets >> 3] >> (bit_offsets & 7)) & 1).astype(
                np.uint64
            ) << bit
        return values

    def _find_ones(self, ranks: np.ndarray) -> np.ndarray:
        sample_positions = self.samples[ranks // ONES_PER_SAMPLE].astype(np.int64)
        byte_offsets = sample_positions >> 3
        ones_to_skip = ranks % ONES_PER_SAMPLE
        current_bytes = self.high[byte_offsets] & (0xFF << (sample_positions & 7))
        pending = np.arange(len(ranks))
        while len(
            pending := pending[
                np.bitwise_count(current_bytes[pending]) <= ones_to_skip[pending]
            ]
        ):
            ones_to_skip[pending] -= np.bitwise_count(current_bytes[pending])
            byte_offsets[pending] += 1
            current_bytes[pending] = self.high[byte_offsets[pending]]
        return 8 * byte_offsets + SELECT_IN_BYTE[current_bytes, ones_to_skip]
