"""Elias-Fano encoding of a sorted integer sequence, with batched queries that need no decompression."""

from functools import cached_property

import numpy as np

from tracklore.llm.kernels.arrays import (
    sliding_uint64_view,
    sizes_to_offsets,
    run_length_encode,
)

# Row b lists the positions of the set bits of byte b.
_SET_BIT_POSITIONS = np.argsort(
    1 - (np.arange(256)[:, None] >> np.arange(8) & 1), axis=1, kind="stable"
).astype(np.uint8)
_EVERY_BYTE = np.uint64(0x0101010101010101)
_TOP_BITS = np.uint64(0x8080808080808080)
# A value's low bits must fit in a single unaligned eight-byte read.
_MAX_LOW_BITS = 56


def _select(
    words: np.ndarray, prefix_counts: np.ndarray, ranks: np.ndarray, zeros: bool = False
) -> np.ndarray:
    """Return the positions of the one bits (or zero bits) with these ranks, given their count before each word."""
    word_indices = np.searchsorted(prefix_counts, ranks, "right") - 1
    target_words = ~words[word_indices] if zeros else words[word_indices]
    ranks = (ranks - prefix_counts[word_indices]).view(np.uint64)
    # The multiplication puts a cumulative popcount in each byte; the subtraction compares all eight with the rank.
    byte_counts = (
        np.bitwise_count(target_words.view(np.uint8)).view(np.uint64) * _EVERY_BYTE
    )
    bit_offsets = np.bitwise_count(
        (ranks * _EVERY_BYTE | _TOP_BITS) - byte_counts & _TOP_BITS
    ) * np.uint64(8)
    ranks -= byte_counts << np.uint64(8) >> bit_offsets & np.uint64(255)
    bit_in_byte = _SET_BIT_POSITIONS.take(
        ((target_words >> bit_offsets & np.uint64(255)) * np.uint64(8) + ranks).view(
            np.int64
        )
    )
    return 64 * word_indices + bit_offsets.view(np.int64) + bit_in_byte


class EliasFano:
    """Stores n sorted integers below u in about log2(u / n) + 4 bits each, including the select index.

    The low bits of each value are bit-packed. The high bits are unary-coded: a zero starts each
    bucket of values with equal high bits, followed by a one for each value in the bucket.
    """

    def __init__(
        self,
        low_bits: np.ndarray,
        lows: np.ndarray,
        highs: np.ndarray,
        ones_before: np.ndarray,
    ):
        self.arrays = low_bits, lows, highs, ones_before
        self._low_bits = int(low_bits[0])
        self._lows = sliding_uint64_view(lows)
        self._highs = highs
        self._ones_before = ones_before

    @classmethod
    def encode(cls, values: np.ndarray) -> "EliasFano":
        """Encode a non-empty array of non-negative 64-bit integers sorted in ascending order."""
        low_bits = min(
            max(int(values[-1]) // len(values), 1).bit_length() - 1, _MAX_LOW_BITS
        )
        bits = np.unpackbits(
            values.view(np.uint8).reshape(-1, 8),
            axis=1,
            count=low_bits,
            bitorder="little",
        )
        lows = np.pad(np.packbits(bits, bitorder="little"), (0, 8))
        one_positions = (values >> low_bits) + np.arange(1, len(values) + 1)
        unary = np.zeros((one_positions[-1] // 64 + 2) * 64, bool)
        unary[one_positions] = True
        highs = np.packbits(unary, bitorder="little").view(np.uint64)
        return cls(
            np.array([low_bits]), lows, highs, sizes_to_offsets(np.bitwise_count(highs))
        )

    @cached_property
    def _zeros_before(self) -> np.ndarray:
        return 64 * np.arange(len(self._ones_before)) - self._ones_before

    def _low(self, indices: np.ndarray) -> np.ndarray:
        bit_offsets = indices * self._low_bits
        return (
            self._lows[bit_offsets >> 3].view(np.int64) >> (bit_offsets & 7)
            & (1 << self._low_bits) - 1
        )

    def _bucket_start(self, buckets: np.ndarray) -> np.ndarray:
        buckets = np.minimum(buckets, self._zeros_before[-1] - 1)
        return _select(self._highs, self._zeros_before, buckets, zeros=True) - buckets

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        return _select(
            self._highs, self._ones_before, indices
        ) - indices - 1 << self._low_bits | self._low(indices)

    def successor(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first value >= each target, and whether that value is an exact match."""
        buckets, run_lengths = run_length_encode(targets >> self._low_bits)
        starts, ends = (
            self._bucket_start(np.stack([buckets, buckets + 1], axis=1).ravel())
            .reshape(-1, 2)
            .T
        )
        # Order queries by descending binary search depth, so those still active always form a prefix.
        num_steps = np.repeat(np.frexp(ends - starts)[1].astype(np.uint8), run_lengths)
        order = np.argsort(~num_steps, kind="stable")
        starts = np.repeat(starts, run_lengths)
        ends = np.repeat(ends, run_lengths)
        target_lows = targets & (1 << self._low_bits) - 1
        lower = starts[order] - 1
        upper = ends[order] - 1
        ordered_lows = target_lows[order]
        active_counts = np.cumsum(np.bincount(num_steps)[:0:-1]).tolist()
        for step, count in zip(reversed(range(len(active_counts))), active_counts):
            probes = np.minimum(lower[:count] + (1 << step), upper[:count])
            lower[:count] += (probes - lower[:count]) * (
                self._low(probes) < ordered_lows[:count]
            )
        starts[order] = lower + 1
        return starts, (starts < ends) & (self._low(starts) == target_lows)
