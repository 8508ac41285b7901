"""Sliding-window SimHash fingerprints and an index for Hamming radius search."""

import numpy as np

from tracklore.llm.kernels.arrays import expand_groups, sizes_to_offsets
from tracklore.llm.kernels.texts import hash_ngrams

_BLOCKS, _BLOCK_VALUES = 4, 2**16


class SlidingSimHash:
    """SimHash of any window over a sequence of word hashes. Each bit is a majority vote of the bigram hashes."""

    def __init__(self, words: np.ndarray, max_window_size: int):
        self._words = words
        self._counter = np.min_scalar_type(max_window_size)
        bits = np.unpackbits(hash_ngrams(words, 2).view(np.uint8)).astype(
            self._counter, copy=False
        )
        # Pack several counters into each 64-bit prefix sum. Carries between them cancel when two sums are subtracted.
        packed = bits.view(np.uint64).reshape(-1, 8 * self._counter.itemsize)
        self._votes = np.zeros((len(packed) + 1, packed.shape[1]), np.uint64)
        np.cumsum(packed, axis=0, out=self._votes[1:])

    def windows(self, size: int) -> np.ndarray:
        """Return the fingerprint of every window of ``size`` words."""
        num_bigrams = size - 1
        if not num_bigrams:
            return self._words
        votes = (self._votes[num_bigrams:] - self._votes[:-num_bigrams]).view(
            self._counter
        )
        return np.packbits(votes > num_bigrams // 2).view(np.uint64)

    def spans(self, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Return the fingerprints of the given spans, each of which must contain at least two words."""
        num_bigrams = sizes - 1
        votes = (self._votes[starts + num_bigrams] - self._votes[starts]).view(
            self._counter
        )
        return np.packbits(votes > num_bigrams[:, None] // 2).view(np.uint64)


class HammingIndex:
    """Multi-index hashing to find every stored fingerprint within a Hamming radius of a query.

    Two fingerprints within radius r differ by at most r // 4 bits in at least one of their four
    blocks. Each block therefore has a lookup table, which indexes a fingerprint under every value
    within that distance of its own block value.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self._fingerprints = fingerprints
        self._radius = radius
        self._tables = []
        block_values = np.arange(_BLOCK_VALUES, dtype=np.uint16)
        flip_masks = block_values[np.bitwise_count(block_values) <= radius // _BLOCKS]
        for block in self._blocks(fingerprints):
            keys = (block[:, None] ^ flip_masks).ravel()
            bucket_sizes = np.bincount(keys, minlength=_BLOCK_VALUES)
            entries = (np.argsort(keys, kind="stable") // len(flip_masks)).astype(
                np.int32
            )
            self._tables.append(
                (
                    bucket_sizes > 0,
                    sizes_to_offsets(bucket_sizes).astype(np.int32),
                    entries,
                )
            )

    @staticmethod
    def _blocks(fingerprints: np.ndarray) -> np.ndarray:
        return fingerprints.view(np.uint16).reshape(-1, _BLOCKS).T

    def search(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and stored fingerprint indices of all pairs within the radius, possibly with duplicates."""
        matches = []
        for keys, (is_occupied, offsets, entries) in zip(
            self._blocks(queries), self._tables
        ):
            hits = np.flatnonzero(is_occupied.take(keys))
            buckets = keys[hits].astype(np.intp)
            starts = offsets[buckets]
            hit_ids, positions = expand_groups(offsets[buckets + 1] - starts)
            query_ids = hits[hit_ids]
            candidate_ids = entries[starts[hit_ids] + positions]
            within_radius = (
                np.bitwise_count(
                    queries[query_ids] ^ self._fingerprints.take(candidate_ids)
                )
                <= self._radius
            )
            matches.append((query_ids[within_radius], candidate_ids[within_radius]))
        return tuple(map(np.concatenate, zip(*matches)))
