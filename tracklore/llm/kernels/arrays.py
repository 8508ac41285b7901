"""Hashing, ragged indexing and a hash table for numpy arrays."""

import numpy as np

# The increment and the multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash uint64 values with the bijective SplitMix64 mixing function."""
    mixed = values + GOLDEN_RATIO_64
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= multiplier
    mixed ^= mixed >> np.uint64(31)
    return mixed


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert group sizes to start offsets, followed by the end offset of the last group."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_groups(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given group sizes, return each element's group ID and its index within that group."""
    group_ids = np.repeat(np.arange(len(sizes)), sizes)
    return group_ids, np.arange(len(group_ids)) - sizes_to_offsets(sizes)[group_ids]


def run_length_encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the value and length of each run of consecutive equal elements."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    starts = np.flatnonzero(is_run_start)
    return values[starts], np.diff(starts, append=len(values))


def reduce_groups(
    ufunc: np.ufunc, values: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Reduce the rows between consecutive offsets. Empty groups reduce to zero."""
    non_empty = offsets[1:] > offsets[:-1]
    reduced = np.zeros((len(non_empty), *values.shape[1:]), values.dtype)
    reduced[non_empty] = ufunc.reduceat(values, offsets[:-1][non_empty])
    return reduced


def sliding_uint64_view(padded: np.ndarray) -> np.ndarray:
    """Return a view whose element i is the little-endian uint64 at byte i. Expects eight trailing padding bytes."""
    return np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))


class HashTable:
    """An immutable linear-probing hash table from unique uint64 keys to non-negative integers."""

    MISSING = -1

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        num_bits = max(2 * len(keys) - 1, 1).bit_length()
        self._shift = np.uint64(64 - num_bits)
        home_slots = self._home(keys)
        order = np.argsort(home_slots, kind="stable")
        ranks = np.arange(len(keys))
        slots = np.maximum.accumulate(home_slots[order] - ranks) + ranks
        # Probes never wrap around: the table is extended so that it always ends in an empty slot.
        size = slots.max(initial=2**num_bits) + 2
        self._keys, self._values = np.zeros(size, np.uint64), np.full(
            size, self.MISSING, np.int32
        )
        self._keys[slots], self._values[slots] = keys[order], values[order]

    def _home(self, keys: np.ndarray) -> np.ndarray:
        return (keys * GOLDEN_RATIO_64 >> self._shift).view(np.int64)

    def lookup(self, keys: np.ndarray) -> np.ndarray:
        """Return the value for each key, or ``MISSING`` if the key is absent."""
        slots = self._home(keys)
        results = self._values[slots]
        pending = np.flatnonzero(
            (self._keys[slots] != keys) & (results != self.MISSING)
        )
        slots = slots[pending]
        while len(pending):
            slots += 1
            results[pending] = values = self._values[slots]
            is_collision = (self._keys[slots] != keys[pending]) & (
                values != self.MISSING
            )
            pending = pending[is_collision]
            slots = slots[is_collision]
        return results
