"""Word embeddings that concatenate a whole-word vector with mean-pooled character n-gram vectors."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tracklore.llm.kernels.arrays import (
    HashTable,
    expand_groups,
    sliding_uint64_view,
    sizes_to_offsets,
)
from tracklore.llm.kernels.texts import (
    LOW_BYTE_MASKS,
    strings_to_bytes,
    iter_chunks,
    hash_strings,
)

# Out-of-vocabulary features map to the last row of each table, which is a zero vector.
UNKNOWN = HashTable.MISSING

_NGRAM_BYTES = 5
# Maximum vocabulary size, applied separately to words and to character n-grams.
_TABLE_ROWS = 2**18
_WILSON_Z_SCORE = 3.0
_PART_BYTES = 2**18


def _character_ngrams(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened n-grams of each space-padded word, and the n-gram count per word."""
    data, offsets = strings_to_bytes(words)
    padded = np.pad(np.insert(data, offsets, ord(" ")), (0, 8))
    lengths = np.diff(offsets) + 2
    counts = np.maximum(lengths - _NGRAM_BYTES + 1, 1)
    word_indices, positions = expand_groups(counts)
    masks = LOW_BYTE_MASKS[np.minimum(lengths, _NGRAM_BYTES)]
    return (
        sliding_uint64_view(padded)[offsets[word_indices] + word_indices + positions]
        & masks[word_indices],
        counts,
    )


def _log_odds_lower_bound(
    positive_counts: np.ndarray, negative_counts: np.ndarray
) -> np.ndarray:
    """Return the Wilson lower bound on each feature's positive-class log-odds gain over the prior, floored at zero."""
    total = positive_counts + negative_counts
    z_squared = _WILSON_Z_SCORE**2
    margin = _WILSON_Z_SCORE * np.sqrt(
        positive_counts * negative_counts / total + z_squared / 4
    )
    prior = (positive_counts.sum() + 1) / (total.sum() + 2)
    positive_rate = np.maximum(
        (positive_counts + z_squared / 2 - margin) / (total + z_squared), prior
    )
    return np.log(positive_rate / (1 - positive_rate)) - np.log(prior / (1 - prior))


class _EmbeddingTable:
    """Embeddings for features seen more than once. Dimension 0 is initialised to the log-odds lower bound."""

    def __init__(
        self, batches: Iterable[tuple[np.ndarray, np.ndarray, np.ndarray]], width: int
    ):
        """Build the table from batches of (feature keys, positive-class counts, negative-class counts)."""
        keys = np.zeros(0, np.uint64)
        positive_counts = np.zeros(0)
        negative_counts = np.zeros(0)
        for batch in batches:
            keys, *counts = map(
                np.concatenate, zip((keys, positive_counts, negative_counts), batch)
            )
            keys, inverse = np.unique(keys, return_inverse=True)
            positive_counts, negative_counts = (
                np.bincount(inverse, class_counts) for class_counts in counts
            )
        scores = _log_odds_lower_bound(positive_counts, negative_counts)
        total = positive_counts + negative_counts
        top_indices = np.lexsort((-total, -scores))
        top_indices = top_indices[total[top_indices] > 1][:_TABLE_ROWS]
        self._rows = HashTable(keys[top_indices], np.arange(len(top_indices)))
        self.vectors = np.zeros((len(top_indices) + 1, width), np.float32)
        self.vectors[:-1, 0] = scores[top_indices]

    def rows(self, keys: np.ndarray) -> np.ndarray:
        return self._rows.lookup(keys)

    def move(self, rows: np.ndarray, delta: np.ndarray) -> None:
        np.add.at(self.vectors, rows, delta)
        self.vectors[UNKNOWN] = 0


class Spellings(NamedTuple):
    """Words encoded as row indices into the word and n-gram tables. ``offsets`` delimits each word's n-grams."""

    words: np.ndarray
    grams: np.ndarray
    offsets: np.ndarray

    def take(self, indices: np.ndarray) -> "Spellings":
        counts = self.offsets[indices + 1] - self.offsets[indices]
        word_indices, positions = expand_groups(counts)
        return Spellings(
            self.words[indices],
            self.grams[self.offsets[indices][word_indices] + positions],
            sizes_to_offsets(counts),
        )


class Embeddings:
    """Trainable embeddings for words and their character n-grams.

    ``positive_counts`` and ``negative_counts`` are each word's document frequency in the two training classes.
    """

    def __init__(
        self,
        words: pa.Array,
        positive_counts: np.ndarray,
        negative_counts: np.ndarray,
        width: int,
    ):
        def iter_ngram_counts() -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
            start = 0
            for ngrams, sizes in map(
                _character_ngrams, iter_chunks(words, _PART_BYTES)
            ):
                word_slice = slice(start, start + len(sizes))
                start = start + len(sizes)
                yield ngrams, np.repeat(positive_counts[word_slice], sizes), np.repeat(
                    negative_counts[word_slice], sizes
                )

        self._words = _EmbeddingTable(
            [(hash_strings(words), positive_counts, negative_counts)], width // 2
        )
        self._grams = _EmbeddingTable(iter_ngram_counts(), width // 2)

    def spell(self, words: pa.Array) -> Spellings:
        batches = map(_character_ngrams, [*iter_chunks(words, _PART_BYTES)] or [words])
        ngram_rows, sizes = map(
            np.concatenate,
            zip(*[(self._grams.rows(ngrams), sizes) for ngrams, sizes in batches]),
        )
        return Spellings(
            self._words.rows(hash_strings(words)), ngram_rows, sizes_to_offsets(sizes)
        )

    def vectors(self, spellings: Spellings) -> np.ndarray:
        """Return each word's vector concatenated with the mean of its n-gram vectors."""
        pooled = np.add.reduceat(
            self._grams.vectors.take(spellings.grams, 0), spellings.offsets[:-1]
        )
        pooled /= np.diff(spellings.offsets)[:, None]
        return np.hstack([self._words.vectors.take(spellings.words, 0), pooled])

    def move(self, spellings: Spellings, delta: np.ndarray) -> None:
        """Propagate an update of the concatenated vectors back to the word and n-gram tables."""
        word_delta, pooled_delta = np.hsplit(delta, 2)
        counts = np.diff(spellings.offsets)
        self._words.move(spellings.words, word_delta)
        self._grams.move(
            spellings.grams,
            np.repeat(
                pooled_delta / counts[:, None].astype(np.float32), counts, axis=0
            ),
        )
