"""One shard of a trigram language model, stored as an Elias-Fano trie.

A trigram (earlier, root, word) is indexed by its middle word, then its last word, then its first:

    roots - bigrams - trigrams

The cost of a text is the sum of its unigram costs and the costs of all nodes on its trigrams' paths.
A node's cost is its backoff penalty as a context, minus what its n-gram saves compared with backing
off. The total equals that of a standard backoff lookup, but each shard can be queried independently.

Roots are 62-bit keys and the other two words are 32-bit codes. A cost usually fits in one byte.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tracklore.llm.kernels.arrays import (
    sizes_to_offsets,
    reduce_groups,
    run_length_encode,
)
from tracklore.llm.kernels.elias_fano import EliasFano
from tracklore.llm.kernels.vocabulary import CODES, ROOT_KEYS, Vocabulary

COST_UNITS_PER_LOG10 = 20
ABSENT = -1


def probability_to_cost(probabilities: np.ndarray) -> np.ndarray:
    """Quantize probabilities to negative log10 costs in units of 1/20."""
    return (
        np.rint(-COST_UNITS_PER_LOG10 * np.log10(probabilities))
        .clip(0, 255)
        .astype(np.int64)
    )


def shard_for_roots(roots: np.ndarray, num_shards: int) -> np.ndarray:
    """Return the shard ID of each root, partitioning the key space into equal ranges."""
    return roots // -(-ROOT_KEYS // num_shards)


def _group_indices(sizes: np.ndarray) -> np.ndarray:
    return np.repeat(np.arange(len(sizes)), sizes)


def _unique_with_inverse(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique keys and the index of each input key among them."""
    encoded = pa.array(keys).dictionary_encode()
    unique_keys, inverse = np.unique(encoded.dictionary.to_numpy(), return_inverse=True)
    return unique_keys, inverse[encoded.indices.to_numpy()]


class Trigrams(NamedTuple):
    """Trigrams grouped by their sorted ``roots``. Each is tagged with either a count or its source text."""

    roots: np.ndarray
    sizes: np.ndarray
    earlier: np.ndarray
    words: np.ndarray
    tags: np.ndarray

    @classmethod
    def grouped(
        cls, roots: np.ndarray, earlier: np.ndarray, words: np.ndarray, tags: np.ndarray
    ) -> "Trigrams":
        """Sort trigrams by root and word, keeping duplicates and their individual tags."""
        roots, root_ids = _unique_with_inverse(roots)
        order = np.argsort(root_ids * CODES + words)
        return cls(
            roots, np.bincount(root_ids), earlier[order], words[order], tags[order]
        )

    @classmethod
    def counted(
        cls,
        roots: np.ndarray,
        earlier: np.ndarray,
        words: np.ndarray,
        counts: np.ndarray,
    ) -> "Trigrams":
        """Sum the counts of each distinct trigram, sorting the result by root, word and earlier word."""
        grouped = cls.grouped(roots, earlier, words, counts)
        bigrams, run_lengths = run_length_encode(
            _group_indices(grouped.sizes) * CODES + grouped.words
        )
        keys = _group_indices(run_lengths) * CODES + grouped.earlier
        order = np.argsort(keys, kind="stable")
        keys, run_lengths = run_length_encode(keys[order])
        bigrams = bigrams[keys // CODES]
        totals = reduce_groups(
            np.add, grouped.tags[order], sizes_to_offsets(run_lengths)
        )
        return cls(
            grouped.roots,
            np.bincount(bigrams // CODES),
            keys & CODES - 1,
            bigrams & CODES - 1,
            totals,
        )

    @classmethod
    def merged(cls, partial_counts: Sequence["Trigrams"]) -> "Trigrams":
        """Merge partial trigram counts by summing them."""
        roots, sizes, earlier, words, counts = map(np.concatenate, zip(*partial_counts))
        return cls.counted(np.repeat(roots, sizes), earlier, words, counts)

    def by_shard(self, num_shards: int) -> Iterator[tuple[int, "Trigrams"]]:
        """Range-partition by root key, yielding the ID and trigrams of each non-empty shard."""
        shard_ids, roots_per_shard = run_length_encode(
            shard_for_roots(self.roots, num_shards)
        )
        root_offsets = sizes_to_offsets(roots_per_shard)
        row_offsets = sizes_to_offsets(self.sizes)[root_offsets]
        for i, shard_id in enumerate(shard_ids.tolist()):
            root_slice, row_slice = slice(*root_offsets[i : i + 2]), slice(
                *row_offsets[i : i + 2]
            )
            yield shard_id, Trigrams(
                self.roots[root_slice],
                self.sizes[root_slice],
                *(column[row_slice] for column in self[2:]),
            )


class Successors(NamedTuple):
    """Distinct trigrams in runs that share a root.

    ``totals`` and ``types`` hold the total and distinct successor counts of each trigram's context.
    """

    roots: np.ndarray
    sizes: np.ndarray
    earlier: np.ndarray
    words: np.ndarray
    counts: np.ndarray
    totals: np.ndarray
    types: np.ndarray


class Contexts(NamedTuple):
    """Pairs of word codes, each with its backoff cost and, if its second word is rare, that word's count."""

    firsts: np.ndarray
    seconds: np.ndarray
    costs: np.ndarray
    rare_counts: np.ndarray

    def select(self, firsts: np.ndarray, seconds: np.ndarray) -> "Contexts":
        """Look up the given pairs, filling in zeros for those that are not known contexts."""
        pair_keys = np.append(self.firsts, firsts) << 32 | np.append(
            self.seconds, seconds
        )
        stored_ids, query_ids = np.split(
            pa.array(pair_keys).dictionary_encode().indices.to_numpy(),
            [len(self.firsts)],
        )
        columns = np.zeros((len(self) - 2, len(pair_keys)), np.int64)
        for column, values in zip(columns, self[2:]):
            np.maximum.at(column, stored_ids, values)
        return Contexts(firsts, seconds, *columns[:, query_ids])


class Level(NamedTuple):
    """The nodes of one trie level, sorted by parent and code.

    ``pointers`` holds the offset of each parent's first child. A child's code is added to the last
    value stored for the preceding parents, which makes the level one monotonic sequence. Costs are
    stored as offsets from the base value ``least``.
    """

    pointers: EliasFano
    values: EliasFano
    least: np.ndarray
    costs: np.ndarray

    @classmethod
    def build(
        cls, child_counts: np.ndarray, codes: np.ndarray, costs: np.ndarray
    ) -> "Level":
        pointers = sizes_to_offsets(child_counts)
        bases = sizes_to_offsets(reduce_groups(np.maximum, codes + 1, pointers))[:-1]
        values = np.append(0, np.repeat(bases, child_counts) + codes + 1)
        min_cost = costs.min(initial=0, keepdims=True)
        cost_dtype = np.min_scalar_type((costs - min_cost).max(initial=0))
        return cls(
            EliasFano.encode(pointers),
            EliasFano.encode(values),
            min_cost,
            (costs - min_cost).astype(cost_dtype),
        )

    @property
    def arrays(self) -> tuple[np.ndarray, ...]:
        return *self.pointers.arrays, *self.values.arrays, self.least, self.costs

    def cost(self, nodes: np.ndarray) -> np.ndarray:
        return self.least + self.costs[nodes]

    def find(self, parents: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Return the node for each (parent, code) pair, or ``ABSENT``, by successor search from the parent's base."""
        parents, parent_ids = _unique_with_inverse(parents)
        bases = self.values[self.pointers[parents]]
        ends = self.pointers[parents + 1]
        targets, inverse = np.unique(bases[parent_ids] + codes + 1, return_inverse=True)
        positions, is_match = self.values.successor(targets)
        nodes = np.where(is_match, positions - 1, ABSENT)[inverse]
        return np.where(nodes < ends[parent_ids], nodes, ABSENT)


class KneserNeySmoothing(NamedTuple):
    """Interpolated Kneser-Ney smoothing, where ``strength`` shifts weight to the lower order when counts are low.

    Discounts range from 0 to 1. With a trigram discount below 1, every trigram is stored. At exactly 1,
    a singleton trigram has the same probability as its backoff estimate and is pruned.
    """

    bigram_discount: float = 0.9
    trigram_discount: float = 0.8
    strength: float = 2.0

    def weights(
        self, totals: np.ndarray, types: np.ndarray, discount: float
    ) -> np.ndarray:
        """Return the backoff weights of contexts, given their total and distinct successor counts."""
        return (self.strength + discount * types) / (totals + self.strength)

    def interpolate(
        self,
        counts: np.ndarray,
        totals: np.ndarray,
        types: np.ndarray,
        lower_order_probs: np.ndarray,
        discount: float,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each n-gram's probability and the cost it saves compared with backing off to the lower order."""
        weights = self.weights(totals, types, discount)
        probs = (counts - discount) / (
            totals + self.strength
        ) + weights * lower_order_probs
        return probs, probability_to_cost(weights) + probability_to_cost(
            lower_order_probs
        ) - probability_to_cost(probs)


class SplitWordCounts(NamedTuple):
    """Distinct trigram and bigram counts of words split across several roots, indexed by code and summed over roots."""

    totals: np.ndarray
    types: np.ndarray


class NgramTrie(NamedTuple):
    roots: Level
    bigrams: Level
    trigrams: Level
    running_counts: EliasFano

    @classmethod
    def build(
        cls,
        successors: Successors,
        contexts: Contexts,
        split_counts: SplitWordCounts,
        vocabulary: Vocabulary,
        smoothing: KneserNeySmoothing,
    ) -> "NgramTrie":
        """Smooth the counts and build the trie. All trigrams ending in the same bigram must be in the same shard."""
        roots, root_ids = _unique_with_inverse(successors.roots)
        bigrams, bigram_ids = np.unique(
            np.repeat(root_ids, successors.sizes) * CODES + successors.words,
            return_inverse=True,
        )
        parents = bigrams // CODES
        words = bigrams & CODES - 1
        continuation_counts = np.bincount(bigram_ids)
        codes = vocabulary.codes_of(roots)
        child_counts = np.bincount(parents)
        trigram_offsets = sizes_to_offsets(continuation_counts)[
            sizes_to_offsets(child_counts)
        ]
        totals = np.diff(trigram_offsets)
        types = child_counts.copy()
        is_split = codes < vocabulary.split_words
        totals[is_split], types[is_split] = (
            split_counts.totals[codes[is_split]],
            split_counts.types[codes[is_split]],
        )
        # Some roots of a split word may not exist, so its backoff cost is applied outside the shards.
        root_costs = np.where(
            is_split,
            0,
            probability_to_cost(
                smoothing.weights(totals, types, smoothing.bigram_discount)
            ),
        )

        contexts = contexts.select(codes[parents], words)
        unigram_probs = vocabulary.probabilities(
            vocabulary.counts(words) + contexts.rare_counts
        )
        bigram_probs, bigram_savings = smoothing.interpolate(
            continuation_counts,
            totals[parents],
            types[parents],
            unigram_probs,
            smoothing.bigram_discount,
        )
        _, trigram_savings = smoothing.interpolate(
            successors.counts,
            successors.totals,
            successors.types,
            bigram_probs[bigram_ids],
            smoothing.trigram_discount,
        )
        order = np.argsort(bigram_ids * CODES + successors.earlier)
        stored_rows = order[successors.counts[order] > smoothing.trigram_discount]
        return cls(
            Level.build(np.array([len(roots)]), roots, root_costs),
            Level.build(child_counts, words, contexts.costs - bigram_savings),
            Level.build(
                np.bincount(bigram_ids[stored_rows], minlength=len(bigrams)),
                successors.earlier[stored_rows],
                -trigram_savings[stored_rows],
            ),
            EliasFano.encode(
                sizes_to_offsets(successors.counts[order])[trigram_offsets]
            ),
        )

    def query(self, queries: Trigrams) -> tuple[np.ndarray, np.ndarray]:
        """Return the total node cost along each trigram's path and the training count of each root."""
        root_nodes = self.roots.find(
            np.zeros(len(queries.roots), np.int64), queries.roots
        )
        matched_roots = root_nodes[root_nodes != ABSENT]
        counts = np.zeros(len(root_nodes), np.int64)
        counts[root_nodes != ABSENT] = (
            self.running_counts[matched_roots + 1] - self.running_counts[matched_roots]
        )
        nodes = np.repeat(root_nodes, queries.sizes)
        costs = np.zeros(len(queries.words), np.int64)
        rows = np.flatnonzero(nodes != ABSENT)
        nodes = nodes[nodes != ABSENT]
        costs[rows] = self.roots.cost(nodes)
        for level, codes in (self.bigrams, queries.words), (
            self.trigrams,
            queries.earlier,
        ):
            nodes = level.find(nodes, codes[rows])
            rows = rows[nodes != ABSENT]
            nodes = nodes[nodes != ABSENT]
            costs[rows] += level.cost(nodes)
        return costs, counts

    def write(self, file: pa.NativeFile) -> None:
        """Serialize the trie as a single-row Arrow IPC file with one column per array."""
        arrays = [array for component in self for array in component.arrays]
        columns = [
            pa.LargeListArray.from_arrays([0, len(array)], array) for array in arrays
        ]
        batch = pa.record_batch(columns, names=list(map(str, range(len(columns)))))
        with pa.ipc.new_file(file, batch.schema) as writer:
            writer.write(batch)

    @classmethod
    def read(cls, file: pa.NativeFile) -> "NgramTrie":
        """Load a trie backed by the file's buffers. A memory-mapped file needs no copying or decoding."""
        arrays = (
            column.values.to_numpy()
            for column in pa.ipc.open_file(file).get_batch(0).columns
        )

        def read_elias_fano() -> EliasFano:
            return EliasFano(next(arrays), next(arrays), next(arrays), next(arrays))

        return cls(
            *[
                Level(read_elias_fano(), read_elias_fano(), next(arrays), next(arrays))
                for _ in cls._fields[:-1]
            ],
            read_elias_fano(),
        )
