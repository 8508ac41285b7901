"""Subword segmentation lattices, with forward-backward sums over all segmentations."""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa

from tracklore.llm.kernels.arrays import HashTable, sizes_to_offsets, reduce_groups
from tracklore.llm.kernels.texts import strings_to_bytes


class PieceTrie:
    """A trie over a vocabulary of byte strings. A space marks the start of a word and may only begin a piece.

    All single bytes are included as fallback pieces, so every word has at least one segmentation.
    """

    def __init__(self, pieces: Iterable[bytes]):
        valid_pieces = {piece for piece in pieces if piece and b" " not in piece[1:]}
        self.pieces = sorted(valid_pieces | {bytes([byte]) for byte in range(256)})
        prefixes = sorted(
            {
                piece[:length]
                for piece in self.pieces
                for length in range(len(piece) + 1)
            }
        )
        node_ids = {prefix: node_id for node_id, prefix in enumerate(prefixes)}
        transitions = np.array(
            [node_ids[prefix[:-1]] << 8 | prefix[-1] for prefix in prefixes[1:]],
            np.uint64,
        )
        self._children = HashTable(transitions, np.arange(1, len(prefixes)))
        self._piece_at = np.full(len(prefixes), -1, np.int32)
        self._piece_at[[node_ids[piece] for piece in self.pieces]] = np.arange(
            len(self.pieces)
        )

    def matches(self, data: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return the start positions and IDs of all pieces found in ``data``, grouped by length starting at 1."""
        matches_by_length = []
        starts = np.arange(len(data))
        node_ids = np.zeros(len(data), np.int32)
        while len(starts):
            node_ids = self._children.lookup(
                node_ids.astype(np.uint64) << np.uint64(8)
                | data[starts + len(matches_by_length)]
            )
            piece_ids = np.where(
                node_ids == HashTable.MISSING, -1, self._piece_at[node_ids]
            )
            matched = np.flatnonzero(piece_ids >= 0)
            matches_by_length.append((starts[matched], piece_ids[matched]))
            active = np.flatnonzero(
                (node_ids != HashTable.MISSING)
                & (starts + len(matches_by_length) < len(data))
            )
            starts = starts[active]
            node_ids = node_ids[active]
        return matches_by_length


class Lattice:
    """All segmentations of a batch of words, represented as edges between byte positions.

    A position that no piece spans is a cut point: every segmentation passes through it, so the sum factorises.
    The spans between cut points are processed together, one byte of depth at a time.
    """

    def __init__(self, trie: PieceTrie, words: pa.Array):
        data, offsets = strings_to_bytes(words)
        data = np.insert(data, offsets[:-1], ord(" "))
        matches = trie.matches(data)
        positions = np.arange(len(data) + 1)
        max_end = positions.copy()
        in_degree = np.zeros(len(positions), np.int64)
        for length, (starts, _) in enumerate(matches, 1):
            max_end[starts + 1] = starts + length
            in_degree[starts + length] += 1
        is_cut = np.maximum.accumulate(max_end) == positions
        cuts = np.flatnonzero(is_cut)
        depth = positions[1:] - np.repeat(cuts[:-1], np.diff(cuts))

        # Positions are ordered by depth, and edges by their target position.
        self._ends = 1 + np.argsort(
            depth.astype(np.min_scalar_type(depth.max())), kind="stable"
        )
        self._depths = sizes_to_offsets(np.bincount(depth)[1:])
        self._edges = sizes_to_offsets(in_degree[self._ends])
        self._sources, self._pieces = np.zeros((2, self._edges[-1]), np.int64)
        next_slot = np.zeros(len(positions), np.int64)
        next_slot[self._ends] = self._edges[:-1]
        for length, (starts, piece_ids) in enumerate(matches, 1):
            edges = next_slot[starts + length]
            self._sources[edges], self._pieces[edges] = (
                np.where(is_cut[starts], 0, starts),
                piece_ids,
            )
            next_slot[starts + length] = edges + 1
        self._stretch_ends = cuts[1:]
        self._word_stretches = np.searchsorted(cuts, offsets + np.arange(len(offsets)))

    def _layers(
        self, backwards: bool = False
    ) -> Iterable[tuple[np.ndarray, slice, np.ndarray]]:
        """Yield, for each depth, its positions, their incoming edges, and the edge offsets per position."""
        depths = range(len(self._depths) - 1)
        for depth in reversed(depths) if backwards else depths:
            start, stop = self._depths[depth : depth + 2]
            offsets = self._edges[start : stop + 1]
            yield self._ends[start:stop], slice(
                offsets[0], offsets[-1]
            ), offsets - offsets[0]

    def _forward(self, log_probs: np.ndarray) -> np.ndarray:
        forward = np.zeros((len(self._ends) + 1, *log_probs.shape[1:]), log_probs.dtype)
        for ends, edges, offsets in self._layers():
            path_scores = forward.take(self._sources[edges], 0) + log_probs.take(
                self._pieces[edges], 0
            )
            forward[ends] = np.logaddexp.reduceat(path_scores, offsets[:-1])
        return forward

    def log_likelihoods(self, log_probs: np.ndarray) -> np.ndarray:
        """Return each word's marginal log-likelihood over all segmentations, per column of piece log-probabilities."""
        return reduce_groups(
            np.add, self._forward(log_probs)[self._stretch_ends], self._word_stretches
        )

    def expected_counts(
        self, log_probs: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return each piece's expected count over all segmentations, weighted by ``word_counts``."""
        forward = self._forward(log_probs)
        node_counts = np.zeros(len(forward))
        edge_counts = np.zeros(len(self._pieces))
        node_counts[self._stretch_ends] = np.repeat(
            word_counts, np.diff(self._word_stretches)
        )
        for ends, edges, offsets in self._layers(backwards=True):
            sources = self._sources[edges]
            targets = np.repeat(ends, np.diff(offsets))
            edge_probs = np.exp(
                forward[sources] + log_probs[self._pieces[edges]] - forward[targets]
            )
            edge_counts[edges] = edge_probs * node_counts[targets]
            np.add.at(node_counts, sources, edge_counts[edges])
        return np.bincount(self._pieces, edge_counts, len(log_probs))
