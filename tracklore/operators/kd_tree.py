"""The k-d tree used by the nearest-neighbour search to assign points to cells and search each cell."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_LEAF_SIZE = 192

# Bounds the size of the distance matrix between a leaf's points and a batch of queries.
_QUERY_BATCH_SIZE = 4_096


class _SplitNode(NamedTuple):
    """An internal node. Points less than ``value`` on ``axis`` go to ``below``, the rest to ``above``."""

    axis: int
    value: float
    below: "Tree"
    above: "Tree"


# A leaf is an array of its points' row indices.
Tree = _SplitNode | np.ndarray


def build_tree(points: np.ndarray, indices: np.ndarray, leaf_size: int) -> Tree:
    """Split at the median of the highest-variance axis until the points fit in a leaf or are all equal."""
    if len(indices) <= leaf_size or not np.ptp(points[indices], axis=0).any():
        return indices
    axis = int((points[indices] - points[indices[0]]).var(axis=0).argmax())
    values = points[indices, axis]
    split_value = max(np.median(values), values[values > values.min()].min())
    below = indices[values < split_value]
    above = indices[values >= split_value]
    return _SplitNode(
        axis,
        split_value,
        build_tree(points, below, leaf_size),
        build_tree(points, above, leaf_size),
    )


def find_leaves_in_radius(
    tree: Tree, queries: np.ndarray, radius: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each leaf with the indices of the queries inside it or closer to it than their radius."""
    stack = [(tree, np.arange(len(queries)), np.zeros_like(queries))]
    while stack:
        node, query_indices, box_offsets = stack.pop()
        if not isinstance(node, _SplitNode):
            yield node, query_indices
            continue
        split_offset = queries[query_indices, node.axis] - node.value
        for child, is_far_side in (
            (node.below, split_offset >= 0),
            (node.above, split_offset < 0),
        ):
            child_offsets = box_offsets.copy()
            child_offsets[is_far_side, node.axis] = split_offset[is_far_side]
            in_range = ~is_far_side | (
                np.linalg.norm(child_offsets, axis=1) < radius[query_indices]
            )
            if in_range.any():
                stack.append((child, query_indices[in_range], child_offsets[in_range]))


def search(
    queries: np.ndarray, radius: np.ndarray, points: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of each query's k nearest points within its radius, padded with -1."""
    tree = build_tree(points, np.arange(len(points)), _LEAF_SIZE)
    radius, own_leaf_ids = radius.copy(), np.full(len(queries), -1)
    neighbours = np.full((len(queries), k), -1)
    sq_distances = np.repeat(radius[:, None] ** 2, k, axis=1)

    def search_leaf(leaf: np.ndarray, query_indices: np.ndarray) -> None:
        origin = points[leaf[0]]
        targets = points[leaf] - origin
        for start in range(0, len(query_indices), _QUERY_BATCH_SIZE):
            batch = query_indices[start : start + _QUERY_BATCH_SIZE]
            sources = queries[batch] - origin
            leaf_sq_distances = (
                (sources**2).sum(1)[:, None]
                - 2 * sources @ targets.T
                + (targets**2).sum(1)
            )
            merged_sq_distances = np.hstack([sq_distances[batch], leaf_sq_distances])
            top_k = np.argpartition(merged_sq_distances, k - 1, axis=1)[:, :k]
            previous_neighbours = np.take_along_axis(
                neighbours[batch], np.minimum(top_k, k - 1), axis=1
            )
            neighbours[batch] = np.where(
                top_k < k, previous_neighbours, leaf[np.maximum(top_k - k, 0)]
            )
            sq_distances[batch] = np.take_along_axis(merged_sq_distances, top_k, axis=1)
            radius[batch] = np.sqrt(sq_distances[batch].max(axis=1).clip(0))

    # Search each query's own leaf first: this shrinks the radius and prunes most other leaves.
    for leaf, query_indices in find_leaves_in_radius(
        tree, queries, np.zeros(len(queries))
    ):
        own_leaf_ids[query_indices] = leaf[0]
        search_leaf(leaf, query_indices)
    for leaf, query_indices in find_leaves_in_radius(tree, queries, radius):
        search_leaf(leaf, query_indices[own_leaf_ids[query_indices] != leaf[0]])
    return neighbours
