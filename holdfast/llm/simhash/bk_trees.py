"""Vectorised BK-tree construction and search over 64-bit values (Burkhard and Keller, 1973).

A node has at most one child for each Hamming distance. By the triangle inequality, if a probe is at
distance d from a node, only subtrees under edges d - radius to d + radius can contain a match.
"""

from collections.abc import Iterator

import numpy as np

from holdfast.llm.ragged import (
    Ragged,
    lengths_to_offsets,
    offsets_to_row_ids,
    concat_ranges,
)

# Maximum number of (probe, node) pairs processed per traversal step.
_STEP = 2**15
# Entry d is a bitmask of the edges up to distance d, where edge e is bit e - 1.
_EDGES_UP_TO = np.array([2**distance - 1 for distance in range(65)], np.uint64)


def _hamming_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.intp)


def build_trees(nodes: Ragged) -> Ragged:
    """Build one BK-tree per row and return each node's parent as an index within that row.

    A row's values must be distinct and are inserted in order. The first node is the root and is its
    own parent.
    """
    roots = nodes.offsets[offsets_to_row_ids(nodes.offsets)]
    parents = roots.copy()
    pending = np.flatnonzero(parents != np.arange(len(parents)))
    while len(pending):
        parent_idx = parents[pending]
        edges = parent_idx * 65 + _hamming_distances(
            nodes.values[pending], nodes.values[parent_idx]
        )
        _, first_idx, edge_idx = np.unique(
            edges, return_index=True, return_inverse=True
        )
        children = pending[first_idx][edge_idx]
        should_descend = children != pending
        pending = pending[should_descend]
        parents[pending] = children[should_descend]
    return Ragged((parents - roots).astype(np.int32), nodes.offsets)


class BkForest:
    """Searchable BK-trees from `build_trees`, with each node's children sorted by distance."""

    def __init__(self, nodes: Ragged, parents: Ragged):
        self._nodes = nodes
        parent_idx = parents.values + nodes.offsets[offsets_to_row_ids(nodes.offsets)]
        distances = _hamming_distances(nodes.values, nodes.values[parent_idx])
        children = np.flatnonzero(distances)
        self._children = children[
            np.argsort(parent_idx[children] * 65 + distances[children])
        ]
        self._edges = np.zeros(len(parent_idx), np.uint64)
        np.add.at(
            self._edges, parent_idx[children], _EDGES_UP_TO[distances[children] - 1] + 1
        )
        self._first_child = lengths_to_offsets(np.bitwise_count(self._edges))

    def search(
        self, probes: Ragged, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Search tree i for the probes in row i, yielding the probe and node indices of matches."""
        below_range = _EDGES_UP_TO[np.maximum(np.arange(65) - radius - 1, 0)]
        in_range = _EDGES_UP_TO[np.minimum(np.arange(65) + radius, 64)] & ~below_range
        roots = self._nodes.offsets[offsets_to_row_ids(probes.offsets)]
        stack = [(np.arange(len(roots)), roots)]
        while stack:
            probe_idx, node_idx = stack.pop()
            if len(probe_idx) > _STEP:
                stack.append((probe_idx[_STEP:], node_idx[_STEP:]))
                probe_idx = probe_idx[:_STEP]
                node_idx = node_idx[:_STEP]
            distances = _hamming_distances(
                probes.values[probe_idx], self._nodes.values[node_idx]
            )
            is_match = distances <= radius
            yield probe_idx[is_match], node_idx[is_match]

            edges = self._edges[node_idx]
            counts = np.bitwise_count(edges & in_range[distances])
            if counts.any():
                starts = self._first_child[node_idx] + np.bitwise_count(
                    edges & below_range[distances]
                )
                stack.append(
                    (
                        np.repeat(probe_idx, counts),
                        self._children[concat_ranges(starts, counts)],
                    )
                )


def _union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents


def find_spanning_edges(
    nodes: Ragged, parents: Ragged, probes: Ragged, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the edges of a forest with the same connected components as all matching pairs."""
    values, value_idx = np.unique(
        np.concatenate([nodes.values, probes.values]), return_inverse=True
    )
    roots = np.arange(len(values))
    for probe_idx, node_idx in BkForest(nodes, parents).search(probes, radius):
        _union_components(
            roots, value_idx[len(nodes.values) + probe_idx], value_idx[node_idx]
        )
    is_non_root = roots != np.arange(len(values))
    return values[is_non_root], values[roots[is_non_root]]
