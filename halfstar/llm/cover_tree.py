"""Cover trees (Beygelzimer, Kakade and Langford, 2006) over unit vectors, with dual-tree similarity search."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from halfstar.llm.words import concat_ranges

LEAF_SIZE = 8
NODES_PER_STEP = 128

# Distances are computed from dot products. Allow for rounding error so that no matching pair is pruned.
SLACK = 1e-6


def chord_distance(cosines: np.ndarray | float) -> np.ndarray:
    """Convert cosine similarity to the Euclidean distance between unit vectors."""
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))


@dataclass(frozen=True)
class CoverTree:
    """Array-backed cover tree over `points`, in which the cover radius halves at each level.

    Nodes are numbered in breadth-first order from the root. Node `i` covers the `sizes[i]` points
    starting at index `centres[i]`. The first of these is the centre of both the node and its first
    child, and `radii[i]` is the distance to the farthest. Its children are the `n_children[i]` nodes
    starting at `first_children[i]`. A leaf has itself as its only child.
    """

    points: np.ndarray
    centres: np.ndarray
    sizes: np.ndarray
    radii: np.ndarray
    first_children: np.ndarray
    n_children: np.ndarray

    @classmethod
    def build(cls, points: np.ndarray) -> tuple["CoverTree", np.ndarray]:
        """Build a tree from non-empty `points`. Return it with the original index of each reordered point."""
        order = np.arange(len(points))
        node_ranges = [(0, len(points))]
        node_records = []
        for start, size in node_ranges:
            members = order[start : start + size]
            radius = float(chord_distance((points[members] @ points[members[0]]).min()))
            if size <= LEAF_SIZE or radius < SLACK:
                node_records.append((start, size, radius, len(node_records), 1))
                continue
            # Skip levels at which the node would have only itself as a child.
            groups = _cover(points[members], 2.0 ** (np.ceil(np.log2(radius)) - 1))
            node_records.append((start, size, radius, len(node_ranges), len(groups)))
            order[start : start + size] = members[np.concatenate(groups)]
            for group in groups:
                node_ranges.append((start, len(group)))
                start += len(group)
        return (
            cls(points[order], *map(np.array, zip(*node_records, strict=True))),
            order,
        )

    def children(self, nodes: np.ndarray) -> np.ndarray:
        """Return the children of `nodes`."""
        return concat_ranges(self.first_children[nodes], self.n_children[nodes])

    def members(self, nodes: np.ndarray) -> np.ndarray:
        """Return the indices of the points covered by `nodes`."""
        return concat_ranges(self.centres[nodes], self.sizes[nodes])

    def is_leaf(self, nodes: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the leaves among `nodes`."""
        return self.first_children[nodes] == nodes

    def crown(self, max_nodes: int) -> np.ndarray:
        """Return at most `max_nodes` top nodes covering all points, by repeatedly expanding the largest-radius node."""
        nodes = np.zeros(1, np.int64)
        while True:
            widest = nodes[self.radii[nodes].argmax(keepdims=True)]
            if (
                self.is_leaf(widest)[0]
                or len(nodes) + self.n_children[widest[0]] - 1 > max_nodes
            ):
                return nodes
            nodes = np.concatenate([nodes[nodes != widest], self.children(widest)])


def find_similar_pairs(
    left: CoverTree, right: CoverTree, threshold: float
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield batches of left indices, right indices and a mask of pairs with cosine similarity >= `threshold`.

    Each matching pair is yielded once. The dual-tree traversal prunes a pair of nodes when the distance
    between their centres exceeds the sum of their radii and the distance implied by `threshold`.
    """
    max_distance = chord_distance(threshold) + SLACK
    root = np.zeros(1, np.int64)
    stack = [(root, root)]
    while stack:
        left_nodes, right_nodes = stack.pop()
        bounds = left.radii[left_nodes][:, None] + (
            right.radii[right_nodes] + max_distance
        )
        is_candidate = (
            left.points[left.centres[left_nodes]]
            @ right.points[right.centres[right_nodes]].T
            >= 1 - bounds * bounds / 2
        )
        left_nodes, right_nodes = (
            left_nodes[is_candidate.any(axis=1)],
            right_nodes[is_candidate.any(axis=0)],
        )
        if not len(left_nodes):
            continue
        if left.is_leaf(left_nodes).all() and right.is_leaf(right_nodes).all():
            rows = left.members(left_nodes)
            columns = right.members(right_nodes)
            yield rows, columns, left.points[rows] @ right.points[
                columns
            ].T >= threshold
        else:
            stack.extend(
                (batch, right.children(right_nodes))
                for batch in _batch_nodes(left, left.children(left_nodes))
            )


def _batch_nodes(tree: CoverTree, nodes: np.ndarray) -> list[np.ndarray]:
    """Batch small nodes to share one matrix product, and keep large nodes separate so they are pruned individually."""
    is_large = tree.sizes[nodes] > NODES_PER_STEP
    small_nodes = nodes[~is_large]
    return [
        *nodes[is_large, None],
        *(
            small_nodes[i : i + NODES_PER_STEP]
            for i in range(0, len(small_nodes), NODES_PER_STEP)
        ),
    ]


def _cover(points: np.ndarray, radius: float) -> list[np.ndarray]:
    """Greedily group points within `radius` of a centre (each group's first point). Centres are over `radius` apart."""
    groups = []
    uncovered = np.ones(len(points), bool)
    min_cosine = 1 - (radius * (1 - SLACK)) ** 2 / 2
    while len(remaining := np.flatnonzero(uncovered)):
        candidates = remaining[:NODES_PER_STEP]
        for centre, in_radius in zip(
            candidates,
            points[candidates] @ points[remaining].T >= min_cosine,
            strict=True,
        ):
            if uncovered[centre]:
                uncovered[centre] = False
                group = remaining[in_radius]
                groups.append(np.concatenate([[centre], group[uncovered[group]]]))
                uncovered[group] = False
    return groups
