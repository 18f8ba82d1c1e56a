"""Vantage-point trees (Yianilos, 1993) over 64-bit fingerprints, with overlapping splits.

Unrelated fingerprints are all about 32 bits apart, so on the full 64 bits an overlap as wide as the
search radius would contain a third of them. Each tree therefore measures Hamming distance on its own
subset of the bits. Two near-duplicate fingerprints differ by at most one bit in some subset, so that
subset's tree only needs an overlap of one bit.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

ALL_BITS = 2**64 - 1
VANTAGE_TRIALS = 4

# Reject a split if its larger child would hold more than this fraction: the gain would not justify the overlap.
MAX_CHILD_FRACTION = 0.8


@dataclass(frozen=True)
class HammingMetric:
    """Hamming distance restricted to the bits of `mask`, with search radius `reach`."""

    mask: int
    reach: int

    def distances(self, fingerprints: np.ndarray, vantage: np.ndarray) -> np.ndarray:
        """Return the masked Hamming distance from each fingerprint to `vantage`."""
        return np.bitwise_count((fingerprints ^ vantage) & np.uint64(self.mask))


@dataclass(frozen=True)
class Split:
    """A split at `radius` from `vantage`. The inner side overlaps the outer by the metric's search radius.

    By the triangle inequality, all neighbours of a fingerprint within `radius` are on the inner
    side. Every matching pair therefore shares a side, and no comparisons across sides are needed.
    """

    metric: HammingMetric
    vantage: np.uint64
    radius: int

    def sides(self, fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return Boolean masks selecting the fingerprints on the inner and outer sides."""
        distances = self.metric.distances(fingerprints, self.vantage)
        return distances <= self.radius + self.metric.reach, distances > self.radius


def forest_metrics(max_distance: int) -> list[tuple[HammingMetric, HammingMetric]]:
    """Return each tree's bit-subset metric and a 64-bit fallback for fingerprints the subset cannot separate."""
    n_trees = max_distance // 2 + 1
    masks = [
        sum(1 << bit for bit in range(tree, 64, n_trees)) for tree in range(n_trees)
    ]
    return [
        (
            HammingMetric(mask, max_distance // n_trees),
            HammingMetric(ALL_BITS, max_distance),
        )
        for mask in masks
    ]


def choose_split(
    fingerprints: np.ndarray, metrics: tuple[HammingMetric, ...]
) -> Split | None:
    """Return the most balanced candidate split for the first metric that has an acceptable one, or None."""
    vantage_points = fingerprints[
        np.arange(VANTAGE_TRIALS) * len(fingerprints) // VANTAGE_TRIALS
    ]
    for metric in metrics:
        distances = metric.distances(fingerprints, vantage_points[:, None])
        cumulative_counts = np.cumsum(
            [np.bincount(row, minlength=65 + metric.reach) for row in distances], axis=1
        )
        max_child_sizes = np.maximum(
            cumulative_counts[:, metric.reach :],
            len(fingerprints) - cumulative_counts[:, :65],
        )
        trial, radius = divmod(int(max_child_sizes.argmin()), 65)
        if max_child_sizes[trial, radius] <= MAX_CHILD_FRACTION * len(fingerprints):
            return Split(metric, vantage_points[trial], radius)
    return None


class VantageTree:
    """A tree that splits `fingerprints` into leaves of at most `leaf_size`, or larger if no acceptable split is found."""

    def __init__(
        self,
        fingerprints: np.ndarray,
        metrics: tuple[HammingMetric, ...],
        leaf_size: int,
    ):
        self._split = (
            choose_split(fingerprints, metrics)
            if len(fingerprints) > leaf_size
            else None
        )
        masks = self._split.sides(fingerprints) if self._split else ()
        self._branches = [
            VantageTree(fingerprints[mask], metrics, leaf_size) for mask in masks
        ]
        self.n_leaves = sum(branch.n_leaves for branch in self._branches) or 1

    def route(self, fingerprints: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield `(leaf id, fingerprint indices)` for each leaf that `fingerprints` are routed to."""
        stack = [(self, 0, np.arange(len(fingerprints)))]
        while stack:
            node, leaf_offset, indices = stack.pop()
            if not node._split:
                yield leaf_offset, indices
                continue
            for branch, mask in zip(
                node._branches, node._split.sides(fingerprints[indices]), strict=True
            ):
                if mask.any():
                    stack.append((branch, leaf_offset, indices[mask]))
                leaf_offset += branch.n_leaves
