"""Merge the token end offsets of two tokenizations using Merge Path (Odeh, Green, Mwassi, Shmueli and Birk, 2012).

The merge is a path through the grid of A's and B's tokens, with one step per end offset. It crosses
every diagonal of the grid once, at a point found by binary search. Evenly spaced diagonals therefore
split it into independent segments of equal work, which are traversed together with vectorized
operations. One long text takes as few NumPy calls as many short ones.
"""

from typing import NamedTuple

import numpy as np

STEPS_PER_SEGMENT = 128


class TokenOverlaps(NamedTuple):
    """Index pairs (`a`, `b`) of tokens whose byte ranges overlap, with the segment (`piece`) containing each pair.

    `groups` holds segment-local group ids, starting at 0. A new group begins after each overlap where
    both tokens end at the same offset, and `n_closed` counts those overlaps per segment.
    """

    a: np.ndarray
    b: np.ndarray
    piece: np.ndarray
    groups: np.ndarray
    n_closed: np.ndarray


def diagonal_crossings(
    a_ends: np.ndarray, b_ends: np.ndarray, diagonals: np.ndarray
) -> np.ndarray:
    """Return how many of A's end offsets are consumed after each step count in `diagonals`. A goes first on ties."""
    low = np.maximum(diagonals - len(b_ends), 0)
    high = np.minimum(diagonals, len(a_ends))
    while len(active := np.flatnonzero(low < high)):
        mid = (low[active] + high[active]) // 2
        is_consumed = a_ends[mid] <= b_ends[diagonals[active] - mid - 1]
        low[active[is_consumed]] = mid[is_consumed] + 1
        high[active[~is_consumed]] = mid[~is_consumed]
    return low


def find_overlaps(
    a_ends: np.ndarray, b_ends: np.ndarray, n_steps: int = STEPS_PER_SEGMENT
) -> TokenOverlaps:
    """Find overlapping tokens by traversing the merge path in segments of `n_steps`.

    Both sequences must be strictly increasing and end with the same value.
    """
    diagonals = np.arange(0, len(a_ends) + len(b_ends), n_steps)
    a_idx = diagonal_crossings(a_ends, b_ends, diagonals)
    b_idx = diagonals - a_idx
    total_length = a_ends[-1:].sum()
    a_ends, b_ends = (
        np.concatenate([ends, np.full(n_steps, total_length), [0]])
        for ends in (a_ends, b_ends)
    )

    offset = np.maximum(a_ends[a_idx - 1], b_ends[b_idx - 1])
    n_closed = np.zeros_like(a_idx)
    history = np.empty((3, n_steps, len(a_idx)), np.int32)
    is_overlap = np.empty((n_steps, len(a_idx)), bool)
    for step in range(n_steps):
        a_end, b_end = a_ends[a_idx], b_ends[b_idx]
        prev_offset = offset
        offset = np.minimum(a_end, b_end)
        history[:, step], is_overlap[step] = (
            a_idx,
            b_idx,
            n_closed,
        ), offset > prev_offset
        n_closed += is_overlap[step] & (a_end == b_end)
        a_idx += a_end <= b_end
        b_idx += a_end > b_end
    a, b, groups = (values[is_overlap] for values in history)
    return TokenOverlaps(a, b, np.nonzero(is_overlap)[1], groups, n_closed)


def token_groups(
    a_ends: np.ndarray, b_ends: np.ndarray, n_steps: int = STEPS_PER_SEGMENT
) -> tuple[np.ndarray, ...]:
    """Return the zero-based group id of each token of A and of B. A group ends at every shared token boundary.

    A segment's first group continues the one left open by the preceding segments. Offsetting its local
    ids by the number of groups they closed gives global ids, even when a group spans many segments.
    """
    overlaps = find_overlaps(a_ends, b_ends, n_steps)
    global_groups = (
        overlaps.groups
        + (np.cumsum(overlaps.n_closed) - overlaps.n_closed)[overlaps.piece]
    )
    a_groups = np.empty_like(a_ends)
    b_groups = np.empty_like(b_ends)
    a_groups[overlaps.a] = b_groups[overlaps.b] = global_groups
    return a_groups, b_groups
