"""A bit-sliced word index for finding words at edit distance 1, comparing 64 words at a time."""

from collections.abc import Sequence

import numpy as np

from halfstar.llm.words import sizes_to_offsets, concat_ranges

# Padding code for all positions past the end of a word.
END = 0

ONE = np.uint64(1)
NONE = np.uint64(0)
ALL = ~np.uint64(0)


class PositionIndex:
    """Maps each position and letter to the bitset of `words` that have that letter at that position."""

    def __init__(self, words: Sequence[str]):
        word_ids = np.arange(len(words))
        self._lengths = np.fromiter(map(len, words), np.int64)
        code_points = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        alphabet, codes = np.unique(code_points, return_inverse=True)
        self._letters = np.full((self._lengths.max() + 2, len(words)), END)
        self._letters[
            concat_ranges(np.zeros_like(word_ids), self._lengths),
            np.repeat(word_ids, self._lengths),
        ] = (
            codes + 1
        )
        self._bits = np.zeros(
            (len(self._letters), len(alphabet) + 1, (len(words) + 63) // 64), np.uint64
        )
        positions = np.arange(len(self._letters))[:, None]
        np.bitwise_or.at(
            self._bits,
            (positions, self._letters, word_ids // 64),
            ONE << (word_ids % 64).astype(np.uint64),
        )

    def neighbours(
        self,
        query_ids: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        mismatch_limits: np.ndarray,
        max_length: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """For each query, return the number of words in [`starts`, `ends`) at edit distance 1 and the first one's id.

        `query_ids` refer to indexed words. Two words match only if they first differ before the position
        in `mismatch_limits` and the shorter one has at most `max_length` letters. If a query has no match,
        the returned id is its value in `ends`.
        """
        n_blocks = (ends - 1) // 64 - starts // 64 + 1
        blocks = concat_ranges(starts // 64, n_blocks)
        query_ids, starts, ends, mismatch_limits = (
            np.repeat(values, n_blocks)
            for values in (query_ids, starts, ends, mismatch_limits)
        )
        candidates = _low_bits_mask(ends - 64 * blocks) & ~_low_bits_mask(
            starts - 64 * blocks
        )
        candidates &= np.where(
            self._lengths[query_ids] > max_length,
            self._bits[max_length, END, blocks],
            ALL,
        )
        matches = self._one_error(query_ids, blocks, candidates, mismatch_limits)
        first_ids = np.where(
            matches, 64 * blocks + np.bitwise_count(~matches & matches - ONE), ends
        )
        offsets = sizes_to_offsets(n_blocks)[:-1]
        return np.add.reduceat(
            np.bitwise_count(matches).astype(np.int64), offsets
        ), np.minimum.reduceat(first_ids, offsets)

    def _one_error(
        self,
        query_ids: np.ndarray,
        blocks: np.ndarray,
        exact: np.ndarray,
        mismatch_limits: np.ndarray,
    ) -> np.ndarray:
        """Return the bitset of words one edit from each query, among the candidates `exact` in its 64-word block.

        Queries are scanned letter by letter. At its first mismatch, a word moves from the exact-match set
        to the substitution, insertion and deletion sets. It stays in each while it matches at the same,
        next or previous position, respectively.
        """
        substituted, inserted, deleted = np.zeros((3, len(blocks)), np.uint64)
        for position, letters in enumerate(self._letters[:-1]):
            prev_match, curr_match, next_match = (
                self._bits[position + shift, letters[query_ids], blocks]
                for shift in (-1, 0, 1)
            )
            exact = np.where(position < mismatch_limits, exact, NONE)
            mismatched = exact & ~curr_match
            exact &= curr_match
            substituted = substituted & curr_match | mismatched
            inserted = (inserted | mismatched) & next_match
            deleted = deleted & prev_match | mismatched
        return substituted | inserted | deleted


def _low_bits_mask(n_bits: np.ndarray) -> np.ndarray:
    return np.where(
        n_bits >= 64, ALL, (ONE << np.clip(n_bits, 0, 63).astype(np.uint64)) - ONE
    )
