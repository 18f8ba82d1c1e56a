"""An FM-index (Ferragina and Manzini, 2000) over the word codes of one shard, with vectorized phrase search."""

import numpy as np

# Suffix array sampling rate. Unsampled positions are recovered by LF-mapping back to a sampled one.
SAMPLE_RATE = 16


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in lexicographic order. The last symbol must be the only 0.

    Uses prefix doubling: each round doubles the prefix length and sorts only the suffixes that are still tied.
    """
    size = len(symbols)
    symbol_bits = max(int(symbols.max()).bit_length(), 1)
    prefix_len = 63 // symbol_bits
    padded = np.concatenate([symbols, np.zeros(prefix_len, symbols.dtype)])
    keys = np.zeros(size, np.int64)
    for offset in range(prefix_len):
        keys <<= symbol_bits
        keys |= padded[offset : offset + size]
    order = np.arange(size)
    ranks = np.empty(size, np.int64)
    tied = np.arange(size)
    while len(tied):
        key_order = np.argsort(keys)
        keys = keys[key_order]
        suffixes = order[tied][key_order]
        is_group_start = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        order[tied], ranks[suffixes] = suffixes, np.maximum.accumulate(
            tied * is_group_start[:-1]
        )
        tied = tied[~(is_group_start[:-1] & is_group_start[1:])]
        suffixes = order[tied]
        keys = ranks[suffixes] * size + ranks[suffixes + prefix_len]
        prefix_len *= 2
    return order


class RankBitVector:
    """A bit vector with constant-time rank queries (the number of set bits before a position)."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.concatenate(
            [packed, np.zeros(8 - len(packed) % 8, np.uint8)]
        ).view("<u8")
        self._before = np.concatenate(
            [[0], np.cumsum(np.bitwise_count(self._words), dtype=np.int64)]
        )
        self.n_zeros = len(bits) - int(self._before[-1])

    def read(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the bit at each position and the number of set bits before it."""
        word_idx = positions >> 6
        shifted = self._words[word_idx] >> (positions & 63).astype(np.uint64)
        return (shifted & 1).astype(bool), self._before[
            word_idx + 1
        ] - np.bitwise_count(shifted)


class WaveletTree:
    """A wavelet tree with the nodes of each level concatenated (the wavelet matrix of Claude and Navarro, 2012).

    A query maps a position down to the leaves, where equal symbols are contiguous and in their original
    order. The offset from the start of the leaf is the symbol's rank at that position.
    """

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        for level in range(int(symbols.max()).bit_length()):
            bits = symbols & (1 << level) != 0
            self._levels.append(RankBitVector(bits))
            symbols = np.concatenate([symbols.compress(~bits), symbols.compress(bits)])
        run_starts = np.flatnonzero(np.diff(symbols, prepend=-1))
        self._leaf_starts = np.zeros(symbols.max() + 1, np.int64)
        self._leaf_starts[symbols[run_starts]] = run_starts

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of each symbol before its position. Every symbol must occur in the sequence."""
        for level, bits in enumerate(self._levels):
            _, n_ones = bits.read(positions)
            positions = np.where(
                symbols & (1 << level), bits.n_zeros + n_ones, positions - n_ones
            )
        return positions - self._leaf_starts[symbols]

    def read(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbol at each position and its rank at that position."""
        symbols = np.zeros(len(positions), np.int64)
        for level, bits in enumerate(self._levels):
            is_set, n_ones = bits.read(positions)
            symbols += is_set * (1 << level)
            positions = np.where(is_set, bits.n_zeros + n_ones, positions - n_ones)
        return symbols, positions - self._leaf_starts[symbols]


class FMIndex:
    """A phrase index over a sequence of positive integers. Stores neither the sequence nor the full suffix array."""

    def __init__(self, symbols: np.ndarray):
        symbols = np.append(symbols, 0).astype(np.int32)
        suffixes = suffix_array(symbols)
        self._n_smaller = np.concatenate([[0], np.cumsum(np.bincount(symbols))])
        self._preceding = WaveletTree(symbols[suffixes - 1])
        is_sampled = suffixes % SAMPLE_RATE == 0
        self._sampled = RankBitVector(is_sampled)
        self._samples = suffixes[is_sampled]

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return the half-open range of suffix array rows that begin with each phrase, using backward search.

        A phrase is a non-empty slice of `symbols`. Every symbol in it must occur in the indexed sequence.
        """
        last_symbols = symbols[starts + lengths - 1]
        rows = np.stack(
            [self._n_smaller[last_symbols], self._n_smaller[last_symbols + 1]]
        )
        active, n_matched = np.arange(len(starts)), 1
        while len(
            active := active[
                (lengths[active] > n_matched) & (rows[0, active] < rows[1, active])
            ]
        ):
            n_matched += 1
            prev_symbols = symbols[starts[active] + lengths[active] - n_matched]
            rows[:, active] = self._n_smaller[prev_symbols] + self._preceding.rank(
                prev_symbols, rows[:, active]
            )
        return rows

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the text position of the suffix in each suffix array row."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        steps = 0
        while len(pending):
            is_sampled, sample_idx = self._sampled.read(rows)
            positions[pending[is_sampled]] = (
                self._samples[sample_idx[is_sampled]] + steps
            )
            symbols, ranks = self._preceding.read(rows[~is_sampled])
            pending = pending[~is_sampled]
            rows = self._n_smaller[symbols] + ranks
            steps = steps + 1
        return positions
