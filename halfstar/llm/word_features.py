"""Extract word, prefix and bigram features from a batch of texts as 64-bit hashes."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from halfstar.llm.words import (
    ALPHANUMERIC_TABLE,
    HASH_MULTIPLIER,
    Words,
    bounded_slices,
    mix_hashes,
    sizes_to_offsets,
    concat_ranges,
    rolling_hashes,
)

# Word prefixes of these byte lengths act as stems, covering inflected and compound forms.
PREFIX_LENGTHS = (4, 5, 6, 7, 8)

# A prefilter on this many leading hash bits rejects most out-of-vocabulary features before the lookup.
PREFILTER_BITS = 20

SLICE_BYTES = 2**20


class Presence(NamedTuple):
    """A binary CSR matrix. Row `i` has the sorted column indices `columns[offsets[i]:offsets[i + 1]]`."""

    columns: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_arrow(cls, lists: pa.Array) -> "Presence":
        """Build the matrix from an Arrow array with one list of column indices per row."""
        return cls(
            pc.list_flatten(lists).to_numpy(),
            sizes_to_offsets(pc.list_value_length(lists).to_numpy()),
        )

    def to_arrow(self) -> pa.Array:
        """Return an Arrow array with one list of column indices per row."""
        return pa.ListArray.from_arrays(
            self.offsets.astype(np.int32), self.columns.astype(np.int32)
        )

    @property
    def n_rows(self) -> int:
        """The number of rows, including empty ones."""
        return len(self.offsets) - 1

    def row_sums(self, weights: np.ndarray) -> np.ndarray:
        """Multiply the matrix by a vector with one weight per column."""
        row_indices = np.repeat(np.arange(self.n_rows), np.diff(self.offsets))
        return np.bincount(row_indices, weights[self.columns], self.n_rows)

    def column_sums(self, weights: np.ndarray, n_columns: int) -> np.ndarray:
        """Multiply the transposed matrix by a vector with one weight per row."""
        return np.bincount(
            self.columns, np.repeat(weights, np.diff(self.offsets)), n_columns
        )


def distinct_features(texts: pa.Array) -> pa.Array:
    """Return the deduplicated feature hashes of each text."""
    chunks = []
    for text_slice in bounded_slices(texts, SLICE_BYTES):
        text_indices, features = _hash_features(texts[text_slice])
        encoded = pa.array(features).dictionary_encode()
        matrix = _build_presence_matrix(
            text_indices, encoded.indices.to_numpy(), text_slice.stop - text_slice.start
        )
        chunks.append(
            pa.ListArray.from_arrays(
                matrix.offsets.astype(np.int32), encoded.dictionary.take(matrix.columns)
            )
        )
    return pa.concat_arrays(chunks)


def lookup_feature_indices(texts: pa.Array, vocabulary: np.ndarray) -> pa.Array:
    """Return the sorted `vocabulary` indices of each text's features."""
    chunks = []
    prefilter = np.zeros(2**PREFILTER_BITS, bool)
    prefilter[vocabulary >> 64 - PREFILTER_BITS] = True
    for text_slice in bounded_slices(texts, SLICE_BYTES):
        text_indices, features = _hash_features(texts[text_slice])
        candidates = np.flatnonzero(prefilter[features >> 64 - PREFILTER_BITS])
        indices = (
            pc.index_in(features[candidates], pa.array(vocabulary))
            .fill_null(-1)
            .to_numpy()
        )
        chunks.append(
            _build_presence_matrix(
                text_indices[candidates[indices >= 0]],
                indices[indices >= 0],
                text_slice.stop - text_slice.start,
            ).to_arrow()
        )
    return pa.concat_arrays(chunks)


def _build_presence_matrix(
    rows: np.ndarray, columns: np.ndarray, n_rows: int
) -> Presence:
    cells = np.sort(rows << 32 | columns)
    cells = cells[np.diff(cells, prepend=-1) > 0]
    return Presence(
        cells & 2**32 - 1, np.searchsorted(cells, np.arange(n_rows + 1) << 32)
    )


def _hash_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of every feature occurrence."""
    words = Words.of(pc.utf8_lower(texts), ALPHANUMERIC_TABLE)
    text_indices, lengths = words.owners(), words.ends - words.starts
    padded = np.append(words.data, np.zeros(8, np.uint8))
    uint64_windows = np.ndarray(len(words.data), "<u8", padded, strides=1)

    n_chunks = (lengths + 7) // 8
    chunk_offsets = 8 * concat_ranges(np.zeros_like(n_chunks), n_chunks)
    n_bytes = np.minimum(np.repeat(lengths, n_chunks) - chunk_offsets, 8)
    chunks = uint64_windows[np.repeat(words.starts, n_chunks) + chunk_offsets] << (
        64 - 8 * n_bytes
    ).astype(np.uint64)
    cumulative_hashes = np.cumsum(
        mix_hashes(
            mix_hashes(chunks) + chunk_offsets.astype(np.uint64) * HASH_MULTIPLIER
        )
    )
    word_hashes = np.diff(
        cumulative_hashes[np.cumsum(n_chunks) - 1], prepend=np.uint64(0)
    )

    prefixes = uint64_windows[words.starts]
    is_bigram = text_indices[1:] == text_indices[:-1]
    feature_groups = [
        (text_indices, word_hashes),
        (text_indices[1:][is_bigram], rolling_hashes(word_hashes, 2)[is_bigram]),
    ]
    feature_groups += [
        (
            text_indices[lengths >= prefix_len],
            mix_hashes(prefixes[lengths >= prefix_len] << 64 - 8 * prefix_len),
        )
        for prefix_len in PREFIX_LENGTHS
    ]
    text_indices, features = map(np.concatenate, zip(*feature_groups))
    return text_indices, features.view(np.int64)
