"""Splitting batches of texts into words inside tasks, without making a Python object per word.

Both kinds of words end only at ASCII characters, so texts are split as UTF-8 bytes.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = ord(" ")

# Byte translations that turn every separator into a space. The last two also lower-case A-Z.
VERBATIM_TABLE = bytes(
    SPACE if bytes([code]).isspace() else code for code in range(256)
)
LOWER_CASE_TABLE = VERBATIM_TABLE.lower()
ALPHANUMERIC_TABLE = bytes(
    code if code > 127 or bytes([code]).isalnum() else SPACE for code in range(256)
).lower()

# A task works on this much text at a time, or on one text if that is longer.
SLICE_BYTES = 2 * 2**20

# An odd multiplier with well-mixed bits: 2 ** 64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def bounded_slices(texts: pa.Array, n_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Cut a batch into runs of whole texts of about `n_bytes`."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    firsts = np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // n_bytes, prepend=-1))
    return (
        slice(first, last) for first, last in pairwise([*firsts.tolist(), len(texts)])
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where each of some consecutive runs starts, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers of all ranges `[start, start + size)`, one range after another."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Unsigned 64-bit values with their bits stirred, one to one."""
    hashes = (hashes ^ hashes >> 29) * HASH_MULTIPLIER
    return hashes ^ hashes >> 32


def rolling_hashes(values: np.ndarray, length: int) -> np.ndarray:
    """A hash of every run of `length` unsigned 64-bit values, built from those of two shorter runs at each step."""
    covered = 1
    while step := min(covered, length - covered):
        values = mix_hashes(mix_hashes(values[:-step]) + values[step:])
        covered += step
    return values


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The pieces of the bytes `data` between consecutive `offsets`."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


@dataclass(frozen=True)
class Words:
    """The words of several texts, numbered through. A null text has none.

    Text `i` has the bytes from `text_starts[i]` of `data` and the words from `firsts[i]` on.
    """

    data: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    firsts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, translation: bytes) -> "Words":
        """Split `texts` at the bytes that `translation` turns into spaces."""
        empty, space = (pa.scalar(value, pa.large_binary()) for value in (b"", b" "))
        padded = pc.binary_join_element_wise(
            texts.cast(pa.large_binary()).fill_null(empty), empty, space
        )
        text_starts = sizes_to_offsets(pc.binary_length(padded).to_numpy())
        data = np.frombuffer(
            padded.buffers()[2][: text_starts[-1]].to_pybytes().translate(translation),
            np.uint8,
        )
        borders = np.flatnonzero(np.diff(data != SPACE, prepend=False))
        starts = borders[0::2].copy()
        ends = borders[1::2].copy()
        return cls(
            data, text_starts, starts, ends, np.searchsorted(starts, text_starts)
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words of each text."""
        return np.diff(self.firsts)

    def owners(self) -> np.ndarray:
        """The number of each word's text."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def spaced(self) -> tuple[np.ndarray, np.ndarray]:
        """All words with one space after each, and their offsets in those bytes."""
        wanted = self.data != SPACE
        wanted[self.ends] = True
        return self.data[wanted], sizes_to_offsets(self.ends - self.starts + 1)

    def coded(self) -> tuple[np.ndarray, pa.Array]:
        """Each word's place in the vocabulary of these texts, and that vocabulary as bytes."""
        encoded = binary_array(*self.spaced()).dictionary_encode()
        return encoded.indices.to_numpy(), pc.binary_slice(encoded.dictionary, 0, -1)

    def character_spans(
        self, first_words: np.ndarray, end_words: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Where runs of words start and end, in code points from the start of their texts. Ends are exclusive."""
        continuations = np.flatnonzero(self.data >> 6 == 0b10)
        origins = self.text_starts[
            np.searchsorted(self.firsts, first_words, "right") - 1
        ]
        places = np.stack([origins, self.starts[first_words], self.ends[end_words - 1]])
        origins, starts, ends = places - np.searchsorted(continuations, places)
        return starts - origins, ends - origins
