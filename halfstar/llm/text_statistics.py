"""Surface-level text statistics, transformed to be roughly Gaussian on ordinary prose."""

import string

import numpy as np
import pyarrow as pa

from halfstar.llm.words import VERBATIM_TABLE, Words, rolling_hashes

# ASCII character classes, each measured as a fraction of a text's bytes.
CHARACTER_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "stops": ".,;:",
    "exclamations": "!?",
    "symbols": "#$%&*<>\\^_`{|}~[]",
}
STATISTICS = (
    *CHARACTER_CLASSES,
    "short_words",
    "echoed_words",
    "repeated_triples",
    "word_length",
)

SHORT_WORD_BYTES = 3

# Additive smoothing: pseudocounts of plain prose keep short texts from getting extreme ratios by chance.
EXTRA_BYTES = 60
EXTRA_WORDS = 10
EXTRA_SHORT_WORDS = 3


def compute_statistics(texts: pa.Array) -> np.ndarray:
    """Return one row of `STATISTICS` per text: square roots of the ratios, and log mean word length in bytes."""
    words = Words.of(texts, VERBATIM_TABLE)
    text_indices, lengths, (codes, _) = (
        words.owners(),
        words.ends - words.starts,
        words.coded(),
    )
    n_bytes = np.diff(words.text_starts) + EXTRA_BYTES
    n_words = words.counts + EXTRA_WORDS

    def sum_by_text(
        indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(indices, weights, len(texts))

    repeats_previous = (codes[1:] == codes[:-1]) & (
        text_indices[1:] == text_indices[:-1]
    )
    ratios = [
        *(
            _count_bytes(words, characters) / n_bytes
            for characters in CHARACTER_CLASSES.values()
        ),
        (sum_by_text(text_indices[lengths <= SHORT_WORD_BYTES]) + EXTRA_SHORT_WORDS)
        / n_words,
        sum_by_text(text_indices[1:][repeats_previous]) / n_words,
        sum_by_text(_repeated_trigram_text_indices(codes, text_indices, len(texts)))
        / n_words,
    ]
    mean_word_length = (
        sum_by_text(text_indices, lengths) + EXTRA_BYTES - EXTRA_WORDS
    ) / n_words
    return np.column_stack([*np.sqrt(ratios), np.log(mean_word_length)])


def _count_bytes(words: Words, characters: str) -> np.ndarray:
    lookup_table = bytes(chr(code) in characters for code in range(256))
    positions = np.flatnonzero(
        np.frombuffer(words.data.tobytes().translate(lookup_table), bool)
    )
    return np.diff(np.searchsorted(positions, words.text_starts))


def _repeated_trigram_text_indices(
    codes: np.ndarray, text_indices: np.ndarray, n_texts: int
) -> np.ndarray:
    """Return the text index of each word trigram that already occurred earlier in the same text."""
    index_bits = n_texts.bit_length()
    keys = (
        rolling_hashes(codes.astype(np.uint64), 3).view(np.int64)
        >> index_bits
        << index_bits
        | text_indices[2:]
    )
    keys = np.sort(keys[text_indices[2:] == text_indices[:-2]])
    return keys[1:][keys[1:] == keys[:-1]] % 2**index_bits
