"""Batch-encode texts with pretrained tokenizers and track the bytes that each token represents.

Tokenizers are serialised to tasks as their file contents, so executors do not need a local copy.
"""

import os
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers

from halfstar.llm.words import SPACE, binary_array, sizes_to_offsets

SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"

# Bytes that map to themselves in a byte-level vocabulary. The rest map to consecutive code points from U+0100.
PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))

# A text can be split before a space that follows a non-space and precedes a byte that cannot start any whitespace.
NON_WHITESPACE_PATTERN = rb"[^\x00-\x20\xC2\xE1-\xE3]"
CROSS_BOUNDARY_PATTERN = re.compile(rb"[^ ] (%s|\Z)" % NON_WHITESPACE_PATTERN)
IS_WORD_START_BYTE = np.array(
    [bool(re.match(NON_WHITESPACE_PATTERN, bytes([code]))) for code in range(256)]
)

# Size limit of the per-task token cache, in bytes of distinct words, and the batch size of each tokenizer call.
MEMORY_BYTES = 8 * 2**20
WORDS_PER_CALL = 2048


class Codec(NamedTuple):
    """The bytes of each token id, and an encode function whose input texts must start with a space."""

    spellings: list[bytes]
    encode: Callable[[list[str]], list[list[int]]]


@dataclass(frozen=True)
class ByteLevelBpe:
    """A byte-level tokenizer in the `tokenizers` JSON format. Special tokens are encoded as plain text."""

    contents: bytes = field(repr=False)

    def load(self) -> Codec:
        """Load the tokenizer in the current process."""
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = tokenizers.Tokenizer.from_buffer(self.contents)
        tokenizer.encode_special_tokens = True
        unicode_to_byte = dict(
            enumerate(sorted(set(range(256)) - set(PRINTABLE_BYTES)), start=0x100)
        )
        tokens = (
            tokenizer.id_to_token(token_id) or ""
            for token_id in range(tokenizer.get_vocab_size())
        )
        return Codec(
            [
                token.translate(unicode_to_byte).encode("latin-1", "replace")
                for token in tokens
            ],
            lambda texts: [
                encoding.ids
                for encoding in tokenizer.encode_batch_fast(
                    texts, add_special_tokens=False
                )
            ],
        )


@dataclass(frozen=True)
class SentencePieceModel:
    """A SentencePiece model that adds its own leading space to every text."""

    contents: bytes = field(repr=False)

    def load(self) -> Codec:
        """Load the tokenizer in the current process."""
        model = sentencepiece.SentencePieceProcessor(model_proto=self.contents)
        ids = list(range(len(model)))
        token_bytes = [
            (
                bytes.fromhex(piece[3:5])
                if is_byte
                else piece.replace(SPACE_MARKER, " ").encode()
            )
            for piece, is_byte in zip(
                model.id_to_piece(ids), model.is_byte(ids), strict=True
            )
        ]
        return Codec(
            token_bytes,
            lambda texts: model.encode([text[1:] for text in texts], num_threads=1),
        )


Tokenizer = ByteLevelBpe | SentencePieceModel


def read_tokenizer(path: str | Path) -> Tokenizer:
    """Read a local file as a byte-level tokenizer if it ends in `.json`, otherwise as a SentencePiece model."""
    return (ByteLevelBpe if Path(path).suffix == ".json" else SentencePieceModel)(
        Path(path).read_bytes()
    )


class TokenBatch(NamedTuple):
    """The concatenated tokens of a batch of texts. The tokens of text `i` start at index `firsts[i]`.

    `ends` holds each token's cumulative end offset in bytes.
    """

    ids: np.ndarray
    ends: np.ndarray
    firsts: np.ndarray


class JointEncoder:
    """Encodes each text, prefixed with a space, with multiple tokenizers.

    A text has no tokens if it is null or empty, or if any tokenizer fails to round-trip it byte for
    byte. If no token crosses a word boundary, each distinct word is encoded once and cached.
    """

    def __init__(self, tokenizer_specs: Sequence[Tokenizer]):
        self._codecs = [tokenizer.load() for tokenizer in tokenizer_specs]
        self._spellings = [
            pa.array(codec.spellings, pa.large_binary()) for codec in self._codecs
        ]
        self._by_words = not any(
            CROSS_BOUNDARY_PATTERN.search(token)
            for codec in self._codecs
            for token in codec.spellings
        )
        self._known = self._encoded(pa.array([], pa.large_binary()))
        self.n_ids = max(map(len, self._spellings))

    def encode(self, texts: pa.Array) -> list[TokenBatch]:
        """Encode `texts` and return one `TokenBatch` per tokenizer."""
        words, text_indices = self._words(texts)
        dict_array = words.dictionary_encode()
        encoded = self._recalled(dict_array.dictionary).take(dict_array.indices)
        is_valid = pc.binary_length(texts).fill_null(0).to_numpy() > 0
        is_valid[
            text_indices[~encoded["is_faithful"].to_numpy(zero_copy_only=False)]
        ] = False
        encoded, text_indices = (
            encoded.filter(is_valid[text_indices]),
            text_indices[is_valid[text_indices]],
        )
        word_offsets = np.searchsorted(text_indices, np.arange(len(texts) + 1))
        results = []
        for i, token_bytes in enumerate(self._spellings):
            ids, counts = (
                array.to_numpy()
                for array in (encoded[i].flatten(), encoded[i].value_lengths())
            )
            ends = np.cumsum(pc.binary_length(token_bytes).to_numpy()[ids])
            results.append(
                TokenBatch(
                    ids.astype(np.int64), ends, sizes_to_offsets(counts)[word_offsets]
                )
            )
        return results

    def _words(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts into space-prefixed segments that encode independently; also return their text indices."""
        empty, space = (pa.scalar(value, pa.large_binary()) for value in (b"", b" "))
        prefixed = pc.binary_join_element_wise(
            empty, texts.cast(pa.large_binary()).fill_null(empty), space
        )
        text_starts = sizes_to_offsets(pc.binary_length(prefixed).to_numpy())
        data = np.frombuffer(prefixed.buffers()[2], np.uint8, text_starts[-1])
        is_start = np.zeros(len(data) + 1, bool)
        if self._by_words:
            is_start[1:-2] = (
                (data[:-2] != SPACE)
                & (data[1:-1] == SPACE)
                & IS_WORD_START_BYTE[data[2:]]
            )
        is_start[text_starts] = True
        starts = np.flatnonzero(is_start)
        n_words = np.diff(np.searchsorted(starts, text_starts))
        return binary_array(data, starts), np.repeat(np.arange(len(texts)), n_words)

    def _recalled(self, words: pa.Array) -> pa.RecordBatch:
        if self._known["word"].nbytes > MEMORY_BYTES:
            # The earliest cached words tend to be the most frequent, so evict the newer half.
            self._known = self._known[: len(self._known) // 2]
        cache_indices = (
            pc.index_in(words, self._known["word"]).fill_null(-1).to_numpy().copy()
        )
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._known) + np.arange(len(misses))
        self._known = pa.concat_batches(
            [self._known, self._encoded(words.take(misses))]
        )
        return self._known.drop_columns("word").take(cache_indices)

    def _encoded(self, words: pa.Array) -> pa.RecordBatch:
        """Return one id column per tokenizer, `is_faithful` (whether they all round-trip the word) and `word`."""
        texts = words.cast(pa.large_string()).to_pylist()
        columns = {}
        is_lossless = np.ones(len(words), bool)
        for i, (codec, token_bytes) in enumerate(
            zip(self._codecs, self._spellings, strict=True)
        ):
            batches = (
                codec.encode(texts[start : start + WORDS_PER_CALL])
                for start in range(0, len(texts), WORDS_PER_CALL)
            )
            ids = columns[f"ids_{i}"] = pa.array(
                [word_ids for batch in batches for word_ids in batch],
                pa.list_(pa.int32()),
            )
            decoded_tokens = pa.ListArray.from_arrays(
                ids.offsets, token_bytes.take(ids.values)
            )
            decoded_words = pc.binary_join(
                decoded_tokens, pa.scalar(b"", pa.large_binary())
            )
            is_lossless &= pc.equal(decoded_words, words).to_numpy(zero_copy_only=False)
        return pa.record_batch({**columns, "is_faithful": is_lossless, "word": words})
