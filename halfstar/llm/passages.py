"""Read and remove passages identified by a `doc_id` and a zero-based word range [`start`, `end`).

Words are delimited by ASCII whitespace. A null text has no words.
"""

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.llm.sparse_joins import prefilter_by_keys
from halfstar.llm.words import (
    VERBATIM_TABLE,
    Words,
    binary_array,
    bounded_slices,
    sizes_to_offsets,
    concat_ranges,
)
from halfstar.sources.scratch import materialize_with

# Takes the words of a batch of texts and the passages' start and end indices into them; returns one value per passage.
PassageReader = Callable[[Words, np.ndarray, np.ndarray], pa.Array]


def read_passages(
    spans: DataFrame,
    texts: DataFrame,
    output_col: str,
    data_type: str,
    reader: PassageReader,
) -> DataFrame:
    """Add the result of `reader` for each span as `output_col`, with one row per matching row of `texts`.

    Each document is shuffled and tokenized once, regardless of its span count. Nearly all documents
    without spans are filtered out before the join.
    """
    spans_by_doc = spans.groupBy("doc_id").agg(
        F.collect_list(F.struct(*spans.columns)).alias("spans")
    )
    spans_by_doc, metrics = materialize_with(spans_by_doc, n=F.count("*"))

    @F.arrow_udf(f"array<{data_type}>")
    def read_spans(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
        chunks = _locate_spans(texts, starts, ends)
        return pa.concat_arrays(
            [
                pa.ListArray.from_arrays(sizes_to_offsets(counts), reader(*args))
                for counts, *args in chunks
            ]
        )

    joined = prefilter_by_keys(texts, "doc_id", spans_by_doc, metrics["n"]).join(
        spans_by_doc, "doc_id"
    )
    with_values = joined.select(
        "spans", read_spans("text", "spans.start", "spans.end").alias(output_col)
    )
    return with_values.select(F.inline_outer(F.arrays_zip("spans", output_col))).select(
        "spans.*", output_col
    )


def with_digests(spans: DataFrame, texts: DataFrame) -> DataFrame:
    """Add the SHA-256 `digest` of each span's words."""

    def compute_digests(words: Words, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        data, offsets = words.spaced()
        passages = map(slice, offsets[starts].tolist(), offsets[ends].tolist())
        return pa.array(
            [hashlib.sha256(data[passage]).digest() for passage in passages],
            pa.binary(),
        )

    return read_passages(spans, texts, "digest", "binary", compute_digests)


def remove_passages(text: Column, spans: Column) -> Column:
    """Remove `spans` from a text and return a struct of `n_words`, `n_kept` and the space-joined remaining `text`."""

    def join_kept_words(words: Words, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        is_kept = np.ones(len(words.starts), bool)
        is_kept[concat_ranges(starts, ends - starts)] = False
        kept_words = binary_array(*words.spaced()).filter(is_kept)
        offsets = sizes_to_offsets(is_kept)[words.firsts]
        joined = pc.binary_join(
            pa.LargeListArray.from_arrays(offsets, kept_words),
            pa.scalar(b"", pa.large_binary()),
        )
        texts = pc.binary_slice(joined, 0, -1).cast(pa.binary()).view(pa.string())
        return pa.StructArray.from_arrays(
            [words.counts, np.diff(offsets), texts], ["n_words", "n_kept", "text"]
        )

    @F.arrow_udf("struct<n_words:bigint,n_kept:bigint,text:string>")
    def remove_spans(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [join_kept_words(*args) for _, *args in _locate_spans(texts, starts, ends)]
        )

    return remove_spans(text, spans["start"], spans["end"])


def _locate_spans(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> Iterator[tuple]:
    """For each chunk of a batch, yield the span count per text, the words, and the spans' start and end word indices."""
    for chunk in bounded_slices(texts):
        words = Words.of(texts[chunk], VERBATIM_TABLE)
        counts = starts[chunk].value_lengths().to_numpy()
        offsets = np.repeat(words.firsts[:-1], counts)
        yield counts, words, offsets + starts[
            chunk
        ].flatten().to_numpy(), offsets + ends[chunk].flatten().to_numpy()
