"""Detect benchmark contamination in training texts, using one FM-index per shard of texts.

Each shard is indexed in the task that reads it, so the corpus is never shuffled.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.llm.fm_index import FMIndex
from halfstar.llm.spans import replace_spans
from halfstar.llm.sparse_joins import left_join_sparse, unique_column_name
from halfstar.llm.words import (
    ALPHANUMERIC_TABLE,
    SLICE_BYTES,
    Words,
    bounded_slices,
    sizes_to_offsets,
    concat_ranges,
)

SPANS_TYPE = "array<struct<start:int,end:int,first_word:int,end_word:int>>"
HITS_TYPE = f"struct<n_words:bigint,spans:{SPANS_TYPE},items:array<string>>"

# The index reserves symbol 0 for end of shard and 1 for end of text. Word codes start at 2.
END_OF_TEXT = 1


@dataclass(frozen=True)
class ContaminationConfig:
    """Thresholds and batch sizes for contamination detection.

    A text is contaminated if at least 1 / `one_in` of its words lie in an n-gram of `window` words
    shared with a benchmark item.

    The benchmark is broadcast in blocks of about `block_bytes`, with one pass over the corpus per block.
    Each index covers about `shard_bytes` of whole texts. Neither size affects the results.
    """

    window: int = 13
    one_in: int = 20
    block_bytes: int = 16 * 2**20
    shard_bytes: int = SLICE_BYTES


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_hit`, `items`, `contaminated`, `spans` and `text` for each row of `documents`.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. An item
    shorter than the window is matched as a single n-gram. `items` holds the sorted string ids of the
    items with an n-gram in the text. `spans` holds the merged ranges of matched words, as both code
    point and word offsets, and `text` is the input with those spans removed.

    Null and empty texts have no words in either table, and texts are never truncated. Items with a
    null id still match but are not listed, and items that share an id are listed once. Duplicate
    documents each get a row, ids may be null or non-unique, and other columns are ignored.
    Empty `documents` produces empty output, and an empty benchmark matches nothing.
    """
    annotated, hits_col = _with_hits(
        documents.select("doc_id", "text"), benchmark, config
    )
    hits = F.col(hits_col)
    return annotated.select(
        "doc_id",
        hits["n_words"].alias("n_words"),
        _count_hit_words(hits).alias("n_hit"),
        hits["items"].alias("items"),
        _is_contaminated(hits, config).alias("contaminated"),
        hits["spans"].alias("spans"),
        replace_spans(F.col("text"), hits["spans"], lambda _: F.lit("")).alias("text"),
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Drop the rows of `documents` that `find_contamination` flags as contaminated, leaving all columns unchanged."""
    annotated, hits_col = _with_hits(documents, benchmark, config)
    return annotated.where(~_is_contaminated(F.col(hits_col), config)).drop(hits_col)


def _count_hit_words(hits: Column) -> Column:
    span_lengths = F.transform(
        hits["spans"], lambda span: span["end_word"] - span["first_word"]
    )
    return F.aggregate(span_lengths, F.lit(0).cast("bigint"), lambda acc, x: acc + x)


def _is_contaminated(hits: Column, config: ContaminationConfig) -> Column:
    return _count_hit_words(hits) * config.one_in >= F.greatest(
        hits["n_words"], F.lit(1)
    )


def _with_hits(
    documents: DataFrame, benchmark: DataFrame, config: ContaminationConfig
) -> tuple[DataFrame, str]:
    """Add a struct column of hits accumulated over all benchmark blocks. Return the DataFrame and the column name."""
    items = (
        benchmark.where("text IS NOT NULL")
        .select(F.col("item_id").cast("string"), "text")
        .distinct()
    )
    n_bytes = items.agg(F.sum(F.octet_length("text"))).first()[0] or 1
    n_blocks = math.ceil(n_bytes / config.block_bytes)
    row_key = F.xxhash64("doc_id", "text")
    hits_col = unique_column_name(documents, "hits")
    annotated = documents.withColumn(hits_col, F.lit(None).cast(HITS_TYPE))
    for block_index in range(n_blocks):
        if block_index:
            matched = annotated.where(F.size(F.col(hits_col)["spans"]) > 0).select(
                row_key.alias("row_key"), hits_col
            )
            annotated, hits_col = left_join_sparse(
                documents, row_key, matched.dropDuplicates(["row_key"])
            )
        block = items.where(
            F.pmod(F.xxhash64("item_id", "text"), n_blocks) == block_index
        )
        previous_hits = F.col(hits_col)
        hits = _make_block_search_udf(block, config)(
            "text", F.coalesce(previous_hits["spans"], F.array().cast(SPANS_TYPE))
        )
        item_ids = F.array_union(
            F.array_compact(hits["items"]),
            F.coalesce(previous_hits["items"], F.array()),
        )
        annotated = annotated.withColumn(
            hits_col, hits.withField("items", F.sort_array(item_ids))
        )
    return annotated, hits_col


def _make_block_search_udf(block: DataFrame, config: ContaminationConfig):
    """Build a UDF that takes a text and its existing spans and searches for the n-grams of one benchmark block."""
    items = block.toArrow()
    words = Words.of(items["text"].combine_chunks(), ALPHANUMERIC_TABLE)
    encoded_items = (
        *words.coded(),
        words.counts,
        items["item_id"].combine_chunks().cast(pa.string()),
    )
    broadcast_items = block.sparkSession.sparkContext.broadcast(encoded_items)

    @F.arrow_udf(HITS_TYPE)
    def search(texts: pa.Array, spans: pa.Array) -> pa.Array:
        shards = bounded_slices(texts, config.shard_bytes)
        return pa.concat_arrays(
            [
                _search_shard(
                    texts[shard], spans[shard], broadcast_items.value, config.window
                )
                for shard in shards
            ]
        )

    return search


def _search_shard(
    texts: pa.Array, previous_spans: pa.Array, encoded_items: tuple, window: int
) -> pa.Array:
    item_codes, item_vocabulary, item_sizes, item_ids = encoded_items
    words = Words.of(texts, ALPHANUMERIC_TABLE)
    codes, vocabulary = words.coded()
    index = FMIndex(np.insert(codes + END_OF_TEXT + 1, words.firsts[1:], END_OF_TEXT))

    symbols = (
        pc.index_in(item_vocabulary, vocabulary).fill_null(-1).to_numpy()[item_codes]
        + END_OF_TEXT
        + 1
    )
    item_indices, starts, lengths = _candidate_windows(symbols, item_sizes, window)
    low, high = index.search(symbols, starts, lengths)
    is_match = low < high
    # Identical n-grams have the same index range, so deduplicate to locate each once however many items share it.
    match_ranges = np.stack([low, high - low, lengths])[:, is_match]
    (low, n_rows, lengths), match_to_ngram = np.unique(
        match_ranges, axis=1, return_inverse=True
    )
    positions = index.locate(concat_ranges(low, n_rows))
    ngram_indices = np.repeat(np.arange(len(low)), n_rows)
    text_indices = (
        np.searchsorted(words.firsts + np.arange(len(words.firsts)), positions, "right")
        - 1
    )

    text_ngrams = (
        pa.table({"text": text_indices, "phrase": ngram_indices})
        .group_by(["text", "phrase"], use_threads=False)
        .aggregate([])
    )
    text_items = text_ngrams.join(
        pa.table({"phrase": match_to_ngram.ravel(), "item": item_indices[is_match]}),
        "phrase",
        use_threads=False,
    )
    text_items = (
        text_items.group_by(["text", "item"], use_threads=False)
        .aggregate([])
        .sort_by("text")
    )
    items = _group_by_text(
        text_items["text"].to_numpy(),
        item_ids.take(text_items["item"].to_numpy()),
        len(texts),
    )
    spans = _merge_spans(
        words,
        positions - text_indices,
        positions - text_indices + lengths[ngram_indices],
        previous_spans,
    )
    return pa.StructArray.from_arrays(
        [pa.array(words.counts), spans, items], ["n_words", "spans", "items"]
    )


def _candidate_windows(
    symbols: np.ndarray, item_sizes: np.ndarray, window: int
) -> np.ndarray:
    """Return the item index, start and length of each n-gram whose words are all in the shard's vocabulary."""
    n_windows = np.where(item_sizes > 0, np.maximum(item_sizes - window + 1, 1), 0)
    item_indices = np.repeat(np.arange(len(item_sizes)), n_windows)
    starts = concat_ranges(sizes_to_offsets(item_sizes)[:-1], n_windows)
    lengths = np.minimum(item_sizes, window)[item_indices]
    cumulative_unknown = sizes_to_offsets(symbols == END_OF_TEXT)
    is_candidate = cumulative_unknown[starts] == cumulative_unknown[starts + lengths]
    return np.stack(
        [item_indices[is_candidate], starts[is_candidate], lengths[is_candidate]]
    )


def _merge_spans(
    words: Words, starts: np.ndarray, ends: np.ndarray, previous_spans: pa.Array
) -> pa.Array:
    """Merge each text's `previous_spans` with new word ranges, given as shard-wide word offsets."""
    text_offsets = np.repeat(
        words.firsts[:-1], previous_spans.value_lengths().to_numpy()
    )
    starts = np.sort(
        np.concatenate(
            [
                starts,
                text_offsets + previous_spans.flatten().field("first_word").to_numpy(),
            ]
        )
    )
    ends = np.sort(
        np.concatenate(
            [ends, text_offsets + previous_spans.flatten().field("end_word").to_numpy()]
        )
    )
    text_indices = np.searchsorted(words.firsts, starts, "right") - 1
    is_span_start = np.ones(len(starts), bool)
    is_span_start[1:] = (starts[1:] > ends[:-1]) | (
        text_indices[1:] != text_indices[:-1]
    )
    text_indices = text_indices[is_span_start]
    starts = starts[is_span_start]
    ends = ends[np.roll(is_span_start, -1)]
    fields = (
        *words.character_spans(starts, ends),
        starts - words.firsts[text_indices],
        ends - words.firsts[text_indices],
    )
    spans = pa.StructArray.from_arrays(
        [field.astype(np.int32) for field in fields],
        ["start", "end", "first_word", "end_word"],
    )
    return _group_by_text(text_indices, spans, len(previous_spans))


def _group_by_text(
    text_indices: np.ndarray, values: pa.Array, n_texts: int
) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.searchsorted(text_indices, np.arange(n_texts + 1)).astype(np.int32), values
    )
