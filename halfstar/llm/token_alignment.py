"""Align the output of two tokenizers and count how often their token ids are linked across a corpus.

This is needed to distil a model into one with a different vocabulary, or to transfer token-level
labels. Alignment runs map-side, and only the counts of id pairs are shuffled.
"""

from collections.abc import Iterable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from halfstar.llm.merge_path import STEPS_PER_SEGMENT, token_groups
from halfstar.llm.sorted_groups import group_bounds
from halfstar.llm.sparse_joins import left_join_sparse, unique_column_name
from halfstar.llm.tokenising import JointEncoder, Tokenizer, TokenBatch
from halfstar.llm.words import bounded_slices, sizes_to_offsets, concat_ranges
from halfstar.sources.scratch import materialize, release

ID_BITS = 21
SLICE_BYTES = 2**20
ROWS_PER_LOOKUP = 1024

# Larger groups have their ids deduplicated before pairing, since a repeated character can make a group any size.
MAX_SMALL_GROUP_SIZE = 16

# Maximum number of pair counts broadcast to every task.
MAX_BROADCAST_PAIRS = 2**21

# Prefix of an id in `groups`: within one side of a group, starting its A side, starting its B side, starting the text.
SEPARATORS = (",", ";", "|", "")

ALIGNED_FIELDS = "n_a bigint, n_b bigint, n_groups bigint, groups string, pairs array<bigint>, n_linked array<bigint>"
SUM_COLUMNS = ("n_links", "n_best", "count_sum")


def align_tokens(
    documents: DataFrame,
    a: Tokenizer,
    b: Tokenizer,
    steps_per_piece: int = STEPS_PER_SEGMENT,
) -> DataFrame:
    """Return `doc_id`, `n_a`, `n_b`, `n_groups`, the `groups` and the linked `pairs` for each input row.

    Both tokenizers encode the full text with a leading space. Tokens are split into groups at shared
    token boundaries, and `groups` serialises their ids as `a1,a2|b1;a3|b2,b3`. Every A token is linked
    to every B token in its group. `pairs` lists the linked ids, packed as `a * 2 ** ID_BITS + b`, in
    ascending order, and `n_linked` holds each pair's link count. `steps_per_piece` does not affect results.

    A text has no tokens if it is null, empty or invalid UTF-8, or if either tokenizer fails to round-trip
    it. Ids may be null or non-unique, duplicate rows are preserved, other columns are ignored, and
    empty input produces empty output.
    """

    def align_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = None
        for batch in batches:
            aligner = aligner or _Aligner(JointEncoder([a, b]), steps_per_piece)
            for row_slice in bounded_slices(batch["text"], SLICE_BYTES):
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][row_slice],
                        **aligner.align(batch["text"][row_slice]),
                    }
                )

    texts = documents.select("doc_id", F.try_validate_utf8("text").alias("text"))
    return texts.mapInArrow(
        align_partition,
        StructType([texts.schema["doc_id"], *StructType.fromDDL(ALIGNED_FIELDS)]),
    )


def count_pairs(aligned: DataFrame) -> DataFrame:
    """Count the `align_tokens` rows that link each `pair` of `a_id` and `b_id`, as `n_documents`.

    `is_best` flags the most frequent pair for each A id, including ties.
    """
    counts = (
        aligned.select(F.explode("pairs").alias("pair"))
        .groupBy("pair")
        .agg(F.count("*").alias("n_documents"))
    )
    id_cols = {
        "a_id": F.shiftright("pair", ID_BITS).cast("int"),
        "b_id": (F.col("pair") % 2**ID_BITS).cast("int"),
    }
    max_count = F.max("n_documents").over(Window.partitionBy("a_id"))
    return counts.withColumns(id_cols).withColumn(
        "is_best", F.col("n_documents") == max_count
    )


def aggregate_link_counts(
    aligned: DataFrame, max_broadcast_pairs: int = MAX_BROADCAST_PAIRS
) -> DataFrame:
    """Replace `pairs` and `n_linked` from `align_tokens` with per-row aggregates based on corpus-wide `count_pairs`.

    `n_links` is the number of links, `n_best` the number whose pair is `is_best`, and `count_sum` the sum
    of their pair counts. Existing columns with these names are overwritten, and all others are preserved.

    Up to `max_broadcast_pairs` of the most frequent pairs are broadcast and looked up map-side. Only the
    rarer pairs, which include no hot keys, go through a join.
    """
    materialized = materialize(aligned.drop(*SUM_COLUMNS))
    counts = materialize(
        count_pairs(materialized).select("pair", "n_documents", "is_best")
    )
    min_count = _min_broadcast_count(counts, max_broadcast_pairs)
    frequent_pairs = (
        counts.where(F.col("n_documents") >= min_count).toArrow().sort_by("pair")
    )
    lookup_arrays = [column.to_numpy() for column in frequent_pairs.columns]

    def add_frequent_pair_sums(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), ROWS_PER_LOOKUP):
                yield _with_link_sums(
                    batch.slice(start, ROWS_PER_LOOKUP), *lookup_arrays
                )

    sums_schema = StructType.fromDDL(
        ", ".join(f"{name} bigint" for name in SUM_COLUMNS)
    )
    with_sums = materialized.mapInArrow(
        add_frequent_pair_sums, StructType([*materialized.schema, *sums_schema])
    )
    if min_count > 1:
        with_sums = _add_rare_pair_sums(
            with_sums, counts.where(F.col("n_documents") < min_count)
        )
        release(materialized)
    release(counts)
    return with_sums.drop("pairs", "n_linked")


class _Aligner:
    def __init__(self, encoder: JointEncoder, steps_per_piece: int):
        if encoder.n_ids > 2**ID_BITS:
            raise ValueError(f"a tokenizer may have at most {2**ID_BITS} ids")
        self._encoder = encoder
        self._steps_per_piece = steps_per_piece
        id_strings = pa.array(np.arange(encoder.n_ids)).cast(pa.string())
        self._numerals = pa.concat_arrays(
            [pc.binary_join_element_wise(sep, id_strings, "") for sep in SEPARATORS]
        )

    def align(self, texts: pa.Array) -> dict:
        """Compute the `ALIGNED_FIELDS` columns. Groups never span texts, so the batch is merged as one sequence."""
        a, b = self._encoder.encode(texts)
        a_groups, b_groups = token_groups(a.ends, b.ends, self._steps_per_piece)
        a_bounds = group_bounds(a_groups)
        b_bounds = group_bounds(b_groups)
        n_groups = np.diff(np.searchsorted(a_bounds, a.firsts))

        merged_ids = np.empty(len(a.ids) + len(b.ids), np.int64)
        merged_ids[np.arange(len(a.ids)) + b_bounds[a_groups]] = a.ids
        merged_ids[np.arange(len(b.ids)) + a_bounds[b_groups + 1]] = b.ids
        separators = np.zeros_like(merged_ids)
        text_bounds = a.firsts + b.firsts
        separators[a_bounds[:-1] + b_bounds[:-1]] = SEPARATORS.index(";")
        separators[a_bounds[1:] + b_bounds[:-1]] = SEPARATORS.index("|")
        separators[text_bounds[:-1][n_groups > 0]] = SEPARATORS.index("")
        id_strings = self._numerals.take(merged_ids + separators * self._encoder.n_ids)

        return {
            "n_a": np.diff(a.firsts),
            "n_b": np.diff(b.firsts),
            "n_groups": n_groups,
            "groups": pc.binary_join(_to_list_array(text_bounds, id_strings), ""),
            **_links(
                _group_members(a, a_groups), _group_members(b, b_groups), n_groups
            ),
        }


def _group_members(
    tokens: TokenBatch, groups: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return token ids, groups and weights, collapsing duplicate ids in large groups into one weighted entry."""
    large_group_tokens = np.flatnonzero(
        np.bincount(groups)[groups] > MAX_SMALL_GROUP_SIZE
    )
    _, first_indices, counts = np.unique(
        groups[large_group_tokens] << ID_BITS | tokens.ids[large_group_tokens],
        True,
        return_counts=True,
    )
    weights = np.ones_like(groups)
    weights[large_group_tokens] = 0
    weights[large_group_tokens[first_indices]] = counts
    return tokens.ids[weights > 0], groups[weights > 0], weights[weights > 0]


def _links(
    a: tuple[np.ndarray, ...], b: tuple[np.ndarray, ...], n_groups: np.ndarray
) -> dict[str, pa.Array]:
    (a_ids, a_groups, a_weights), (b_ids, b_groups, b_weights) = a, b
    b_bounds = group_bounds(b_groups)
    text_indices = np.repeat(np.arange(len(n_groups)), n_groups)
    fanout = np.diff(b_bounds)[a_groups]
    b_indices = concat_ranges(b_bounds[a_groups], fanout)
    keys = (
        np.repeat((text_indices[a_groups] << ID_BITS | a_ids) << ID_BITS, fanout)
        | b_ids[b_indices]
    )
    weights = np.repeat(a_weights, fanout) * b_weights[b_indices]

    sorted_keys = np.sort(keys)
    bounds = group_bounds(sorted_keys)
    distinct_keys = sorted_keys[bounds[:-1]]
    n_linked = np.diff(bounds)
    np.add.at(
        n_linked,
        np.searchsorted(distinct_keys, keys[weights > 1]),
        weights[weights > 1] - 1,
    )
    text_bounds = np.searchsorted(
        distinct_keys, np.arange(len(n_groups) + 1) << 2 * ID_BITS
    )
    return {
        "pairs": _to_list_array(text_bounds, distinct_keys & 4**ID_BITS - 1),
        "n_linked": _to_list_array(text_bounds, n_linked),
    }


def _to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def _min_broadcast_count(counts: DataFrame, max_pairs: int) -> int:
    """Return the smallest power-of-two count threshold that selects at most `max_pairs` pairs."""
    histogram = sorted(
        counts.groupBy(F.length(F.bin("n_documents"))).count().collect(), reverse=True
    )
    running_totals = accumulate(n_pairs for _, n_pairs in histogram)
    return next(
        (
            2**n_bits
            for (n_bits, _), total in zip(histogram, running_totals, strict=True)
            if total > max_pairs
        ),
        1,
    )


def _with_link_sums(
    batch: pa.RecordBatch,
    lookup_pairs: np.ndarray,
    n_documents: np.ndarray,
    is_best: np.ndarray,
) -> pa.RecordBatch:
    """Add partial `SUM_COLUMNS` from the sorted `lookup_pairs`, leaving only unmatched pairs in the list columns."""
    pairs, n_linked = (
        batch[name].flatten().to_numpy() for name in ("pairs", "n_linked")
    )
    offsets = sizes_to_offsets(batch["pairs"].value_lengths().to_numpy())
    indices = np.searchsorted(lookup_pairs, pairs)
    is_matched = indices < len(lookup_pairs)
    is_matched[is_matched] = lookup_pairs[indices[is_matched]] == pairs[is_matched]
    matched_offsets = sizes_to_offsets(is_matched)[offsets]
    indices = indices[is_matched]
    weights = n_linked[is_matched]
    updated_columns = {
        "pairs": _to_list_array(offsets - matched_offsets, pairs[~is_matched]),
        "n_linked": _to_list_array(offsets - matched_offsets, n_linked[~is_matched]),
        "n_links": np.diff(sizes_to_offsets(n_linked)[offsets]),
        "n_best": np.diff(
            sizes_to_offsets(weights * is_best[indices])[matched_offsets]
        ),
        "count_sum": np.diff(
            sizes_to_offsets(weights * n_documents[indices])[matched_offsets]
        ),
    }
    return pa.record_batch(
        dict(zip(batch.column_names, batch.columns, strict=True)) | updated_columns
    )


def _add_rare_pair_sums(partial_sums: DataFrame, counts: DataFrame) -> DataFrame:
    row_id_col = unique_column_name(partial_sums, "number")
    with_row_ids = materialize(
        partial_sums.withColumn(row_id_col, F.monotonically_increasing_id())
    )
    links = with_row_ids.select(
        row_id_col, F.inline(F.arrays_zip("pairs", "n_linked"))
    ).toDF("number", "pair", "n_linked")
    factors = {
        "n_best": F.col("is_best").cast("int"),
        "count_sum": F.col("n_documents"),
    }
    sums = F.struct(
        *(
            F.sum(F.col("n_linked") * factor).alias(name)
            for name, factor in factors.items()
        )
    )
    joined, rare_sums_col = left_join_sparse(
        with_row_ids.drop("pairs", "n_linked"),
        F.col(row_id_col),
        links.join(counts, "pair").groupBy("number").agg(sums),
    )
    totals = {
        name: F.col(name) + F.coalesce(F.col(rare_sums_col)[name], F.lit(0))
        for name in factors
    }
    return joined.withColumns(totals).drop(row_id_col, rare_sums_col)
