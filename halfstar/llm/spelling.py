"""Group spelling variants in a corpus by mapping each rare word to a frequent word at edit distance 1.

A single index would make every search linear in the vocabulary size. Instead, this uses blocking: two
neighbouring words are identical except around their first difference. The range of positions is bisected,
and a word is assigned to one cell per half, keyed by its characters outside that half. Oversized cells are
bisected again. Each neighbour pair belongs to exactly one cell, where a `PositionIndex` counts it without
enumerating pairs.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.llm.components import find_tree_roots, with_root
from halfstar.llm.position_index import PositionIndex
from halfstar.llm.sorted_groups import group_bounds, rebatch_by_group
from halfstar.operators.joins import lookup
from halfstar.session import estimate_num_partitions
from halfstar.sources.scratch import materialize, materialize_with, release

LATIN_WORD_PATTERN = r"[A-Za-zÀ-ÿ]+"

WORDS_PER_TASK = 25_000
NEIGHBOUR_SCHEMA = "word string, n bigint, n_near bigint, near string, near_n bigint"


@dataclass(frozen=True)
class SpellingConfig:
    """Thresholds for grouping spellings. A word needs at least `min_length` code points and `min_count` occurrences.

    Its preferred form must be at least `dominance` times as frequent. Cells with more than `cell_size`
    words are bisected, which affects only performance.
    """

    min_length: int = 5
    min_count: int = 3
    dominance: float = 2
    cell_size: int = 1024

    def __post_init__(self):
        if self.dominance <= 1 or min(self.min_length, self.min_count) < 1:
            raise ValueError(
                "dominance must be above 1, and min_length and min_count at least 1"
            )


def extract_words(documents: DataFrame, pattern: str = LATIN_WORD_PATTERN) -> DataFrame:
    """Return a `doc_id` and `word` row for each match of `pattern` in the full text, with A-Z lowercased.

    Null and empty texts produce no rows. Duplicate rows and null ids are included, and other columns are ignored.
    """
    matches_df = documents.select(
        "doc_id",
        F.explode(F.regexp_extract_all("text", F.lit(pattern), 0)).alias("run"),
    )
    is_ascii = F.length("run") == F.octet_length("run")
    word = F.when(is_ascii, F.lower("run")).otherwise(
        F.translate("run", ascii_uppercase, ascii_lowercase)
    )
    return matches_df.select("doc_id", word.alias("word"))


def group_spellings(
    occurrences_df: DataFrame, config: SpellingConfig = SpellingConfig()
) -> DataFrame:
    """Return one row per distinct `word`, with its `form`, `root`, count `n`, `n_near` and `form_n`.

    Two words are neighbours if they differ by one inserted, deleted or substituted code point.
    `form` is the most frequent neighbour, with ties broken by code point order, or null if it is below the
    `dominance` threshold. `root` is the last form in the chain, or the word itself if it has no form.

    Null, short and rare words are excluded from both the output and the neighbour search. Words may be any
    length, duplicate rows all count, other columns are ignored, and empty input produces empty output.
    """
    counts_df = occurrences_df.groupBy("word").agg(
        F.count_if(F.length("word") >= config.min_length).alias("n")
    )
    vocabulary_df, stats = materialize_with(
        counts_df.where(F.col("n") >= config.min_count), n=F.count("*")
    )
    entries_df, materialized_dfs = assign_cells(vocabulary_df, config.cell_size)
    partitioned_df = entries_df.repartition(
        estimate_num_partitions(entries_df.sparkSession, stats["n"], WORDS_PER_TASK),
        "cell",
    )
    neighbours_df = partitioned_df.sortWithinPartitions(
        "shorter", "cell", F.desc("n"), "word"
    ).mapInArrow(_find_neighbours, NEIGHBOUR_SCHEMA)

    top_neighbour = F.min(F.struct(F.coalesce(-F.col("near_n"), F.lit(0)), "near"))[
        "near"
    ]
    is_dominant = F.max("near_n") >= F.col("n") * config.dominance
    forms_df = (
        neighbours_df.unionByName(vocabulary_df, allowMissingColumns=True)
        .groupBy("word", "n")
        .agg(
            F.coalesce(F.sum("n_near"), F.lit(0)).alias("n_near"),
            F.when(is_dominant, top_neighbour).alias("form"),
            F.when(is_dominant, F.max("near_n")).alias("form_n"),
        )
    )
    forms_df, stats = materialize_with(forms_df, n=F.count("form"))
    release(vocabulary_df, *materialized_dfs)
    roots_df = find_tree_roots(forms_df.select("word", "form").dropna(), stats["n"])
    return with_root(forms_df, "word", roots_df, "root").select(
        "word", "form", "root", "n", "n_near", "form_n"
    )


def assign_cells(
    vocabulary_df: DataFrame, cell_size: int
) -> tuple[DataFrame, list[DataFrame]]:
    """Return one row per word and assigned `cell`, along with the materialized DataFrames the result depends on.

    A cell covers the pairs whose shorter word has length `shorter` and whose first difference is in
    [`low`, `high`). A single-position cell cannot be bisected, but its size is bounded by the alphabet.
    """
    length = F.length("word")
    is_splittable = F.col("high") - F.col("low") > 1
    pending_df = vocabulary_df.withColumn(
        "shorter", F.explode(F.array(length, length - 1))
    ).where("shorter > 0")
    pending_df = pending_df.withColumns({"low": F.lit(0), "high": F.col("shorter") + 1})
    final_dfs = []
    materialized_dfs = []
    while True:
        entries_df = _bisect_cells(pending_df)
        sizes_df = entries_df.where(is_splittable).groupBy("cell").count()
        oversized_df, stats = materialize_with(
            sizes_df.where(F.col("count") > cell_size), n=F.count("*")
        )
        if not stats["n"]:
            return reduce(DataFrame.union, final_dfs, entries_df), [
                *materialized_dfs,
                oversized_df,
            ]
        flagged_df = lookup(entries_df, "cell", oversized_df)
        final_dfs.append(flagged_df.where("count IS NULL").drop("count"))
        pending_df = materialize(flagged_df.where("count IS NOT NULL"))
        materialized_dfs += [oversized_df, pending_df]


def _bisect_cells(entries_df: DataFrame) -> DataFrame:
    midpoint = F.shiftright(F.col("low") + F.col("high"), 1)
    halves = F.array(
        F.struct("low", midpoint.alias("high")), F.struct(midpoint.alias("low"), "high")
    )
    prefix_and_suffix = F.left("word", "low"), F.right(
        "word", F.col("shorter") - F.col("high")
    )
    bisected_df = entries_df.select("word", "n", "shorter", F.inline(halves))
    return bisected_df.withColumn(
        "cell", F.xxhash64("shorter", "low", "high", *prefix_and_suffix)
    )


def _find_neighbours(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the neighbour count and top neighbour of each entry with any in its cell, using one index per length."""
    for cells in rebatch_by_group(batches, "cell"):
        sizes = np.diff(group_bounds(cells["cell"].to_numpy()))
        multi_word_cells = cells.filter(np.repeat(sizes > 1, sizes))
        for start, end in pairwise(
            group_bounds(multi_word_cells["shorter"].to_numpy()).tolist()
        ):
            yield _find_neighbours_in_cells(multi_word_cells[start:end])


def _find_neighbours_in_cells(cells: pa.RecordBatch) -> pa.RecordBatch:
    bounds = group_bounds(cells["cell"].to_numpy())
    starts, ends = (
        np.repeat(offsets, np.diff(bounds)) for offsets in (bounds[:-1], bounds[1:])
    )
    index = PositionIndex(cells["word"].to_pylist())
    shorter_length = cells["shorter"][0].as_py()
    n_near, first_neighbours = index.neighbours(
        np.arange(len(cells)), starts, ends, cells["high"].to_numpy(), shorter_length
    )
    matched = np.flatnonzero(n_near)
    words = cells.take(matched)
    neighbours = cells.take(first_neighbours[matched])
    return pa.record_batch(
        {
            "word": words["word"],
            "n": words["n"],
            "n_near": n_near[matched],
            "near": neighbours["word"],
            "near_n": neighbours["n"],
        }
    )
