"""Remove exact and near-duplicate lines across a corpus using MinHash over character shingles.

`line_signatures` assigns the distinct lines to LSH buckets, and `line_components` verifies and clusters
the lines that share a bucket. Only lines that share a bucket with a different line are shuffled as text.
Uses only built-in Spark functions.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.llm.line_components import (
    LineLinker,
    find_bucket_collisions,
    with_component,
)
from halfstar.llm.line_signatures import MinHashConfig, band_buckets
from halfstar.llm.spans import let
from halfstar.llm.sparse_joins import left_join_sparse, prefilter_by_keys
from halfstar.llm.ties import with_rank
from halfstar.sources.scratch import (
    materialize,
    materialize_with,
    prompt_shuffle_cleanup,
    release,
)


def dedup_lines(
    documents: DataFrame, config: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Deduplicate lines, returning `doc_id`, `n_lines`, `n_removed` and the remaining `text` for each input row.

    Texts are split on line feeds. Identical and similar lines form connected components, and only the
    first line of each is kept, ordered by `doc_id` and then by line number. Blank lines are always
    kept, and a line shorter than a shingle matches only exact duplicates. Lines and shingles are
    identified by 64-bit hashes, and similarity is computed over all shingles, regardless of line length.

    A null text has no lines and stays null. A row with a null id is unchanged and does not affect other rows.
    Duplicate rows count as one document and each get the same result. Different texts with the same id are
    separate documents, ordered by their hashes. Other columns are ignored, and empty input produces
    empty output.
    """
    annotated, removed_col = _with_removals(documents.select("doc_id", "text"), config)

    def build_result(lines: Column) -> Column:
        counts = {
            "n_lines": F.array_size(lines),
            "n_removed": F.array_size(removed_col),
        }
        count_cols = [
            F.coalesce(count, F.lit(0)).cast("bigint").alias(name)
            for name, count in counts.items()
        ]
        return F.array(
            F.struct(
                *count_cols, _remaining_text(lines, F.col(removed_col)).alias("text")
            )
        )

    return annotated.select("doc_id", F.inline(let(_lines(), build_result)))


def drop_repeated_lines(
    documents: DataFrame, config: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Deduplicate `text` as in `dedup_lines`, preserving other columns and dropping documents that become blank."""
    annotated, removed_col = _with_removals(documents, config)
    deduped = annotated.withColumn(
        "text", let(_lines(), lambda lines: _remaining_text(lines, F.col(removed_col)))
    )
    return deduped.where(
        F.col(removed_col).isNull() | _is_non_blank(F.col("text"))
    ).drop(removed_col)


def _lines() -> Column:
    return F.split("text", "\n")


def _is_non_blank(text: Column) -> Column:
    return F.ltrim(text, F.lit(string.whitespace)) != ""


def _with_removals(
    documents: DataFrame, config: MinHashConfig
) -> tuple[DataFrame, str]:
    """Add a column of sorted line numbers to remove (null if none). Return the DataFrame and the column name."""
    with prompt_shuffle_cleanup(documents.sparkSession):
        ranked, rank_col = with_rank(documents)
        texts = ranked.select(F.col(rank_col).alias("doc_id"), "text").where(
            "doc_id IS NOT NULL"
        )
        numbered = texts.select(
            "doc_id", F.posexplode(_lines()).alias("number", "line")
        )
        lines = numbered.where(_is_non_blank(F.col("line"))).withColumn(
            "line_id", F.xxhash64("line")
        )
        candidates, roots = _find_duplicate_candidates(lines, config)
        annotated, removed_col = left_join_sparse(
            ranked, F.col(rank_col), _find_lines_to_remove(candidates, roots)
        )
    release(candidates, roots)
    return annotated.drop(rank_col), removed_col


def _find_duplicate_candidates(
    lines: DataFrame, config: MinHashConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the materialized `lines` that may have exact duplicates or share a bucket, and their component roots."""
    banded = materialize(band_buckets(lines, config))
    members, n_members = find_bucket_collisions(banded)
    candidate_ids = (
        banded.where("n_copies > 1 AND band = 0")
        .select("line_id")
        .union(members.select("line_id"))
    )
    candidate_ids, metrics = materialize_with(candidate_ids, n=F.count("*"))
    candidates = materialize(
        prefilter_by_keys(lines, "line_id", candidate_ids, metrics["n"])
    )
    release(banded, candidate_ids)
    texts = prefilter_by_keys(
        candidates.select("line_id", "line"), "line_id", members, n_members
    ).distinct()
    texts, metrics = materialize_with(texts, n=F.count("*"))
    roots = LineLinker(texts, metrics["n"], config).components(members)
    release(members, texts)
    return candidates, roots


def _find_lines_to_remove(candidates: DataFrame, roots: DataFrame) -> DataFrame:
    """Return the `numbers` of the lines that are not first in their component, for each document that has any.

    Exact duplicates are aggregated before any join, so a line that occurs in every document does not cause skew.
    """
    first_occurrences = candidates.groupBy("line_id").agg(
        F.min(F.struct("doc_id", "number")).alias("place")
    )
    canonical = (
        with_component(first_occurrences, roots)
        .groupBy("component")
        .agg(F.min("place").alias("place"))
    )
    kept_lines = canonical.select("place.doc_id", F.col("place.number").alias("kept"))
    by_document = (
        candidates.select("doc_id", "number")
        .unionByName(kept_lines, allowMissingColumns=True)
        .groupBy("doc_id")
    )
    duplicate_numbers = F.sort_array(
        F.array_except(F.collect_set("number"), F.collect_set("kept"))
    )
    return by_document.agg(duplicate_numbers.alias("numbers")).where(
        F.size("numbers") > 0
    )


def _remaining_text(lines: Column, removed: Column) -> Column:
    lower_bounds = F.array_prepend(removed, -1)
    upper_bounds = F.array_append(removed, F.size(lines))
    kept_slices = F.zip_with(
        lower_bounds,
        upper_bounds,
        lambda low, high: F.slice(lines, low + 2, F.greatest(high - low - 1, F.lit(0))),
    )
    return F.when(removed.isNull(), F.col("text")).otherwise(
        F.concat_ws("\n", F.flatten(kept_slices))
    )
