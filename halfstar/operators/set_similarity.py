"""Exact set similarity join with prefix filtering, to find users who rated largely the same movies.

Each set is sorted from its rarest movie to its most popular. If two sets must share o movies, the
first quarter of those is followed by at least three quarters of o in both lists. So only the prefixes
of the lists are joined, which keeps the most popular movies out of the join, and few candidate
pairs that share so many rare movies fail the final verification (Wang et al., 2012).

Ratings are partitioned by movie to compute popularity, then by user to build the sorted sets. Prefixes are
partitioned by movie to generate pairs, and pairs by user to count matches. All of these use the packed shuffle.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.operators.joins import lookup
from halfstar.operators.parcels import (
    PACKED_BUCKET_SCHEMA,
    Buckets,
    chunk_by_row_count,
    hash_integers,
    ids,
    map_buckets,
    pack_rows,
    packed,
)
from halfstar.sources.scratch import materialize, materialize_with, release

# Limits the users per tile when a movie's users are compared in cells (one per pair of tiles), and the
# movies of one candidate pair that a single task verifies.
TILE_SIZE = 2_000

# Number of pairs a task compares at once, and number of matches it buffers before packing them.
PAIRS_PER_SLICE = 200_000
MATCHES_PER_CHUNK = 3_000_000

PAIR_COLUMNS = ["user_a", "user_b", "size_a", "size_b"]


def find_similar_user_pairs(
    ratings: DataFrame,
    min_jaccard: Fraction = Fraction(1, 2),
    min_size: int = 10,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return `(user_a, user_b, n_common, jaccard)` with `user_a < user_b`, for users with at least `min_size` movies."""
    user_movies_df = ratings.select(
        F.col("user_id").cast("bigint"), F.col("movie_id").cast("bigint")
    ).dropna(subset="user_id")
    user_buckets = Buckets.of(user_movies_df, "user_id")
    hot_user_sizes = dict(
        user_movies_df.where(F.col("user_id").isin(*user_buckets.hot))
        .distinct()
        .groupBy("user_id")
        .count()
        .collect()
    )
    user_sets_df = user_buckets.gathered(
        _build_user_sets(user_movies_df, user_buckets)
    ).persist()
    try:
        prefixes_df = materialize(
            _prefixes(user_sets_df, hot_user_sizes, min_jaccard, min_size)
        )
        candidates_df = _generate_candidate_pairs(prefixes_df, min_jaccard, tile_size)
        release(prefixes_df)
        overlaps_df = _count_common_movies(
            candidates_df,
            _get_candidate_sets(candidates_df, user_sets_df, user_buckets),
            tile_size,
        )
    finally:
        user_sets_df.unpersist()
    union_size = F.col("size_a") + F.col("size_b") - F.col("n_common")
    return overlaps_df.where(
        F.col("n_common") * min_jaccard.denominator
        >= union_size * min_jaccard.numerator
    ).select(
        F.least("user_a", "user_b").alias("user_a"),
        F.greatest("user_a", "user_b").alias("user_b"),
        "n_common",
        (F.col("n_common") / union_size).alias("jaccard"),
    )


def _ceil_multiply(count: np.ndarray, fraction: Fraction) -> np.ndarray:
    """Compute ceil(count * fraction) in exact integer arithmetic."""
    return (
        count * fraction.numerator + (fraction.denominator - 1)
    ) // fraction.denominator


def _required_overlap(
    size_a: np.ndarray, size_b: np.ndarray, min_jaccard: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum overlap for sets of these sizes, split into prefix (first quarter) and suffix counts."""
    min_overlap = _ceil_multiply(size_a + size_b, min_jaccard / (1 + min_jaccard))
    prefix_overlap = _ceil_multiply(min_overlap, Fraction(1, 4))
    return prefix_overlap, min_overlap - prefix_overlap


def _deduplicate(table: pa.Table) -> pa.Table:
    return table.group_by(table.column_names, use_threads=False).aggregate([])


def _build_user_sets(user_movies_df: DataFrame, user_buckets: Buckets) -> DataFrame:
    """Deduplicate the rows, add movie `popularity` and pack them by user. Hot movies all get the maximum popularity."""
    movie_buckets = Buckets.of(user_movies_df, "movie_id")

    def partition_by_movie(chunk: pa.Table) -> pa.Table:
        chunk = _deduplicate(chunk)
        return movie_buckets.deal(chunk, hash_integers(ids(chunk, "user_id")))

    def partition_by_user(bucket: pa.Table) -> Iterator[pa.Table]:
        bucket = _deduplicate(bucket).sort_by("movie_id")
        _, movie_codes, counts = np.unique(
            ids(bucket, "movie_id"), return_inverse=True, return_counts=True
        )
        popularity = np.where(
            movie_buckets.is_hot(bucket), np.iinfo(np.int32).max, counts[movie_codes]
        ).astype(np.int32)
        yield user_buckets.deal(
            bucket.append_column("popularity", [popularity]),
            hash_integers(ids(bucket, "movie_id")),
        )

    return map_buckets(
        movie_buckets.gathered(packed(user_movies_df, partition_by_movie)),
        partition_by_user,
        PACKED_BUCKET_SCHEMA,
    )


def _prefixes(
    user_sets_df: DataFrame,
    hot_user_sizes: dict[int, int],
    min_jaccard: Fraction,
    min_size: int,
) -> DataFrame:
    """Return each set's prefix entries, with the set `size` and the number of movies `left`, including the entry."""

    def extract_prefixes(bucket: pa.Table) -> Iterator[pa.Table]:
        bucket = bucket.take(
            np.lexsort(
                [
                    ids(bucket, "movie_id"),
                    -ids(bucket, "popularity"),
                    ids(bucket, "user_id"),
                ]
            )
        )
        user_ids = ids(bucket, "user_id")
        _, offsets, set_sizes = np.unique(
            user_ids, return_index=True, return_counts=True
        )
        size = np.repeat(set_sizes, set_sizes)
        remaining = np.arange(1, len(user_ids) + 1) - np.repeat(offsets, set_sizes)
        # A set too large to sort in one task is used in full as its prefix, which can only add candidates.
        for hot_user_id, full_size in hot_user_sizes.items():
            user_slice = slice(
                *(
                    np.searchsorted(user_ids, hot_user_id, side)
                    for side in ("left", "right")
                )
            )
            size[user_slice] = remaining[user_slice] = full_size
        _, suffix_overlap = _required_overlap(
            size, np.maximum(_ceil_multiply(size, min_jaccard), min_size), min_jaccard
        )
        entries = pa.table(
            {
                "user_id": user_ids,
                "movie_id": bucket["movie_id"],
                "size": size,
                "left": remaining,
            }
        )
        yield entries.filter(
            (size >= min_size) & (remaining > suffix_overlap)
        ).drop_null()

    return map_buckets(
        user_sets_df,
        extract_prefixes,
        "user_id bigint, movie_id bigint, size bigint, left bigint",
    )


def _generate_candidate_pairs(
    prefixes_df: DataFrame, min_jaccard: Fraction, tile_size: int
) -> DataFrame:
    """Materialize the user pairs whose prefixes share enough movies, with the smaller set as `user_a`."""
    spark = prefixes_df.sparkSession
    movie_counts_df = (
        prefixes_df.groupBy("movie_id")
        .count()
        .withColumn("n_tiles", F.ceil(F.col("count") / tile_size))
    )
    multi_tile_df, metrics = materialize_with(
        movie_counts_df.where("n_tiles > 1"),
        n_copies=F.sum(F.expr("count * (n_tiles - 1)")),
    )
    tiled_df = lookup(prefixes_df, "movie_id", multi_tile_df.drop("count")).fillna(
        1, "n_tiles"
    )
    entries_df = tiled_df.select(
        *prefixes_df.columns,
        F.pmod(F.xxhash64("user_id"), "n_tiles").alias("tile"),
        F.explode(F.sequence(F.lit(0), F.col("n_tiles") - 1)).alias("other_tile"),
    )
    cell_buckets = Buckets.sized(
        spark, "movie_id", prefixes_df.count() + (metrics["n_copies"] or 0)
    )

    def partition_by_cell(chunk: pa.Table) -> pa.Table:
        return pack_rows(
            chunk,
            hash_integers(ids(chunk, "movie_id") ^ hash_integers(_tile_pair_ids(chunk)))
            % cell_buckets.count,
        )

    def count_matches(bucket: pa.Table) -> Iterator[pa.Table]:
        yield pa.table(
            {"n": [sum(len(a) for a, _ in _iter_prefix_matches(bucket, min_jaccard))]}
        )

    def partition_matches_by_user(bucket: pa.Table) -> Iterator[pa.Table]:
        user_ids, first_indexes, user_codes = np.unique(
            ids(bucket, "user_id"), return_index=True, return_inverse=True
        )
        set_sizes = ids(bucket, "size")[first_indexes]
        pair_code_batches = (
            user_codes[a] * len(user_ids) + user_codes[b]
            for a, b in _iter_prefix_matches(bucket, min_jaccard)
        )
        for chunk in chunk_by_row_count(pair_code_batches, MATCHES_PER_CHUNK):
            pair_codes, counts = np.unique(np.concatenate(chunk), return_counts=True)
            a, b = np.divmod(pair_codes, len(user_ids))
            yield pair_buckets.deal(
                pa.table(
                    [user_ids[a], user_ids[b], set_sizes[a], set_sizes[b], counts],
                    [*PAIR_COLUMNS, "n"],
                )
            )

    def filter_by_prefix_overlap(bucket: pa.Table) -> Iterator[pa.Table]:
        totals = bucket.group_by(PAIR_COLUMNS, use_threads=False).aggregate(
            [("n", "sum")]
        )
        prefix_overlap, _ = _required_overlap(
            ids(totals, "size_a"), ids(totals, "size_b"), min_jaccard
        )
        yield totals.filter(ids(totals, "n_sum") >= prefix_overlap).select(PAIR_COLUMNS)

    cells_df = cell_buckets.gathered(packed(entries_df, partition_by_cell)).persist()
    try:
        # Count the matches before shuffling them, to avoid both oversized buckets and too many buckets.
        (n_matches,) = (
            map_buckets(cells_df, count_matches, "n bigint").agg(F.sum("n")).first()
        )
        pair_buckets = Buckets.sized(spark, "user_a", n_matches or 0)
        matches_df = pair_buckets.gathered(
            map_buckets(cells_df, partition_matches_by_user, PACKED_BUCKET_SCHEMA)
        )
        return materialize(
            map_buckets(
                matches_df,
                filter_by_prefix_overlap,
                ", ".join(f"{name} bigint" for name in PAIR_COLUMNS),
            )
        )
    finally:
        cells_df.unpersist()


def _tile_pair_ids(entries: pa.Table) -> np.ndarray:
    """Encode each entry's unordered tile pair as one integer. Together with the movie ID, it identifies the cell."""
    tile = ids(entries, "tile")
    other_tile = ids(entries, "other_tile")
    return np.minimum(tile, other_tile) << 32 | np.maximum(tile, other_tile)


def _iter_prefix_matches(
    entries: pa.Table, min_jaccard: Fraction
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of row index pairs, smaller set first, that share a cell and pass the positional filter."""
    movie_ids = ids(entries, "movie_id")
    tile_pair_ids = _tile_pair_ids(entries)
    order = np.lexsort(
        [ids(entries, "user_id"), ids(entries, "size"), tile_pair_ids, movie_ids]
    )
    size, remaining, tile, other_tile = (
        ids(entries, name)[order] for name in ("size", "left", "tile", "other_tile")
    )
    cell_ids = np.cumsum(
        np.append(
            False,
            (np.diff(movie_ids[order]) != 0) | (np.diff(tile_pair_ids[order]) != 0),
        )
    )
    # Cells are sorted by set size, so each entry pairs with those after it, up to the largest size it can match.
    max_overlap = (4 * remaining - 1) // 3
    max_partner_size = np.minimum(
        size * min_jaccard.denominator // min_jaccard.numerator,
        max_overlap
        * (min_jaccard.numerator + min_jaccard.denominator)
        // min_jaccard.numerator
        - size,
    )
    stride = size.max() + 1
    partner_ends = np.searchsorted(
        cell_ids * stride + size,
        cell_ids * stride + np.clip(max_partner_size, 0, stride - 1),
        "right",
    )
    n_partners = np.maximum(partner_ends - np.arange(len(size)) - 1, 0)
    split_points = np.flatnonzero(np.diff(np.cumsum(n_partners) // PAIRS_PER_SLICE)) + 1
    for indexes in np.split(np.arange(len(size)), split_points):
        n = n_partners[indexes]
        a = np.repeat(indexes, n)
        b = np.arange(n.sum()) + np.repeat(indexes + 1 - (np.cumsum(n) - n), n)
        _, suffix_overlap = _required_overlap(size[a], size[b], min_jaccard)
        is_match = (np.minimum(remaining[a], remaining[b]) > suffix_overlap) & (
            other_tile[a] == tile[b]
        )
        yield order[a[is_match]], order[b[is_match]]


def _get_candidate_sets(
    candidates_df: DataFrame, user_sets_df: DataFrame, user_buckets: Buckets
) -> DataFrame:
    """Materialize the movie sets of the users in `candidates_df`, with their `size`."""
    pair_users = F.array(
        *(
            F.struct(
                F.col(f"user_{s}").alias("user_id"), F.col(f"size_{s}").alias("size")
            )
            for s in "ab"
        )
    )
    candidate_users_df = candidates_df.select(F.inline(pair_users)).distinct()
    schema = "user_id bigint, movie_id bigint, size bigint"
    return materialize(
        user_buckets.joined(
            user_sets_df,
            candidate_users_df,
            lambda table: table.drop_columns("popularity").drop_null(),
            schema,
        )
    )


def _count_common_movies(
    candidates_df: DataFrame, candidate_sets_df: DataFrame, tile_size: int
) -> DataFrame:
    """Add `n_common` by semi-joining the movies of each pair's smaller set against the larger set."""
    part_id = F.pmod(F.xxhash64("movie_id"), F.ceil(F.col("size") / tile_size))
    smaller_sets_df = candidate_sets_df.select(
        F.col("user_id").alias("user_a"), part_id.alias("part"), "movie_id"
    )
    larger_sets_df = candidate_sets_df.select(
        F.col("user_id").alias("user_b"), "movie_id"
    )
    pair_parts_df = candidates_df.withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.ceil(F.col("size_a") / tile_size) - 1))
    )
    common_movies_df = pair_parts_df.join(smaller_sets_df, ["user_a", "part"]).join(
        larger_sets_df, ["user_b", "movie_id"], "left_semi"
    )
    return common_movies_df.groupBy(candidates_df.columns).agg(
        F.count("*").alias("n_common")
    )
