"""Descriptive aggregates of a rating log.

Most start from `aggregate_ratings`. Totals can be re-aggregated, so ratings are reduced to one row
per movie before the catalogue is joined, which keeps popular movies from skewing the join.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.functions.dates import utc_year, years_since
from halfstar.functions.scores import score_desc
from halfstar.operators.enrich import build_movie_lookup
from halfstar.operators.parcels import Buckets, packed, sum_by_keys, should_pack
from halfstar.operators.ranking import top_k_rows
from halfstar.sources.scratch import materialize_with

# Age groups with this many ratings or fewer are too noisy to report.
MIN_AGE_GROUP_SIZE = 1_000

# Slightly above 0.5, so a value on a bin boundary falls in the lower bin despite rounding error.
BIN_OFFSET = 0.50000001


def aggregate_ratings(ratings: DataFrame, *keys: Column | str) -> DataFrame:
    """Compute `n_ratings`, `rating_sum` and `mean_rating` for each group."""
    return _with_mean_rating(
        ratings.groupBy(*keys).agg(
            F.count("*").alias("n_ratings"), F.sum("rating").alias("rating_sum")
        )
    )


def merge_totals(
    totals: DataFrame, key: Column | str, *extra_aggs: Column
) -> DataFrame:
    """Roll up the output of `aggregate_ratings` into coarser groups, with optional extra aggregates."""
    sums = [F.sum(column).alias(column) for column in ("n_ratings", "rating_sum")]
    return _with_mean_rating(totals.groupBy(key).agg(*sums, *extra_aggs))


def aggregate_by_title(
    movie_totals: DataFrame, movies: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Roll up totals by title, excluding movies that have a null title or are not in the catalogue."""
    titles = movies.select("movie_id", "title").where(F.col("title").isNotNull())
    return merge_totals(movie_totals.join(titles, "movie_id"), "title", *extra_aggs)


def top_titles_by_mean(movie_totals: DataFrame, movies: DataFrame, k: int) -> DataFrame:
    """Return the `k` titles with the highest unregularized mean, with no minimum rating count."""
    top_titles = top_k_rows(
        aggregate_by_title(movie_totals, movies), [F.desc("mean_rating"), "title"], k
    )
    return top_titles.select("rank", "title", "mean_rating", "n_ratings")


def top_titles_by_effect(
    movie_totals: DataFrame, movies: DataFrame, k: int
) -> DataFrame:
    """Return the `k` titles with the highest `effect`; a duplicate title uses its lowest `movie_id`'s effect."""
    titles = aggregate_by_title(
        movie_totals, movies, F.min_by("effect", "movie_id").alias("effect")
    )
    return top_k_rows(titles, [score_desc("effect"), "title"], k).select(
        "rank", "title", "effect", "mean_rating", "n_ratings"
    )


def popularity_curve(movie_totals: DataFrame) -> DataFrame:
    """Return the number of movies and the unweighted average of their mean ratings for each rating count."""
    return movie_totals.groupBy("n_ratings").agg(
        F.count("*").alias("n_movies"), F.avg("mean_rating").alias("mean_rating")
    )


def mean_by_age(
    ratings: DataFrame, movies: DataFrame, min_count: int = MIN_AGE_GROUP_SIZE
) -> DataFrame:
    """Return the rating count and mean for each non-null `years_since` with more than `min_count` ratings."""
    ratings_with_year = ratings.select(
        "movie_id", utc_year("rated_at").alias("year"), "rating"
    )
    movie_lookup = build_movie_lookup(movies, "release_year")
    n_rows = ratings.count()
    if should_pack(n_rows):
        yearly_totals = _partial_totals_by_year(
            ratings_with_year,
            movie_lookup,
            Buckets.sized(ratings_with_year.sparkSession, "movie_id", n_rows),
        )
    else:
        yearly_totals = aggregate_ratings(ratings_with_year, "movie_id", "year").join(
            movie_lookup, "movie_id"
        )
    age_totals = merge_totals(
        yearly_totals,
        years_since(F.col("year"), F.col("release_year")).alias("years_since"),
    )
    filtered_totals = age_totals.where(
        F.col("years_since").isNotNull() & (F.col("n_ratings") > min_count)
    )
    return filtered_totals.select("years_since", "n_ratings", "mean_rating")


def histogram(
    df: DataFrame, column: str, bins: int, limits: tuple[float, float] | None = None
) -> DataFrame:
    """Return `(bin, centre, count)` for equal-width bins from the minimum to the maximum, including empty bins.

    Bins are centred on multiples of their width and closed on the right. If `limits` is given, they
    span that inclusive range instead, and values outside it are excluded.
    """
    values = df.select(F.col(column).cast("double").alias("x")).dropna()
    if limits:
        values = values.where(F.col("x").between(*limits))
    else:
        values, stats = materialize_with(values, low=F.min("x"), high=F.max("x"))
        limits = (stats["low"], stats["high"])
    low, high = (F.lit(limit).cast("double") for limit in limits)
    width = F.when(high > low, (high - low) / (bins - 1)).otherwise(1.0)

    def bin_index(value: Column) -> Column:
        return F.ceil(value / width - BIN_OFFSET)

    counts = (
        values.groupBy(bin_index(F.col("x")).alias("bin"))
        .count()
        .agg(_collect_count_map("bin").alias("counts"))
    )
    all_bins = counts.withColumn(
        "bin", F.explode(F.sequence(bin_index(low), bin_index(high)))
    )
    return all_bins.select(
        "bin", (F.col("bin") * width).alias("centre"), _lookup_count("bin")
    )


def contingency_table(
    df: DataFrame, row: str, column: str, values: Sequence | None = None
) -> DataFrame:
    """Return `(row, column, count)` for every combination, including zero counts.

    As in a pivot, `column` should have low cardinality. `values` defaults to its distinct values.
    """
    counts = df.dropna(subset=[row, column]).groupBy(row, column).count()
    if values:
        column_values = F.lit(list(values))
    else:
        # Referencing the count keeps this aggregate identical to the main one, so Spark scans only once.
        column_values = counts.agg(
            F.collect_set(F.when(F.col("count") > 0, F.col(column)))
        ).scalar()
    counts_by_row = (
        counts.groupBy(row)
        .agg(_collect_count_map(column).alias("counts"))
        .withColumn("headings", column_values)
    )
    return counts_by_row.withColumn(column, F.explode("headings")).select(
        row, column, _lookup_count(column)
    )


def _partial_totals_by_year(
    ratings: DataFrame, movie_lookup: DataFrame, buckets: Buckets
) -> DataFrame:
    """Compute partial totals by `year` and `release_year`.

    In a large log a task sees most movies only once or twice per year, so map-side aggregation barely
    reduces the row count. Rows are shuffled in packed batches, but still pre-aggregated to limit skew.
    """
    unit_totals = ratings.withColumn("n_ratings", F.lit(1)).withColumnRenamed(
        "rating", "rating_sum"
    )

    def partition_by_movie(batch: pa.Table) -> pa.Table:
        yearly_totals = sum_by_keys(batch, ["movie_id", "year"])
        return buckets.deal(
            yearly_totals.sort_by([("movie_id", "ascending"), ("year", "ascending")])
        )

    def aggregate_by_year(bucket: pa.Table) -> pa.Table:
        return sum_by_keys(bucket.drop_columns("movie_id"), ["year", "release_year"])

    schema = "year int, release_year int, rating_sum double, n_ratings bigint"
    return buckets.joined(
        buckets.gathered(packed(unit_totals, partition_by_movie)),
        movie_lookup,
        aggregate_by_year,
        schema,
    )


def _with_mean_rating(totals: DataFrame) -> DataFrame:
    return totals.withColumn("mean_rating", F.col("rating_sum") / F.col("n_ratings"))


def _collect_count_map(key: str) -> Column:
    return F.map_from_entries(F.collect_list(F.struct(key, "count")))


def _lookup_count(key: str) -> Column:
    return F.coalesce(F.try_element_at("counts", key), F.lit(0)).alias("count")
