"""Ranking jobs for star values, titles and movies.

All jobs ignore null ratings and include duplicate rows. String tie-breakers sort in code-point order.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.functions.catalogue import genre_names
from halfstar.functions.scores import score_desc, is_whole_star
from halfstar.models.cascade import DEFAULT_STAGES, MOVIE_SHRINKAGE, tune
from halfstar.models.evaluation import top_titles_by_shrunken_effect
from halfstar.models.moments import (
    compute_centred_moments,
    shrunken_effect,
    union_train_validation,
)
from halfstar.operators import summaries
from halfstar.operators.ranking import add_row_numbers, top_k_per_group, top_k_rows
from halfstar.operators.summaries import aggregate_ratings
from halfstar.sources.tables import read_non_null_ratings, read_table

# Ratings range from 0 to 5 in steps of 0.5.
NUM_STAR_VALUES = 11
NUM_TOP_TITLES = 4


def rating_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank star values by frequency, flagging each as a whole or half star."""
    counts = aggregate_ratings(read_non_null_ratings(spark, data_dir), "rating")
    flagged = counts.select(
        "rating", "n_ratings", is_whole_star("rating").alias("is_whole")
    )
    return top_k_rows(flagged, [F.desc("n_ratings"), "rating"], NUM_STAR_VALUES)


def most_rated_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all titles by rating count. Movies with the same title are aggregated together."""
    movie_totals = aggregate_ratings(read_non_null_ratings(spark, data_dir), "movie_id")
    title_totals = summaries.aggregate_by_title(
        movie_totals, read_table(spark, data_dir, "movies")
    )
    ranked, _ = add_row_numbers(
        title_totals.select("title", "n_ratings"),
        [F.desc("n_ratings"), "title"],
        "rank",
    )
    return ranked


def top_titles_by_mean(
    spark: SparkSession, data_dir: str, *, k: int = NUM_TOP_TITLES
) -> DataFrame:
    """Return the top `k` titles by unregularized mean rating, which favours titles with a single high rating."""
    movie_totals = aggregate_ratings(read_non_null_ratings(spark, data_dir), "movie_id")
    return summaries.top_titles_by_mean(
        movie_totals, read_table(spark, data_dir, "movies"), k
    )


def top_titles_regularized(
    spark: SparkSession, data_dir: str, *, k: int = NUM_TOP_TITLES
) -> DataFrame:
    """Return the top `k` titles after shrinking movies with few ratings toward the mean, using a tuned lambda."""
    validation = read_non_null_ratings(spark, data_dir, "validation_ratings")
    cascade = tune(
        read_non_null_ratings(spark, data_dir), validation, stages=DEFAULT_STAGES[:1]
    )
    return top_titles_by_shrunken_effect(
        cascade, read_table(spark, data_dir, "movies"), k
    )


def top_movies_per_genre(
    spark: SparkSession, data_dir: str, *, k: int = NUM_TOP_TITLES
) -> DataFrame:
    """Return the top `k` movies in each individual genre by shrunken mean rating."""
    moments, mu = compute_centred_moments(
        union_train_validation(read_non_null_ratings(spark, data_dir)), "movie_id"
    )
    score = mu + shrunken_effect(MOVIE_SHRINKAGE)
    scored = moments.select(
        "movie_id", F.col("n").alias("n_ratings"), score.alias("score")
    )
    with_metadata = scored.join(read_table(spark, data_dir, "movies"), "movie_id")
    exploded = with_metadata.withColumn("genre", F.explode(genre_names("genres")))
    top_movies = top_k_per_group(
        exploded, "genre", [score_desc("score"), "movie_id"], k
    )
    return top_movies.select("genre", "rank", "movie_id", "title", "n_ratings", "score")
