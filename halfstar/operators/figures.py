"""Compute the data for the standard figures from per-user, per-movie and per-age aggregates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.operators.smoothing import loess_trend, spline_trend
from halfstar.operators.summaries import histogram

COUNT_BINS = 30
MEAN_BINS = 10
ACTIVITY_LIMITS = (0, 3_000)


def user_activity_histogram(user_totals: DataFrame) -> DataFrame:
    """Bin users by rating count. The range is limited so that a few outliers do not flatten the plot."""
    return histogram(
        user_totals, "n_ratings", COUNT_BINS, ACTIVITY_LIMITS
    ).withColumnRenamed("count", "n_users")


def movie_popularity_histogram(movie_totals: DataFrame) -> DataFrame:
    """Bin movies by rating count."""
    return histogram(movie_totals, "n_ratings", COUNT_BINS).withColumnRenamed(
        "count", "n_movies"
    )


def mean_rating_histogram(totals: DataFrame, count_col: str) -> DataFrame:
    """Bin users or movies by mean rating."""
    return histogram(totals, "mean_rating", MEAN_BINS).withColumnRenamed(
        "count", count_col
    )


def popularity_trend(popularity_curve: DataFrame) -> DataFrame:
    """Fit a cubic spline to mean rating against log rating count."""
    return spline_trend(popularity_curve, F.log10("n_ratings"), "mean_rating")


def age_trend(age_totals: DataFrame, span_percents: Sequence[int]) -> DataFrame:
    """Fit a LOESS curve to mean rating by movie age, weighting all ages equally."""
    return loess_trend(age_totals, "years_since", "mean_rating", span_percents)
