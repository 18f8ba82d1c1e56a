"""Enrich ratings with columns from the movie catalogue."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.catalogue import release_year
from halfstar.functions.dates import utc_year, years_since
from halfstar.operators.joins import HotKeys, lookup

MOVIE_COLUMNS = ("title", "genres", "release_year", "years_since")


def build_movie_lookup(movies: DataFrame, *columns: str) -> DataFrame:
    """Build a lookup table of `movie_id` and the source columns for the requested `MOVIE_COLUMNS`.

    The release year is parsed here, once per movie instead of once per rating.
    """
    required_cols = dict.fromkeys(
        "release_year" if column == "years_since" else column for column in columns
    )
    return movies.withColumn("release_year", release_year("title")).select(
        "movie_id", *required_cols
    )


def with_movie_age(ratings: DataFrame) -> DataFrame:
    """Add `years_since`, derived from `rated_at` and `release_year`."""
    return ratings.withColumn(
        "years_since", years_since(utc_year("rated_at"), F.col("release_year"))
    )


def enrich(
    ratings: DataFrame, movies: DataFrame, *columns: str, hot: HotKeys | None = None
) -> DataFrame:
    """Left-join the requested `MOVIE_COLUMNS` (all by default) to the ratings; unmatched movies get nulls.

    See `lookup` for `hot`.
    """
    columns = columns or MOVIE_COLUMNS
    joined_df = lookup(
        ratings, "movie_id", build_movie_lookup(movies, *columns), hot=hot
    )
    return (
        with_movie_age(joined_df) if "years_since" in columns else joined_df
    ).select(*ratings.columns, *columns)
