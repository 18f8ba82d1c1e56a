"""Encode categorical columns and enriched ratings as numeric model features."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.catalogue import genre_names
from halfstar.operators.joins import lookup
from halfstar.operators.ranking import add_row_numbers

PREDICTORS = ("user_id", "movie_id", "rated_at", "release_year", "years_since")


def sorted_levels(
    table: DataFrame, column: str, name: str, start: int = 1
) -> tuple[DataFrame, int]:
    """Return the distinct non-null values of `column`, indexed in ascending order as `name`, and their count.

    Unlike with a fitted `StringIndexer`, the levels stay distributed, so ID columns can be encoded too.
    """
    return add_row_numbers(
        table.select(column).dropna().distinct(), [column], name, start
    )


def genre_vocabulary(movies: DataFrame) -> tuple[DataFrame, int]:
    """Return each distinct `genre` with its zero-based `position` in code-point order, and the vocabulary size."""
    return sorted_levels(
        movies.select(F.explode(genre_names("genres")).alias("genre")),
        "genre",
        "position",
        0,
    )


def multi_hot_encode_genres(
    movies: DataFrame, vocabulary: DataFrame, vocabulary_size: int
) -> DataFrame:
    """Return `(movie_id, genres, indicators)`, with one 0/1 indicator per genre in the vocabulary."""
    exploded_df = movies.select(
        "movie_id", "genres", F.explode_outer(genre_names("genres")).alias("genre")
    )
    indexed_df = lookup(exploded_df, "genre", vocabulary)
    positions_df = indexed_df.groupBy("movie_id", "genres").agg(
        F.collect_list("position").alias("ones")
    )
    indicators = F.transform(
        F.array_repeat(F.lit(0), vocabulary_size),
        lambda _, i: F.array_contains("ones", i).cast("int"),
    )
    return positions_df.select("movie_id", "genres", indicators.alias("indicators"))


def assemble_features(
    df: DataFrame,
    label_col: str,
    feature_cols: Sequence[str],
    passthrough_cols: Sequence[str] = (),
) -> DataFrame:
    """Return `label`, the unscaled `features` array and `passthrough_cols`, dropping rows missing a label or feature."""
    features = F.array(
        *(F.col(feature_col).cast("double") for feature_col in feature_cols)
    )
    complete_df = df.dropna(subset=[label_col, *feature_cols])
    return complete_df.select(
        F.col(label_col).alias("label"), features.alias("features"), *passthrough_cols
    )
