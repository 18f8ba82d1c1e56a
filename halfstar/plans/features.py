"""Rating-level feature tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.operators import encoding
from halfstar.operators.enrich import enrich
from halfstar.operators.joins import HotKeys, lookup
from halfstar.session import run_concurrently
from halfstar.sources.published import publish, publish_tables
from halfstar.sources.scratch import materialize, resolve_output_dir
from halfstar.sources.tables import RATING_COLUMNS, read_table


def enrich_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add title, genres, release year and movie age at rating time to every rating."""
    return enrich(
        read_table(spark, data_dir, "ratings"), read_table(spark, data_dir, "movies")
    )


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the model input: the rating as label, five numeric predictors, and title and genres."""
    enriched = enrich_ratings(spark, data_dir)
    return encoding.assemble_features(
        enriched, "rating", encoding.PREDICTORS, ["title", "genres"]
    )


def genre_indicators(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Multi-hot encode each rating's genres. Writes the indicator order to `genre_vocabulary`."""
    movies = _materialize_rated_movies(spark, data_dir)
    vocabulary, width = encoding.genre_vocabulary(movies)
    vocabulary = publish(
        vocabulary, f"{resolve_output_dir(spark, output_dir)}/genre_vocabulary"
    )
    encoded_movies = materialize(
        encoding.multi_hot_encode_genres(movies, vocabulary, width)
    )
    return lookup(
        read_table(spark, data_dir, "ratings"),
        "movie_id",
        encoded_movies,
        hot=HotKeys(movies, F.col("count")),
    )


def one_hot_genres(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """One-hot encode each rating's full genre combination, returning the vector's `width` and `hot_index`.

    Writes the index mapping to `genre_combinations`.
    """
    movies = _materialize_rated_movies(spark, data_dir)
    genre_index, width = encoding.sorted_levels(movies, "genres", "hot_index", start=0)
    genre_index = publish(
        genre_index, f"{resolve_output_dir(spark, output_dir)}/genre_combinations"
    )
    encoded_movies = materialize(lookup(movies, "genres", genre_index).drop("genres"))
    encoded = lookup(
        read_table(spark, data_dir, "ratings"),
        "movie_id",
        encoded_movies,
        hot=HotKeys(movies, F.col("count")),
    )
    return encoded.select(
        *RATING_COLUMNS, F.lit(width).alias("width"), F.col("hot_index").cast("int")
    )


def encode_categories(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ordinal-encode the validation set's users, movies and genre combinations using the training levels.

    Writes `levels`, with one table for each of the three columns.
    """
    rated_movies = _materialize_rated_movies(spark, data_dir)
    indexed_levels = run_concurrently(
        spark,
        partial(
            encoding.sorted_levels,
            read_table(spark, data_dir, "ratings"),
            "user_id",
            "user_code",
        ),
        partial(encoding.sorted_levels, rated_movies, "movie_id", "movie_code"),
        partial(encoding.sorted_levels, rated_movies, "genres", "genres_code"),
    )
    tables = {table.columns[0]: table for table, _ in indexed_levels}
    levels = publish_tables(tables, f"{resolve_output_dir(spark, output_dir)}/levels")

    genres = read_table(spark, data_dir, "movies").select("movie_id", "genres")
    genre_codes = materialize(lookup(genres, "genres", levels["genres"]).drop("genres"))
    validation = read_table(spark, data_dir, "validation_ratings")
    hot_keys = HotKeys(validation)
    encoded = lookup(validation, "user_id", levels["user_id"], hot=hot_keys)
    return lookup(encoded, "movie_id", levels["movie_id"], genre_codes, hot=hot_keys)


def _materialize_rated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize each rated movie with its `count` and genres. Movies are far cheaper to encode than ratings."""
    rating_counts = read_table(spark, data_dir, "ratings").groupBy("movie_id").count()
    return materialize(
        rating_counts.join(
            read_table(spark, data_dir, "movies").drop("title"), "movie_id", "left"
        )
    )
