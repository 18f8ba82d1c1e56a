"""Data profiling jobs for the ratings table: counts, distributions and trends.

All jobs ignore null ratings and include duplicate rows.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.functions.catalogue import genre_names, has_genre
from halfstar.functions.dates import utc_year
from halfstar.functions.scores import is_whole_star
from halfstar.operators import figures, summaries
from halfstar.operators.enrich import enrich
from halfstar.operators.joins import inner_lookup
from halfstar.operators.summaries import merge_totals, aggregate_ratings
from halfstar.sources.scratch import materialize
from halfstar.sources.tables import read_non_null_ratings, read_table

PROFILED_STARS = {"n_zero": 0, "n_three": 3}
PROFILED_GENRES = {
    "n_drama": "Drama",
    "n_comedy": "Comedy",
    "n_thriller": "Thriller",
    "n_romance": "Romance",
}


def profile_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a one-row profile: size, density, star and genre counts, and the most frequent title and rating."""
    ratings = read_non_null_ratings(spark, data_dir)
    movies = read_table(spark, data_dir, "movies")
    user_count = ratings.agg(F.count_distinct("user_id"))
    star_stats = _profile_rating_values(ratings).select(F.struct("*"))
    profile = _profile_titles(ratings, movies).withColumns(
        {"n_users": user_count.scalar(), "stars": star_stats.scalar()}
    )
    return profile.select(
        "n_ratings",
        F.lit(len({*ratings.columns, *movies.columns})).alias("n_columns"),
        "n_movies",
        "n_users",
        F.try_divide(
            "n_ratings", F.col("n_users").cast("double") * F.col("n_movies")
        ).alias("density"),
        *(f"stars.{name}" for name in (*PROFILED_STARS, "n_whole", "n_half")),
        *PROFILED_GENRES,
        "top_title",
        "stars.top_rating",
    )


def user_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rating count, distinct movie count and mean rating per user."""
    return _aggregate_activity(
        read_non_null_ratings(spark, data_dir), "user_id", "movie_id", "n_movies"
    )


def movie_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rating count, distinct user count and mean rating per rated movie."""
    stats = _aggregate_activity(
        read_non_null_ratings(spark, data_dir), "movie_id", "user_id", "n_users"
    )
    with_titles = stats.join(read_table(spark, data_dir, "movies"), "movie_id", "left")
    return with_titles.select(
        "movie_id", "title", "n_ratings", "n_users", "mean_rating"
    )


def genre_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ratings and rated movies per genre; a rating counts toward each of its movie's genres."""
    movie_totals = _movie_totals(spark, data_dir).join(
        read_table(spark, data_dir, "movies"), "movie_id"
    )
    exploded = movie_totals.withColumn("genre", F.explode(genre_names("genres")))
    genre_totals = merge_totals(exploded, "genre", F.count("*").alias("n_movies"))
    return genre_totals.select("genre", "n_ratings", "n_movies", "mean_rating")


def rating_by_year_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate star value against UTC rating year, including cells with a zero count."""
    with_year = read_non_null_ratings(spark, data_dir).withColumn(
        "rating_year", utc_year("rated_at")
    )
    return summaries.contingency_table(
        with_year, "rating", "rating_year"
    ).withColumnRenamed("count", "n_ratings")


def popularity_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average movie rating as a function of the movie's rating count."""
    return summaries.popularity_curve(_movie_totals(spark, data_dir))


def popularity_trend_spline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth the popularity curve with a cubic spline on the log of the rating count."""
    return figures.popularity_trend(popularity_curve(spark, data_dir))


def mean_rating_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean rating by years since release, for ages with more than 1,000 ratings."""
    return summaries.mean_by_age(
        read_non_null_ratings(spark, data_dir), read_table(spark, data_dir, "movies")
    )


def age_trend_loess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth the mean rating by age with LOESS, at spans of 50% and 65%."""
    return figures.age_trend(mean_rating_by_age(spark, data_dir), [50, 65])


def ratings_of_common_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter to ratings whose `years_since` group has more than 1,000 rows, and add the group size."""
    group_sizes = mean_rating_by_age(spark, data_dir).select(
        "years_since", F.col("n_ratings").alias("group_size")
    )
    with_age = enrich(
        read_non_null_ratings(spark, data_dir),
        read_table(spark, data_dir, "movies"),
        "years_since",
    )
    return inner_lookup(with_age, "years_since", materialize(group_sizes))


def user_activity_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users by their number of ratings, in 30 bins from 0 to 3,000."""
    return figures.user_activity_histogram(_user_totals(spark, data_dir))


def user_mean_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users by their mean rating, in 10 bins."""
    return figures.mean_rating_histogram(_user_totals(spark, data_dir), "n_users")


def movie_popularity_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count movies by their number of ratings, in 30 bins."""
    return figures.movie_popularity_histogram(_movie_totals(spark, data_dir))


def movie_mean_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count movies by their mean rating, in 10 bins."""
    return figures.mean_rating_histogram(_movie_totals(spark, data_dir), "n_movies")


def _profile_rating_values(ratings: DataFrame) -> DataFrame:
    return aggregate_ratings(ratings, "rating").agg(
        *(
            _count_ratings_where(F.col("rating") == stars).alias(name)
            for name, stars in PROFILED_STARS.items()
        ),
        _count_ratings_where(is_whole_star("rating")).alias("n_whole"),
        _count_ratings_where(~is_whole_star("rating")).alias("n_half"),
        _most_rated_value("rating").alias("top_rating"),
    )


def _profile_titles(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    by_title = merge_totals(
        aggregate_ratings(ratings, "movie_id").join(movies, "movie_id", "left"),
        "title",
        F.count("*").alias("n_movies"),
        *(
            _count_ratings_where(has_genre("genres", genre)).alias(name)
            for name, genre in PROFILED_GENRES.items()
        ),
    )
    return by_title.agg(
        *(
            F.zeroifnull(F.sum(name)).alias(name)
            for name in ("n_ratings", "n_movies", *PROFILED_GENRES)
        ),
        _most_rated_value("title").alias("top_title"),
    )


def _count_ratings_where(condition: Column) -> Column:
    return F.zeroifnull(F.sum(F.when(condition, F.col("n_ratings"))))


def _most_rated_value(column: str) -> Column:
    """Return the non-null value with the most ratings, breaking ties by the smallest value."""
    return F.min(F.when(F.isnotnull(column), F.struct(-F.col("n_ratings"), column)))[
        column
    ]


def _user_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregate_ratings(read_non_null_ratings(spark, data_dir), "user_id")


def _movie_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregate_ratings(read_non_null_ratings(spark, data_dir), "movie_id")


def _aggregate_activity(
    ratings: DataFrame, key: str, distinct_col: str, distinct_alias: str
) -> DataFrame:
    return ratings.groupBy(key).agg(
        F.count("*").alias("n_ratings"),
        F.count_distinct(distinct_col).alias(distinct_alias),
        F.avg("rating").alias("mean_rating"),
    )
