"""Data quality checks for the assumptions the models make about their input."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.functions.dates import utc_year
from halfstar.operators.enrich import build_movie_lookup
from halfstar.operators.summaries import aggregate_ratings
from halfstar.operators.unions import union_with_labels
from halfstar.sources.tables import (
    RATING_COLUMNS,
    RATING_TABLES,
    read_non_null_ratings,
    read_table,
    create_small_dataframe,
)

QUALITY_CHECKS = (
    "null_rating",
    "null_time",
    "repeated_row",
    "repeated_pair",
    "unlisted_movie",
    "no_release_year",
    "rated_before_release",
)


def audit_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls, duplicates, unmatched movie IDs and invalid dates in each rating table.

    A row can fail several checks. Duplicate counts exclude the first occurrence.
    """
    # Identify tables by index until the final select, to avoid shuffling their names.
    all_ratings = union_with_labels(
        "table",
        dict(enumerate(read_table(spark, data_dir, name) for name in RATING_TABLES)),
    )
    counts = create_small_dataframe(
        spark, [(index,) for index in range(len(RATING_TABLES))], "table int"
    )
    for check_counts in (
        _count_duplicates(all_ratings),
        _count_quality_issues(all_ratings, read_table(spark, data_dir, "movies")),
    ):
        counts = counts.unionByName(check_counts, allowMissingColumns=True)
    totals = counts.groupBy("table").agg(
        *(F.zeroifnull(F.sum(name)).alias(name) for name in (*QUALITY_CHECKS, "n_rows"))
    )
    findings = totals.unpivot(
        ["table", "n_rows"], list(QUALITY_CHECKS), "finding", "n_found"
    )
    return findings.select(
        F.get(F.lit(list(RATING_TABLES)), "table").alias("dataset"),
        "finding",
        "n_found",
        "n_rows",
    )


def shared_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find titles shared by multiple movies, with the range of mean ratings that grouping by title would merge."""
    movies = read_table(spark, data_dir, "movies").where(F.col("title").isNotNull())
    movie_stats = movies.join(
        aggregate_ratings(read_non_null_ratings(spark, data_dir), "movie_id"),
        "movie_id",
        "left",
    )
    title_stats = movie_stats.groupBy("title").agg(
        F.count("*").alias("n_movies"),
        F.min("movie_id").alias("first_movie_id"),
        F.zeroifnull(F.sum("n_ratings")).alias("n_ratings"),
        F.min("mean_rating").alias("lowest_mean"),
        F.max("mean_rating").alias("highest_mean"),
    )
    return title_stats.where(F.col("n_movies") > 1)


def _count_duplicates(ratings: DataFrame) -> DataFrame:
    """Count exact duplicate rows and duplicate user-movie pairs per table, user and movie."""
    row_counts = ratings.groupBy("table", *RATING_COLUMNS).count()
    return row_counts.groupBy("table", "user_id", "movie_id").agg(
        F.sum(F.col("count") - 1).alias("repeated_row"),
        (F.sum("count") - 1).alias("repeated_pair"),
    )


def _count_quality_issues(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Compute `n_rows` and the failure counts of all checks except duplicates, per table, movie and year."""
    yearly_counts = ratings.groupBy(
        "table", "movie_id", utc_year("rated_at").alias("year")
    ).agg(
        F.count("*").alias("n_rows"),
        F.count_if(F.isnull("rating")).alias("null_rating"),
    )
    movie_lookup = build_movie_lookup(movies, "release_year").withColumn(
        "listed", F.lit(True)
    )
    conditions = {
        "null_time": F.isnull("year"),
        "unlisted_movie": F.isnull("listed"),
        "no_release_year": F.col("listed") & F.isnull("release_year"),
        "rated_before_release": F.col("year") < F.col("release_year"),
    }
    failure_counts = {
        check: F.when(condition, F.col("n_rows"))
        for check, condition in conditions.items()
    }
    return yearly_counts.join(movie_lookup, "movie_id", "left").withColumns(
        failure_counts
    )
