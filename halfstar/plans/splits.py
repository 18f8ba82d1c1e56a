"""Jobs that split ratings into training and evaluation sets, and reconcile existing splits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.operators import splits
from halfstar.operators.copies import anti_join_rows
from halfstar.operators.unions import union_with_labels
from halfstar.sources.tables import RATING_COLUMNS, read_non_null_ratings, read_table


def stratified_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out 10% of each rating stratum, except rows whose user or movie would be missing from training."""
    return splits.holdout_split(read_non_null_ratings(spark, data_dir))


def per_user_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 20% of each user's ratings for testing, except rows whose movie would be missing from training."""
    return splits.per_user_split(read_non_null_ratings(spark, data_dir))


def id_band_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 70% of the ratings for training, stratified by user ID quartile."""
    return splits.id_band_split(read_non_null_ratings(spark, data_dir))


def repair_cold_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Move holdout ratings whose user or movie is missing from the training set into the `working` split."""
    training = read_non_null_ratings(spark, data_dir)
    holdout = read_non_null_ratings(spark, data_dir, "holdout_ratings")
    combined = union_with_labels("withheld", {False: training, True: holdout})
    flagged = splits.flag_cold_starts(combined, "withheld", ["user_id", "movie_id"])
    split = F.when(F.col("withheld") & ~F.col("cold"), "holdout").otherwise("working")
    return flagged.select(
        *RATING_COLUMNS, split.alias("split"), F.col("cold").alias("moved")
    )


def holdout_minus_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop holdout rows that have an exact duplicate in the training set, to prevent data leakage."""
    return anti_join_rows(
        read_table(spark, data_dir, "holdout_ratings"),
        read_table(spark, data_dir, "ratings"),
    )


def restrict_to_shared_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the training and validation sets to movies that are rated in both."""
    combined = union_with_labels(
        "dataset",
        {
            name: read_non_null_ratings(spark, data_dir, name)
            for name in ("ratings", "validation_ratings")
        },
    )
    return splits.restrict_to_shared(
        combined, "movie_id", F.col("dataset") == "ratings"
    )
