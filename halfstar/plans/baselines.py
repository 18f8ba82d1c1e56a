"""Baselines for the tuned model, fitted on the rating log and evaluated on the validation set.

Null ratings are ignored throughout, and duplicate rows are kept.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.models.cascade import DEFAULT_STAGES, Stage, tune
from halfstar.models.evaluation import (
    fit_independent_effects,
    evaluate_group_means,
    compute_rmse,
)
from halfstar.models.moments import (
    compute_centred_moments,
    compute_level_moments,
    merge_moments,
    shrunken_effect,
    union_train_validation,
    subtract_effect,
    compute_validation_error,
)
from halfstar.operators.enrich import build_movie_lookup
from halfstar.operators.unions import union_with_labels
from halfstar.sources.tables import read_non_null_ratings, read_table


def mean_model_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the model that always predicts the training mean."""
    totals = compute_level_moments(
        union_train_validation(*_read_training_and_validation(spark, data_dir))
    )
    fitted = totals.withColumn("mu", F.try_divide("sums", "n"))
    return compute_validation_error(
        fitted, F.col("mu"), F.first("mu").alias("mu"), F.first("n").alias("n_train")
    )


def group_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the deviation from the global mean for each movie, user, genre combination and release year."""
    ratings = union_train_validation(read_non_null_ratings(spark, data_dir))
    movie_moments, mu = compute_centred_moments(ratings, "movie_id")
    movies = build_movie_lookup(
        read_table(spark, data_dir, "movies"), "genres", "release_year"
    )
    enriched_moments = movie_moments.join(movies, "movie_id", "left")
    moments_by_factor = {
        "movie_id": movie_moments,
        "user_id": subtract_effect(
            compute_level_moments(ratings, "user_id"), F.lit(mu)
        ),
        "genres": merge_moments(enriched_moments, "genres"),
        "release_year": merge_moments(enriched_moments, "release_year"),
    }
    levels = {
        factor: moments.select(F.col(factor).cast("string").alias("level"), "n", "sums")
        for factor, moments in moments_by_factor.items()
    }
    return union_with_labels("factor", levels).withColumn("effect", shrunken_effect(0))


def single_effect_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the per-movie, per-user and per-genre-combination means as predictors; unseen levels are dropped."""
    ratings = union_train_validation(*_read_training_and_validation(spark, data_dir))
    movie_moments = compute_level_moments(ratings, "movie_id")
    moments_by_factor = {
        "movie_id": movie_moments,
        "user_id": compute_level_moments(ratings, "user_id"),
        "genres": merge_moments(
            movie_moments.join(
                read_table(spark, data_dir, "movies"), "movie_id", "left"
            ),
            "genres",
        ),
    }
    return union_with_labels(
        "factor",
        {
            factor: evaluate_group_means(moments)
            for factor, moments in moments_by_factor.items()
        },
    )


def independent_effects_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate a movie effect plus a user effect, each fitted independently against the global mean."""
    training, validation = _read_training_and_validation(spark, data_dir)
    predictions = fit_independent_effects(training, "movie_id", "user_id").predict(
        validation
    )
    return compute_rmse(
        predictions, F.count_if(F.col("n_unseen") > 0).alias("n_unseen")
    )


def sequential_effects_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the tuned movie effect plus an unregularized user effect fitted on its residuals."""
    stages = (DEFAULT_STAGES[0], Stage("user_id", (0.0,)))
    movie_stage, user_stage = tune(
        *_read_training_and_validation(spark, data_dir), stages=stages
    ).stages
    return compute_validation_error(
        user_stage.moments,
        shrunken_effect(0),
        F.lit(movie_stage.effect.lam).alias("lam"),
    )


def _read_training_and_validation(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_non_null_ratings(spark, data_dir), read_non_null_ratings(
        spark, data_dir, "validation_ratings"
    )
