"""Evaluation metrics and reports for bias models."""

from collections.abc import Mapping
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.functions.scores import MAX_STARS, MIN_STARS, rmse
from halfstar.models.bias import CATALOGUE_FACTORS, BiasModel, explain_models
from halfstar.models.cascade import (
    MOVIE_SHRINKAGE,
    USER_SHRINKAGE,
    Cascade,
    Stage,
    tune,
)
from halfstar.models.moments import (
    compute_centred_moments,
    shrunken_effect,
    union_train_validation,
    compute_validation_error,
)
from halfstar.operators.joins import HotKeys, lookup
from halfstar.operators.summaries import top_titles_by_effect
from halfstar.operators.unions import union_with_labels
from halfstar.session import run_concurrently
from halfstar.sources.scratch import materialize
from halfstar.sources.tables import RATING_COLUMNS


def compute_rmse(scored: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return one row with `n_scored`, any extra aggregates, and the `rmse` of `prediction` against `rating`."""
    return scored.agg(
        F.count("*").alias("n_scored"),
        *extra_aggs,
        rmse("rating", F.col("prediction")).alias("rmse"),
    )


def evaluate_group_means(moments: DataFrame) -> DataFrame:
    """Compute the RMSE of predicting each level's unshrunken mean. Rows with unseen levels count in `n_dropped`."""
    n_dropped = F.zeroifnull(F.sum(F.when(F.col("n") == 0, F.col("held_n")))).alias(
        "n_dropped"
    )
    return compute_validation_error(
        moments, F.try_divide("sums", "n"), n_dropped
    ).select("n_scored", "n_dropped", "rmse")


def fit_independent_effects(training: DataFrame, *factors: str) -> BiasModel:
    """Fit an unshrunken effect for each ID factor independently, relative to the global mean."""
    fit_tasks = [
        partial(tune, training, None, stages=[Stage(factor, (0.0,))])
        for factor in factors
    ]
    cascades = run_concurrently(training.sparkSession, *fit_tasks)
    return BiasModel(
        cascades[0].mu, tuple(cascade.stages[0].effect for cascade in cascades)
    )


def evaluate_unseen_policies(scored: DataFrame) -> DataFrame:
    """Return `(policy, n_scored, rmse)` for each policy for handling unseen levels, from one `predict` pass."""
    squared_error = (F.col("rating") - F.col("prediction")) ** 2
    is_seen = F.col("n_unseen") == 0
    metrics = compute_rmse(
        scored,
        F.count_if(is_seen).alias("n_seen"),
        F.sqrt(F.avg(F.when(is_seen, squared_error))).alias("rmse_seen"),
    )
    return metrics.selectExpr(
        "stack(3, 'zero', n_scored, rmse, 'drop', n_seen, rmse_seen,"
        " 'null', n_scored, if(n_seen = n_scored, rmse, NULL)) AS (policy, n_scored, rmse)"
    )


def compute_calibration(scored: DataFrame) -> DataFrame:
    """Compare predicted and actual ratings, grouped by the prediction rounded to the nearest half star.

    `rmse_clipped` is the RMSE after clipping predictions to the rating scale.
    """
    clipped = F.least(F.greatest("prediction", F.lit(MIN_STARS)), F.lit(MAX_STARS))
    return scored.groupBy(
        (F.floor(F.col("prediction") * 2 + 0.5) / 2).alias("predicted_stars")
    ).agg(
        F.count("*").alias("n_scored"),
        F.avg("prediction").alias("mean_prediction"),
        F.avg("rating").alias("mean_rating"),
        rmse("rating", F.col("prediction")).alias("rmse"),
        rmse("rating", clipped).alias("rmse_clipped"),
    )


def evaluate_models(
    models: Mapping[str, BiasModel],
    ratings: DataFrame,
    movies: DataFrame,
    *group_cols: str,
) -> DataFrame:
    """Return `n_scored`, `n_unseen` (rows with an unseen level), `rmse` and `baseline_rmse` per model and group.

    The baseline predicts the model's global mean. All models are scored in one pass over the ratings.
    """
    prefixed_models = [
        replace(model, prefix=f"model_{idx}_")
        for idx, model in enumerate(models.values())
    ]
    metrics = [
        F.struct(
            F.lit(name).alias("model"),
            F.count("*").alias("n_scored"),
            F.count_if(model.n_unseen > 0).alias("n_unseen"),
            rmse("rating", model.prediction).alias("rmse"),
            rmse("rating", F.lit(model.mu)).alias("baseline_rmse"),
        )
        for name, model in zip(models, prefixed_models)
    ]
    with_effects = explain_models(
        prefixed_models, ratings.where(F.isnotnull("rating")), movies
    )
    per_model = (
        with_effects.groupBy(*group_cols)
        .agg(F.array(*metrics).alias("_errors"))
        .select(*group_cols, F.inline("_errors"))
    )
    return per_model.select(
        "model", *group_cols, "n_scored", "n_unseen", "rmse", "baseline_rmse"
    )


def build_leaderboard(
    cascade: Cascade, validation: DataFrame, holdout: DataFrame, movies: DataFrame
) -> DataFrame:
    """Return `(step, model, n_scored, rmse)` from the global mean baseline up to `cascade` on the holdout set.

    All six models and four of their errors reuse the moments materialized during tuning.
    """
    movie_stage = cascade.stages[0]
    user_stage = cascade.stages[1]
    last_stage = cascade.stages[-1]
    independent_model = BiasModel(
        cascade.mu, (movie_stage.effect_alone, user_stage.effect_alone)
    )
    validation = validation.select("user_id", "movie_id", "rating")
    holdout = holdout.select(
        *(
            name
            for name in holdout.columns
            if name in (*RATING_COLUMNS, *CATALOGUE_FACTORS)
        )
    )
    metrics_by_model = {
        "mean": compute_validation_error(movie_stage.moments, F.lit(0.0)),
        "movie": evaluate_group_means(movie_stage.moments).drop("n_dropped"),
        "movie_plus_user": compute_rmse(
            independent_model.predict(validation, narrow=True)
        ),
        "shrunken_movie_plus_user": compute_validation_error(
            user_stage.moments, shrunken_effect(0)
        ),
        "all_shrunken": compute_validation_error(
            last_stage.moments, shrunken_effect(last_stage.effect.lam)
        ),
        "final_holdout": compute_rmse(
            cascade.model.predict(holdout, movies, narrow=True)
        ),
    }
    step = F.array_position(F.lit(list(metrics_by_model)), F.col("model")).cast("int")
    return union_with_labels("model", metrics_by_model).select(step.alias("step"), "*")


def evaluate_by_support(
    training: DataFrame,
    holdout: DataFrame,
    movie_lam: float = MOVIE_SHRINKAGE,
    user_lam: float = USER_SHRINKAGE,
) -> DataFrame:
    """Compute the RMSE with and without shrinkage, grouped by movie and user support (training row count).

    Support is rounded down to a power of ten, and is 0 for an unseen ID. Both models are fitted
    in the same two passes.
    """
    support = F.pow(10, F.length(F.col("n").cast("string")) - 1).cast("bigint")
    moments, mu = compute_centred_moments(union_train_validation(training), "movie_id")
    movies = moments.select(
        "movie_id",
        support.alias("movie_support"),
        shrunken_effect(0).alias("movie_raw"),
        shrunken_effect(movie_lam).alias("movie_shrunken"),
    )
    with_movie_effects = lookup(
        training,
        "movie_id",
        movies.drop("movie_support"),
        hot=HotKeys(moments, F.col("n")),
    )
    users = with_movie_effects.groupBy("user_id").agg(
        F.count("*").alias("n"),
        F.avg(F.col("rating") - mu - F.col("movie_raw")).alias("user_raw"),
        (
            F.sum(F.col("rating") - mu - F.col("movie_shrunken"))
            / (F.count("*") + user_lam)
        ).alias("user_shrunken"),
    )
    users = materialize(users.withColumn("user_support", support).drop("n"))
    hot_keys = HotKeys(holdout)
    scored = lookup(
        lookup(holdout, "movie_id", movies, hot=hot_keys),
        "user_id",
        users,
        hot=hot_keys,
    ).fillna(0)
    rmse_aggs = [
        rmse("rating", mu + F.col(f"movie_{variant}") + F.col(f"user_{variant}")).alias(
            f"rmse_{variant}"
        )
        for variant in ("raw", "shrunken")
    ]
    return scored.groupBy("movie_support", "user_support").agg(
        F.count("*").alias("n_scored"), *rmse_aggs
    )


def top_titles_by_shrunken_effect(
    cascade: Cascade, movies: DataFrame, k: int
) -> DataFrame:
    """Return the top `k` titles by movie effect, which must be the first stage of `cascade`."""
    movie_totals = cascade.stages[0].effect.levels.withColumns(
        {"n_ratings": F.col("n"), "rating_sum": F.col("sums") + F.col("n") * cascade.mu}
    )
    return top_titles_by_effect(movie_totals, movies, k)
