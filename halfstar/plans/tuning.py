"""Jobs that tune the shrinkage parameter (lambda) of each effect and fit the bias model.

All jobs ignore null ratings and include duplicate rows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.models.bias import BiasModel
from halfstar.models.cascade import DEFAULT_STAGES, Cascade, Stage, tune
from halfstar.models.converged import fit_converged
from halfstar.models.resampling import Bootstrap, KFold, evaluate_shrinkage_grid
from halfstar.operators.unions import union_with_labels
from halfstar.sources.published import publish
from halfstar.sources.scratch import resolve_output_dir
from halfstar.sources.tables import read_non_null_ratings, read_table

# Log-spaced grid from 0.25 to 262,144, doubling every two steps.
WIDE_GRID = tuple(2 ** (step / 2) / 4 for step in range(41))


def tuned_cascade(
    spark: SparkSession, data_dir: str, last_factor: str = DEFAULT_STAGES[-1].factor
) -> Cascade:
    """Fit the default stages through `last_factor` on the training set, tuning on the validation set."""
    num_stages = [stage.factor for stage in DEFAULT_STAGES].index(last_factor) + 1
    return _tune_stages(spark, data_dir, DEFAULT_STAGES[:num_stages])


def load_or_tune_model(
    spark: SparkSession, data_dir: str, model_path: str | None
) -> BiasModel:
    """Load the model saved at `model_path`, or tune the default model if no path is given."""
    return (
        tuned_cascade(spark, data_dir).model
        if model_path is None
        else BiasModel.load(spark, model_path)
    )


def tune_movie_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each lambda for the movie effect on the validation set, and flag the best."""
    return tuned_cascade(spark, data_dir, "movie_id").stages[-1].curve


def tune_user_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each lambda for the user effect, after tuning the movie effect."""
    return tuned_cascade(spark, data_dir, "user_id").stages[-1].curve


def tune_genre_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each lambda for the genre-combination effect, after tuning the two preceding effects."""
    return tuned_cascade(spark, data_dir, "genres").stages[-1].curve


def tune_release_year_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each lambda for the release-year effect, after tuning the three preceding effects.

    These lambdas are negative and amplify the effect. A lambda has no score if `n + lambda` is zero for a year.
    """
    return tuned_cascade(spark, data_dir, "release_year").stages[-1].curve


def tune_age_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each lambda for the years-since-release effect, after tuning the four preceding effects."""
    return tuned_cascade(spark, data_dir, "years_since").stages[-1].curve


def fit_bias_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Tune and fit the five effects, and report each stage's lambda, levels and validation error.

    Writes `bias_model` and `tuning_curves`.
    """
    cascade = tuned_cascade(spark, data_dir)
    cascade.save(resolve_output_dir(spark, output_dir))
    return cascade.summary()


def search_shrinkages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Grid-search all five effects over six orders of magnitude, for datasets whose best lambdas are unknown.

    The default grids are narrow, and a best value on a grid boundary indicates that the optimum lies outside it.
    Returns every stage's tuning curve, and writes `bias_model` and `tuning_curves` under `wide_search`.
    """
    stages = [Stage(stage.factor, WIDE_GRID) for stage in DEFAULT_STAGES]
    cascade = _tune_stages(spark, data_dir, stages)
    cascade.save(f"{resolve_output_dir(spark, output_dir)}/wide_search")
    return cascade.curves()


def shrunken_effects(
    spark: SparkSession, data_dir: str, *, model_path: str | None = None
) -> DataFrame:
    """Export the count, residual sum and effect of every factor level, from a saved or newly tuned model."""
    return load_or_tune_model(spark, data_dir, model_path).all_levels()


def converged_bias_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alternately refit the movie and user effects until they converge."""
    effects_by_factor = {
        effect.factor: effect.levels.select(
            F.col(effect.factor).alias("id"), "n", "effect"
        )
        for effect in fit_converged(read_non_null_ratings(spark, data_dir)).effects
    }
    return union_with_labels("factor", effects_by_factor)


def cross_validate_movie_effect(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Select the movie lambda by five-fold cross-validation on the training set, then refit with it.

    Writes each fold's `errors` and the refitted `model` under `cross_validated_movie_effect`.
    """
    output = f"{resolve_output_dir(spark, output_dir)}/cross_validated_movie_effect"
    return _resample_and_refit(
        read_non_null_ratings(spark, data_dir), KFold(), output
    ).drop("rmse_sd")


def bootstrap_movie_effect(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate each movie lambda's RMSE and its standard deviation from 25 resamples, then refit with the best.

    Writes each resample's `errors` and the refitted `model` under `bootstrapped_movie_effect`.
    """
    output = f"{resolve_output_dir(spark, output_dir)}/bootstrapped_movie_effect"
    return _resample_and_refit(
        read_non_null_ratings(spark, data_dir), Bootstrap(), output
    ).drop("n_scored")


def _tune_stages(
    spark: SparkSession, data_dir: str, stages: Sequence[Stage]
) -> Cascade:
    validation = read_non_null_ratings(spark, data_dir, "validation_ratings")
    return tune(
        read_non_null_ratings(spark, data_dir),
        validation,
        read_table(spark, data_dir, "movies"),
        stages,
    )


def _resample_and_refit(
    ratings: DataFrame, resampler: KFold | Bootstrap, output: str
) -> DataFrame:
    spark = ratings.sparkSession
    stage = DEFAULT_STAGES[0]
    grid_results = evaluate_shrinkage_grid(ratings, stage.factor, stage.grid, resampler)
    publish(grid_results.errors(spark), f"{output}/errors")
    tune(
        ratings, None, stages=[Stage(stage.factor, (stage.grid[grid_results.best],))]
    ).model.save(f"{output}/model")
    return grid_results.summary(spark)
