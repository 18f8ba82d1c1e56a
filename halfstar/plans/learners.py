"""Kernel regression and additive local regression on five numeric predictors.

The predictors are user ID, movie ID, rating timestamp, release year and movie age. Rows with a null
predictor or rating are dropped, and duplicate rows are kept.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.models.additive import cross_validate_additive, fit_additive
from halfstar.models.evaluation import compute_rmse
from halfstar.models.kernel import fit_kernel
from halfstar.models.resampling import Bootstrap
from halfstar.operators.encoding import PREDICTORS
from halfstar.operators.enrich import enrich
from halfstar.operators.ranking import top_k_rows
from halfstar.operators.unions import union_with_labels
from halfstar.plans.tuning import tuned_cascade
from halfstar.session import run_concurrently
from halfstar.sources.published import publish
from halfstar.sources.scratch import materialize, resolve_output_dir, release
from halfstar.sources.tables import RATING_COLUMNS, read_non_null_ratings, read_table

KERNEL_COSTS = tuple(2.0**power / 4 for power in range(10))


def kernel_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the validation ratings using RBF-kernel support vector regression with cost 1."""
    (model,) = fit_kernel(
        materialize(_read_complete_rows(spark, data_dir)), "rating", PREDICTORS
    ).models
    return model.predict(
        _read_complete_rows(spark, data_dir, "validation_ratings")
    ).select(*RATING_COLUMNS, "prediction")


def tune_kernel_cost(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Grid-search ten cost values over 25 bootstrap resamples, then evaluate the refitted best model.

    Writes each resample's `errors` and the refitted `model` under `kernel_regression`.
    """
    output = f"{resolve_output_dir(spark, output_dir)}/kernel_regression"
    training = materialize(_read_complete_rows(spark, data_dir))
    fits = fit_kernel(training, "rating", PREDICTORS, KERNEL_COSTS, Bootstrap.count)
    release(training)
    model = fits.models[fits.trials.best]
    publish(fits.trials.errors(spark), f"{output}/errors")
    model.save(spark, f"{output}/model")
    error = compute_rmse(
        model.predict(_read_complete_rows(spark, data_dir, "validation_ratings"))
    ).select("rmse")
    validation_rmse = F.when(F.col("is_best"), error.scalar()).alias("validation_rmse")
    return fits.trials.summary(spark).select(
        "idx", "cost", "rmse", "is_best", validation_rmse
    )


def additive_loess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the validation ratings as the training mean plus one LOESS term per predictor."""
    model = fit_additive(
        materialize(_read_complete_rows(spark, data_dir)), "rating", PREDICTORS
    )
    predictions = model.predict(
        _read_complete_rows(spark, data_dir, "validation_ratings")
    )
    return predictions.select(*RATING_COLUMNS, "intercept", "terms", "prediction")


def cross_validate_additive_loess(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate the error of the additive model and the mean baseline using five-fold cross-validation.

    Writes `additive_model`, refitted on all rows.
    """
    errors, model = cross_validate_additive(
        _read_complete_rows(spark, data_dir), "rating", PREDICTORS
    )
    model.save(spark, f"{resolve_output_dir(spark, output_dir)}/additive_model")
    return errors


def compare_learners(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank the mean, bias, kernel and additive models by RMSE on the same validation rows.

    Writes one table per model under `validation_predictions`.
    """
    output = resolve_output_dir(spark, output_dir)
    movies = read_table(spark, data_dir, "movies")
    materialize_tasks = (
        partial(materialize, _read_complete_rows(spark, data_dir, name))
        for name in ("ratings", "validation_ratings")
    )
    training, validation = run_concurrently(spark, *materialize_tasks)
    learners = {
        "mean": lambda: validation.withColumn(
            "prediction",
            read_non_null_ratings(spark, data_dir).agg(F.avg("rating")).scalar(),
        ),
        "bias": lambda: tuned_cascade(spark, data_dir).model.predict(
            validation, movies
        ),
        "kernel": lambda: fit_kernel(training, "rating", PREDICTORS)
        .models[0]
        .predict(validation),
        "additive": lambda: fit_additive(training, "rating", PREDICTORS).predict(
            validation
        ),
    }

    def evaluate_learner(name: str) -> DataFrame:
        predictions = learners[name]().select(*RATING_COLUMNS, "prediction")
        return compute_rmse(
            publish(predictions, f"{output}/validation_predictions/{name}")
        )

    errors = run_concurrently(
        spark, *(partial(evaluate_learner, name) for name in learners)
    )
    return top_k_rows(
        union_with_labels("model", dict(zip(learners, errors))),
        ["rmse", "model"],
        len(learners),
    )


def _read_complete_rows(
    spark: SparkSession, data_dir: str, name: str = "ratings"
) -> DataFrame:
    movies = read_table(spark, data_dir, "movies")
    enriched = enrich(
        read_non_null_ratings(spark, data_dir, name),
        movies,
        "release_year",
        "years_since",
    )
    return enriched.where(F.isnotnull("rated_at") & F.isnotnull("release_year"))
