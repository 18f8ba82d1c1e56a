"""Expanding-window backtest of the baseline: predict each year from all earlier years.

A random split leaks future ratings of the same users and movies that the model is scored on. In
production it only has past data, and many users and movies are cold starts.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.functions.dates import utc_year
from halfstar.functions.literals import double_array, long_array
from halfstar.models.cascade import MOVIE_SHRINKAGE, USER_SHRINKAGE
from halfstar.models.moments import (
    merge_moments,
    shrunken_effect,
    subtract_effect,
    compute_validation_error,
)
from halfstar.operators.joins import lookup
from halfstar.operators.summaries import aggregate_ratings
from halfstar.sources.scratch import materialize


def backtest(
    ratings: DataFrame,
    movie_lam: float = MOVIE_SHRINKAGE,
    user_lam: float = USER_SHRINKAGE,
) -> DataFrame:
    """Return metrics for each UTC `year` after the first, using movie and user effects fitted on all earlier years.

    `n_new_movie` and `n_new_user` count the year's ratings whose movie or user has no earlier ratings,
    and `rmse_mean` is the error of predicting the mean of earlier years. All years are fitted in the same
    two passes, and only aggregates are replicated for later years. Ratings without a timestamp are dropped.
    """
    dated_ratings = ratings.select(
        "user_id", "movie_id", "rating", utc_year("rated_at").alias("rated_in")
    ).dropna()
    means = _prior_year_means(dated_ratings)
    movie_moments = materialize(
        _expanding_window_moments(
            dated_ratings, "movie_id", means, lambda year: F.col("rating")
        )
    )

    effect_by_year = F.map_from_entries(
        F.collect_list(F.struct("year", shrunken_effect(movie_lam)))
    )
    movie_effects = materialize(
        movie_moments.groupBy("movie_id").agg(effect_by_year.alias("history"))
    )
    joined = lookup(dated_ratings, "movie_id", movie_effects)
    user_moments = _expanding_window_moments(
        joined,
        "user_id",
        means,
        lambda year: F.col("rating") - F.try_element_at("history", year),
    )

    mean_metrics = compute_validation_error(
        movie_moments,
        F.lit(0.0),
        F.sum("n").alias("n_train"),
        _count_cold_start("movie"),
        by=["year"],
    )
    model_metrics = compute_validation_error(
        user_moments, shrunken_effect(user_lam), _count_cold_start("user"), by=["year"]
    )
    metrics = mean_metrics.withColumnRenamed("rmse", "rmse_mean").join(
        model_metrics.drop("n_scored"), "year"
    )
    return metrics.select(
        "year", "n_train", "n_scored", "n_new_movie", "n_new_user", "rmse_mean", "rmse"
    )


def _prior_year_means(dated_ratings: DataFrame) -> dict[int, float]:
    """Map each year after the first to the mean rating of all earlier years."""
    means, count, total = {}, 0, 0.0
    for row in sorted(aggregate_ratings(dated_ratings, "rated_in").collect()):
        if count:
            means[row["rated_in"]] = total / count
        count = count + row["n_ratings"]
        total = total + row["rating_sum"]
    return means


def _expanding_window_moments(
    dated_ratings: DataFrame,
    key: str,
    means: Mapping[int, float],
    value_fn: Callable[[Column], Column],
) -> DataFrame:
    """Compute moments of `value_fn(year) - means[year]` per `key` and `year`, holding out that year's ratings."""
    holdout_value = value_fn(F.col("rated_in"))
    totals = dated_ratings.groupBy(key, "rated_in").agg(
        F.count("*").alias("count"),
        F.sum(holdout_value * holdout_value).alias("squares"),
        F.array(*(F.sum(value_fn(F.lit(year))) for year in means))
        .cast("array<double>")
        .alias("sum_by_year"),
    )
    years = F.posexplode(long_array(means).cast("array<int>")).alias("position", "year")
    exploded = (
        totals.select("*", years)
        .where("rated_in <= year")
        .withColumn("held", F.expr("rated_in = year"))
    )
    moments = exploded.selectExpr(
        key,
        "year",
        "position",
        "if(held, 0, count) AS n",
        "if(held, 0, sum_by_year[position]) AS sums",
        "if(held, count, 0) AS held_n",
        "if(held, sum_by_year[position], 0) AS held_sums",
        "if(held, squares, 0) AS held_squares",
    )
    return merge_moments(
        subtract_effect(moments, double_array(means.values())[F.col("position")]),
        key,
        "year",
    )


def _count_cold_start(entity: str) -> Column:
    return F.expr(f"sum(if(n = 0, held_n, 0)) AS n_new_{entity}")
