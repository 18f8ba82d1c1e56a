"""Jointly fit movie and user effects by ridge regression, using conjugate gradients.

Given the movie effects, the optimal user effects are shrunken means, so only the movie effects are
optimised iteratively. Alternating least squares would take hundreds of passes when a user and a movie
share most of their ratings. Conjugate gradients (Hestenes and Stiefel, 1952) converge in a few.
"""

import logging
import math
from contextlib import closing

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.models.bias import BiasModel, Effect
from halfstar.models.cascade import MOVIE_SHRINKAGE, USER_SHRINKAGE
from halfstar.models.moments import (
    compute_centred_moments,
    shrunken_effect,
    union_train_validation,
)
from halfstar.models.user_blocks import UserBlocks
from halfstar.operators.joins import HotKeys, RepeatedLookup, fits_broadcast
from halfstar.sources.scratch import materialize, materialize_with, release

logger = logging.getLogger(__name__)


def fit_converged(
    ratings: DataFrame,
    movie_lam: float = MOVIE_SHRINKAGE,
    user_lam: float = USER_SHRINKAGE,
    tolerance: float = 9e-4,
    max_iterations: int = 500,
) -> BiasModel:
    """Minimise the squared error with L2 penalties on the movie and user effects, holding mu fixed.

    The returned user effects are exactly optimal for the returned movie effects, and refitting
    the movies against them would change no effect by more than `tolerance`.
    """
    rating_rows = union_train_validation(
        ratings.select("user_id", "movie_id", "rating")
    )
    moments, mu = compute_centred_moments(rating_rows, "movie_id")
    initial_effects = moments.select(
        "movie_id", "n", shrunken_effect(movie_lam).alias("effect")
    )
    centred = rating_rows.select(
        "user_id", "movie_id", (F.col("residual") - mu).alias("residual")
    )
    weight = F.col("n") + movie_lam
    with closing(_Sides(centred, initial_effects, movie_lam, user_lam)) as solver:
        movies = _optimise_movie_effects(
            solver, initial_effects, weight, tolerance, max_iterations
        )
        users = solver.fit_users(movies, F.col("effect"), 1.0)
    movie_levels = movies.select(
        "movie_id", "n", (weight * F.col("effect")).alias("sums"), "effect"
    )
    return BiasModel(
        mu,
        (
            Effect("movie_id", movie_lam, movie_levels),
            Effect("user_id", user_lam, users),
        ),
    )


def _optimise_movie_effects(
    solver: "_Sides",
    movies: DataFrame,
    weight: Column,
    tolerance: float,
    max_iterations: int,
) -> DataFrame:
    """Run conjugate gradient iterations until a refit would change no movie's `effect` by more than `tolerance`."""
    effect = F.col("effect")
    update = F.col("move")
    direction = F.col("direction")
    materialized, _ = solver.refit_movies(movies, effect, 1.0, F.count("*"))
    movies = materialized.withColumns(
        {"move": F.col("refitted") - effect, "direction": F.lit(0.0)}
    )
    prev_sq_norm = math.inf
    for iteration in range(max_iterations):
        max_update, sq_norm = movies.agg(
            F.max(F.abs(update)), F.sum(weight * update * update)
        ).first()
        logger.info(
            "iteration %d: a refit would move a movie by up to %.2g",
            iteration,
            max_update,
        )
        if max_update <= tolerance:
            return movies

        movies = movies.withColumn(
            "direction", update + sq_norm / prev_sq_norm * direction
        ).drop("refitted")
        # Refitting is linear, so running it with the ratings zeroed gives the decrease in `update` per unit step.
        decrease_per_step = direction - F.col("refitted")
        previous = materialized
        materialized, curvature = solver.refit_movies(
            movies, direction, 0.0, F.sum(weight * direction * decrease_per_step)
        )
        release(previous)
        step_size = sq_norm / curvature
        prev_sq_norm = sq_norm
        movies = materialized.withColumns(
            {
                "effect": effect + step_size * direction,
                "move": update - step_size * decrease_per_step,
            }
        )
    raise RuntimeError(
        f"the effects have not settled after {max_iterations} iterations"
    )


class _Sides:
    """Fits user or movie effects to the residuals scaled by `share`, minus the other factor's effects.

    If the catalogue is too large to broadcast, most users are fitted in `UserBlocks`. Only the few
    hot users that are too large for a block are joined, pre-aggregated to one row per user and movie.
    """

    def __init__(
        self, ratings: DataFrame, movies: DataFrame, movie_lam: float, user_lam: float
    ):
        self._lams = {"movie_id": movie_lam, "user_id": user_lam}
        self._blocks = None
        if (
            fits_broadcast(movies)
            or not ratings.where(F.isnull("user_id") | F.isnull("movie_id")).isEmpty()
        ):
            pairs = ratings.withColumn("n", F.lit(1))
        else:
            is_hot_user = F.col("user_id").isin(list(HotKeys(ratings).sizes("user_id")))
            self._blocks = UserBlocks(
                ratings.where(~is_hot_user), movies.agg(F.sum("n")).first()[0], user_lam
            )
            aggregates = F.count("*").alias("n"), F.sum("residual").alias("residual")
            pairs = materialize(
                ratings.where(is_hot_user)
                .groupBy("user_id", "movie_id")
                .agg(*aggregates)
            )
        self._pairs = pairs
        self._by_movie = RepeatedLookup(pairs, "movie_id")
        self._by_user = RepeatedLookup(pairs, "user_id")

    def fit_users(
        self, movies: DataFrame, movie_effect: Column, share: float
    ) -> DataFrame:
        """Fit the user effects in one pass and return a materialized `(user_id, n, sums, effect)` DataFrame."""
        movie_effects = movies.select("movie_id", movie_effect.alias("effect"))
        users = _residual_sums(self._by_movie.join(movie_effects), "user_id", share)
        if self._blocks:
            users = users.unionByName(self._blocks.user_sums(movie_effects, share))
        return materialize(
            users.withColumn("effect", shrunken_effect(self._lams["user_id"]))
        )

    def refit_movies(
        self, movies: DataFrame, movie_effect: Column, share: float, total: Column
    ) -> tuple[DataFrame, float]:
        """Return materialized `movies`, `refitted` against the optimal user effects, and the `total` aggregate."""
        movie_effects = movies.select("movie_id", movie_effect.alias("effect"))
        users = _residual_sums(self._by_movie.join(movie_effects), "user_id", share)
        users = materialize(
            users.select(
                "user_id", shrunken_effect(self._lams["user_id"]).alias("effect")
            )
        )
        with_user_effects = (
            self._pairs.join(F.broadcast(users), "user_id")
            if self._blocks
            else self._by_user.join(users)
        )
        movie_sums = _residual_sums(with_user_effects, "movie_id", share).drop("n")
        if self._blocks:
            partial_sums = movie_sums.unionByName(
                self._blocks.movie_sums(movie_effects, share)
            )
            movie_sums = partial_sums.groupBy("movie_id").agg(
                F.sum("sums").alias("sums")
            )
        joined = movies.join(movie_sums, "movie_id").withColumn(
            "refitted", shrunken_effect(self._lams["movie_id"])
        )
        materialized, metrics = materialize_with(joined.drop("sums"), total=total)
        release(users)
        return materialized, metrics["total"]

    def close(self) -> None:
        for resource in (self._by_movie, self._by_user, self._blocks):
            if resource:
                resource.close()
        release(self._pairs)


def _residual_sums(pairs: DataFrame, factor: str, share: float) -> DataFrame:
    """Return the rating count `n` and residual `sums` per level of `factor`, net of the other factor's `effect`."""
    residual = share * F.col("residual") - F.col("n") * F.col("effect")
    return pairs.groupBy(factor).agg(
        F.sum("n").alias("n"), F.sum(residual).alias("sums")
    )
