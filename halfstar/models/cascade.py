"""Fit the bias model one factor at a time, each on the residuals of the previous stages.

The movie and user stages each scan the ratings once. One more pass aggregates them into cells
grouped by genres, release year and age, and the remaining stages read only those cells. The number
of passes is independent of the grid sizes and the number of catalogue factors.

If the ratings table is large or the movie effects are too large to broadcast, the ratings are shuffled twice in
total, as packed batches: by movie, then by user. The user partitioning is reused for the user stage and the cells.
Every user bucket contributes to most cells, so the partial aggregates are also merged as packed batches.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.functions.dates import utc_year, years_since
from halfstar.models.bias import CATALOGUE_FACTORS, ID_FACTORS, BiasModel, Effect
from halfstar.models.moments import (
    GridScores,
    compute_bucket_moments,
    compute_centred_moments,
    lambda_grid,
    compute_level_moments,
    merge_moments,
    moments_schema,
    score_grid,
    shrunken_effect,
    union_train_validation,
    subtract_effect,
)
from halfstar.operators.enrich import build_movie_lookup
from halfstar.operators.joins import HotKeys, fits_broadcast, lookup, coalesce_if_small
from halfstar.operators.parcels import (
    PACKED_BUCKET_SCHEMA,
    Buckets,
    hash_integers,
    hash_keys,
    ids,
    map_buckets,
    pack_rows,
    packed,
    sum_by_keys,
    get_partition_id,
    should_pack,
)
from halfstar.session import run_concurrently
from halfstar.sources.published import publish
from halfstar.sources.scratch import materialize, release
from halfstar.sources.tables import RATING_COLUMNS, create_small_dataframe

logger = logging.getLogger(__name__)

CURVE_SCHEMA = "idx int, lam double, rmse double, is_best boolean"


@dataclass(frozen=True)
class Stage:
    """A factor and its grid of shrinkage values. Ties go to the earlier value."""

    factor: str
    grid: tuple[float, ...]


DEFAULT_STAGES = (
    Stage("movie_id", lambda_grid(0, 3, 0.05)),
    Stage("user_id", lambda_grid(3, 7, 0.25)),
    Stage("genres", lambda_grid(24, 28, 0.25)),
    Stage("release_year", lambda_grid(-18, -14, 0.25)),
    Stage("years_since", lambda_grid(99, 102, 0.25)),
)

# Default shrinkage of the movie and user effects for jobs that skip tuning.
MOVIE_SHRINKAGE = 1.5
USER_SHRINKAGE = 5.0


class Candidate(NamedTuple):
    """A shrinkage value and its validation RMSE, which is None if it cannot be scored."""

    idx: int
    lam: float
    rmse: float | None
    is_best: bool


@dataclass(frozen=True)
class TunedStage:
    """A stage with its materialized per-level moments, after subtracting all previous effects."""

    factor: str
    grid: tuple[float, ...]
    moments: DataFrame

    @cached_property
    def scores(self) -> GridScores:
        """Validation scores for the shrinkage grid."""
        return score_grid(self.moments, self.grid)

    @cached_property
    def candidates(self) -> list[Candidate]:
        """All candidates in grid order. The best has the lowest RMSE among those that avoid division by zero."""
        rmse_by_idx = self.scores.rmse
        if not rmse_by_idx:
            raise ValueError(
                f"every shrinkage of {self.factor} cancels the count of some level"
            )
        best_idx = min(rmse_by_idx, key=lambda idx: rmse_by_idx[idx] or 0.0)
        logger.info(
            "%s: lambda %g has validation RMSE %s",
            self.factor,
            self.grid[best_idx],
            rmse_by_idx[best_idx],
        )
        return [
            Candidate(idx, lam, rmse_by_idx.get(idx), idx == best_idx)
            for idx, lam in enumerate(self.grid)
        ]

    @property
    def best(self) -> Candidate:
        """The selected candidate."""
        return next(candidate for candidate in self.candidates if candidate.is_best)

    @property
    def curve(self) -> DataFrame:
        """The `candidates` as a DataFrame."""
        return create_small_dataframe(
            self.moments.sparkSession, self.candidates, CURVE_SCHEMA
        )

    @cached_property
    def effect(self) -> Effect:
        """The factor's effect at the selected shrinkage."""
        return self.effect_at(self.best.lam if len(self.grid) > 1 else self.grid[0])

    def effect_at(self, lam: float) -> Effect:
        """Return the factor's effect at shrinkage `lam`."""
        seen_levels = self.moments.where("n > 0")
        return Effect(
            self.factor,
            lam,
            seen_levels.select(
                self.factor, "n", "sums", shrunken_effect(lam).alias("effect")
            ),
        )

    @property
    def effect_alone(self) -> Effect:
        """An ID factor's unshrunken effect relative to the global mean, ignoring previous stages."""
        return replace(
            self, moments=self.moments.withColumn("sums", F.col("centred_sums"))
        ).effect_at(0.0)


@dataclass(frozen=True)
class Cascade:
    """The result of `tune`: the training mean and the tuned stages."""

    mu: float
    stages: tuple[TunedStage, ...]

    @property
    def model(self) -> BiasModel:
        """The bias model built from each stage's selected effect."""
        return BiasModel(self.mu, tuple(stage.effect for stage in self.stages))

    def summary(self) -> DataFrame:
        """Return one row per stage with its selected shrinkage, level count and validation RMSE after that stage."""
        rows = [
            (
                stage_number,
                stage.factor,
                self.mu,
                stage.best.lam,
                stage.scores.n_levels,
                stage.best.rmse,
            )
            for stage_number, stage in enumerate(self.stages, start=1)
        ]
        schema = "stage int, factor string, mu double, lam double, n_levels bigint, rmse double"
        return create_small_dataframe(self._spark, rows, schema)

    def curves(self) -> DataFrame:
        """Return the tuning curves of all stages as one DataFrame."""
        rows = [
            (stage_number, stage.factor, *candidate)
            for stage_number, stage in enumerate(self.stages, start=1)
            for candidate in stage.candidates
        ]
        return create_small_dataframe(
            self._spark, rows, f"stage int, factor string, {CURVE_SCHEMA}"
        )

    def save(self, output_dir: str) -> None:
        """Publish the model as `bias_model` and its tuning curves as `tuning_curves`."""
        run_concurrently(
            self._spark,
            partial(self.model.save, f"{output_dir}/bias_model"),
            partial(publish, self.curves(), f"{output_dir}/tuning_curves"),
        )

    @property
    def _spark(self) -> SparkSession:
        return self.stages[0].moments.sparkSession


def tune(
    training: DataFrame,
    validation: DataFrame | None,
    movies: DataFrame | None = None,
    stages: Sequence[Stage] = DEFAULT_STAGES,
) -> Cascade:
    """Fit `stages` in order on `training`, selecting the shrinkage with the lowest RMSE on `validation` for each.

    The search is a single greedy pass: earlier stages stay frozen, and a stage is kept even if it does not
    reduce the error. ID factors must come first; catalogue factors follow and require `movies`.
    """
    id_stages = [stage for stage in stages if stage.factor in ID_FACTORS]
    catalogue_stages = [stage for stage in stages if stage.factor in CATALOGUE_FACTORS]
    if (
        not id_stages
        or id_stages + catalogue_stages != list(stages)
        or len({stage.factor for stage in stages}) < len(stages)
    ):
        raise ValueError(
            f"stages must be some of {list(ID_FACTORS)}, then any of {list(CATALOGUE_FACTORS)}, each once"
        )
    if catalogue_stages and movies is None:
        raise ValueError("the movies are needed to fit catalogue factors")

    ratings = union_train_validation(
        *(df.select(*RATING_COLUMNS) for df in (training, validation) if df is not None)
    )
    moments, mu = compute_centred_moments(ratings, id_stages[0].factor)
    tuned_stages = [
        TunedStage(
            id_stages[0].factor,
            id_stages[0].grid,
            moments.withColumn("centred_sums", F.col("sums")),
        )
    ]
    ratings = ratings.withColumns(
        dict.fromkeys(["residual", "centred"], F.col("residual") - mu)
    )
    factors = [stage.factor for stage in catalogue_stages]
    if (
        factors
        and [stage.factor for stage in id_stages] == list(ID_FACTORS)
        and _needs_bucketing(tuned_stages[0])
    ):
        user_stage, cells = _tune_user_stage_and_build_cells(
            ratings, tuned_stages[0], id_stages[1], movies, factors
        )
        tuned_stages.append(user_stage)
    else:
        for stage in id_stages[1:]:
            tuned_stages.append(
                _tune_id_stage(_compute_residuals(ratings, tuned_stages), stage)
            )
        cells = (
            materialize(_aggregate_cells(ratings, tuned_stages, movies, factors))
            if factors
            else None
        )
    if factors:
        tuned_stages += _tune_on_cells(coalesce_if_small(cells), catalogue_stages)
        release(cells)
    return Cascade(mu, tuple(tuned_stages))


def fit_baseline(
    training: DataFrame,
    movie_lam: float = MOVIE_SHRINKAGE,
    user_lam: float = USER_SHRINKAGE,
) -> BiasModel:
    """Fit the movie effect and then the user effect with fixed shrinkage values."""
    return tune(
        training,
        None,
        stages=(Stage("movie_id", (movie_lam,)), Stage("user_id", (user_lam,))),
    ).model


def refit(
    model: BiasModel, training: DataFrame, movies: DataFrame | None = None
) -> BiasModel:
    """Refit `model` on new ratings, keeping its factors, their order and their shrinkage values.

    If a negative shrinkage makes a level's denominator zero, that level's effect is set to 0.
    """
    fitted = tune(
        training,
        None,
        movies,
        [Stage(effect.factor, (effect.lam,)) for effect in model.effects],
    ).model
    return BiasModel(
        fitted.mu,
        tuple(
            replace(effect, levels=effect.levels.fillna(0.0, "effect"))
            for effect in fitted.effects
        ),
    )


def _select_effects(stage: TunedStage) -> DataFrame:
    return stage.effect.levels.select(stage.factor, "effect")


def _needs_bucketing(by_movie: TunedStage) -> bool:
    """Check the rating count as well as the movie effects, as the user effects can exceed the broadcast limit first."""
    if not fits_broadcast(_select_effects(by_movie)):
        return True
    return should_pack(
        coalesce_if_small(by_movie.moments).agg(F.expr("sum(n + held_n)")).first()[0]
    )


def _subtract_joined_effect(moments: DataFrame) -> DataFrame:
    return subtract_effect(moments, F.zeroifnull("effect")).drop("effect")


def _hot_keys(stage: TunedStage) -> HotKeys:
    return HotKeys(stage.moments, F.expr("n + held_n"))


def _update_residual(ratings: DataFrame) -> DataFrame:
    return ratings.withColumn(
        "residual", F.col("residual") - F.zeroifnull("effect")
    ).drop("effect")


def _compute_residuals(ratings: DataFrame, stages: Sequence[TunedStage]) -> DataFrame:
    for stage in stages:
        ratings = _update_residual(
            lookup(ratings, stage.factor, _select_effects(stage), hot=_hot_keys(stage))
        )
    return ratings


def _tune_id_stage(ratings: DataFrame, stage: Stage) -> TunedStage:
    moments = compute_level_moments(
        ratings, stage.factor, centred_sums="sum(if(held, 0, centred))"
    )
    return TunedStage(stage.factor, stage.grid, materialize(moments))


def _tune_user_stage_and_build_cells(
    ratings: DataFrame,
    by_movie: TunedStage,
    stage: Stage,
    movies: DataFrame,
    factors: Sequence[str],
) -> tuple[TunedStage, DataFrame]:
    """Return the tuned user `stage` and the materialized cells after it, fetching all movie columns in one join."""
    movie_lookup = build_movie_lookup(movies, *factors)
    year_columns = {"year": utc_year("rated_at")} if "years_since" in factors else {}
    projected = ratings.withColumns(year_columns).select(
        "user_id", "movie_id", "held", "centred", *year_columns
    )
    movie_features = (
        _select_effects(by_movie)
        .withColumnRenamed("effect", "of_movie")
        .join(movie_lookup, "movie_id", "full")
    )
    movie_buckets = Buckets.of(by_movie.moments, "movie_id", F.expr("n + held_n"))
    user_buckets = Buckets.of(ratings, "user_id")
    movie_columns = movie_lookup.columns[1:]
    group_keys = [*movie_columns, *year_columns]
    fields = {
        field.name: field
        for field in (*projected.schema.toNullable(), *movie_lookup.schema.toNullable())
    }

    def partition_by_movie(batch: pa.Table) -> pa.Table:
        return movie_buckets.deal(
            batch, hash_integers(ids(batch, "user_id")) + get_partition_id()
        )

    def partition_by_user(bucket: pa.Table) -> pa.Table:
        # Sorting by movie creates runs of repeated values, so the movie effect compresses better than the residual.
        return user_buckets.deal(
            bucket.sort_by("movie_id").drop_columns("movie_id"), get_partition_id()
        )

    def compute_user_moments(bucket: pa.Table) -> list[pa.Table]:
        return [
            compute_bucket_moments(
                bucket,
                _bucket_residuals(bucket, "of_movie"),
                ["user_id"],
                centred_sums=bucket["centred"],
            )
        ]

    def pack_cell_moments(bucket: pa.Table) -> pa.Table:
        partials = compute_bucket_moments(
            bucket, _bucket_residuals(bucket, "of_movie", "effect"), group_keys
        )
        partials = partials.sort_by([(key, "ascending") for key in group_keys])
        return pack_rows(
            partials, hash_keys(partials, movie_columns) % user_buckets.count
        )

    packed_by_movie = movie_buckets.gathered(packed(projected, partition_by_movie))
    packed_by_user = user_buckets.gathered(
        movie_buckets.joined(
            packed_by_movie, movie_features, partition_by_user, PACKED_BUCKET_SCHEMA
        )
    ).persist()
    try:
        user_partials = map_buckets(
            packed_by_user,
            compute_user_moments,
            moments_schema([fields["user_id"]], "centred_sums"),
        )
        user_moments = user_partials.groupBy("user_id").agg(
            *(F.sum(name).alias(name) for name in user_partials.columns[1:])
        )
        user_stage = TunedStage(stage.factor, stage.grid, materialize(user_moments))
        packed_by_cell = user_buckets.gathered(
            user_buckets.joined(
                packed_by_user,
                _select_effects(user_stage),
                pack_cell_moments,
                PACKED_BUCKET_SCHEMA,
            )
        )
        cells = map_buckets(
            packed_by_cell,
            lambda partials: [sum_by_keys(partials, group_keys)],
            moments_schema([fields[key] for key in group_keys]),
        )
        if year_columns:
            cells = cells.withColumn(
                "years_since", years_since(F.col("year"), F.col("release_year"))
            )
        return user_stage, materialize(merge_moments(cells, *factors))
    finally:
        packed_by_user.unpersist()


def _bucket_residuals(bucket: pa.Table, *effect_columns: str) -> np.ndarray:
    """Subtract `effect_columns` from the bucket's centred ratings, treating nulls as 0."""
    return reduce(
        np.subtract,
        (
            bucket[name].fill_null(0.0).to_numpy()
            for name in ("centred", *effect_columns)
        ),
    )


def _aggregate_cells(
    ratings: DataFrame,
    stages: Sequence[TunedStage],
    movies: DataFrame,
    factors: Sequence[str],
) -> DataFrame:
    """Aggregate the residual moments after the ID stages, grouped by the catalogue `factors`.

    The ratings are pre-aggregated to one row per movie and year before any join on `movie_id`.
    """
    user_stages = [stage for stage in stages if stage.factor == "user_id"]
    yearly_moments = compute_level_moments(
        _compute_residuals(ratings, user_stages),
        "movie_id",
        utc_year("rated_at").alias("year"),
    )
    for stage in stages:
        if stage.factor == "movie_id":
            yearly_moments = _subtract_joined_effect(
                yearly_moments.join(_select_effects(stage), "movie_id", "left")
            )
    enriched = yearly_moments.join(
        build_movie_lookup(movies, *CATALOGUE_FACTORS), "movie_id", "left"
    )
    with_age = enriched.withColumn(
        "years_since", years_since(F.col("year"), F.col("release_year"))
    )
    return merge_moments(with_age, *factors)


def _tune_on_cells(cells: DataFrame, stages: Sequence[Stage]) -> list[TunedStage]:
    hot_keys, tuned_stages = HotKeys(cells), []
    for stage in stages:
        if tuned_stages:
            cells = _subtract_joined_effect(
                lookup(
                    cells,
                    tuned_stages[-1].factor,
                    _select_effects(tuned_stages[-1]),
                    match_nulls=True,
                    hot=hot_keys,
                )
            )
        tuned_stages.append(
            TunedStage(
                stage.factor,
                stage.grid,
                materialize(merge_moments(cells, stage.factor)),
            )
        )
    return tuned_stages
