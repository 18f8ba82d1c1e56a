"""Hyperparameter tuning on the training data alone, by k-fold cross-validation or the bootstrap."""

from collections.abc import Sequence
from dataclasses import dataclass
from statistics import fmean, stdev
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.functions.literals import double_array
from halfstar.models.moments import score_grid_by_fit, subtract_effect
from halfstar.operators.copies import repeat_rows_distributed
from halfstar.operators.sampling import bootstrap_weight, fold_of_ticket, issue_tickets
from halfstar.sources.scratch import materialize
from halfstar.sources.tables import create_small_dataframe

# `weight` is the number of times a row counts in training. Rows with weight 0 are used for validation.
WEIGHTED_MOMENT_EXPRS = (
    "sum(weight) AS n",
    "sum(weight * rating) AS sums",
    "count_if(weight = 0) AS held_n",
    "sum(if(weight = 0, rating, 0)) AS held_sums",
    "sum(if(weight = 0, rating * rating, 0)) AS held_squares",
)


@dataclass(frozen=True)
class KFold:
    """Split the rows into `count` random folds, and score each with a model trained on the others."""

    count: int = 5
    seed: int = 5

    def weight(self, resample: Column) -> Column:
        """Return a row's training weight in the given resample, derived from its `ticket` column."""
        return (fold_of_ticket(self.count) != resample).cast("int")


@dataclass(frozen=True)
class Bootstrap:
    """Draw `count` resamples with replacement, and score each on its out-of-bag rows."""

    count: int = 25
    seed: int = 888

    def weight(self, resample: Column) -> Column:
        """Return a row's training weight in the given resample, derived from its `ticket` column."""
        return bootstrap_weight(resample)


class ResampleScores(NamedTuple):
    """A resample's 1-based number, its validation row count, and the RMSE of every candidate."""

    resample: int
    n_scored: int
    rmse: Sequence[float | None]


@dataclass(frozen=True)
class TuningResults:
    """Per-resample scores of the `candidates` for the hyperparameter `name`."""

    name: str
    candidates: Sequence[float]
    scores: Sequence[ResampleScores]

    @property
    def best(self) -> int:
        """The index of the candidate with the lowest mean RMSE. Ties go to the first."""
        scored_indices = [
            idx for idx in range(len(self.candidates)) if self._errors_of(idx)
        ]
        return min(
            scored_indices, key=lambda idx: fmean(self._errors_of(idx)), default=0
        )

    def errors(self, spark: SparkSession) -> DataFrame:
        """Return the RMSE for each resample and candidate."""
        rows = [
            (resample, idx, candidate, n_scored, rmse[idx])
            for resample, n_scored, rmse in self.scores
            for idx, candidate in enumerate(self.candidates)
        ]
        return create_small_dataframe(
            spark,
            rows,
            f"resample int, idx int, {self.name} double, n_scored bigint, rmse double",
        )

    def summary(self, spark: SparkSession) -> DataFrame:
        """Return each candidate's total `n_scored`, mean `rmse`, standard deviation `rmse_sd`, and `is_best` flag."""
        n_scored = sum(scores.n_scored for scores in self.scores)
        best_idx = self.best
        rows = []
        for idx, candidate in enumerate(self.candidates):
            errors = self._errors_of(idx)
            rmse_sd = stdev(errors) if len(errors) > 1 else None
            rows.append(
                (
                    idx,
                    candidate,
                    n_scored,
                    fmean(errors) if errors else None,
                    rmse_sd,
                    idx == best_idx,
                )
            )
        schema = f"idx int, {self.name} double, n_scored bigint, rmse double, rmse_sd double, is_best boolean"
        return create_small_dataframe(spark, rows, schema)

    def _errors_of(self, idx: int) -> list[float]:
        return [
            scores.rmse[idx] for scores in self.scores if scores.rmse[idx] is not None
        ]


def evaluate_shrinkage_grid(
    ratings: DataFrame, factor: str, grid: Sequence[float], scheme: KFold | Bootstrap
) -> TuningResults:
    """Score the single-factor model `mu + effect` for every shrinkage in `grid`, on every resample.

    All resamples are fitted and scored in one pass, using moments per resample and level. Rows with
    the same level and rating are interchangeable, so only their counts are shuffled.
    """
    counts_df = ratings.groupBy(factor, "rating").count()
    expanded_df = issue_tickets(
        repeat_rows_distributed(counts_df, "count", "copy", together=[factor]),
        scheme.seed,
    )
    resampled_df = expanded_df.withColumn(
        "resample", F.explode(F.sequence(F.lit(1), F.lit(scheme.count)))
    )
    weighted_df = resampled_df.withColumn("weight", scheme.weight(F.col("resample")))
    moments = materialize(
        weighted_df.groupBy(factor, "resample").agg(*map(F.expr, WEIGHTED_MOMENT_EXPRS))
    )

    means = dict(
        moments.groupBy("resample")
        .agg(F.try_divide(F.sum("sums"), F.sum("n")))
        .dropna()
        .collect()
    )
    mu = double_array(
        means.get(resample_id, 0) for resample_id in range(scheme.count + 1)
    )[F.col("resample")]
    centred_moments = subtract_effect(
        moments.where(F.col("resample").isin(list(means))), mu
    )
    scores = [
        ResampleScores(
            resample,
            grid_scores.n_scored,
            [grid_scores.rmse.get(idx) for idx in range(len(grid))],
        )
        for resample, grid_scores in score_grid_by_fit(
            centred_moments, grid, "resample"
        ).items()
    ]
    return TuningResults("lam", grid, scores)
