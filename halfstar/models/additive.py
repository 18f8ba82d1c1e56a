"""An additive model with one local linear regression per predictor (Hastie and Tibshirani, 1986).

Each curve is piecewise linear, with knots at the predictor's quantiles. Backfitting then only
needs per-bin sums and the co-occurrence counts of the bins of each predictor pair. Spark
aggregates these for all folds in a single pass, and the iteration runs on the aggregates,
whose size depends on the number of knots rather than the number of rows.
"""

import warnings
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.functions.literals import double_array
from halfstar.functions.scores import rmse
from halfstar.operators.quantiles import rough_quantiles
from halfstar.operators.sampling import deal_folds
from halfstar.sources.published import publish, read_published
from halfstar.sources.tables import create_small_dataframe

SPAN = 0.5
N_INTERVALS = 48
MAX_SWEEPS = 20_000
TOLERANCE = 1e-6

MODEL_SCHEMA = "position int, predictor string, intercept double, knots array<double>, heights array<double>"


@dataclass(frozen=True)
class PiecewiseLinearCurve:
    """A piecewise linear function through `(knots, heights)`, constant beyond the outermost knots."""

    predictor: str
    knots: np.ndarray
    heights: np.ndarray


@dataclass(frozen=True)
class AdditiveModel:
    """The training mean plus one curve per predictor, each with zero mean over the training rows."""

    intercept: float
    curves: tuple[PiecewiseLinearCurve, ...]

    def predict(self, df: DataFrame) -> DataFrame:
        """Add `intercept`, the per-curve `terms` and their sum, `prediction`. Predictors must be non-null."""
        binned = _with_intervals(
            df, {curve.predictor: curve.knots for curve in self.curves}
        )
        intercept = F.lit(self.intercept)
        terms = _additive_terms([self], F.lit(0))
        output_columns = {
            "intercept": intercept,
            "terms": F.array(*terms),
            "prediction": sum(terms, intercept),
        }
        return binned.withColumns(output_columns).select(*df.columns, *output_columns)

    def save(self, spark: SparkSession, path: str) -> None:
        """Publish the model as a table with one row per curve."""
        rows = [
            (position, curve.predictor, self.intercept, curve.knots, curve.heights)
            for position, curve in enumerate(self.curves)
        ]
        publish(create_small_dataframe(spark, rows, MODEL_SCHEMA), path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "AdditiveModel":
        """Load the latest model saved at `path`."""
        rows = sorted(read_published(spark, path).collect())
        curves = (
            PiecewiseLinearCurve(
                row["predictor"], np.array(row["knots"]), np.array(row["heights"])
            )
            for row in rows
        )
        return cls(rows[0]["intercept"], tuple(curves))


class _Tallies(NamedTuple):
    """Sufficient statistics for a fit, indexed by predictor and then by bin.

    `meetings[p, q, i, j]` counts the rows in both bin i of predictor p and bin j of predictor q.
    """

    meetings: np.ndarray
    predictor_sums: np.ndarray
    label_sums: np.ndarray

    @classmethod
    def total(cls, fold_stats: Sequence["_Tallies"]) -> "_Tallies":
        return cls(*map(sum, zip(*fold_stats)))

    @property
    def n_rows(self) -> int:
        return int(self.meetings[0, 0].sum())


def fit_additive(
    df: DataFrame, label: str, predictors: Sequence[str], span: float = SPAN
) -> AdditiveModel:
    """Fit on `df`, which must have no nulls. Each local regression uses the nearest `span` fraction of rows.

    `df` is scanned twice, so it should be materialized.
    """
    knots = _compute_knots(df, predictors)
    (stats,) = _aggregate_fold_stats(df.withColumn("fold", F.lit(1)), label, knots, 1)
    return _backfit(knots, stats, span)


def cross_validate_additive(
    df: DataFrame,
    label: str,
    predictors: Sequence[str],
    span: float = SPAN,
    n_folds: int = 5,
    seed: int = 5,
) -> tuple[DataFrame, AdditiveModel]:
    """Return out-of-fold metrics `(fold, n_total, n_scored, rmse, baseline_rmse)` and a model fitted on all rows.

    The baseline is the mean of the training folds. All fits share the knots, which do not depend on the label.
    """
    df = deal_folds(df.select(label, *predictors), n_folds, seed)
    knots = _compute_knots(df, predictors)
    fold_stats = _aggregate_fold_stats(df, label, knots, n_folds)
    total_stats = _Tallies.total(fold_stats)
    models = [
        _backfit(
            knots,
            _Tallies.total(fold_stats[:holdout] + fold_stats[holdout + 1 :]),
            span,
        )
        for holdout in range(n_folds)
    ]

    model_index = F.col("fold") - 1
    baseline = double_array(model.intercept for model in models)[model_index]
    predictions = {
        "baseline": baseline,
        "prediction": sum(_additive_terms(models, model_index), baseline),
    }
    scored = _with_intervals(df, knots).withColumns(predictions)
    metrics = scored.groupBy("fold").agg(
        F.lit(total_stats.n_rows).cast("bigint").alias("n_total"),
        F.count("*").alias("n_scored"),
        rmse(label, F.col("prediction")).alias("rmse"),
        rmse(label, F.col("baseline")).alias("baseline_rmse"),
    )
    return metrics, _backfit(knots, total_stats, span)


def _compute_knots(df: DataFrame, predictors: Sequence[str]) -> dict[str, np.ndarray]:
    quantiles = rough_quantiles(df, predictors, np.linspace(0, 1, N_INTERVALS + 1))
    if not quantiles:
        raise ValueError("there are no complete rows to fit on")
    return {predictor: np.unique(values) for predictor, values in quantiles.items()}


def _with_intervals(df: DataFrame, knots: dict[str, np.ndarray]) -> DataFrame:
    """Add the bin index `<predictor>_interval`: the number of knots at or below the value."""
    splits = [[-np.inf, *values.tolist(), np.inf] for values in knots.values()]
    bin_columns = [f"{predictor}_interval" for predictor in knots]
    binned = Bucketizer(
        splitsArray=splits, inputCols=list(knots), outputCols=bin_columns
    ).transform(df)
    return binned.withColumns({name: F.col(name).cast("int") for name in bin_columns})


def _additive_terms(
    models: Sequence[AdditiveModel], model_index: Column
) -> list[Column]:
    """Return each curve's value for the model at `model_index`. All models must share the same knots."""
    terms = []
    for curves in zip(*(model.curves for model in models)):
        predictor, knots = curves[0].predictor, curves[0].knots
        heights = np.concatenate(
            [[curve.heights[0], *curve.heights] for curve in curves]
        )
        slopes = np.concatenate(
            [[0, *(np.diff(curve.heights) / np.diff(knots)), 0] for curve in curves]
        )
        bin_index = F.col(f"{predictor}_interval")
        segment_index = model_index * (len(knots) + 1) + bin_index
        knot_offset = F.col(predictor) - double_array([knots[0], *knots])[bin_index]
        terms.append(
            double_array(heights)[segment_index]
            + double_array(slopes)[segment_index] * knot_offset
        )
    return terms


def _aggregate_fold_stats(
    df: DataFrame, label: str, knots: dict[str, np.ndarray], n_folds: int
) -> list[_Tallies]:
    """Compute each fold's sufficient statistics. A row contributes to one flat-indexed cell per predictor pair."""
    predictors = list(knots)
    n_predictors = len(predictors)
    n_bins = N_INTERVALS + 2
    cells = []
    for p, q in combinations_with_replacement(range(n_predictors), 2):
        pair_index = f"((fold - 1) * {n_predictors} + {p}) * {n_predictors} + {q}"
        cell_index = f"(({pair_index}) * {n_bins} + {predictors[p]}_interval) * {n_bins} + {predictors[q]}_interval"
        cells.append(
            F.expr(f"named_struct('cell', {cell_index}, 'x', double({predictors[p]}))")
        )
    exploded = _with_intervals(df, knots).select(label, F.inline(F.array(*cells)))
    cell_stats = (
        exploded.groupBy("cell").agg(F.count("*"), F.sum("x"), F.sum(label)).toArrow()
    )

    dense = np.zeros((3, n_folds * n_predictors * n_predictors * n_bins * n_bins))
    dense[:, cell_stats["cell"].to_numpy()] = [
        column.to_numpy() for column in cell_stats.columns[1:]
    ]
    counts, *sums = dense.reshape(
        3, n_folds, n_predictors, n_predictors, n_bins, n_bins
    )
    symmetric_counts = np.maximum(counts, counts.transpose(0, 2, 1, 4, 3))
    return list(
        map(
            _Tallies,
            symmetric_counts,
            *(np.einsum("fppii->fpi", cell_sums) for cell_sums in sums),
        )
    )


def _backfit(
    knots: dict[str, np.ndarray], stats: _Tallies, span: float
) -> AdditiveModel:
    """Smooth the partial residuals against each predictor in turn until convergence."""
    if not stats.n_rows:
        raise ValueError("there are too few rows to leave a fold out")
    counts = np.einsum("ppii->pi", stats.meetings)
    intercept = stats.label_sums[0].sum() / stats.n_rows
    centres = stats.predictor_sums / np.maximum(counts, 1)
    smoothers = [
        _local_linear_smoother(centres[p], counts[p], curve_knots, span)
        for p, curve_knots in enumerate(knots.values())
    ]
    heights = [np.zeros(len(curve_knots)) for curve_knots in knots.values()]
    bin_means = np.zeros_like(counts)
    for _ in range(MAX_SWEEPS):
        previous_means = bin_means.copy()
        for p, curve_knots in enumerate(knots.values()):
            bin_means[p] = 0
            explained = intercept * counts[p] + np.einsum(
                "qij,qj->i", stats.meetings[p], bin_means
            )
            smoothed = smoothers[p] @ (
                (stats.label_sums[p] - explained) / np.maximum(counts[p], 1)
            )
            heights[p] = (
                smoothed
                - np.interp(centres[p], curve_knots, smoothed)
                @ counts[p]
                / stats.n_rows
            )
            bin_means[p] = np.interp(centres[p], curve_knots, heights[p])
        if np.abs(bin_means - previous_means).max() < TOLERANCE:
            break
    else:
        warnings.warn(
            f"the additive model has not settled after {MAX_SWEEPS} sweeps",
            RuntimeWarning,
        )
    return AdditiveModel(
        float(intercept),
        tuple(map(PiecewiseLinearCurve, knots, knots.values(), heights)),
    )


def _local_linear_smoother(
    centres: np.ndarray, counts: np.ndarray, knots: np.ndarray, span: float
) -> np.ndarray:
    """Return the smoother matrix mapping bin means to the tricube-weighted local linear fit at each knot."""
    matrix = np.zeros((len(knots), len(centres)))
    for row, knot in zip(matrix, knots):
        offsets = centres - knot
        distance_order = np.argsort(np.abs(offsets))
        farthest_bin = distance_order[
            np.searchsorted(counts[distance_order].cumsum(), span * counts.sum())
        ]
        # Widen the bandwidth slightly so that a bin that fills the span by itself still has nonzero weight.
        offsets /= 1.001 * abs(offsets[farthest_bin]) or 1e-9
        weights = counts * (1 - np.minimum(np.abs(offsets), 1) ** 3) ** 3
        weights /= weights.sum()
        mean_offset = weights @ offsets
        variance = weights @ (offsets - mean_offset) ** 2
        row[:] = weights * (
            1 - mean_offset * (offsets - mean_offset) / (variance + 1e-6)
        )
    return matrix
