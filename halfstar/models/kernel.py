"""Support-vector regression with an RBF kernel, using a Nystrom approximation.

An exact kernel method needs all pairs of rows. Nystrom features (Williams and Seeger, 2001) reduce it
to a linear problem, whose epsilon-insensitive loss and gradient are sums that Spark aggregates over
all rows. Models for every cost and sample are fitted in the same passes. Sample 0 is the full table,
and the others are its bootstrap resamples.

On a large table these models have similar weights, which allows two optimisations. A row far from the
loss's hinge points contributes the same gradient to every model, so it is aggregated once per sample,
and only the remaining rows once per model. The models also share a warm start: one pilot model is
fitted on a subsample, and every model is then fitted on all of its rows from the pilot's weights.
"""

import math
import warnings
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import astuple, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from halfstar.models.descent import CurvatureHistory, Trial, rowwise_dot, minimise
from halfstar.models.resampling import ResampleScores, TuningResults
from halfstar.operators.blocks import Block, NumericBlocks
from halfstar.operators.quantiles import rough_quantiles
from halfstar.operators.sampling import bootstrap_weight_matrix, with_tickets
from halfstar.session import run_concurrently
from halfstar.sources.published import publish, read_published
from halfstar.sources.tables import create_small_dataframe

# Components with less than this fraction of the largest variance are dropped as numerical noise.
MIN_VARIANCE_RATIO = 1e-6

# Number of rows that each task pairs in memory when estimating gamma.
ROWS_PER_TASK = 500_000

# Screening rows by distance to a hinge point pays off while predictions differ by less than this on a typical row.
MAX_SCREENED_MARGIN = 0.4

# Large tables warm-start from a pilot fit on at least this many rows, sampled at a rate of 1/4 to 1/32.
PILOT_ROWS = 1_000_000
MIN_PILOT_THINNING, MAX_PILOT_THINNING = 4, 32

MODEL_SCHEMA = (
    "columns array<string>, means array<double>, scales array<double>, gamma double,"
    " landmarks array<array<double>>, whitening array<array<double>>, cost double, weights array<double>"
)


@dataclass(frozen=True)
class KernelSettings:
    """Hyperparameters and stopping criteria for kernel regression.

    `gamma` parameterises the kernel `exp(-gamma * distance^2)` on standardised predictors. By default
    it is estimated from pairwise row distances. The fitted function is a weighted sum of kernels
    centred on `n_landmarks` distinct rows, sampled by hash. The weights are fitted on all rows.

    A model has converged when its steps no longer reduce the mean loss by `tolerance`. This takes a few
    passes on typical tables, but can take a hundred if one row is heavily duplicated.
    `max_passes` only guards against non-convergence, and reaching it emits a warning.
    """

    epsilon: float = 0.1
    gamma: float | None = None
    n_landmarks: int = 96
    tolerance: float = 1e-4
    max_passes: int = 1000
    seed: int = 888


@dataclass(frozen=True)
class FeatureMap:
    """Nystrom feature map. `columns`, `means` and `scales` list the label first, then the predictors."""

    columns: tuple[str, ...]
    means: np.ndarray
    scales: np.ndarray
    gamma: float
    landmarks: np.ndarray
    whitening: np.ndarray

    @property
    def size(self) -> int:
        """The number of features: one per row of `whitening`, plus the intercept."""
        return len(self.whitening) + 1

    def apply(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """Return a block's standardised labels and Nystrom features, with one column per input row."""
        labels, kernel_matrix = self.likeness(block)
        return labels, np.vstack(
            [self.whitening.astype(np.float32) @ kernel_matrix, np.ones_like(labels)]
        )

    def likeness(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """Return a block's standardised labels and the kernel matrix between the landmarks and its rows."""
        values = np.stack([block[name] for name in self.columns])
        standardised = ((values - self.means[:, None]) / self.scales[:, None]).astype(
            np.float32
        )
        return standardised[:1], _rbf_kernel(
            self.gamma, self.landmarks.astype(np.float32), standardised[1:]
        )

    def combiner(
        self, weights: np.ndarray
    ) -> Callable[[Block], tuple[np.ndarray, np.ndarray]]:
        """Build a variant of `apply` that returns `weights @ features`, using one matrix product instead of two."""
        coefs = (weights[:, :-1] @ self.whitening).astype(np.float32)
        intercepts = weights[:, -1:].astype(np.float32)

        def project(block: Block) -> tuple[np.ndarray, np.ndarray]:
            labels, kernel_matrix = self.likeness(block)
            values = coefs @ kernel_matrix
            return labels, np.add(values, intercepts, out=values)

        return project


@dataclass(frozen=True)
class KernelModel:
    """A fitted kernel regression model with one weight per feature."""

    features: FeatureMap
    cost: float
    weights: np.ndarray

    def predict(self, df: DataFrame) -> DataFrame:
        """Add an unclipped `prediction` column. The predictors must not be null."""
        gamma = self.features.gamma
        landmarks = self.features.landmarks
        intercept = self.weights[-1]
        coefs = (self.weights[:-1, None] * self.features.whitening).sum(axis=0)

        @F.arrow_udf("double")
        def predict_standardised(*predictors: pa.Array) -> pa.Array:
            # Sum term by term, because the rounding of matrix products varies with the batch.
            axes = [values.to_numpy() for values in predictors]
            sq_dists = (
                sum((axis - coord) ** 2 for axis, coord in zip(axes, landmark))
                for landmark in landmarks
            )
            return pa.array(
                intercept
                + sum(
                    coef * np.exp(-gamma * sq_dist)
                    for coef, sq_dist in zip(coefs, sq_dists)
                )
            )

        column_stats = zip(
            self.features.columns,
            self.features.means.tolist(),
            self.features.scales.tolist(),
        )
        (_, label_mean, label_scale), *predictors = column_stats
        standardised = [
            (F.col(name) - mean) / scale for name, mean, scale in predictors
        ]
        return df.withColumn(
            "prediction", predict_standardised(*standardised) * label_scale + label_mean
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Publish the model as a single-row table."""
        columns, means, scales, gamma, *matrices = astuple(self.features)
        row = (
            columns,
            means,
            scales,
            gamma,
            *map(list, matrices),
            self.cost,
            self.weights,
        )
        publish(create_small_dataframe(spark, [row], MODEL_SCHEMA), path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "KernelModel":
        """Load the latest model saved at `path`."""
        columns, means, scales, gamma, *matrices, cost, weights = read_published(
            spark, path
        ).first()
        features = FeatureMap(
            tuple(columns),
            np.array(means),
            np.array(scales),
            gamma,
            *map(np.array, matrices),
        )
        return cls(features, cost, np.array(weights))


@dataclass(frozen=True)
class KernelFitResult:
    """One model per cost, fitted on all rows, and each cost's scores on the bootstrap resamples."""

    models: tuple[KernelModel, ...]
    trials: TuningResults


def fit_kernel(
    df: DataFrame,
    label: str,
    predictors: Sequence[str],
    costs: Sequence[float] = (1.0,),
    n_resamples: int = 0,
    settings: KernelSettings = KernelSettings(),
) -> KernelFitResult:
    """Fit one model per cost on all of `df` and on each of `n_resamples` bootstrap resamples.

    Each resample is scored on its out-of-bag (OOB) rows, in the label's units. `df` must not contain
    nulls, and should be materialized because it is scanned several times.
    """
    blocks, pilot, features = _prepare_training_data(
        df.select(label, *predictors), n_resamples > 0, settings
    )
    weights, n_oob, oob_sse = _minimise_loss(
        blocks, features, np.array(costs), n_resamples, settings, pilot
    )
    models = tuple(
        KernelModel(features, float(cost), fitted)
        for cost, fitted in zip(costs, weights[0])
    )
    rmse = features.scales[0] * np.sqrt(oob_sse / np.maximum(n_oob, 1)[:, None])
    scored_resamples = np.flatnonzero(n_oob).tolist()
    scores = [
        ResampleScores(resample, int(n_oob[resample]), rmse[resample].tolist())
        for resample in scored_resamples
    ]
    return KernelFitResult(models, TuningResults("cost", costs, scores))


def _prepare_training_data(
    df: DataFrame, use_resampling: bool, settings: KernelSettings
) -> tuple[NumericBlocks, NumericBlocks | None, FeatureMap]:
    """Pack the training data and an optional pilot subsample into blocks, and fit the feature map."""
    spark = df.sparkSession
    columns = tuple(df.columns)
    # Distinguishing duplicate rows requires a shuffle, so only do it when resampling.
    double_cols = [F.col(name).cast("double") for name in columns]
    numeric_df = (
        with_tickets(df, settings.seed).select(*double_cols, "ticket")
        if use_resampling
        else df.select(double_cols)
    )
    observation = Observation()
    metrics = [
        F.array(*map(F.avg, columns)).alias("means"),
        F.array(*map(F.stddev, columns)).alias("scales"),
    ]
    blocks = NumericBlocks(
        numeric_df.observe(observation, F.count("*").alias("n_rows"), *metrics)
    )
    stats = observation.get
    if not stats["n_rows"]:
        raise ValueError("there are no complete rows to fit on")

    subsample_factor = min(stats["n_rows"] // PILOT_ROWS, MAX_PILOT_THINNING)
    in_pilot = (
        F.pmod(
            F.xxhash64(F.lit(settings.seed), *numeric_df.columns),
            F.lit(subsample_factor),
        )
        == 0
    )
    pilot_df = (
        numeric_df.where(in_pilot)
        .select(*columns)
        .repartition(spark.sparkContext.defaultParallelism)
    )
    means = np.array(stats["means"])
    scales = np.array([scale or 1.0 for scale in stats["scales"]])
    points = df.select(*columns[1:])
    pilot, gamma, raw_landmarks = run_concurrently(
        spark,
        lambda: (
            NumericBlocks(pilot_df) if subsample_factor >= MIN_PILOT_THINNING else None
        ),
        lambda: settings.gamma
        or _estimate_gamma(points, stats["n_rows"], scales[1:], settings.seed),
        lambda: _sample_landmarks(points, stats["n_rows"], settings),
    )
    landmarks = (raw_landmarks - means[1:]) / scales[1:]
    variances, eigenvectors = np.linalg.eigh(_rbf_kernel(gamma, landmarks, landmarks.T))
    keep_mask = variances > MIN_VARIANCE_RATIO * variances[-1]
    whitening = np.ascontiguousarray(
        eigenvectors.T[keep_mask] / np.sqrt(variances[keep_mask, None])
    )
    return (
        blocks,
        pilot,
        FeatureMap(columns, means, scales, gamma, landmarks, whitening),
    )


def _estimate_gamma(
    points: DataFrame, n_rows: int, scales: np.ndarray, seed: int
) -> float:
    """Estimate gamma as the mean inverse of the first and last deciles of squared distances (Caputo et al., 2002).

    Rows are hashed into `n_rows // 2` buckets, and each bucket yields the distance between two of its rows.
    Those rarely share an input partition, so repartitioning first avoids shuffling much wider partial aggregates.
    """
    row_hash = F.xxhash64(F.lit(seed), *points.columns)
    scaled_cols = [
        F.col(name) / scale for name, scale in zip(points.columns, scales.tolist())
    ]
    sq_dist = sum(
        (F.max_by(column, row_hash) - F.min_by(column, row_hash)) ** 2
        for column in scaled_cols
    )
    bucket = F.pmod(row_hash, max(n_rows // 2, 1))
    n_tasks = math.ceil(n_rows / ROWS_PER_TASK)
    partitioned_df = points.mapInArrow(_deduplicate_batches, points.schema).repartition(
        n_tasks, bucket
    )
    distances_df = partitioned_df.groupBy(bucket).agg(sq_dist.alias("distance"))
    deciles = rough_quantiles(
        distances_df.where("distance > 0"), ["distance"], [0.1, 0.9]
    )
    return float(np.mean(1 / deciles["distance"])) if deciles else 1.0


def _deduplicate_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deduplicate each batch, so that a heavily duplicated row cannot skew a partition."""
    for batch in batches:
        yield from pa.table(batch).group_by(
            batch.column_names, use_threads=False
        ).aggregate([]).to_batches()


def _sample_landmarks(
    points: DataFrame, n_rows: int, settings: KernelSettings
) -> np.ndarray:
    """Return the distinct rows with the lowest hashes.

    Only rows below a hash threshold are shuffled. The threshold is raised if too few rows qualify.
    """
    unit_hash = (
        F.shiftrightunsigned(F.xxhash64(F.lit(settings.seed), *points.columns), 1)
        / 2.0**63
    )
    threshold = 16 * settings.n_landmarks / n_rows
    while True:
        landmarks = (
            points.where(unit_hash <= threshold)
            .distinct()
            .orderBy(unit_hash)
            .take(settings.n_landmarks)
        )
        if len(landmarks) == settings.n_landmarks or threshold >= 1:
            return np.array(landmarks, np.float64)
        threshold *= 64


def _minimise_loss(
    blocks: NumericBlocks,
    features: FeatureMap,
    costs: np.ndarray,
    n_resamples: int,
    settings: KernelSettings,
    pilot: NumericBlocks | None = None,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the weights per sample and cost, the OOB row counts, and the OOB sums of squared errors.

    Optimisation runs along the principal axes of the features, where the loss curvature is roughly
    proportional to their variances. It starts from the least-squares fits, or from a fit on the `pilot` rows.
    """
    size = features.size
    gram, per_sample = np.split(
        blocks.total(partial(_block_moments, features, n_resamples)), [size * size]
    )
    label_sums, n_in_bag, n_oob = np.split(
        per_sample.reshape(-1, 1, size + 2), [size, size + 1], axis=2
    )
    n_in_bag = np.maximum(n_in_bag, 1)
    axes, variances = _principal_axes(gram.reshape(size, size))
    penalty = np.append(np.ones(len(variances) - 1), 0.0) / (costs[:, None] * n_in_bag)
    start = (label_sums @ axes / n_in_bag / (variances + penalty)).reshape(
        -1, len(variances)
    )
    penalty, stddevs = penalty.reshape(start.shape), np.sqrt(variances)
    whiten = features.combiner((axes / stddevs).T)

    def evaluate(point: np.ndarray, models: np.ndarray) -> Trial:
        samples = models // len(costs)
        penalty_grad = penalty[models] * point
        scaled = point * stddevs
        loss_args = (samples, n_resamples, settings.epsilon)
        if (
            len(point) > len(costs)
            and _max_distance_from_mean(scaled) * math.sqrt(len(stddevs))
            < MAX_SCREENED_MARGIN
        ):
            sums = blocks.total(
                _make_screened_loss_fn(whiten, scaled, *loss_args)
            ).reshape(len(point), -1)
            neg_grad = sums[:, :-1] * stddevs
            loss = sums[:, -1:]
            oob_sse = np.full((len(point), 1), np.nan)
        else:
            sums = blocks.total(
                partial(_block_losses, features, point @ axes.T, *loss_args)
            )
            neg_grad, loss, oob_sse = np.split(
                sums.reshape(len(point), size + 2), [size, size + 1], axis=1
            )
            neg_grad = neg_grad @ axes
        n_rows = n_in_bag[samples, 0]
        return Trial(
            point,
            loss / n_rows + rowwise_dot(penalty_grad, point) / 2,
            penalty_grad - neg_grad / n_rows,
            oob_sse,
        )

    history = CurvatureHistory()
    stop_criteria = (settings.tolerance, settings.max_passes)
    if pilot and (
        n_pilot := pilot.total(
            lambda block: np.array(len(block[features.columns[0]]))
        ).sum()
    ):
        mid_idx = [len(costs) // 2]
        pilot_objective = partial(
            _make_pilot_objective,
            pilot,
            n_pilot,
            features,
            axes,
            penalty[mid_idx],
            settings.epsilon,
        )
        start[:] = minimise(
            pilot_objective,
            start[mid_idx],
            variances,
            penalty[mid_idx],
            *stop_criteria,
            history,
        )[0].point
    best, converged = minimise(
        evaluate, start, variances, penalty, *stop_criteria, history
    )
    if not converged:
        warnings.warn(
            f"the kernel regression has not settled after {settings.max_passes} passes",
            RuntimeWarning,
        )
    weights, oob_sse = best.point @ axes.T, best.extras
    if np.isnan(oob_sse).any():
        oob_sse = blocks.total(
            partial(_block_squared_errors, features.combiner(weights), n_resamples)
        )
    return (
        weights.reshape(-1, len(costs), size),
        n_oob.ravel(),
        oob_sse.reshape(-1, len(costs)),
    )


def _make_pilot_objective(
    pilot: NumericBlocks,
    n_rows: float,
    features: FeatureMap,
    axes: np.ndarray,
    penalty: np.ndarray,
    epsilon: float,
    point: np.ndarray,
    models: np.ndarray,
) -> Trial:
    """Estimate one model's full-table objective from the `n_rows` rows of the pilot subsample."""
    sums = (
        pilot.total(
            partial(_block_losses, features, point @ axes.T, models, 0, epsilon)
        )[None]
        / n_rows
    )
    neg_grad, loss, oob_sse = np.split(sums, [features.size, features.size + 1], axis=1)
    return Trial(
        point,
        loss + rowwise_dot(penalty * point, point) / 2,
        penalty * point - neg_grad @ axes,
        oob_sse,
    )


def _principal_axes(gram: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the centred principal axes of the features and their variances. The last axis is the intercept."""
    means = gram[-1, :-1] / gram[-1, -1]
    variances, eigenvectors = np.linalg.eigh(
        gram[:-1, :-1] / gram[-1, -1] - np.outer(means, means)
    )
    keep_mask = variances > MIN_VARIANCE_RATIO * max(variances[-1], 0.1)
    centred = np.vstack(
        [eigenvectors[:, keep_mask], -means @ eigenvectors[:, keep_mask]]
    )
    return np.column_stack([centred, np.eye(len(gram))[-1]]), np.append(
        variances[keep_mask], 1.0
    )


def _rbf_kernel(gamma: float, landmarks: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Compute the RBF kernel between each row of `landmarks` and each column of `points`."""
    exponents = 2 * gamma * landmarks @ points
    exponents -= gamma * rowwise_dot(landmarks, landmarks)
    exponents -= gamma * np.square(points).sum(axis=0)
    # Clamp the exponent so that negligible values do not become subnormal floats, which are slow on CPUs.
    return np.exp(np.maximum(exponents, -40, out=exponents), out=exponents)


def _bootstrap_weights(block: Block, n_resamples: int, n_rows: int) -> np.ndarray:
    """Return the weight of each row of a block in each sample. Sample 0 has unit weights."""
    unit_weights = np.ones((1, n_rows), np.float32)
    return (
        np.vstack([unit_weights, bootstrap_weight_matrix(block["ticket"], n_resamples)])
        if n_resamples
        else unit_weights
    )


def _block_moments(features: FeatureMap, n_resamples: int, block: Block) -> np.ndarray:
    """Return the flattened Gram matrix, then each sample's feature-label products and in-bag and OOB counts."""
    labels, values = (array.astype(np.float64) for array in features.apply(block))
    row_weights = _bootstrap_weights(block, n_resamples, labels.size)
    per_sample = np.column_stack(
        [
            (row_weights * labels) @ values.T,
            row_weights.sum(axis=1),
            (row_weights == 0).sum(axis=1),
        ]
    )
    return np.concatenate([(values @ values.T).ravel(), per_sample.ravel()])


def _block_losses(
    features: FeatureMap,
    weights: np.ndarray,
    samples: np.ndarray,
    n_resamples: int,
    epsilon: float,
    block: Block,
) -> np.ndarray:
    """Return the negative gradient, loss and OOB sum of squared errors for each model on its sample."""
    labels, values = features.apply(block)
    row_weights = _bootstrap_weights(block, n_resamples, labels.size)[samples]
    errors = labels - weights.astype(np.float32) @ values
    excess = errors - np.clip(errors, -epsilon, epsilon)
    slopes = np.sign(excess) * row_weights
    return np.column_stack(
        [
            slopes @ values.T,
            np.vecdot(slopes, excess),
            np.vecdot(errors * (row_weights == 0), errors),
        ]
    )


def _max_distance_from_mean(weights: np.ndarray) -> float:
    """Return the largest Euclidean distance between a model's weights and the mean weights."""
    return float(np.linalg.norm(weights - weights.mean(axis=0), axis=1).max())


def _make_screened_loss_fn(
    whiten: Callable,
    weights: np.ndarray,
    samples: np.ndarray,
    n_resamples: int,
    epsilon: float,
) -> Callable[[Block], np.ndarray]:
    """Build a function that returns a block's negative gradients and losses, as in `_block_losses`.

    `weights` apply to the features produced by `whiten`. No model's prediction differs from the mean
    model's by more than `radius` times the norm of the row's features. A row farther than that from
    a hinge point has the same linear loss for all models (Portnoy and Koenker, 1997).
    """
    centre = weights.mean(axis=0).astype(np.float32)
    radius = _max_distance_from_mean(weights)
    offsets = (weights - centre).astype(np.float32)

    def compute_screened_losses(block: Block) -> np.ndarray:
        (labels,), values = whiten(block)
        row_weights = _bootstrap_weights(block, n_resamples, labels.size)
        errors = labels - centre @ values
        is_near = np.abs(np.abs(errors) - epsilon) <= radius * np.sqrt(
            np.einsum("ij,ij->j", values, values)
        )

        far_excess = (errors - np.clip(errors, -epsilon, epsilon)) * ~is_near
        far_neg_grad = ((row_weights * np.sign(far_excess)) @ values.T)[samples]
        far_loss = (row_weights @ np.abs(far_excess))[samples] - np.vecdot(
            offsets, far_neg_grad
        )

        near_values = values[:, is_near]
        near_errors = errors[is_near] - offsets @ near_values
        excess = near_errors - np.clip(near_errors, -epsilon, epsilon)
        slopes = np.sign(excess) * row_weights[:, is_near][samples]
        return np.column_stack(
            [
                far_neg_grad + slopes @ near_values.T,
                far_loss + np.vecdot(slopes, excess),
            ]
        )

    return compute_screened_losses


def _block_squared_errors(
    predict: Callable, n_resamples: int, block: Block
) -> np.ndarray:
    """Return the OOB sum of squared errors for each sample and cost."""
    labels, errors = predict(block)
    errors -= labels
    oob_mask = (_bootstrap_weights(block, n_resamples, labels.size) == 0).astype(
        np.float32
    )
    return (
        np.square(errors, out=errors).reshape(len(oob_mask), -1, labels.size)
        @ oob_mask[:, :, None]
    )
