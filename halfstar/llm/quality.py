"""Score text quality with regularised quadratic discriminant analysis (Friedman, 1989).

Each class is modelled as a Gaussian over a few surface statistics of the text, which apply to any
space-delimited language. Spark aggregates the per-class moments over all labelled rows, and only
those sums are collected to the driver.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.llm.sparse_joins import prefilter_by_keys
from halfstar.llm.text_statistics import STATISTICS, compute_statistics
from halfstar.llm.words import bounded_slices
from halfstar.sources.published import publish, read_published
from halfstar.sources.scratch import materialize_with, scratch_scope
from halfstar.sources.tables import create_small_dataframe

DEFAULT_QUALITY_THRESHOLD = 0.7

MODEL_SCHEMA = (
    "quality int, mean array<double>, factor array<array<double>>, log_prior double"
)


@dataclass(frozen=True)
class CovarianceShrinkage:
    """Weights for shrinking each class covariance towards the `pooled` covariance, then towards a `spherical` one.

    The spherical target uses the class's mean variance, with statistics scaled to a pooled variance of 1.
    """

    pooled: float = 0.7
    spherical: float = 0.05


@dataclass(frozen=True)
class Gaussian:
    """A class-conditional Gaussian: its mean, the Cholesky factor of its covariance, and the class's log prior."""

    mean: np.ndarray
    factor: np.ndarray
    log_prior: float

    def log_density(self, statistics: np.ndarray) -> np.ndarray:
        """Return log(prior * density) for each row, up to a constant shared by all classes."""
        whitened = np.linalg.solve(self.factor, (statistics - self.mean).T)
        return (
            self.log_prior
            - np.log(self.factor.diagonal()).sum()
            - (whitened**2).sum(axis=0) / 2
        )

    def posterior(self, other: "Gaussian", statistics: np.ndarray) -> np.ndarray:
        """Return the posterior probability of this class for each row, with `other` as the only alternative."""
        return (
            1
            + np.tanh(
                (self.log_density(statistics) - other.log_density(statistics)) / 2
            )
        ) / 2


@dataclass(frozen=True)
class QualityModel:
    """A binary quality classifier with one Gaussian for poor texts and one for good texts."""

    poor: Gaussian
    good: Gaussian

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        shrinkage: CovarianceShrinkage = CovarianceShrinkage(),
    ) -> "QualityModel":
        """Fit the model on every document whose `doc_id` has a `quality` of 0 or 1 in `labels`.

        Other labels and null ids are ignored. Labels are deduplicated, but documents are not. Every text
        with a given id is paired with every label for that id. If either class has no examples, as with
        empty input, the model falls back to the prior: every text scores the fraction of good examples,
        with add-one smoothing.
        """
        with scratch_scope():
            return cls.from_moments(
                _compute_class_moments(_build_training_examples(documents, labels)),
                shrinkage,
            )

    @classmethod
    def from_moments(
        cls, moments: np.ndarray, shrinkage: CovarianceShrinkage = CovarianceShrinkage()
    ) -> "QualityModel":
        """Fit the model from each class's sum of outer products of the vector `[1, *statistics]`."""
        counts = moments[:, 0, 0]
        identity = np.eye(moments.shape[1] - 1)
        log_priors = np.log((counts + 1) / (counts.sum() + 2))
        if not counts.all():
            return cls(
                *(
                    Gaussian(np.zeros(len(identity)), identity, log_prior)
                    for log_prior in log_priors
                )
            )
        means = moments[:, 0, 1:] / counts[:, None]
        covariances = (
            moments[:, 1:, 1:] / counts[:, None, None]
            - means[:, :, None] * means[:, None, :]
        )
        pooled = np.average(covariances, axis=0, weights=counts) + 1e-4 * identity
        factors = []
        for covariance in covariances:
            blended = (
                (1 - shrinkage.pooled) * covariance
                + shrinkage.pooled * pooled
                + 1e-9 * identity
            )
            spherical = (
                (blended.diagonal() / pooled.diagonal()).mean() * pooled * identity
            )
            factors.append(
                np.linalg.cholesky(
                    (1 - shrinkage.spherical) * blended
                    + shrinkage.spherical * spherical
                )
            )
        return cls(*map(Gaussian, means, factors, log_priors))

    def save(self, spark: SparkSession, path: str) -> None:
        """Publish the model, including its Cholesky factors, as a table with one row per class."""
        rows = [
            (quality, gaussian.mean, list(gaussian.factor), gaussian.log_prior)
            for quality, gaussian in enumerate(vars(self).values())
        ]
        publish(create_small_dataframe(spark, rows, MODEL_SCHEMA), path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "QualityModel":
        """Load the latest model saved at `path`."""
        rows = sorted(read_published(spark, path).collect())
        return cls(
            *(
                Gaussian(np.array(mean), np.array(factor), log_prior)
                for _, mean, factor, log_prior in rows
            )
        )

    def probabilities(self, statistics: np.ndarray) -> np.ndarray:
        """Return the probability of the good class for each row of statistics."""
        return self.good.posterior(self.poor, statistics)

    def score(self, text: Column) -> Column:
        """Return the probability that `text` is good. Null is treated as empty, and long texts are not truncated."""
        poor, good = self.poor, self.good

        @F.arrow_udf("double")
        def score_udf(texts: pa.Array) -> pa.Array:
            return pa.array(good.posterior(poor, _compute_batch_statistics(texts)))

        return score_udf(text)


def text_statistics(text: Column) -> Column:
    """Return an array column with the `STATISTICS` of each text."""

    @F.arrow_udf("array<double>")
    def statistics_udf(texts: pa.Array) -> pa.Array:
        values = _compute_batch_statistics(texts)
        return pa.ListArray.from_arrays(
            np.arange(len(values) + 1, dtype=np.int32) * len(STATISTICS), values.ravel()
        )

    return statistics_udf(text)


def score_quality(
    documents: DataFrame,
    model: QualityModel,
    threshold: float = DEFAULT_QUALITY_THRESHOLD,
) -> DataFrame:
    """Return `doc_id`, `score` and `predicted` (1 if the score is at least `threshold`) for each input row.

    The score depends only on the text, so ids may be null, duplicate rows get the same score, and other
    columns are ignored. Null and empty texts are scored as texts with no words, and empty input
    produces empty output.
    """
    scored = documents.select("doc_id", model.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_low_quality(
    documents: DataFrame,
    model: QualityModel,
    threshold: float = DEFAULT_QUALITY_THRESHOLD,
) -> DataFrame:
    """Return the rows of `documents` that score at least `threshold`, with all columns unchanged."""
    return documents.where(model.score(F.col("text")) >= threshold)


def _build_training_examples(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the statistics `x` and `quality` of each labelled document. A prefilter skips most unlabelled ones."""
    doc_id = F.col("doc_id").cast("bigint")
    valid_labels = (
        labels.where(F.col("quality").isin(0, 1))
        .select(doc_id, F.col("quality").cast("int"))
        .distinct()
    )
    valid_labels, metrics = materialize_with(valid_labels, n=F.count("*"))
    candidates = prefilter_by_keys(
        documents.select(doc_id, "text"), "doc_id", valid_labels, metrics["n"]
    )
    return candidates.select("doc_id", text_statistics(F.col("text")).alias("x")).join(
        valid_labels, "doc_id"
    )


def _compute_class_moments(examples: DataFrame) -> np.ndarray:
    terms = F.array_prepend("x", 1.0)
    outer_product = F.flatten(
        F.transform(
            "terms", lambda left: F.transform("terms", lambda right: left * right)
        )
    )
    cells = examples.withColumn("terms", terms).select(
        "quality", F.posexplode(outer_product).alias("cell", "product")
    )
    moments = np.zeros((2, (len(STATISTICS) + 1) ** 2))
    for quality, cell, total in (
        cells.groupBy("quality", "cell").agg(F.sum("product")).collect()
    ):
        moments[quality, cell] = total
    return moments.reshape(2, len(STATISTICS) + 1, -1)


def _compute_batch_statistics(texts: pa.Array) -> np.ndarray:
    return np.concatenate(
        [compute_statistics(texts[chunk]) for chunk in bounded_slices(texts)]
    )
