"""Score toxicity with positive-unlabelled (PU) learning, using the whole corpus as the unlabelled set.

Moderation yields confirmed toxic texts but says little about the rest, so the classifier is never
trained on negative examples:

1. The words, stems and bigrams of the positive texts are counted over the whole corpus. Those that
   are significantly overrepresented in the positives are selected as features.
2. The corpus is hash-partitioned into shards. For each shard, a task minimises `pu_risk.PURisk` on the
   positives and that shard's unlabelled texts, and Spark averages the resulting classifiers.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.llm.pu_risk import PURisk, sigmoid
from halfstar.llm.sparse_joins import distinct_texts
from halfstar.llm.word_features import (
    Presence,
    distinct_features,
    lookup_feature_indices,
)
from halfstar.llm.words import bounded_slices
from halfstar.sources.published import publish, read_published
from halfstar.sources.scratch import materialize, materialize_with, scratch_scope
from halfstar.sources.tables import create_small_dataframe

DEFAULT_TOXICITY_THRESHOLD = 0.5

# Fallback class prior, used when none is configured and it cannot be estimated from the labels.
ASSUMED_PRIOR = 0.05

# Minimum toxicity odds ratio and log-likelihood ratio for a feature to be selected.
MIN_ODDS_RATIO, MIN_EVIDENCE = 2.0, 4.0

MODEL_SCHEMA = "features array<bigint>, weights array<double>, bias double"


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. `prior` is the corpus's toxic fraction, by default that of the labelled texts.

    Up to `max_confirmed` positives are sampled by hash. Their `max_candidates` most frequent features
    are counted over the corpus, and the top `max_features` are used in the model. Unlabelled texts are
    never sampled: each is assigned to one shard of about `shard_size` texts.
    """

    prior: float | None = None
    max_confirmed: int = 20_000
    max_candidates: int = 2**18
    max_features: int = 2048
    shard_size: int = 25_000
    sparsity: float = 0.003
    n_steps: int = 300

    def __post_init__(self):
        if self.prior is not None and not 0 < self.prior < 1:
            raise ValueError("the prior must lie between 0 and 1")


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model on binary features: the margin is `bias` plus the `weights` of the `features` present."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        config: TrainingConfig = TrainingConfig(),
    ) -> "ToxicityModel":
        """Train on all `documents`, treating those whose `doc_id` has `toxic` = 1 in `labels` as positives.

        Labels of 0 are only used to estimate the prior, which otherwise falls back to `ASSUMED_PRIOR`.
        Other label values and labels with null ids are ignored. Identical texts are deduplicated, and are
        positive if any of their ids has a positive label; all texts sharing a positive id are positive.
        Null texts are treated as empty. With no positives, as with empty input, every text scores the prior.
        """
        text = F.coalesce(F.make_valid_utf8("text"), F.lit(""))
        texts = documents.select(F.col("doc_id").cast("bigint"), text.alias("text"))
        with scratch_scope():
            summary, metrics = materialize_with(
                _summarise_distinct_texts(texts, labels),
                n=F.count("*"),
                share=F.avg("toxic"),
            )
            prior = config.prior or (
                ASSUMED_PRIOR if metrics["share"] in (None, 0, 1) else metrics["share"]
            )
            if not metrics["share"]:
                return cls(
                    np.empty(0, np.int64), np.empty(0), math.log(prior / (1 - prior))
                )
            corpus = distinct_texts(texts, summary.where("n_rows > 1"))
            toxic_digests = summary.where("toxic = 1").select("digest")
            sampled = materialize(
                toxic_digests.orderBy("digest").limit(config.max_confirmed)
            )
            positives = materialize(
                corpus.join(
                    F.broadcast(sampled),
                    F.xxhash64("text") == sampled["digest"],
                    "left_semi",
                )
            )
            features = _select_features(positives, corpus, metrics["n"], prior, config)
            parameters = _fit_averaged_classifier(
                positives, corpus, metrics["n"], features, prior, config
            )
        is_active = parameters[:-1] > 0
        return cls(
            features[is_active], parameters[:-1][is_active], float(parameters[-1])
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Publish the model as a single-row table."""
        publish(
            create_small_dataframe(
                spark, [(self.features, self.weights, self.bias)], MODEL_SCHEMA
            ),
            path,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ToxicityModel":
        """Load the latest model saved at `path`."""
        features, weights, bias = read_published(spark, path).first()
        return cls(np.array(features, np.int64), np.array(weights, np.float64), bias)

    def score(self, text: Column) -> Column:
        """Score `text` from 0 to 1 (most likely toxic). Nulls are treated as empty; long texts are not truncated."""
        features = self.features
        weights = self.weights
        bias = self.bias

        @F.arrow_udf("double")
        def scores(texts: pa.Array) -> pa.Array:
            return pa.array(
                sigmoid(
                    Presence.from_arrow(
                        lookup_feature_indices(texts, features)
                    ).row_sums(weights)
                    + bias
                )
            )

        return scores(F.make_valid_utf8(text))


def score_toxicity(
    documents: DataFrame,
    model: ToxicityModel,
    threshold: float = DEFAULT_TOXICITY_THRESHOLD,
) -> DataFrame:
    """Return `doc_id`, `score` and `predicted` (1 if the score is at least `threshold`) for each input row.

    The score depends only on the text, so ids may be null or non-unique, duplicate rows get the same score,
    and other columns are ignored. Null and empty texts get the lowest score. Empty input produces empty output.
    """
    scored = documents.select("doc_id", model.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(
    documents: DataFrame,
    model: ToxicityModel,
    threshold: float = DEFAULT_TOXICITY_THRESHOLD,
) -> DataFrame:
    """Filter out the rows that `score_toxicity` would predict as toxic, leaving all columns unchanged."""
    return documents.where(model.score(F.col("text")) < threshold)


def _summarise_distinct_texts(texts: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the `digest`, row count `n_rows` and maximum `toxic` label of each distinct text."""
    labels_by_id = labels.where(F.col("toxic").isin(0, 1)).groupBy(
        F.col("doc_id").cast("bigint").alias("doc_id")
    )
    digests = texts.groupBy("doc_id", F.xxhash64("text").alias("digest")).count()
    labelled = digests.join(
        labels_by_id.agg(F.max(F.col("toxic").cast("int")).alias("toxic")),
        "doc_id",
        "left",
    )
    return labelled.groupBy("digest").agg(
        F.sum("count").alias("n_rows"), F.max("toxic").alias("toxic")
    )


def _select_features(
    positives: DataFrame,
    corpus: DataFrame,
    n_texts: int,
    prior: float,
    config: TrainingConfig,
) -> np.ndarray:
    """Select the features most overrepresented in the positives, ranked by log-likelihood ratio."""
    occurrences = positives.select(
        F.explode(F.arrow_udf(distinct_features, "array<bigint>")("text")).alias(
            "feature"
        )
    )
    frequent = (
        occurrences.groupBy("feature")
        .count()
        .where("count > 1")
        .orderBy(F.desc("count"), "feature")
    )
    candidates, n_positive = (
        column.to_numpy()
        for column in frequent.limit(config.max_candidates).toArrow().columns
    )
    n_total = np.maximum(_count_document_frequencies(corpus, candidates), n_positive)
    base_rate = positives.count() / (n_texts + 1)
    n_unlabelled = n_total - n_positive
    lift = n_positive / n_total / base_rate
    llr = n_positive * np.log(lift) + n_unlabelled * np.log(
        np.maximum(n_unlabelled, 1) / n_total / (1 - base_rate)
    )
    exceeds_min_odds = lift * (1 - prior) > MIN_ODDS_RATIO * (1 - prior * lift)
    significant = np.flatnonzero(exceeds_min_odds & (llr >= MIN_EVIDENCE))
    return candidates[
        significant[
            np.lexsort((candidates[significant], -llr[significant]))[
                : config.max_features
            ]
        ]
    ]


def _count_document_frequencies(corpus: DataFrame, features: np.ndarray) -> np.ndarray:
    """Count the texts that contain each of `features`, pre-aggregating within each partition."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(features), np.int64)
        for texts in (
            batch["text"][row_slice]
            for batch in batches
            for row_slice in bounded_slices(batch["text"])
        ):
            counts += np.bincount(
                Presence.from_arrow(lookup_feature_indices(texts, features)).columns,
                minlength=len(counts),
            )
        yield pa.record_batch(
            {"place": np.arange(len(counts)), "value": counts}
        ).filter(counts > 0)

    return _sum_by_index(
        corpus.mapInArrow(count_partition, "place bigint, value bigint"), len(features)
    )


def _fit_averaged_classifier(
    positives: DataFrame,
    corpus: DataFrame,
    n_texts: int,
    features: np.ndarray,
    prior: float,
    config: TrainingConfig,
) -> np.ndarray:
    """Train one classifier per shard and return the average of their parameters, weighted by shard size."""

    def featurise_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {
                    "digest": batch["digest"],
                    "found": lookup_feature_indices(batch["text"], features),
                }
            )

    def featurise(texts: DataFrame) -> DataFrame:
        return texts.withColumn("digest", F.xxhash64("text")).mapInArrow(
            featurise_partition, "digest bigint, found array<int>"
        )

    positive_matrix = Presence.from_arrow(
        featurise(positives).toArrow().sort_by("digest")["found"]
    )

    def train_shard(shard: pa.Table) -> pa.Table:
        risk = PURisk(
            positive_matrix,
            Presence.from_arrow(shard.sort_by("digest")["found"]),
            prior,
        )
        parameters = risk.minimiser(len(features), config.sparsity, config.n_steps)
        return pa.table(
            {
                "place": np.arange(len(parameters)),
                "value": parameters * len(shard) / n_texts,
            }
        )

    sharded = featurise(corpus).withColumn(
        "shard", F.pmod("digest", math.ceil(n_texts / config.shard_size))
    )
    return _sum_by_index(
        sharded.groupBy("shard").applyInArrow(
            train_shard, "place bigint, value double"
        ),
        len(features) + 1,
    )


def _sum_by_index(partial_sums: DataFrame, size: int) -> np.ndarray:
    indices, sums = (
        column.to_numpy()
        for column in partial_sums.groupBy("place")
        .agg(F.sum("value"))
        .toArrow()
        .columns
    )
    return np.bincount(indices, sums, size)
