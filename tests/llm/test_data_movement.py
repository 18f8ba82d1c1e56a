"""Tests for the number of rows shuffled by the near-duplicate searches."""

import numpy as np

from halfstar.llm import embedding_dedup
from halfstar.llm.embedding_dedup import EmbeddingDedupConfig, cluster_embeddings
from halfstar.llm.simhash import SimHashConfig, partition_into_tiles
from halfstar.sources.tables import create_small_dataframe
from tests.comparing import spark_to_pandas


def test_fingerprint_replication_factor_grows_sublinearly_with_corpus_size(spark):
    replication_factors = []
    for size in (1_000, 16_000):
        fingerprints = spark.range(size, numPartitions=2).selectExpr(
            "xxhash64(id) AS fingerprint"
        )
        tiles = spark_to_pandas(
            partition_into_tiles(
                fingerprints, size, SimHashConfig(shard_size=250, sample_size=48)
            )
        )
        assert tiles.groupby(["shard", "low", "high"]).size().max() < 1_200
        replication_factors.append(len(tiles) / size)
    assert replication_factors[1] < 3 * replication_factors[0]


def test_distant_tree_pairs_are_pruned_and_trees_are_shuffled_once_per_tile(
    spark, monkeypatch
):
    rng = np.random.default_rng(1)
    original_tiles = embedding_dedup._tiles
    captured_tiles = []
    points = np.repeat(rng.normal(size=(4, 16)), 250, axis=0) + rng.normal(
        0, 0.01, (1_000, 16)
    )

    def spy_tiles(*args):
        result = original_tiles(*args)
        captured_tiles.append(spark_to_pandas(result.drop("tree")))
        return result

    monkeypatch.setattr(embedding_dedup, "_tiles", spy_tiles)
    rows = [(vec_id, point, 0) for vec_id, point in enumerate(points)]
    embeddings = create_small_dataframe(
        spark, rows, "vec_id bigint, embedding array<double>, label int"
    )
    actual = cluster_embeddings(
        embeddings, EmbeddingDedupConfig(block_size=20)
    ).collect()
    assert sorted(actual) == [
        (vec_id, 249, vec_id - vec_id % 250, vec_id % 250 == 0)
        for vec_id in range(1_000)
    ]
    n_pairs = captured_tiles[0].partners.map(len).sum()
    assert len(captured_tiles[0]) < n_pairs / 2 and n_pairs < 50 * 51 / 2 / 3
