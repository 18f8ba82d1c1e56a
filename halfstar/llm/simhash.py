"""Near-duplicate detection with SimHash (Charikar, 2002), using vantage-point trees for exact neighbour search.

Fingerprints are deduplicated first. The top levels of the trees partition them into shards that overlap
at their boundaries. Oversized shards are split again with new vantage points in further rounds. Each task
then builds the rest of its shard's tree and computes pairwise Hamming distances within each leaf.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.llm.components import DisjointSets, connected_components, with_root
from halfstar.llm.sparse_joins import left_join_sparse
from halfstar.llm.ties import with_rank
from halfstar.llm.vantage_tree import HammingMetric, VantageTree, forest_metrics
from halfstar.llm.words import (
    LOWER_CASE_TABLE,
    Words,
    bounded_slices,
    sizes_to_offsets,
    concat_ranges,
)
from halfstar.operators.joins import lookup
from halfstar.operators.ranking import top_k_per_group
from halfstar.session import get_shuffle_partitions
from halfstar.sources.scratch import materialize, materialize_with, release

LEAF_SIZE = 256

# Approximate number of shards per fingerprint in a small corpus, where shards are shrunk to keep all tasks busy.
EXPECTED_SHARD_FAN_OUT = 16

# Maximum sample size for splitting an oversized shard. All of its salt buckets fit the same tree on this sample.
SHARD_SAMPLE_SIZE = 512


@dataclass(frozen=True)
class SimHashConfig:
    """SimHash settings: `shingle` words per shingle, and a Hamming distance threshold of `max_distance` (inclusive).

    The routing trees are fitted on at most `sample_size` fingerprints and target `shard_size` fingerprints
    per shard. Every fingerprint is routed through them, so these two settings affect only performance.
    """

    shingle: int = 4
    max_distance: int = 4
    shard_size: int = 20_000
    sample_size: int = 16_384


def simhash(text: Column, shingle_size: int = SimHashConfig.shingle) -> Column:
    """Compute the SimHash: the bits set in over half of the shingles' XXH64 hashes (seed 42), or 0 for no words.

    Text is split on ASCII whitespace and A-Z is lowercased. The words of a shingle are joined by a single
    space, duplicate shingles all count, and a text shorter than `shingle_size` words forms one shingle.
    """

    @F.arrow_udf("bigint")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [
                    _compute_fingerprints(texts[chunk], shingle_size)
                    for chunk in bounded_slices(texts)
                ]
            )
        )

    return simhash_udf(text)


def group_near_duplicates(
    documents: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id` (the minimum id in its connected component) for each row.

    Null and empty texts have fingerprint 0 and are matched like any other. Texts are never truncated.
    Duplicate rows each get a result. A row with a null id still connects other rows, and its
    `component_id` is null only if every id in its component is null. Other columns are ignored, and
    empty input produces empty output.
    """
    fingerprints_df = materialize(
        documents.select(
            "doc_id", simhash(F.col("text"), config.shingle).alias("fingerprint")
        )
    )
    return group_fingerprints(fingerprints_df, config)


def group_fingerprints(
    fingerprints_df: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Add `component_id` to a materialized DataFrame of `doc_id` and `fingerprint`."""
    distinct_df = fingerprints_df.groupBy("fingerprint").agg(
        F.min("doc_id").alias("first_id")
    )
    distinct_df, stats = materialize_with(distinct_df, n=F.count("*"))
    roots_df = connected_components(
        _spanning_edges(partition_into_tiles(distinct_df, stats["n"], config), config)
    )
    with_root_df = materialize(with_root(distinct_df, "fingerprint", roots_df, "root"))
    component_ids_df = materialize(
        with_root_df.groupBy("root").agg(F.min("first_id").alias("component_id"))
    )
    mapping_df = materialize(
        lookup(with_root_df, "root", component_ids_df).select(
            "fingerprint", "component_id"
        )
    )
    release(distinct_df, roots_df, with_root_df, component_ids_df)
    return lookup(fingerprints_df, "fingerprint", mapping_df)


def drop_near_duplicates(
    documents: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Keep the row with the minimum id in each `group_near_duplicates` component, with all columns unchanged.

    Duplicate rows are reduced to one. Different texts that share an id are treated as separate documents,
    ordered by hash. Rows with a null id are all kept, since they cannot be distinguished.
    """
    ranked_df, rank_col = with_rank(documents)
    texts_df = ranked_df.select(F.col(rank_col).alias("doc_id"), "text").where(
        "doc_id IS NOT NULL"
    )
    grouped_df = group_near_duplicates(texts_df, config)
    by_id_df = grouped_df.groupBy("doc_id").agg(
        F.min("component_id").alias("component_id"), F.count("*").alias("n_rows")
    )
    is_canonical = F.col("doc_id") == F.col("component_id")
    duplicates_df = by_id_df.where(~is_canonical | (F.col("n_rows") > 1)).select(
        "doc_id", is_canonical.alias("stays")
    )
    duplicates_df, stats = materialize_with(
        duplicates_df, n_repeated=F.count_if("stays")
    )
    flagged_df, keep_col = left_join_sparse(ranked_df, F.col(rank_col), duplicates_df)
    release(duplicates_df)
    deduped_df = flagged_df.where(F.col(keep_col).isNull())
    if stats["n_repeated"]:
        deduped_df = deduped_df.union(
            flagged_df.where(F.col(keep_col)).dropDuplicates([rank_col])
        )
    return deduped_df.drop(rank_col, keep_col)


def _compute_fingerprints(texts: pa.Array, shingle_size: int) -> np.ndarray:
    words = Words.of(texts, LOWER_CASE_TABLE)
    buffer, offsets = words.spaced()
    non_empty = np.flatnonzero(words.counts)
    lengths = np.minimum(words.counts[non_empty], shingle_size)
    n_shingles = words.counts[non_empty] - lengths + 1
    first_words = concat_ranges(words.firsts[non_empty], n_shingles)
    slices = map(
        slice,
        offsets[first_words].tolist(),
        (offsets[first_words + np.repeat(lengths, n_shingles)] - 1).tolist(),
    )
    hashes = np.fromiter(
        map(
            xxhash.xxh64_intdigest,
            map(buffer.tobytes().__getitem__, slices),
            repeat(42),
        ),
        np.uint64,
    )
    fingerprints = np.zeros(len(texts), np.uint64)
    starts = sizes_to_offsets(n_shingles)[:-1]
    for bit in np.arange(64, dtype=np.uint64):
        n_set = np.add.reduceat(hashes >> bit & 1, starts)
        fingerprints[non_empty] |= (2 * n_set > n_shingles).astype(np.uint64) << bit
    return fingerprints.view(np.int64)


def partition_into_tiles(
    distinct_df: DataFrame, n_distinct: int, config: SimHashConfig
) -> DataFrame:
    """Assign each `fingerprint` to tiles of bounded size, so that every near-duplicate pair shares a tile.

    A `shard` over twice the target size is split recursively. Only a shard that vantage points cannot split,
    such as a dense cluster of near duplicates, is salted, with one tile per (`low`, `high`) pair of salt buckets.
    """
    shards_df = _assign_initial_shards(distinct_df, n_distinct, config)
    final_dfs = []
    while True:
        sizes_df = shards_df.groupBy("shard").agg(
            F.ceil(F.count("*") / (2 * config.shard_size)).alias("n_pieces")
        )
        oversized_df, stats = materialize_with(
            sizes_df.where("n_pieces > 1"), n=F.count("*")
        )
        with_size_df = lookup(shards_df, "shard", oversized_df).fillna(1, "n_pieces")
        final_dfs.append(with_size_df.where("n_pieces = 1"))
        if not stats["n"]:
            break
        split_df = _split_large_shards(with_size_df.where("n_pieces > 1"), config)
        final_dfs.append(split_df.where("n_pieces > 0"))
        shards_df = split_df.where("n_pieces = 0").drop("n_pieces")
    replicated_df = reduce(DataFrame.unionByName, final_dfs).withColumn(
        "other", _explode_salts()
    )
    salt_cols = F.least(_hash_salt(), "other").alias("low"), F.greatest(
        _hash_salt(), "other"
    ).alias("high")
    return replicated_df.select("shard", *salt_cols, "fingerprint")


def _hash_salt() -> Column:
    return F.pmod(F.xxhash64("fingerprint"), "n_pieces")


def _explode_salts() -> Column:
    return F.explode(F.sequence(F.lit(0), F.col("n_pieces") - 1))


def _fit_routing_tree(
    sample: np.ndarray, metrics: tuple[HammingMetric, ...], leaf_fraction: float
) -> VantageTree:
    """Fit a tree that targets `leaf_fraction` of the fingerprints per leaf, as far as the `sample` size allows."""
    return VantageTree(
        sample.view(np.uint64), metrics, max(math.ceil(len(sample) * leaf_fraction), 8)
    )


def _route_to_leaves(
    tree: VantageTree, fingerprints: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of leaf ids and fingerprints, with one entry per leaf a fingerprint is routed to."""
    leaves, members = zip(*tree.route(fingerprints.view(np.uint64)), strict=True)
    return (
        np.repeat(leaves, [len(indices) for indices in members]),
        fingerprints[np.concatenate(members)],
    )


def _assign_initial_shards(
    distinct_df: DataFrame, n_distinct: int, config: SimHashConfig
) -> DataFrame:
    """Materialize one row per `fingerprint` and assigned `shard`. The shard id modulo the tree count is its tree."""
    sample_df = (
        distinct_df.select("fingerprint")
        .orderBy(F.xxhash64("fingerprint"))
        .limit(config.sample_size)
    )
    sample = sample_df.toArrow()["fingerprint"].to_numpy()
    leaf_fraction = min(
        config.shard_size / max(n_distinct, 1),
        EXPECTED_SHARD_FAN_OUT / get_shuffle_partitions(distinct_df.sparkSession),
    )
    trees = [
        _fit_routing_tree(sample, metrics, leaf_fraction)
        for metrics in forest_metrics(config.max_distance)
    ]

    def route_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tree_index, tree in enumerate(trees):
                leaves, fingerprints = _route_to_leaves(
                    tree, batch["fingerprint"].to_numpy()
                )
                yield pa.record_batch(
                    {
                        "shard": leaves * len(trees) + tree_index,
                        "fingerprint": fingerprints,
                    }
                )

    return materialize(
        distinct_df.select("fingerprint").mapInArrow(
            route_batches, "shard bigint, fingerprint bigint"
        )
    )


def _split_large_shards(oversized_df: DataFrame, config: SimHashConfig) -> DataFrame:
    """Materialize the rows in new shards with `n_pieces` = 0, or unchanged where tiling would need no more rows."""
    forest = forest_metrics(config.max_distance)
    sample_size = min(config.sample_size, SHARD_SAMPLE_SIZE)
    samples_df = materialize(
        top_k_per_group(
            oversized_df, "shard", [F.xxhash64("shard", "fingerprint")], sample_size
        )
    )

    def split_bucket(bucket: pa.Table, sample_table: pa.Table) -> pa.Table:
        shard, n_buckets = (
            sample_table[name][0].as_py() for name in ("shard", "n_pieces")
        )
        sample = sample_table.sort_by("rank")["fingerprint"].to_numpy()
        tree = _fit_routing_tree(
            sample, forest[shard % len(forest)], 1 / (2 * n_buckets)
        )
        leaf_fractions = np.bincount(_route_to_leaves(tree, sample)[0]) / len(sample)
        if (
            not len(bucket)
            or leaf_fractions @ np.maximum(leaf_fractions * n_buckets, 1) >= n_buckets
        ):
            return bucket.select(["shard", "fingerprint", "n_pieces"])
        leaves, fingerprints = _route_to_leaves(tree, bucket["fingerprint"].to_numpy())
        shard_ids = ((xxhash.xxh64_intdigest(b"%d" % shard) >> 8) + leaves) * len(
            forest
        ) + shard % len(forest)
        return pa.table(
            {
                "shard": shard_ids,
                "fingerprint": fingerprints,
                "n_pieces": np.zeros_like(shard_ids),
            }
        )

    buckets = oversized_df.withColumn("piece", _hash_salt()).groupBy("shard", "piece")
    cogrouped = buckets.cogroup(
        samples_df.withColumn("piece", _explode_salts()).groupBy("shard", "piece")
    )
    split_df = materialize(
        cogrouped.applyInArrow(
            split_bucket, "shard bigint, fingerprint bigint, n_pieces bigint"
        )
    )
    release(samples_df)
    return split_df


def _spanning_edges(tiles_df: DataFrame, config: SimHashConfig) -> DataFrame:
    """Return the edges of a spanning forest per tile, with the same connectivity as all its near-duplicate pairs."""
    forest = forest_metrics(config.max_distance)
    max_distance = config.max_distance

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        signed = tile["fingerprint"].to_numpy()
        unsigned = signed.view(np.uint64)
        union_find = DisjointSets(len(tile))
        for _, leaf in VantageTree(
            unsigned, forest[tile["shard"][0].as_py() % len(forest)], LEAF_SIZE
        ).route(unsigned):
            for start in range(0, len(leaf), LEAF_SIZE):
                left = leaf[start : start + LEAF_SIZE]
                right = leaf[start:]
                is_match = (
                    np.bitwise_count(unsigned[left][:, None] ^ unsigned[right])
                    <= max_distance
                )
                if np.count_nonzero(is_match) > len(left):
                    union_find.unite(left, right, is_match)
        roots = signed[union_find.roots()]
        return pa.table({"fingerprint": signed, "root": roots}).filter(signed != roots)

    partitioned_df = tiles_df.repartition(
        get_shuffle_partitions(tiles_df.sparkSession), "shard", "low", "high"
    )
    return partitioned_df.groupBy("shard", "low", "high").applyInArrow(
        find_tile_edges, "fingerprint bigint, root bigint"
    )
