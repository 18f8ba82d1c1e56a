"""Near-duplicate detection for embeddings, using exact dual-tree search over cover trees.

Identical vectors are deduplicated first. Each label's distinct vectors are sorted by direction and
split into fixed-size blocks, regardless of the label's size, and one cover tree is built per block.
Spark prunes tree pairs by comparing their top nodes. The remaining pairs are searched in square
tiles, so a tree is shuffled once for a whole row of pairs. Pruning works well on tight clusters but
not on vectors spread evenly over many dimensions. In that case the work within a label is quadratic,
though still distributed across many tasks.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from halfstar.llm.components import DisjointSets, connected_components, with_root
from halfstar.llm.cover_tree import SLACK, CoverTree, chord_distance, find_similar_pairs
from halfstar.llm.sparse_joins import prefilter_by_keys
from halfstar.llm.ties import with_rank
from halfstar.operators.joins import lookup
from halfstar.operators.ranking import add_row_numbers
from halfstar.session import get_shuffle_partitions
from halfstar.sources.scratch import materialize, materialize_with, release

NODE_ARRAYS = dict(
    centres="bigint",
    sizes="bigint",
    radii="double",
    first_children="bigint",
    n_children="bigint",
)
TREE_TYPE = "struct<points:binary,ids:array<bigint>,weights:array<bigint>,{}>".format(
    ",".join(
        f"{name}:array<{element_type}>" for name, element_type in NODE_ARRAYS.items()
    )
)
TOP_NODES_TYPE = "array<struct<centre:array<double>,radius:double>>"

# Tree roots are joined in square tiles of this side length to limit skew. Otherwise a label with,
# say, a third of all vectors would be paired in a single task.
ROOTS_PER_TILE = 256

# Spark compares up to this many top nodes per tree, since a block may span more than one cluster.
MAX_TOP_NODES = 16

# Maximum total size of the trees along one side of a tile, unless a single tree exceeds it.
TILE_BYTES = 64 * 2**20


@dataclass(frozen=True)
class EmbeddingDedupConfig:
    """Minimum cosine similarity for a match (`threshold`) and maximum number of vectors per tree (`block_size`)."""

    threshold: float = 0.98
    block_size: int = 4096


def cluster_embeddings(
    embeddings: DataFrame, nearness: EmbeddingDedupConfig = EmbeddingDedupConfig()
) -> DataFrame:
    """Cluster near-duplicates, returning `vec_id`, `n_links`, `component_id` and `kept` for each input row.

    `component_id` is the smallest id in the row's connected component. Vectors with the same `label`
    and length are compared in double precision. A row matches nothing if its id, label or vector is
    null, or if the vector is empty, all zeros, or has a null or non-finite element. Identical vectors
    match each other. Duplicate rows count as one vector and each get its result. Different vectors or
    labels that share an id are matched independently. Other columns are ignored, and empty input
    produces empty output.
    """
    input_df = embeddings.select(F.col("vec_id").cast("bigint"), "label", "embedding")
    ranked, rank_col = with_rank(
        input_df, "vec_id", F.to_json(F.struct("label", "embedding"))
    )
    vector = F.col("embedding").cast("array<double>")
    is_valid = F.forall(vector, lambda x: F.abs(x) < float("inf")) & F.exists(
        vector, lambda x: x != 0
    )
    valid_df = ranked.where(
        F.col("vec_id").isNotNull() & F.col("label").isNotNull() & is_valid
    )
    space = F.struct("label", F.size(vector).alias("length")).alias("space")
    direction = F.struct(
        *(
            F.array_position(vector, extremum(vector))
            for extremum in (F.array_max, F.array_min)
        )
    )
    digest = F.unhex(F.md5(F.to_json(F.struct(space, vector))))
    hashed = valid_df.select(
        rank_col, "vec_id", space, direction.alias("direction"), digest.alias("digest")
    )
    hashed = materialize(hashed.distinct())
    dedup_aggs = (
        F.min(rank_col).alias("first_id"),
        F.min("vec_id").alias("name"),
        F.count("*").alias("weight"),
    )
    deduplicated = materialize(
        hashed.groupBy("digest", "space", "direction").agg(*dedup_aggs)
    )

    vectors = valid_df.select(F.col(rank_col).alias("first_id"), "embedding")
    trees = materialize(
        _build_trees(deduplicated.drop("digest", "name"), vectors, nearness.block_size)
    )
    matches = materialize(
        _search_tree_pairs(_tiles(trees, nearness), nearness.threshold)
    )
    roots = connected_components(matches.select("first_id", "root"))
    degrees = matches.groupBy("first_id").agg(F.sum("n_links").alias("n_others"))
    with_degrees = with_root(deduplicated, "first_id", roots, "root").join(
        degrees, "first_id", "left"
    )
    n_links = F.coalesce("n_others", F.lit(0)) + F.col("weight") - 1
    clustered = materialize(
        with_degrees.select(
            "digest", "first_id", "name", "root", n_links.alias("n_links")
        )
    )
    component_ids = clustered.where("first_id = root").select(
        "root", F.col("name").alias("component_id")
    )
    by_digest = materialize(
        lookup(
            clustered.select("digest", "n_links", "root"), "root", component_ids
        ).drop("root")
    )
    results = materialize(
        lookup(hashed.select(rank_col, "digest"), "digest", by_digest).drop("digest")
    )
    release(hashed, deduplicated, trees, matches, roots, clustered, by_digest)

    component_id = F.coalesce("component_id", "vec_id")
    return lookup(ranked.select("vec_id", rank_col), rank_col, results).select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def _build_trees(
    deduplicated: DataFrame, vectors: DataFrame, block_size: int
) -> DataFrame:
    """Return one row per block: its `space`, `block` id, `tree`, and `crown` (the top nodes' centres and radii).

    Rows are numbered without the embedding payload. One representative of each duplicate group in
    `vectors` is then joined to its row number and shuffled to its block.
    """
    numbered, n_distinct = add_row_numbers(
        deduplicated, ["space", "direction", "first_id"], "number", start=0
    )
    representatives = prefilter_by_keys(
        vectors, "first_id", deduplicated, n_distinct
    ).dropDuplicates(["first_id"])

    space_type = deduplicated.schema["space"].dataType.simpleString()
    schema = StructType.fromDDL(
        f"space {space_type}, block bigint, crown {TOP_NODES_TYPE}, tree {TREE_TYPE}"
    )
    arrow_schema = to_arrow_schema(schema)

    def build_tree(block: pa.Table) -> pa.Table:
        block = block.sort_by("number")
        points = (
            block["vector"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(block), -1)
        )
        # Scaling by a power of two is exact and prevents overflow or underflow when squaring.
        points = np.ldexp(
            points, -np.frexp(np.abs(points).max(axis=1, keepdims=True))[1]
        )
        tree, order = CoverTree.build(
            points / np.linalg.norm(points, axis=1, keepdims=True)
        )
        fields = {
            "ids": block["first_id"].to_numpy()[order],
            "weights": block["weight"].to_numpy()[order],
        }
        packed = {
            "points": tree.points.tobytes(),
            **fields,
            **{name: getattr(tree, name) for name in NODE_ARRAYS},
        }
        top_nodes = [
            (tree.points[tree.centres[node]], tree.radii[node])
            for node in tree.crown(MAX_TOP_NODES)
        ]
        row = block["space"][0].as_py(), block["number"][0].as_py(), top_nodes, packed
        return pa.table([[value] for value in row], schema=arrow_schema)

    blocks = representatives.join(numbered, "first_id").withColumn(
        "part", F.floor(F.col("number") / block_size)
    )
    repartitioned = blocks.repartition(
        get_shuffle_partitions(deduplicated.sparkSession), "space", "part"
    )
    upcast_df = repartitioned.withColumn(
        "vector", F.col("embedding").cast("array<double>")
    ).drop("embedding", "direction")
    return upcast_df.groupBy("space", "part").applyInArrow(build_tree, schema)


def _candidate_tree_pairs(
    trees: DataFrame, nearness: EmbeddingDedupConfig
) -> DataFrame:
    """Return the (`block`, `partner`) tree pairs in each `space` whose top nodes are close enough to hold a match."""
    stripe = F.floor(F.col("block") / (nearness.block_size * ROOTS_PER_TILE))
    roots = trees.select(
        "space", stripe.alias("stripe"), F.struct("block", "crown").alias("root")
    )
    stripe_bounds = roots.groupBy("space").agg(
        F.min("stripe").alias("first"), F.max("stripe").alias("last")
    )
    roots = roots.join(stripe_bounds, "space")
    left = roots.selectExpr(
        "space", "stripe AS low", "explode(sequence(stripe, last)) AS high", "root AS a"
    )
    right = roots.selectExpr(
        "space",
        "explode(sequence(first, stripe)) AS low",
        "stripe AS high",
        "root AS b",
    )
    pairs = left.join(right, ["space", "low", "high"])
    max_distance = float(chord_distance(nearness.threshold) + SLACK)
    is_candidate = F.exists(
        "a.crown",
        lambda a: F.exists(
            "b.crown", lambda b: _min_node_distance(a, b) <= max_distance
        ),
    )
    candidates = pairs.where((F.col("a.block") <= F.col("b.block")) & is_candidate)
    return candidates.selectExpr("space", "a.block AS block", "b.block AS partner")


def _min_node_distance(left: Column, right: Column) -> Column:
    squared_diffs = F.zip_with(
        left["centre"],
        right["centre"],
        lambda ours, theirs: (ours - theirs) * (ours - theirs),
    )
    distance = F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
    return distance - left["radius"] - right["radius"]


def _tiles(trees: DataFrame, nearness: EmbeddingDedupConfig) -> DataFrame:
    """Replicate each `block` and its `tree` to every `tile` that needs it, with the `partners` to compare there.

    Tiles are as large as `TILE_BYTES` allows while still leaving enough tiles to use all cores.
    """
    pairs, metrics = materialize_with(
        _candidate_tree_pairs(trees, nearness),
        n=F.count("*"),
        length=F.max("space.length"),
    )
    max_trees_per_side = TILE_BYTES // (
        8 * nearness.block_size * (metrics["length"] or 1)
    )
    tile_side = max(
        min(
            max_trees_per_side,
            math.isqrt(
                metrics["n"] // trees.sparkSession.sparkContext.defaultParallelism
            ),
        ),
        1,
    )
    tile_coords = (
        F.floor(F.col(column) / (tile_side * nearness.block_size))
        for column in ("block", "partner")
    )
    tiled = pairs.withColumn("tile", F.xxhash64("space", *tile_coords))
    tile_blocks = tiled.withColumn("used", F.explode(F.array("block", "partner")))
    partners = F.collect_set(
        F.when(F.col("used") == F.col("block"), F.col("partner"))
    ).alias("partners")
    return (
        tile_blocks.groupBy("tile", F.col("used").alias("block"))
        .agg(partners)
        .join(trees.select("block", "tree"), "block")
    )


def _search_tree_pairs(tiles: DataFrame, threshold: float) -> DataFrame:
    """Search each tree pair, returning `first_id`, `n_links` and the local `root` of every vector matched in it."""

    def search_tile(tile: pa.Table) -> pa.Table:
        blocks = tile["block"].to_pylist()
        trees = dict(zip(blocks, map(_deserialize_tree, tile["tree"]), strict=True))
        pairs = (
            (block, partner)
            for block, partners in zip(blocks, tile["partners"].to_pylist())
            for partner in partners
        )
        return pa.Table.from_batches(
            [
                _link_tree_pair(trees[left], trees[right], threshold)
                for left, right in pairs
            ]
        )

    repartitioned = tiles.repartition(
        get_shuffle_partitions(tiles.sparkSession), "tile"
    )
    return repartitioned.groupBy("tile").applyInArrow(
        search_tile, "first_id bigint, n_links bigint, root bigint"
    )


def _link_tree_pair(ours: tuple, theirs: tuple, threshold: float) -> pa.RecordBatch:
    (left, left_ids, left_weights), (right, right_ids, right_weights) = ours, theirs
    is_self_join = left_ids[0] == right_ids[0]
    ids, offset = (
        (left_ids, 0)
        if is_self_join
        else (np.concatenate([left_ids, right_ids]), len(left_ids))
    )
    union_find = DisjointSets(len(ids))
    n_links = np.zeros(len(ids), np.int64)
    for rows, columns, adjacency in find_similar_pairs(left, right, threshold):
        if is_self_join:
            adjacency &= rows[:, None] < columns
        n_links[rows] += adjacency @ right_weights[columns]
        n_links[columns + offset] += left_weights[rows] @ adjacency
        union_find.unite(rows, columns + offset, adjacency)
    return pa.record_batch(
        {"first_id": ids, "n_links": n_links, "root": ids[union_find.roots()]}
    ).filter(n_links > 0)


def _deserialize_tree(
    packed: pa.StructScalar,
) -> tuple[CoverTree, np.ndarray, np.ndarray]:
    ids, weights, *node_arrays = (
        packed[name].values.to_numpy() for name in ("ids", "weights", *NODE_ARRAYS)
    )
    return (
        CoverTree(
            np.frombuffer(packed["points"].as_py()).reshape(len(ids), -1), *node_arrays
        ),
        ids,
        weights,
    )
