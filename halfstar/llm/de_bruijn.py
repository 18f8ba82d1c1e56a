"""Compacted de Bruijn graph of the repeated word k-grams in a corpus.

Each repeated k-gram is an edge from the node for its first k - 1 words to the node for its last k - 1.
A span of consecutive edges in a document is a walk. A node is a junction unless its in-degree and
out-degree are both 1 and no walk starts or ends there. The graph does not branch between two
junctions, so a walk that takes the first edge must take all the others. Those edges are compacted
into one path, identified by its first edge.

Joining the walks with the junctions therefore finds all paths in one pass regardless of length,
whereas edge-to-edge joins would need one iteration per doubling of path length. The approach follows
Minkin, Pham and Medvedev, "TwoPaCo", Bioinformatics 33(24), 2017.

Nodes are identified by hash. A collision can split a path or merge different paths, but all
traversals of the same words always map to the same offset in the same path.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from halfstar.llm.kmer_edges import Exchange, find_repeated_edge_spans, word_hashes
from halfstar.llm.passages import read_passages
from halfstar.llm.sparse_joins import prefilter_by_keys
from halfstar.llm.words import (
    Words,
    binary_array,
    sizes_to_offsets,
    concat_ranges,
    rolling_hashes,
)
from halfstar.operators.joins import inner_lookup
from halfstar.sources.scratch import materialize, materialize_with, release


@dataclass(frozen=True)
class CompactedGraph:
    """A compacted graph as two materialized DataFrames. Positions are zero-based word offsets.

    `paths` has one row per `path`, with `n_words`, `n_traversals`, and the `source_id` and
    `source_start` of its earliest traversal. `traversals` has the `doc_id`, `start` and `end` of each
    occurrence of a `path`.
    """

    paths: DataFrame
    traversals: DataFrame


def compact_graph(
    texts: DataFrame, k: int, exchange: Exchange = Exchange()
) -> CompactedGraph:
    """Build the graph of repeated word `k`-grams. `texts` must have one `text` per `doc_id` and no nulls."""
    spans = find_repeated_edge_spans(texts, k, exchange)
    hash_nodes = partial(_node_hashes, k - 1, exchange.node_bits)
    walks = materialize(
        read_passages(spans, texts, "nodes", "array<bigint>", hash_nodes)
    )
    junctions = (
        node_degrees(walks)
        .where("n_in != 1 OR n_out != 1 OR is_terminal")
        .select("node")
    )
    junctions, metrics = materialize_with(junctions, n=F.count("*"))

    visits = _explode_walks(walks).select(
        "doc_id", (F.col("start") + F.col("step")).alias("start"), "node", "after"
    )
    candidates = materialize(prefilter_by_keys(visits, "node", junctions, metrics["n"]))
    release(walks)
    traversals = materialize(
        _junction_traversals(inner_lookup(candidates, "node", junctions), k)
    )
    release(junctions, candidates)

    first_traversal = F.min(F.struct("doc_id", "start"))
    paths = traversals.groupBy("path").agg(
        F.max(F.col("end") - F.col("start")).alias("n_words"),
        F.count("*").alias("n_traversals"),
        first_traversal["doc_id"].alias("source_id"),
        first_traversal["start"].alias("source_start"),
    )
    return CompactedGraph(materialize(paths), traversals)


def node_degrees(walks: DataFrame) -> DataFrame:
    """Return each `node` with its in-degree `n_in`, out-degree `n_out`, and whether it `is_terminal` in any walk.

    Degrees are capped at 2. This keeps the aggregation state to a few numbers per node, so each task can
    pre-aggregate before the shuffle no matter how many walks pass through a node.
    """

    def capped_degree(neighbour_col: str) -> Column:
        return (
            F.when(F.min(neighbour_col) < F.max(neighbour_col), 2)
            .when(F.min(neighbour_col).isNotNull(), 1)
            .otherwise(0)
        )

    is_terminal = F.bool_or(F.col("before").isNull() | F.col("after").isNull()).alias(
        "is_terminal"
    )
    visits = _explode_walks(walks.select("nodes").distinct())
    return visits.groupBy("node").agg(
        capped_degree("before").alias("n_in"),
        capped_degree("after").alias("n_out"),
        is_terminal,
    )


def _node_hashes(
    length: int, n_bits: int, words: Words, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Return the hashes of all n-grams of `length` words in each span."""
    sizes = ends - starts
    token_hashes = word_hashes(
        binary_array(*words.spaced()).take(concat_ranges(starts, sizes))
    )
    ngram_hashes = (
        rolling_hashes(token_hashes, length)
        if length
        else np.zeros(len(token_hashes) + 1, np.uint64)
    )
    nodes = (
        ngram_hashes[
            concat_ranges(sizes_to_offsets(sizes)[:-1], sizes - length + 1)
        ].view(np.int64)
        >> 64 - n_bits
    )
    return pa.ListArray.from_arrays(sizes_to_offsets(sizes - length + 1), nodes)


def _explode_walks(walks: DataFrame) -> DataFrame:
    """Explode walks into one row per `step`, with its `node` and neighbours `before` and `after` (null at the ends)."""
    before = F.slice(
        F.array_prepend("nodes", F.lit(None).cast("bigint")), 1, F.size("nodes")
    ).alias("before")
    after = F.slice("nodes", 2, F.size("nodes")).alias("after")
    steps = F.posexplode(
        F.arrays_zip(before, F.col("nodes").alias("node"), after)
    ).alias("step", "visit")
    return walks.select("*", steps).select("*", "visit.*").drop("nodes", "visit")


def _junction_traversals(junction_visits: DataFrame, k: int) -> DataFrame:
    """Return the traversal from each junction visit to the next in its walk. Duplicate visits yield one traversal."""
    next_start = F.lead("start").over(Window.partitionBy("doc_id").orderBy("start"))
    segments = junction_visits.withColumn("arrival", next_start).where(
        "after IS NOT NULL AND arrival > start"
    )
    end = F.col("arrival") + k - 1
    return segments.select(
        F.struct("node", "after").alias("path"), "doc_id", "start", end.alias("end")
    )
