"""Connected components over an edge DataFrame, and in-memory union-find for the edges within a task."""

import numpy as np
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from halfstar.operators.joins import lookup
from halfstar.sources.scratch import materialize, materialize_with, release

EDGES_PER_TASK = 250_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` to `root`, the smallest id in its connected component. The roots themselves are omitted.

    `edges` has two integer columns. Each iteration hooks every root to its smallest neighbour,
    compresses paths by pointer jumping, and relabels the edges with the new roots. Every two
    iterations at least halve the number of roots that still have edges. Only DataFrame operations
    are used, and rows pointing to a giant component's root are spread across tasks to limit skew.
    """
    edges, metrics = materialize_with(
        _contract_edges(edges.toDF("node", "root")), n=F.count("*")
    )
    n_edges, forests = metrics["n"], []
    while n_edges:
        forest = find_tree_roots(
            edges.groupBy("node").agg(F.min("root").alias("root")), n_edges
        )
        forests.append((forest, n_edges))
        previous_edges = edges
        edges, n_edges = _stored(
            _contract_edges(
                _replace_with_root(
                    _replace_with_root(edges, "node", forest), "root", forest
                )
            ),
            n_edges,
        )
        release(previous_edges)
    roots = forests.pop()[0] if forests else edges
    for forest, n_rows in reversed(forests):
        resolved_roots = roots
        roots, _ = _stored(
            _replace_with_root(forest, "root", resolved_roots).union(resolved_roots),
            n_rows,
        )
        release(forest, resolved_roots)
    return roots


def find_tree_roots(parents: DataFrame, n_rows: int) -> DataFrame:
    """Compute and materialize the `root` of each `node` in a forest of about `n_rows` (node, parent) rows."""
    roots, n_changed = _stored(parents.toDF("node", "root"), n_rows)
    while n_changed:
        previous_roots = roots
        forest = roots.select("node", "root")
        with_ancestors = with_root(forest, "root", forest, "above")
        roots, n_changed = _stored(
            with_ancestors, n_rows, F.col("above") != F.col("root"), root="above"
        )
        release(previous_roots)
    return roots


def with_root(
    df: DataFrame, node_col: str, roots: DataFrame, output_col: str
) -> DataFrame:
    """Add the root of each row's `node_col` as `output_col`. A node missing from `roots` is its own root."""
    return lookup(df, node_col, roots.toDF(node_col, output_col)).withColumn(
        output_col, F.coalesce(output_col, node_col)
    )


def _replace_with_root(df: DataFrame, node_col: str, roots: DataFrame) -> DataFrame:
    return (
        with_root(df, node_col, roots, "renamed")
        .withColumn(node_col, F.col("renamed"))
        .drop("renamed")
    )


def _contract_edges(edges: DataFrame) -> DataFrame:
    endpoints = F.greatest("node", "root").alias("node"), F.least("node", "root").alias(
        "root"
    )
    return edges.where("node != root").select(*endpoints).distinct()


def _stored(
    pairs: DataFrame, n_rows: int, counted: Column | None = None, root: str = "root"
) -> tuple[DataFrame, int]:
    """Materialize `pairs`, coalesced for up to about `n_rows` rows, and count all rows or those matching `counted`."""
    coalesced = pairs.coalesce(n_rows // EDGES_PER_TASK + 1)
    observation = Observation()
    count = F.count("*") if counted is None else F.count_if(counted)
    materialized = materialize(
        coalesced.observe(observation, count.alias("n")).select(
            "node", F.col(root).alias("root")
        )
    )
    return materialized, observation.get["n"]


class DisjointSets:
    """Union-find over `range(size)`, which lets a task emit one edge per row instead of every matching pair."""

    def __init__(self, size: int):
        self._parents = np.arange(size)

    def find(self, elements: np.ndarray) -> np.ndarray:
        """Return the root of each element, which is the smallest element in its set."""
        roots = self._parents[elements]
        while not np.array_equal(ancestors := self._parents[roots], roots):
            self._parents[roots] = self._parents[ancestors]
            roots = self._parents[ancestors]
        self._parents[elements] = roots
        return roots

    def unite(self, left: np.ndarray, right: np.ndarray, adjacency: np.ndarray) -> None:
        """Merge the sets of `left[i]` and `right[j]` wherever `adjacency[i, j]` is true."""
        rows, columns = np.nonzero(
            adjacency & (self.find(left)[:, None] != self.find(right))
        )
        left, right = left[rows], right[columns]
        while len(left):
            left, right = self.find(left), self.find(right)
            left, right = left[left != right], right[left != right]
            np.minimum.at(
                self._parents, np.maximum(left, right), np.minimum(left, right)
            )

    def roots(self) -> np.ndarray:
        """Return the root (smallest set member) of every element."""
        return self.find(np.arange(len(self._parents)))
