"""Compute the connected components of similar lines without generating all candidate pairs of each LSH bucket.

1. Each line is compared with its bucket's leader, which resolves a large cluster of near-duplicates with
   one comparison per line. Lines left outside their bucket's largest component are strays (`is_stray`).
2. In buckets with a bounded number of strays, each stray is compared directly with the other lines.
3. A bucket can hold any number of lines just below the threshold, so the remaining buckets use prefix
   filtering: similar lines must share one of their rarest shingles (Xiao, Wang, Lin and Yu, 2008).

No step drops a match, so the result equals that of verifying all pairs, whichever path a bucket takes. Lines
in the same component are never compared, and a bitmap filter prunes most other pairs (Sandes, Teodoro and
Melo, 2020): each shingle of a line flips one of 1,024 parity bits, so the Hamming distance of two bitmaps is
a lower bound on the number of differing shingles. Bitmaps are computed only for lines in buckets with strays.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from halfstar.llm.components import connected_components
from halfstar.llm.line_signatures import MinHashConfig, shingle_hashes
from halfstar.llm.sparse_joins import prefilter_by_keys, bit_mask
from halfstar.operators.joins import inner_lookup, lookup
from halfstar.operators.ranking import top_k_per_group
from halfstar.session import estimate_num_partitions
from halfstar.sources.scratch import materialize, materialize_with, release

# Maximum number of strays a line is compared with per bucket, or per prefix shingle in a single pass.
PIVOTS_PER_PASS = 1_000

PARITY_WORDS = 16
LINES_PER_TASK = 20_000

# Prevents floating-point error from filtering out a pair that is exactly at the threshold.
ROUNDING_TOLERANCE = 1e-6


def find_bucket_collisions(banded: DataFrame) -> tuple[DataFrame, int]:
    """Filter materialized `band_buckets` output to buckets with multiple lines, and return the rows and their count.

    Each row gets its bucket's most frequent line as `leader_id`.
    """
    shared_buckets = banded.groupBy("bucket").count().where("count > 1").drop("count")
    shared_buckets, metrics = materialize_with(shared_buckets, n=F.count("*"))
    candidates = materialize(
        prefilter_by_keys(banded.drop("band"), "bucket", shared_buckets, metrics["n"])
    )
    leader = F.max(F.struct("n_copies", "line_id"))["line_id"].alias("leader_id")
    leaders = materialize(
        candidates.groupBy("bucket")
        .agg(leader, F.count("*").alias("n"))
        .where("n > 1")
        .drop("n")
    )
    members, metrics = materialize_with(
        inner_lookup(candidates.drop("n_copies"), "bucket", leaders), n=F.count("*")
    )
    release(shared_buckets, candidates, leaders)
    return members, metrics["n"]


class LineLinker:
    """Clusters similar lines from a materialized DataFrame of `line_id` and `line`."""

    def __init__(self, texts: DataFrame, n_texts: int, config: MinHashConfig):
        self._texts, self._likeness = texts, config
        self._n_tasks = estimate_num_partitions(
            texts.sparkSession, n_texts, LINES_PER_TASK
        )

    def components(self, members: DataFrame) -> DataFrame:
        """Return the `connected_components` of the similar lines in the output of `find_bucket_collisions`."""
        non_leaders = members.where("line_id != leader_id")
        roots = self._united(non_leaders.select("line_id", "leader_id"))
        unresolved, max_strays = self._with_strays(
            non_leaders.drop("leader_id"), "bucket", roots
        )
        if max_strays:
            roots = self._with_strays_linked(unresolved, max_strays, roots)
        release(unresolved)
        return roots

    def _with_strays_linked(
        self, unresolved: DataFrame, max_strays: int, roots: DataFrame
    ) -> DataFrame:
        """Compare every stray with the candidate lines in its bucket and return the updated components."""
        lines = unresolved.select("line_id").distinct().join(self._texts, "line_id")
        sketches = self._stored(self._outlined(lines))
        is_hot_bucket = F.col("n_strays") > PIVOTS_PER_PASS
        entries = self._stored(
            unresolved.where(~is_hot_bucket).join(sketches, "line_id")
        )
        roots = self._united(
            self._meetings(entries, entries.where("is_stray"), "bucket", F.lit(True)),
            roots,
        )
        prefixes = (
            self._prefixes(unresolved.where(is_hot_bucket), sketches)
            if max_strays > PIVOTS_PER_PASS
            else None
        )
        release(entries, sketches)
        while prefixes is not None:
            pairs, prefixes = self._sharing_a_rare_shingle(prefixes, roots)
            roots = self._united(pairs, roots)
        return roots

    def _shingles(self, line_col: str) -> Column:
        return shingle_hashes(line_col, self._likeness.shingle)

    def _uses(self, lines: DataFrame) -> DataFrame:
        """Explode lines into one row per `line_id` and distinct `shingle`."""
        # With a plain explode, Spark would hash every line a second time to check that the array is non-empty.
        return lines.select(
            "line_id",
            F.explode_outer(F.array_distinct(self._shingles("line"))).alias("shingle"),
        )

    def _outlined(self, lines: DataFrame) -> DataFrame:
        """Compute each line's sketch: its distinct shingle count (`size`) and its `parity` bitmap."""
        bit_index = F.col("shingle").bitwiseAND(64 * PARITY_WORDS - 1)
        shingle_bits = self._uses(lines).withColumns(
            {
                "word": F.shiftright(bit_index, 6),
                "bit": bit_mask(bit_index.bitwiseAND(63)),
            }
        )
        parity_words = (
            F.expr(f"bit_xor(if(word = {word}, bit, 0L))")
            for word in range(PARITY_WORDS)
        )
        return shingle_bits.groupBy("line_id").agg(
            F.count("*").alias("size"), F.array(*parity_words).alias("parity")
        )

    def _with_strays(
        self, df: DataFrame, group_col: str, roots: DataFrame
    ) -> tuple[DataFrame, int]:
        """Keep groups that have strays, adding `component`, `is_stray` and `n_strays`. Also return the max `n_strays`."""
        labeled = self._stored(with_component(df, roots))
        largest = F.max(F.struct("count", "component"))["component"].alias("largest")
        n_strays = (F.sum("count") - F.max("count")).alias("n_strays")
        component_sizes = labeled.groupBy(group_col, "component").count()
        mixed_groups = self._stored(
            component_sizes.groupBy(group_col)
            .agg(largest, n_strays)
            .where("n_strays > 0")
        )
        flagged = inner_lookup(labeled, group_col, mixed_groups).withColumn(
            "is_stray", F.col("component") != F.col("largest")
        )
        result, metrics = materialize_with(
            flagged.drop("largest").coalesce(self._n_tasks), most=F.max("n_strays")
        )
        release(labeled, mixed_groups)
        return result, metrics["most"] or 0

    def _prefixes(self, members: DataFrame, sketches: DataFrame) -> DataFrame:
        """Return each line's prefix (rarest) shingles with its sketch, `buckets` and remaining shingle count `n_left`."""
        lines = members.groupBy("line_id").agg(
            F.collect_list("bucket").alias("buckets")
        )
        lines = self._stored(
            lines.join(sketches, "line_id").join(self._texts, "line_id")
        )
        line_shingles = materialize(self._uses(lines))
        shingle_counts = self._stored(
            line_shingles.groupBy("shingle").count().where("count > 1")
        )
        n_left = F.row_number().over(
            Window.partitionBy("line_id").orderBy(F.desc("count"), "shingle")
        )
        shared_shingles = (
            inner_lookup(line_shingles, "shingle", shingle_counts)
            .withColumn("n_left", n_left)
            .drop("count")
        )
        in_prefix = (
            F.col("n_left") + ROUNDING_TOLERANCE
            >= F.col("size") * self._likeness.threshold
        )
        prefixes = materialize(
            shared_shingles.join(lines.drop("line"), "line_id").where(in_prefix)
        )
        release(lines, line_shingles, shingle_counts)
        return prefixes

    def _sharing_a_rare_shingle(
        self, prefixes: DataFrame, roots: DataFrame
    ) -> tuple[DataFrame, DataFrame | None]:
        """Run one prefix filtering pass. Return its candidate pairs and the remaining `prefixes`, or None when done."""
        entries, max_strays = self._with_strays(prefixes, "shingle", roots)
        pivots = entries.where("is_stray")
        remaining = None
        if max_strays > PIVOTS_PER_PASS:
            pivots = self._stored(
                top_k_per_group(pivots, "shingle", ["line_id"], PIVOTS_PER_PASS)
            )
            remaining = self._stored(
                entries.join(pivots, ["shingle", "line_id"], "left_anti").select(
                    prefixes.columns
                )
            )
        is_candidate = self._suffices(
            F.least("n_left", "other_n_left")
        ) & F.arrays_overlap("buckets", "other_buckets")
        pairs = self._stored(self._meetings(entries, pivots, "shingle", is_candidate))
        release(prefixes, entries, pivots)
        return pairs, remaining

    def _meetings(
        self, entries: DataFrame, pivots: DataFrame, group_col: str, condition: Column
    ) -> DataFrame:
        """Join entries to pivots on `group_col` and return candidate id pairs. Relies on AQE to split skewed groups."""
        others = pivots.withColumnsRenamed(
            {name: f"other_{name}" for name in pivots.columns if name != group_col}
        )
        needs_comparison = F.expr(
            "component != other_component AND (NOT is_stray OR line_id > other_line_id)"
        )
        hamming_distance = F.expr(
            " + ".join(
                f"bit_count(parity[{i}] ^ other_parity[{i}])"
                for i in range(PARITY_WORDS)
            )
        )
        max_overlap = (F.col("size") + F.col("other_size") - hamming_distance) / 2
        candidates = entries.join(others, group_col).where(
            needs_comparison & self._suffices(max_overlap) & condition
        )
        return candidates.select("line_id", "other_line_id")

    def _suffices(self, n_shared: Column) -> Column:
        """Check whether lines with `size` and `other_size` shingles meet the Jaccard threshold given `n_shared`."""
        threshold = self._likeness.threshold
        return n_shared + ROUNDING_TOLERANCE >= (
            F.col("size") + F.col("other_size")
        ) * (threshold / (1 + threshold))

    def _united(self, pairs: DataFrame, *roots: DataFrame) -> DataFrame:
        """Verify the candidate `pairs` and merge the matches into the existing components. Releases its inputs."""
        verified = self._verdicts(pairs)
        merged = connected_components(
            reduce(DataFrame.union, roots, verified.where("is_alike").drop("is_alike"))
        )
        release(verified, pairs, *roots)
        return merged

    def _verdicts(self, pairs: DataFrame) -> DataFrame:
        """Compute `is_alike` for each distinct pair of ids from the exact Jaccard similarity of all their shingles."""
        left = self._stored(
            pairs.toDF("line_id", "other_id").distinct().join(self._texts, "line_id")
        )
        joined = lookup(
            left, "other_id", self._texts.toDF("other_id", "other_line")
        ).coalesce(self._n_tasks)
        hashed = joined.withColumns(
            {"ours": self._shingles("line"), "theirs": self._shingles("other_line")}
        )
        shingle_arrays = {
            "size": "ours",
            "other_size": "theirs",
            "n_shared": F.array_intersect("ours", "theirs"),
        }
        with_sizes = hashed.withColumns(
            {name: F.size(shingles) for name, shingles in shingle_arrays.items()}
        )
        # These sizes include duplicate shingles, so the first check is conservative. The union is used only if it fails.
        n_shared = F.col("n_shared")
        n_union = F.size(F.array_union("ours", "theirs"))
        is_similar = self._suffices(n_shared) | (
            n_shared + ROUNDING_TOLERANCE >= n_union * self._likeness.threshold
        )
        verified = materialize(
            with_sizes.select("line_id", "other_id", is_similar.alias("is_alike"))
        )
        release(left)
        return verified

    def _stored(self, df: DataFrame) -> DataFrame:
        return materialize(df.coalesce(self._n_tasks))


def with_component(df: DataFrame, roots: DataFrame) -> DataFrame:
    """Add the `component` of each row's `line_id`, given the result of `LineLinker.components`."""
    joined = df.join(roots.toDF("line_id", "component"), "line_id", "left")
    return joined.withColumn("component", F.coalesce("component", "line_id"))
