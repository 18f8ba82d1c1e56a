"""Approximate aggregates from mergeable sketches, for logs where an exact result needs too costly a shuffle.

Null ratings are ignored throughout.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.functions.dates import utc_year
from halfstar.operators.summaries import aggregate_ratings
from halfstar.sources.tables import read_non_null_ratings

# 2^16 registers give a standard error of 0.4%.
DISTINCT_SKETCH_BITS = 16

PERCENTILES = (1, 25, 50, 75, 90, 99)
# The relative rank error is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2_000

HEAVY_HITTER_THRESHOLD = 0.0015
# With this many counters, the error of a count is at most 0.022% of all ratings.
MAX_TRACKED_MOVIES = 10_000

NUM_MERGE_GROUPS = 256


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct user and movie counts per UTC year and overall, in one pass."""
    id_columns = {"n_users": "user_id", "n_movies": "movie_id"}
    grouped = _with_merge_group(read_non_null_ratings(spark, data_dir)).groupBy(
        utc_year("rated_at").alias("year"), "group"
    )
    yearly_sketches = grouped.agg(
        F.count("*").alias("n_ratings"),
        *(
            F.hll_sketch_agg(column, DISTINCT_SKETCH_BITS).alias(name)
            for name, column in id_columns.items()
        ),
    )
    periods = F.array(
        F.coalesce(F.col("year").cast("string"), F.lit("unknown")), F.lit("all")
    )
    return (
        yearly_sketches.withColumn("period", F.explode(periods))
        .groupBy("period")
        .agg(
            F.sum("n_ratings").alias("n_ratings"),
            *(_estimate_distinct_count(name).alias(name) for name in id_columns),
        )
    )


def approx_activity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the rating count and the mean rating, across users and across movies."""
    probabilities = [percentile / 100 for percentile in PERCENTILES]

    def estimate_quantiles(entity: str) -> DataFrame:
        totals = aggregate_ratings(
            read_non_null_ratings(spark, data_dir), f"{entity}_id"
        )
        measures = {
            f"{entity}_count": F.col("n_ratings").cast("double"),
            f"{entity}_mean": F.col("mean_rating"),
        }
        estimates = totals.agg(
            F.count("*").alias("n_values"),
            *(
                F.percentile_approx(value, probabilities, PERCENTILE_ACCURACY).alias(
                    name
                )
                for name, value in measures.items()
            ),
        )
        return estimates.unpivot("n_values", list(measures), "measure", "estimates")

    quantiles = estimate_quantiles("user").unionByName(estimate_quantiles("movie"))
    exploded = quantiles.select(
        "*", F.posexplode(F.lit(list(PERCENTILES))).alias("index", "percentile")
    )
    return exploded.select(
        "measure",
        "percentile",
        "n_values",
        F.get("estimates", "index").alias("estimate"),
    )


def approx_most_rated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate counts for the heavy hitters: all movies with at least 0.2% of the ratings and none below 0.1%."""
    sketch = F.expr(
        f"approx_top_k_accumulate(movie_id, {MAX_TRACKED_MOVIES}) AS sketch"
    )
    partial_sketches = (
        _with_merge_group(read_non_null_ratings(spark, data_dir))
        .groupBy("group")
        .agg(F.count("*").alias("n_ratings"), sketch)
    )
    # Group by a constant so that empty input yields no rows instead of an unreadable sketch.
    merged = partial_sketches.groupBy(F.lit(True)).agg(
        F.sum("n_ratings").alias("n_total"),
        F.expr(f"approx_top_k_combine(sketch, {MAX_TRACKED_MOVIES}) AS sketch"),
    )
    counts = F.expr(f"approx_top_k_estimate(sketch, {MAX_TRACKED_MOVIES})")
    estimates = merged.select(
        F.inline(counts).alias("movie_id", "n_ratings"), "n_total"
    )
    return estimates.where(
        F.col("n_ratings") >= HEAVY_HITTER_THRESHOLD * F.col("n_total")
    )


def _with_merge_group(ratings: DataFrame) -> DataFrame:
    """Add a `group` from the partition ID for two-stage aggregation, so no single task merges every sketch."""
    return ratings.withColumn("group", F.spark_partition_id() % NUM_MERGE_GROUPS)


def _estimate_distinct_count(sketch_column: str) -> Column:
    # An unmerged sketch's estimate depends on insertion order. Merging the sketch with
    # itself makes the estimate depend only on the set of values.
    union = F.hll_union_agg(sketch_column)
    return F.hll_sketch_estimate(F.hll_union(union, union))
