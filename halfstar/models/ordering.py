"""Per-user ranking metrics, computed without enumerating pairs of movies.

There are only eleven rating values, so a run of movies with adjacent predictions can be summarised
as a rating histogram, and two histograms give the number of concordant pairs between their runs.
Histograms are merged in stages: per prediction, per narrow band of predictions, then per user. This
limits skew: a window holds at most one band's distinct predictions or one user's bands, however many
movies the user has rated.
"""

import math
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from halfstar.functions.literals import double_array
from halfstar.functions.scores import MAX_STARS, ranking_key
from halfstar.operators.ranking import top_k_per_group

# Rating histogram columns: `n_i` counts the movies rated i half stars.
COUNT_COLUMNS = tuple(f"n_{n_halves}" for n_halves in range(int(2 * MAX_STARS) + 1))

# A band spans 2 ** 20 values of `ranking_key`, or about a thousandth of a star.
BAND_BITS = 20


def get_latest_ratings(ratings: DataFrame) -> DataFrame:
    """Return the latest rating per user and movie. Null timestamps count as oldest; ties go to the higher rating."""
    latest_df = ratings.groupBy("user_id", "movie_id").agg(
        F.max(F.struct("rated_at", "rating")).alias("latest")
    )
    return latest_df.select("user_id", "movie_id", "latest.rating", "latest.rated_at")


def compute_ranking_metrics(scored_df: DataFrame, k: int = 10) -> DataFrame:
    """Compute pairwise concordance counts and NDCG@k for each user.

    `scored_df` should be materialized, with a `rating` and a `prediction` per `user_id` and `movie_id`.

    `n_pairs` counts the pairs among the user's `n_movies` that have different ratings. Of those,
    `n_concordant` are ordered correctly and `n_tied` have tied predictions. `ndcg` is the normalised
    discounted cumulative gain of the top `k` predicted movies, with ties broken by lower movie id.
    It is null if all of the user's ratings are equal.
    """
    keyed_df = scored_df.select(
        "user_id", "movie_id", "rating", ranking_key("prediction").alias("key")
    )
    counts = (
        F.count_if(F.col("rating") * 2 == n_halves).alias(name)
        for n_halves, name in enumerate(COUNT_COLUMNS)
    )
    by_key = keyed_df.groupBy("user_id", "key").agg(*counts)
    by_key = by_key.withColumns(
        {"n_tied": _count_untied_pairs(), "n_concordant": F.lit(0)}
    )
    by_band = _merged(
        by_key.withColumn("band", F.shiftright("key", BAND_BITS)),
        ["user_id", "band"],
        "key",
    )
    by_user = _merged(by_band, ["user_id"], "band")

    top_k_df = top_k_per_group(keyed_df, "user_id", [F.desc("key"), "movie_id"], k)
    dcg_df = top_k_df.groupBy("user_id").agg(
        F.sum(F.col("rating") / F.log2(F.col("rank") + 1)).alias("gain")
    )
    return by_user.join(dcg_df, "user_id").select(
        "user_id",
        _sum_columns(COUNT_COLUMNS).alias("n_movies"),
        _count_untied_pairs().alias("n_pairs"),
        "n_concordant",
        "n_tied",
        F.when(_count_untied_pairs() > 0, F.col("gain") / _ideal_dcg(k)).alias("ndcg"),
    )


def _sum_columns(names: tuple[str, ...]) -> Column:
    return F.expr(" + ".join(names))


def _count_untied_pairs() -> Column:
    return sum(
        F.col(COUNT_COLUMNS[level]) * _sum_columns(COUNT_COLUMNS[:level])
        for level in range(1, len(COUNT_COLUMNS))
    )


def _merged(histograms: DataFrame, group_cols: list[str], order_col: str) -> DataFrame:
    """Merge the histograms in each group. A movie is concordant with every lower-rated movie in a preceding one."""
    preceding = (
        Window.partitionBy(*group_cols)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    cross_pairs = sum(
        F.col(COUNT_COLUMNS[level])
        * F.sum(_sum_columns(COUNT_COLUMNS[:level])).over(preceding)
        for level in range(1, len(COUNT_COLUMNS))
    )
    counted_df = histograms.withColumn(
        "n_concordant", F.col("n_concordant") + F.zeroifnull(cross_pairs)
    )
    return counted_df.groupBy(*group_cols).agg(
        *(
            F.sum(name).alias(name)
            for name in (*COUNT_COLUMNS, "n_tied", "n_concordant")
        )
    )


def _ideal_dcg(k: int) -> Column:
    """Compute the ideal DCG@k from the rating histogram.

    In the ideal ranking, the n movies at or above a rating level fill the top n ranks. Each level
    therefore contributes half a star times the cumulative discount at rank min(n, k).
    """
    cum_discounts = double_array(
        accumulate((1 / math.log2(rank + 1) for rank in range(1, k + 1)), initial=0)
    )
    return (
        sum(
            cum_discounts[F.least(_sum_columns(COUNT_COLUMNS[level:]), F.lit(k))]
            for level in range(1, len(COUNT_COLUMNS))
        )
        / 2
    )
