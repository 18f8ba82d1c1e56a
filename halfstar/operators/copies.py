"""Skew-safe operations on exact duplicate rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.session import get_shuffle_partitions
from halfstar.sources.scratch import materialize_with

COPIES_PER_CHUNK = 10_000


def repeat_rows(df: DataFrame, count_col: str, index_col: str) -> DataFrame:
    """Repeat each row `count_col` times, replacing that column with a zero-based `index_col`.

    `df` is materialized first, so the result is cheap to re-read. Rows with low counts are
    exploded in place; only rows with high counts are shuffled.
    """
    materialized_df, metrics = materialize_with(
        df.where(F.col(count_col) > 0), most=F.max(count_col)
    )
    is_high_count = F.col(count_col) > COPIES_PER_CHUNK
    low_count_df = (
        materialized_df.where(~is_high_count)
        .withColumn(index_col, F.explode(F.sequence(F.lit(0), F.col(count_col) - 1)))
        .drop(count_col)
    )
    if (metrics["most"] or 0) <= COPIES_PER_CHUNK:
        return low_count_df
    return low_count_df.unionByName(
        repeat_rows_distributed(
            materialized_df.where(is_high_count),
            count_col,
            index_col,
            together=df.columns,
        )
    )


def repeat_rows_distributed(
    df: DataFrame, count_col: str, index_col: str, together: Sequence[str]
) -> DataFrame:
    """Like `repeat_rows`, but generate all copies after a shuffle, in chunks distributed across tasks.

    The first chunks of rows with equal values in the `together` columns share a partition.
    """
    last_index = F.col(count_col) - 1
    # Scaling with the square root of the count keeps both the chunk size and the number of chunks small.
    chunk_size = F.greatest(F.ceil(F.sqrt(count_col)), F.lit(COPIES_PER_CHUNK))
    chunks_df = df.withColumn(
        "_first", F.explode(F.sequence(F.lit(0), last_index, chunk_size))
    )
    repartitioned_df = chunks_df.repartition(
        get_shuffle_partitions(df.sparkSession), "_first", *together
    )
    indexes = F.sequence(
        "_first", F.least(F.col("_first") + chunk_size - 1, last_index)
    )
    return repartitioned_df.withColumn(index_col, F.explode(indexes)).drop(
        count_col, "_first"
    )


def number_duplicates(df: DataFrame, index_col: str) -> DataFrame:
    """Make all rows unique by numbering each row's duplicates from 0, independent of row order."""
    return repeat_rows(
        df.groupBy(df.columns).agg(F.count("*").alias("_copies")), "_copies", index_col
    )


def anti_join_rows(df: DataFrame, other_df: DataFrame) -> DataFrame:
    """Return the rows of `df` that are not in `other_df`, keeping duplicates and using null-safe equality.

    A plain anti join would send all duplicates of a row to one task, so they are aggregated to counts first.
    """
    union_df = df.withColumn("_other", F.lit(False)).unionByName(
        other_df.withColumn("_other", F.lit(True))
    )
    counts_df = union_df.groupBy(df.columns).agg(
        F.count("*").alias("_copies"), F.max("_other").alias("_other")
    )
    return repeat_rows(
        counts_df.where(~F.col("_other")).drop("_other"), "_copies", "_copy"
    ).drop("_copy")
