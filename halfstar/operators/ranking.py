"""Ranking operators that avoid sorting a large table in a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from halfstar.functions.literals import long_array
from halfstar.sources.scratch import materialize

SortOrder = Sequence[Column | str]


def top_k_rows(df: DataFrame, order_by: SortOrder, k: int) -> DataFrame:
    """Return the top `k` rows with their `rank`. Each task emits only its local top `k`."""
    return (
        df.orderBy(*order_by)
        .limit(k)
        .withColumn("rank", F.row_number().over(Window.orderBy(*order_by)))
    )


def top_k_per_group(
    df: DataFrame, group_col: str, order_by: SortOrder, k: int
) -> DataFrame:
    """Return the top `k` rows of each group with their `rank`.

    Spark applies the limit in each task before the shuffle, so large groups do not cause skew.
    """
    rank = F.row_number().over(Window.partitionBy(group_col).orderBy(*order_by))
    return df.withColumn("rank", rank).where(F.col("rank") <= k)


def add_row_numbers(
    df: DataFrame, order_by: SortOrder, output_col: str, start: int = 1
) -> tuple[DataFrame, int]:
    """Add consecutive row numbers and return the result with its row count. `order_by` must have no ties.

    Each task sorts one range partition and numbers its rows locally. A per-partition offset,
    based on the sizes of the preceding partitions, is then added.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indexed_df = materialize(
        sorted_df.withColumns(
            {
                "_range": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )
    partition_stats = sorted(
        indexed_df.groupBy("_range").agg(F.min("_serial"), F.count("*")).collect()
    )
    partition_starts = list(
        accumulate((size for _, _, size in partition_stats), initial=start)
    )
    offsets = {
        partition_id: first_row - min_id
        for (partition_id, min_id, _), first_row in zip(
            partition_stats, partition_starts
        )
    }
    offset_array = long_array(
        offsets.get(partition_id, 0)
        for partition_id in range(max(offsets, default=0) + 1)
    )
    row_number = F.col("_serial") + offset_array[F.col("_range")]
    return (
        indexed_df.select(*df.columns, row_number.alias(output_col)),
        partition_starts[-1] - start,
    )
