"""Disambiguate distinct rows that share an id, as happens when corpora are merged without reassigning ids."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.llm.sparse_joins import left_join_sparse, unique_column_name
from halfstar.operators.ranking import add_row_numbers
from halfstar.sources.scratch import materialize


def with_rank(
    df: DataFrame, key: str = "doc_id", content: Column | str = "text"
) -> tuple[DataFrame, str]:
    """Add a rank ordered by `key` and unique per (`key`, `content`); return the DataFrame and the column name.

    Ties are broken by content hash, so the result is independent of partitioning. A null key gets a null
    rank. If there are no ties, the key itself is used as the rank and the rows are not shuffled.
    """
    rank_col = unique_column_name(df, "rank")
    key_cols = F.col(key).alias("key"), F.xxhash64(content).alias("digest")
    key_digests = df.select(*key_cols).where("key IS NOT NULL")
    if not _has_ties(key_digests):
        return df.withColumn(rank_col, F.col(key)), rank_col
    ranks, _ = add_row_numbers(key_digests.distinct(), ["key", "digest"], "rank")
    ranked, joined_col = left_join_sparse(
        df, F.struct(*key_cols), ranks.select(F.struct("key", "digest"), "rank")
    )
    return materialize(ranked.withColumnRenamed(joined_col, rank_col)), rank_col


def _has_ties(key_digests: DataFrame) -> bool:
    """Return whether any `key` has multiple `digest` values. Content is only read if there are duplicate keys."""
    by_key = key_digests.groupBy("key")
    if by_key.count().where("count > 1").isEmpty():
        return False
    return (
        not by_key.agg((F.min("digest") != F.max("digest")).alias("is_tied"))
        .where("is_tied")
        .isEmpty()
    )
