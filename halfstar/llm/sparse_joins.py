"""Joins between full texts and sparse per-document results that avoid shuffling most of the texts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.operators.joins import fits_broadcast
from halfstar.session import estimate_num_partitions
from halfstar.sources.scratch import materialize, materialize_with, release

KEYS_PER_WORD = 4
BITS_PER_KEY = 4

# Maximum Bloom filter size in 64-bit words. Once capped, more keys mean more false positives reach the exact join.
MAX_FILTER_WORDS = 2**21

# Above this key count most rows would pass the Bloom filter, so it is skipped and all rows go to the join.
MAX_FILTERED_KEYS = 24 * MAX_FILTER_WORDS


class BloomFilter:
    """A blocked Bloom filter stored as a DataFrame, small enough to broadcast regardless of the number of keys."""

    def __init__(self, keys_df: DataFrame, key: str, n_keys: int):
        self._n_words = min(n_keys // KEYS_PER_WORD + 1, MAX_FILTER_WORDS)
        word_index, mask = self._probe(F.col(key))
        words_df = keys_df.groupBy(word_index.alias("word")).agg(
            F.bit_or(mask).alias("bits")
        )
        self._words = materialize(
            words_df.coalesce(
                estimate_num_partitions(keys_df.sparkSession, n_keys, MAX_FILTER_WORDS)
            )
        )

    def where(self, df: DataFrame, key: Column, possible: bool = True) -> DataFrame:
        """Return the rows whose `key` may be in the filter, or those definitely absent if `possible` is false."""
        word_index, mask = self._probe(key)
        word_col = unique_column_name(df, "word")
        bits_col = unique_column_name(df, "bits")
        probed_df = df.join(
            F.broadcast(self._words.toDF(word_col, bits_col)),
            word_index == F.col(word_col),
            "left",
        )
        might_contain = F.col(bits_col).bitwiseAND(mask).eqNullSafe(mask)
        return probed_df.where(might_contain == possible).drop(word_col, bits_col)

    def _probe(self, key: Column) -> tuple[Column, Column]:
        key_hash = F.xxhash64(key)
        mask = F.lit(0).cast("bigint")
        for probe in range(BITS_PER_KEY):
            position = F.shiftright(key_hash, 6 * probe).bitwiseAND(63)
            mask = mask.bitwiseOR(bit_mask(position))
        return F.pmod(F.shiftright(key_hash, 6 * BITS_PER_KEY), self._n_words), mask


def bit_mask(position: Column) -> Column:
    """Return a 64-bit mask with only the bit at `position` (0 to 63) set."""
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), position.cast("int"))


def set_bit_positions(word: Column) -> Column:
    """Return the positions of the set bits in a 64-bit word."""
    return F.filter(
        F.sequence(F.lit(0), F.lit(63)), lambda position: F.bit_get(word, position) == 1
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to `name` until it does not collide with any column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def prefilter_by_keys(
    df: DataFrame, key: str, keys_df: DataFrame, n_keys: int
) -> DataFrame:
    """Keep the rows whose `key` is in the materialized `keys_df` without shuffling `df`; false positives may remain."""
    if fits_broadcast(keys_df):
        return df.join(F.broadcast(keys_df.select(key)), key, "left_semi")
    return (
        BloomFilter(keys_df, key, n_keys).where(df, F.col(key))
        if n_keys <= MAX_FILTERED_KEYS
        else df
    )


def left_join_sparse(
    df: DataFrame, key: Column, lookup_df: DataFrame
) -> tuple[DataFrame, str]:
    """Left join `df` to `lookup_df` (unique key, value), returning the result and the name of its value column.

    `lookup_df` is broadcast if it fits the threshold. Otherwise only the rows that may have a match are shuffled.
    """
    right_key = unique_column_name(df, "finding_key")
    value_col = unique_column_name(df, "finding")
    lookup_df, stats = materialize_with(
        lookup_df.toDF(right_key, value_col).hint("rebalance"), n=F.count("*")
    )
    key = key.cast(lookup_df.schema[right_key].dataType)
    if fits_broadcast(lookup_df) or stats["n"] > MAX_FILTERED_KEYS:
        return (
            df.join(lookup_df, key == F.col(right_key), "left").drop(right_key),
            value_col,
        )
    bloom_filter = BloomFilter(lookup_df, right_key, stats["n"])
    joined_df = (
        bloom_filter.where(df, key)
        .join(lookup_df, key == F.col(right_key), "left")
        .drop(right_key)
    )
    return (
        joined_df.union(
            bloom_filter.where(df, key, possible=False).withColumn(
                value_col, F.lit(None)
            )
        ),
        value_col,
    )


def distinct_texts(documents: DataFrame, duplicates_df: DataFrame) -> DataFrame:
    """Deduplicate `text`, shuffling only the texts whose XXH64 hash may be a `digest` in `duplicates_df`."""
    duplicates_df, stats = materialize_with(
        duplicates_df.select("digest"), n=F.count("*")
    )
    texts_df = documents.select("text")
    bloom_filter = BloomFilter(duplicates_df, "digest", stats["n"])
    deduped_df = materialize(
        bloom_filter.where(texts_df, F.xxhash64("text")).distinct()
    )
    release(duplicates_df)
    return bloom_filter.where(texts_df, F.xxhash64("text"), possible=False).union(
        deduped_df
    )
