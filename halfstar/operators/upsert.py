"""Upserts into stored tables. The `outcome` column records whether each row was inserted, updated or kept."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.operators.joins import fits_broadcast
from halfstar.operators.parcels import Buckets, hash_integers, ids, map_buckets, packed

RATING_KEYS = ["user_id", "movie_id"]


def merge_ratings(stored: DataFrame, events: DataFrame) -> DataFrame:
    """Upsert rating events into the stored rows, returning the latest rating per user and movie.

    Selects the latest `rated_at`, treating null as oldest. Ties are broken by highest `event_id`, then
    highest rating. The result keeps the selected row's `event_id` (null if it did not come from an
    event), so merges are idempotent and feeds can be applied in any order or in batches.

    `stored` is a rating log or the result of an earlier merge. The latter is already deduplicated,
    so rows unaffected by a small feed pass through without a shuffle.
    """
    if "event_id" not in stored.columns:
        return _latest_per_pair(
            stored.withColumn("event_id", F.lit(None).cast("bigint")), events
        )
    event_keys = events.select(RATING_KEYS)
    if not fits_broadcast(event_keys):
        return _latest_per_pair(stored, events)
    matched, unmatched = (
        stored.join(F.broadcast(event_keys.distinct()), RATING_KEYS, how)
        for how in ("semi", "anti")
    )
    return _latest_per_pair(matched, events).unionByName(
        unmatched.withColumn("outcome", F.lit("kept"))
    )


def merge_movies(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert movies by `movie_id`. An update overwrites title and genres, even with nulls."""

    def nest_attributes(movies: DataFrame, struct_name: str) -> DataFrame:
        return movies.select("movie_id", F.struct("title", "genres").alias(struct_name))

    joined = nest_attributes(stored, "old").join(
        nest_attributes(updates, "new"), "movie_id", "full"
    )
    merged = joined.withColumn("current", F.coalesce("new", "old"))
    outcome = _upsert_outcome(
        F.col("old").isNotNull(), F.col("current").eqNullSafe(F.col("old"))
    )
    return merged.select("movie_id", "current.*", outcome)


def _latest_per_pair(stored: DataFrame, events: DataFrame) -> DataFrame:
    def tag_versions(df: DataFrame, is_stored: bool) -> DataFrame:
        source_flags = dict.fromkeys(["is_stored", "was_stored"], F.lit(is_stored))
        return (
            df.where(F.isnotnull("rating"))
            .select(*RATING_KEYS, "rating", "rated_at", "event_id")
            .withColumns(source_flags)
        )

    versions = tag_versions(stored, True).unionByName(tag_versions(events, False))
    user_buckets = Buckets.of(versions, "user_id")

    def partition_by_user(batch: pa.Table) -> pa.Table:
        latest = _select_latest_versions(batch)
        return user_buckets.deal(latest, hash_integers(ids(latest, "movie_id")))

    merged = map_buckets(
        user_buckets.gathered(packed(versions, partition_by_user)),
        lambda bucket: [_select_latest_versions(bucket)],
        versions.schema.toNullable(),
    )
    return merged.select(
        *RATING_KEYS,
        "rating",
        "rated_at",
        "event_id",
        _upsert_outcome(F.col("was_stored"), F.col("is_stored"))
    )


def _select_latest_versions(versions: pa.Table) -> pa.Table:
    """Return the latest version per key, with `was_stored` ORed over its versions. NaN ratings sort highest."""
    with_nan_flag = versions.append_column("is_nan", pc.is_nan(versions["rating"]))
    sort_keys = [
        (name, "ascending")
        for name in (
            *RATING_KEYS,
            "rated_at",
            "event_id",
            "is_nan",
            "rating",
            "is_stored",
        )
    ]
    versions = versions.take(
        pc.sort_indices(with_nan_flag, sort_keys, null_placement="at_start")
    )
    key_arrays = [
        array
        for name in RATING_KEYS
        for array in (ids(versions, name), versions[name].is_null().to_numpy())
    ]
    last_indices = np.flatnonzero(
        np.append(
            np.any([array[1:] != array[:-1] for array in key_arrays], axis=0), True
        )
    )
    was_stored = np.logical_or.reduceat(
        versions["was_stored"].to_numpy(), np.append(0, last_indices[:-1] + 1)
    )
    return (
        versions.drop_columns("was_stored")
        .take(last_indices)
        .append_column("was_stored", [was_stored])
    )


def _upsert_outcome(was_stored: Column, is_unchanged: Column) -> Column:
    return (
        F.when(~was_stored, "inserted")
        .when(is_unchanged, "kept")
        .otherwise("updated")
        .alias("outcome")
    )
