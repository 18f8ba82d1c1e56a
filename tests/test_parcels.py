"""Tests for shuffling rows in packed batches (parcels) and the user similarity search built on it."""

import pyarrow as pa
from pyspark.sql import functions as F

from halfstar.operators import parcels
from halfstar.operators.parcels import Buckets, ids, map_buckets, packed
from halfstar.operators.set_similarity import find_similar_user_pairs
from halfstar.plans.recommendations_sql import SIMILAR_USERS_SQL
from halfstar.sources.tables import read_non_null_ratings
from tests import made_up
from tests.comparing import assert_same_rows, run_duckdb_sql


def test_hot_key_is_salted_across_buckets_and_joins_correctly(spark, monkeypatch):
    monkeypatch.setattr(parcels, "ROWS_PER_BUCKET", 400)
    skewed_df = spark.range(3_000).selectExpr(
        "id", "CASE WHEN id % 2 = 0 THEN -7 WHEN id % 99 > 0 THEN id % 50 END AS key"
    )
    lookup_df = spark.range(-10, 40).selectExpr("id AS key", "string(id) AS name")
    buckets = Buckets.of(skewed_df, "key")
    assert buckets.hot == (-7,)
    bucketed_df = buckets.gathered(
        packed(skewed_df, lambda chunk: buckets.deal(chunk, ids(chunk, "id") // 2))
    )
    sizes_df = map_buckets(
        bucketed_df, lambda bucket: [pa.table({"n": [len(bucket)]})], "n bigint"
    )
    assert sizes_df.agg(F.max("n")).first()[0] < 1_000
    joined_df = buckets.joined(
        bucketed_df,
        lookup_df,
        lambda bucket: bucket,
        "id bigint, key bigint, name string",
    )
    assert_same_rows(
        joined_df, skewed_df.join(lookup_df, "key", "left").select("id", "key", "name")
    )


def test_similar_users_are_exact_when_users_and_movies_exceed_bucket_size(
    spark, tmp_path, monkeypatch
):
    # Synthetic users in groups of four that share most of their movies. All users rate movie 0, some of them twice.
    movie_counts = {
        user_id: 150 if user_id < 4 else 12 + user_id // 4 for user_id in range(120)
    }
    ratings = [
        (user_id, user_id // 4 * 9 + k + user_id % 4, 3.0, 0)
        for user_id, n_movies in movie_counts.items()
        for k in range(n_movies)
    ]
    data_dir = made_up.write_tables(
        tmp_path, ratings=ratings + [(i % 120, 0, 4.0, 0) for i in range(150)]
    )
    monkeypatch.setattr(parcels, "ROWS_PER_BUCKET", 400)
    monkeypatch.setattr(parcels, "ROWS_PER_CHUNK", 100)
    expected = run_duckdb_sql(data_dir, SIMILAR_USERS_SQL)
    assert expected.num_rows > 100
    assert_same_rows(
        find_similar_user_pairs(read_non_null_ratings(spark, data_dir), tile_size=5),
        expected,
    )
