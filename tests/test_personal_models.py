"""Tests for genre preferences and ranking metrics against hand-computed values."""

import math

import pytest
from halfstar.models.ordering import get_latest_ratings, compute_ranking_metrics
from halfstar.sources.tables import RATING_SCHEMA, read_table, create_small_dataframe
from tests.expectations import rmse

BIASED_SCHEMA = "user_id bigint, genres string, rating double, bias double"


def test_keeps_latest_rating_per_user_and_movie(spark):
    rows = [
        (1, 1, 5, None),
        (1, 1, 1, 0),
        (1, 2, 2, 9),
        (1, 2, 3, 9),
        (1, 2, 5, 8),
        (2, 1, 4, None),
        (2, 1, 4, None),
    ]
    latest_df = get_latest_ratings(create_small_dataframe(spark, rows, RATING_SCHEMA))
    assert sorted(latest_df.collect()) == [(1, 1, 1, 0), (1, 2, 3, 9), (2, 1, 4, None)]


def test_counts_pairs_within_and_across_prediction_bins(spark):
    rows = [
        (1, 1, 1, 4 + 1e-12),
        (1, 2, 5, 4),
        (1, 3, 0, 4 - 1e-8),
        (1, 4, 5, -1),
        (2, 1, 0, 1),
        (2, 2, 0, 2),
    ]
    scored_df = create_small_dataframe(
        spark, rows, "user_id bigint, movie_id bigint, rating double, prediction double"
    )
    user1_metrics, user2_metrics = sorted(
        compute_ranking_metrics(scored_df, k=2).collect()
    )
    assert tuple(user1_metrics) == pytest.approx(
        (1, 4, 5, 2, 1, (1 + 5 / math.log2(3)) / (5 + 5 / math.log2(3)))
    )
    assert user2_metrics == (2, 2, 0, 0, 0, None)
