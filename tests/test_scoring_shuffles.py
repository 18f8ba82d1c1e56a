"""Test shuffles when fitting and scoring multiple bias models whose effect tables are too large to broadcast."""

import re
from halfstar.operators import parcels
from halfstar.plans.tuning import tuned_cascade
from halfstar.sources.tables import read_non_null_ratings, read_table
from tests.comparing import assert_same_rows


def test_effects_match_broadcast_fit_when_skewed_keys_overflow_buckets(
    spark, awkward_dir, request, monkeypatch
):
    broadcast_fit = tuned_cascade(spark.newSession(), awkward_dir)
    request.getfixturevalue("no_broadcast")
    ratings = read_non_null_ratings(spark, awkward_dir)
    hot_key_rows = min(
        max(size for _, size in ratings.groupBy(key).count().collect())
        for key in ("user_id", "movie_id")
    )
    monkeypatch.setattr(parcels, "ROWS_PER_BUCKET", 2 * hot_key_rows)
    shuffle_fit = tuned_cascade(spark, awkward_dir)
    assert_same_rows(shuffle_fit.curves(), broadcast_fit.curves())
    assert_same_rows(shuffle_fit.model.all_levels(), broadcast_fit.model.all_levels())
