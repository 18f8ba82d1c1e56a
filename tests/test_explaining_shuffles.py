"""Tests for shuffles in `BiasModel.explain` when the effect tables are too large to broadcast."""

import re

from halfstar.models.cascade import fit_baseline
from halfstar.sources.tables import read_non_null_ratings
from tests.comparing import get_physical_plan


def test_movie_columns_are_joined_after_last_ratings_shuffle(
    spark, awkward_dir, no_broadcast
):
    ratings_df = read_non_null_ratings(spark, awkward_dir)
    plan = get_physical_plan(fit_baseline(ratings_df).explain(ratings_df))
    assert re.findall(r"SortMergeJoin \[(\w+)#", plan) == ["movie_id", "user_id"]
