"""Tests for job execution: scan pruning, broadcasts, Spark job counts and task failures."""

import re
from uuid import uuid4

import pytest
from pyspark import TaskContext

from halfstar.models.cascade import Stage, tune
from halfstar.models.moments import lambda_grid
from halfstar.plans import features, profiles, rankings
from halfstar.sources.tables import read_non_null_ratings
from halfstar.streaming.feed import read_rating_stream
from tests.comparing import get_physical_plan


def test_scan_prunes_columns_and_pushes_down_filters(spark, small_dir):
    plan = get_physical_plan(profiles.popularity_curve(spark, small_dir))
    assert re.findall("ReadSchema: (.*)", plan) == [
        "struct<movie_id:bigint,rating:double>"
    ]
    assert "PushedFilters: [IsNotNull(rating)]" in plan


def test_small_catalogue_is_broadcast_without_shuffling_ratings(spark, small_dir):
    plan = get_physical_plan(features.enrich_ratings(spark, small_dir))
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_large_catalogue_uses_salted_join_and_broadcasts_only_hot_keys(
    spark, awkward_dir, no_broadcast
):
    plan = get_physical_plan(features.enrich_ratings(spark, awkward_dir))
    assert set(re.findall(r"BroadcastExchange.*\n\W*(\w+)", plan)) == {"LocalTableScan"}
    assert re.search(r"SortMergeJoin \[movie_id#\d+L, _salt#", plan)


def test_top_n_per_group_applies_limit_before_shuffle(spark, small_dir):
    assert re.search(
        "WindowGroupLimit .* Partial",
        get_physical_plan(rankings.top_movies_per_genre(spark, small_dir)),
    )


def test_stream_partially_deduplicates_events_before_shuffle(spark, small_dir, capsys):
    read_rating_stream(spark, small_dir).explain()
    assert re.search(
        r"Exchange hashpartitioning\(event_id.*\n.*HashAggregate.*partial_min",
        capsys.readouterr().out,
    )


def test_spark_job_count_is_independent_of_grid_size(spark, small_dir):
    def count_jobs(grid):
        job_group = uuid4().hex
        spark.sparkContext.setJobGroup(job_group, "tuning")
        datasets = (
            read_non_null_ratings(spark, small_dir, name)
            for name in ("ratings", "validation_ratings")
        )
        tune(
            *datasets, stages=[Stage("movie_id", grid), Stage("user_id", grid)]
        ).summary()
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(job_group))

    assert 0 < count_jobs(lambda_grid(0, 10, 0.01)) == count_jobs((1.0, 2.0))


@pytest.fixture
def flaky_ratings(spark, awkward_dir):
    """Return the edge-case ratings, with each task failing on its first attempt after emitting its last row."""

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    ratings_df = read_non_null_ratings(spark, awkward_dir)
    return ratings_df.mapInArrow(fail_first_attempt, ratings_df.schema)
