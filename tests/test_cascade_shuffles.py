"""Tests for bias model tuning when the movie catalogue is too large to broadcast."""

import pytest

from halfstar.models import cascade
from halfstar.plans.tuning import tuned_cascade
from halfstar.sources.scratch import materialize
from tests.comparing import assert_same_rows, get_physical_plan


def test_user_stage_and_cell_aggregates_share_shuffles(
    spark, awkward_dir, no_broadcast, monkeypatch
):
    plans = []
    monkeypatch.setattr(
        cascade,
        "materialize",
        lambda df: plans.append(get_physical_plan(df)) or materialize(df),
    )
    shuffle_result = tuned_cascade(spark, awkward_dir)
    for plan in plans[:2]:
        uncached_plan, _ = plan.split("InMemoryTableScan", 1)
        assert "hashpartitioning(movie_id" not in uncached_plan

    broadcast_result = tuned_cascade(spark.newSession(), awkward_dir)
    assert shuffle_result.mu == pytest.approx(broadcast_result.mu)
    assert_same_rows(shuffle_result.curves(), broadcast_result.curves())
    assert_same_rows(
        shuffle_result.model.all_levels(), broadcast_result.model.all_levels()
    )
