"""Test how reporting jobs shuffle ratings when the effect tables are too large to broadcast."""

import pytest

from halfstar.models import cascade
from halfstar.plans.report import build_rating_report
from halfstar.sources.scratch import materialize
from tests.comparing import get_physical_plan


@pytest.fixture
def tuning_plans(no_broadcast, monkeypatch):
    """Capture the physical plans of DataFrames materialized during tuning. The first is for the user stage."""
    plans = []
    monkeypatch.setattr(
        cascade,
        "materialize",
        lambda df: plans.append(get_physical_plan(df)) or materialize(df),
    )
    return plans


def test_report_shuffles_ratings_in_packed_batches_without_salting(
    spark, awkward_dir, tuning_plans
):
    build_rating_report(spark, awkward_dir)
    assert "parcel#" in tuning_plans[0] and "_salt#" not in tuning_plans[0]
