"""Tests for shuffles when upserting rating events into a ratings table."""

import math

from halfstar.operators import parcels
from halfstar.operators.upsert import merge_ratings
from halfstar.sources.tables import RATING_SCHEMA, create_small_dataframe
from tests.comparing import get_physical_plan


def test_batched_upsert_keeps_latest_version_without_sort_aggregate(spark, monkeypatch):
    monkeypatch.setattr(parcels, "ROWS_PER_BUCKET", 40)
    existing_rows = [(1, 1, 2.0, None)] * 30 + [
        (1, 1, 1.0, -5),
        (1, 2, 3.0, 7),
        (1, 2, 4.0, 7),
        (0, 3, 2.0, 1),
    ]
    existing_rows += [
        (None, 3, 5.0, 1),
        (2, 2, math.nan, 1),
        (2, 2, 5.0, 1),
        (2, 3, 1.0, 9),
        (2, 4, None, 9),
    ]
    event_rows = [
        (-1, 1, 2, 0.5, 7),
        (5, 2, 3, 4.0, 8),
        (6, 2, 4, 2.0, None),
        (7, 2, 4, 1.5, None),
    ]
    events_df = create_small_dataframe(
        spark, event_rows, f"event_id bigint, {RATING_SCHEMA}"
    )
    merged_df = merge_ratings(
        create_small_dataframe(spark, existing_rows, RATING_SCHEMA), events_df
    )
    assert "SortAggregate" not in get_physical_plan(merged_df)
    assert sorted(" ".join(map(str, row)) for row in merged_df.collect()) == [
        "0 3 2.0 1 None kept",
        "1 1 1.0 -5 None kept",
        "1 2 0.5 7 -1 updated",
        "2 2 nan 1 None kept",
        "2 3 1.0 9 None kept",
        "2 4 1.5 None 7 inserted",
        "None 3 5.0 1 None kept",
    ]
