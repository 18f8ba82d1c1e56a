"""Tests for shuffles when tuning and evaluating the bias model on a large ratings table."""

import re

import pyarrow as pa
import pytest

from halfstar.models import cascade
from halfstar.operators import parcels
from halfstar.operators.joins import lookup_in_parcels
from halfstar.sources.scratch import materialize
from tests.comparing import assert_same_rows, get_physical_plan


@pytest.fixture
def tuning_plans(monkeypatch):
    """Capture the physical plans materialized during tuning: user stage, cell aggregates, then the other stages."""
    plans = []
    monkeypatch.setattr(
        cascade,
        "materialize",
        lambda df: plans.append(get_physical_plan(df)) or materialize(df),
    )
    return plans


def test_batched_lookup_matches_left_joins_on_hot_null_and_duplicate_keys(
    spark, monkeypatch
):
    monkeypatch.setattr(parcels, "ROWS_PER_BUCKET", 400)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "200")
    key_expr = "CASE WHEN id % 2 = 0 THEN 7 WHEN id % 9 > 0 THEN id % 90 END AS key"
    skewed_df = session.range(2_000).selectExpr("id DIV 4 AS number", key_expr)
    names_df = session.range(60).selectExpr(
        "nullif(id % 50, 3) AS key", "string(id) AS name"
    )
    flags_df = session.range(5, 8).selectExpr("id AS key", "true AS flag")
    halves_df = session.range(5, 80).selectExpr("id AS key", "id / 2 AS half")
    expected_df = (
        skewed_df.join(names_df, "key", "left")
        .join(flags_df, "key", "left")
        .join(halves_df, "key", "left")
    )
    joined_df = lookup_in_parcels(
        skewed_df, "key", names_df, flags_df, halves_df, counted=skewed_df
    )
    assert "parcel#" in get_physical_plan(
        joined_df
    ) and "BroadcastHashJoin" in get_physical_plan(joined_df)
    assert_same_rows(
        joined_df, expected_df.select("number", "key", "name", "flag", "half")
    )


def test_key_hash_is_independent_of_other_rows_in_batch():
    table = pa.table(
        {"genres": ["Drama", None, "Drama", "War"], "year": [1999, None, 2000, 1999]}
    )
    hashes = parcels.hash_keys(table, table.column_names).tolist()
    assert len(set(hashes)) == len(table)
    assert [
        parcels.hash_keys(table.slice(index, 1), table.column_names)[0]
        for index in range(len(table))
    ] == hashes
