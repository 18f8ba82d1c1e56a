"""Test what gets shuffled when a large ratings table is averaged by movie age."""

from halfstar.operators import parcels
from halfstar.operators.summaries import mean_by_age
from halfstar.sources.tables import read_table
from tests.comparing import assert_same_rows, get_physical_plan


def test_large_input_shuffles_yearly_totals_in_packed_batches(
    spark, awkward_dir, monkeypatch
):
    ratings, movies = (
        read_table(spark, awkward_dir, name) for name in ("ratings", "movies")
    )
    ratings = ratings.unionByName(
        ratings.selectExpr("user_id", "bigint(NULL) AS movie_id", "rating", "rated_at")
    )
    movies = movies.unionByName(movies.where("movie_id % 2 = 0"))
    expected = mean_by_age(ratings, movies, 0)
    monkeypatch.setattr(parcels, "FEW_ROWS", 10, raising=False)
    monkeypatch.setattr(parcels, "ROWS_PER_CHUNK", 50)
    actual = mean_by_age(ratings, movies, 0)
    assert "parcel#" in get_physical_plan(
        actual
    ) and "hashpartitioning(movie_id" not in get_physical_plan(actual)
    assert expected.count() > 1
    assert_same_rows(actual, expected, tolerance=0)
