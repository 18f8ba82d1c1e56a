"""Test job results and output tables against hand-computed values on a minimal ratings dataset.

The global mean rating is 3. Movie 10 is rated one star above the mean and movie 20 one star below,
and both users give identical ratings. The validation ratings deviate half as much, so the optimal
movie shrinkage is 2, which gives effects of 2 / (2 + 2) = 0.5 and -0.5. Both movies share the same
genre combination, year and age, so all subsequent effects are 0.
"""

from math import sqrt

import pytest
from halfstar.plans import baselines, features, ingest, splits, workflows
from halfstar.sources.published import read_published
from tests import made_up

IN_2001, IN_2002 = 990_000_000, 1_020_000_000

MOVIES = [
    (10, "High (2000)", "War|Drama"),
    (20, "Low (2000)", "War|Drama"),
    (30, "Unrated (2000)", "Comedy"),
]
RATINGS = [
    (1, 10, 4.0, IN_2001),
    (1, 20, 2.0, IN_2001),
    (2, 10, 4.0, IN_2001),
    (2, 20, 2.0, IN_2001),
]
VALIDATION = [(1, 10, 3.5, IN_2001), (2, 20, 2.5, IN_2001), (9, 30, 3.0, IN_2001)]
HOLDOUT = [
    (1, 10, 4.5, IN_2001),
    (9, 20, 2.5, IN_2001),
    (2, 30, 5.0, IN_2001),
    (2, 10, None, IN_2001),
]
EVENTS = [
    (1, 1, 10, 5.0, IN_2001 + 1, 0),
    (2, 2, 20, 1.0, IN_2001 + 1, 0),
    (2, 2, 20, 1.0, IN_2001 + 1, 0),
]

# Synthetic lines, two of which are invalid.
RATING_LINES = [
    *((i, "r.dat", f"1::10::3::{i}") for i in range(50)),
    (50, "r.dat", "1::10::9::0"),
]
MOVIE_LINES = [
    (0, "m.dat", "10::High (2000)::War"),
    (1, "m.dat", "ten::High (2000)::War"),
]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    rating_tables = {
        "ratings": RATINGS,
        "validation_ratings": VALIDATION,
        "holdout_ratings": HOLDOUT,
    }
    line_tables = {"rating_lines": RATING_LINES, "movie_lines": MOVIE_LINES}
    return made_up.write_tables(
        tmp_path_factory.mktemp("worked"),
        movies=MOVIES,
        rating_events=EVENTS,
        **rating_tables,
        **line_tables,
    )


def assert_rows(df, expected):
    assert sorted(map(tuple, df.collect())) == [pytest.approx(row) for row in expected]


def test_single_effect_baselines_drop_unseen_levels(spark, data_dir):
    expected = [("genres", 2, 1, 0.5), ("movie_id", 2, 1, 0.5), ("user_id", 2, 1, 0.5)]
    assert_rows(baselines.single_effect_rmse(spark, data_dir), expected)


def test_cold_start_rows_move_to_working_set(spark, data_dir):
    expected = [(*row, "working", False) for row in RATINGS] + [
        (*HOLDOUT[0], "holdout", False)
    ]
    assert_rows(
        splits.repair_cold_start(spark, data_dir),
        sorted(expected + [(*row, "working", True) for row in HOLDOUT[1:3]]),
    )


def test_category_encoding_matches_published_levels(spark, data_dir, output_dir):
    encoded_df = features.encode_categories(spark, data_dir, output_dir).drop(
        "movie_id", "rating", "rated_at"
    )
    assert_rows(encoded_df, [(1, 1, 1, 1), (2, 2, 2, 1), (9, None, None, None)])
    expected_levels = {
        "user_id": [(1, 1), (2, 2)],
        "movie_id": [(10, 1), (20, 2)],
        "genres": [("War|Drama", 1)],
    }
    for name, expected in expected_levels.items():
        assert_rows(read_published(spark, f"{output_dir}/levels", name), expected)


@pytest.mark.parametrize(
    "job, table, expected",
    [
        (features.genre_indicators, "genre_vocabulary", [("Drama", 0), ("War", 1)]),
        (features.one_hot_genres, "genre_combinations", [("War|Drama", 0)]),
        (
            ingest.quarantine_rating_lines,
            "rejected_rating_lines",
            [(*RATING_LINES[-1], "rating")],
        ),
        (
            ingest.upsert_movies,
            "rejected_movie_lines",
            [(*MOVIE_LINES[-1], "movie_id")],
        ),
    ],
)
def test_job_writes_side_output_table(
    spark, data_dir, output_dir, job, table, expected
):
    job(spark, data_dir, output_dir)
    assert_rows(read_published(spark, f"{output_dir}/{table}"), expected)


def test_splits_10_percent_to_holdout_and_20_percent_of_remainder_to_validation(
    spark, data_dir
):
    expected = [
        ("holdout_ratings", 5, 1, 1, 3),
        ("ratings", 36, 1, 1, 3),
        ("validation_ratings", 9, 1, 1, 3),
    ]
    assert_rows(workflows.prepare_model_tables(spark, data_dir), expected)
