import random
from fractions import Fraction

import numpy as np
import pandas as pd
import pytest
from halfstar.operators.set_similarity import find_similar_user_pairs
from halfstar.plans.recommendations_sql import SIMILAR_USERS_SQL
from halfstar.sources.tables import read_non_null_ratings, read_table
from tests import made_up
from tests.comparing import assert_same_rows, run_duckdb_sql
from tests.expectations import rmse

PAIR_SUMS_SQL = """
SELECT a.movie_id AS low, b.movie_id AS high, count(*) AS n_common, sum(a.rating) AS sum_low, sum(b.rating) AS sum_high,
       sum(a.rating * a.rating + b.rating * b.rating) AS squares, sum(a.rating * b.rating) AS sum_ab
FROM ratings a JOIN ratings b ON a.user_id = b.user_id AND a.movie_id < b.movie_id GROUP BY ALL HAVING n_common >= {}
"""


@pytest.fixture(scope="module")
def giants_dir(tmp_path_factory):
    """Write a skewed dataset: five users who rated most movies, one very popular movie, and near-duplicate users."""
    rng = random.Random(2)
    movies_by_user = {
        user: rng.sample(range(400), size)
        for user, size in enumerate([400, 396, 380, 300, 210])
    }
    for user in range(10, 400, 3):
        base_movies = rng.sample(range(1, 120), rng.randrange(5, 25))
        for offset in range(3):
            movies_by_user[user + offset] = {
                0,
                *base_movies[offset * rng.randrange(5) :],
                *rng.sample(range(400), offset * 2),
            }
    ratings = [
        (user, movie, rng.randrange(11) / 2, 0)
        for user, movies in movies_by_user.items()
        for movie in movies
    ]
    movies = [(movie, None, None) for movie in range(2, 410)]
    return made_up.write_tables(
        tmp_path_factory.mktemp("giants"), ratings=ratings, movies=movies
    )


@pytest.mark.parametrize(
    "threshold, tile_size",
    [(Fraction(1, 2), 2_000), (Fraction(1, 2), 7), (Fraction(3, 4), 50)],
)
def test_finds_all_user_pairs_meeting_jaccard_threshold(
    spark, giants_dir, threshold, tile_size
):
    expected = run_duckdb_sql(
        giants_dir,
        f"SELECT * FROM ({SIMILAR_USERS_SQL}) WHERE jaccard >= {float(threshold)}",
    )
    assert expected.num_rows > 20
    assert_same_rows(
        find_similar_user_pairs(
            read_non_null_ratings(spark, giants_dir), threshold, tile_size=tile_size
        ),
        expected,
    )
