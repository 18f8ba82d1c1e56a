import datetime

import pytest
from pyspark.sql import functions as F

from halfstar.functions.catalogue import genre_names, has_genre, release_year
from halfstar.functions.dates import utc_year, week_start, years_since
from halfstar.functions.literals import double_array, long_array
from halfstar.functions.scores import is_whole_star, rmse
from halfstar.sources.tables import create_small_dataframe
from tests.made_up import HUGE_ID, YEAR_2000_EPOCH_SECONDS


def evaluate(spark, data_type, expression, inputs):
    return dict(
        create_small_dataframe(spark, [(value,) for value in inputs], f"x {data_type}")
        .select("x", expression)
        .collect()
    )


def test_release_year_parses_four_digits_before_last_character(spark):
    expected = {
        "Alpha (1995)": 1995,
        "Été (Summer) (1968)": 1968,
        "Old (0477)": 477,
        "1995!": 1995,
        "1995\U0001f3ac": 1995,
        "1995": None,
        "Padded (1995) ": None,
        "Series (2010-)": None,
        "Signed (+995)": None,
        "Spaced ( 995)": None,
        "": None,
        None: None,
    }
    assert evaluate(spark, "string", release_year("x"), expected) == expected


def test_genre_names_are_trimmed_distinct_and_case_sensitive(spark):
    expected = {
        " A | B C |A|| |a|": ["A", "B C", "a"],
        "\tA": ["\tA"],
        "|": [],
        "": [],
        None: None,
    }
    assert evaluate(spark, "string", genre_names("x"), expected) == expected


def test_has_genre_matches_substrings(spark):
    expected = {"Dark Comedy|Drama": True, "comedy": False, None: None}
    assert evaluate(spark, "string", has_genre("x", "Comedy"), expected) == expected


def test_year_boundary_is_midnight_utc(spark):
    expected = {
        0: 1970,
        YEAR_2000_EPOCH_SECONDS - 1: 1999,
        YEAR_2000_EPOCH_SECONDS: 2000,
        9_999_999_999: 2286,
        None: None,
    }
    assert evaluate(spark, "bigint", utc_year("x"), expected) == expected


def test_week_starts_on_monday(spark):
    monday = YEAR_2000_EPOCH_SECONDS + 2 * 86_400
    expected = {
        monday - 1: datetime.date(1999, 12, 27),
        monday: datetime.date(2000, 1, 3),
        0: datetime.date(1969, 12, 29),
    }
    assert evaluate(spark, "bigint", week_start("x"), expected) == expected


def test_years_since_clamps_to_zero_and_preserves_nulls(spark):
    expected = {1995: 5, 2000: 0, 2001: 0, None: None}
    assert (
        evaluate(spark, "int", years_since(F.lit(2000), F.col("x")), expected)
        == expected
    )


def test_is_whole_star(spark):
    expected = {0.0: True, 0.5: False, 2.5: False, 5.0: True}
    assert evaluate(spark, "double", is_whole_star("x"), expected) == expected


def test_rmse_is_null_when_any_prediction_is_null(spark):
    df = create_small_dataframe(
        spark, [(1.0, 4.0), (5.0, 1.0), (3.0, None)], "rating double, prediction double"
    )
    rmse_expr = rmse("rating", F.col("prediction"))
    assert df.agg(rmse_expr).first()[0] is None
    assert df.dropna().agg(rmse_expr).first()[0] == pytest.approx(12.5**0.5)
    assert df.agg(rmse("rating", 3.0)).first()[0] == pytest.approx((8 / 3) ** 0.5)


def test_array_literals_preserve_exact_values(spark):
    doubles = [0.1 + 0.2, -1e-300, 1e22]
    row = (
        spark.range(1)
        .select(double_array(doubles), long_array([HUGE_ID, -1]), double_array([]))
        .first()
    )
    assert list(row) == [doubles, [HUGE_ID, -1], []]
