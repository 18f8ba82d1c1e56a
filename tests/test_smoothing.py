import numpy as np
import pytest
from pyspark.sql import functions as F

from halfstar.operators.smoothing import loess_trend, spline_trend
from halfstar.plans import profiles, profiles_sql
from halfstar.sources.tables import create_small_dataframe
from tests.comparing import spark_to_pandas, sql_to_pandas
from tests.expectations import fit_cubic_spline, fit_local_quadratic


def points(spark, x, y):
    return create_small_dataframe(
        spark, zip(map(float, x), map(float, y)), "a double, b double"
    )


def test_age_trend_matches_local_weighted_regression(spark, medium_dir):
    ratings_by_age = sql_to_pandas(medium_dir, profiles_sql.MEAN_RATING_BY_AGE_SQL)
    x = ratings_by_age.years_since.to_numpy(float)
    y = ratings_by_age.mean_rating.to_numpy()
    trends = dict(
        list(
            spark_to_pandas(profiles.age_trend_loess(spark, medium_dir))
            .sort_values("idx")
            .groupby("span_percent")
        )
    )
    assert list(trends) == [50, 65]
    for span, trend in trends.items():
        np.testing.assert_allclose(trend.x, np.linspace(x.min(), x.max(), 80))
        np.testing.assert_allclose(
            trend.fitted, fit_local_quadratic(x, y, span), 1e-9, equal_nan=False
        )


@pytest.mark.parametrize(
    "x",
    [
        [3],
        [0, 1, 2, 3, 4],
        range(7),
        range(8),
        range(80),
        [*range(12), 79],
        [*range(9), 400],
        [*range(30), 1_540],
    ],
    ids=lambda x: f"{len(x)} up to {max(x)}",
)
def test_loess_handles_small_samples_ties_and_outliers(spark, x):
    x = np.array(x, float)
    y = np.random.default_rng(0).uniform(3, 4, len(x))
    trend = spark_to_pandas(
        loess_trend(points(spark, x, y), "a", "b", [50, 65])
    ).sort_values(["span_percent", "idx"])
    expected = np.concatenate([fit_local_quadratic(x, y, span) for span in (50, 65)])
    np.testing.assert_allclose(trend.fitted, expected, 1e-7, 1e-7)


def test_loess_reproduces_a_quadratic(spark):
    x = np.arange(20.0)
    trend = spark_to_pandas(
        loess_trend(points(spark, x, 1 + x - x**2 / 9), "a", "b", [50])
    )
    np.testing.assert_allclose(trend.fitted, 1 + trend.x - trend.x**2 / 9, atol=1e-9)


@pytest.mark.parametrize("job", [profiles.popularity_trend_spline])
def test_popularity_trend_matches_least_squares_spline(run):
    result, data_dir, _ = run
    curve = sql_to_pandas(data_dir, profiles_sql.POPULARITY_CURVE_SQL)
    x = np.log10(curve.n_ratings.to_numpy(float))
    trend = spark_to_pandas(result).sort_values("idx")
    np.testing.assert_allclose(trend.x, np.linspace(x.min(), x.max(), 80))
    np.testing.assert_allclose(
        trend.fitted, fit_cubic_spline(x, curve.mean_rating.to_numpy()), 1e-7, 1e-7
    )


def test_spline_requires_at_least_six_points(spark):
    def fit_trend(num_points):
        x = np.arange(num_points, dtype=float) ** 2
        return spark_to_pandas(
            spline_trend(points(spark, x, x**3 - x), F.col("a"), "b")
        )

    six_point_fit = fit_trend(6)
    five_point_fit = fit_trend(5)
    np.testing.assert_allclose(
        six_point_fit.fitted, six_point_fit.x**3 - six_point_fit.x, atol=1e-6
    )
    assert (
        len(five_point_fit) == 80
        and five_point_fit.fitted.isna().all()
        and five_point_fit.x.max() == 16
    )


def test_empty_input_returns_empty_trend(spark):
    assert spline_trend(points(spark, [], []), F.col("a"), "b").isEmpty()
    assert loess_trend(points(spark, [], []), "a", "b", [50]).isEmpty()
