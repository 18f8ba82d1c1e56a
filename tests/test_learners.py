import numpy as np
import pandas as pd
import pytest

from halfstar.models.additive import AdditiveModel, fit_additive
from halfstar.models.kernel import KernelModel, KernelSettings, fit_kernel
from halfstar.operators.encoding import PREDICTORS
from halfstar.plans import learners
from halfstar.plans.common_sql import (
    GLOBAL_MEAN_SQL,
    cascade_ctes,
    enriched_ratings_sql,
    rated_rows_sql,
)
from halfstar.sources.published import read_published
from halfstar.sources.tables import RATING_COLUMNS, create_small_dataframe
from tests.comparing import (
    assert_same_rows,
    spark_to_pandas,
    run_duckdb_sql,
    sql_to_pandas,
)
from tests.expectations import rmse


def build_complete_cases_sql(table, columns="*"):
    return f"SELECT {columns} FROM {enriched_ratings_sql(rated_rows_sql(table))} WHERE years_since IS NOT NULL"


def make_synthetic_df(spark, seed, size=4_000):
    """Generate rows with y = sin(a) + b^2 + noise, along with a constant predictor."""
    rng = np.random.default_rng(seed)
    a = rng.uniform(-3, 3, size)
    b = rng.uniform(-1.5, 1.5, size)
    y = np.sin(a) + b * b + rng.normal(0, 0.1, size)
    return create_small_dataframe(
        spark, zip(y, a, b, np.ones(size)), "y double, a double, b double, same double"
    )


def test_kernel_regression_fits_nonlinear_function(spark, output_dir):
    (model,) = fit_kernel(make_synthetic_df(spark, 1), "y", ["a", "b", "same"]).models
    scored_pdf = spark_to_pandas(model.predict(make_synthetic_df(spark, 2)))
    assert rmse(scored_pdf.y - scored_pdf.prediction) < 0.12
    model.save(spark, output_dir)
    loaded_model = KernelModel.load(spark, output_dir)
    assert_same_rows(
        loaded_model.predict(make_synthetic_df(spark, 2)),
        model.predict(make_synthetic_df(spark, 2)),
        0,
    )


def test_higher_cost_reduces_training_error(spark):
    df = make_synthetic_df(spark, 1, size=200)
    scored_pdfs = [
        spark_to_pandas(model.predict(df))
        for model in fit_kernel(df, "y", ["a", "b"], costs=(0.01, 0.1, 10)).models
    ]
    low_cost_rmse, mid_cost_rmse, high_cost_rmse = (
        rmse(pdf.y - pdf.prediction) for pdf in scored_pdfs
    )
    assert low_cost_rmse > 1.3 * mid_cost_rmse > 2 * high_cost_rmse


def test_kernel_regression_approximates_exact_svr(spark):
    rng = np.random.default_rng(3)
    x = rng.uniform(-2, 2, 300)
    # Skewed noise makes a least-squares fit differ substantially from support vector regression (SVR).
    y = np.sin(2 * x) + rng.exponential(1, 300) ** 2 / 2
    z = (x - x.mean()) / x.std(ddof=1)
    target = (y - y.mean()) / y.std(ddof=1)
    kernel = np.exp(-0.5 * (z[:, None] - z) ** 2) + 4
    dual = np.zeros(300)
    for i in np.tile(np.arange(300), 400):
        partial_residual = target[i] - kernel[i] @ dual + kernel[i, i] * dual[i]
        dual[i] = np.clip(
            np.sign(partial_residual)
            * max(abs(partial_residual) - 0.1, 0)
            / kernel[i, i],
            -1,
            1,
        )
    exact = kernel @ dual * y.std(ddof=1) + y.mean()

    df = create_small_dataframe(
        spark, zip(y, x, exact), "y double, x double, exact double"
    )
    (model,) = fit_kernel(
        df, "y", ["x"], settings=KernelSettings(gamma=0.5, tolerance=1e-5)
    ).models
    scored_pdf = spark_to_pandas(model.predict(df))
    assert (
        rmse(scored_pdf.prediction - scored_pdf.exact)
        < 0.06
        < 0.4
        < y.mean() - exact.mean()
    )


def test_additive_model_recovers_component_functions(spark, output_dir):
    model = fit_additive(make_synthetic_df(spark, 1), "y", ["a", "b", "same"], span=0.2)
    scored_pdf = spark_to_pandas(model.predict(make_synthetic_df(spark, 2)))
    sine, quadratic, constant = np.stack(scored_pdf.terms).T
    assert (
        np.std(sine - np.sin(scored_pdf.a)) < 0.04
        and np.std(quadratic - scored_pdf.b**2) < 0.04
        and np.abs(constant).max() < 1e-9
    )
    model.save(spark, output_dir)
    loaded_model = AdditiveModel.load(spark, output_dir)
    assert_same_rows(
        loaded_model.predict(make_synthetic_df(spark, 2)),
        model.predict(make_synthetic_df(spark, 2)),
        0,
    )


def test_binned_backfitting_approximates_exact_backfitting(spark):
    rng = np.random.default_rng(4)
    x = rng.uniform(0, 3, (2, 600))
    x[1] = 0.5 * x[0] + 0.5 * x[1]
    y = np.sin(2 * x[0]) + x[1] ** 2 / 3 + rng.normal(0, 0.3, 600)

    def build_loess_smoother(values):
        offsets = values - values[:, None]
        weights = (
            np.maximum(1 - np.abs(offsets / np.sort(np.abs(offsets))[:, [299]]) ** 3, 0)
            ** 3
        )
        s0, s1, s2 = (
            (weights * offsets**power).sum(axis=1, keepdims=True) for power in range(3)
        )
        return weights * (s2 - s1 * offsets) / (s0 * s2 - s1 * s1)

    smoothers = [build_loess_smoother(values) for values in x]
    terms = np.zeros((2, 600))
    for term_idx in [0, 1] * 50:
        terms[term_idx] = smoothers[term_idx] @ (y - y.mean() - terms[1 - term_idx])
        terms[term_idx] -= terms[term_idx].mean()

    df = create_small_dataframe(
        spark, zip(range(600), y, *x), "id int, y double, a double, b double"
    )
    scored_pdf = spark_to_pandas(
        fit_additive(df, "y", ["a", "b"]).predict(df)
    ).sort_values("id")
    assert rmse(np.stack(scored_pdf.terms).T - terms) < 0.015
    assert np.stack(scored_pdf.terms).mean(axis=0) == pytest.approx(0, abs=1e-9)


@pytest.mark.parametrize("job", [learners.kernel_regression, learners.additive_loess])
def test_learner_scores_all_complete_cases_and_beats_mean_baseline(run):
    result_df, data_dir, _ = run
    expected = run_duckdb_sql(
        data_dir,
        build_complete_cases_sql("validation_ratings", ", ".join(RATING_COLUMNS)),
    )
    assert_same_rows(result_df.select(*RATING_COLUMNS), expected)
    scored_pdf = spark_to_pandas(result_df)
    training_mean = sql_to_pandas(
        data_dir, build_complete_cases_sql("ratings")
    ).rating.mean()
    assert rmse(scored_pdf.rating - scored_pdf.prediction) < 0.99 * rmse(
        scored_pdf.rating - training_mean
    )
    assert (
        scored_pdf.groupby(["user_id", "movie_id", "rated_at"])
        .prediction.nunique()
        .max()
        == 1
    )


def test_each_additive_term_depends_only_on_its_predictor(spark, small_dir):
    features_pdf = sql_to_pandas(
        small_dir,
        build_complete_cases_sql(
            "validation_ratings", f"DISTINCT {', '.join(PREDICTORS)}"
        ),
    )
    scored_pdf = spark_to_pandas(learners.additive_loess(spark, small_dir)).merge(
        features_pdf
    )
    terms_pdf = pd.DataFrame(np.stack(scored_pdf.terms), columns=PREDICTORS)
    assert all(
        terms_pdf[name].groupby(scored_pdf[name]).nunique().max() == 1
        for name in PREDICTORS
    )
    np.testing.assert_allclose(
        scored_pdf.prediction, scored_pdf.intercept + terms_pdf.sum(axis=1)
    )
    np.testing.assert_allclose(
        scored_pdf.intercept,
        sql_to_pandas(small_dir, build_complete_cases_sql("ratings")).rating.mean(),
    )


@pytest.mark.parametrize("job", [learners.tune_kernel_cost])
def test_selects_cost_with_lowest_bootstrap_rmse(spark, run):
    result_df, data_dir, output_dir = run
    curve = spark_to_pandas(result_df).sort_values("idx").set_index("idx")
    training_pdf, validation_pdf = (
        sql_to_pandas(data_dir, build_complete_cases_sql(name))
        for name in ("ratings", "validation_ratings")
    )
    errors_pdf = spark_to_pandas(
        read_published(spark, f"{output_dir}/kernel_regression/errors")
    )
    assert (
        curve.cost.tolist() == [2**idx / 4 for idx in range(10)]
        and len(errors_pdf) == 250
    )
    assert errors_pdf.n_scored.mean() / len(training_pdf) == pytest.approx(
        np.exp(-1), abs=0.01
    )
    np.testing.assert_allclose(curve.rmse, errors_pdf.groupby("idx").rmse.mean())

    best = curve.loc[curve.rmse.idxmin()]
    assert best.is_best and curve.is_best.sum() == curve.validation_rmse.count() == 1
    assert best.rmse < training_pdf.rating.std()
    assert best.validation_rmse < 0.99 * rmse(
        validation_pdf.rating - training_pdf.rating.mean()
    )
    assert (
        KernelModel.load(spark, f"{output_dir}/kernel_regression/model").cost
        == best.cost
    )


@pytest.mark.parametrize("job", [learners.cross_validate_additive_loess])
def test_additive_model_beats_mean_baseline_in_cross_validation(spark, run):
    result_df, data_dir, output_dir = run
    folds_pdf = spark_to_pandas(result_df)
    training_pdf = sql_to_pandas(data_dir, build_complete_cases_sql("ratings"))
    assert sorted(folds_pdf.fold) == [1, 2, 3, 4, 5] and set(folds_pdf.n_total) == {
        folds_pdf.n_scored.sum()
    } == {len(training_pdf)}
    assert folds_pdf.n_scored.max() - folds_pdf.n_scored.min() <= 1
    assert folds_pdf.baseline_rmse.mean() == pytest.approx(
        training_pdf.rating.std(), rel=0.01
    )
    assert folds_pdf.rmse.mean() < 0.99 * folds_pdf.baseline_rmse.mean()
    assert AdditiveModel.load(
        spark, f"{output_dir}/additive_model"
    ).intercept == pytest.approx(training_pdf.rating.mean())


def test_learners_are_ranked_by_rmse_of_published_predictions(
    spark, small_dir, output_dir
):
    leaderboard = spark_to_pandas(
        learners.compare_learners(spark, small_dir, output_dir)
    ).set_index("model")
    residuals_sql = f"WITH {cascade_ctes()} SELECT x, rating - {GLOBAL_MEAN_SQL} AS plain FROM validation5 WHERE years_since IS NOT NULL"
    residuals_pdf = sql_to_pandas(small_dir, residuals_sql)
    assert leaderboard.rmse[["mean", "bias"]].tolist() == pytest.approx(
        [rmse(residuals_pdf.plain), rmse(residuals_pdf.x)], abs=1e-9
    )
    assert (
        set(leaderboard.n_scored) == {len(residuals_pdf)}
        and (leaderboard["rank"] == leaderboard.rmse.rank()).all()
    )
    assert (
        leaderboard.rmse[["kernel", "additive"]] < 0.99 * leaderboard.rmse["mean"]
    ).all()
    for name, reported_rmse in leaderboard.rmse.items():
        predictions_pdf = spark_to_pandas(
            read_published(spark, f"{output_dir}/validation_predictions/{name}")
        )
        assert rmse(
            predictions_pdf.rating - predictions_pdf.prediction
        ) == pytest.approx(reported_rmse)
