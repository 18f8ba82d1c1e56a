"""Test that iterative fits converge to the optimum or warn when they do not."""

import numpy as np
import pytest

from halfstar.models import additive
from halfstar.models.descent import Trial, rowwise_dot, minimise
from halfstar.models.kernel import KernelSettings, fit_kernel
from halfstar.operators.encoding import PREDICTORS
from tests.comparing import run_duckdb_sql
from tests.test_learners import build_complete_cases_sql, make_synthetic_df


def test_fit_warns_when_iteration_limit_is_reached(spark, monkeypatch):
    with pytest.warns(RuntimeWarning, match="not settled after 2 passes"):
        fit_kernel(
            make_synthetic_df(spark, 1),
            "y",
            ["a", "b"],
            settings=KernelSettings(tolerance=0, max_passes=2),
        )
    monkeypatch.setattr(additive, "MAX_SWEEPS", 1)
    # The pytest configuration turns this warning into an error unless a test expects it.
    with pytest.raises(RuntimeWarning, match="not settled after 1 sweeps"):
        additive.fit_additive(make_synthetic_df(spark, 1), "y", ["a", "b"])


def test_converged_model_is_skipped_in_later_iterations():
    random_matrix = np.random.default_rng(1).normal(size=(6, 6))
    evaluated_models = []
    hessians = np.stack([np.eye(6), random_matrix @ random_matrix.T + np.eye(6) / 10])

    def evaluate(point, models):
        evaluated_models.append(models.tolist())
        gradient = np.einsum("mij,mj->mi", hessians[models], point - 1)
        return Trial(
            point,
            rowwise_dot(gradient, point - 1) / 2,
            gradient,
            point.sum(axis=1, keepdims=True),
        )

    best, has_converged = minimise(
        evaluate, np.zeros((2, 6)), np.ones(6), np.zeros((2, 6)), 1e-10, 100
    )
    assert (
        has_converged
        and best.point == pytest.approx(1, abs=1e-3)
        and best.extras == pytest.approx(6, abs=1e-2)
    )
    assert (
        evaluated_models[:2] == [[0, 1]] * 2
        and evaluated_models[2:] == [[1]] * (len(evaluated_models) - 2) != []
    )


def test_kernel_fit_converges_on_skewed_and_duplicate_rows(spark, awkward_dir):
    table = run_duckdb_sql(
        awkward_dir,
        build_complete_cases_sql("ratings", f"rating, {', '.join(PREDICTORS)}"),
    )
    for model in fit_kernel(
        spark.createDataFrame(table).coalesce(1), "rating", PREDICTORS, (0.25, 128)
    ).models:
        (labels,), basis = model.features.apply(
            {name: table[name].to_numpy() for name in table.column_names}
        )
        penalty, weights = (
            np.append(np.ones(len(basis) - 1), 0) / model.cost,
            model.weights * 0,
        )
        # Full-batch iteratively reweighted least squares: the loss is the mean of two shifted absolute errors.
        targets, basis = labels + np.array([[-0.1], [0.1]]), basis.astype(float)
        for _ in range(200):
            irls_weights = 0.5 / np.maximum(np.abs(targets - weights @ basis), 1e-6)
            normal_matrix = basis * irls_weights.sum(axis=0) @ basis.T + np.diag(
                penalty
            )
            weights = np.linalg.solve(
                normal_matrix, basis @ (irls_weights * targets).sum(axis=0)
            )
        fitted_loss, optimal_loss = (
            np.abs(targets - coefs @ basis).mean()
            + penalty @ coefs**2 / 2 / len(labels)
            for coefs in (model.weights, weights)
        )
        assert fitted_loss == pytest.approx(
            optimal_loss, abs=5 * KernelSettings.tolerance
        )


def test_low_cardinality_input_uses_all_distinct_rows_as_landmarks(spark):
    df = spark.range(30_000, numPartitions=2).selectExpr(
        "double(id % 3 = 1) AS y", "id % 3 AS x"
    )
    (model,) = fit_kernel(df, "y", ["x"]).models
    predictions = dict(model.predict(df.distinct()).select("x", "prediction").collect())
    assert len(model.features.landmarks) == 3 and predictions == pytest.approx(
        {0: 0, 1: 1, 2: 0}, abs=0.06
    )
