"""Tests for warm-starting kernel models on a large table from a pilot fit on a subset."""

import numpy as np
import pytest

from halfstar.models import kernel
from tests.test_kernel_screening import InMemoryBlocks


class SyntheticStarRatingBlocks(InMemoryBlocks):
    """Synthetic rows with integer labels, which make the loss highly non-smooth and slow to converge."""

    def __init__(self, n_blocks: int):
        super().__init__(n_blocks)
        self.n_passes = 0
        for block in self.blocks:
            block["y"] = np.round(block["y"] - 0.8 * np.sin(block["x"]) + 0.3)

    def total(self, block_fn):
        self.n_passes += 1
        return super().total(block_fn)


def test_warm_start_reduces_passes_and_fits_each_model_on_its_own_sample():
    feature_map = kernel.FeatureMap(
        ("y", "x"),
        np.zeros(2),
        np.ones(2),
        1.0,
        np.linspace(-2, 2, 6)[:, None],
        np.eye(6),
    )
    fit_args = (feature_map, np.array([0.25, 4.0, 128.0]), 5, kernel.KernelSettings())
    cold_blocks = SyntheticStarRatingBlocks(200)
    warm_blocks = SyntheticStarRatingBlocks(200)
    weights = (
        kernel._minimise_loss(cold_blocks, *fit_args)[0],
        kernel._minimise_loss(warm_blocks, *fit_args, SyntheticStarRatingBlocks(40))[0],
    )
    assert warm_blocks.n_passes < cold_blocks.n_passes
    assert len(np.unique(weights[1].reshape(18, -1), axis=0)) == 18

    sample_ids = np.arange(18) // 3
    loss_sums = [
        cold_blocks.total(
            lambda b: kernel._block_losses(
                feature_map, w.reshape(18, -1), sample_ids, 5, 0.1, b
            )
        )
        for w in weights
    ]
    np.testing.assert_allclose(
        *(sums.reshape(18, -1)[:, -2] / 200_000 for sums in loss_sums), atol=5e-4
    )


def test_scores_match_with_and_without_warm_start(spark, monkeypatch):
    df = spark.range(20_000).selectExpr(
        "sin(id / 3000) + hash(id) / 2e9 AS y", "id AS x"
    )
    cold_fit = kernel.fit_kernel(df, "y", ["x"], (1.0, 8.0), 3)
    monkeypatch.setattr(kernel, "PILOT_ROWS", 4_000)
    warm_fit = kernel.fit_kernel(df, "y", ["x"], (1.0, 8.0), 3)
    for actual, expected in zip(
        warm_fit.trials.scores, cold_fit.trials.scores, strict=True
    ):
        assert actual.n_scored == expected.n_scored and actual.rmse == pytest.approx(
            expected.rmse, rel=2e-3
        )
