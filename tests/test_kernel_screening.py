"""Tests for screening, which fits many similar kernel models without evaluating every row for each model."""

import numpy as np

from halfstar.models import kernel


class InMemoryBlocks:
    """In-memory blocks of synthetic rows that stand in for a materialized table."""

    def __init__(self, n_blocks: int):
        rng = np.random.default_rng(5)
        self.blocks = [
            {
                "y": np.sin(x) + rng.normal(size=x.size),
                "x": x,
                "ticket": rng.integers(2**63, size=x.size),
            }
            for x in rng.normal(size=(n_blocks, 1_000))
        ]

    def total(self, block_fn):
        return sum(block_fn(block).astype(np.float64).ravel() for block in self.blocks)


def test_screening_shares_passes_and_matches_unscreened_fit(monkeypatch):
    landmarks = np.linspace(-2, 2, 6)[:, None]
    feature_map = kernel.FeatureMap(
        ("y", "x"), np.zeros(2), np.ones(2), 1.0, landmarks, np.eye(6)
    )
    fit_args = (
        InMemoryBlocks(40),
        feature_map,
        np.array([0.25, 4.0, 128.0]),
        5,
        kernel.KernelSettings(tolerance=1e-6),
    )
    loss_calls = []
    original_block_losses = kernel._block_losses
    monkeypatch.setattr(
        kernel,
        "_block_losses",
        lambda *args: loss_calls.append(args) or original_block_losses(*args),
    )
    screened_fit = kernel._minimise_loss(*fit_args)
    assert all(len(weights) <= 3 for _, weights, *_ in loss_calls)

    monkeypatch.setattr(kernel, "MAX_SCREENED_MARGIN", 0.0)
    for actual, expected in zip(
        screened_fit, kernel._minimise_loss(*fit_args), strict=True
    ):
        np.testing.assert_allclose(actual, expected, rtol=1e-5, atol=1e-3)
