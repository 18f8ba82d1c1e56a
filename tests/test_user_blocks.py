"""Test convergence of movie and user effects fitted on blocks partitioned by user."""

import numpy as np
import pytest

from halfstar.models import converged
from halfstar.sources.scratch import materialize_with
from halfstar.sources.tables import create_small_dataframe
from tests.comparing import spark_to_pandas, get_physical_plan


def test_block_fit_converges_to_exact_optimum_without_rescanning_ratings(
    spark, no_broadcast, monkeypatch
):
    rng = np.random.default_rng(5)
    # User 0 is a hot key with a third of the ratings, too many for a single block.
    user_ids = rng.integers(0, 90, 900) * (rng.random(900) > 1 / 3)
    movie_ids = rng.integers(0, 40, 900)
    rating_values = rng.integers(1, 6, 900).astype(float)
    ratings = create_small_dataframe(
        spark,
        zip(user_ids, movie_ids - 20, rating_values),
        "user_id bigint, movie_id bigint, rating double",
    )
    plans = []

    def record_plan_and_materialize(df, **metrics):
        plans.append(get_physical_plan(df))
        return materialize_with(df, **metrics)

    monkeypatch.setattr(converged, "materialize_with", record_plan_and_materialize)
    model = converged.fit_converged(ratings, tolerance=1e-4)
    assert plans and all(
        "FlatMapCoGroupsInArrow" in plan and "LocalTableScan [user_id" not in plan
        for plan in plans
    )

    design = np.hstack(
        [ids[:, None] == np.unique(ids) for ids in (movie_ids, user_ids)]
    ).astype(float)
    penalty = np.repeat(
        [1.5, 5.0], [len(np.unique(ids)) for ids in (movie_ids, user_ids)]
    )
    optimum = np.linalg.solve(
        design.T @ design + np.diag(penalty),
        design.T @ (rating_values - rating_values.mean()),
    )
    level_pdfs = [
        spark_to_pandas(effect.levels.orderBy(effect.factor))
        for effect in model.effects
    ]
    assert (
        np.concatenate([pdf.n for pdf in level_pdfs]).tolist()
        == design.sum(axis=0).tolist()
    )
    assert np.concatenate([pdf.effect for pdf in level_pdfs]) == pytest.approx(
        optimum, abs=1e-3
    )
