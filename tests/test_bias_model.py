import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from halfstar.models.bias import BiasModel
from halfstar.models.cascade import DEFAULT_STAGES, Stage, tune
from halfstar.models.converged import fit_converged
from halfstar.models.evaluation import compute_rmse
from halfstar.models.resampling import ResampleScores, TuningResults
from halfstar.operators.enrich import enrich
from halfstar.plans import tuning
from halfstar.sources.published import read_published
from halfstar.sources.tables import (
    RATING_SCHEMA,
    read_non_null_ratings,
    read_table,
    create_small_dataframe,
)
from tests.comparing import assert_same_rows, spark_to_pandas
from tests.expectations import rmse

TRAINING = [
    (1, 10, 5.0),
    (1, 20, 3.0),
    (2, 10, 4.0),
    (2, 20, 2.0),
    (2, 30, 3.5),
    (3, 10, 4.5),
    (3, 20, 2.5),
]
# User 4 has no training rating.
VALIDATION = [(1, 30, 4.0), (3, 30, 3.0), (4, 10, 4.5), (4, 20, 3.0)]


@pytest.fixture(scope="module")
def worked(spark):
    return [
        create_small_dataframe(spark, [(*row, None) for row in rows], RATING_SCHEMA)
        for rows in (TRAINING, VALIDATION)
    ]


def tune_movie_stage(datasets, *grid):
    return tune(*datasets, stages=[Stage("movie_id", grid)]).stages[0]


def test_default_grids_include_both_endpoints():
    sizes_and_endpoints = [
        (len(stage.grid), stage.grid[-1]) for stage in DEFAULT_STAGES
    ]
    assert sizes_and_endpoints == [(61, 3), (17, 7), (17, 28), (17, -14), (13, 102)]


def test_tuning_curve_matches_hand_computed_values(worked):
    stage = tune_movie_stage(worked, 0, 1, 2, 3)
    assert [row.rmse for row in stage.candidates] == pytest.approx(
        [0.433013, 0.395285, 0.409268, 0.433013], abs=1e-6
    )
    assert sorted(stage.effect.levels.collect()) == [
        (10, 3, 3, 0.75),
        (20, 3, -3, -0.75),
        (30, 1, 0, 0),
    ]


def test_tie_selects_first_candidate(worked):
    assert tune_movie_stage(worked, 0, 3).best.lam == 0


def test_zero_denominator_excludes_candidate_even_for_unscored_level(worked):
    training_df, validation_df = worked
    stage = tune_movie_stage(
        [training_df, validation_df.where("movie_id <> 30")], -3, -2, -1
    )
    assert [row.rmse is None for row in stage.candidates] == [True, False, True]
    assert [row.is_best for row in stage.candidates] == [False, True, False]


def test_selects_first_valid_candidate_without_validation_set(worked):
    assert tune_movie_stage([worked[0], None], -1, 2, 5).effect.lam == 2


@pytest.mark.parametrize(
    "policy, predictions, error",
    [
        ("zero", [3.75, 3.5, 4.25, 2.75], 0.330719),
        ("drop", [3.75, 3.5], 0.395285),
        ("null", [3.75, 3.5, None, None], None),
    ],
)
def test_policies_for_unseen_levels(worked, policy, predictions, error):
    model = tune(
        worked[0], None, stages=[Stage("movie_id", (1.0,)), Stage("user_id", (2.0,))]
    ).model
    scored_df = model.predict(worked[1], unseen=policy)
    assert [
        row["prediction"] for row in scored_df.orderBy("user_id", "movie_id").collect()
    ] == predictions
    assert compute_rmse(scored_df).first()["rmse"] == pytest.approx(error, abs=1e-6)


@pytest.mark.parametrize(
    "factors",
    [[], ["genres", "movie_id"], ["movie_id", "title"], ["user_id", "user_id"]],
)
def test_rejects_invalid_stages(worked, factors):
    with pytest.raises(ValueError, match="stages must be"):
        tune(*worked, stages=[Stage(factor, (1.0,)) for factor in factors])


def test_rejects_empty_training_set(worked):
    with pytest.raises(ValueError, match="no ratings"):
        tune(worked[0].where("rating > 5"), worked[1], stages=DEFAULT_STAGES[:1])


def test_supports_custom_stage_order(spark, small_dir):
    ratings_df = read_non_null_ratings(spark, small_dir)
    movies_df = spark.read.parquet(f"{small_dir}/movies.parquet")
    model = tune(
        ratings_df, None, movies_df, [Stage("user_id", (2.0,)), Stage("genres", (0.0,))]
    ).model
    scored_pdf = spark_to_pandas(
        model.predict(ratings_df.join(movies_df, "movie_id", "left"))
    )
    assert (scored_pdf.rating - scored_pdf.prediction).groupby(
        scored_pdf.genres, dropna=False
    ).mean().abs().max() < 1e-9


def test_partially_enriched_ratings_require_movies_for_missing_factors(
    spark, awkward_dir
):
    ratings_df = read_non_null_ratings(spark, awkward_dir)
    movies_df = read_table(spark, awkward_dir, "movies")
    stages = [
        Stage(factor, (1.0,)) for factor in ("movie_id", "release_year", "years_since")
    ]
    model = tune(ratings_df, None, movies_df, stages).model
    enriched_df = enrich(ratings_df, movies_df, "release_year")
    assert_same_rows(
        model.predict(enriched_df, movies_df).drop("release_year"),
        model.predict(ratings_df, movies_df),
    )
    with pytest.raises(ValueError, match="movies are needed"):
        model.predict(enriched_df)
    with pytest.raises(ValueError, match="movies are needed"):
        tune(ratings_df, None, stages=stages)


def assert_normal_equations_hold(ratings_pdf, effects_pdf):
    fitted = {
        factor: group.set_index("id") for factor, group in effects_pdf.groupby("factor")
    }
    for factor, other_factor, lam in [
        ("movie_id", "user_id", 1.5),
        ("user_id", "movie_id", 5),
    ]:
        residuals = (
            ratings_pdf.rating
            - ratings_pdf.rating.mean()
            - ratings_pdf[other_factor].map(fitted[other_factor].effect)
        )
        by_level = residuals.groupby(ratings_pdf[factor])
        assert fitted[factor].n.to_dict() == by_level.size().to_dict()
        assert (
            fitted[factor].effect - by_level.sum() / (by_level.size() + lam)
        ).abs().max() < 0.001


@pytest.mark.parametrize("job", [tuning.converged_bias_model])
def test_converged_effects_satisfy_normal_equations(spark, run):
    result_df, data_dir, _ = run
    assert_normal_equations_hold(
        spark_to_pandas(read_non_null_ratings(spark, data_dir)),
        spark_to_pandas(result_df),
    )


def test_heavily_duplicated_rating_does_not_stall_convergence(spark, small_dir):
    ratings_df = read_non_null_ratings(spark, small_dir)
    top_movie_id = (
        ratings_df.groupBy("movie_id")
        .count()
        .orderBy(F.desc("count"))
        .first()["movie_id"]
    )
    ratings_df = ratings_df.union(
        spark.range(5_000).selectExpr("-1L", f"{top_movie_id}L", "0.5D", "0L")
    )
    model = fit_converged(ratings_df, max_iterations=15)
    level_pdfs = [
        spark_to_pandas(effect.levels.toDF("id", "n", "sums", "effect"))
        for effect in model.effects
    ]
    effects_pdf = pd.concat(
        pdf.assign(factor=effect.factor)
        for pdf, effect in zip(level_pdfs, model.effects)
    )
    assert_normal_equations_hold(spark_to_pandas(ratings_df), effects_pdf)


def test_converged_effects_match_ridge_solution(worked):
    levels = [(1, 10), (1, 20), (1, 30), (0, 1), (0, 2), (0, 3)]
    design = np.array(
        [[row[column] == level for column, level in levels] for row in TRAINING], float
    )
    penalty = np.diag([1.5] * 3 + [5] * 3)
    expected = np.linalg.solve(
        design.T @ design + penalty, design.T @ (np.array(TRAINING)[:, 2] - 3.5)
    )
    model = fit_converged(worked[0], tolerance=1e-6)
    actual = [
        row["effect"]
        for effect in model.effects
        for row in sorted(effect.levels.collect())
    ]
    assert actual == pytest.approx(expected, abs=1e-5)


def test_tuning_results_select_first_tied_candidate_and_skip_unscored(spark):
    scores = [
        ResampleScores(1, 10, [None, 3.0, 1.0, 2.5]),
        ResampleScores(2, 12, [None, 1.0, 3.0, None]),
    ]
    assert sorted(
        TuningResults("lam", [-1.0, 0.0, 1.0, 2.0], scores).summary(spark).collect()
    ) == [
        (0, -1, 22, None, None, False),
        (1, 0, 22, 2, 2**0.5, True),
        (2, 1, 22, 2, 2**0.5, False),
        (3, 2, 22, 2.5, None, False),
    ]


def leave_one_out_rmse(ratings_pdf, lam):
    by_movie = ratings_pdf.groupby("movie_id").rating
    mu = (ratings_pdf.rating.sum() - ratings_pdf.rating) / (len(ratings_pdf) - 1)
    n_other_ratings = by_movie.transform("size") - 1
    effect = (
        (by_movie.transform("sum") - ratings_pdf.rating - n_other_ratings * mu)
        / (n_other_ratings + lam)
    ).fillna(0)
    return rmse(ratings_pdf.rating - mu - effect)


@pytest.mark.parametrize(
    "job, folder, resamples, worst",
    [
        (tuning.cross_validate_movie_effect, "cross_validated_movie_effect", 5, 1.015),
        (tuning.bootstrap_movie_effect, "bootstrapped_movie_effect", 25, 1.03),
    ],
)
def test_resampled_rmse_is_close_to_leave_one_out(spark, run, folder, resamples, worst):
    result_df, data_dir, output_dir = run
    ratings_pdf = spark_to_pandas(read_non_null_ratings(spark, data_dir))
    curve = spark_to_pandas(result_df).sort_values("idx").set_index("idx")
    assert curve.lam.tolist() == [idx * 0.05 for idx in range(61)]
    assert (
        (curve.rmse / [leave_one_out_rmse(ratings_pdf, lam) for lam in curve.lam])
        .between(0.995, worst)
        .all()
    )
    assert curve.index[curve.is_best].tolist() == [curve.rmse.idxmin()]

    rmse_by_candidate = (
        spark_to_pandas(read_published(spark, f"{output_dir}/{folder}/errors"))
        .groupby("idx")
        .rmse
    )
    assert (rmse_by_candidate.size() == resamples).all()
    np.testing.assert_allclose(curve.rmse, rmse_by_candidate.mean())
    if "rmse_sd" in curve:
        np.testing.assert_allclose(curve.rmse_sd, rmse_by_candidate.std())
    else:
        assert (curve.n_scored == len(ratings_pdf)).all()

    (refitted_effect,) = BiasModel.load(spark, f"{output_dir}/{folder}/model").effects
    assert refitted_effect.lam == curve.lam[curve.is_best].item()
    assert refitted_effect.levels.agg(F.sum("n")).first()[0] == len(ratings_pdf)
