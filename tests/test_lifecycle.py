import numpy as np
import pytest

from halfstar.models.bias import BiasModel, Effect
from halfstar.models.cascade import refit
from halfstar.models.converged import fit_converged
from halfstar.sources.tables import (
    RATING_SCHEMA,
    read_non_null_ratings,
    create_small_dataframe,
)
from tests.comparing import list_scratch_tables
from tests.expectations import rmse


def test_refit_sets_effect_to_zero_when_denominator_is_zero(spark):
    ratings = [(1, 10, 5.0, 0), (2, 10, 5.0, 0), (1, 20, 2.0, 0)]
    model = refit(
        BiasModel(0.0, (Effect("movie_id", -2.0, None),)),
        create_small_dataframe(spark, ratings, RATING_SCHEMA),
    )
    assert model.mu == 4 and sorted(model.effects[0].levels.collect()) == [
        (10, 2, 2, 0),
        (20, 1, -2, 2),
    ]


def test_iterative_fit_cleans_up_intermediate_scratch_tables(spark, small_dir):
    tables_before = list_scratch_tables(spark)
    fit_converged(read_non_null_ratings(spark, small_dir))
    assert len(list_scratch_tables(spark) - tables_before) <= 3
