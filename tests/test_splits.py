from fractions import Fraction

import numpy as np
import pandas as pd
import pytest
from halfstar.plans import splits
from halfstar.sources.tables import RATING_COLUMNS, read_non_null_ratings
from tests.comparing import assert_same_rows, spark_to_pandas
from tests.expectations import (
    assert_cold_start_rows_not_held_out,
    assert_stratified_sample_sizes,
    assign_quartiles,
)


@pytest.mark.parametrize("job", [splits.stratified_holdout_split])
def test_holdout_samples_10_percent_per_rating_quartile_and_excludes_cold_start_rows(
    spark, run
):
    result, data_dir, _ = run
    assert_same_rows(
        result.select(*RATING_COLUMNS), read_non_null_ratings(spark, data_dir)
    )
    pdf = spark_to_pandas(result)
    assert (pdf.band == assign_quartiles(pdf.rating)).all()
    assert_stratified_sample_sizes(pdf.drawn, pdf.band, Fraction(1, 10))
    assert_cold_start_rows_not_held_out(
        pdf, pdf.drawn, ["user_id", "movie_id"], "holdout", "working"
    )


@pytest.mark.parametrize("job", [splits.per_user_split])
def test_testing_split_samples_20_percent_per_user_and_excludes_cold_start_movies(
    spark, run
):
    result, data_dir, _ = run
    assert_same_rows(
        result.select(*RATING_COLUMNS), read_non_null_ratings(spark, data_dir)
    )
    pdf = spark_to_pandas(result)
    assert (pdf.user_rows == pdf.groupby("user_id").rating.transform("size")).all()
    assert_stratified_sample_sizes(pdf.drawn, pdf.user_id, Fraction(1, 5))
    assert_cold_start_rows_not_held_out(
        pdf, pdf.drawn, ["movie_id"], "testing", "training"
    )


@pytest.mark.parametrize("job", [splits.id_band_split])
def test_train_split_samples_70_percent_per_user_id_quartile(spark, run):
    result, data_dir, _ = run
    assert_same_rows(
        result.select(*RATING_COLUMNS), read_non_null_ratings(spark, data_dir)
    )
    pdf = spark_to_pandas(result)
    assert (pdf.band == assign_quartiles(pdf.user_id)).all() and set(pdf.split) == {
        "train",
        "test",
    }
    assert_stratified_sample_sizes(pdf.split == "train", pdf.band, Fraction(7, 10))
