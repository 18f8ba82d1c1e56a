from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from halfstar.models.bias import BiasModel
from halfstar.plans import workflows
from halfstar.plans.common_sql import cascade_ctes, scored_ratings_sql
from halfstar.plans.ingest_sql import LOADED_MOVIES_SQL, LOADED_RATINGS_SQL
from halfstar.sources.published import is_published, read_published
from halfstar.sources.tables import (
    RATING_COLUMNS,
    RATING_SCHEMA,
    read_table,
    create_small_dataframe,
)
from tests.comparing import assert_same_rows, spark_to_pandas, run_duckdb_sql
from tests.expectations import (
    assert_cold_start_rows_not_held_out,
    assert_stratified_sample_sizes,
    assign_quartiles,
    rmse,
)


@pytest.mark.parametrize("job", [workflows.prepare_rating_sets])
def test_prepared_sets_contain_all_valid_ratings_joined_to_movies(spark, run):
    result, data_dir, output_dir = run
    # Materialize both CTEs: DuckDB 2.0 finds no join matches if it is allowed to inline them.
    expected_sql = f"""
        WITH r AS MATERIALIZED ({LOADED_RATINGS_SQL}), m AS MATERIALIZED ({LOADED_MOVIES_SQL})
        SELECT * FROM r LEFT JOIN m USING (movie_id)"""
    assert_same_rows(
        result.drop("band", "drawn", "split"), run_duckdb_sql(data_dir, expected_sql)
    )
    assert_same_rows(read_published(spark, f"{output_dir}/rating_sets"), result)
    pdf = spark_to_pandas(result)
    assert (pdf.band == assign_quartiles(pdf.rating)).all()
    assert_stratified_sample_sizes(pdf.drawn, pdf.band, Fraction(1, 10))
    assert_cold_start_rows_not_held_out(
        pdf, pdf.drawn, ["user_id", "movie_id"], "holdout", "working"
    )
    assert all(
        is_published(spark, f"{output_dir}/{entity}_quarantine")
        for entity in ("rating", "movie")
    )


def test_check_holdout_detects_missing_rows_and_unseen_ids(spark):
    ratings = create_small_dataframe(
        spark, [(1, 1, 3.0, 0), (1, 1, 4.0, 0), (2, 1, 5.0, 0)], RATING_SCHEMA
    )

    def hold_out_rating(rating):
        return ratings.withColumn(
            "split", F.when(F.col("rating") == rating, "holdout").otherwise("working")
        )

    workflows.check_holdout(ratings, hold_out_rating(4))
    with pytest.raises(ValueError, match="1 users and 0 movies"):
        workflows.check_holdout(ratings, hold_out_rating(5))
    with pytest.raises(ValueError, match="were loaded"):
        workflows.check_holdout(ratings, hold_out_rating(4).where("rating < 5"))


@pytest.mark.parametrize("job", [workflows.train_and_score_from_files])
def test_train_and_score_fits_model_on_training_split(spark, run, tmp_path):
    result, data_dir, output_dir = run
    assert_same_rows(
        result.select(*RATING_COLUMNS), run_duckdb_sql(data_dir, LOADED_RATINGS_SQL)
    )
    holdouts = (
        df.where("split = 'holdout'")
        for df in (result, workflows.prepare_rating_sets(spark, data_dir))
    )
    assert_same_rows(*(holdout.select(*RATING_COLUMNS) for holdout in holdouts))
    pdf = spark_to_pandas(result)
    working_pdf = pdf[pdf.split != "holdout"]
    assert pdf.user_drawn.sum() == working_pdf.user_drawn.sum()
    assert_stratified_sample_sizes(
        working_pdf.user_drawn, working_pdf.user_id, Fraction(1, 5)
    )
    assert_cold_start_rows_not_held_out(
        working_pdf, working_pdf.user_drawn, ["movie_id"], "testing", "training"
    )

    pq.write_table(
        run_duckdb_sql(data_dir, LOADED_MOVIES_SQL), tmp_path / "movies.parquet"
    )
    input_tables = {
        "ratings": pdf[pdf.split == "training"],
        "validation_ratings": pdf[pdf.split == "testing"],
        "holdout_ratings": pdf,
    }
    for name, table in input_tables.items():
        table[list(RATING_COLUMNS)].to_parquet(
            tmp_path / f"{name}.parquet", index=False
        )
    expected_sql = f"WITH {cascade_ctes()} SELECT {', '.join(RATING_COLUMNS)}, prediction FROM {scored_ratings_sql('holdout_ratings')}"
    assert_same_rows(
        result.drop("user_drawn", "split"), run_duckdb_sql(str(tmp_path), expected_sql)
    )

    rmse_by_split = {
        row["split"]: row["rmse"]
        for row in read_published(spark, f"{output_dir}/errors").collect()
    }
    expected = (
        (pdf.rating - pdf.prediction).groupby(pdf.split).agg(rmse).drop("training")
    )
    assert rmse_by_split == pytest.approx(expected.to_dict())
    assert len(BiasModel.load(spark, f"{output_dir}/bias_model").effects) == 5
    assert read_published(spark, f"{output_dir}/tuning_curves").count() == 125
