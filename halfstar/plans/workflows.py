"""End-to-end pipelines from raw input files to dataset splits and model predictions."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.functions.scores import rmse
from halfstar.operators.enrich import enrich
from halfstar.operators.joins import HotKeys
from halfstar.operators.splits import cold_values, holdout_split, per_user_split
from halfstar.operators.unions import union_with_labels
from halfstar.plans.ingest import load_movie_files, load_rating_files
from halfstar.plans.tuning import tuned_cascade
from halfstar.session import run_concurrently
from halfstar.sources.filesystem import exists, make_directory, rename, touch
from halfstar.sources.published import (
    get_current_version,
    is_published,
    new_version,
    publish,
)
from halfstar.sources.scratch import materialize, resolve_output_dir, scratch_scope
from halfstar.sources.tables import RATING_COLUMNS, RATING_SCHEMA, read_table
from halfstar.sources.text_files import compute_input_fingerprint

SPLIT_TO_TABLE = {
    "training": "ratings",
    "testing": "validation_ratings",
    "holdout": "holdout_ratings",
}


def prepare_rating_sets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest ratings and movies, and split off a 10% holdout whose users and movies all appear in the working set.

    Writes the typed and quarantine tables of the ingestion jobs, plus `rating_sets` partitioned by
    split. The splits are not published if they fail the final validation.
    """
    output = resolve_output_dir(spark, output_dir)
    ratings, movies = _load_raw_data(spark, data_dir, output)
    with scratch_scope():
        sets = enrich(
            holdout_split(ratings), movies, "title", "genres", hot=HotKeys(ratings)
        )
        output_df = sets.select(
            *RATING_COLUMNS, "title", "genres", "band", "drawn", "split"
        )
        return publish(
            output_df,
            f"{output}/rating_sets",
            partition_by="split",
            check=partial(check_holdout, ratings),
        )


def check_holdout(ratings: DataFrame, sets: DataFrame) -> None:
    """Raise unless `sets` has exactly the rows of `ratings` and the holdout has no cold-start users or movies."""

    def compute_count_and_checksum(df: DataFrame) -> tuple:
        # Use only 16 bits of each row hash so the checksum does not overflow for up to 10^14 rows.
        return df.agg(
            F.count("*"), F.sum(F.shiftright(F.hash(*RATING_COLUMNS), 16))
        ).first()

    cold_start_df = cold_values(
        sets, F.col("split") == "holdout", ["user_id", "movie_id"]
    )
    expected, actual, (n_cold_users, n_cold_movies) = run_concurrently(
        ratings.sparkSession,
        partial(compute_count_and_checksum, ratings),
        partial(compute_count_and_checksum, sets),
        cold_start_df.agg(F.count("user_id"), F.count("movie_id")).first,
    )
    if expected != actual:
        raise ValueError(
            f"the {actual[0]} rows of the sets are not the {expected[0]} that were loaded"
        )
    if n_cold_users or n_cold_movies:
        raise ValueError(
            f"{n_cold_users} users and {n_cold_movies} movies occur only in the hold-out"
        )


def prepare_model_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the movie table and the three rating tables that downstream jobs read from the raw inputs.

    Writes `model_tables` alongside the ingestion outputs and returns summary statistics for each rating table.
    """
    folder = _get_or_build_model_tables(
        spark, data_dir, resolve_output_dir(spark, output_dir)
    )
    ratings = union_with_labels(
        "dataset",
        {name: read_table(spark, folder, name) for name in SPLIT_TO_TABLE.values()},
    )
    return ratings.groupBy("dataset").agg(
        F.count("*").alias("n_ratings"),
        F.count_distinct("user_id").alias("n_users"),
        F.count_distinct("movie_id").alias("n_movies"),
        F.avg("rating").alias("mean_rating"),
    )


def train_and_score_from_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the raw inputs, split the ratings three ways, tune and fit the bias model, and score every row.

    The model is fitted on `training` and tuned on `testing`; `holdout` is used for neither. Writes the
    outputs of `prepare_model_tables`, plus `bias_model`, `tuning_curves`, `scored_ratings` and `errors`.
    If `output_dir` already has model tables built from the same inputs, the run resumes from them.
    """
    output = resolve_output_dir(spark, output_dir)
    folder = _get_or_build_model_tables(spark, data_dir, output)
    cascade = tuned_cascade(spark, folder)

    reader = spark.read.schema(f"{RATING_SCHEMA}, user_drawn boolean")
    splits = {
        split: reader.parquet(f"{folder}/{name}.parquet")
        for split, name in SPLIT_TO_TABLE.items()
    }
    predicted_df = cascade.model.predict(
        union_with_labels("split", splits), read_table(spark, folder, "movies")
    )
    output_df = predicted_df.select(
        *RATING_COLUMNS, "user_drawn", "split", "prediction"
    )
    scored_df, _ = run_concurrently(
        spark,
        partial(publish, output_df, f"{output}/scored_ratings"),
        partial(cascade.save, output),
    )
    eval_splits = scored_df.where(F.col("split") != "training").groupBy("split")
    metrics_df = eval_splits.agg(
        F.count("*").alias("n_scored"),
        rmse("rating", F.col("prediction")).alias("rmse"),
    )
    publish(metrics_df, f"{output}/errors")
    return scored_df


def _load_raw_data(spark: SparkSession, data_dir: str, output: str) -> list[DataFrame]:
    ingest_jobs = (
        partial(job, spark, data_dir, output)
        for job in (load_rating_files, load_movie_files)
    )
    return run_concurrently(spark, *ingest_jobs)


def _get_or_build_model_tables(spark: SparkSession, data_dir: str, output: str) -> str:
    """Return the current `model_tables` directory, building it unless it matches the input fingerprint."""
    path = f"{output}/model_tables"
    marker_name = f"_{compute_input_fingerprint(spark, data_dir)}"
    if not (
        is_published(spark, path)
        and exists(spark, f"{get_current_version(spark, path)}/{marker_name}")
    ):
        ratings, movies = _load_raw_data(spark, data_dir, output)
        with new_version(spark, path) as folder, scratch_scope():
            sets = enrich(
                _three_way_split(ratings),
                movies,
                "release_year",
                "years_since",
                hot=HotKeys(ratings),
            )
            run_concurrently(
                spark,
                partial(_write_by_split, sets, folder),
                partial(movies.write.parquet, f"{folder}/movies.parquet"),
            )
            touch(spark, f"{folder}/{marker_name}")
    return get_current_version(spark, path)


def _write_by_split(sets: DataFrame, folder: str) -> None:
    """Write all splits in one partitioned write, then rename each partition directory to its table name."""
    sets.write.parquet(f"{folder}/_sets", partitionBy="split")
    for split, name in SPLIT_TO_TABLE.items():
        make_directory(sets.sparkSession, f"{folder}/_sets/split={split}")
        rename(
            sets.sparkSession,
            f"{folder}/_sets/split={split}",
            f"{folder}/{name}.parquet",
        )


def _three_way_split(ratings: DataFrame) -> DataFrame:
    split_df = materialize(holdout_split(ratings).select(*RATING_COLUMNS, "split"))
    holdout_df = split_df.where(F.col("split") == "holdout").withColumn(
        "user_drawn", F.lit(False)
    )
    train_test_df = per_user_split(
        split_df.where(F.col("split") == "working").drop("split")
    )
    return holdout_df.unionByName(
        train_test_df.withColumnRenamed("drawn", "user_drawn").drop("user_rows")
    )
