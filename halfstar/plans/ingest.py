"""Jobs that load raw files into typed tables and upsert changes into stored tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.operators.enrich import enrich
from halfstar.operators.unions import union_with_labels
from halfstar.operators.upsert import merge_movies, merge_ratings
from halfstar.session import run_concurrently
from halfstar.sources.csv_snapshot import read_snapshot, write_snapshot
from halfstar.sources.delimited import (
    MOVIE_LINE_FORMAT,
    RATING_LINE_FORMAT,
    parse_movies,
)
from halfstar.sources.published import is_published, publish, read_published
from halfstar.sources.scratch import materialize, resolve_output_dir, release
from halfstar.sources.tables import RATING_COLUMNS, read_table
from halfstar.sources.text_files import delivered_lines, read_numbered_lines

MAX_EPOCH_SECONDS = 2**31 - 1


def load_rating_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the raw rating files into a typed table, quarantining invalid lines.

    Values are not trimmed or repaired, and duplicates are kept. Writes `ratings` and `rating_quarantine`.
    """
    output = resolve_output_dir(spark, output_dir)
    lines = delivered_lines(spark, data_dir, "rating")
    ratings, _ = run_concurrently(
        spark,
        partial(publish, RATING_LINE_FORMAT.accepted(lines), f"{output}/ratings"),
        partial(
            publish, RATING_LINE_FORMAT.rejected(lines), f"{output}/rating_quarantine"
        ),
    )
    return ratings


def load_movie_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the raw catalogue files into one row per movie, preserving titles verbatim.

    Writes `movies` and `movie_quarantine`.
    """
    output = resolve_output_dir(spark, output_dir)
    lines = delivered_lines(spark, data_dir, "movie")
    movies, _ = run_concurrently(
        spark,
        partial(publish, parse_movies(lines), f"{output}/movies"),
        partial(
            publish, MOVIE_LINE_FORMAT.rejected(lines), f"{output}/movie_quarantine"
        ),
    )
    return movies


def cast_rating_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every raw rating line permissively, setting only the malformed fields to null."""
    return RATING_LINE_FORMAT.cast_leniently(
        read_numbered_lines(spark, data_dir, "rating"), "line_id"
    )


def quarantine_rating_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return every invalid rating line with the first validation rule it fails.

    Writes `rejected_rating_lines`.
    """
    rejected = RATING_LINE_FORMAT.rejected(
        read_numbered_lines(spark, data_dir, "rating")
    )
    return publish(
        rejected, f"{resolve_output_dir(spark, output_dir)}/rejected_rating_lines"
    )


def csv_snapshot_round_trip(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    compression: str = "gzip",
) -> DataFrame:
    """Save the enriched ratings and holdout set as CSV for later runs and other tools, and read them back.

    Writes `snapshots/ratings` and `snapshots/holdout_ratings`, as `.csv.gz` files unless `compression` is `none`.
    """
    output = resolve_output_dir(spark, output_dir)
    movies = read_table(spark, data_dir, "movies")

    def round_trip(dataset: str) -> DataFrame:
        enriched = enrich(read_table(spark, data_dir, dataset), movies)
        write_snapshot(enriched, f"{output}/snapshots/{dataset}", compression)
        return read_snapshot(spark, f"{output}/snapshots/{dataset}", enriched.schema)

    datasets = ("ratings", "holdout_ratings")
    snapshots = run_concurrently(
        spark, *(partial(round_trip, dataset) for dataset in datasets)
    )
    return union_with_labels("dataset", dict(zip(datasets, snapshots)))


def upsert_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert rating events, keeping the latest rating per user and movie.

    Maintains `current_ratings`, which is initialised from the rating log on the first run.
    """
    path = f"{resolve_output_dir(spark, output_dir)}/current_ratings"
    stored = _read_or_initialise_table(read_table(spark, data_dir, "ratings"), path)
    return publish(
        merge_ratings(stored, read_table(spark, data_dir, "rating_events")), path
    ).drop("event_id")


def upsert_movies(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert an incoming catalogue into the stored one; movies are never deleted.

    Maintains `current_movies`, initialised from `movies` on the first run, and writes `rejected_movie_lines`.
    """
    return _upsert_movie_catalogue(
        data_dir,
        read_numbered_lines(spark, data_dir, "movie"),
        resolve_output_dir(spark, output_dir),
    )


def ingest_delivery(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest a full delivery: upsert its catalogue, then return its rating lines cast, validated and enriched.

    No line is dropped. Unparseable fields are null, and `reason` gives an invalid line's validation failure.
    Timestamps outside 0 to `MAX_EPOCH_SECONDS` yield a null age. Maintains `current_movies` like `upsert_movies`,
    and writes `ingested_ratings`, `rating_quarantine` and `rejected_movie_lines`, which a rerun overwrites.
    """
    output = resolve_output_dir(spark, output_dir)
    rating_lines, movie_lines = run_concurrently(
        spark,
        *(
            partial(delivered_lines, spark, data_dir, record_type)
            for record_type in ("rating", "movie")
        ),
    )
    parsed = RATING_LINE_FORMAT.cast_leniently(
        RATING_LINE_FORMAT.with_reason(rating_lines), "file_name", "reason"
    )
    ratings, movies, _ = run_concurrently(
        spark,
        partial(materialize, parsed.select("file_name", *RATING_COLUMNS, "reason")),
        partial(_upsert_movie_catalogue, data_dir, movie_lines, output),
        partial(
            publish,
            RATING_LINE_FORMAT.rejected(rating_lines),
            f"{output}/rating_quarantine",
        ),
    )
    rated_at = F.col("rated_at")
    sanitized = ratings.withColumns(
        {
            "rated_at": F.when(rated_at.between(0, MAX_EPOCH_SECONDS), rated_at),
            "as_delivered": rated_at,
        }
    )
    enriched = (
        enrich(sanitized, movies)
        .withColumn("rated_at", F.col("as_delivered"))
        .drop("as_delivered")
    )
    published = publish(enriched, f"{output}/ingested_ratings")
    release(ratings)
    return published


def _upsert_movie_catalogue(data_dir: str, lines: DataFrame, output: str) -> DataFrame:
    spark = lines.sparkSession
    stored, _ = run_concurrently(
        spark,
        partial(
            _read_or_initialise_table,
            read_table(spark, data_dir, "movies"),
            f"{output}/current_movies",
        ),
        partial(
            publish, MOVIE_LINE_FORMAT.rejected(lines), f"{output}/rejected_movie_lines"
        ),
    )
    return publish(
        merge_movies(stored, parse_movies(lines)), f"{output}/current_movies"
    )


def _read_or_initialise_table(initial: DataFrame, path: str) -> DataFrame:
    spark = initial.sparkSession
    return (
        read_published(spark, path)
        if is_published(spark, path)
        else publish(initial, path)
    )
