"""Streaming jobs that incrementally update tables from incoming files and the live rating feed.

Each call processes the data that arrived since the last call with the same `output_dir`, and returns
the current table. Late or duplicate events are counted exactly once, and events with a null rating
are ignored. Results do not depend on arrival order, batch sizes or restarts.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.functions.dates import utc_date, week_start
from halfstar.models.bias import BiasModel, Effect
from halfstar.models.cascade import MOVIE_SHRINKAGE, fit_baseline
from halfstar.models.moments import shrunken_effect
from halfstar.operators.enrich import enrich
from halfstar.operators.ranking import top_k_per_group
from halfstar.session import run_concurrently
from halfstar.sources.delimited import RATING_LINE_FORMAT
from halfstar.sources.published import is_published
from halfstar.sources.scratch import materialize_with, resolve_output_dir
from halfstar.sources.tables import RATING_SCHEMA, read_non_null_ratings, read_table
from halfstar.sources.text_files import prepare_stream_source_dir, stream_lines
from halfstar.streaming.feed import (
    MAX_BATCH_BYTES,
    process_available_batches,
    read_rating_stream,
)
from halfstar.streaming.running_table import RunningTable

WEEKLY_TOP_N = 10


def stream_load_rating_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Ingest each new rating file exactly once, and return the ledger of all files ingested so far.

    Maintains the `ratings`, `quarantine` and `ledger` tables under `arrived_files`.
    """
    output_path = f"{resolve_output_dir(spark, output_dir)}/arrived_files"

    def aggregate_by_file(entries: DataFrame) -> DataFrame:
        sums = (
            F.zeroifnull(F.sum(name)).alias(name)
            for name in ("n_loaded", "n_rejected", "rating_sum")
        )
        return entries.groupBy("file_name").agg(
            *sums, F.max("last_rated_at").alias("last_rated_at")
        )

    ratings = RunningTable(
        spark, f"{output_path}/ratings", f"file_name string, {RATING_SCHEMA}"
    )
    quarantine = RunningTable(
        spark,
        f"{output_path}/quarantine",
        "file_name string, raw_line string, reason string",
    )
    ledger_schema = "file_name string, n_loaded bigint, n_rejected bigint, rating_sum double, last_rated_at bigint"
    ledger = RunningTable(
        spark, f"{output_path}/ledger", ledger_schema, aggregate_by_file
    )

    def load_batch(lines: DataFrame, batch_id: int) -> None:
        loaded, rejected = run_concurrently(
            spark,
            partial(
                ratings.add, RATING_LINE_FORMAT.accepted(lines, "file_name"), batch_id
            ),
            partial(quarantine.add, RATING_LINE_FORMAT.rejected(lines), batch_id),
        )
        entries = loaded.selectExpr(
            "file_name",
            "1 AS n_loaded",
            "rating AS rating_sum",
            "rated_at AS last_rated_at",
        )
        ledger.add(
            entries.unionByName(
                rejected.selectExpr("file_name", "1 AS n_rejected"), True
            ),
            batch_id,
        )

    source_dir = prepare_stream_source_dir(
        spark, data_dir, "rating", f"{output_path}/inbox"
    )
    process_available_batches(
        stream_lines(spark, source_dir, max_batch_bytes),
        f"{output_path}/progress",
        load_batch,
    )
    return ledger.read()


def stream_enrich_ratings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Join new events with movie metadata and append them to the `enriched_events` table."""
    schema = f"event_id bigint, {RATING_SCHEMA}, title string, genres string, release_year int, years_since int"
    table = RunningTable(
        spark, f"{resolve_output_dir(spark, output_dir)}/enriched_events", schema
    )
    enrich_batch = partial(enrich, movies=read_table(spark, data_dir, "movies"))
    return _update_running_table(
        read_rating_stream(spark, data_dir, max_batch_bytes), table, enrich_batch
    )


def stream_latest_ratings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Maintain the latest rating per user and movie in `latest_ratings`, by event time (the device's clock)."""

    def get_latest_per_user_movie(df: DataFrame) -> DataFrame:
        latest = F.max(F.struct("rated_at", "event_id", "rating")).alias("latest")
        pairs = df.groupBy("user_id", "movie_id").agg(
            latest, F.sum("n_events").alias("n_events")
        )
        return pairs.select(
            "user_id",
            "movie_id",
            "latest.rating",
            "latest.rated_at",
            "latest.event_id",
            "n_events",
        )

    schema = f"{RATING_SCHEMA}, event_id bigint, n_events bigint"
    table = RunningTable(
        spark,
        f"{resolve_output_dir(spark, output_dir)}/latest_ratings",
        schema,
        get_latest_per_user_movie,
    )
    return _update_running_table(
        read_rating_stream(spark, data_dir, max_batch_bytes).withColumn(
            "n_events", F.lit(1)
        ),
        table,
    )


def stream_movie_effects(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Update the regularized movie effects to match a full fit on historical ratings and all events so far.

    `movie_effects` stores each movie's count and sum, because every event changes the global mean and
    therefore all effects. Only the first run reads the historical ratings. Each run saves the current
    effects as `streamed_model`, which the scoring jobs can load.
    """

    def to_partial_aggregates(ratings: DataFrame, n_new: int) -> DataFrame:
        return ratings.selectExpr(
            "movie_id", "1 AS n_ratings", f"{n_new} AS n_new", "rating AS rating_sum"
        )

    schema = "movie_id bigint, n_ratings bigint, n_new bigint, rating_sum double"
    output_path = resolve_output_dir(spark, output_dir)
    table = RunningTable(
        spark, f"{output_path}/movie_effects", schema, _make_sum_aggregator("movie_id")
    )
    table.start_from(
        lambda: to_partial_aggregates(read_non_null_ratings(spark, data_dir), 0)
    )
    totals = _update_running_table(
        to_partial_aggregates(read_rating_stream(spark, data_dir, max_batch_bytes), 1),
        table,
    )
    totals, metrics = materialize_with(
        totals, mu=F.sum("rating_sum") / F.sum("n_ratings")
    )
    residual_sum = F.col("rating_sum") - F.col("n_ratings") * metrics["mu"]
    movie_stats = totals.withColumns({"n": F.col("n_ratings"), "sums": residual_sum})
    movie_stats = movie_stats.withColumn("effect", shrunken_effect(MOVIE_SHRINKAGE))
    if metrics["mu"] is not None:
        effect = Effect(
            "movie_id",
            MOVIE_SHRINKAGE,
            movie_stats.select("movie_id", "n", "sums", "effect"),
        )
        BiasModel(metrics["mu"], (effect,)).save(f"{output_path}/streamed_model")
    return movie_stats.select("movie_id", "n_ratings", "n_new", "effect")


def stream_daily_rmse(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Monitor the baseline model's RMSE by UTC rating date; late events update the date they were rated on.

    The first run fits `watched_model` on the historical ratings. Squared error sums are stored in `daily_errors`.
    """
    output_path = resolve_output_dir(spark, output_dir)
    if not is_published(spark, f"{output_path}/watched_model"):
        fit_baseline(read_non_null_ratings(spark, data_dir)).save(
            f"{output_path}/watched_model"
        )
    model = BiasModel.load(spark, f"{output_path}/watched_model")

    def compute_squared_errors(events: DataFrame) -> DataFrame:
        return model.predict(events).select(
            utc_date("rated_at").alias("rated_on"),
            F.lit(1).alias("n_scored"),
            (F.col("n_unseen") > 0).cast("int").alias("n_unseen"),
            ((F.col("rating") - F.col("prediction")) ** 2).alias("squares"),
        )

    schema = "rated_on date, n_scored bigint, n_unseen bigint, squares double"
    table = RunningTable(
        spark, f"{output_path}/daily_errors", schema, _make_sum_aggregator("rated_on")
    )
    daily_errors = _update_running_table(
        read_rating_stream(spark, data_dir, max_batch_bytes),
        table,
        compute_squared_errors,
    )
    return daily_errors.withColumn(
        "rmse", F.sqrt(F.col("squares") / F.col("n_scored"))
    ).drop("squares")


def stream_weekly_top_titles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Rank the ten most rated titles of each week, Monday to Sunday in UTC.

    `weekly_counts` stores counts for all titles, since late events can move any of them into the top ten.
    """
    movies = read_table(spark, data_dir, "movies")

    def to_partial_counts(events: DataFrame) -> DataFrame:
        with_titles = enrich(events, movies, "title").where(F.isnotnull("title"))
        return with_titles.select(
            week_start("rated_at").alias("week_start"),
            "title",
            F.lit(1).alias("n_ratings"),
        )

    schema = "week_start date, title string, n_ratings bigint"
    path = f"{resolve_output_dir(spark, output_dir)}/weekly_counts"
    table = RunningTable(
        spark, path, schema, _make_sum_aggregator("week_start", "title")
    )
    counts = _update_running_table(
        read_rating_stream(spark, data_dir, max_batch_bytes), table, to_partial_counts
    )
    top_titles = top_k_per_group(
        counts, "week_start", [F.desc("n_ratings"), "title"], WEEKLY_TOP_N
    )
    return top_titles.select("week_start", "rank", "title", "n_ratings")


def _make_sum_aggregator(*keys: str) -> Callable[[DataFrame], DataFrame]:
    return lambda df: df.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in df.columns if name not in keys)
    )


def _update_running_table(
    stream: DataFrame,
    table: RunningTable,
    transform: Callable[[DataFrame], DataFrame] = lambda batch: batch,
) -> DataFrame:
    """Transform the available micro-batches of `stream`, add them to `table`, and return its contents."""

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        # Persist the batch: a join may scan it twice, and the streaming state should be read only once.
        try:
            table.add(transform(batch.persist()), batch_id)
        finally:
            batch.unpersist()

    process_available_batches(stream, f"{table.path}/progress", process_batch)
    return table.read()
