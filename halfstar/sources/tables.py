"""Explicit schemas and readers for the rating service's Parquet tables."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

RATING_COLUMNS = ("user_id", "movie_id", "rating", "rated_at")
WITHHELD_TABLES = ("validation_ratings", "holdout_ratings")
RATING_TABLES = ("ratings", *WITHHELD_TABLES)

RATING_SCHEMA = "user_id bigint, movie_id bigint, rating double, rated_at bigint"
MOVIE_SCHEMA = "movie_id bigint, title string, genres string"
LINE_SCHEMA = "line_id bigint, file_name string, raw_line string"
EVENT_SCHEMA = f"event_id bigint, {RATING_SCHEMA}, received_at timestamp"
REQUEST_SCHEMA = "request_id bigint, user_id bigint, movie_id bigint, asked_at bigint"

TABLE_SCHEMAS = {
    "movies": MOVIE_SCHEMA,
    "ratings": RATING_SCHEMA,
    "validation_ratings": RATING_SCHEMA,
    "holdout_ratings": RATING_SCHEMA,
    "rating_lines": LINE_SCHEMA,
    "movie_lines": LINE_SCHEMA,
    "rating_events": EVENT_SCHEMA,
    "score_requests": REQUEST_SCHEMA,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`, which may be a single file or a directory."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_non_null_ratings(
    spark: SparkSession, data_dir: str, name: str = "ratings"
) -> DataFrame:
    """Read a rating table, dropping rows with a null `rating`."""
    return read_table(spark, data_dir, name).where(F.col("rating").isNotNull())


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame with exact size statistics from a few local rows, such as model parameters."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    nullable_schema = struct_type.toNullable()
    records = [dict(zip(nullable_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(nullable_schema)), nullable_schema
    )
