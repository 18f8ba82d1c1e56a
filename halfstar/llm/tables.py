"""Readers for the Parquet tables of a text corpus."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# (divisor, remainder) per label. A row is held out if crc32(doc_id) % divisor == remainder.
HOLDOUT_SPLITS = {"quality": (4, 2), "toxic": (5, 0)}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`, either a single file or a directory, using its stored schema."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out(label: str) -> Column:
    """Return whether a row's `doc_id` is in the holdout set used to evaluate the `label` classifier."""
    divisor, remainder = HOLDOUT_SPLITS[label]
    return F.crc32(F.col("doc_id").cast("string")) % divisor == remainder


def read_training_labels(
    spark: SparkSession, data_dir: str, label: str = "quality"
) -> DataFrame:
    """Read the `doc_id` and `label` columns, excluding that label's holdout set."""
    return (
        read_corpus_table(spark, data_dir, "labels")
        .where(~is_held_out(label))
        .select("doc_id", label)
    )
