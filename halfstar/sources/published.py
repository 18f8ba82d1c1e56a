"""Versioned job outputs that a rerun replaces without deleting any data.

Each write goes to a new version directory, `<path>/v000002-<id>`, and is committed by writing a marker
file last. Readers use the latest committed version. A failed job therefore leaves the previous output
readable, and a job can read the table that it is about to replace.
"""

import re
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from halfstar.session import run_concurrently
from halfstar.sources.filesystem import child_names, exists, touch

COMPLETE_MARKER = "_COMPLETE"
VERSION_NAME_PATTERN = re.compile(r"v(\d+)-[0-9a-f]+")


@contextmanager
def new_version(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield the next version's directory and commit it if the block exits without an exception."""
    next_version = (
        max((version for version, _ in _list_versions(spark, path)), default=0) + 1
    )
    folder = f"{path}/v{next_version:06d}-{uuid4().hex[:8]}"
    yield folder
    touch(spark, f"{folder}/{COMPLETE_MARKER}")


def is_published(spark: SparkSession, path: str) -> bool:
    """Return whether `path` has a committed version."""
    return any(_iter_complete_versions(spark, path))


def get_current_version(spark: SparkSession, path: str) -> str:
    """Return the latest committed version's directory. Pass a version directory as `path` to pin that version."""
    for folder in _iter_complete_versions(spark, path):
        return folder
    if exists(spark, f"{path}/{COMPLETE_MARKER}"):
        return path
    raise FileNotFoundError(f"nothing has been published at {path}")


def publish(
    table: DataFrame,
    path: str,
    partition_by: str | None = None,
    check: Callable[[DataFrame], None] | None = None,
) -> DataFrame:
    """Publish `table` as the current Parquet version at `path` and return a DataFrame over the written files.

    `check` validates the written data before the commit and can abort it by raising.
    """
    with new_version(table.sparkSession, path) as folder:
        written_df = _write_table(table, folder, partition_by)
        if check:
            check(written_df)
    return written_df


def publish_tables(tables: Mapping[str, DataFrame], path: str) -> dict[str, DataFrame]:
    """Publish named tables atomically as one version, so readers never mix tables from different runs."""
    with new_version(_get_session(tables), path) as folder:
        return write_tables(tables, folder)


def write_tables(tables: Mapping[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Write named tables concurrently to a `new_version` directory and return DataFrames over the written files."""
    writes = [
        partial(_write_table, table, f"{folder}/{name}")
        for name, table in tables.items()
    ]
    return dict(
        zip(tables, run_concurrently(_get_session(tables), *writes), strict=True)
    )


def read_published(
    spark: SparkSession, path: str, name: str | None = None
) -> DataFrame:
    """Read the current version at `path`. Use `name` to select one of several tables published together."""
    folder = get_current_version(spark, path)
    return spark.read.parquet(f"{folder}/{name}" if name else folder)


def _get_session(tables: Mapping[str, DataFrame]) -> SparkSession:
    return next(iter(tables.values())).sparkSession


def _write_table(
    table: DataFrame, folder: str, partition_by: str | None = None
) -> DataFrame:
    table.write.parquet(folder, partitionBy=partition_by)
    written_df = table.sparkSession.read.schema(table.schema).parquet(folder)
    return written_df.select(table.columns) if partition_by else written_df


def _list_versions(spark: SparkSession, path: str) -> list[tuple[int, str]]:
    matches = (
        VERSION_NAME_PATTERN.fullmatch(name) for name in child_names(spark, path)
    )
    return [(int(match[1]), f"{path}/{match[0]}") for match in matches if match]


def _iter_complete_versions(spark: SparkSession, path: str) -> Iterator[str]:
    for _, folder in sorted(_list_versions(spark, path), reverse=True):
        if exists(spark, f"{folder}/{COMPLETE_MARKER}"):
            yield folder
