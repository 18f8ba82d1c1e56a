"""Intermediate tables, materialized to shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import reduce
from typing import Any
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from halfstar.sources.filesystem import locate, make_temp_directory

SHARED_DIR_CONF_KEY = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_CONF_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

PARQUET_OPTIONS = {
    # Files split only at row group boundaries, so small row groups help parallelize the often heavier next stage.
    "parquet.block.size": 4 * 2**20,
    # IDs and timestamps gain little from dictionary encoding, so make the writer fall back early.
    "parquet.dictionary.page.size": 64 * 2**10,
}

_application_dirs: dict[tuple[str, str], str] = {}
_table_dirs: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_current_scope: ContextVar[list[DataFrame]] = ContextVar(
    "tables of the innermost scratch scope"
)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_DIR_CONF_KEY, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_DIR_CONF_KEY} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="halfstar-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under this application's scratch directory in shared storage."""
    shared_dir = get_shared_dir(spark)
    cache_key = (spark.sparkContext.applicationId, shared_dir)
    if cache_key not in _application_dirs:
        _application_dirs[cache_key] = make_temp_directory(
            spark, shared_dir, "halfstar"
        )
    return f"{_application_dirs[cache_key]}/{prefix}-{uuid4().hex}"


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return `output_dir`, defaulting to a scratch directory that is deleted when the application exits."""
    return output_dir or new_scratch_path(spark, "output")


def materialize(table: DataFrame) -> DataFrame:
    """Write `table` to Parquet and read it back, which truncates its lineage and gives Spark size statistics."""
    spark = table.sparkSession
    path = new_scratch_path(spark, "table")
    table.write.options(**PARQUET_OPTIONS).parquet(path)
    materialized_df = spark.read.schema(table.schema).parquet(path)
    _table_dirs[materialized_df] = path
    _current_scope.get([]).append(materialized_df)
    return materialized_df


def release(*tables: DataFrame) -> None:
    """Delete the files behind `materialize` results, which must not be read again. Other DataFrames are ignored."""
    for table in tables:
        if table_dir := _table_dirs.pop(table, None):
            fs, hadoop_path = locate(table.sparkSession, table_dir)
            fs.delete(hadoop_path, True)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, release all tables this thread materialized in the block. Results must be written elsewhere first."""
    token = _current_scope.set([])
    try:
        yield
    finally:
        tables = _current_scope.get()
        _current_scope.reset(token)
        release(*tables)


@contextmanager
def prompt_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Temporarily make the session delete shuffle files as each query finishes, instead of 30 minutes later."""
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_CONF_KEY)
    spark.conf.set(SHUFFLE_CLEANUP_CONF_KEY, "true")
    try:
        yield
    finally:
        # If blocks overlap across threads, only the one that changed the config restores it.
        if previous_value != "true":
            spark.conf.set(SHUFFLE_CLEANUP_CONF_KEY, previous_value)


def materialize_sequentially(
    spark: SparkSession, dfs: Iterable[DataFrame]
) -> DataFrame:
    """Materialize `dfs` one at a time and union them, so only one DataFrame's shuffle files are on disk at once."""
    with prompt_shuffle_cleanup(spark):
        return reduce(DataFrame.unionByName, [materialize(df) for df in dfs])


def materialize_with(
    table: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `table` and compute global aggregates in the same pass.

    The metrics are observed in the write stage, where Spark counts each task once even if it is retried.
    """
    observation = Observation()
    metrics = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    materialized_df = materialize(table.observe(observation, *metrics))
    return materialized_df, observation.get
