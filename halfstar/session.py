"""SparkSession setup and concurrent execution of independent Spark actions."""

import math
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# In local mode, most jobs spend more time on query planning and codegen than on processing data.
LOCAL_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.log.level": "ERROR",
    "spark.driver.memory": "6g",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:+UseTransparentHugePages",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.shuffle.partitions": "8",
}


def build_session(
    app_name: str = "halfstar",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession, using `LOCAL_SETTINGS` as defaults if `master` is local.

    Any other session also works: no job depends on a specific config, including the session time zone.
    """
    defaults = LOCAL_SETTINGS if master and master.startswith("local") else {}
    builder = SparkSession.builder.appName(app_name).config(
        map={**defaults, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_num_partitions(
    spark: SparkSession, n_rows: int, rows_per_task: int
) -> int:
    """Size a shuffle that AQE cannot resize from the row and core counts, capped at the session's partition count."""
    target_partitions = max(
        math.ceil(n_rows / rows_per_task), spark.sparkContext.defaultParallelism
    )
    return min(target_partitions, get_shuffle_partitions(spark))


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently, so small jobs can use the task slots that large ones leave idle.

    The threads inherit the caller's job group and tags. Results are returned in the order of `actions`.
    """
    if len(actions) <= 1:
        return [action() for action in actions]
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
