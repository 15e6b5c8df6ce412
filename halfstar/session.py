"""SparkSession setup and helpers for running independent Spark actions concurrently."""

from __future__ import annotations

import math
import threading
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

TASK_ROWS_CONF = "spark.halfstar.taskRows"
DEFAULT_TASK_ROWS = 1_000_000

# Jobs run many small query plans, so capturing the Python call site of every column and
# recompiling identical generated code would add noticeable overhead.
_DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}
_conf_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. The library also works with sessions created elsewhere."""
    builder = SparkSession.builder.appName("halfstar").config(
        map=_DEFAULT_SPARK_CONF | dict(settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def session_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``settings``, skipping any key that is already set on the session."""
    with _conf_lock:
        unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions, or the default parallelism if the setting is not numeric."""
    configured = spark.conf.get("spark.sql.shuffle.partitions")
    return (
        int(configured)
        if configured.isdigit()
        else spark.sparkContext.defaultParallelism
    )


def get_min_tasks(spark: SparkSession) -> int:
    """Return the number of tasks needed to use every core, capped at the number of shuffle partitions."""
    return min(spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark))


def task_rows(spark: SparkSession) -> int:
    """Return the target maximum number of rows per sort or aggregation task."""
    return int(spark.conf.get(TASK_ROWS_CONF, str(DEFAULT_TASK_ROWS)))


def estimate_task_count(spark: SparkSession, n_rows: float) -> int:
    """Return a task count that keeps the cores busy with at most ``spark.halfstar.taskRows`` rows per task."""
    return max(get_min_tasks(spark), math.ceil(n_rows / task_rows(spark)))


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently so short jobs share the cluster. Return results in input order."""
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
