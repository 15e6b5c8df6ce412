"""Intermediate tables, kept in the shared folder that ``spark.checkpoint.dir`` names.

Writing a result as Parquet cuts its lineage, survives the loss of any executor
and tells Spark its real size, on which the choice of join depends.
"""

from __future__ import annotations

import tempfile
import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from halfstar.session import session_defaults
from halfstar.sources.files import ManagedFolder

# Delete shuffle files as soon as a write finishes instead of waiting for garbage collection.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_lock = threading.Lock()
_run_folders: dict[tuple[str, str], ManagedFolder] = {}
_table_folders: WeakKeyDictionary[DataFrame, ManagedFolder] = WeakKeyDictionary()
_intermediate_tables: ContextVar[list[DataFrame]] = ContextVar("made_on_the_way")


def _get_scratch_root(spark: SparkSession) -> str:
    """Return the checkpoint folder, falling back to the temp folder in local mode only. The session is not modified."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if (
        not checkpoint_dir
        and sc.master != "local"
        and not sc.master.startswith("local[")
    ):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    return checkpoint_dir or tempfile.gettempdir()


def _create_folder(spark: SparkSession, name: str) -> ManagedFolder:
    with _lock:
        scratch_root = _get_scratch_root(spark)
        run_key = (spark.sparkContext.applicationId, scratch_root)
        if run_key not in _run_folders:
            _run_folders[run_key] = ManagedFolder(spark, scratch_root, "halfstar")
            _run_folders[run_key].remove_at_exit()
    return ManagedFolder(spark, _run_folders[run_key].location, name)


def create_scratch_folder(spark: SparkSession, name: str) -> str:
    """Return the path of a new shared folder that is deleted when the application exits."""
    return _create_folder(spark, name).location


@contextmanager
def temporary_folder(spark: SparkSession, name: str) -> Iterator[str]:
    """Yield the path of a new shared folder that is deleted when the context exits."""
    folder = _create_folder(spark, name)
    try:
        yield folder.location
    finally:
        folder.remove()


def materialize(
    table: DataFrame,
    reader: SparkSession | None = None,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Eagerly write ``table`` to shared storage and read it back with ``reader`` (by default, its own session)."""
    spark = reader or table.sparkSession
    folder = _create_folder(spark, "table")
    with session_defaults(table.sparkSession, _SHUFFLE_CLEANUP_CONF):
        table.write.parquet(folder.location, partitionBy=list(partition_by) or None)
    materialized_df = spark.read.schema(table.schema).parquet(folder.location)
    _table_folders[materialized_df] = folder
    _intermediate_tables.get([]).append(materialized_df)
    return materialized_df


def materialize_and_measure(
    table: DataFrame, **measures: str
) -> tuple[DataFrame, dict]:
    """Materialize ``table`` and compute the SQL aggregates in ``measures`` over all its rows in the same pass."""
    observation = Observation()
    materialized_df = materialize(
        table.observe(
            observation, *(expr(f"{sql} AS {name}") for name, sql in measures.items())
        )
    )
    return materialized_df, observation.get


@contextmanager
def temporary_tables() -> Iterator[None]:
    """Release every table materialized inside this context when it exits."""
    token = _intermediate_tables.set([])
    try:
        yield
    finally:
        release(*_intermediate_tables.get())
        _intermediate_tables.reset(token)


def materialize_result(job: Callable[[], DataFrame]) -> DataFrame:
    """Run ``job``, materialize its result and release the intermediate tables it materialized."""
    token = _intermediate_tables.set([])
    try:
        result_df = job()
    finally:
        intermediate_dfs = _intermediate_tables.get()
        _intermediate_tables.reset(token)
    materialized_df = materialize(result_df)
    release(*intermediate_dfs)
    return materialized_df


def release(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames returned by :func:`materialize`. Other DataFrames are ignored."""
    for df in dfs:
        folder = _table_folders.pop(df, None)
        if folder is not None:
            folder.remove()
