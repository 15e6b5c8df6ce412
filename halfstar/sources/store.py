"""Parquet table store with atomic multi-table commits for job output.

Each write goes to a new subfolder, and a small JSON marker in ``_commits`` then publishes a group of
writes. Nothing is overwritten or deleted, so a failed job leaves the previous table versions readable.
Commit labels let a rerun detect work that is already committed. Only one writer per folder is supported at a time.
"""

from __future__ import annotations

import json
import threading
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from halfstar.session import run_concurrently, session_defaults
from halfstar.sources.files import HadoopPath

_UNPARTITIONED = "whole"


class TableStore:
    """A snapshot of an output folder's tables, taken when opened and updated only by this instance's commits."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self._publishing = threading.Lock()
        self._n_commits = HadoopPath(spark, f"{self.folder}/_commits").count("*.json")
        latest_marker = (
            json.loads(self._marker(self._n_commits - 1).read_text())
            if self._n_commits
            else {}
        )
        self.properties: dict = latest_marker.get("properties", {})
        # Per-table metadata: the schema, each partition's subfolder, and the commit number at which appends start.
        self._tables: dict[str, dict] = latest_marker["tables"] if latest_marker else {}

    def __contains__(self, table: str) -> bool:
        return table in self._tables

    def is_done(self, label: str) -> bool:
        """Return whether a commit with this label exists."""
        return (
            self._n_commits > 0
            and not self._markers().filter(col("label") == label).isEmpty()
        )

    def locations(self) -> dict[str, list[str]]:
        """Return each table's active subfolders. Any other subfolder of a table is superseded or uncommitted."""
        return {
            table: [f"{self.folder}/{name}" for name in self._subfolders(table)]
            for table in self._tables
        }

    def read(self, table: str, partitions: Iterable | None = None) -> DataFrame:
        """Read a table, optionally limited to the given partitions."""
        if table not in self:
            raise KeyError(
                f"{self.folder} has no table {table!r}; it has {sorted(self._tables)}"
            )
        partition_paths = self._tables[table]["partitions"]
        subfolders = (
            self._subfolders(table)
            if partitions is None
            else filter(None, map(partition_paths.get, map(str, partitions)))
        )
        return self._scan(
            StructType.fromJson(self._tables[table]["schema"]), *subfolders
        )

    @contextmanager
    def commit(self, label: str | None = None) -> Iterator[Commit]:
        """Stage writes and publish them atomically if the context exits without an error."""
        pending = Commit(self)
        yield pending
        with self._publishing:
            state = {
                "tables": self._tables | pending.tables,
                "properties": self.properties | pending.properties,
            }
            marker = {
                "number": self._n_commits,
                "label": label,
                "appended": pending.appended,
            }
            self._marker(self._n_commits).create(json.dumps(marker | state))
            self._tables, self.properties = state.values()
            self._n_commits += 1

    def _marker(self, commit_number: int) -> HadoopPath:
        return HadoopPath(
            self.spark, f"{self.folder}/_commits/{commit_number:010d}.json"
        )

    def _markers(self) -> DataFrame:
        reader = self.spark.read.schema(
            "number bigint, label string, appended map<string, string>"
        )
        return reader.json(f"{self.folder}/_commits/*.json", mode="FAILFAST").filter(
            f"number < {self._n_commits}"
        )

    def _subfolders(self, table: str) -> list[str]:
        metadata = self._tables[table]
        if "since" not in metadata:
            return list(metadata["partitions"].values())
        appended_df = (
            self._markers()
            .filter(f"number >= {metadata['since']}")
            .select(col("appended")[table])
            .dropna()
        )
        return [
            *metadata["partitions"].values(),
            *sorted(name for (name,) in appended_df.collect()),
        ]

    def _scan(self, schema: StructType, *subfolders: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            *(f"{self.folder}/{name}" for name in subfolders)
        )


class Commit:
    """A set of staged writes that are published atomically, with at most one write per table."""

    def __init__(self, store: TableStore) -> None:
        self.store = store
        self.tables: dict[str, dict] = {}
        self.appended: dict[str, str] = {}
        self.properties: dict = {}

    def replace(self, table: str, df: DataFrame) -> DataFrame:
        """Replace the table's contents with ``df`` and return the rows read back from storage."""
        subfolder = self._write(table, df)
        self.tables[table] = {
            "schema": df.schema.jsonValue(),
            "partitions": {_UNPARTITIONED: subfolder},
        }
        return self.store._scan(df.schema, subfolder)

    def replace_all(self, **tables: DataFrame) -> list[DataFrame]:
        """Replace several independent tables, writing them concurrently."""
        return run_concurrently(
            self.store.spark, *(partial(self.replace, *item) for item in tables.items())
        )

    def replace_by(
        self, table_col: str, tables: Sequence[str], df: DataFrame
    ) -> list[DataFrame]:
        """Replace several tables in one pass over ``df``, routing each row to the table named in ``table_col``."""
        # Keep a writer open for each table so tasks do not have to buffer and sort rows before writing.
        with session_defaults(
            df.sparkSession,
            {"spark.sql.maxConcurrentOutputFileWriters": str(len(tables) + 1)},
        ):
            subfolders = self._write_partitions("-".join(tables), df, table_col, tables)
        schema = df.drop(table_col).schema
        for table, subfolder in subfolders.items():
            self.tables[table] = {
                "schema": schema.jsonValue(),
                "partitions": {_UNPARTITIONED: subfolder},
            }
        return [
            self.store._scan(schema, subfolder) for subfolder in subfolders.values()
        ]

    def replace_partitions(
        self, table: str, df: DataFrame, partition_col: str, partition_values: Iterable
    ) -> None:
        """Replace the partitions listed in ``partition_values`` with ``df``, leaving other partitions unchanged."""
        existing_partitions = self.store._tables.get(table, {}).get("partitions", {})
        new_partitions = self._write_partitions(
            table, df, partition_col, partition_values
        )
        self.tables[table] = {
            "schema": df.drop(partition_col).schema.jsonValue(),
            "partitions": existing_partitions | new_partitions,
        }

    def append(self, table: str, df: DataFrame) -> DataFrame:
        """Append ``df`` to the table and return the appended rows read back from storage."""
        self.appended[table] = self._write(table, df)
        default_metadata = {
            "schema": df.schema.jsonValue(),
            "partitions": {},
            "since": self.store._n_commits,
        }
        self.tables[table] = default_metadata | self.store._tables.get(table, {})
        return self.store._scan(df.schema, self.appended[table])

    def new_subfolder(self, name: str) -> str:
        """Return a unique path, relative to the store's folder, for this commit's version of ``name``."""
        return f"{name}/{self.store._n_commits:06d}-{uuid.uuid4().hex[:12]}"

    def _write(self, name: str, df: DataFrame, partition_by: str | None = None) -> str:
        subfolder = self.new_subfolder(name)
        df.write.parquet(f"{self.store.folder}/{subfolder}", partitionBy=partition_by)
        return subfolder

    def _write_partitions(
        self, name: str, df: DataFrame, partition_col: str, partition_values: Iterable
    ) -> dict[str, str]:
        parent = self._write(name, df, partition_col)
        subfolders = {
            str(value): f"{parent}/{partition_col}={value}"
            for value in partition_values
        }
        for subfolder in subfolders.values():
            HadoopPath(
                self.store.spark, f"{self.store.folder}/{subfolder}"
            ).make_folder()
        return subfolders


def publish_tables(folder: str, **tables: DataFrame) -> TableStore:
    """Replace the given tables in an output folder in a single atomic commit."""
    store = TableStore(next(iter(tables.values())).sparkSession, folder)
    with store.commit() as commit:
        commit.replace_all(**tables)
    return store
