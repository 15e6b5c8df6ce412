"""Incremental counts per hash, stored as the sorted runs of an LSM tree (O'Neil et al., 1996).

A *run* is a Parquet table bucketed and sorted by hash. All runs share the same bucketing, so joins and merges
work bucket by bucket and only the incoming batch is shuffled. Each batch adds a run at level 0. Every ``fanout``
batches, those runs are compacted into the single level 1 run; every ``fanout ** 2`` batches, both levels are
compacted into level 2, and so on. This keeps the number of runs small and write amplification low.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from halfstar.operators.entities import sum_by_key
from halfstar.session import get_shuffle_partitions
from halfstar.sources.files import HadoopPath
from halfstar.sources.store import Commit, TableStore
from halfstar.sources.tables import create_small_table

FANOUT = 4
_SCHEMA = "hash binary, n bigint"


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Spark only supports bucketing for catalog tables. The table is external, so dropping it keeps its files.
    """
    table_name = f"halfstar_run_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


@dataclass(frozen=True)
class SortedRuns:
    """The sorted runs in an output folder.

    A hash is *full* once its count reaches ``limit``, after which it needs no further updates.
    """

    store: TableStore
    limit: int
    fanout: int = FANOUT

    def __post_init__(self) -> None:
        if self.limit < 1 or self.fanout < 2:
            raise ValueError("the limit must be at least 1, and the fanout at least 2")
        if self.store.properties.get("limit", self.limit) != self.limit:
            raise ValueError(
                f"{self.store.folder} counts up to {self.store.properties['limit']}"
            )

    @property
    def levels(self) -> dict[str, int]:
        """The level of each run, keyed by its subfolder."""
        return self.store.properties.get("levels", {})

    def not_full(self, counts_df: DataFrame) -> DataFrame:
        """Filter a batch (one row per ``hash``) with a sort-merge anti join against each run's full hashes."""
        counts_df = counts_df.repartition(self._n_buckets, "hash")
        for run in self.levels:
            counts_df = counts_df.join(
                self._read(run).filter(f"n >= {self.limit}").hint("merge"),
                "hash",
                "left_anti",
            )
        return counts_df

    def full(self) -> DataFrame:
        """Return every ``hash`` whose total count across all runs reaches the limit."""
        return (
            self._merged(list(self.levels)).filter(f"n >= {self.limit}").select("hash")
        )

    def full_among(self, counts_df: DataFrame) -> DataFrame:
        """Return each ``hash`` in a batch that is :meth:`full`, using sort-merge joins that never shuffle the runs."""
        totals_df = counts_df.selectExpr("hash", "0L AS total").repartition(
            self._n_buckets, "hash"
        )
        for run in self.levels:
            joined_df = totals_df.join(self._read(run).hint("merge"), "hash", "left")
            totals_df = joined_df.selectExpr("hash", "total + zeroifnull(n) AS total")
        return totals_df.filter(f"total >= {self.limit}").select("hash")

    def add(self, commit: Commit, counts_df: DataFrame) -> None:
        """Write a batch's ``n`` per ``hash`` as a new run within ``commit``, and compact any levels that are due."""
        levels = self.levels | {self._write(commit, self.not_full(counts_df)): 0}
        n_batches, depth = self.store.properties.get("n_batches", 0) + 1, 0
        while n_batches % self.fanout ** (depth + 1) == 0:
            depth += 1
        if depth:
            compacted = self._write(
                commit,
                self._merged([run for run, level in levels.items() if level <= depth]),
            )
            levels = {run: level for run, level in levels.items() if level > depth} | {
                compacted: depth
            }
        commit.properties.update(
            levels=levels,
            n_batches=n_batches,
            n_buckets=self._n_buckets,
            limit=self.limit,
        )

    @property
    def _n_buckets(self) -> int:
        return self.store.properties.get("n_buckets") or get_shuffle_partitions(
            self.store.spark
        )

    def _merged(self, runs: list[str]) -> DataFrame:
        # The filter forces a row-based union. Spark 4.1 mixes up the buckets in a union of bare columnar scans.
        dfs = [self._read(run).filter("n > 0") for run in runs] or [
            create_small_table(self.store.spark, [], _SCHEMA)
        ]
        return sum_by_key(reduce(DataFrame.union, dfs), ["hash"], ["n"])

    def _location(self, run: str) -> str:
        return HadoopPath(self.store.spark, f"{self.store.folder}/{run}").absolute()

    def _write(self, commit: Commit, counts_df: DataFrame) -> str:
        run = commit.new_subfolder("runs")
        writer = (
            counts_df.repartition(self._n_buckets, "hash")
            .write.bucketBy(self._n_buckets, "hash")
            .sortBy("hash")
        )
        with _temp_table_name(self.store.spark) as table_name:
            writer.saveAsTable(table_name, "parquet", path=self._location(run))
        return run

    def _read(self, run: str) -> DataFrame:
        spark = self.store.spark
        bucket_spec = (
            f"CLUSTERED BY (hash) SORTED BY (hash) INTO {self._n_buckets} BUCKETS"
        )
        with _temp_table_name(spark) as table_name:
            spark.sql(
                f"CREATE TABLE {table_name} ({_SCHEMA}) USING parquet {bucket_spec} LOCATION ?",
                [self._location(run)],
            )
            return spark.table(table_name)
