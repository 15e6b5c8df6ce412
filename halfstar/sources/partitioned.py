"""Parquet tables, hash-partitioned by key, that support incremental merges."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from halfstar.session import get_shuffle_partitions
from halfstar.sources.scratch import materialize_and_measure, release
from halfstar.sources.store import Commit


@dataclass(frozen=True)
class PartitionedTable:
    """A table with one row per key. Its partition count is fixed at creation to the number of shuffle partitions."""

    name: str
    keys: Sequence[str]

    def create(self, commit: Commit, df: DataFrame) -> None:
        """Write the initial version of the table."""
        n_partitions = commit.properties[f"{self.name}/n_partitions"] = (
            get_shuffle_partitions(commit.store.spark)
        )
        self._write(
            commit,
            df.repartition(n_partitions, *self.keys),
            n_partitions,
            range(n_partitions),
        )

    def merge(
        self,
        commit: Commit,
        changes_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        by_join: bool = False,
        start: DataFrame | None = None,
    ) -> None:
        """Replace the affected partitions with ``merge_fn(existing_df, changes_df)``, without reading the others.

        If the table does not exist, create it in one write from ``merge_fn(start, changes_df)``, or from ``changes_df``
        when ``start`` is omitted. Set ``by_join`` if ``merge_fn`` joins on the keys, so that the join's shuffle also
        partitions the output.
        """

        def merge_and_repartition(*dfs: DataFrame) -> DataFrame:
            if by_join:
                return merge_fn(
                    *(df.repartition(n_partitions, *self.keys) for df in dfs)
                )
            return merge_fn(*dfs).repartition(n_partitions, *self.keys)

        if self.name not in commit.store:
            if start is None:
                return self.create(commit, changes_df)
            n_partitions = commit.properties[f"{self.name}/n_partitions"] = (
                get_shuffle_partitions(commit.store.spark)
            )
            return self._write(
                commit,
                merge_and_repartition(start, self._typed(changes_df, start)),
                n_partitions,
                range(n_partitions),
            )
        n_partitions = commit.store.properties[f"{self.name}/n_partitions"]
        typed_df = self._typed(changes_df, commit.store.read(self.name, []))
        staged_df, metrics = materialize_and_measure(
            typed_df, touched=f"collect_set({self._partition(n_partitions)})"
        )
        if affected_partitions := metrics["touched"]:
            self._write(
                commit,
                merge_and_repartition(
                    commit.store.read(self.name, affected_partitions), staged_df
                ),
                n_partitions,
                affected_partitions,
            )
        release(staged_df)

    def _typed(self, changes_df: DataFrame, target_df: DataFrame) -> DataFrame:
        # Cast the keys to the target's types, because equal values of different types hash differently.
        return changes_df.withColumns(
            {key: col(key).cast(target_df.schema[key].dataType) for key in self.keys}
        )

    def _partition(self, n_partitions: int) -> str:
        # Match Spark's hash partitioning so that each task writes one partition as a single file.
        return f"pmod(hash({', '.join(self.keys)}), {n_partitions})"

    def _write(
        self,
        commit: Commit,
        repartitioned_df: DataFrame,
        n_partitions: int,
        partitions: Iterable[int],
    ) -> None:
        output_df = repartitioned_df.selectExpr(
            "*", f"{self._partition(n_partitions)} AS part"
        )
        commit.replace_partitions(self.name, output_df, "part", partitions)
