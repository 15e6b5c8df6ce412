"""Changelog tables that persist the rows of a streaming aggregation updated by each micro-batch."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from halfstar.operators.versions import get_latest_records
from halfstar.sources.store import Commit, TableStore
from halfstar.streaming.runner import LAST_BATCH, StreamOptions, commit_each_batch


@dataclass(frozen=True)
class ChangelogTable:
    """An append-only table of updated rows per key. Micro-batches write to it without reading it."""

    name: str
    keys: Sequence[str]

    def follow(
        self,
        totals_df: DataFrame,
        output: str,
        options: StreamOptions,
        properties: Mapping[str, object] | None = None,
    ) -> StreamingQuery:
        """Start appending updates from a streaming aggregation grouped by ``keys``.

        Each micro-batch also commits ``properties``.
        """

        def write_batch(commit: Commit, updates_df: DataFrame) -> None:
            commit.properties.update(properties or {})
            commit.append(
                self.name,
                updates_df.selectExpr(
                    f"{commit.properties[LAST_BATCH]}L AS batch", "*"
                ),
            )

        return commit_each_batch(
            totals_df,
            TableStore(totals_df.sparkSession, output),
            write_batch,
            options,
            "update",
        )

    def read(self, store: TableStore) -> DataFrame:
        """Return the latest row for each key."""
        return self._newest(store).drop("batch")

    def condense(self, store: TableStore) -> None:
        """Compact the table by dropping superseded rows to speed up reads. Run only while the job is stopped."""
        with store.commit() as commit:
            commit.replace(self.name, self._newest(store))

    def _newest(self, store: TableStore) -> DataFrame:
        changelog_df = store.read(self.name)
        return get_latest_records(
            changelog_df,
            self.keys,
            ["batch", *changelog_df.drop("batch", *self.keys).columns],
        )
