"""Shared streaming utilities: triggers, checkpoints, exactly-once output and event deduplication."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from halfstar.functions.ratings import RATING_COLUMNS
from halfstar.operators.versions import filter_rating_events
from halfstar.session import session_defaults
from halfstar.sources.files import HadoopPath
from halfstar.sources.scratch import materialize, release
from halfstar.sources.store import Commit, TableStore

# Store property that holds the ID of the last committed micro-batch.
LAST_BATCH = "last_micro_batch"
_CHECKPOINT = "_checkpoint"
# State grows with the number of events, so keep it off the JVM heap unless the session overrides this.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # This check guards against watermarks dropping rows between chained stateful operators. These jobs use no watermark.
    "spark.sql.streaming.statefulOperator.checkCorrectness.enabled": "false",
}


@dataclass(frozen=True)
class StreamOptions:
    """Trigger options for a streaming job.

    ``interval``: the processing-time trigger interval, such as ``"1 minute"``. If unset, the
    job processes all available input and stops.
    """

    interval: str | None = None


CATCH_UP = StreamOptions()


def _deduplicate_within_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for events in map(pa.table, batches):
        yield from events.group_by(events.column_names, use_threads=False).aggregate(
            []
        ).to_batches()


def deduplicate_live_ratings(feed: DataFrame) -> DataFrame:
    """The feed's valid, not withdrawn ratings, each ``event_id`` once. No id is forgotten, so no event is too late."""
    events_df = filter_rating_events(feed).select("event_id", *RATING_COLUMNS)
    # Deduplicate map-side first: streaming dropDuplicates runs after the shuffle, where a hot event ID would cause skew.
    return events_df.mapInArrow(
        _deduplicate_within_batches, events_df.schema
    ).dropDuplicates(["event_id"])


def start(
    spark: SparkSession, writer: DataStreamWriter, output: str, options: StreamOptions
) -> StreamingQuery:
    """Start a query with its checkpoint inside the output folder, so the two stay in sync."""
    trigger = (
        {"processingTime": options.interval}
        if options.interval
        else {"availableNow": True}
    )
    # The query copies the session config at startup, so the original values can be restored afterwards.
    with session_defaults(spark, _STATE_DEFAULTS):
        return (
            writer.option("checkpointLocation", f"{output}/{_CHECKPOINT}")
            .trigger(**trigger)
            .start()
        )


def commit_each_batch(
    stream: DataFrame,
    store: TableStore,
    write_batch: Callable[[Commit, DataFrame], object],
    options: StreamOptions,
    mode: str = "append",
) -> StreamingQuery:
    """Call ``write_batch`` on each micro-batch in its own commit. Replayed batches are committed only once."""
    # Without the checkpoint, batch IDs would restart at 0 and new batches would be skipped as already committed.
    if (
        LAST_BATCH in store.properties
        and not HadoopPath(store.spark, f"{store.folder}/{_CHECKPOINT}").names()
    ):
        raise RuntimeError(
            f"{store.folder} holds streamed tables but no checkpoint; use a new output folder"
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Every batch, even a replayed one, must be evaluated exactly once for Spark to advance its state.
        materialized_df = materialize(batch_df, store.spark)
        if batch_id > store.properties.get(LAST_BATCH, -1):
            with store.commit() as commit:
                commit.properties[LAST_BATCH] = batch_id
                write_batch(commit, materialized_df)
        release(materialized_df)

    return start(
        store.spark,
        stream.writeStream.outputMode(mode).foreachBatch(process_batch),
        store.folder,
        options,
    )
