"""Streaming ingestion of rating files and live ratings into append-only tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from halfstar.functions.ratings import RATING_COLUMNS
from halfstar.operators.joins import join_catalog
from halfstar.sources.lines import (
    filter_accepted,
    nullify_accepted_lines,
    parse_ratings,
    read_lines,
    rejected,
)
from halfstar.sources.store import Commit, TableStore
from halfstar.sources.tables import RATING_SCHEMA, create_stream_reader
from halfstar.streaming.runner import (
    CATCH_UP,
    StreamOptions,
    commit_each_batch,
    deduplicate_live_ratings,
    start,
)

_PARSED_SCHEMA = f"file_name string, line string, {RATING_SCHEMA}, status string"


def load_rating_files(
    spark: SparkSession, folder: str, output: str, options: StreamOptions = CATCH_UP
) -> StreamingQuery:
    """Parse and ingest rating files as they arrive in a folder.

    Accepted and rejected lines share one sink, partitioned by status, so every line appears in exactly
    one of :func:`read_loaded_ratings` and :func:`read_quarantined_lines`. A producer may use a hidden file name
    until the upload is complete; ``sources.lines.list_skipped_files`` lists the files that are still hidden.
    """
    parsed_df = nullify_accepted_lines(
        parse_ratings(read_lines(create_stream_reader(spark), folder))
    )
    writer = (
        parsed_df.writeStream.format("parquet")
        .partitionBy("status")
        .option("path", f"{output}/lines")
    )
    return start(spark, writer, output, options)


def _read_parsed_lines(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.schema(_PARSED_SCHEMA).parquet(f"{output}/lines")


def read_loaded_ratings(spark: SparkSession, output: str) -> DataFrame:
    """Read the typed ratings committed by :func:`load_rating_files`."""
    return filter_accepted(_read_parsed_lines(spark, output)).select(*RATING_COLUMNS)


def read_quarantined_lines(spark: SparkSession, output: str) -> DataFrame:
    """Read the ``file_name``, ``line`` and ``reason`` of each line rejected by :func:`load_rating_files`."""
    return rejected(_read_parsed_lines(spark, output))


def enrich_feed(
    feed: DataFrame, movies: DataFrame, output: str, options: StreamOptions = CATCH_UP
) -> StreamingQuery:
    """Deduplicate live ratings, join their title and genres, and append them to the ``ratings`` table."""

    def write_batch(commit: Commit, ratings_df: DataFrame) -> None:
        commit.append("ratings", join_catalog(ratings_df, movies))

    return commit_each_batch(
        deduplicate_live_ratings(feed),
        TableStore(feed.sparkSession, output),
        write_batch,
        options,
    )
