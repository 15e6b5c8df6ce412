"""Input table schemas and their batch and streaming readers."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

FILES_PER_BATCH = 1_000

RATING_SCHEMA = "user_id bigint, movie_id bigint, rating double, ts bigint"
MOVIE_SCHEMA = "movie_id bigint, title string, genres string"
LINE_SCHEMA = "line_id bigint, file_name string, line string"

SCHEMAS = {
    "ratings": RATING_SCHEMA,
    "probe_ratings": RATING_SCHEMA,
    "movies": MOVIE_SCHEMA,
    "rating_feed": f"event_id bigint, {RATING_SCHEMA}, withdrawn boolean, received_at timestamp_ntz",
    "movie_changes": f"change_id bigint, {MOVIE_SCHEMA}, removed boolean, changed_at timestamp_ntz",
    "score_requests": "request_id bigint, user_id bigint, movie_id bigint",
    "rating_lines": LINE_SCHEMA,
    "movie_lines": LINE_SCHEMA,
    "rating_archives": "archive_id bigint, file_name string, content binary",
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``, which may be a single file or a directory."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")


def create_stream_reader(
    spark: SparkSession, files_per_batch: int = FILES_PER_BATCH
) -> DataStreamReader:
    """Create a stream reader that caps the files per micro-batch, so an interruption loses little progress."""
    # By default, Spark skips late files that are more than a week older than the newest file.
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )


def stream_folder(
    spark: SparkSession, path: str, name: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream Parquet files from a directory using the schema of table ``name``."""
    return (
        create_stream_reader(spark, files_per_batch).schema(SCHEMAS[name]).parquet(path)
    )


def stream_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` as a stream."""
    # The file source rejects a single-file path but accepts a glob that matches only that file.
    escaped_folder = re.sub(r"([\\*?\[\]{}])", r"\\\1", str(folder))
    return stream_folder(spark, f"{escaped_folder}/{{{name}.parquet}}", name)


def create_small_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows, such as parameters or final metrics.

    Converting through Arrow gives the DataFrame a known size and avoids running a Python task.
    """
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )
