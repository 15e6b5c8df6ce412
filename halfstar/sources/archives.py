"""Read text members from zip archives.

Compressed members are not splittable, so each archive is decompressed as a stream
in a single task. The task emits blocks of complete lines, which are repartitioned
across the cluster before they are split and parsed.
"""

from __future__ import annotations

import hashlib
import io
import lzma
import struct
import zipfile
import zlib
from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass, replace
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnotnull,
    isnull,
    lit,
    posexplode,
    split,
    substring_index,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from halfstar.operators.joins import lookup_join, materialize_if_large
from halfstar.session import session_defaults
from halfstar.sources.files import HadoopPath, list_input_files
from halfstar.sources.scratch import materialize
from halfstar.sources.tables import create_small_table

RATINGS_MEMBER = "export/ratings.dat"
MOVIES_MEMBER = "export/movies.dat"

# Keep blocks small: each block is one row, and Spark reads thousands of rows per batch.
BLOCK_BYTES = 32 << 10
_BUFFER_BYTES = 1 << 20

_MAX_NAMES_PER_MESSAGE = 100
_ZIP_GLOB = "*.[zZ][iI][pP]"
_CHUNK_SCHEMA = "digest string, problem string, member string, first_line_no bigint, n_lines bigint, text string"
# Spark has already loaded the bytes into memory, so even an OSError is a decompression error, not a storage failure.
_CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    ValueError,
    RuntimeError,
    OSError,
)


def coalesce_small_files(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager in which scans pack many small files into each task, up to the usual size limit.

    Spark's default file open cost is 4 MB. With that default, every scan of a folder of small zips, or of the data
    extracted from them, would launch a task for every few files.
    """
    return session_defaults(spark, {"spark.sql.files.openCostInBytes": "256k"})


def _validate_file_sizes(files_df: DataFrame) -> None:
    max_bytes = int(
        files_df.sparkSession.conf.get("spark.sql.sources.binaryFile.maxLength")
    )
    oversized_df = files_df.where(f"length > {max_bytes}").select("file_name")
    if names := [
        name
        for (name,) in oversized_df.orderBy("file_name").take(_MAX_NAMES_PER_MESSAGE)
    ]:
        raise ValueError(
            f"{oversized_df.count()} zip(s) exceed {max_bytes} bytes; split or unpack them: {', '.join(names)}"
        )


@dataclass(frozen=True)
class ArchiveFolder:
    """A snapshot listing of the ``.zip`` files in a folder (non-recursive)."""

    files: DataFrame

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> ArchiveFolder:
        """List the folder without reading file contents. Raise ValueError for files over Spark's 2 GiB limit."""
        files_df = (
            spark.read.format("binaryFile")
            .option("pathGlobFilter", _ZIP_GLOB)
            .load(str(folder))
        )
        scan_df = files_df.withColumn("file_name", substring_index("path", "/", -1))
        _validate_file_sizes(scan_df)
        # Spark skips files that are empty or whose names start with "_" or ".", but they must still be reported.
        hidden_df = create_small_table(
            spark,
            zip(HadoopPath(spark, folder).names(f"[_.]{_ZIP_GLOB}")),
            "file_name string",
        )
        skipped_df = (
            list_input_files(files_df)
            .drop("path")
            .join(scan_df, "file_name", "left_anti")
            .union(hidden_df)
        )
        return cls(
            scan_df.unionByName(skipped_df.hint("rebalance"), allowMissingColumns=True)
        )

    def fingerprint(self) -> str:
        """Return a digest that changes when an archive is added, removed or modified."""
        digest_expr = "concat_ws(':', count(*), bit_xor(xxhash64(file_name, length, modificationTime)))"
        return self.files.selectExpr(digest_expr).first()[0]

    def read(self) -> DataFrame:
        """Return ``file_name`` and ``content`` for each file. ``content`` is null for files that Spark skips."""
        return self.files.select("file_name", "content")


def _iter_line_blocks(stream: BinaryIO, block_bytes: int) -> Iterator[dict]:
    """Yield blocks of complete, LF-separated lines. An empty stream yields one block with no text."""
    line_no = 1
    while block := stream.read(block_bytes) + stream.readline():
        text = block.replace(b"\r\n", b"\n").removesuffix(b"\n")
        n_lines = text.count(b"\n") + 1
        yield {
            "first_line_no": line_no,
            "n_lines": n_lines,
            "text": text.decode(errors="replace"),
        }
        line_no += n_lines
    if line_no == 1:
        yield {"first_line_no": 1, "n_lines": 0}


def _iter_archive_chunks(
    content: bytes | None, members: Sequence[str], block_bytes: int
) -> Iterator[dict]:
    """Yield line blocks from ``members``, stopping at the first read error, then one manifest row for the archive."""
    error_message = None
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            for name in sorted(set(members).intersection(archive.namelist())):
                with archive.open(name) as stream:
                    for block in _iter_line_blocks(stream, block_bytes):
                        yield {"member": name, **block}
    except _CORRUPT_ARCHIVE_ERRORS as error:
        error_message = (
            "empty, or hidden by its name"
            if content is None
            else f"not a complete zip: {error}"
        )
    yield {
        "digest": hashlib.sha256(content or b"").hexdigest(),
        "problem": error_message,
    }


@dataclass(frozen=True)
class UnpackedArchives:
    """Line blocks and manifest rows extracted from archives, each archive identified by the ``key`` column."""

    pieces: DataFrame
    key: str

    def stored(self) -> UnpackedArchives:
        """Materialize the extracted data so that multiple consumers share a single decompression pass."""
        return replace(self, pieces=materialize(self.pieces))

    def manifest(self) -> DataFrame:
        """Return one row per archive with its SHA-256 ``digest`` and any error message in ``problem``."""
        return self.pieces.where(col("member").isNull()).select(
            self.key, "digest", "problem"
        )

    def report(self, member: str) -> DataFrame:
        """Return one row per archive with ``status`` (ok, unreadable or no_member), ``problem`` and ``n_lines``."""
        summary_df = self.pieces.groupBy(self.key).agg(
            F.max("problem").alias("problem"),
            F.sum(when(col("member") == member, col("n_lines"))).alias("n_lines"),
        )
        status = (
            when(isnotnull("problem"), "unreadable")
            .when(isnull("n_lines"), "no_member")
            .otherwise("ok")
        )
        n_lines = zeroifnull(when(isnull("problem"), col("n_lines")))
        return summary_df.select(
            self.key, status.alias("status"), "problem", n_lines.alias("n_lines")
        )

    def lines(self, member: str, exclude_df: DataFrame | None = None) -> DataFrame:
        """Return ``line_no`` and ``line`` for every line of ``member``, skipping the archives in ``exclude_df``.

        ``exclude_df`` defaults to the corrupt archives. If provided, it must include them.
        """
        blocks_df = self.pieces.where(col("member") == member).select(
            self.key, "first_line_no", "text"
        )
        if exclude_df is None:
            exclude_df = materialize_if_large(
                self.manifest().where("problem IS NOT NULL").select(self.key)
            )
        blocks_df = lookup_join(
            blocks_df, exclude_df.select(self.key), self.key, "left_anti"
        )
        repartitioned_df = blocks_df.repartition(self.key, "first_line_no")
        lines_df = repartitioned_df.select(
            self.key,
            "first_line_no",
            posexplode(split("text", "\n")).alias("offset", "line"),
        )
        return lines_df.select(
            self.key, (col("first_line_no") + col("offset")).alias("line_no"), "line"
        )


def unpack_archives(
    archives_df: DataFrame,
    key: str,
    members: Sequence[str] = (RATINGS_MEMBER, MOVIES_MEMBER),
    block_bytes: int = BLOCK_BYTES,
) -> UnpackedArchives:
    """Extract the requested UTF-8 members from the zip files in the ``content`` column in a single pass.

    An archive is corrupt if its central directory or a requested member is unreadable; other
    members are not checked. Corrupt archives contribute no lines and do not fail the job.
    """
    schema = StructType.fromDDL(
        f"`{key}` {archives_df.schema[key].dataType.simpleString()}, {_CHUNK_SCHEMA}"
    )
    arrow_schema = to_arrow_schema(schema)

    def unpack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, n_bytes = [], 0
        for batch in batches:
            for archive_key, content in zip(*batch.columns):
                for chunk in _iter_archive_chunks(
                    content.as_py(), members, block_bytes
                ):
                    buffer.append({key: archive_key.as_py(), **chunk})
                    n_bytes += len(chunk.get("text") or chunk.get("digest") or "")
                    if n_bytes >= _BUFFER_BYTES:
                        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                        buffer, n_bytes = [], 0
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return UnpackedArchives(
        archives_df.select(key, "content").mapInArrow(unpack_batches, schema), key
    )


def classify_archives(
    manifest_df: DataFrame, key: str, known_digests_df: DataFrame | None = None
) -> DataFrame:
    """Add a ``status`` column: unreadable, loaded (the smallest key for each new digest) or duplicate."""
    first_keys_df = manifest_df.groupBy("digest").agg(F.min(key).alias(key))
    if known_digests_df is not None:
        first_keys_df = first_keys_df.join(known_digests_df, "digest", "left_anti")
    flagged_df = manifest_df.join(
        first_keys_df.select(key, lit(True).alias("_first")), key, "left"
    )
    status = (
        when(isnotnull("problem"), "unreadable")
        .when(col("_first"), "loaded")
        .otherwise("duplicate")
    )
    return flagged_df.withColumn("status", status).drop("_first")
