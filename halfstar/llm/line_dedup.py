"""Line-level deduplication: remove boilerplate shared by many documents, such as menus, footers and licence notices.

Texts are split on line feeds, and a null or empty text counts as one empty line. Lines are normalised by
stripping leading and trailing ASCII whitespace and lower-casing A-Z, then compared by a 128-bit hash.
Blank lines are always kept. The document frequency of each line is accumulated batch by batch in
:mod:`halfstar.llm.sorted_runs`: each batch aggregates its own lines, filters out those already known to be
common, and appends the rest as a new run. Every row counts as a document, including duplicate rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from io import BytesIO
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery
from xxhash import xxh3_128_digest

from halfstar.llm.documents import (
    Batches,
    pack_rows,
    row_key,
    text_bytes,
    iter_text_chunks,
    unpack_with_text,
)
from halfstar.llm.sorted_runs import SortedRuns
from halfstar.operators.entities import aggregate
from halfstar.operators.joins import lookup_join
from halfstar.sources.scratch import (
    materialize,
    materialize_result,
    release,
    temporary_folder,
)
from halfstar.sources.store import Commit, TableStore
from halfstar.streaming.runner import CATCH_UP, StreamOptions, commit_each_batch

MIN_DOCUMENTS = 10
N_BATCHES = 6
_LINES_PER_BATCH = 50_000


def _iter_line_hashes(texts: list[bytes]) -> Iterator[tuple[int, int, bytes, bool]]:
    for row_index, text in enumerate(texts):
        seen = set()
        for line_number, line in enumerate(BytesIO(text)):
            if content := line.strip():
                digest = xxh3_128_digest(content.lower())
                yield row_index, line_number, digest, digest not in seen
                seen.add(digest)


def _hash_lines(batches: Batches) -> Batches:
    for rows, texts in iter_text_chunks(batches):
        line_hashes = _iter_line_hashes(texts)
        while chunk := list(islice(line_hashes, _LINES_PER_BATCH)):
            row_indices, *columns = map(pa.array, zip(*chunk))
            yield pa.record_batch(
                [rows["key"].take(row_indices), *columns],
                ["key", "number", "hash", "is_first"],
            )


def _explode_lines(documents: DataFrame) -> DataFrame:
    """Return one row per non-blank line, with its document's ``key``, its line ``number`` and its ``hash``.

    ``is_first`` marks the first occurrence of a line within its document.
    """
    schema = "key binary, number bigint, hash binary, is_first boolean"
    return documents.select(row_key(), text_bytes()).mapInArrow(_hash_lines, schema)


def _count_documents_per_line(lines: DataFrame) -> DataFrame:
    return aggregate(lines.filter("is_first"), ["hash"], n="count(*)")


def _find_line_numbers_to_drop(lines: DataFrame, common_hashes: DataFrame) -> DataFrame:
    """Materialize the ``dropped`` line numbers for each document ``key`` with a line in ``common_hashes``."""

    def aggregate_line_numbers() -> DataFrame:
        common_lines = lookup_join(
            lines.select("key", "number", "hash"),
            materialize(common_hashes),
            "hash",
            "left_semi",
        )
        return aggregate(common_lines, ["key"], dropped="collect_set(int(number))")

    return materialize_result(aggregate_line_numbers)


def _find_common_line_numbers(
    documents: DataFrame, min_documents: int, n_batches: int
) -> DataFrame:
    """Count lines over all documents in hash-partitioned batches, then apply :func:`_find_line_numbers_to_drop`."""
    if n_batches < 1:
        raise ValueError("n_batches must be positive")
    with temporary_folder(documents.sparkSession, "lines") as temp_dir:
        runs = SortedRuns(TableStore(documents.sparkSession, temp_dir), min_documents)
        batched_lines = _explode_lines(documents).selectExpr(
            "*", f"pmod(xxhash64(key), {n_batches}) AS batch"
        )
        lines = materialize(batched_lines, partition_by=["batch"])
        for batch_id in range(n_batches):
            with runs.store.commit() as commit:
                runs.add(
                    commit,
                    _count_documents_per_line(lines.filter(f"batch = {batch_id}")),
                )
        lines_to_drop = _find_line_numbers_to_drop(lines, runs.full())
    release(lines)
    return lines_to_drop


def _split_off_dropped_lines(
    documents: DataFrame, lines_to_drop: DataFrame
) -> DataFrame:
    """Return each ``row`` from :func:`pack_rows` with ``n_lines``, ``n_dropped`` and the remaining text as ``kept``."""
    rows = lookup_join(pack_rows(documents), lines_to_drop, "key").selectExpr(
        "*", r"split(coalesce(row.text, ''), '\n') AS lines"
    )
    remaining_lines_sql = (
        "transform(array_except(sequence(0, size(lines) - 1), dropped), i -> lines[i])"
    )
    return rows.selectExpr(
        "row",
        "bigint(size(lines)) AS n_lines",
        "bigint(zeroifnull(array_size(dropped))) AS n_dropped",
        rf"if(dropped IS NULL, coalesce(row.text, ''), array_join({remaining_lines_sql}, '\n')) AS kept",
    )


def _apply_line_removals(documents: DataFrame, lines_to_drop: DataFrame) -> DataFrame:
    return unpack_with_text(
        _split_off_dropped_lines(documents, lines_to_drop),
        expr("if(n_dropped > 0, kept, NULL)"),
    )


def find_common_lines(
    documents: DataFrame, min_documents: int = MIN_DOCUMENTS, n_batches: int = N_BATCHES
) -> DataFrame:
    """Return ``doc_id``, ``n_lines``, ``n_dropped`` and the remaining text as ``kept`` for each row.

    If a line appears in at least ``min_documents`` documents, every occurrence is dropped. ``n_batches``
    limits how many lines are counted at once and does not affect the result.
    """
    lines_to_drop = _find_common_line_numbers(documents, min_documents, n_batches)
    return _split_off_dropped_lines(
        documents.select("doc_id", "text"), lines_to_drop
    ).select("row.doc_id", "n_lines", "n_dropped", "kept")


def remove_common_lines(
    documents: DataFrame, min_documents: int = MIN_DOCUMENTS, n_batches: int = N_BATCHES
) -> DataFrame:
    """Remove the lines that :func:`find_common_lines` drops, preserving all document columns.

    Documents that become blank are dropped. Documents without common lines, including null or empty ones,
    are unchanged. If there is an ``n_chars`` column, it is updated when the text changes.
    """
    return _apply_line_removals(
        documents, _find_common_line_numbers(documents, min_documents, n_batches)
    )


def _ingest_documents(runs: SortedRuns, commit: Commit, documents: DataFrame) -> None:
    lines = materialize(_explode_lines(documents))
    document_counts = materialize(_count_documents_per_line(lines))
    lines_to_drop = _find_line_numbers_to_drop(lines, runs.full_among(document_counts))
    commit.append("documents", _apply_line_removals(documents, lines_to_drop))
    runs.add(commit, document_counts)
    release(lines, document_counts, lines_to_drop)


def ingest_batch(
    store: TableStore, batch_name: str, documents: DataFrame, min_documents: int = 1
) -> None:
    """Append a batch to the ``documents`` table, removing lines seen in at least ``min_documents`` earlier documents.

    Only documents from previous batches count towards the threshold. Texts are rewritten as in
    :func:`remove_common_lines`. The documents and their sorted run are committed atomically, so a failure
    publishes neither, and a ``batch_name`` that was already ingested is skipped. Only this batch's lines are
    shuffled, regardless of how much data was ingested before.
    """
    runs = SortedRuns(store, min_documents)
    if not store.is_done(commit_label := f"documents/{batch_name}"):
        with store.commit(commit_label) as commit:
            _ingest_documents(runs, commit, documents)


def ingest_stream(
    documents: DataFrame,
    output_path: str,
    min_documents: int = 1,
    options: StreamOptions = CATCH_UP,
) -> StreamingQuery:
    """Ingest each micro-batch as in :func:`ingest_batch`, with exactly-once semantics across restarts."""
    runs = SortedRuns(TableStore(documents.sparkSession, output_path), min_documents)
    return commit_each_batch(
        documents, runs.store, partial(_ingest_documents, runs), options
    )
