"""Helpers for Arrow/NumPy conversion, grouping and vector aggregation within Spark tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from halfstar.operators.entities import aggregate

# A task flushes its partial sums once the buffer exceeds this many values.
MAX_HELD_NUMBERS = 16_000_000
_OVERHEAD_PER_VECTOR = 32
_VECTORS_PER_BATCH = 256

KeyedVectors = Iterator[tuple[tuple[int, ...], np.ndarray]]


def to_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert an Arrow column of equal-length arrays to a matrix with one row per array."""
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(vectors), len(values) // max(len(vectors), 1))


def to_vectors(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow column with one array per row."""
    n_rows, n_cols = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * n_cols, matrix.ravel()
    )


def factorize_keys(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Factorize composite integer keys in order of appearance. Return each row's group id and each group's keys."""
    combined_codes = np.zeros(len(keys[0]), np.int64)
    for key in keys:
        codes, uniques = pd.factorize(key)
        combined_codes = combined_codes * len(uniques) + codes
    group_ids, unique_codes = pd.factorize(combined_codes)
    group_keys = np.empty((len(unique_codes), len(keys)), np.int64)
    group_keys[group_ids] = np.column_stack(keys)
    return group_ids, group_keys


def mark_group_starts(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Return a boolean mask of the first row of each group. The batch must be sorted by its integer ``keys``."""
    is_start = np.arange(batch.num_rows) == 0
    for key in keys:
        values = batch[key].to_numpy()
        is_start[1:] |= values[1:] != values[:-1]
    return is_start


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str], min_rows: int
) -> Iterator[pa.Table]:
    """Rebatch input sorted by ``keys`` into tables of about ``min_rows`` rows without splitting any group."""
    buffer, n_buffered = [], 0
    for batch in batches:
        buffer.append(batch)
        n_buffered += batch.num_rows
        if n_buffered < min_rows:
            continue
        if split_index := np.flatnonzero(mark_group_starts(batch, keys)).max(initial=0):
            yield pa.Table.from_batches([*buffer[:-1], batch.slice(0, split_index)])
            buffer = [batch.slice(split_index)]
            n_buffered = batch.num_rows - split_index
    if n_buffered:
        yield pa.Table.from_batches(buffer)


def compute_partial_sums(
    vectors: KeyedVectors, keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Sum vectors by key in a bounded buffer, yielding batches of the ``keys`` and their partial ``sums``."""
    buffer: dict[tuple[int, ...], np.ndarray] = {}

    def flush() -> Iterator[pa.RecordBatch]:
        while buffer:
            key_values, sums = zip(
                *(buffer.popitem() for _ in range(min(len(buffer), _VECTORS_PER_BATCH)))
            )
            yield pa.record_batch(
                [*np.array(key_values, np.int64).T, to_vectors(np.array(sums))],
                [*keys, "sums"],
            )

    for key, vector in vectors:
        buffer[key] = buffer.get(key, 0) + vector
        if len(buffer) * (vector.size + _OVERHEAD_PER_VECTOR) > MAX_HELD_NUMBERS:
            yield from flush()
    yield from flush()


def build_sums_schema(keys: Sequence[str]) -> str:
    """Return the DDL schema for the output of :func:`compute_partial_sums`."""
    return ", ".join([*(f"{key} bigint" for key in keys), "sums array<double>"])


def merge_partial_sums(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> KeyedVectors:
    """Merge :func:`compute_partial_sums` output, already shuffled and sorted by key, yielding one total per key."""
    current_key, total = None, 0
    for batch in batches:
        starts = np.flatnonzero(mark_group_starts(batch, keys))
        key_values = zip(*(batch[key].to_numpy()[starts].tolist() for key in keys))
        for key, sums in zip(
            key_values, np.add.reduceat(to_matrix(batch["sums"]), starts)
        ):
            if current_key and key != current_key:
                yield current_key, total
                total = 0
            current_key, total = key, total + sums
    if current_key:
        yield current_key, total


def collect_sums(
    partial_sums: DataFrame, keys: Sequence[str]
) -> dict[tuple[int, ...], np.ndarray]:
    """Merge :func:`compute_partial_sums` output in Spark and collect it. Only safe for a bounded number of keys."""
    exploded = partial_sums.selectExpr(*keys, "posexplode(sums) AS (position, value)")
    totals = aggregate(exploded, [*keys, "position"], value="sum(value)").toArrow()
    if not totals.num_rows:
        return {}
    (sorted_batch,) = (
        totals.sort_by([(name, "ascending") for name in (*keys, "position")])
        .combine_chunks()
        .to_batches()
    )
    starts = np.flatnonzero(mark_group_starts(sorted_batch, keys))
    vectors = np.split(sorted_batch["value"].to_numpy(), starts[1:])
    return {
        tuple(sorted_batch[key][start].as_py() for key in keys): vector
        for start, vector in zip(starts, vectors)
    }
