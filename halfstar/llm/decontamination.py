"""Detect benchmark contamination in a corpus using winnowing (Schleimer, Wilkerson and Aiken, 2003).

The fingerprint of a word window is the minimum hash of its k-grams, where k is half the window size.
Adjacent windows usually share a fingerprint, so a text has far fewer fingerprints than words, yet a
window that occurs in two texts always has the same fingerprint in both. Corpus fingerprints are joined
to benchmark fingerprints; each match is expanded to its surrounding windows, which are then compared
exactly. A size-bounded Bloom filter discards non-matching fingerprints before the join.

Many items may share a prompt. To avoid join fan-out, each distinct window is joined to the corpus once, with a
digest of its item set. Item IDs are resolved afterwards, once per combination of sets matched by any document.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from halfstar.llm.documents import (
    collect_columns,
    map_texts,
    row_key,
    exclude_documents,
)
from halfstar.llm.segments import iter_overlapping_segment_batches
from halfstar.llm.texts import (
    TextBatch,
    ngram_hashes,
    build_list_column,
    mix64,
    window_minima,
)
from halfstar.operators.entities import aggregate
from halfstar.operators.joins import lookup_join
from halfstar.sources.scratch import materialize, materialize_result

WINDOW_WORDS = 10
# 16 MB. A more saturated Bloom filter passes more false positives to the join but does not affect the results.
_MAX_BITMAP_WORDS = 1 << 21
_BIT_SHIFTS = (40, 46, 52)
_WINNOWED_SCHEMA = "n_words bigint, marks array<struct<fingerprint bigint, first bigint, width int, passage binary>>"


def _build_normalization_table() -> bytes:
    """Build a byte translation table that lowercases A-Z and maps non-alphanumeric ASCII to spaces."""
    return bytes(
        byte if byte >= 128 or chr(byte).isalnum() else ord(" ") for byte in range(256)
    ).lower()


def _bloom_might_contain(bitmap: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
    words = bitmap.take(fingerprints & (len(bitmap) - 1))
    return np.all(
        [words >> (fingerprints >> shift & 63) & 1 for shift in _BIT_SHIFTS], axis=0
    )


def _find_fingerprint_runs(
    words: TextBatch, widths: Sequence[int], bitmap: np.ndarray | None
) -> np.ndarray:
    """Return the fingerprint, first and last word index, and width of each run of windows sharing a fingerprint."""
    rows = words.rows
    runs = [np.empty((4, 0), np.int64)]
    for width in (width for width in widths if width <= len(rows)):
        k = (width + 1) // 2
        minima = window_minima(ngram_hashes(words.values, k), width - k + 1)
        window_rows = rows[: len(minima)]
        valid = words.has_room(width)[: len(minima)]
        if bitmap is None:
            valid = (
                valid & (np.minimum(words.lengths, max(widths)) == width)[window_rows]
            )
        is_boundary = (
            (minima[1:] != minima[:-1])
            | (valid[1:] != valid[:-1])
            | (window_rows[1:] != window_rows[:-1])
        )
        first = np.flatnonzero(np.append(True, is_boundary))
        last = np.append(first[1:], len(minima)) + width - 2
        fingerprints = mix64(minima[first] + np.uint64(width)).view(np.int64)
        keep_mask = (
            valid[first]
            if bitmap is None
            else valid[first] & _bloom_might_contain(bitmap, fingerprints)
        )
        runs.append(
            np.array([fingerprints, first, last, np.full(len(first), width)])[
                :, keep_mask
            ]
        )
    return np.hstack(runs)


def _winnow(
    widths: Sequence[int], bitmap: np.ndarray | None, texts: list[bytes]
) -> dict:
    """Compute each text's ``marks``: its fingerprints, each with the ``passage`` of consecutive windows sharing it.

    With a ``bitmap``, the texts are corpus documents and are fingerprinted at all ``widths``. Without one,
    they are benchmark items, each fingerprinted at the largest width that fits.
    """
    translation_table = _build_normalization_table()
    max_width = max(widths, default=1)
    n_words = np.zeros(len(texts), np.int64)
    runs = []
    passages = []
    for segments in iter_overlapping_segment_batches(
        (text.translate(translation_table) for text in texts), max_width
    ):
        byte_batch = TextBatch.of_bytes(segments)
        spans, data = (
            byte_batch.runs(byte_batch.values != ord(" ")),
            byte_batch.values.tobytes(),
        )
        words = TextBatch(
            byte_batch.range_hasher()(spans.starts, spans.ends), spans.offsets
        )
        word_offsets = n_words - (max_width - 1) * (n_words > 0) * (words.lengths > 0)
        n_words = word_offsets + words.lengths
        fingerprints, first, last, width = _find_fingerprint_runs(words, widths, bitmap)
        rows = words.rows_at(first)
        runs.append(
            [
                rows,
                fingerprints,
                word_offsets[rows] + first - words.offsets[rows],
                width,
            ]
        )
        byte_ranges = zip(spans.starts[first].tolist(), spans.ends[last].tolist())
        passages += [b" ".join(data[start:end].split()) for start, end in byte_ranges]

    runs = np.hstack(runs)
    order = np.argsort(runs[0], kind="stable")
    (rows, fingerprints, first, width), passages = runs[:, order], pa.array(
        passages, pa.binary()
    ).take(order)
    fields = {
        "fingerprint": fingerprints,
        "first": first,
        "width": width,
        "passage": passages,
    }
    return {"n_words": n_words, "marks": build_list_column(rows, len(texts), **fields)}


def _build_bloom_filter(fingerprints: DataFrame, n_fingerprints: int) -> np.ndarray:
    """Build a blocked Bloom filter for :func:`_bloom_might_contain` using a Spark aggregation."""
    bitmap = np.zeros(
        min(4 << n_fingerprints.bit_length(), _MAX_BITMAP_WORDS), np.int64
    )
    bitmask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(fingerprint, {shift}) & 63))"
        for shift in _BIT_SHIFTS
    )
    word_index = expr(f"fingerprint & {len(bitmap) - 1}")
    positions, values = collect_columns(
        aggregate(fingerprints, [word_index], bits=f"bit_or({bitmask_sql})")
    )
    bitmap[positions] = values
    return bitmap


def _explode_windows(runs: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode each passage into one row per ``window``, with ``start`` and exclusive ``end`` word offsets."""
    tokenized = runs.selectExpr("*", "split(string(passage), ' ') AS words")
    exploded = tokenized.selectExpr(
        "*", "explode(sequence(0, size(words) - width)) AS shift"
    )
    window_sql = "array_join(slice(words, shift + 1, width), ' ') AS window"
    return exploded.selectExpr(
        *passthrough_cols,
        "first + shift AS start",
        "first + shift + width AS end",
        window_sql,
    )


@dataclass(frozen=True)
class BenchmarkOverlap:
    """The corpus ``rows``, the distinct benchmark ``windows``, and the ``hits`` (one row per matching occurrence)."""

    rows: DataFrame
    windows: DataFrame
    hits: DataFrame


def _digest_sql(array_col: str) -> str:
    return f"unhex(sha1(to_json({array_col})))"


def search(
    documents: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> BenchmarkOverlap:
    """Winnow the corpus and the benchmark, join on fingerprint, and verify the candidate windows.

    ``rows`` has ``doc_id``, ``key`` and ``n_words``. ``windows`` has ``item_ids`` and their digest, ``item_set``.
    ``hits`` has the row's ``key``, the ``start`` and ``end`` word offsets, and the matched window's ``item_set``.
    """
    if window_words < 1:
        raise ValueError("a window needs at least one word")
    items = map_texts(
        benchmark,
        partial(_winnow, range(1, window_words + 1), None),
        _WINNOWED_SCHEMA,
        "item_id",
    )
    item_runs = materialize(items.selectExpr("item_id", "inline(marks)"))
    n_runs, widths = item_runs.selectExpr("count(*)", "collect_set(width)").first()
    winnow = partial(_winnow, sorted(widths), _build_bloom_filter(item_runs, n_runs))
    rows = materialize(
        map_texts(documents, winnow, _WINNOWED_SCHEMA, "doc_id", row_key())
    )

    item_fingerprints = item_runs.select("fingerprint").distinct()
    candidates = lookup_join(
        rows.selectExpr("key", "inline(marks)"),
        item_fingerprints,
        "fingerprint",
        "left_semi",
    )
    windows = aggregate(
        _explode_windows(item_runs, "item_id"),
        ["window"],
        item_ids="sort_array(collect_set(item_id))",
    )
    windows = materialize(
        windows.selectExpr("*", f"{_digest_sql('item_ids')} AS item_set")
    )
    hits = lookup_join(
        _explode_windows(candidates, "key"),
        windows.select("window", "item_set"),
        "window",
        "inner",
    )
    return BenchmarkOverlap(rows.drop("marks"), windows, hits.drop("window"))


def _aggregate_hits(overlap: BenchmarkOverlap) -> DataFrame:
    """Aggregate the hits into one row per ``key``, with its merged ``spans`` and matching ``item_ids``."""
    agg_exprs = {
        "windows": "collect_set(struct(start, end))",
        "item_sets": "sort_array(collect_set(item_set))",
    }
    words_sql = "sort_array(array_distinct(flatten(transform(windows, w -> sequence(w.start, w.end - 1))))) AS hit"
    starts_sql = "filter(hit, (word, i) -> NOT get(hit, i - 1) <=> word - 1)"
    ends_sql = "filter(hit, (word, i) -> NOT get(hit, i + 1) <=> word + 1)"
    spans_sql = f"zip_with({starts_sql}, {ends_sql}, (a, b) -> struct(a AS start, b + 1 AS end)) AS spans"
    matches = aggregate(overlap.hits, ["key"], **agg_exprs).selectExpr("*", words_sql)
    matches = materialize(
        matches.selectExpr(
            "key", spans_sql, "item_sets", f"{_digest_sql('item_sets')} AS combination"
        )
    )

    item_sets = matches.selectExpr(
        "combination", "explode(item_sets) AS item_set"
    ).distinct()
    item_sets = lookup_join(
        item_sets,
        overlap.windows.drop("window").dropDuplicates(["item_set"]),
        "item_set",
        "inner",
    )
    items = item_sets.selectExpr("combination", "explode(item_ids) AS item_id")
    items_by_combination = aggregate(
        items, ["combination"], item_ids="sort_array(collect_set(item_id))"
    )
    return lookup_join(
        matches.drop("item_sets"), items_by_combination, "combination"
    ).drop("combination")


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words``, contaminated word ``spans`` (``start``, ``end``) and ``item_ids``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A word is contaminated
    if it is part of a match with ``window_words`` consecutive words of a ``benchmark`` item (``item_id``,
    ``text``), or with an entire shorter item. Null and empty texts have no words in either input. Items sharing
    an ID count as one item; items with a null ID still match but are omitted from ``item_ids``.
    """
    overlap = search(documents, benchmark, window_words)
    matches = materialize_result(partial(_aggregate_hits, overlap))
    array_exprs = (
        f"coalesce({name}, array()) AS {name}" for name in ("spans", "item_ids")
    )
    return lookup_join(overlap.rows, matches, "key").selectExpr(
        "doc_id", "n_words", *array_exprs
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Drop the rows that :func:`find_contamination` would flag, preserving all columns."""
    contaminated = materialize_result(
        lambda: search(documents, benchmark, window_words).hits.select("key").distinct()
    )
    return exclude_documents(documents, contaminated)
