"""Exact substring deduplication of a corpus using a sharded suffix array.

Only suffixes with a long common prefix need to be sorted together. Such suffixes have the same
*anchor* (minimizer), the smallest hash of a shorter substring within that prefix. Spark partitions the
suffixes into shards by anchor. Each shard is sorted with the difference-cover algorithm and adjacent
prefixes are compared byte by byte. Hashes only determine a suffix's shard, not whether it is a repeat.
The common prefix lengths are checked against two thresholds in one pass, one in bytes and one in words.

1. Consecutive suffixes with the same anchor form a *suffix run*, stored as a row without text.
2. Anchors that occur only once cannot match and are dropped. Every other anchor is assigned to the shard
   of one text that contains it, so that a shared passage stays in one *piece*.
3. Pieces are sliced from the texts and deduplicated, so only the first occurrence in the corpus is sorted.
4. A skewed shard, larger than one task's share of the pieces, is split and sorted in parts. This resolves all but
   the first occurrence of a substring in each part, so a heavily duplicated text is reduced to one copy per part.
5. Unresolved suffixes are resharded with longer anchors. The longest anchor is the whole prefix, at which point a
   shard holds a single distinct substring and needs no further splitting.

A text or piece is a row with a ``key``, a ``text`` that starts with one byte of context, its suffix count
``n``, and the ``document`` and ``offset`` of its first occurrence.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from xxhash import xxh3_128_digest

from halfstar.llm.documents import (
    CHUNK_BYTES,
    Batches,
    pack_rows,
    row_key,
    text_bytes,
    iter_text_chunks,
    unpack_with_text,
)
from halfstar.llm.heads import PrefixRule, Suffixes
from halfstar.llm.texts import TextBatch, iter_chunk_slices
from halfstar.operators.batches import rebatch_by_group
from halfstar.operators.entities import aggregate
from halfstar.operators.joins import lookup_join
from halfstar.session import run_concurrently, get_shuffle_partitions
from halfstar.sources.scratch import (
    materialize,
    materialize_and_measure,
    materialize_result,
    release,
)

MIN_LENGTH = 400
MIN_WORDS = 51
SHARD_BYTES = 1 << 21
_MIN_SHARD_BYTES = 1 << 14
# Suffix runs and pieces are split at multiples of this offset, so that a very long text is spread across shards.
_SEGMENT_BYTES = 1 << 16
_SORTED_BYTES = 1 << 16
_MAX_CACHED_PIECES = 200_000

_SUFFIX_RUNS_SCHEMA = (
    "key binary, start bigint, stop bigint, length int, anchor bigint, recurs boolean"
)
_PIECES_SCHEMA = "key binary, start bigint, shard bigint, digest binary, text binary, n bigint, document binary, offset bigint"
_RANGES_SCHEMA = "key binary, start bigint, end bigint, by_words boolean, document binary, offset bigint, text binary"


@dataclass(frozen=True)
class _ShardingScheme:
    """Suffix sharding for ``rules`` (the last has the shortest prefix), with ``finer`` schemes for skewed shards."""

    rules: Sequence[PrefixRule]
    anchor_length: int | None = None
    finer: Sequence[_ShardingScheme] = ()
    shard: str = "min(anchor)"


def _find_suffix_runs(dealing: _ShardingScheme, batches: Batches) -> Batches:
    """Yield the suffix runs of each ``key``'s text, processing a few segments at a time to bound memory."""
    rule = dealing.rules[-1]
    for rows, texts in iter_text_chunks(batches):
        n_suffixes = rows["n"].to_numpy()
        segments = np.array(
            [
                (i, offset)
                for i, n in enumerate(n_suffixes)
                for offset in range(0, n, _SEGMENT_BYTES)
            ]
        )
        segment_texts = [
            texts[i][offset : offset + _SEGMENT_BYTES + rule.n_bytes]
            for i, offset in segments.tolist()
        ]
        for chunk in iter_chunk_slices(
            np.array(list(map(len, segment_texts))), CHUNK_BYTES, len(segment_texts)
        ):
            row_idx, offset = segments[chunk].T
            suffixes = Suffixes(
                TextBatch.of_bytes(segment_texts[chunk]),
                np.minimum(n_suffixes[row_idx] - offset, _SEGMENT_BYTES),
            )
            runs = suffixes.stretches(rule, dealing.anchor_length)
            segment_idx = runs.pop("row")
            runs |= {
                bound: runs[bound] + offset[segment_idx] for bound in ("start", "stop")
            }
            yield pa.record_batch(
                {"key": rows["key"].take(row_idx[segment_idx])} | runs
            )


def _deal(texts: DataFrame, dealing: _ShardingScheme) -> DataFrame:
    """Assign suffixes to shards and materialize the ``ranges``, with their shards, of each text with a shared anchor."""
    suffix_runs = materialize(
        texts.select("key", "text", "n").mapInArrow(
            partial(_find_suffix_runs, dealing), _SUFFIX_RUNS_SCHEMA
        )
    )
    anchors = aggregate(
        suffix_runs,
        ["anchor"],
        shard=dealing.shard,
        is_shared="count(*) > 1 OR any(recurs)",
    )
    shared_anchors = materialize(anchors.filter("is_shared").drop("is_shared"))
    sharded_runs = lookup_join(suffix_runs, shared_anchors, "anchor", "inner")
    ranges = aggregate(
        sharded_runs,
        ["key"],
        ranges="sort_array(collect_set(struct(start, stop, length, shard)))",
    )
    ranges = materialize(ranges)
    release(suffix_runs, shared_anchors)
    return ranges


def _build_pieces(dealing: _ShardingScheme, batches: Batches) -> Batches:
    """Merge adjacent ranges in the same shard into pieces, omitting the ``text`` of duplicates seen in this task."""
    seen: set[bytes] = set()
    for rows, texts in iter_text_chunks(batches):
        row_idx = np.repeat(
            np.arange(len(texts)), pc.list_value_length(rows["ranges"]).to_numpy()
        )
        start, stop, length, shard = (
            field.to_numpy() for field in rows["ranges"].flatten().flatten()
        )
        is_start = np.append(
            True,
            (row_idx[1:] != row_idx[:-1])
            | (start[1:] != stop[:-1])
            | (shard[1:] != shard[:-1]),
        )
        is_start |= (start % _SEGMENT_BYTES == 0) | (dealing.anchor_length is None)
        is_end = np.roll(is_start, -1)
        row_idx, start, n, end = (
            row_idx[is_start],
            start[is_start],
            stop[is_end] - start[is_start],
            (stop + length)[is_end],
        )
        digests, pieces = [], []
        for i, piece_start, n_suffixes, piece_end in zip(
            *(column.tolist() for column in (row_idx, start, n, end))
        ):
            digests.append(
                xxh3_128_digest(
                    piece := texts[i][piece_start:piece_end], seed=n_suffixes
                )
            )
            pieces.append(None if digests[-1] in seen else piece)
            seen.add(digests[-1])
        source_rows = rows.drop_columns("ranges").take(row_idx)
        content_cols = {
            "digest": pa.array(digests, pa.binary()),
            "text": pa.array(pieces, pa.binary()),
            "n": n,
        }
        origin_cols = {
            "document": source_rows["document"],
            "offset": pc.add(source_rows["offset"], start),
        }
        yield pa.record_batch(
            {"key": source_rows["key"], "start": start, "shard": shard[is_start]}
            | content_cols
            | origin_cols
        )
        if len(seen) > _MAX_CACHED_PIECES:
            seen.clear()


def _find_repeats_in_pieces(
    rules: Sequence[PrefixRule], pieces: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    """Yield the byte ranges covered by repeated prefixes in each piece, separating first and later occurrences.

    For a part of a split shard, also yield the ranges of unresolved suffixes. Only those have a non-null ``text``.
    """
    texts = pieces["text"].to_pylist()
    offsets = pieces["offset"].to_numpy()
    suffixes = Suffixes(TextBatch.of_bytes(texts), pieces["n"].to_numpy())
    has_copy, is_divided = (
        pieces[name].to_numpy(zero_copy_only=False)
        for name in ("has_copy", "is_divided")
    )
    corpus_offsets = (
        pc.rank(pieces["document"], tiebreaker="dense").to_numpy().astype(np.int64)
        << 32
    ) + offsets

    def build_range_batch(
        rule: PrefixRule,
        starts: np.ndarray,
        ends: np.ndarray,
        is_first: bool,
        is_resolved: bool,
    ) -> pa.RecordBatch:
        row_idx, start, end = suffixes.located(starts, ends)
        nulls = pa.nulls(len(row_idx), pa.binary())
        text = (
            nulls
            if is_resolved
            else [
                texts[i][a : b + rule.n_bytes] for i, a, b in zip(row_idx, start, end)
            ]
        )
        range_cols = {"key": pieces["key"].take(row_idx), "start": start, "end": end}
        origin_cols = {
            "document": pieces["document"].take(row_idx) if is_first else nulls,
            "offset": offsets[row_idx] + start,
        }
        return pa.record_batch(
            range_cols
            | {"by_words": np.full(len(row_idx), bool(rule.n_words))}
            | origin_cols
            | {"text": text}
        )

    for rule, positions, lengths, group_ids in suffixes.equal_heads(rules):
        rows = suffixes.texts.rows_at(positions)
        group_sizes = np.bincount(group_ids)
        corpus_pos = (corpus_offsets - suffixes.texts.offsets[:-1])[rows] + positions
        first_pos = np.full(len(group_sizes), 1 << 62)
        np.minimum.at(first_pos, group_ids, corpus_pos)
        is_repeated = (group_sizes[group_ids] > 1) | has_copy[rows]
        is_first_occurrence = corpus_pos == first_pos[group_ids]
        for is_first in (True, False):
            if (selected := is_repeated & (is_first_occurrence == is_first)).any():
                starts, ends = (
                    positions[selected],
                    positions[selected] + lengths[selected],
                )
                is_start = np.append(True, starts[1:] > ends[:-1])
                yield build_range_batch(
                    rule,
                    starts[is_start],
                    ends[np.roll(is_start, -1)],
                    is_first,
                    is_resolved=True,
                )
        if (unresolved := is_first_occurrence & is_divided[rows]).any():
            runs = TextBatch(
                positions, np.searchsorted(positions, suffixes.texts.offsets)
            ).runs(unresolved)
            yield build_range_batch(
                rule,
                positions[runs.starts],
                positions[runs.ends - 1] + 1,
                is_first=True,
                is_resolved=False,
            )


def _find_repeats_in_shards(rules: Sequence[PrefixRule], batches: Batches) -> Batches:
    """Find repeats in pieces that arrive ordered by shard. Small shards are batched into a single suffix sort."""
    for table in rebatch_by_group(batches, ["shard"], min_rows=1):
        bounds = np.append(
            np.unique(table["shard"].to_numpy(), return_index=True)[1], table.num_rows
        )
        sizes = np.add.reduceat(
            pc.binary_length(table["text"]).to_numpy(), bounds[:-1], dtype=np.int64
        )
        for shard_slice in iter_chunk_slices(sizes, _SORTED_BYTES, len(sizes)):
            (pieces,) = (
                table[bounds[shard_slice.start] : bounds[shard_slice.stop]]
                .combine_chunks()
                .to_batches()
            )
            yield from _find_repeats_in_pieces(rules, pieces)


def _shard_and_find_repeats(
    pieces: DataFrame, rules: Sequence[PrefixRule]
) -> DataFrame:
    shards = pieces.repartition(
        get_shuffle_partitions(pieces.sparkSession), "shard"
    ).sortWithinPartitions("shard")
    return shards.mapInArrow(partial(_find_repeats_in_shards, rules), _RANGES_SCHEMA)


def _merged(ranges: DataFrame, name: str) -> DataFrame:
    """Merge the overlapping or adjacent ranges in an array column. Starts and ends can be sorted independently."""
    bounds = ranges.selectExpr(
        "*", f"sort_array({name}.start) AS starts", f"sort_array({name}.end) AS ends"
    )
    starts_sql = "filter(starts, (start, i) -> i = 0 OR start > get(ends, i - 1))"
    ends_sql = (
        "filter(ends, (end, i) -> i = size(ends) - 1 OR end < get(starts, i + 1))"
    )
    merged_ranges = expr(
        f"zip_with({starts_sql}, {ends_sql}, (a, b) -> struct(a AS start, b AS end))"
    )
    return bounds.withColumn(name, merged_ranges).drop("starts", "ends")


def _merge_overlapping_ranges(ranges: DataFrame) -> DataFrame:
    """Merge overlapping ranges per ``key`` and origin, so that joining back does not fan out to one row per prefix."""
    group_keys = [
        "key",
        "by_words",
        "document",
        expr("if(document IS NULL, NULL, offset - start) AS base"),
    ]
    grouped_df = aggregate(ranges, group_keys, runs="collect_set(struct(start, end))")
    return (
        _merged(grouped_df, "runs")
        .selectExpr("* EXCEPT (runs)", "inline(runs)")
        .selectExpr("*", "base + start offset")
    )


def _map_ranges_to_documents(pieces: DataFrame, ranges: DataFrame) -> DataFrame:
    """Map ranges keyed by piece ``digest`` to every ``key`` that contains the piece, shifted by its ``start``."""
    occurrences = pieces.selectExpr("key AS holder", "start AS shift", "digest AS key")
    return lookup_join(occurrences, ranges, "key", "inner").selectExpr(
        "holder AS key",
        "shift + start AS start",
        "shift + end AS end",
        "by_words",
        "document",
        "offset",
    )


def _find_repeats_in_skewed_shards(
    pieces: DataFrame,
    skewed_shards: DataFrame,
    dealing: _ShardingScheme,
    shard_bytes: int,
) -> DataFrame:
    """Find the repeated ranges of distinct pieces, salting each of the ``skewed_shards`` into ``n_parts``."""
    salted_shard = "if(n_parts IS NULL, shard, xxhash64(shard, pmod(xxhash64(key), n_parts))) AS shard"
    salted_df = lookup_join(pieces, skewed_shards, "shard").selectExpr(
        "* EXCEPT (shard)", salted_shard, "n_parts IS NOT NULL AS is_divided"
    )
    part_ranges = materialize(_shard_and_find_repeats(salted_df, dealing.rules))

    def find_cross_part_repeats(finer_scheme: _ShardingScheme) -> DataFrame:
        unresolved_df = part_ranges.filter(
            f"text IS NOT NULL AND by_words = {bool(finer_scheme.rules[0].n_words)}"
        )
        unresolved_df = unresolved_df.selectExpr(
            "*", "key || binary(string(start)) AS digest"
        )
        texts = unresolved_df.selectExpr(
            "digest AS key", "end - start AS n", "text", "document", "offset"
        )
        return _map_ranges_to_documents(
            unresolved_df,
            materialize_result(
                lambda: _merge_overlapping_ranges(
                    _find_repeated_ranges(texts, finer_scheme, shard_bytes)
                )
            ),
        )

    cross_part_ranges = run_concurrently(
        pieces.sparkSession,
        *(
            partial(find_cross_part_repeats, finer_scheme)
            for finer_scheme in dealing.finer
        ),
    )
    return reduce(
        DataFrame.union,
        cross_part_ranges,
        part_ranges.filter("text IS NULL").drop("text"),
    )


def _find_repeated_ranges(
    texts: DataFrame, dealing: _ShardingScheme, shard_bytes: int
) -> DataFrame:
    """Return the repeated byte ranges (``start``, ``end``) of each ``key``, matched ``by_words`` or by bytes.

    A range is a first occurrence only if it is located at its own ``document`` and ``offset`` values.
    """
    ranges = _deal(texts, dealing)
    pieces = materialize(
        lookup_join(texts, ranges, "key", "inner").mapInArrow(
            partial(_build_pieces, dealing), _PIECES_SCHEMA
        )
    )
    release(ranges)

    piece_aggs = {
        "text": "first(text, true)",
        "has_copy": "count(*) > 1",
        "origin": "min(struct(document, offset))",
    }
    distinct_pieces = aggregate(
        pieces, ["shard", expr("digest AS key"), "n"], **piece_aggs
    ).select("*", "origin.*")
    distinct_pieces, size_stats = materialize_and_measure(
        distinct_pieces.drop("origin"), n_bytes="zeroifnull(sum(length(text)))"
    )
    if dealing.finer:
        max_bytes = min(
            shard_bytes,
            max(
                size_stats["n_bytes"] // get_shuffle_partitions(texts.sparkSession),
                _MIN_SHARD_BYTES,
            ),
        )
        shard_sizes = aggregate(
            distinct_pieces, ["shard"], n_parts=f"ceil(sum(length(text)) / {max_bytes})"
        )
        skewed_shards, skew_stats = materialize_and_measure(
            shard_sizes.filter("n_parts > 1"), n="count(*)"
        )
        if skew_stats["n"]:
            return _map_ranges_to_documents(
                pieces,
                _find_repeats_in_skewed_shards(
                    distinct_pieces, skewed_shards, dealing, max_bytes
                ),
            )
    return _map_ranges_to_documents(
        pieces,
        _shard_and_find_repeats(
            distinct_pieces.selectExpr("*", "false AS is_divided"), dealing.rules
        ),
    )


def _initial_sharding_scheme(min_length: int, min_words: int | None) -> _ShardingScheme:
    if min_length < 1 or (min_words is not None and min_words < 1):
        raise ValueError("min_length and min_words must be positive")
    byte_rules = [PrefixRule(min_length)]
    word_rules = [PrefixRule(min_length, min_words)] if min_words else []
    finer_schemes = [
        _ShardingScheme(
            byte_rules, min_length - min_length // 8, [_ShardingScheme(byte_rules)]
        ),
        *(_ShardingScheme([r]) for r in word_rules),
    ]
    rules = byte_rules + word_rules
    shard_sql = f"min(xxhash64(key, start DIV {_SEGMENT_BYTES}))"
    return _ShardingScheme(
        rules, min(min_length // 4 + 1, rules[-1].shortest), finer_schemes, shard_sql
    )


def _with_repeated_spans(
    documents: DataFrame, dealing: _ShardingScheme, keep_first: bool, shard_bytes: int
) -> DataFrame:
    """Return each ``row`` from :func:`pack_rows` with its text as ``bytes``, and its ``spans`` and ``passages``."""
    texts = documents.select(row_key(), text_bytes()).filter(
        f"length(text) >= {dealing.rules[-1].shortest}"
    )
    texts = texts.selectExpr(
        "key",
        "bigint(length(text)) AS n",
        "X'20' || text AS text",
        "key document",
        "0L offset",
    )
    ranges = materialize_result(
        partial(_find_repeated_ranges, texts, dealing, shard_bytes)
    )
    if keep_first:
        ranges = ranges.filter("NOT (document <=> key AND offset = start)")
    collect_sql = "collect_set(struct(start, end))"
    ranges_per_text = aggregate(
        ranges,
        ["key"],
        spans=f"{collect_sql} FILTER (WHERE NOT by_words)",
        passages=collect_sql,
    )
    joined_df = lookup_join(
        pack_rows(documents),
        reduce(_merged, ("spans", "passages"), ranges_per_text),
        "key",
    )
    range_cols = (
        f"coalesce({name}, array()) AS {name}" for name in ("spans", "passages")
    )
    return joined_df.selectExpr(
        "row", "binary(coalesce(row.text, '')) AS bytes", *range_cols
    )


def _remove_spans_sql(starts: str, ends: str) -> str:
    """Build SQL that removes the spans given by the ``starts`` and ``ends`` arrays from ``bytes``, as a string."""
    gap_bounds = (
        f"array_prepend({ends}, 0L), array_append({starts}, bigint(length(bytes)))"
    )
    return f"array_join(zip_with({gap_bounds}, (a, b) -> string(substring(bytes, a + 1, b - a))), '')"


def _align_to_utf8_sql(offsets: str, direction: int) -> str:
    """Build SQL that aligns offsets in ``bytes`` to UTF-8 boundaries by skipping up to three continuation bytes."""
    limit = f"p + {3 * direction}"
    is_boundary = (
        f"q = {limit} OR substring(bytes, q + 1, 1) NOT BETWEEN X'80' AND X'BF'"
    )
    return f"transform({offsets}, p -> filter(sequence(p, {limit}), q -> {is_boundary})[0])"


def find_repeats(
    documents: DataFrame,
    min_length: int = MIN_LENGTH,
    min_words: int | None = MIN_WORDS,
    keep_first: bool = False,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_bytes``, and two arrays of maximal repeated byte ranges (``start``, ``end``).

    ``spans`` covers every substring of ``min_length`` UTF-8 bytes that also occurs at another position in any text;
    occurrences may overlap. ``passages`` additionally covers every repeated sequence of ``min_words`` whole words,
    delimited by ASCII whitespace. ``kept`` is the text without the spans, and ``rest`` is the text without the passages.

    By default every occurrence is marked, so duplicate rows all lose their text. With ``keep_first``, the earliest
    occurrence of a substring in the smallest ``doc_id`` is preserved. Null ids sort last, ties between texts with the
    same id are broken by hash, and duplicate rows rank equally. Null, empty and short texts have no ranges.
    ``shard_bytes`` bounds per-task memory and does not affect the result.
    """
    scheme = _initial_sharding_scheme(min_length, min_words)
    spans_df = _with_repeated_spans(
        documents.select("doc_id", "text"), scheme, keep_first, shard_bytes
    )
    kept_sql, rest_sql = (
        f"binary({_remove_spans_sql(f'{name}.start', f'{name}.end')})"
        for name in ("spans", "passages")
    )
    return spans_df.selectExpr(
        "row.doc_id",
        "bigint(length(bytes)) AS n_bytes",
        "spans",
        f"{kept_sql} AS kept",
        "passages",
        f"{rest_sql} AS rest",
    )


def remove_repeats(
    documents: DataFrame,
    min_length: int = MIN_LENGTH,
    min_words: int | None = MIN_WORDS,
    keep_first: bool = True,
) -> DataFrame:
    """Remove the passages found by :func:`find_repeats` from the documents, preserving all columns.

    A character that straddles a passage boundary is also removed. Documents left blank are dropped, and those without
    passages, including null or empty ones, are unchanged. An ``n_chars`` column is updated when the text changes.
    """
    spans_df = _with_repeated_spans(
        documents,
        _initial_sharding_scheme(min_length, min_words),
        keep_first,
        SHARD_BYTES,
    )
    remaining_sql = _remove_spans_sql(
        _align_to_utf8_sql("passages.start", -1), _align_to_utf8_sql("passages.end", 1)
    )
    return unpack_with_text(
        spans_df, expr(f"if(size(passages) > 0, {remaining_sql}, NULL)")
    )
