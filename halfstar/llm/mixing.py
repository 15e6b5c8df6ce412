"""Interleave data sources according to target weights.

Each source is put in pseudo-random order and split into blocks, and the mix takes one block per slot of a
:mod:`halfstar.llm.pfair` schedule. In every prefix of the mix, each source is therefore less than one block away
from its target share. The weights and the schedule are DataFrames, so the number of sources is unbounded. Planning
uses only DataFrame operations on narrow rows; the full documents are shuffled once, to join them to their positions.
"""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    count,
    expr,
    from_json,
    greatest,
    inline,
    lit,
    struct,
    xxhash64,
)

from halfstar.llm import pfair
from halfstar.operators.entities import aggregate
from halfstar.operators.joins import lookup_join
from halfstar.operators.ranking import add_row_number_per_group
from halfstar.session import get_shuffle_partitions
from halfstar.sources.scratch import materialize, materialize_and_measure

BLOCK_SIZE = 1
# The prefix distinguishes a null source from an empty string.
_STREAM_SQL = "coalesce('=' || source, '') AS stream"
_ROW_KEY = ["stream", "id", "copy"]


def create_weight_table(
    spark: SparkSession, weights: Mapping[str | None, float]
) -> DataFrame:
    """Create a DataFrame with ``source`` and ``weight`` columns from a mapping."""
    weights_json = json.dumps(
        [{"source": source, "weight": weight} for source, weight in weights.items()]
    )
    records = from_json(
        lit(weights_json), "array<struct<source string, weight double>>"
    )
    return spark.range(1, numPartitions=1).select(inline(records))


def temperature_weights(documents: DataFrame, exponent: float = 0.5) -> DataFrame:
    """Compute each ``source``'s ``weight`` as its row count raised to ``exponent``.

    An exponent of 1 preserves the original proportions, and 0 gives uniform weights.
    """
    return documents.groupBy("source").agg(F.pow(count("*"), exponent).alias("weight"))


def _with_copy_numbers(rows: DataFrame) -> DataFrame:
    """Add a ``copy`` column numbering rows with the same ``stream`` and ``id`` by content hash. Unique rows get 0."""
    duplicate_keys_query = (
        aggregate(rows, ["stream", "id"], n="count(*)").filter("n > 1").drop("n")
    )
    duplicate_keys, metrics = materialize_and_measure(
        duplicate_keys_query, n="count(*)"
    )
    if not metrics["n"]:
        return rows.selectExpr("*", "0L AS copy")
    unique_rows, duplicates = (
        lookup_join(rows, duplicate_keys, ["stream", "id"], how)
        for how in ("left_anti", "left_semi")
    )
    duplicates = duplicates.selectExpr("*", "xxhash64(string(document)) AS content")
    numbered_duplicates = add_row_number_per_group(
        duplicates, ["stream", "id"], ["content"], "copy"
    ).drop("content")
    return unique_rows.selectExpr("*", "0L AS copy").unionByName(numbered_duplicates)


def _compute_stream_offsets(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Compute prefix sums of row sizes per stream, in pseudo-random order and bucketed by hash range.

    Returns each row's offset ``within`` its ``bucket``, and a materialized table of the stream's total size
    ``before`` each bucket.
    """
    n_bits = (8 * get_shuffle_partitions(rows.sparkSession)).bit_length()
    bucket_exprs = (
        "if(copy = 0, id, xxhash64(id, copy)) AS draw",
        f"shiftright(draw, {64 - n_bits}) AS bucket",
    )
    bucketed = rows.selectExpr(*_ROW_KEY, "size", *bucket_exprs)
    bucket_totals = aggregate(
        bucketed, ["stream", "bucket"], filled="sum(size)", largest="max(size)"
    )
    bucket_offset_sql = (
        "sum(filled) OVER (PARTITION BY stream ORDER BY bucket) - filled AS before"
    )
    row_offset_sql = "sum(size) OVER (PARTITION BY stream, bucket ORDER BY draw, id, copy) - size AS within"
    return bucketed.selectExpr(*_ROW_KEY, "bucket", row_offset_sql), materialize(
        bucket_totals.selectExpr("*", bucket_offset_sql)
    )


def _join_documents(
    occurrences: DataFrame, rows: DataFrame, streams: DataFrame
) -> DataFrame:
    """Join each occurrence to its ``document``, salting streams where one document exceeds a task's share of the mix."""
    n_tasks = get_shuffle_partitions(rows.sparkSession)
    salt_counts = streams.selectExpr(
        "stream", f"ceil(target_share * largest / length * {n_tasks}) AS n_salts"
    )
    # Safe to broadcast: the shares sum to 1, so there are fewer skewed streams than tasks.
    salt_counts = broadcast(salt_counts.filter("n_salts > 1"))
    occurrences = occurrences.join(salt_counts, "stream", "left").selectExpr(
        "*", "zeroifnull(epoch % n_salts) AS salt"
    )
    salted_rows = rows.join(salt_counts, "stream", "left").selectExpr(
        "*", "explode(sequence(0L, zeroifnull(n_salts - 1))) AS salt"
    )
    return occurrences.join(
        salted_rows.select(*_ROW_KEY, "salt", "document"), [*_ROW_KEY, "salt"]
    )


def mix(
    documents: DataFrame,
    weights: DataFrame,
    n_blocks: int | None = None,
    block_size: int = BLOCK_SIZE,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Interleave documents into ``n_blocks`` blocks, with each ``source`` in proportion to its ``weight``.

    ``n_blocks`` defaults to the corpus size in blocks. Blocks and weights are measured in documents or, if ``size``
    is given, in its units, such as tokens. A size that is null or below 1 counts as 1, and a document that
    overflows its block continues in the next block of its source.

    Each output row is one occurrence of a ``document`` (a struct of all input columns), with its start
    ``position``, that block's ``slot``, ``release`` and ``deadline``, its ``epoch`` and its source's
    ``target_share``. An exhausted source restarts in a new epoch. A document that is never scheduled, or whose
    source has no weight, appears once with a null position.

    A null ``source`` is treated like any other source. Multiple weights for one source are summed, and weights
    are renormalised over the sources that are present. Duplicate rows, and rows with a duplicate or null
    ``doc_id``, are treated as separate documents. The result does not depend on the partitioning.
    """
    if block_size < 1 or (n_blocks or 0) < 0:
        raise ValueError("block_size must be positive, and n_blocks not negative")
    clamped_size = greatest(lit(size).cast("bigint"), lit(1))
    id_hash = xxhash64(lit(seed), "doc_id")
    rows = documents.select(
        expr(_STREAM_SQL),
        id_hash.alias("id"),
        clamped_size.alias("size"),
        struct("*").alias("document"),
    )
    rows = _with_copy_numbers(rows)
    row_offsets, buckets = _compute_stream_offsets(rows)

    stream_lengths = aggregate(
        buckets, ["stream"], length="sum(filled)", largest="max(largest)"
    )
    stream_weights = stream_lengths.join(
        aggregate(weights, [expr(_STREAM_SQL)], weight="sum(double(weight))"),
        "stream",
        "left",
    )
    stream_weights, corpus_stats = materialize_and_measure(
        stream_weights, length="zeroifnull(sum(length))"
    )
    shares = pfair.StreamShares.of(stream_weights)
    n_slots = -(-corpus_stats["length"] // block_size) if n_blocks is None else n_blocks
    schedule = pfair.build_schedule(shares, n_slots)

    streams = shares.streams.selectExpr(
        "stream", "length", "largest", f"parts / {shares.total}D AS target_share"
    )
    quotas = streams.join(
        aggregate(schedule, ["stream"], quota=f"count(*) * {block_size}"),
        "stream",
        "left",
    )
    planned_rows = row_offsets.join(
        buckets.join(quotas, "stream"), ["stream", "bucket"]
    )
    epoch_exprs = (
        "before + within AS offset",
        "greatest((quota - offset - 1) DIV length + 1, 1) AS n_epochs",
    )
    planned_rows = planned_rows.selectExpr(
        *_ROW_KEY, "length", "target_share", *epoch_exprs
    )
    occurrences = pfair.repeat_rows(
        planned_rows, "n_epochs", "epoch", n_slots * block_size
    )
    occurrences = occurrences.selectExpr(
        "*", "offset + epoch * length AS start", f"start DIV {block_size} AS block"
    )
    return _join_documents(
        occurrences.join(schedule, ["stream", "block"], "left"), rows, streams
    ).selectExpr(
        f"slot * {block_size} + start % {block_size} AS position",
        "slot",
        "release",
        "deadline",
        "if(slot IS NULL, NULL, epoch) AS epoch",
        "target_share",
        "document",
    )
