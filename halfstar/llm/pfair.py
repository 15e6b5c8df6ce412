"""Proportionate-fair (Pfair) scheduling on DataFrames (Baruah et al., 1996).

Block ``j`` (zero-based) of a stream with share ``w`` is released at slot ``floor(j / w)`` and is due before
``ceil((j + 1) / w)``. Slots are assigned to released blocks earliest deadline first. This meets every deadline,
so in every prefix of the schedule each stream is less than one block away from its share.

The schedule is computed without iterating over slots. Blocks due by a given time never wait for blocks with later
deadlines, so the slots they occupy follow from prefix sums: they leave a slot free exactly when their cumulative
releases minus the cumulative slots reach a new minimum. Each pass uses this to narrow the *band* (range) of deadlines
that a slot serves, until a single deadline remains. The number of passes is logarithmic in the inverse of the
smallest share and independent of the schedule length.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame

from halfstar.operators.entities import aggregate
from halfstar.operators.ranking import add_row_number_per_group
from halfstar.session import get_shuffle_partitions
from halfstar.sources.scratch import materialize, materialize_result, release

_WEIGHT_DIGITS = 12
_MAX_RADIX = 16
_BUCKETS_PER_TASK = 8


@dataclass(frozen=True)
class StreamShares:
    """A table of ``streams`` whose shares are integer ``parts`` of a ``total``, so that all arithmetic is exact."""

    streams: DataFrame
    total: int
    fewest: int

    @classmethod
    def of(cls, weights: DataFrame) -> StreamShares:
        """Build shares from one row per ``stream``, quantised so that the largest ``weight`` has twelve digits.

        A positive weight is never rounded to 0.
        """
        min_weight, max_weight = weights.selectExpr(
            "zeroifnull(min(weight))", "zeroifnull(max(weight))"
        ).first()
        if not 0 <= min_weight <= max_weight < math.inf:
            raise ValueError("weights must be finite and not negative")
        scale = f"1E{_WEIGHT_DIGITS - math.ceil(math.log10(max_weight or 1))}"
        streams = weights.selectExpr(
            "*",
            f"if(weight > 0, greatest(bigint(round(weight * {scale})), 1), 0) AS parts",
        )
        total_parts, min_parts = (
            streams.filter("parts > 0")
            .selectExpr("sum(parts::decimal(20))", "min(parts)")
            .first()
        )
        return cls(streams, int(total_parts or 1), min_parts or 1)


def repeat_rows(
    df: DataFrame, count_col: str, index_col: str, max_repeats: int
) -> DataFrame:
    """Repeat each row ``count_col`` times, adding a zero-based ``index_col``.

    ``max_repeats`` is the expected upper bound on the count. It sets the size of the chunks in which one row's
    repeats are distributed across tasks.
    """
    chunk_size = math.isqrt(max_repeats) + 1
    chunks = df.filter(f"{count_col} > 0").selectExpr(
        "*", f"explode(sequence(0L, {count_col} - 1, {chunk_size})) AS _first"
    )
    repartitioned = chunks.repartition(
        get_shuffle_partitions(df.sparkSession), *chunks.columns
    )
    return repartitioned.selectExpr(
        *df.columns,
        f"explode(sequence(_first, least(_first + {chunk_size}, {count_col}) - 1)) AS {index_col}",
    )


def block_windows(shares: StreamShares, n_slots: int) -> DataFrame:
    """Return the ``release`` and ``deadline`` of each ``stream``'s every ``block`` released within ``n_slots``."""
    total_sql = f"{shares.total}BD"
    block_counts = shares.streams.selectExpr(
        "stream",
        "parts",
        f"({n_slots}BD * parts + {total_sql} - 1) DIV {total_sql} AS n",
    )
    return repeat_rows(block_counts, "n", "block", n_slots).selectExpr(
        "* EXCEPT (n)",
        f"block * {total_sql} DIV parts AS release",
        f"((block + 1) * {total_sql} + parts - 1) DIV parts AS deadline",
    )


def _assign_deadline_digits(
    slots: DataFrame, releases: DataFrame, radix: int, slots_per_bucket: int
) -> DataFrame:
    """Assign each slot (``band``, ``time``) the lowest ``digit`` among the pending blocks of its band.

    ``releases`` holds the number of blocks ``n`` released per ``band``, ``digit`` and ``time``. Prefix sums are
    computed within time buckets, and each bucket continues from a summary of the preceding buckets.
    """
    cutoffs = range(radix - 1)
    events = slots.selectExpr("band", "time", "0L AS digit", "-1L AS n").unionByName(
        releases
    )
    delta_aggs = {
        f"change{cutoff}": f"sum(if(digit <= {cutoff}, n, 0))" for cutoff in cutoffs
    }
    deltas = aggregate(events, ["band", "time"], is_slot="any(n < 0)", **delta_aggs)
    bucket_window = (
        "PARTITION BY band, bucket ORDER BY time ROWS BETWEEN UNBOUNDED PRECEDING AND"
    )
    prefix_sums = deltas.selectExpr(
        "*", f"time DIV {slots_per_bucket} AS bucket"
    ).selectExpr(
        "band",
        "bucket",
        "time",
        "is_slot",
        *(
            f"sum(change{c}) OVER ({bucket_window} CURRENT ROW) level{c}"
            for c in cutoffs
        ),
    )

    summary_aggs = {f"gain{c}": f"max_by(level{c}, time)" for c in cutoffs} | {
        f"low{c}": f"min(level{c})" for c in cutoffs
    }
    preceding_window = "OVER (PARTITION BY band ORDER BY bucket ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    preceding_minima = (
        aggregate(
            prefix_sums, ["band", "bucket"], has_slots="any(is_slot)", **summary_aggs
        )
        .selectExpr(
            "*",
            *(
                f"zeroifnull(sum(gain{c}) {preceding_window}) AS before{c}"
                for c in cutoffs
            ),
        )
        .selectExpr(
            "*",
            *(
                f"least(0, min(before{c} + low{c}) {preceding_window}) - before{c} AS floor{c}"
                for c in cutoffs
            ),
        )
        .filter("has_slots")
    )
    digit_sql = " + ".join(
        f"int(level{c} < least(floor{c}, min(level{c}) OVER ({bucket_window} 1 PRECEDING)))"
        for c in cutoffs
    )
    return (
        prefix_sums.join(preceding_minima, ["band", "bucket"])
        .selectExpr("*", f"{digit_sql} AS digit")
        .filter("is_slot")
    )


def _assign_slot_deadlines(
    blocks: DataFrame, shares: StreamShares, n_slots: int
) -> DataFrame:
    """Return each slot's ``time`` and the ``deadline`` of the block scheduled in it."""
    spark = blocks.sparkSession
    longest_window = max(-(-shares.total // shares.fewest), 2)
    n_passes = math.ceil(math.log(longest_window, _MAX_RADIX))
    radix = next(
        base for base in range(2, _MAX_RADIX + 2) if base**n_passes >= longest_window
    )
    band_width = radix**n_passes
    slots_per_bucket = (
        n_slots // (_BUCKETS_PER_TASK * get_shuffle_partitions(spark)) + 1
    )

    # The initial bands are wide enough that a slot serves either its own band or the next. The backlog at the
    # start of a band equals the number of blocks that the streams have released ahead of their exact shares.
    banded_blocks = blocks.selectExpr(
        "*",
        f"release DIV {band_width} AS band",
        f"(deadline - 1) DIV {band_width} - band AS digit",
    )
    backlog_sql = f"sum((block + 1) * {shares.total}BD - parts * {band_width}BD * (band + 1)) DIV {shares.total}BD"
    backlog = aggregate(banded_blocks.filter("digit = 1"), ["band"], n=backlog_sql)
    releases = banded_blocks.selectExpr("band", "release AS time", "digit", "1L AS n")
    releases = releases.union(
        backlog.selectExpr("band + 1", f"(band + 1) * {band_width}", "0L", "n")
    )
    slots = spark.range(n_slots).selectExpr(
        f"id DIV {band_width} AS band", "id AS time"
    )
    slots = materialize(
        _assign_deadline_digits(slots, releases, 2, slots_per_bucket).selectExpr(
            "band + digit AS band", "time"
        )
    )
    while band_width > 1:
        band_sql = f"(deadline - 1) DIV {band_width} AS band"
        digit_sql = f"(deadline - 1) DIV {band_width // radix} % {radix} AS digit"
        refined_slots = _assign_deadline_digits(
            slots,
            blocks.selectExpr(band_sql, "release AS time", digit_sql, "1L AS n"),
            radix,
            slots_per_bucket,
        )
        previous_slots = slots
        slots = materialize(
            refined_slots.selectExpr(f"band * {radix} + digit AS band", "time")
        )
        release(previous_slots)
        band_width //= radix
    return slots.selectExpr("time", "band + 1 AS deadline")


def build_schedule(shares: StreamShares, n_slots: int) -> DataFrame:
    """Materialize the schedule: each ``slot`` with its ``stream``, ``block``, ``release`` and ``deadline``.

    Deadline ties are broken by earliest release, then by lowest stream. The result is empty if no stream has a
    positive share.
    """

    def match_blocks_to_slots() -> DataFrame:
        blocks = materialize(block_windows(shares, n_slots))
        block_events = blocks.selectExpr(
            "release AS time", "deadline", "false AS is_slot", "stream", "block"
        )
        slot_events = _assign_slot_deadlines(blocks, shares, n_slots).selectExpr(
            "*", "true", "NULL", "NULL"
        )
        ranked_events = add_row_number_per_group(
            block_events.union(slot_events),
            ["deadline", "is_slot"],
            ["time", "stream"],
            "turn",
        )
        time_aggs = {
            "slot": "max(time) FILTER (WHERE is_slot)",
            "release": "max(time) FILTER (WHERE NOT is_slot)",
        }
        assignments = aggregate(
            ranked_events,
            ["deadline", "turn"],
            stream="max(stream)",
            block="max(block)",
            **time_aggs,
        )
        return assignments.select(
            "slot", "stream", "block", "release", "deadline"
        ).dropna()

    return materialize_result(match_blocks_to_slots)
