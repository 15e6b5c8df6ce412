"""Exact, seeded, stratified holdout sampling that is reproducible across engines.

Each rating is hashed to an MD5 digest, and the rows with the smallest digests in each
rating quartile are held out. Sorting a quartile would put a quarter of the table in
one task. Instead, the cutoff digest is found by counting rows per digest range,
usually in one pass, and each row is then compared with the cutoff, which avoids
shuffling the ratings.
"""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    concat_ws,
    explode,
    expr,
    lit,
    md5,
    when,
)

from halfstar.operators.entities import aggregate
from halfstar.session import get_shuffle_partitions
from halfstar.sources.scratch import materialize

_DIGEST_LENGTH = 32
_N_DIGESTS = 16**_DIGEST_LENGTH
_BUCKETS_PER_STEP = 16**4
_COPIES_PER_TASK = 100_000


def compute_quartile_breaks(counts: Mapping[float, int]) -> list[float]:
    """Return the minimum, interpolated quartiles and maximum of a histogram, sorted and deduplicated."""
    values = sorted(counts)
    cumulative_counts = list(accumulate(counts[value] for value in values))

    def interpolate_quartile(quartile: int) -> float:
        position, remainder = divmod((cumulative_counts[-1] - 1) * quartile, 4)
        lower, upper = (
            values[bisect_right(cumulative_counts, rank)]
            for rank in (position, position + bool(remainder))
        )
        return lower + (upper - lower) * remainder / 4

    return (
        sorted({interpolate_quartile(quartile) for quartile in range(5)})
        if values
        else []
    )


def hash_row(seed: int) -> Column:
    """Return the MD5 of ``seed|user_id|movie_id|rating * 2|ts``. Only integers are hashed, as all engines format them alike."""
    return md5(
        concat_ws(
            "|",
            lit(seed),
            "user_id",
            "movie_id",
            (col("rating") * 2).cast("long"),
            "ts",
        )
    )


def _format_digest(digest: int) -> str:
    return f"{digest:0{_DIGEST_LENGTH}x}"


@dataclass(frozen=True)
class _DigestCutoff:
    """The digest range that contains a stratum's sampling cutoff.

    The sample includes all digests below ``first``, plus ``n_wanted`` of the ``n_rows`` rows from ``first`` to ``last``.
    """

    first: int
    last: int
    n_wanted: int
    n_rows: int
    n_stratum: int

    @property
    def is_open(self) -> bool:
        return self.n_wanted < self.n_rows and self.first < self.last

    def _focus(self) -> tuple[int, int, int]:
        """Return the next digest range to bucket finely, and the number of trailing hex digits to truncate.

        Digests are uniformly distributed, so the first pass only searches within six standard deviations
        of the expected cutoff. Heavily duplicated rows can push the cutoff outside that range.
        """
        low, high = self.first, self.last
        if high - low + 1 == _N_DIGESTS:
            margin = 3 * math.isqrt(self.n_rows) + 3
            low = max(low, _N_DIGESTS * (self.n_wanted - margin) // self.n_rows)
            high = min(high, _N_DIGESTS * (self.n_wanted + margin) // self.n_rows)
        n_expected = min(self.n_rows, self.n_stratum * (high - low) // _N_DIGESTS)
        n_truncated = 0
        while min(n_expected, (high - low) // 16**n_truncated) > _BUCKETS_PER_STEP:
            n_truncated += 1
        return low, high, n_truncated

    def bucket(self) -> Column:
        """Return the lower bound of each row's digest bucket, or null outside the cutoff range.

        Digests below and above the :meth:`_focus` range form one bucket each.
        """
        low, high, n_truncated = self._focus()
        truncated_sql = f"rpad(left(_digest, {_DIGEST_LENGTH - n_truncated}), {_DIGEST_LENGTH}, '0')"
        return expr(
            f"""CASE WHEN _digest < '{_format_digest(self.first)}' OR _digest > '{_format_digest(self.last)}' THEN NULL
                     WHEN _digest < '{_format_digest(low)}' THEN '{_format_digest(self.first)}'
                     WHEN _digest > '{_format_digest(high)}' THEN '{_format_digest(high + 1)}'
                     ELSE greatest({truncated_sql}, '{_format_digest(low)}') END"""
        )

    def narrowed(self, bucket_counts: Mapping[str, int]) -> _DigestCutoff:
        """Return the cutoff narrowed to the bucket in which the cumulative row count reaches ``n_wanted``."""
        starts = sorted(bucket_counts)
        offsets = list(
            accumulate((bucket_counts[start] for start in starts), initial=0)
        )
        index = bisect_left(offsets, self.n_wanted) - 1
        first, (low, high, n_truncated) = int(starts[index], 16), self._focus()
        last = (
            low - 1
            if first < low
            else self.last if first > high else min(first | (16**n_truncated - 1), high)
        )
        return _DigestCutoff(
            first,
            last,
            self.n_wanted - offsets[index],
            bucket_counts[starts[index]],
            self.n_stratum,
        )


def _build_case_expr(column: str, values: Mapping) -> Column:
    """Build a CASE expression that looks up ``column`` in a small mapping of numbers or hex strings; null if unmatched."""
    branches = " ".join(f"WHEN {key!r} THEN {value!r}" for key, value in values.items())
    return expr(f"CASE {column} {branches} END" if values else "NULL")


def _find_cutoffs(
    rows: DataFrame, cutoffs: dict[int, _DigestCutoff]
) -> dict[int, _DigestCutoff]:
    """Narrow each stratum's cutoff until it falls between two digests or within the duplicates of one digest."""
    while unresolved := {
        stratum: cutoff for stratum, cutoff in cutoffs.items() if cutoff.is_open
    }:
        bucket = coalesce(
            *(
                when(expr(f"stratum = {s}"), cutoff.bucket())
                for s, cutoff in unresolved.items()
            )
        )
        counts = (
            rows.groupBy("stratum", bucket.alias("start"))
            .count()
            .toArrow()
            .drop_null()
            .to_pylist()
        )
        cutoffs = cutoffs | {
            stratum: cutoff.narrowed(
                {
                    row["start"]: row["count"]
                    for row in counts
                    if row["stratum"] == stratum
                }
            )
            for stratum, cutoff in unresolved.items()
        }
    return cutoffs


def _split_duplicates(
    copies: DataFrame, n_holdout: Column, tie_order: Sequence[str]
) -> DataFrame:
    """Flag ``n_holdout`` of the rows that share a digest as ``held``.

    Duplicates are aggregated to counts and regenerated in chunks, so they are never shuffled to a single task.
    """
    digest_window = Window.partitionBy("_digest").orderBy(
        *map(asc_nulls_last, [*tie_order, *copies.columns])
    )
    duplicate_counts = materialize(aggregate(copies, copies.columns, _n="count(*)"))
    ranges = duplicate_counts.withColumn("_end", F.sum("_n").over(digest_window))
    chunks = ranges.withColumn(
        "_start", explode(expr(f"sequence(_end - _n + 1, _end, {_COPIES_PER_TASK})"))
    )
    repartitioned = chunks.repartition(
        get_shuffle_partitions(copies.sparkSession), "_digest", "_start"
    )
    row_numbers = expr(
        f"sequence(_start, least(_start + {_COPIES_PER_TASK - 1}, _end))"
    )
    numbered = repartitioned.select(
        *copies.columns, explode(row_numbers).alias("_number")
    )
    return numbered.select(*copies.columns, (col("_number") <= n_holdout).alias("held"))


def stratified_holdout(
    ratings: DataFrame,
    fraction: float = 0.1,
    seed: int = 1,
    tie_order: Sequence[str] = (),
    counts: Mapping[float, int] | None = None,
) -> DataFrame:
    """Add ``stratum`` and ``held`` to valid ratings, holding out ``ceil(fraction * n)`` of each stratum's rows.

    Strata are the right-closed intervals from :func:`compute_quartile_breaks`, numbered from 1;
    the first also includes the minimum. Ties on the digest are broken by the ``tie_order`` columns,
    then by all columns. Passing precomputed ``counts`` of the observed rating values saves one pass.
    """
    if not 0 < fraction <= 1:
        raise ValueError(f"fraction must be above 0 and at most 1, not {fraction}")
    if counts is None:
        # Safe to collect: valid ratings have at most ten distinct values.
        counts = dict(ratings.groupBy("rating").count().collect())
    breaks = compute_quartile_breaks(counts)
    strata = {value: max(1, bisect_left(breaks, value)) for value in sorted(counts)}
    stratum_sizes = {
        s: sum(n for value, n in counts.items() if strata[value] == s)
        for s in set(strata.values())
    }
    hashed = ratings.withColumns(
        {
            "stratum": _build_case_expr("rating", strata).cast("int"),
            "_digest": hash_row(seed),
        }
    )
    exact_fraction = Fraction(str(fraction))
    cutoffs = _find_cutoffs(
        hashed,
        {
            s: _DigestCutoff(0, _N_DIGESTS - 1, math.ceil(exact_fraction * n), n, n)
            for s, n in stratum_sizes.items()
        },
    )

    cutoff_digest = _build_case_expr(
        "stratum",
        {stratum: _format_digest(cutoff.last) for stratum, cutoff in cutoffs.items()},
    )
    flagged = hashed.withColumn("held", col("_digest") <= cutoff_digest)
    if tie_quotas := {
        _format_digest(cutoff.last): cutoff.n_wanted
        for cutoff in cutoffs.values()
        if cutoff.n_wanted < cutoff.n_rows
    }:
        is_tied = col("_digest").isin(list(tie_quotas))
        flagged_ties = _split_duplicates(
            hashed.filter(is_tied), _build_case_expr("_digest", tie_quotas), tie_order
        )
        flagged = flagged.filter(~is_tied).unionByName(flagged_ties)
    return flagged.drop("_digest")
