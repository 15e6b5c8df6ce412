"""Audit the overlap between document filters: removal counts for every ordering, and Shapley value attribution.

The corpus is scanned once and aggregated into a document count per combination of failed filters. The sets of
applied filters form a lattice, where an ordering is a path and applying one more filter is an edge. The documents
an edge removes do not depend on the preceding path, so each edge is computed once and shared by all orderings.
Multiplying the number of paths into an edge by the number of paths out of it gives the number of orderings that
use it. Summing the edges with those weights gives each filter's Shapley value without enumerating the orderings.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from string import ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, count_if, expr, from_json, inline, lit, when
from xxhash import xxh3_128_digest

from halfstar.llm.documents import map_texts
from halfstar.llm.segments import iter_segment_batches
from halfstar.operators.entities import aggregate
from halfstar.operators.joins import lookup_join
from halfstar.sources.scratch import materialize
from halfstar.sources.tables import create_small_table

# Symbols that are common in markup and spam but rare in prose.
_SYMBOLS = b"#$%&*|"
_TEXT_METRICS = (
    "n_words",
    "n_distinct_words",
    "n_characters",
    "n_capitals",
    "n_symbols",
)


@dataclass(frozen=True)
class FilterLattice:
    """Subsets of ``filters`` encoded as bitmasks. In each ``precedence`` pair, the first must run before the second."""

    filters: Sequence[str]
    precedence: Sequence[tuple[str, str]] = ()

    def bit(self, name: str) -> int:
        """Return the bitmask for a single filter."""
        return 1 << self.filters.index(name)

    def following(self, state: int) -> list[str]:
        """Return the unapplied filters whose prerequisites are all in ``state``."""
        blocked = {
            second for first, second in self.precedence if not state & self.bit(first)
        }
        return [
            name
            for name in self.filters
            if not state & self.bit(name) and name not in blocked
        ]

    def orders_through(self) -> dict[tuple[int, str], int]:
        """Count the valid orderings that use each ``(state, next filter)`` edge."""
        edges = [
            (state, name)
            for state in range(1 << len(self.filters))
            for name in self.following(state)
        ]
        paths_to = Counter({0: 1})
        paths_from = Counter({(1 << len(self.filters)) - 1: 1})
        for state, name in edges:
            paths_to[state | self.bit(name)] += paths_to[state]
        for state, name in reversed(edges):
            paths_from[state] += paths_from[state | self.bit(name)]
        if not paths_from[0] or not edges:
            raise ValueError(
                "there must be filters, and an order of them that keeps the precedence"
            )
        return {
            (s, name): paths_to[s] * paths_from[s | self.bit(name)]
            for s, name in edges
            if paths_to[s]
        }

    def orders(self, state: int = 0) -> Iterator[tuple[str, ...]]:
        """Yield every valid ordering of the filters that are not in ``state``."""
        if state.bit_count() == len(self.filters):
            yield ()
        for name in self.following(state):
            yield from ((name, *rest) for rest in self.orders(state | self.bit(name)))


@dataclass(frozen=True)
class FilterAudit:
    """Metrics for a lattice's ``edges``: one row per ``part``, ``state`` and ``filter``, including zero counts.

    Each edge has ``n_orders`` and these document counts: ``kept`` (remaining after it), ``removed`` (dropped by it),
    ``redundant`` (fail its filter but were already dropped), ``unique_fails`` (fail only its filter), and
    ``<name>_lost`` for each tracked category. ``shapley`` is the number of documents the filter removes from the
    ``part``, summed over all orderings.
    """

    lattice: FilterLattice
    edges: DataFrame

    def steps(
        self, orders: Iterable[Sequence[str]] | None = None, separator: str = ""
    ) -> DataFrame:
        """Return edge metrics per ``part``, ``filter_order`` and 1-based ``step`` for valid ``orders`` (default: all)."""
        step_rows = [
            (
                separator.join(order),
                step + 1,
                sum(map(self.lattice.bit, order[:step])),
                name,
            )
            for order in (self.lattice.orders() if orders is None else orders)
            for step, name in enumerate(order)
        ]
        steps_df = create_small_table(
            self.edges.sparkSession,
            step_rows,
            "filter_order string, step int, state int, filter string",
        )
        metric_cols = self.edges.drop("part", "state", "filter", "n_orders").columns
        return lookup_join(self.edges, steps_df, ["state", "filter"], "inner").select(
            "part", "filter_order", "step", *metric_cols
        )

    def shapley_values(self) -> DataFrame:
        """Return ``mean_removed`` across orderings per ``part`` and ``filter``. These sum to the part's removals."""
        return aggregate(
            self.edges, ["part", "filter"], mean_removed="max(shapley) / sum(n_orders)"
        )


def audit_filters(
    df: DataFrame,
    fail_conditions: Mapping[str, Column],
    group_col: Column,
    tracked_categories: Mapping[str, Column] | None = None,
    precedence: Sequence[tuple[str, str]] = (),
) -> FilterAudit:
    """Audit the filters defined by ``fail_conditions`` within each value of ``group_col``, output as ``part``.

    ``tracked_categories`` names categories of rows whose removals are counted separately. Null conditions are
    treated as false, null is a valid group, every row is counted, and empty input produces no groups. The cost per
    group doubles with each filter and grows with the number of distinct failure combinations, not the row count.
    """
    lattice, tracked_categories = (
        FilterLattice(list(fail_conditions), precedence),
        tracked_categories or {},
    )
    edges = [
        {"state": state, "filter": name, "bit": lattice.bit(name), "n_orders": n_orders}
        for (state, name), n_orders in lattice.orders_through().items()
    ]
    failure_mask = sum(
        when(condition, lattice.bit(name)).otherwise(0)
        for name, condition in fail_conditions.items()
    )
    category_counts = (
        count_if(condition).alias(f"n_{name}")
        for name, condition in tracked_categories.items()
    )
    failure_counts = df.groupBy(
        group_col.alias("part"), failure_mask.alias("failed")
    ).agg(count("*").alias("n"), *category_counts)

    edge_array = from_json(
        lit(json.dumps(edges)),
        "array<struct<state int, filter string, bit int, n_orders bigint>>",
    )
    is_removed = "failed & (state | bit) = bit"
    edge_metrics = aggregate(
        failure_counts.select("*", inline(edge_array)),
        ["part", "state", "filter", "n_orders"],
        kept="sum(if(failed & (state | bit) = 0, n, 0))",
        removed=f"sum(if({is_removed}, n, 0))",
        redundant="sum(if(failed & bit != 0 AND failed & state != 0, n, 0))",
        unique_fails="sum(if(failed = bit, n, 0))",
        **{
            f"{name}_lost": f"sum(if({is_removed}, n_{name}, 0))"
            for name in tracked_categories
        },
    )
    return FilterAudit(
        lattice,
        edge_metrics.selectExpr(
            "*", "sum(n_orders * removed) OVER (PARTITION BY part, filter) shapley"
        ),
    )


def _compute_text_metrics(text: bytes) -> tuple[int, ...]:
    n_words, distinct_words = 0, set()
    for (segment,) in iter_segment_batches([text]):
        words = segment.split()
        n_words += len(words)
        distinct_words.update(words)
    char_counts = (
        len(text) - len(text.translate(None, chars))
        for chars in (ascii_uppercase.encode(), _SYMBOLS)
    )
    return (
        n_words,
        len(distinct_words),
        len(text.decode(errors="replace")),
        *char_counts,
    )


def _compute_batch_metrics(texts: list[bytes]) -> dict[str, Sequence]:
    return dict(zip(_TEXT_METRICS, zip(*map(_compute_text_metrics, texts)))) | {
        "digest": list(map(xxh3_128_digest, texts))
    }


def compute_document_metrics(documents: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return ``doc_id``, ``passthrough_cols`` and the text metrics used by common filters for each row.

    The metrics are ``n_words`` (split on ASCII whitespace), ``n_distinct_words``, ``n_characters``, ``n_capitals``
    (A-Z), ``n_symbols`` (``#$%&*|``) and ``is_copy`` (a smaller ``doc_id`` has the same 128-bit text hash).
    Null text is treated as empty. Rows with the same id are not duplicates of each other, and a row with a null id
    is never treated as either an original or a duplicate.
    """
    schema = ", ".join([*(f"{name} bigint" for name in _TEXT_METRICS), "digest binary"])
    metrics_df = materialize(
        map_texts(
            documents, _compute_batch_metrics, schema, "doc_id", *passthrough_cols
        )
    )
    id_ranges = aggregate(
        metrics_df, ["digest"], first_id="min(doc_id)", last_id="max(doc_id)"
    )
    duplicate_digests = materialize(
        id_ranges.filter("first_id < last_id").drop("last_id")
    )
    flagged_df = lookup_join(metrics_df, duplicate_digests, "digest").withColumn(
        "is_copy", expr("(doc_id > first_id) IS TRUE")
    )
    return flagged_df.select("doc_id", *passthrough_cols, *_TEXT_METRICS, "is_copy")
