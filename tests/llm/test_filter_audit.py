"""Tests for the filter audit, checked against a brute-force evaluation of every filter order."""

from __future__ import annotations

import random
from collections import Counter
from itertools import permutations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from halfstar.llm import filter_audit, queries
from halfstar.llm.filter_audit import FilterLattice
from tests.compare import assert_same_table
from tests.llm.corpus import to_multiset, make_edge_case_rows, run_sql, table


def list_valid_orders(
    names: str, precedence: list[tuple[str, str]]
) -> list[tuple[str, ...]]:
    return [
        order
        for order in permutations(names)
        if all(order.index(a) < order.index(b) for a, b in precedence)
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.sampled_from(list(permutations("abcde", 2))), max_size=4))
def test_lattice_path_counts_match_enumerated_orders(precedence):
    lattice = FilterLattice("abcde", precedence)
    orders = list_valid_orders("abcde", precedence)
    assert list(lattice.orders()) == orders
    if orders:
        edges = (
            (sum(map(lattice.bit, order[:step])), name)
            for order in orders
            for step, name in enumerate(order)
        )
        assert lattice.orders_through() == Counter(edges)
    else:
        with pytest.raises(ValueError, match="precedence"):
            lattice.orders_through()


@pytest.mark.parametrize("precedence", [[], [("c", "a")]])
def test_step_counts_match_brute_force(spark, as_if_large, precedence):
    rng = random.Random(3)
    rows = [
        (rng.choice(["x", "x", None]), *rng.choices([True, False, None], k=4))
        for _ in range(200)
    ]
    rows += [("clean", False, False, False, True)]
    expected, shapley = [], Counter()
    for group in ("x", None, "clean"):
        group_rows = [
            ({name for name, fails in zip("abc", row[1:]) if fails}, row[4])
            for row in rows
            if row[0] == group
        ]
        for order in list_valid_orders("abc", precedence):
            remaining = group_rows
            for step, name in enumerate(order, 1):
                removed, remaining = [
                    is_good for failed, is_good in remaining if name in failed
                ], [r for r in remaining if name not in r[0]]
                failing = [failed for failed, _ in group_rows if name in failed]
                counts = (
                    len(remaining),
                    len(removed),
                    len(failing) - len(removed),
                    failing.count({name}),
                    removed.count(True),
                )
                expected.append((group, ">".join(order), step, *counts, name))
                shapley[group, name] += len(removed)

    documents_df = table(
        spark, rows, "filter string, a boolean, b boolean, c boolean, n boolean"
    )
    fail_conditions = {name: col(name) for name in "abc"}
    audit = filter_audit.audit_filters(
        documents_df, fail_conditions, col("filter"), {"good": col("n")}, precedence
    )
    assert to_multiset(audit.steps(separator=">")) == to_multiset(
        (*row, shapley[row[0], name]) for *row, name in expected
    )
    n_removed = sum(any(row[1:4]) for row in rows)
    assert sum(
        row.mean_removed for row in audit.shapley_values().collect()
    ) == pytest.approx(n_removed)


def test_metrics_cover_full_text_and_flag_only_higher_ids_as_duplicates(
    spark, as_if_large
):
    rows = [
        (1, "A a a\x0bÉ #| x"),
        *((100 + i, "same") for i in range(40)),
        (None, "same"),
        *make_edge_case_rows(),
    ]

    def compute_expected_metrics(doc_id: int | None, text: str) -> tuple:
        words = text.encode().split()
        same_text_ids = [
            i for i, other in rows if (other or "") == text and i is not None
        ]
        char_counts = sum("A" <= c <= "Z" for c in text), sum(
            c in "#$%&*|" for c in text
        )
        return (
            doc_id,
            len(words),
            len(set(words)),
            len(text),
            *char_counts,
            doc_id is not None and min(same_text_ids) < doc_id,
        )

    assert to_multiset(
        filter_audit.compute_document_metrics(table(spark, rows))
    ) == to_multiset(compute_expected_metrics(i, text or "") for i, text in rows)


def test_filter_interactions_matches_reference_sql(spark, small_folder):
    expected = run_sql(queries.FILTER_INTERACTIONS_SQL, small_folder)
    assert_same_table(queries.filter_interactions(spark, small_folder), expected)
