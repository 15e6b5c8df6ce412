"""Tests for top-N ranking with ties, consecutive row numbering and best-row selection."""

from __future__ import annotations

from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import desc

from halfstar.operators.ranking import (
    argmin_per_group,
    flag_best_row,
    add_row_number,
    top_n_with_ties,
    top_n_with_ties_per_group,
)
from halfstar.sources.tables import create_small_table
from tests.compare import assert_rows, session_settings

SCORES = st.lists(
    st.tuples(st.sampled_from(["a", "", None]), st.integers(0, 6)), max_size=30
)


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(rows=SCORES, n=st.integers(1, 4))
@example(rows=[("a", 5), ("a", 4), ("a", 4), ("a", 3)], n=2)
def test_rank_is_one_plus_count_of_higher_scores(spark, rows, n):
    def compute_expected_rows(in_same_group):
        ranked = (
            (
                g,
                s,
                1 + sum(score > s and in_same_group(g, group) for group, score in rows),
            )
            for g, s in rows
        )
        return [row for row in ranked if row[2] <= n]

    df = create_small_table(spark, rows, "g string, score bigint")
    assert_rows(top_n_with_ties(df, "score", n), compute_expected_rows(lambda *_: True))
    assert_rows(
        top_n_with_ties_per_group(df, ["g"], "score", n),
        compute_expected_rows(lambda left, right: left == right),
    )


def test_row_numbers_are_consecutive_across_partitions(spark):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        numbered_df = add_row_number(spark.range(1_000), [desc("id")], "n")
    assert len(numbered_df.inputFiles()) > 1
    assert_rows(numbered_df, [(i, 999 - i) for i in range(1_000)])


def test_argmin_ignores_nulls_and_breaks_ties_by_smallest_key(spark):
    rows = [(1, 0.0, None), (1, 1.0, 2.0), (1, 2.0, 2.0), (2, 3.0, None)]
    df = create_small_table(spark, rows, "model int, lam double, rmse double")
    assert_rows(
        argmin_per_group(df, ["model"], "rmse", ["lam"]),
        [(1, 2.0, 1.0), (2, None, None)],
    )
    assert_rows(
        flag_best_row(df, "rmse", "lam"), [(*row, row[1] == 1.0) for row in rows]
    )
    assert_rows(
        flag_best_row(df.filter("model = 2"), "rmse", "lam"), [(2, 3.0, None, False)]
    )


def test_flag_best_row_compares_metrics_exactly(spark):
    df = create_small_table(
        spark, [(0.0, 0.80000000000004), (0.25, 0.8)], "lam double, rmse double"
    )
    assert_rows(
        flag_best_row(df, "rmse", "lam").drop("rmse"), [(0.0, False), (0.25, True)]
    )
