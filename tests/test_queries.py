"""Tests that compare each built-in query with the reference SQL defined in its module."""

from __future__ import annotations

import inspect

import pytest

from halfstar.queries.catalog import get_all_queries
from tests.compare import assert_same_table, run_sql, session_settings

QUERIES = get_all_queries()
_OPTIONAL_SQL_BY_QUERY = {
    name: getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None)
    for name, query in QUERIES.items()
}
SQL_BY_QUERY = {name: sql for name, sql in _OPTIONAL_SQL_BY_QUERY.items() if sql}

# The salted-join and empty-table tests always run for one query per family; the rest are opt-in (`exhaustive` marker).
REPRESENTATIVE_QUERIES = {
    "enrich_ratings",
    "best_movies_per_genres",
    "audit_ratings",
    "split_train_validation",
    "regroup_genres_means",
    "predict_ratings",
    "compare_models",
    "error_by_genres",
    "stream_enrich_ratings",
}


def mark_exhaustive_queries(names) -> list:
    return [
        (
            name
            if name in REPRESENTATIVE_QUERIES
            else pytest.param(name, marks=pytest.mark.exhaustive)
        )
        for name in names
    ]


def assert_query_matches_sql(spark, name: str, folder: str) -> None:
    assert_same_table(QUERIES[name](spark, folder), run_sql(SQL_BY_QUERY[name], folder))


@pytest.mark.parametrize("name", SQL_BY_QUERY)
def test_query_matches_sql_on_edge_case_tables(spark, awkward_folder, name):
    assert_query_matches_sql(spark, name, awkward_folder)


@pytest.mark.parametrize(
    "name",
    ["explore_ratings", "split_train_validation", "evaluate_model", "compare_models"],
)
def test_main_analysis_matches_sql_on_sample_tables(spark, small_folder, name):
    assert_query_matches_sql(spark, name, small_folder)


@pytest.mark.exhaustive
@pytest.mark.parametrize("name", SQL_BY_QUERY)
def test_query_matches_sql_on_sample_tables(spark, medium_folder, name):
    assert_query_matches_sql(spark, name, medium_folder)


@pytest.mark.parametrize("name", mark_exhaustive_queries(SQL_BY_QUERY))
def test_query_matches_sql_with_salted_joins_and_ansi_disabled(
    spark, awkward_folder, as_if_large, name
):
    with session_settings(spark, {"spark.sql.ansi.enabled": "false"}):
        assert_query_matches_sql(spark, name, awkward_folder)


@pytest.mark.parametrize("name", mark_exhaustive_queries(QUERIES))
def test_query_handles_empty_tables(spark, empty_folder, name):
    if name in SQL_BY_QUERY:
        assert_query_matches_sql(spark, name, empty_folder)
    else:
        expected_row_counts = {
            "approx_distinct_counts": 4,
            "approx_error_quantiles": 5,
            "bootstrap_rmse_interval": 1,
        }
        assert len(
            QUERIES[name](spark, empty_folder).collect()
        ) == expected_row_counts.get(name, 0)
