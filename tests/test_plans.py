"""Tests for the physical plans that Spark generates for the queries."""

from __future__ import annotations

import re

import pytest

from halfstar.queries import exploration, loading, maintenance, predicting, quality


@pytest.fixture
def plan_of(spark, small_folder, capsys):
    def explain(query) -> str:
        query(spark, small_folder).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "query",
    [
        loading.parse_rating_lines,
        exploration.group_shares,
        exploration.top_users,
        exploration.rating_distribution,
        quality.audit_ratings,
        maintenance.latest_rating_per_pair,
        predicting.blended_baseline,
    ],
)
def test_plan_has_no_python_udfs_cross_joins_or_windows(plan_of, query):
    assert not re.search(
        "EvalPython|InPandas|InArrow|Cartesian|NestedLoop|Window", plan_of(query)
    )


def test_top_users_prunes_scan_to_user_id(plan_of):
    assert set(re.findall("ReadSchema: (.*)", plan_of(exploration.top_users))) == {
        "struct<user_id:bigint>"
    }


def test_validity_filter_is_pushed_down(plan_of):
    assert re.search(
        r"PushedFilters: .*IsNotNull\(user_id\).*In\(rating",
        plan_of(maintenance.latest_rating_per_pair),
    )


def test_small_catalog_is_broadcast_without_shuffle(plan_of):
    plan = plan_of(loading.enrich_ratings)
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_large_catalog_uses_salted_join_instead_of_broadcast(plan_of, as_if_large):
    plan = plan_of(loading.enrich_ratings)
    assert re.search(r"hashpartitioning\(movie_id#\w+, _salt", plan)
    # Only the hot-key lookup table, which is bounded in size, is broadcast.
    assert set(re.findall(r"\) BroadcastExchange\nInput \[\d+\]: \[(\w+)#", plan)) == {
        "_cell"
    }
