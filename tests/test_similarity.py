"""Tests for mean-centring ratings for movie similarity, which shuffles each rating a fixed number of times."""

from __future__ import annotations

import pytest

from halfstar.models.components import centre_ratings
from tests.compare import assert_same_table


@pytest.mark.parametrize("around", ["user_id", "movie_id"])
def test_centre_ratings_averages_duplicates_and_drops_only_null_group_keys(
    spark, either_join, around
):
    edge_case_rows = [
        (1, 1, 5.0),
        (1, 1, 5.0),
        (1, 1, 2.0),
        (2, 1, None),
        (2, 2, 3.0),
        (None, 2, 4.0),
        (3, None, 1.0),
    ]
    hot_key_rows = [(1, 10 + i, 1.0 + i % 5) for i in range(40)] + [
        (10 + i, 1, 1.0 + i % 4) for i in range(40)
    ]
    ratings_df = spark.createDataFrame(
        edge_case_rows + hot_key_rows, "user_id bigint, movie_id bigint, rating double"
    )
    pair_means_df = (
        ratings_df.filter(f"{around} IS NOT NULL")
        .groupBy("user_id", "movie_id")
        .agg({"rating": "avg"})
    )
    residual_expr = (
        f"`avg(rating)` - avg(`avg(rating)`) OVER (PARTITION BY {around}) AS residual"
    )
    assert_same_table(
        centre_ratings(ratings_df, around),
        pair_means_df.selectExpr("user_id", "movie_id", residual_expr),
    )
