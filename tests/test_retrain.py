"""Tests that retraining avoids redundant scans."""

from __future__ import annotations

import pytest

from halfstar.functions.ratings import USER_MOVIE_KEY
from halfstar.models.blend import BlendModel
from halfstar.models.settings import ModelConfig, BlendWeights
from halfstar.operators.skew import HotKeys, MergedHotKeys
from halfstar.plans import retrain
from halfstar.sources.scratch import materialize
from halfstar.sources.tables import RATING_SCHEMA, create_small_table
from tests.compare import assert_rows, session_settings
from tests.work import measured


def make_constant_model(spark, n_users: int, mean: float) -> BlendModel:
    """Build a model that predicts ``mean`` on movie 1 for every user ID below ``n_users``."""
    users_df = spark.range(0, n_users, 1, 1).selectExpr(
        "id AS user_id", f"{mean}D AS user_mean", "0D AS user_bias"
    )
    movies_df = create_small_table(
        spark,
        [(1, None, 0, 0)],
        "movie_id long, genres string, movie_mean double, movie_bias double",
    )
    schema = "genres string, n_genres long, genres_mean double, genres_bias double"
    genres_df = create_small_table(spark, [(None, n_users, 0, 0)], schema)
    return BlendModel(
        materialize(users_df), movies_df, genres_df, ModelConfig(BlendWeights(0, 0, 1))
    )


def test_compare_versions_scans_each_model_once_and_counts_duplicates(spark):
    models = {
        1: make_constant_model(spark, 10_000, 3.0),
        2: make_constant_model(spark, 20_000, 4.0),
    }
    edge_case_rows = [
        (None, 1, 4.0, 1),
        (1, None, 4.0, 1),
        (1, 1, None, 1),
        (1, 2, 4.0, 1),
    ]
    holdout_df = create_small_table(
        spark,
        [(1, 1, 4.0, 1), (1, 1, 4.0, 1), (15_000, 1, 1.0, None), *edge_case_rows],
        RATING_SCHEMA,
    )
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "10k"}
    ), measured(spark) as metrics:
        comparison_df = retrain.compare_versions(models, holdout_df)
        assert_rows(
            comparison_df, [(1, 10_000, 2, 2, 1.0, False), (2, 20_000, 3, 2, 0.0, True)]
        )
    assert metrics.rows_read < 31_000


def make_user_movie_pairs_df(spark, user_id_expr: str, n_rows: int):
    return materialize(
        spark.range(0, n_rows, 1, 1).selectExpr(
            f"{user_id_expr} AS user_id", "id AS movie_id"
        )
    )


def test_merged_hot_keys_scan_only_new_rows(spark, as_if_large):
    history_df = make_user_movie_pairs_df(spark, "if(id < 50, NULL, id)", 1_000)
    new_df = make_user_movie_pairs_df(spark, "int(if(id < 40, 7, id))", 100)
    merged_df = history_df.union(new_df)
    previous_hot_keys = HotKeys(history_df, "user_id")
    assert previous_hot_keys
    with measured(spark) as metrics:
        hot_keys = MergedHotKeys(merged_df, previous_hot_keys, new_df)
        assert hot_keys.n_rows() == pytest.approx(1_100)
    assert metrics.rows_read == 100
    assert_rows(
        hot_keys.only_hot(merged_df).groupBy("user_id").count(), [(None, 50), (7, 40)]
    )


def test_merged_hot_keys_ignore_duplicates_removed_by_merge(spark, as_if_large):
    duplicates_df = create_small_table(
        spark, [(1, 1, 4.0, 1)] * 50, RATING_SCHEMA
    ).select(*USER_MOVIE_KEY)
    assert not MergedHotKeys(
        duplicates_df.distinct(),
        HotKeys(duplicates_df, "user_id"),
        duplicates_df.limit(0),
    )
