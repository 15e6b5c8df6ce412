"""Jobs on large tables shuffle the ratings a small, fixed number of times and keep task sizes bounded."""

from __future__ import annotations

from unittest import mock

import numpy as np
import pyarrow as pa
import pytest

from halfstar.models import sweep, tuning
from halfstar.models.backfit import backfit
from halfstar.models.components import principal_components
from halfstar.models.forest import fit_forest
from halfstar.models.means import with_baseline
from halfstar.models.segments import segment_by_preference
from halfstar.models.settings import EQUAL_WEIGHTS
from halfstar.models.trials import Trial
from halfstar.operators.joins import lookup_join_by_block
from halfstar.plans import merge
from halfstar.plans.split import split_ratings
from halfstar.session import TASK_ROWS_CONF
from halfstar.sources.scratch import materialize
from halfstar.sources.store import TableStore
from tests.compare import assert_same_table, session_settings
from tests.work import measured

N_RATINGS = 40_000
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
SMALL_TASKS_CONF = {TASK_ROWS_CONF: "2000"}


@pytest.fixture(scope="module")
def ratings(spark):
    id_exprs = ("id % 400 AS user_id", "(id div 400 + id % 400) % 200 AS movie_id")
    value_exprs = (
        "(1 + pmod(xxhash64(id), 10)) / 2 AS rating",
        "1 + pmod(xxhash64(id, 1), 370000000) AS ts",
    )
    return materialize(
        spark.range(N_RATINGS, numPartitions=1).selectExpr(*id_exprs, *value_exprs)
    )


@pytest.fixture(scope="module")
def movies(spark):
    genres_expr = "concat('A', id % 3, '|B', id % 2) AS genres"
    return materialize(
        spark.range(200, numPartitions=1).selectExpr(
            "id AS movie_id", "string(id) AS title", genres_expr
        )
    )


def test_backfitting_shuffles_ratings_once(spark, ratings, movies):
    with session_settings(spark, NO_BROADCAST_CONF), measured(spark) as metrics:
        model = backfit(ratings, movies, cycles=2)
    assert metrics.shuffled_rows < 1.5 * N_RATINGS
    assert_same_table(model.entities(), backfit(ratings, movies, cycles=2).entities())


def test_pca_iterations_do_not_shuffle_ratings(spark, ratings):
    polarized_ratings = ratings.selectExpr(
        "user_id", "movie_id", "if((user_id + movie_id) % 2 = 0, 5D, 1D) AS rating"
    )
    with session_settings(spark, NO_BROADCAST_CONF), measured(spark) as metrics:
        principal_components(polarized_ratings, n_components=1)
    # One shuffle each to aggregate duplicates, mean-center the matrix entries and partition them into blocks.
    assert metrics.shuffled_rows < 3.75 * N_RATINGS


def test_random_forest_trains_on_all_rows_in_small_partitions(
    spark, ratings, movies, monkeypatch
):
    def get_partition_sizes(_, train_df) -> list[int]:
        return [
            n
            for _, n in train_df.selectExpr("spark_partition_id() AS p")
            .groupBy("p")
            .count()
            .collect()
        ]

    monkeypatch.setattr(
        "pyspark.ml.regression.RandomForestRegressor.fit", get_partition_sizes
    )
    with session_settings(spark, SMALL_TASKS_CONF):
        sizes = fit_forest(ratings, movies).forest
    assert sum(sizes) == N_RATINGS and max(sizes) < 2_500


def test_ratings_are_shuffled_by_user_before_exploding_labels(spark, ratings, movies):
    high_cardinality_ratings = ratings.selectExpr(
        "user_id * 100 + movie_id div 20 AS user_id", "movie_id", "rating"
    )
    multi_label_movies = movies.selectExpr(
        "movie_id", "array_join(sequence(movie_id, movie_id + 19), '|') AS genres"
    )
    with measured(spark) as metrics:
        segment_by_preference(
            high_cardinality_ratings, multi_label_movies, n_segments=1
        )
    assert metrics.shuffled_rows < 1.5 * N_RATINGS


def test_rows_are_sorted_before_joining_wide_table(spark, either_join, ratings, movies):
    wide_lookup = materialize(
        movies.selectExpr("movie_id", "array_repeat(double(movie_id), 100) AS numbers")
    )
    df = ratings.selectExpr("user_id", "movie_id", "int(user_id div 200) AS _block")
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined = lookup_join_by_block(df, wide_lookup, ["movie_id"], 2, ["user_id"])
        plan = joined._jdf.queryExecution().executedPlan().toString()
    assert plan.index("HashJoin") < plan.index("Sort [user_id")
    user_ids = joined.filter("numbers[99] = movie_id").toArrow()["user_id"].to_pylist()
    assert user_ids == sorted(user_ids) and len(user_ids) == N_RATINGS


def test_backtest_sends_tasks_one_value_per_movie_and_year(spark, ratings, movies):
    with session_settings(
        spark,
        NO_BROADCAST_CONF | SMALL_TASKS_CONF | {"spark.sql.shuffle.partitions": "40"},
    ):
        with measured(spark) as metrics:
            assert (
                tuning.backtest_by_year(ratings, movies).filter("rmse > 0").count()
                == 11
            )
    assert metrics.shuffled_bytes < 60 * N_RATINGS


def test_merge_shuffles_stored_ratings_once(spark, ratings, tmp_path):
    store = TableStore(spark, tmp_path)
    merge.init_ratings_table(store, ratings)
    withdrawals = ratings.filter("user_id = 0").selectExpr(
        "movie_id AS event_id", "*", "true AS withdrawn"
    )
    with measured(spark) as metrics:
        merge.merge_rating_delivery(store, "first", withdrawals)
    assert metrics.shuffled_rows < 1.5 * N_RATINGS
    assert merge.read_current_ratings(store).count() == N_RATINGS - 100
    assert (
        len(store.read("ratings").inputFiles())
        == store.properties["ratings/n_partitions"]
    )


def test_cross_validation_block_count_depends_on_data_size(spark, ratings, movies):
    with session_settings(
        spark, NO_BROADCAST_CONF | {"spark.sql.shuffle.partitions": "200"}
    ), measured(spark) as metrics:
        assert (
            tuning.rank_models_by_fold(ratings, movies, penalties=[1.0, 5.0]).count()
            == 20
        )
    # One shuffle to join the user means and one to join the movie statistics.
    assert metrics.shuffled_rows < 2.5 * N_RATINGS


def test_large_joins_use_more_partitions_than_session_default(spark, ratings, movies):
    with session_settings(spark, NO_BROADCAST_CONF | SMALL_TASKS_CONF), measured(
        spark
    ) as metrics:
        blended = with_baseline(ratings, movies, EQUAL_WEIGHTS).toArrow()
    assert metrics.task_rows < N_RATINGS / 8
    assert_same_table(blended, with_baseline(ratings, movies, EQUAL_WEIGHTS))


def test_separate_penalty_sweep_does_not_rescan_rows_per_penalty_pair(monkeypatch):
    rng, n = np.random.default_rng(0), 500
    id_columns = {
        "user_id": np.sort(rng.integers(60, size=n)),
        "genres_id": rng.integers(4, size=n),
    }
    statistics = [[0.0, *row] for row in rng.uniform(1, 5, (n, 5))]
    value_columns = {
        "part": rng.integers(3, size=n),
        "rating": rng.integers(1, 11, n) / 2,
        "statistics": statistics,
    }
    batch = pa.record_batch(id_columns | value_columns | {"_salt": np.zeros(n, int)})
    trials = [Trial([0], [1, 2])]
    grid = sweep.ParamGrid({1: EQUAL_WEIGHTS}, separate=True)

    def compute_squared_errors() -> np.ndarray:
        sums = pa.Table.from_batches(sweep._fit_users(trials, grid, [batch])).sort_by(
            "genres_id"
        )
        return pa.Table.from_batches(
            sweep._fit_genres(trials, grid, sums.to_batches())
        )["squared_error"].to_numpy()

    with mock.patch.object(np, "bincount", wraps=np.bincount) as bincount_spy:
        optimized_errors = compute_squared_errors()
    assert bincount_spy.call_count < 2 * len(grid.penalties)
    monkeypatch.setattr(sweep, "_sum_crossed_fits", sweep._sum_residuals_per_fit)
    np.testing.assert_allclose(optimized_errors, compute_squared_errors(), rtol=1e-12)


def test_split_is_joined_and_written_in_small_tasks(spark, ratings, movies, tmp_path):
    with session_settings(spark, NO_BROADCAST_CONF | SMALL_TASKS_CONF), measured(
        spark
    ) as metrics:
        store = split_ratings(ratings, movies, tmp_path)
    assert metrics.task_rows < N_RATINGS / 6
    assert store.read("train").count() + store.read("validation").count() == N_RATINGS


def increase_user_cardinality(ratings):
    return materialize(
        ratings.selectExpr("user_id * 200 + movie_id AS user_id", "movie_id", "rating")
    )


def test_cross_validation_joins_user_and_movie_stats_in_one_shuffle(
    spark, ratings, movies
):
    with session_settings(spark, NO_BROADCAST_CONF), measured(spark) as metrics:
        rankings = tuning.rank_models_by_fold(
            ratings, movies, penalties=[1.0, 5.0]
        ).toArrow()
    assert metrics.shuffled_rows < 1.5 * N_RATINGS
    assert_same_table(
        rankings, tuning.rank_models_by_fold(ratings, movies, penalties=[1.0, 5.0])
    )


def test_initial_load_and_first_merge_share_one_shuffle(spark, ratings, tmp_path):
    combined_store = TableStore(spark, tmp_path / "together")
    sequential_store = TableStore(spark, tmp_path / "in_turn")
    events = ratings.filter("user_id = 0").selectExpr(
        "movie_id AS event_id", "*", "movie_id % 2 = 0 AS withdrawn"
    )
    with measured(spark) as metrics:
        merge.merge_rating_delivery(combined_store, "first", events, history=ratings)
    assert metrics.shuffled_rows < 1.5 * N_RATINGS
    merge.init_ratings_table(sequential_store, ratings)
    merge.merge_rating_delivery(sequential_store, "first", events)
    assert_same_table(combined_store.read("ratings"), sequential_store.read("ratings"))
    assert (
        len(combined_store.read("ratings").inputFiles())
        == combined_store.properties["ratings/n_partitions"]
    )


def test_splits_are_written_without_buffering_rows(spark, tmp_path):
    df = spark.range(N_RATINGS, numPartitions=1).selectExpr(
        "id", "if(id % 10 = 0, 'validation', 'train') AS side"
    )
    with measured(spark) as metrics, TableStore(spark, tmp_path).commit() as commit:
        splits = commit.replace_by(
            "side",
            ["train", "validation"],
            df.selectExpr("*", "repeat(id, 20) AS title"),
        )
    assert metrics.task_memory < 8 * N_RATINGS
    assert [split.count() for split in splits] == [0.9 * N_RATINGS, 0.1 * N_RATINGS]
