"""Test the blend model against a hand-computed example, along with the functionality built on it."""

from __future__ import annotations

import random

import pytest

from halfstar.functions.ratings import USER_MOVIE_KEY, RATING_SCALE
from halfstar.models.backfit import backfit
from halfstar.models.blend import BlendModel, fit
from halfstar.models.online import added_totals, model_from_totals, model_totals
from halfstar.models.recommend import rank_movies, recommend
from halfstar.models.settings import EQUAL_WEIGHTS, ModelConfig, BlendWeights
from halfstar.plans.training import train_model
from halfstar.queries import predicting
from halfstar.sources.tables import MOVIE_SCHEMA, create_small_table
from tests.compare import assert_rows, assert_same_table, run_sql
from tests.made_up import RATING_SCHEMA, write_tables

MOVIES = [
    (10, "", "Action|Comedy"),
    (20, "", "Drama"),
    (30, "", "Drama"),
    (40, "", "Comedy"),
]
TRAIN = [
    (1, 10, 5.0),
    (1, 20, 3.0),
    (1, 40, 0.5),
    (2, 10, 4.0),
    (2, 30, 2.0),
    (3, 20, 3.5),
    (3, 30, 1.0),
    (4, 10, 4.5),
]
VALIDATION = [(1, 30, 2.5), (2, 20, 3.0), (3, 10, 4.0)]


@pytest.fixture(scope="module")
def train(spark):
    return create_small_table(spark, TRAIN, RATING_SCHEMA)


@pytest.fixture(scope="module")
def movies(spark):
    return create_small_table(spark, MOVIES, MOVIE_SCHEMA)


@pytest.fixture(scope="module")
def model(train, movies):
    return fit(train, movies)


def collect_column(df, sort_key: str, column: str) -> list:
    return [row[column] for row in df.orderBy(sort_key).collect()]


def test_biases_and_predictions_match_hand_computed_values(spark, model):
    scored = model.score(create_small_table(spark, VALIDATION, RATING_SCHEMA))
    for actual, expected in (
        (
            collect_column(model.movies, "movie_id", "movie_bias"),
            [0.124210526, 0.130588235, -0.151764706, -0.102],
        ),
        (
            collect_column(model.users, "user_id", "user_bias"),
            [0.040626446, -0.023670097, -0.011626298, -0.010561404],
        ),
        (
            collect_column(model.genres, "genres", "genres_bias"),
            [0.084312997, -0.093816859, -0.012509601],
        ),
        (collect_column(scored, "user_id", "baseline"), [2.21375, 2.84625, 3.7125]),
        (
            collect_column(scored, "user_id", "prediction"),
            [2.090102139, 2.940658538, 3.909397226],
        ),
    ):
        assert actual == pytest.approx(expected, abs=1e-9)


def test_training_persists_model_config_and_quarantines_invalid_rows(
    spark, movies, tmp_path
):
    ratings = create_small_table(spark, [*TRAIN, (1, 30, 99.0)], RATING_SCHEMA)
    store = train_model(ratings, movies, tmp_path, ModelConfig(EQUAL_WEIGHTS, 0))
    assert_rows(store.read("invalid_ratings"), [(1, 30, 99.0, "off_scale")])
    new_session = spark.newSession()
    loaded = BlendModel.load(new_session, tmp_path)
    assert loaded.setting == ModelConfig(EQUAL_WEIGHTS, 0)
    predictions = collect_column(
        loaded.predict(create_small_table(new_session, VALIDATION, RATING_SCHEMA)),
        "user_id",
        "prediction",
    )
    assert predictions == pytest.approx(
        [1.662239583, 3.387725694, 4.163634259], abs=1e-9
    )


def test_predict_returns_null_for_unknown_ids_and_preserves_extra_columns(spark, model):
    rows = [(9, 10, "mine"), (1, 99, "mine"), (None, None, "mine")]
    requests = create_small_table(
        spark, rows, "user_id bigint, movie_id bigint, genres string"
    )
    assert_rows(model.predict(requests), [(*row, None, None) for row in rows])


@pytest.mark.parametrize("penalty", [-1, float("nan"), float("inf")])
def test_rejects_invalid_penalty(penalty):
    with pytest.raises(ValueError, match="penalty"):
        ModelConfig(EQUAL_WEIGHTS, penalty)


def test_single_backfit_cycle_matches_standard_fit(train, movies, model, as_if_large):
    assert_same_table(backfit(train, movies, cycles=1).entities(), model.entities())


def test_incremental_update_of_empty_model_matches_full_fit(
    train, movies, model, either_join
):
    totals = model_totals(model)
    empty_totals = totals.limit(0)
    unfitted_totals = totals.selectExpr(
        "* EXCEPT (explained)", "0L AS n_fitted", "0D AS explained"
    )
    updated = model_from_totals(
        empty_totals,
        added_totals(train, movies, unfitted_totals, empty_totals, model.setting),
        model.setting,
    )
    for name in ("users", "movies", "genres"):
        assert_same_table(getattr(updated, name), getattr(model, name))


def test_ranking_treats_scores_within_float_tolerance_as_ties(spark, model):
    # Movies 1 to 3 straddle a multiple of the tolerance; movie 4 scores clearly higher.
    biases = {3: 0.5 + 2e-14, 2: 0.5, 1: 0.5 - 2e-14, 4: 0.5 + 1e-9}
    schema = "movie_id bigint, movie_bias double, movie_mean double, genres string"
    movies = create_small_table(
        spark, [(*movie, 0.0, "Drama") for movie in biases.items()], schema
    )
    genres = model.genres.selectExpr("genres", "genres_mean", "0D AS genres_bias")
    ranked = rank_movies(
        BlendModel(model.users, movies, genres, ModelConfig(BlendWeights(0, 0, 0)))
    )
    assert collect_column(ranked, "rank", "movie_id") == [4, 1, 2, 3]


def test_recommends_remaining_unrated_movies_to_heavy_users(
    spark, tmp_path, either_join
):
    rng = random.Random(1)
    n_rated = {1: 200, 2: 197, 3: 189, 4: 128, 5: 1}
    ratings = [
        (u, m, rng.choice(RATING_SCALE), 1)
        for u, n in n_rated.items()
        for m in rng.sample(range(200), n)
    ]
    folder = write_tables(tmp_path, ratings=ratings)
    recommendations = predicting.recommend_unseen_movies(spark, folder)
    assert_same_table(
        recommendations, run_sql(predicting.RECOMMEND_UNSEEN_MOVIES_SQL, folder)
    )
    assert_rows(
        recommendations.groupBy(USER_MOVIE_KEY[0]).count(),
        [(2, 3), (3, 10), (4, 10), (5, 10)],
    )


def test_returns_ten_recommendations_with_ratings_added_after_training(spark, movies):
    ratings = create_small_table(
        spark,
        [(movie_id, movie_id, RATING_SCALE[movie_id % 10]) for movie_id in range(100)],
        RATING_SCHEMA,
    )
    model = fit(ratings, movies)
    ranking = [
        movie_id
        for movie_id in collect_column(rank_movies(model), "rank", "movie_id")
        if movie_id
    ]
    new_ratings = create_small_table(
        spark, [(0, movie_id, 3.0) for movie_id in ranking[:70]], RATING_SCHEMA
    )
    assert (
        collect_column(
            recommend(model, ratings.union(new_ratings)).filter("user_id = 0"),
            "place",
            "movie_id",
        )
        == ranking[70:80]
    )


def test_point_in_time_baseline_handles_skewed_keys_periods_and_timestamps(
    spark, awkward_folder, as_if_large
):
    actual = predicting.point_in_time_baseline(spark, awkward_folder)
    assert_same_table(
        actual, run_sql(predicting.POINT_IN_TIME_BASELINE_SQL, awkward_folder)
    )
