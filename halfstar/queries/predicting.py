"""Queries that fit the blend model and generate predictions and recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from halfstar.functions.ratings import USER_MOVIE_KEY
from halfstar.models.backfit import backfit
from halfstar.models.blend import BlendModel
from halfstar.models.list_quality import compare_with_popularity_baseline
from halfstar.models.means import (
    MEAN_COLUMNS,
    with_baseline,
    with_point_in_time_baseline,
)
from halfstar.models.settings import EQUAL_WEIGHTS, WEIGHT_SETS
from halfstar.operators.entities import ENTITY_KEY
from halfstar.plans import training
from halfstar.queries.inputs import (
    fit_default_model,
    read_probe_ratings,
    read_ratings_and_movies,
    fit_and_save_default_model,
    read_train_and_movies,
    read_train_ratings,
)
from halfstar.queries.sql import (
    DEFAULT_ERRORS_CTES,
    DEFAULT_FIT_CTES,
    IS_PLAUSIBLE_TIME,
    PROBE_CTE,
    SCORED_REQUESTS_CTE,
    TRAIN_CTE,
)
from halfstar.sources.scratch import create_scratch_folder
from halfstar.sources.tables import read_table


def blended_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Return each valid rating with its genres, movie and user means and their blend using weight set 2."""
    return with_baseline(*read_train_and_movies(spark, folder), WEIGHT_SETS[2])


BLENDED_BASELINE_SQL = f"""
WITH {TRAIN_CTE}
SELECT user_id, movie_id, rating, ts, avg(rating) OVER (PARTITION BY genres) AS genres_mean,
       avg(rating) OVER (PARTITION BY movie_id) AS movie_mean, avg(rating) OVER (PARTITION BY user_id) AS user_mean,
       0.25 * genres_mean + 0.35 * movie_mean + 0.40 * user_mean AS baseline
FROM train
"""


def point_in_time_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Return each valid rating that has a plausible timestamp, with a baseline computed from earlier ratings only."""
    return with_point_in_time_baseline(
        *read_train_and_movies(spark, folder), EQUAL_WEIGHTS
    )


_EARLIER = "ORDER BY ts RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"

POINT_IN_TIME_BASELINE_SQL = f"""
WITH {TRAIN_CTE}
SELECT user_id, movie_id, rating, ts, avg(rating) OVER (PARTITION BY genres {_EARLIER}) AS genres_mean,
       avg(rating) OVER (PARTITION BY movie_id {_EARLIER}) AS movie_mean,
       avg(rating) OVER (PARTITION BY user_id {_EARLIER}) AS user_mean,
       0.33 * (genres_mean + movie_mean + user_mean) AS baseline
FROM train WHERE {IS_PLAUSIBLE_TIME}
"""


def fit_rating_model(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and save the model, and return the count, mean and regularised bias per user, movie and genres string."""
    store = training.train_model(
        *read_ratings_and_movies(spark, folder), create_scratch_folder(spark, "model")
    )
    return BlendModel.read_from(store).entities()


FIT_RATING_MODEL_SQL = f"""
WITH {DEFAULT_FIT_CTES}
SELECT 'user' AS entity, user_id AS entity_id, NULL::VARCHAR AS genres, n_user AS n_ratings, user_mean AS mean_rating,
       user_bias AS bias
FROM by_user
UNION ALL SELECT 'movie', movie_id, NULL, n_movie, movie_mean, movie_bias FROM by_movie
UNION ALL SELECT 'genres', NULL, genres, n_genres, genres_mean, genres_bias FROM by_genres
"""


def predict_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the saved model's baseline and prediction for each request, or nulls for an unknown user or movie."""
    requests = read_table(spark, folder, "score_requests")
    model_folder = fit_and_save_default_model(spark, folder)
    return training.score_requests(
        requests, model_folder, create_scratch_folder(spark, "predictions")
    ).read("predictions")


PREDICT_RATINGS_SQL = f"""
WITH {DEFAULT_FIT_CTES}, {SCORED_REQUESTS_CTE} SELECT request_id, user_id, movie_id, baseline, prediction FROM scored
"""


def predict_with_fallback(spark: SparkSession, folder: str) -> DataFrame:
    """Predict a rating for every request, falling back to the global mean for entities not seen in training."""
    requests = read_table(spark, folder, "score_requests")
    movies = read_table(spark, folder, "movies")
    return (
        fit_default_model(spark, folder)
        .predict_with_fallback(requests, movies)
        .drop(*USER_MOVIE_KEY)
    )


PREDICT_WITH_FALLBACK_SQL = f"""
WITH {DEFAULT_FIT_CTES}, {SCORED_REQUESTS_CTE}
SELECT request_id, n_user IS NOT NULL AS user_known, n_movie IS NOT NULL AS movie_known,
       0.33 * (coalesce(genres_mean, overall) + coalesce(movie_mean, overall) + coalesce(user_mean, overall))
       + coalesce(movie_bias, 0) + coalesce(user_bias, 0) + coalesce(genres_bias, 0) AS prediction
FROM scored, (SELECT avg(rating) AS overall FROM train)
"""


def explain_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Return each scorable holdout rating with the three means and three biases that make up its prediction."""
    term_columns = [*MEAN_COLUMNS, "baseline", "movie_bias", "user_bias", "genres_bias"]
    return (
        fit_default_model(spark, folder)
        .score(read_probe_ratings(spark, folder))
        .select(*USER_MOVIE_KEY, "rating", *term_columns, "prediction")
    )


EXPLAIN_PREDICTIONS_SQL = f"""
WITH {DEFAULT_ERRORS_CTES}
SELECT user_id, movie_id, rating, genres_mean, movie_mean, user_mean, baseline, movie_bias, user_bias, genres_bias,
       prediction
FROM tested
"""


def recommend_unseen_movies(spark: SparkSession, folder: str) -> DataFrame:
    """Return each user's top ten movies by predicted rating, excluding movies they have already rated."""
    model = fit_default_model(spark, folder)
    ratings = read_table(spark, folder, "ratings")
    return training.recommend_movies(
        model, ratings, create_scratch_folder(spark, "recommendations")
    ).read("recommendations")


RECOMMEND_UNSEEN_MOVIES_SQL = f"""
WITH {DEFAULT_FIT_CTES}, candidates AS (
    SELECT user_id, movie_id, 0.33 * (genres_mean + movie_mean) + movie_bias + genres_bias AS movie_part,
           movie_part + 0.33 * user_mean + user_bias AS prediction
    FROM by_movie LEFT JOIN movies m USING (movie_id)
    JOIN by_genres g ON m.genres IS NOT DISTINCT FROM g.genres, by_user
)
SELECT user_id, (row_number() OVER (PARTITION BY user_id ORDER BY round(movie_part, 11) DESC, movie_id))::INT AS place,
       movie_id, prediction
FROM candidates ANTI JOIN train USING (user_id, movie_id) QUALIFY place <= 10
"""


def evaluate_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the model with a popularity baseline by precision, recall and NDCG at 10 on the holdout set."""
    return compare_with_popularity_baseline(
        fit_default_model(spark, folder),
        read_train_ratings(spark, folder),
        read_probe_ratings(spark, folder),
    )


EVALUATE_RECOMMENDATIONS_SQL = f"""
WITH {TRAIN_CTE}, {PROBE_CTE}, likes AS (
    SELECT DISTINCT user_id, movie_id, 1 AS hit FROM probe ANTI JOIN train USING (user_id, movie_id)
    WHERE rating >= 4 AND user_id IN (SELECT user_id FROM train) AND movie_id IN (SELECT movie_id FROM train)
), judged AS (
    SELECT user_id, count(*) AS n_likes FROM likes GROUP BY user_id
), lists AS (
    SELECT 'model' AS method, user_id, movie_id, place FROM ({RECOMMEND_UNSEEN_MOVIES_SQL})
    UNION ALL SELECT 'popular', user_id, movie_id, row_number() OVER (PARTITION BY user_id ORDER BY n DESC, movie_id) p
    FROM (FROM judged, (SELECT movie_id, count(*) AS n FROM train GROUP BY movie_id))
    ANTI JOIN train USING (user_id, movie_id) QUALIFY p <= 10
), users AS (
    SELECT method, user_id, n_likes, list(movie_id) AS listed, count(hit) AS n_hits,
           coalesce(sum(hit / log2(place + 1)), 0) AS gain
    FROM lists JOIN judged USING (user_id) LEFT JOIN likes USING (user_id, movie_id) GROUP BY ALL
)
SELECT method, count(user_id) AS n_users, coalesce(len(list_distinct(flatten(list(listed)))), 0) AS n_movies,
       avg(n_hits / 10) AS mean_precision, avg(n_hits / n_likes) AS mean_recall,
       avg(gain / list_sum([1 / log2(p + 2) FOR p IN range(least(n_likes, 10))])) AS mean_ndcg
FROM (VALUES ('model'), ('popular')) t(method) LEFT JOIN users USING (method) GROUP BY method
"""


def backfit_biases(spark: SparkSession, folder: str) -> DataFrame:
    """Return the movie, user and genres biases after ten iterations of refitting each to its partial residuals."""
    return (
        backfit(*read_train_and_movies(spark, folder))
        .entities()
        .select(*ENTITY_KEY, "bias")
    )


_BACKFIT_STEPS = ", ".join(
    f"""step_{step + 1} AS MATERIALIZED (
        SELECT * REPLACE (sum(excess - movie_bias - user_bias - genres_bias + {effect}_bias) OVER (PARTITION BY {key})
                          / (count(*) OVER (PARTITION BY {key}) + 6.5) AS {effect}_bias)
        FROM step_{step}
    )"""
    for step, (effect, key) in enumerate(
        [("movie", "movie_id"), ("user", "user_id"), ("genres", "genres")] * 10
    )
)

BACKFIT_BIASES_SQL = f"""
WITH {DEFAULT_FIT_CTES}, step_0 AS (
    SELECT user_id, movie_id, genres, excess, 0 AS movie_bias, 0 AS user_bias, 0 AS genres_bias FROM with_means
), {_BACKFIT_STEPS}
SELECT 'user' AS entity, user_id AS entity_id, NULL::VARCHAR AS genres, min(user_bias) AS bias
FROM step_30 GROUP BY user_id
UNION ALL SELECT 'movie', movie_id, NULL, min(movie_bias) FROM step_30 GROUP BY movie_id
UNION ALL SELECT 'genres', NULL, genres, min(genres_bias) FROM step_30 GROUP BY genres
"""
