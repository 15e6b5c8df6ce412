"""Error diagnostics for the default model on the held-out ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from halfstar.models import evaluation
from halfstar.queries.inputs import (
    fit_default_model,
    read_probe_ratings,
    read_train_probe_and_movies,
)
from halfstar.queries.sql import (
    DEFAULT_ERRORS_CTES,
    MODELS,
    PROBE_CTE,
    RMSE,
    TRAIN_CTE,
    build_fit_ctes,
    build_scored_cte,
)


def _score_probe_ratings(spark: SparkSession, folder: str) -> DataFrame:
    return fit_default_model(spark, folder).score(read_probe_ratings(spark, folder))


def evaluate_model(spark: SparkSession, folder: str) -> DataFrame:
    """Return the overall RMSE with the training, tested and unscorable row counts."""
    return evaluation.evaluate(
        fit_default_model(spark, folder), read_probe_ratings(spark, folder)
    )


EVALUATE_MODEL_SQL = f"""
WITH {DEFAULT_ERRORS_CTES}
SELECT (SELECT count(*) FROM train) AS n_train, count(prediction) AS n_tested, count(*) - n_tested AS n_unseen,
       {RMSE} AS rmse
FROM scored
"""


def error_by_genres(spark: SparkSession, folder: str) -> DataFrame:
    """Return the RMSE and mean signed error for each genres string."""
    return evaluation.error_by_genres(_score_probe_ratings(spark, folder))


ERROR_BY_GENRES_SQL = f"""
WITH {DEFAULT_ERRORS_CTES}
SELECT genres, count(*) AS n_tested, avg(error) AS mean_error, {RMSE} AS rmse FROM tested GROUP BY genres
"""


def error_by_support(spark: SparkSession, folder: str) -> DataFrame:
    """Return the RMSE bucketed by the number of training ratings for the user and the movie."""
    return evaluation.error_by_support(_score_probe_ratings(spark, folder))


ERROR_BY_SUPPORT_SQL = f"""
WITH {DEFAULT_ERRORS_CTES}
SELECT (10 ^ (length(n_user::VARCHAR) - 1))::BIGINT AS user_band,
       (10 ^ (length(n_movie::VARCHAR) - 1))::BIGINT AS movie_band,
       count(*) AS n_tested, {RMSE} AS rmse, sqrt(avg((rating - baseline) ^ 2)) AS baseline_rmse
FROM tested GROUP BY 1, 2
"""


def prediction_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Compare predicted and actual ratings in half-star bins."""
    return evaluation.calibration(_score_probe_ratings(spark, folder))


PREDICTION_CALIBRATION_SQL = f"""
WITH {DEFAULT_ERRORS_CTES}
SELECT floor(prediction * 2) / 2 AS bin_start, count(*) AS n_tested, avg(prediction) AS mean_prediction,
       avg(rating) AS mean_rating, {RMSE} AS rmse
FROM tested GROUP BY 1
"""


def approx_error_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return approximate quartiles and tail quantiles of the absolute error."""
    return evaluation.error_quantiles(_score_probe_ratings(spark, folder))


def bootstrap_rmse_interval(spark: SparkSession, folder: str) -> DataFrame:
    """Return the overall RMSE with its 95% bootstrap confidence interval."""
    return evaluation.bootstrap_interval(_score_probe_ratings(spark, folder))


def paired_model_difference(spark: SparkSession, folder: str) -> DataFrame:
    """Return paired squared-error differences between the four standard models, with standard errors to assess significance."""
    return evaluation.paired_differences(*read_train_probe_and_movies(spark, folder))


PAIRED_MODEL_DIFFERENCE_SQL = f"""
WITH {TRAIN_CTE}, {PROBE_CTE}, numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS row_no FROM probe),
{build_fit_ctes(f"train, {MODELS}")}, {build_scored_cte(f"numbered, {MODELS}")}, differences AS (
    SELECT a.model AS model_a, b.model AS model_b, (a.rating - a.prediction) ^ 2 - (b.rating - b.prediction) ^ 2 AS d
    FROM scored a JOIN scored b USING (row_no)
)
SELECT model_a, model_b, count(d) AS n_tested, avg(d) AS mean_difference, stddev_samp(d) / sqrt(count(d)) AS std_error
FROM (SELECT a.model AS model_a, b.model AS model_b FROM {MODELS} a JOIN {MODELS} b ON a.model < b.model)
LEFT JOIN differences USING (model_a, model_b) GROUP BY ALL
"""


def stepwise_model_rmse(spark: SparkSession, folder: str) -> DataFrame:
    """Return the RMSE of the global mean and after adding movie, user and genres effects, with and without regularization."""
    return evaluation.stepwise_errors(*read_train_probe_and_movies(spark, folder))


_CENTRED = "* REPLACE (rating - (SELECT avg(rating) FROM train) AS rating)"

STEPWISE_MODEL_RMSE_SQL = f"""
WITH {TRAIN_CTE}, {PROBE_CTE}, settings AS (SELECT 0 AS w_genres, 0 AS w_movie, 0 AS w_user, unnest([0, 6.5])::DOUBLE AS lam),
{build_fit_ctes(f"(SELECT {_CENTRED} FROM train), settings", "lam")},
{build_scored_cte(f"(SELECT {_CENTRED} FROM probe), settings", "lam")}
SELECT lam, n_effects::INT AS n_effects,
       sqrt(avg((rating - list_sum([0, movie_bias, user_bias, genres_bias][:n_effects + 1])) ^ 2)) AS rmse
FROM (SELECT * FROM settings, range(4) t(n_effects))
LEFT JOIN (SELECT * FROM scored WHERE prediction IS NOT NULL) USING (lam) GROUP BY 1, 2
"""
