"""Model selection queries that tune regularisation penalties and blend weights by holdout RMSE."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from halfstar.functions.ratings import USER_MOVIE_KEY
from halfstar.models import tuning, weights
from halfstar.models.settings import EQUAL_WEIGHTS
from halfstar.operators.ranking import flag_best_row
from halfstar.operators.versions import filter_rating_events
from halfstar.plans import training
from halfstar.plans.report import build_report
from halfstar.queries.exploration import EXPLORE_RATINGS_SQL
from halfstar.queries.inputs import (
    read_ratings_and_movies,
    read_train_and_movies,
    read_train_probe_and_movies,
)
from halfstar.queries.splitting import SPLIT_TRAIN_VALIDATION_SQL
from halfstar.queries.sql import (
    FIRST_MODEL,
    FIRST_MODEL_BY_PENALTY,
    LIVE_CTE,
    MODELS_BY_PENALTY,
    RATING_DATE,
    RMSE,
    TRAIN_CTE,
    build_fit_ctes,
    build_probe_errors_ctes,
    build_scored_cte,
)
from halfstar.sources.scratch import create_scratch_folder
from halfstar.sources.tables import read_table


def _build_curves_sql(param_grid_sql: str) -> str:
    return f"""{build_probe_errors_ctes(param_grid_sql)}, curves AS (
        SELECT * FROM {param_grid_sql}
        LEFT JOIN (SELECT model, lam, {RMSE} AS rmse FROM tested GROUP BY ALL) USING (model, lam)
    )"""


def _build_scored_folds_sql(param_grid_sql: str) -> str:
    return f"""{TRAIN_CTE}, folds AS (
        SELECT *, ((user_id::HUGEINT + movie_id) % 5 + 5) % 5 = fold AS held FROM train, range(5) t(fold), {param_grid_sql}
    ), {build_fit_ctes("folds WHERE NOT held", "fold, model, lam")}, {build_scored_cte("folds WHERE held", "fold, model, lam")}"""


def _build_is_best_sql(tie_breaker: str) -> str:
    return f"rmse IS NOT NULL AND row_number() OVER (ORDER BY rmse, {tie_breaker}) = 1 AS is_best"


def sweep_lambda(spark: SparkSession, folder: str) -> DataFrame:
    """Return the equal-weight model's holdout RMSE at 41 penalty values, flagging the best one."""
    error_curve = tuning.compute_error_curves(
        *read_train_probe_and_movies(spark, folder), {1: EQUAL_WEIGHTS}
    )
    return flag_best_row(error_curve.select("lam", "rmse"), "rmse", "lam")


SWEEP_LAMBDA_SQL = f"WITH {_build_curves_sql(FIRST_MODEL_BY_PENALTY)} SELECT lam, rmse, {_build_is_best_sql('lam')} FROM curves"


def model_error_curves(spark: SparkSession, folder: str) -> DataFrame:
    """Return the holdout RMSE of all four weight sets at all 41 penalty values, for use in the tuning plots."""
    return tuning.compute_error_curves(
        *read_train_probe_and_movies(spark, folder)
    ).select("model", "lam", "rmse")


MODEL_ERROR_CURVES_SQL = (
    f"WITH {_build_curves_sql(MODELS_BY_PENALTY)} SELECT model, lam, rmse FROM curves"
)


def compare_models(spark: SparkSession, folder: str) -> DataFrame:
    """Return the best penalty and holdout RMSE for each of the four weight sets, flagging the best model."""
    output_folder = create_scratch_folder(spark, "comparison")
    return training.compare_models(
        *read_train_probe_and_movies(spark, folder), output_folder
    ).read("results")


COMPARE_MODELS_SQL = f"""
WITH {_build_curves_sql(MODELS_BY_PENALTY)}
SELECT model, w_genres, w_movie, w_user, if(rmse IS NULL, NULL, lam) AS lam, rmse, {_build_is_best_sql("model")}
FROM (SELECT * FROM curves QUALIFY row_number() OVER (PARTITION BY model ORDER BY rmse, lam) = 1)
"""


def tune_then_test(spark: SparkSession, folder: str) -> DataFrame:
    """Select the best model and penalty on the holdout set, then report test RMSE on the later feed ratings."""
    train, probe, movies = read_train_probe_and_movies(spark, folder)
    test_ratings = (
        filter_rating_events(read_table(spark, folder, "rating_feed"))
        .select("event_id", *USER_MOVIE_KEY, "rating")
        .distinct()
    )
    return tuning.tune_and_evaluate(train, probe, test_ratings, movies)


TUNE_THEN_TEST_SQL = f"""
WITH {_build_curves_sql(MODELS_BY_PENALTY)}, {LIVE_CTE},
chosen AS (SELECT * FROM curves WHERE rmse IS NOT NULL ORDER BY rmse, model, lam LIMIT 1),
{build_scored_cte("live, chosen", name="later")}
SELECT min(model) AS model, min(lam) AS lam, min(rmse) AS tune_rmse, (SELECT {RMSE} FROM later) AS test_rmse FROM chosen
"""


def cross_validate_lambda(spark: SparkSession, folder: str) -> DataFrame:
    """Return the equal-weight model's RMSE at 41 penalty values, pooled over five cross-validation folds."""
    return tuning.cross_validate(*read_train_and_movies(spark, folder))


CROSS_VALIDATE_LAMBDA_SQL = f"""
WITH {_build_scored_folds_sql(FIRST_MODEL_BY_PENALTY)}
SELECT lam, coalesce(n_tested, 0) AS n_tested, rmse, {_build_is_best_sql("lam")}
FROM {FIRST_MODEL_BY_PENALTY}
LEFT JOIN (SELECT lam, count(prediction) AS n_tested, {RMSE} AS rmse FROM scored GROUP BY lam) USING (lam)
"""


def compare_models_by_fold(spark: SparkSession, folder: str) -> DataFrame:
    """Tune and rank the four models on each of five folds to show whether the best model depends on the split."""
    return tuning.rank_models_by_fold(*read_train_and_movies(spark, folder))


COMPARE_MODELS_BY_FOLD_SQL = f"""
WITH {_build_scored_folds_sql(MODELS_BY_PENALTY)}, best AS (
    SELECT fold::INT AS fold, model, lam, {RMSE} AS rmse FROM scored WHERE prediction IS NOT NULL
    GROUP BY scored.fold, model, lam QUALIFY row_number() OVER (PARTITION BY scored.fold, model ORDER BY rmse, lam) = 1
)
SELECT *, (row_number() OVER (PARTITION BY fold ORDER BY rmse, model))::INT AS place FROM best
"""


def backtest_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Return each year's RMSE for a model trained on all earlier years."""
    return tuning.backtest_by_year(*read_train_and_movies(spark, folder))


BACKTEST_BY_YEAR_SQL = f"""
WITH {TRAIN_CTE}, dated AS (SELECT *, year({RATING_DATE})::INT AS rated_in FROM train), years AS (
    SELECT * FROM dated, (SELECT DISTINCT rated_in AS test_year FROM dated), {FIRST_MODEL}
), {build_fit_ctes("years WHERE rated_in < test_year", "test_year")}, {build_scored_cte("years WHERE rated_in = test_year", "test_year")}
SELECT test_year, (SELECT count(*) FROM dated WHERE dated.rated_in < test_year) AS n_train,
       count(prediction) AS n_tested, {RMSE} AS rmse
FROM scored GROUP BY test_year
"""


def weight_grid_rmse(spark: SparkSession, folder: str) -> DataFrame:
    """Return the holdout RMSE for all 231 combinations of the three blend weights that sum to 100% in 5% steps."""
    return weights.weight_grid(*read_train_probe_and_movies(spark, folder))


_WEIGHT_GRID = """(
    SELECT g * 1000 + m AS model, g / 100 AS w_genres, m / 100 AS w_movie, (100 - g - m) / 100 AS w_user,
           6.5::DOUBLE AS lam
    FROM range(0, 101, 5) a(g), range(0, 101, 5) b(m) WHERE g + m <= 100
)"""

WEIGHT_GRID_RMSE_SQL = f"""
WITH {_build_curves_sql(_WEIGHT_GRID)}
SELECT (w_genres * 100)::INT AS genres_pct, (w_movie * 100)::INT AS movie_pct, (w_user * 100)::INT AS user_pct, rmse
FROM curves
"""


def search_blend_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Find the non-negative blend weights that sum to 1 and minimise holdout RMSE."""
    return weights.best_weights(*read_train_probe_and_movies(spark, folder))


def tune_separate_lambdas(spark: SparkSession, folder: str) -> DataFrame:
    """Grid search all 68,921 combinations of movie, user and genres penalties and return the best one."""
    return tuning.tune_separate_penalties(*read_train_probe_and_movies(spark, folder))


def build_report_figures(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row of report metrics: the data profile, split sizes and tuned equal-weight model's results."""
    return build_report(
        *read_ratings_and_movies(spark, folder), create_scratch_folder(spark, "report")
    ).read("figures")


BUILD_REPORT_FIGURES_SQL = f"""
WITH sides AS MATERIALIZED ({SPLIT_TRAIN_VALIDATION_SQL}),
{build_fit_ctes(f"sides, {FIRST_MODEL_BY_PENALTY} WHERE side = 'train'")},
{build_scored_cte(f"sides, {FIRST_MODEL_BY_PENALTY} WHERE side = 'validation'")},
best AS (SELECT lam, {RMSE} AS rmse FROM scored GROUP BY lam ORDER BY rmse, lam LIMIT 1)
SELECT *
FROM ({EXPLORE_RATINGS_SQL}),
     (SELECT count(*) FILTER (side = 'train') AS n_train, count(*) - n_train AS n_validation FROM sides),
     (SELECT min(lam) AS lam, min(rmse) AS rmse FROM best)
"""
