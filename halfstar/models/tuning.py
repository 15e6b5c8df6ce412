"""Hyperparameter tuning: select the penalty and the weight set by holdout error."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.ratings import USER_MOVIE_KEY, has_valid_timestamp, rating_date
from halfstar.functions.stats import sql_double
from halfstar.models.settings import (
    DEFAULT_MODEL_CONFIG,
    EQUAL_WEIGHTS,
    PENALTY_GRID,
    WEIGHT_SETS,
    ModelConfig,
    BlendWeights,
)
from halfstar.models.sweep import ParamGrid, evaluate_grid
from halfstar.models.trials import Trial, union_with_part_index
from halfstar.operators.entities import aggregate
from halfstar.operators.ranking import (
    first_n_per_group,
    argmin_per_group,
    flag_best_row,
)
from halfstar.sources.tables import create_small_table

_HOLDOUT_TRIALS = [Trial(train=[0], tests=[1])]


def _compute_pooled_curves(
    parts: DataFrame, movies: DataFrame | None, trials: Sequence[Trial], grid: ParamGrid
) -> DataFrame:
    """Eagerly compute the error pooled over all trials, with one row per ``model`` and ``lam`` in the grid."""
    # Safe to collect: the row count is bounded by the grid size, not the data size.
    results = evaluate_grid(parts, movies, trials, grid).collect()
    errors = {(row.model, row.lam_movie): (row.n_tested, row.rmse) for row in results}
    rows = [
        (model, float(lam), *errors.get((model, lam), (0, None)))
        for model, lam, _ in grid.user_fits()
    ]
    return create_small_table(
        parts.sparkSession, rows, "model int, lam double, n_tested bigint, rmse double"
    )


def compute_error_curves(
    train: DataFrame,
    test: DataFrame,
    movies: DataFrame | None,
    weight_sets: Mapping[int, BlendWeights] = WEIGHT_SETS,
    penalties: Sequence[float] = PENALTY_GRID,
) -> DataFrame:
    """Return ``n_tested`` and ``rmse`` for every ``model`` and ``lam``. The RMSE is null if no row could be scored.

    If the ``movies`` catalog is None, the ratings must have their own ``genres`` column.
    """
    return compute_holdout_curves(
        union_with_part_index(train, test), movies, weight_sets, penalties
    )


def compute_holdout_curves(
    parts: DataFrame,
    movies: DataFrame | None,
    weight_sets: Mapping[int, BlendWeights] = WEIGHT_SETS,
    penalties: Sequence[float] = PENALTY_GRID,
) -> DataFrame:
    """Like :func:`compute_error_curves`, for one table where ``part`` is 0 for training rows and 1 for test rows."""
    return _compute_pooled_curves(
        parts, movies, _HOLDOUT_TRIALS, ParamGrid(weight_sets, penalties)
    )


def select_best_configs(
    curves: DataFrame, weight_sets: Mapping[int, BlendWeights] = WEIGHT_SETS
) -> DataFrame:
    """Return each model's weights, best ``lam`` and ``rmse``, with ``is_best`` flagging the best model.

    Ties are broken by the smaller ``lam`` within a model, and by the smaller ``model`` across models.
    """

    def build_weight_sql(name: str) -> str:
        cases = " ".join(
            f"WHEN {model} THEN {sql_double(getattr(w, name))}"
            for model, w in weight_sets.items()
        )
        return f"CASE model {cases} END AS w_{name}"

    best = flag_best_row(
        argmin_per_group(curves, ["model"], "rmse", ["lam"]), "rmse", "model"
    )
    return best.selectExpr(
        "model",
        *map(build_weight_sql, ("genres", "movie", "user")),
        "lam",
        "rmse",
        "is_best",
    )


def tune_and_evaluate(
    train: DataFrame,
    validation: DataFrame,
    test: DataFrame,
    movies: DataFrame,
    weight_sets: Mapping[int, BlendWeights] = WEIGHT_SETS,
    penalties: Sequence[float] = PENALTY_GRID,
) -> DataFrame:
    """Return one row with the ``model`` and ``lam`` that minimize ``tune_rmse``, and that fit's ``test_rmse``.

    ``tune_rmse`` is optimistically biased because the validation set drives the selection; ``test_rmse`` is not.
    """
    parts = union_with_part_index(train, validation, test)
    trials = [Trial(train=[0], tests=[1, 2])]
    errors = aggregate(
        evaluate_grid(
            parts, movies, trials, ParamGrid(weight_sets, penalties), per_part=True
        ),
        ["model", "lam_movie"],
        tune_rmse="max(rmse) FILTER (WHERE part = 1)",
        test_rmse="max(rmse) FILTER (WHERE part = 2)",
    )
    best = argmin_per_group(
        errors, [], "tune_rmse", ["model", "lam_movie", "test_rmse"]
    )
    return best.selectExpr("model", "lam_movie AS lam", "tune_rmse", "test_rmse")


def tune_separate_penalties(
    train: DataFrame,
    test: DataFrame,
    movies: DataFrame,
    weights: BlendWeights = EQUAL_WEIGHTS,
    penalties: Sequence[float] = PENALTY_GRID,
) -> DataFrame:
    """Return the best ``lam_movie``, ``lam_user``, ``lam_genres`` combination and its ``rmse``; empty if no row is scored."""
    errors = evaluate_grid(
        union_with_part_index(train, test),
        movies,
        _HOLDOUT_TRIALS,
        ParamGrid({1: weights}, penalties, separate=True),
    )
    penalty_cols = ["lam_movie", "lam_user", "lam_genres"]
    return errors.select(*penalty_cols, "rmse").orderBy("rmse", *penalty_cols).limit(1)


def _assign_folds(ratings: DataFrame, n_folds: int) -> tuple[DataFrame, list[Trial]]:
    """Assign folds as ``(user_id + movie_id) mod n_folds``, so duplicate pairs never leak between train and test."""
    # Take each id modulo n_folds first so the sum cannot overflow.
    parts = ratings.selectExpr(
        "*",
        f"int((pmod(user_id, {n_folds}) + pmod(movie_id, {n_folds})) % {n_folds}) AS part",
    )
    return parts, [
        Trial([other for other in range(n_folds) if other != fold], [fold])
        for fold in range(n_folds)
    ]


def cross_validate(
    ratings: DataFrame,
    movies: DataFrame,
    n_folds: int = 5,
    weights: BlendWeights = EQUAL_WEIGHTS,
    penalties: Sequence[float] = PENALTY_GRID,
) -> DataFrame:
    """Return the RMSE pooled over all folds for each ``lam``, with ``is_best`` flagging the lowest."""
    parts, trials = _assign_folds(ratings, n_folds)
    return flag_best_row(
        _compute_pooled_curves(
            parts, movies, trials, ParamGrid({1: weights}, penalties)
        ).drop("model"),
        "rmse",
        "lam",
    )


def rank_models_by_fold(
    ratings: DataFrame,
    movies: DataFrame,
    n_folds: int = 5,
    weight_sets: Mapping[int, BlendWeights] = WEIGHT_SETS,
    penalties: Sequence[float] = PENALTY_GRID,
) -> DataFrame:
    """Return each ``model``'s best ``lam``, ``rmse`` and rank (``place``) within every ``fold`` that has test rows.

    If the ranking varies across folds, a single split is not enough for model selection.
    """
    parts, trials = _assign_folds(ratings, n_folds)
    errors = evaluate_grid(
        parts, movies, trials, ParamGrid(weight_sets, penalties), per_part=True
    )
    curves = errors.selectExpr("part AS fold", "model", "lam_movie AS lam", "rmse")
    best = argmin_per_group(curves, ["fold", "model"], "rmse", ["lam"]).select(
        *curves.columns
    )
    return first_n_per_group(best, ["fold"], ["rmse", "model"], len(weight_sets))


def backtest_by_year(
    ratings: DataFrame, movies: DataFrame, config: ModelConfig = DEFAULT_MODEL_CONFIG
) -> DataFrame:
    """Return the RMSE for each UTC year with ratings, using a model trained only on earlier years."""
    ratings_with_year = ratings.filter(has_valid_timestamp()).select(
        *USER_MOVIE_KEY, "rating", F.year(rating_date()).alias("part")
    )
    # Safe to collect: valid timestamps span only 130 years.
    counts_by_year = dict(sorted(ratings_with_year.groupBy("part").count().collect()))
    years, errors = list(counts_by_year), {}
    if trials := [Trial(years[:i], [year]) for i, year in enumerate(years) if i]:
        results = evaluate_grid(
            ratings_with_year,
            movies,
            trials,
            ParamGrid({1: config.weights}, [config.penalty]),
            per_part=True,
        ).collect()
        errors = {row.part: (row.n_tested, row.rmse) for row in results}
    train_sizes = accumulate(counts_by_year.values(), initial=0)
    rows = [
        (year, n_train, *errors.get(year, (0, None)))
        for year, n_train in zip(years, train_sizes)
    ]
    return create_small_table(
        ratings.sparkSession,
        rows,
        "test_year int, n_train bigint, n_tested bigint, rmse double",
    )
