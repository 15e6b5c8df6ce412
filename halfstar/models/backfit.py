"""Backfitting for the blend model: iteratively refit each bias on the residuals of the other two."""

from __future__ import annotations

from pyspark.sql import DataFrame

from halfstar.functions.ratings import USER_MOVIE_KEY
from halfstar.functions.stats import regularized_mean
from halfstar.models.blend import (
    MOVIE_COLUMNS,
    USER_TOTALS,
    BlendModel,
    movie_residual_sum,
    user_bias,
)
from halfstar.models.means import movie_statistics
from halfstar.models.settings import DEFAULT_MODEL_CONFIG, ModelConfig
from halfstar.operators.entities import aggregate
from halfstar.operators.joins import UserMovieRows, lookup_join, materialize_if_large
from halfstar.sources.scratch import materialize, release

_GENRES_COLUMNS = ["genres", "n_genres", "genres_mean"]


def _run_backfit_iteration(
    ratings: UserMovieRows, state: DataFrame, config: ModelConfig
) -> tuple[DataFrame, DataFrame]:
    """Update movie and user biases from each movie's ``excess``, ``genres_bias`` and summed user biases (``raters``)."""
    movie_bias = regularized_mean(
        "excess - raters - n_movie * genres_bias", "n_movie", config.penalty
    )
    refitted = state.selectExpr("* EXCEPT (raters)", f"{movie_bias} AS movie_bias")
    offset = f"{config.weights.movie_part()} + movie_bias + genres_bias"
    offsets = materialize_if_large(
        refitted.selectExpr("movie_id", f"{offset} AS offset")
    )
    per_user = ratings.per_user(
        offsets, **USER_TOTALS, user_bias=user_bias(config, "offset")
    )
    user_bias_sums = aggregate(
        ratings.join(per_user.drop(*USER_TOTALS)), ["movie_id"], raters="sum(user_bias)"
    )
    return (
        materialize(refitted.drop("genres_bias").join(user_bias_sums, "movie_id")),
        per_user,
    )


def backfit(
    train: DataFrame,
    movies: DataFrame,
    config: ModelConfig = DEFAULT_MODEL_CONFIG,
    cycles: int = 10,
) -> BlendModel:
    """Refit the movie, user and genres biases in turn, each on the residuals of the other two, ``cycles`` times.

    The baseline stays fixed, and one cycle gives the same model as ``blend.fit``. A cycle
    takes two passes over the ratings, because the per-movie sum of user biases is reused by both
    the genres step and the next movie step.
    """
    if cycles < 1:
        raise ValueError(f"at least one cycle is needed, not {cycles}")
    genres_bias = regularized_mean(
        "sum(excess - raters - n_movie * movie_bias)", "n_genres", config.penalty
    )
    with UserMovieRows(train.select(*USER_MOVIE_KEY, "rating")) as ratings:
        initial_columns = (
            f"{movie_residual_sum(config.weights)} AS excess",
            "0D AS raters",
            "0D AS genres_bias",
        )
        state = movie_statistics(ratings, movies).selectExpr("*", *initial_columns)
        intermediates: list[DataFrame] = []
        for _ in range(cycles):
            per_movie, per_user = _run_backfit_iteration(ratings, state, config)
            per_genres = aggregate(per_movie, _GENRES_COLUMNS, genres_bias=genres_bias)
            genres_biases = per_genres.select("genres", "genres_bias")
            state = lookup_join(
                per_movie.drop("movie_bias"), genres_biases, "genres", match_nulls=True
            )
            # The latest user table may still depend on the previous cycle's tables, so release only older ones.
            intermediates += [per_movie, per_user]
            release(*intermediates[:-4])
        users = materialize(per_user.select("user_id", *USER_TOTALS, "user_bias"))
        release(per_user)
    return BlendModel(
        users, per_movie.select(*MOVIE_COLUMNS, "movie_bias"), per_genres, config
    )
