"""Mean ratings per user, movie and genres string. These are independent of the weights and the penalty."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from halfstar.functions.ratings import RATING_COLUMNS, has_valid_timestamp
from halfstar.models.settings import BlendWeights
from halfstar.operators.entities import aggregate, with_genres
from halfstar.operators.joins import (
    UserMovieRows,
    lookup_join,
    materialize_if_large,
    join_catalog,
)
from halfstar.operators.running import with_point_in_time_means
from halfstar.sources.scratch import materialize, release

MEAN_COLUMNS = ["genres_mean", "movie_mean", "user_mean"]


def user_means(train: DataFrame) -> DataFrame:
    """Compute each user's mean rating as ``user_mean``."""
    return aggregate(train, ["user_id"], user_mean="avg(rating)")


def movie_means(train: DataFrame, movies: DataFrame, **extra_aggs: str) -> DataFrame:
    """Return each rated movie's ``genres``, movie- and genres-level counts and means, and any extra aggregates."""
    totals = aggregate(
        train, ["movie_id"], n_movie="count(*)", rating_sum="sum(rating)", **extra_aggs
    )
    per_movie = materialize_if_large(with_genres(totals, movies))
    per_genres = aggregate(
        per_movie,
        ["genres"],
        n_genres="sum(n_movie)",
        genres_mean="sum(rating_sum) / sum(n_movie)",
    )
    joined = lookup_join(per_movie, per_genres, "genres", match_nulls=True)
    return joined.selectExpr(
        "* EXCEPT (rating_sum)", "rating_sum / n_movie AS movie_mean"
    )


def movie_statistics(train: UserMovieRows, movies: DataFrame) -> DataFrame:
    """Materialize :func:`movie_means` with ``rater_mean``, the average ``user_mean`` over a movie's ratings.

    These statistics are sufficient to compute a movie's bias for any weights and penalty without rereading the ratings.
    """
    users = train.per_user(user_mean="avg(rating)")
    statistics = materialize(
        movie_means(train.join(users), movies, rater_mean="sum(user_mean) / count(*)")
    )
    release(users)
    return statistics


def with_baseline(
    train: DataFrame, movies: DataFrame, weights: BlendWeights
) -> DataFrame:
    """Add the three group means, which include the row itself, and their weighted ``baseline`` to each training row."""
    per_user = materialize_if_large(user_means(train))
    per_movie = materialize_if_large(
        movie_means(train, movies).select("movie_id", "genres_mean", "movie_mean")
    )
    joined = UserMovieRows(train).join(per_user, per_movie)
    return joined.select(
        *train.columns, *MEAN_COLUMNS, expr(f"{weights.baseline()} AS baseline")
    )


def with_point_in_time_baseline(
    ratings: DataFrame, movies: DataFrame, weights: BlendWeights
) -> DataFrame:
    """Return ratings with a valid timestamp, with the means and ``baseline`` computed from strictly earlier ratings."""
    valid_ratings = join_catalog(
        ratings.filter(has_valid_timestamp()).select(*RATING_COLUMNS),
        movies,
        ["genres"],
    )
    # The prefix keeps the key for null genres distinct from the key for the empty string.
    keyed = valid_ratings.selectExpr(
        *RATING_COLUMNS, "coalesce('=' || genres, '') AS genres_key"
    )
    with_means = with_point_in_time_means(
        materialize_if_large(keyed),
        dict(zip(["genres_key", "movie_id", "user_id"], MEAN_COLUMNS)),
    )
    return with_means.selectExpr(
        *RATING_COLUMNS, *MEAN_COLUMNS, f"{weights.baseline()} AS baseline"
    )
