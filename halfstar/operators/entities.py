"""Rating totals per user, movie and genres string, and the entity table that combines all three."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

ENTITY_KEY = ["entity", "entity_id", "genres"]
TOTAL_COLUMNS = ["n_ratings", "rating_sum"]


def aggregate(
    rows: DataFrame, keys: Sequence[Column | str], **values: str
) -> DataFrame:
    """Group by ``keys`` and compute each SQL aggregate in ``values``, aliased to its keyword."""
    return rows.groupBy(*keys).agg(
        *(expr(f"{sql} AS {name}") for name, sql in values.items())
    )


def sum_by_key(
    rows: DataFrame, keys: Sequence[str], values: Sequence[str]
) -> DataFrame:
    """Sum each column in ``values`` per key, preserving the column names."""
    return aggregate(rows, keys, **{column: f"sum({column})" for column in values})


def compute_rating_totals(ratings: DataFrame, *keys: str) -> DataFrame:
    """Return ``n_ratings`` and ``rating_sum`` per key. Half-star ratings sum exactly, regardless of order."""
    return aggregate(ratings, keys, n_ratings="count(*)", rating_sum="sum(rating)")


def with_genres(per_movie: DataFrame, movies: DataFrame) -> DataFrame:
    """Left join ``genres`` onto a table already aggregated by movie, so the join key cannot be skewed."""
    return per_movie.join(movies.select("movie_id", "genres"), "movie_id", "left")


def union_entities(
    users: DataFrame, movies: DataFrame, genres: DataFrame, *values: str
) -> DataFrame:
    """Union the three tables under the key ``entity``, ``entity_id``, ``genres``, keeping the ``values`` columns.

    ``entity_id`` is null for genres rows, and ``genres`` is null for user and movie rows.
    """
    return (
        users.selectExpr(
            "'user' AS entity",
            "user_id AS entity_id",
            "string(NULL) AS genres",
            *values,
        )
        .union(movies.selectExpr("'movie'", "movie_id", "NULL", *values))
        .union(genres.selectExpr("'genres'", "NULL", "genres", *values))
    )


def compute_entity_totals(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return ``n_ratings`` and ``rating_sum`` per user, movie and genres string, without joining row-level ratings."""
    per_movie = compute_rating_totals(ratings, "movie_id")
    per_genres = sum_by_key(with_genres(per_movie, movies), ["genres"], TOTAL_COLUMNS)
    return union_entities(
        compute_rating_totals(ratings, "user_id"), per_movie, per_genres, *TOTAL_COLUMNS
    )
