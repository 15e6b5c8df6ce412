"""Top-N recommendations of unrated movies, without a cross join of users and movies.

A blend prediction is the sum of a user term and a movie term, so all users share one
movie ranking, and a user's recommendations are the first ranks they have not rated.
Rated ranks are stored as 64-bit bitmasks, which are aggregated map-side before the shuffle.
A user with ``k`` ratings has ``n`` unrated movies within the first ``k + n`` ranks, so the
cost is linear in the number of ratings, however skewed they are across users.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from halfstar.functions.ratings import USER_MOVIE_KEY
from halfstar.functions.stats import sql_double
from halfstar.models.blend import BlendModel
from halfstar.operators.entities import aggregate
from halfstar.operators.joins import lookup_join, materialize_if_large
from halfstar.operators.ranking import first_n_per_group, add_row_number
from halfstar.sources.scratch import materialize_and_measure

# Predictions within this tolerance differ only by floating-point error and are treated as ties.
TIE_TOLERANCE = 1e-12


def rank_movies(model: BlendModel) -> DataFrame:
    """Return each trained movie's ``movie_part`` score and zero-based ``rank``, breaking ties by ascending id."""
    tolerance = sql_double(TIE_TOLERANCE)
    scores = lookup_join(
        model.movies, model.genres, "genres", match_nulls=True
    ).selectExpr(
        "movie_id",
        f"{model.setting.weights.movie_part()} + movie_bias + genres_bias AS movie_part",
        f"floor(movie_part / {tolerance}) AS cell",
    )
    # Scores within the tolerance fall in the same bucket (``cell``) or in adjacent buckets.
    next_bucket_mins = aggregate(
        scores, [expr("cell - 1 AS cell")], next_part="min(movie_part)"
    )
    tie_groups = lookup_join(scores, next_bucket_mins, "cell").selectExpr(
        "movie_id",
        "movie_part",
        f"cell + if(next_part - movie_part <= {tolerance}, 1, 0) AS level",
    )
    return add_row_number(tie_groups, [desc("level"), "movie_id"], "rank").drop("level")


def first_unrated(
    users: DataFrame, ranking: DataFrame, ratings: DataFrame, n: int
) -> DataFrame:
    """Join each user to the first ``n`` rows of ``ranking`` that they have not rated, numbered by ``place``."""
    counts = aggregate(ratings, ["user_id"], n_rated="count(*)")
    counts, metrics = materialize_and_measure(counts, most="zeroifnull(max(n_rated))")
    candidates = materialize_if_large(ranking.filter(f"rank < {metrics['most'] + n}"))
    n_candidates = candidates.count()

    rated = lookup_join(
        ratings.select(*USER_MOVIE_KEY),
        candidates.select("movie_id", "rank"),
        "movie_id",
        "inner",
    )
    bitmasks = aggregate(
        rated,
        ["user_id", expr("rank div 64 AS block")],
        rated="bit_or(shiftleft(1L, int(rank % 64)))",
    )
    # Counts and bitmasks grow with the number of users, so never broadcast them, however well they compress.
    blocks = users.join(counts.hint("merge"), "user_id", "left").selectExpr(
        *users.columns,
        f"explode(sequence(0, (least(zeroifnull(n_rated) + {n}, {n_candidates}) - 1) div 64)) AS block",
    )
    with_bitmasks = blocks.join(bitmasks.hint("merge"), ["user_id", "block"], "left")
    blocks_with_unrated = with_bitmasks.fillna({"rated": 0}).filter("rated != -1")

    # A block's first n unset bits lie within its first n + bit_count(rated) positions.
    first_blocks = first_n_per_group(
        blocks_with_unrated, ["user_id"], ["block"], n
    ).selectExpr(
        *users.columns,
        "block",
        "rated",
        "sum(bit_count(~rated)) OVER (PARTITION BY user_id ORDER BY block) - bit_count(~rated) AS gaps_before",
    )
    positions = first_blocks.selectExpr(
        "*", f"explode(sequence(0, least(bit_count(rated) + {n - 1}, 63))) AS bit"
    )
    unrated = positions.filter("bit_get(rated, bit) = 0").selectExpr(
        *users.columns,
        "block * 64 + bit AS rank",
        "int(gaps_before + bit_count(shiftleft(~rated, 63 - bit))) AS place",
    )
    return lookup_join(unrated.filter(f"place <= {n}"), candidates, "rank", "inner")


def recommend(model: BlendModel, ratings: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` unrated movies by ``prediction`` for each user in the model, numbered by ``place``.

    ``ratings`` may be newer than the model's training data, or a subset of it.
    """
    user_part = (
        f"{sql_double(model.setting.weights.user)} * user_mean + user_bias AS user_part"
    )
    recommendations = first_unrated(
        model.users.selectExpr("user_id", user_part), rank_movies(model), ratings, n
    )
    return recommendations.selectExpr(
        "user_id", "place", "movie_id", "user_part + movie_part AS prediction"
    )
