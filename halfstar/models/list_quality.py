"""Ranking metrics for top-N recommendations, using highly rated held-out movies as the relevant items."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, lit

from halfstar.functions.ratings import USER_MOVIE_KEY
from halfstar.functions.stats import row_count, sql_double
from halfstar.models.blend import BlendModel
from halfstar.models.recommend import first_unrated, rank_movies
from halfstar.operators.entities import aggregate
from halfstar.operators.joins import UserMovieRows
from halfstar.operators.ranking import add_row_number
from halfstar.session import run_concurrently
from halfstar.sources.scratch import materialize, materialize_result

RELEVANCE_THRESHOLD = 4.0


def get_relevant_pairs(
    model: BlendModel,
    train: DataFrame,
    held_out: DataFrame,
    min_rating: float = RELEVANCE_THRESHOLD,
) -> DataFrame:
    """Return the distinct held-out pairs rated at least ``min_rating`` that could be recommended.

    The model must know both the user and the movie, and the pair must not occur in ``train``.
    """
    pairs = UserMovieRows(
        held_out.filter(f"rating >= {sql_double(min_rating)}")
        .select(*USER_MOVIE_KEY)
        .distinct()
    )
    known = pairs.join(model.users.select("user_id"), model.movies.select("movie_id"))
    return known.join(
        train.select(*USER_MOVIE_KEY).distinct(), USER_MOVIE_KEY, "left_anti"
    )


def compute_ranking_metrics(
    recommendations: DataFrame, relevant: DataFrame, n: int
) -> DataFrame:
    """Return one row with the mean precision, recall and NDCG at ``n``.

    ``n_users`` counts the users with relevant movies and ``n_movies`` the distinct recommended movies.
    """
    # Recommendations repeat the same few movies, so millions of rows look small enough on disk to broadcast.
    # Force sort-merge joins to prevent that.
    hits = recommendations.join(relevant.hint("merge"), USER_MOVIE_KEY)
    user_hits = aggregate(
        hits, ["user_id"], n_hits="count(*)", gain="sum(1 / log2(place + 1))"
    )
    per_user = (
        aggregate(relevant, ["user_id"], n_likes="count(*)")
        .join(user_hits.hint("merge"), "user_id", "left")
        .fillna(0)
    )
    ideal_dcg = f"aggregate(sequence(1, least(n_likes, {n})), 0D, (total, place) -> total + 1 / log2(place + 1))"
    metrics = {
        "precision": f"n_hits / {n}",
        "recall": "n_hits / n_likes",
        "ndcg": f"gain / {ideal_dcg}",
    }
    means = {f"mean_{name}": f"avg({metric})" for name, metric in metrics.items()}
    n_movies = row_count(recommendations.select("movie_id").distinct()).alias(
        "n_movies"
    )
    return aggregate(per_user, [], n_users="count(*)", **means).select(
        "n_users", n_movies, *means
    )


def compare_with_popularity_baseline(
    model: BlendModel, train: DataFrame, held_out: DataFrame, n: int = 10
) -> DataFrame:
    """Run :func:`compute_ranking_metrics` for each ``method``: the model and a most-rated-movies baseline."""
    relevant = materialize(get_relevant_pairs(model, train, held_out))
    popularity_ranking = add_row_number(
        model.movies.select("movie_id", "n_movie"),
        [desc("n_movie"), "movie_id"],
        "rank",
    )

    def evaluate_ranking(method: str, ranking: DataFrame) -> DataFrame:
        recommendations = materialize_result(
            partial(
                first_unrated, relevant.select("user_id").distinct(), ranking, train, n
            )
        )
        return compute_ranking_metrics(recommendations, relevant, n).select(
            lit(method).alias("method"), "*"
        )

    rankings = {"model": rank_movies(model), "popular": popularity_ranking}
    model_metrics, baseline_metrics = run_concurrently(
        train.sparkSession,
        *(partial(evaluate_ranking, *item) for item in rankings.items()),
    )
    return model_metrics.union(baseline_metrics)
