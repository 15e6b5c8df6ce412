"""Build the report tables for a ratings dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame

from halfstar.functions.ratings import (
    USER_MOVIE_KEY,
    RATING_COLUMNS,
    filter_valid_ratings,
)
from halfstar.models.settings import EQUAL_WEIGHTS
from halfstar.models.tuning import compute_holdout_curves
from halfstar.operators.profile import RatingCounts, get_first_rows, preview_joined
from halfstar.operators.ranking import argmin_per_group
from halfstar.plans.split import assign_split
from halfstar.session import run_concurrently
from halfstar.sources.scratch import materialize_and_measure, release
from halfstar.sources.store import TableStore, publish_tables


def write_profile(ratings: DataFrame, movies: DataFrame, output: str) -> TableStore:
    """Write ``profile``, ``top_users``, ``top_movies``, ``top_genres`` and ``rating_distribution``."""
    return publish_tables(output, **RatingCounts.of(ratings, movies).stored().tables())


def build_report(
    ratings: DataFrame,
    movies: DataFrame,
    output: str,
    fraction: float = 0.1,
    seed: int = 1,
) -> TableStore:
    """Write the :func:`write_profile` tables, three previews, the equal-weight ``error_curve`` and ``figures``.

    ``figures`` is a single row with the profile, the split sizes, and the best penalty with its RMSE.
    It is derived from the other tables and published in the same commit, so they are always consistent.
    """
    store = TableStore(ratings.sparkSession, output)
    with store.commit() as commit:

        def write_profile_and_previews() -> DataFrame:
            preview = preview_joined(ratings, movies)
            profile, *_ = commit.replace_all(
                **RatingCounts.of(ratings, movies).stored().tables(),
                ratings_preview=preview.select("row_no", *RATING_COLUMNS),
                movies_preview=get_first_rows(movies, ["movie_id"]),
                joined_preview=preview,
            )
            return profile

        def tune_penalty() -> DataFrame:
            split_df = assign_split(filter_valid_ratings(ratings), fraction, seed)
            materialized_split, split_sizes = materialize_and_measure(
                split_df.selectExpr(
                    *USER_MOVIE_KEY, "rating", "int(side = 'validation') AS part"
                ),
                n_train="count_if(part = 0)",
                n_validation="count_if(part = 1)",
            )
            curve = compute_holdout_curves(
                materialized_split, movies, {1: EQUAL_WEIGHTS}
            ).select("lam", "rmse")
            release(materialized_split)
            best = argmin_per_group(
                commit.replace("error_curve", curve), [], "rmse", ["lam"]
            )
            return best.selectExpr(
                *(f"{size}L AS {name}" for name, size in split_sizes.items()),
                "lam",
                "rmse",
            )

        profile, tuning = run_concurrently(
            store.spark, write_profile_and_previews, tune_penalty
        )
        summary = profile.withColumn("tuning", tuning.selectExpr("struct(*)").scalar())
        commit.replace("figures", summary.select(*profile.columns, "tuning.*"))
    return store
