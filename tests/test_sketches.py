"""Tests that sketch estimates stay within their documented error bounds."""

from __future__ import annotations

import pandas as pd
import pytest

from halfstar.functions.ratings import USER_MOVIE_KEY
from halfstar.operators.breakdowns import compute_label_statistics
from halfstar.operators.sketches import (
    estimate_distinct_counts,
    estimate_popular_movies,
)
from halfstar.queries import exploration
from halfstar.queries.inputs import read_ratings_and_movies
from halfstar.sources.tables import MOVIE_SCHEMA, RATING_SCHEMA, create_small_table
from tests import brute_force
from tests.compare import assert_rows


def compute_exact_distinct_counts(folder: str) -> dict[str, int]:
    joined_pdf = brute_force.read(folder, "ratings").merge(
        brute_force.read(folder, "movies"), how="left", on="movie_id"
    )
    columns_by_measure = {
        "users": ["user_id"],
        "movies": ["movie_id"],
        "pairs": USER_MOVIE_KEY,
        "genres": ["genres"],
    }
    return {
        measure: len(joined_pdf[columns].dropna().drop_duplicates())
        for measure, columns in columns_by_measure.items()
    }


def test_low_cardinality_counts_are_exact(spark, awkward_folder):
    assert_rows(
        exploration.approx_distinct_counts(spark, awkward_folder),
        compute_exact_distinct_counts(awkward_folder).items(),
    )


def test_high_cardinality_estimates_are_accurate_and_ignore_duplicates(
    spark, medium_folder
):
    ratings_df, movies_df = read_ratings_and_movies(spark, medium_folder)
    estimates = dict(estimate_distinct_counts(ratings_df, movies_df).collect())
    assert estimates == pytest.approx(
        compute_exact_distinct_counts(medium_folder), rel=0.03
    )
    assert (
        dict(
            estimate_distinct_counts(
                ratings_df.union(ratings_df).repartition(5), movies_df
            ).collect()
        )
        == estimates
    )


def test_heavy_hitters_are_found_when_long_tail_exceeds_sketch_size(spark):
    # Ten movies each account for 0.2% of the rows and a hundred for 0.04%; all others occur once.
    movie_id_expr = "CASE WHEN id % 500 < 10 THEN id % 500 WHEN id % 2500 BETWEEN 100 AND 199 THEN id % 2500 ELSE -id END"
    estimates = dict(
        estimate_popular_movies(
            spark.range(250_000).selectExpr(f"{movie_id_expr} AS movie_id")
        ).collect()
    )
    assert set(estimates) == set(range(10))
    assert all(
        500 <= estimate <= 500 + 250_000 / 3_000 for estimate in estimates.values()
    )


def test_audience_sketches_merge_across_batches(spark, medium_folder):
    all_ratings_pdf = pd.concat(
        brute_force.read(medium_folder, name) for name in ("ratings", "probe_ratings")
    )
    joined_pdf = all_ratings_pdf.dropna(subset="user_id").merge(
        brute_force.read(medium_folder, "movies"), how="left", on="movie_id"
    )
    exact_counts = joined_pdf.groupby(
        joined_pdf.genres.fillna(brute_force.NO_GENRES)
    ).user_id.agg(["size", "nunique"])
    estimates = (
        exploration.approx_genres_audience(spark, medium_folder)
        .fillna({"genres": brute_force.NO_GENRES})
        .collect()
    )
    assert {row.genres: row.n_ratings for row in estimates} == exact_counts[
        "size"
    ].to_dict()
    assert {row.genres: row.n_users for row in estimates} == pytest.approx(
        exact_counts["nunique"].to_dict(), rel=0.05
    )


def test_label_statistics_are_exact_when_labels_span_multiple_bitmasks(
    spark, either_join
):
    movies = [
        (movie_id, "", "|".join(f"L{label}" for label in range(movie_id, 140, 2)))
        for movie_id in range(3)
    ]
    ratings = [(1, 0, 4.0, 1), (1, 2, 2.0, 1), (2, 2, 3.0, 1), (3, 1, 5.0, 1)]
    expected = [("L0", 1, 1, 1, 4.0)]
    expected += [
        (f"L{label}", *((1, 1, 1, 5.0) if label % 2 else (3, 2, 2, 3.0)))
        for label in range(1, 140)
    ]
    actual_df = compute_label_statistics(
        create_small_table(spark, ratings, RATING_SCHEMA),
        create_small_table(spark, movies, MOVIE_SCHEMA),
    )
    assert_rows(actual_df, expected)
