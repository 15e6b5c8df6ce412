"""Tests that validate user segmentation against dense vectors computed in pandas."""

from __future__ import annotations

import numpy as np
import pandas as pd

from halfstar.plans.training import segment_audience
from halfstar.queries.inputs import read_ratings_and_movies
from halfstar.sources.tables import MOVIE_SCHEMA, RATING_SCHEMA, create_small_table
from tests import brute_force
from tests.compare import assert_rows


def compute_taste_vectors(ratings_pdf: pd.DataFrame) -> pd.DataFrame:
    def parse_labels(genres: str) -> list[str]:
        return (
            []
            if genres == brute_force.NO_GENRES
            else list({label.strip(" ") for label in genres.split("|")} - {""})
        )

    residuals = ratings_pdf.rating - ratings_pdf.groupby("user_id").rating.transform(
        "mean"
    )
    exploded_pdf = ratings_pdf.assign(
        excess=residuals, label=ratings_pdf.genres.map(parse_labels)
    ).explode("label")
    grouped = exploded_pdf.groupby(["user_id", "label"])
    return (
        (grouped.excess.sum() / (grouped.size() + 6.5))
        .unstack()
        .reindex(np.unique(ratings_pdf.user_id))
        .fillna(0)
    )


def test_segments_are_compact_and_converged_with_mean_centroids(
    spark, medium_folder, tmp_path
):
    store = segment_audience(*read_ratings_and_movies(spark, medium_folder), tmp_path)
    ratings_pdf = brute_force.read_ratings_with_genres(medium_folder)
    users_pdf = store.read("users").toPandas().set_index("user_id").sort_index()
    vectors = compute_taste_vectors(ratings_pdf)
    assert (
        users_pdf.n_ratings.to_dict() == ratings_pdf.groupby("user_id").size().to_dict()
    )
    assert set(users_pdf.segment) <= set(range(1, 11))
    assert (
        users_pdf.segment.groupby(vectors.round(9).apply(tuple, axis=1)).nunique().max()
        == 1
    )

    centroids = vectors.groupby(users_pdf.segment).mean()
    sq_distances = ((vectors.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assigned_sq_distances = sq_distances[
        np.arange(len(users_pdf)), centroids.index.get_indexer(users_pdf.segment)
    ]
    np.testing.assert_allclose(
        users_pdf.distance, np.sqrt(assigned_sq_distances), atol=1e-7
    )
    assert (
        assigned_sq_distances.sum() < 0.8 * len(users_pdf) * vectors.var(ddof=0).sum()
        and sq_distances.min(axis=1).sum() > 0.99 * assigned_sq_distances.sum()
    )
    assert_rows(store.read("segments"), users_pdf.segment.value_counts().items())
    stored_centroids = (
        store.read("centres")
        .toPandas()
        .pivot(index="segment", columns="label", values="taste")
    )
    np.testing.assert_allclose(
        stored_centroids[centroids.columns], centroids, atol=1e-12
    )


def test_users_without_genre_features_form_one_segment(spark, tmp_path):
    ratings_df = create_small_table(
        spark,
        [(1, 10, 2.0, 1), (1, 20, 5.0, 1), (2, 10, 3.0, 1), (3, 10, None, 1)],
        RATING_SCHEMA,
    )
    store = segment_audience(
        ratings_df,
        create_small_table(spark, [(10, "Ten", " | ")], MOVIE_SCHEMA),
        tmp_path,
    )
    assert_rows(store.read("users"), [(1, 2, 1, 0.0), (2, 1, 1, 0.0)])
