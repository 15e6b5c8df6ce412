"""Test the non-blend models against dense linear algebra where possible, otherwise by holdout accuracy."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from halfstar.functions.ratings import USER_MOVIE_KEY
from halfstar.models.components import principal_components
from halfstar.models.forest import ForestModel, fit_forest
from halfstar.queries.inputs import (
    read_probe_ratings,
    read_train_and_movies,
    read_train_ratings,
)
from halfstar.sources.tables import create_small_table
from tests import brute_force

RESIDUAL_SCHEMA = "user_id bigint, movie_id bigint, residual double"


def compute_holdout_errors(predictions: pd.DataFrame, folder: str) -> dict[str, float]:
    """Return the RMSE of each prediction column, after checking that each scorable pair is predicted exactly once."""
    train = brute_force.read_ratings_with_genres(folder)
    test = brute_force.filter_scorable_rows(
        train, brute_force.read_ratings_with_genres(folder, "probe_ratings")
    )
    assert len(predictions) == len(test.drop_duplicates(USER_MOVIE_KEY))
    joined = test.merge(
        predictions, on=USER_MOVIE_KEY, how="left", validate="many_to_one"
    )
    assert np.isfinite(joined[predictions.columns[2:]]).all(axis=None)
    if "blend_prediction" in joined:
        np.testing.assert_allclose(
            joined.blend_prediction, brute_force.predict(train, test), atol=1e-9
        )
    else:
        np.testing.assert_allclose(
            joined.movie_mean,
            test.movie_id.map(train.groupby("movie_id").rating.mean()),
        )
    return {
        column: brute_force.rms(joined.rating - joined[column])
        for column in predictions.columns[2:]
    }


def predict_after_reloading(spark, model, model_cls, folder, tmp_path) -> pd.DataFrame:
    model.save(tmp_path)
    return (
        model_cls.load(spark, tmp_path)
        .predict_pairs(read_probe_ratings(spark, folder))
        .toArrow()
        .to_pandas()
    )


def test_forest_outperforms_movie_mean_baseline(spark, small_folder, tmp_path):
    model = fit_forest(*read_train_and_movies(spark, small_folder))
    errors = compute_holdout_errors(
        predict_after_reloading(spark, model, ForestModel, small_folder, tmp_path),
        small_folder,
    )
    assert errors["prediction"] < 0.95 * errors["movie_mean"]


def assert_components_match_a_dense_decomposition(
    components, ratings: pd.DataFrame, n_expected: int
) -> None:
    rating_matrix = ratings.groupby(USER_MOVIE_KEY).rating.mean().unstack()
    centered = (rating_matrix - rating_matrix.mean()).fillna(0).to_numpy()
    sum_of_squares = (centered**2).sum()
    actual = components.toArrow().to_pandas()
    loadings = (
        actual.pivot(index="movie_id", columns="component", values="loading")
        .loc[rating_matrix.columns]
        .to_numpy()
    )
    variance_ratios = actual.groupby("component").variance_share.first()
    assert list(variance_ratios.index) == list(range(1, n_expected + 1))
    np.testing.assert_allclose(
        variance_ratios,
        np.linalg.eigvalsh(centered.T @ centered)[::-1][:n_expected] / sum_of_squares,
        rtol=0.002,
    )
    np.testing.assert_allclose(loadings.T @ loadings, np.eye(n_expected), atol=1e-6)
    np.testing.assert_allclose(
        ((centered @ loadings) ** 2).sum(axis=0) / sum_of_squares,
        variance_ratios,
        rtol=1e-6,
    )


def test_pca_drops_zero_variance_components(spark):
    rows = [
        (1, 1, 5.0),
        (2, 1, 1.0),
        (1, 2, 4.0),
        (2, 2, 2.0),
        (3, 3, 1.0),
        (4, 3, 2.0),
        (3, 4, 3.0),
        (4, 4, 3.0),
    ]
    ratings = create_small_table(
        spark, rows, "user_id bigint, movie_id bigint, rating double"
    )
    assert_components_match_a_dense_decomposition(
        principal_components(ratings), ratings.toPandas(), 2
    )
    assert principal_components(ratings.where("movie_id = 4")).isEmpty()


def test_pca_raises_on_non_convergence(spark, awkward_folder):
    with pytest.raises(ArithmeticError, match="tolerance"):
        principal_components(
            read_train_ratings(spark, awkward_folder), tolerance=1e-9, max_steps=1
        )
