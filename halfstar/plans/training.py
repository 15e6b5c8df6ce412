"""Jobs that fit, compare and apply the blend model."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from halfstar.functions.ratings import filter_invalid_ratings, filter_valid_ratings
from halfstar.models.blend import BlendModel, fit
from halfstar.models.recommend import recommend
from halfstar.models.segments import segment_by_preference
from halfstar.models.settings import (
    DEFAULT_MODEL_CONFIG,
    PENALTY_GRID,
    WEIGHT_SETS,
    ModelConfig,
    BlendWeights,
)
from halfstar.models.tuning import select_best_configs, compute_error_curves
from halfstar.operators.dense_core import compute_k_core
from halfstar.operators.entities import aggregate
from halfstar.sources.store import TableStore, publish_tables


def train_model(
    ratings: DataFrame,
    movies: DataFrame,
    output: str,
    config: ModelConfig = DEFAULT_MODEL_CONFIG,
) -> TableStore:
    """Fit a model on the valid ratings and write ``users``, ``movies``, ``genres``, the config and ``invalid_ratings``."""
    store = TableStore(ratings.sparkSession, output)
    with store.commit() as commit:
        fit(filter_valid_ratings(ratings), movies, config).write_to(
            commit, invalid_ratings=filter_invalid_ratings(ratings)
        )
    return store


def score_requests(requests: DataFrame, model_folder: str, output: str) -> TableStore:
    """Write ``predictions`` for the requested user-movie pairs using a saved model."""
    return publish_tables(
        output,
        predictions=BlendModel.load(requests.sparkSession, model_folder).predict(
            requests
        ),
    )


def recommend_movies(
    model: BlendModel, ratings: DataFrame, output: str, n: int = 10
) -> TableStore:
    """Write ``recommendations``: the top ``n`` movies per user, excluding those the user has a valid rating for."""
    return publish_tables(
        output, recommendations=recommend(model, filter_valid_ratings(ratings), n)
    )


def compare_models(
    ratings: DataFrame,
    held_out: DataFrame,
    movies: DataFrame,
    output: str,
    weight_sets: Mapping[int, BlendWeights] = WEIGHT_SETS,
    penalties: Sequence[float] = PENALTY_GRID,
) -> TableStore:
    """Tune every weight set and write ``error_curves`` and ``results`` (best penalty per model and best model overall)."""
    curves = compute_error_curves(
        filter_valid_ratings(ratings),
        filter_valid_ratings(held_out),
        movies,
        weight_sets,
        penalties,
    )
    return publish_tables(
        output, error_curves=curves, results=select_best_configs(curves, weight_sets)
    )


def extract_k_core(ratings: DataFrame, output: str, min_degree: int = 20) -> TableStore:
    """Write the k-core's ``members`` and the valid ``ratings`` between them, as input for more expensive models."""
    k_core = compute_k_core(filter_valid_ratings(ratings), min_degree)
    return publish_tables(
        output,
        members=k_core.members(),
        ratings=k_core.restrict(filter_valid_ratings(ratings)),
    )


def segment_audience(
    ratings: DataFrame, movies: DataFrame, output: str, n_segments: int = 10
) -> TableStore:
    """Cluster users by preference and write ``users`` (assignments), ``segments`` (sizes) and ``centres`` (per label)."""
    store = TableStore(ratings.sparkSession, output)
    segmentation = segment_by_preference(
        filter_valid_ratings(ratings), movies, n_segments
    )
    with store.commit() as commit:
        users = commit.replace("users", segmentation.users)
        segments = commit.replace(
            "segments", aggregate(users, ["segment"], n_users="count(*)")
        )
        commit.replace(
            "centres", segmentation.centres.join(segments, "segment", "left_semi")
        )
    return store
