"""User segmentation by genre preference, using k-means over all users.

A user's preference (``taste``) for a genre label is how far their ratings for it exceed their own mean, shrunk toward zero.
Preferences are stored as sparse vectors. In each Lloyd iteration, tasks assign their users to the nearest centroid and
Spark sums the vectors per segment, so the driver only collects the centroids: one value per segment and label.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr, xxhash64

from halfstar.functions.labels import split_genres
from halfstar.functions.stats import sql_double
from halfstar.models.settings import DEFAULT_PENALTY
from halfstar.operators.batches import (
    KeyedVectors,
    collect_sums,
    compute_partial_sums,
    build_sums_schema,
)
from halfstar.operators.entities import aggregate, compute_rating_totals
from halfstar.operators.joins import lookup_join, materialize_if_large
from halfstar.operators.ranking import add_row_number
from halfstar.operators.skew import HotKeys
from halfstar.sources.scratch import materialize
from halfstar.sources.tables import create_small_table

# Number of users sampled to initialize the centroids. Later iterations use all users.
INIT_SAMPLE_SIZE = 4_096
# Stop when an iteration reduces the inertia (sum of squared distances) by less than this fraction.
CONVERGENCE_TOLERANCE = 0.002
_CANDIDATES_PER_CENTROID = 16


@dataclass(frozen=True)
class _PreferenceMatrix:
    """Sparse preference matrix in COO format, where ``rows`` index the ``n_users`` and ``columns`` index the labels."""

    n_users: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, vectors: pa.Array) -> _PreferenceMatrix:
        """Build the matrix from an Arrow ``tastes`` column."""
        coo_arrays = (pc.list_parent_indices(vectors), *vectors.flatten().flatten())
        return cls(len(vectors), *(column.to_numpy() for column in coo_arrays))

    def squared_distances(self, centres: np.ndarray) -> np.ndarray:
        """Return squared Euclidean distances, with one row per centroid and one column per user."""
        entry_terms = (
            self.values * (self.values - 2 * centroid[self.columns])
            for centroid in centres
        )
        user_sums = np.array(
            [np.bincount(self.rows, terms, self.n_users) for terms in entry_terms]
        )
        return np.maximum(user_sums + (centres**2).sum(axis=1, keepdims=True), 0)

    def dense(self, user_index: int, n_labels: int) -> np.ndarray:
        """Return one user's preferences as a dense vector."""
        return np.bincount(
            self.columns, self.values * (self.rows == user_index), n_labels
        )


def _build_preference_vectors(
    ratings: DataFrame, labels: DataFrame, penalty: float
) -> DataFrame:
    """Return each user's ``n_ratings`` and nonzero ``tastes``. Each takes one division, so equal values match exactly."""
    # Repartition by user first. In file order, nearly every (rating, label) pair would be its own group in task memory.
    by_user = HotKeys(ratings, "user_id").spread(
        lookup_join(ratings, labels, "movie_id", "inner")
    )
    label_totals = compute_rating_totals(
        by_user.selectExpr("*", "explode(numbers) AS number"), "user_id", "number"
    )
    label_arrays = aggregate(
        label_totals,
        ["user_id"],
        sums="sort_array(collect_list(struct(number, n_ratings, rating_sum)))",
    )
    numerator = "n_ratings * s.rating_sum - s.n_ratings * rating_sum"
    preference_sql = f"struct(s.number, ({numerator}) / (n_ratings * (s.n_ratings + {sql_double(penalty)})) AS taste)"
    vector_sql = f"filter(transform(coalesce(sums, array()), s -> {preference_sql}), t -> t.taste != 0) AS tastes"
    return (
        compute_rating_totals(ratings, "user_id")
        .join(label_arrays, "user_id", "left")
        .selectExpr("user_id", "n_ratings", vector_sql)
    )


def _init_centroids(vectors: DataFrame, n_segments: int, n_labels: int) -> np.ndarray:
    """Choose initial centroids with greedy k-means++ on a sample of users, starting from the zero vector."""
    sample_df = (
        vectors.filter("size(tastes) > 0")
        .orderBy(xxhash64("user_id"))
        .limit(INIT_SAMPLE_SIZE)
    )
    sample = _PreferenceMatrix.of(sample_df.toArrow()["tastes"].combine_chunks())
    rng = np.random.default_rng(0)
    centres = np.zeros((1, n_labels))
    while (
        len(centres) < n_segments
        and (min_sq_distances := sample.squared_distances(centres).min(axis=0)).sum()
        > 1e-12
    ):
        user_indices = rng.choice(
            sample.n_users,
            _CANDIDATES_PER_CENTROID,
            p=min_sq_distances / min_sq_distances.sum(),
        )
        candidates = np.array(
            [sample.dense(user_index, n_labels) for user_index in user_indices]
        )
        best_index = (
            np.minimum(sample.squared_distances(candidates), min_sq_distances)
            .sum(axis=1)
            .argmin()
        )
        centres = np.vstack([centres, candidates[best_index]])
    return centres


def _sum_by_segment(
    centres: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> KeyedVectors:
    """Yield each segment's sum of user vectors, followed by their sum of squares and the user count."""
    for preferences in (_PreferenceMatrix.of(batch["tastes"]) for batch in batches):
        assignments = preferences.squared_distances(centres).argmin(axis=0)
        for segment in np.unique(assignments).tolist():
            segment_values = preferences.values * (
                assignments[preferences.rows] == segment
            )
            sums = np.bincount(preferences.columns, segment_values, centres.shape[1])
            yield (segment,), np.append(
                sums, [segment_values @ segment_values, np.sum(assignments == segment)]
            )


def _update_centroids(
    vectors: DataFrame, centres: np.ndarray
) -> tuple[np.ndarray, float]:
    """Run one Lloyd iteration and return the new segment means and the inertia around those means."""
    partial_sums = vectors.mapInArrow(
        lambda batches: compute_partial_sums(_sum_by_segment(centres, batches), ["k"]),
        build_sums_schema(["k"]),
    )
    means, inertia = centres.copy(), 0.0
    for (segment,), totals in collect_sums(partial_sums, ["k"]).items():
        means[segment] = totals[:-2] / totals[-1]
        inertia += totals[-2] - totals[:-2] @ means[segment]
    return means, inertia


def _assign_segments(
    centres: np.ndarray, means: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        preferences = _PreferenceMatrix.of(batch["tastes"])
        assignments = preferences.squared_distances(centres).argmin(axis=0)
        distances = np.sqrt(
            preferences.squared_distances(means)[
                assignments, np.arange(len(assignments))
            ]
        )
        with_segment = batch.drop_columns("tastes").append_column(
            "segment", pa.array(assignments + 1, pa.int32())
        )
        yield with_segment.append_column("distance", pa.array(distances))


@dataclass(frozen=True)
class Segmentation:
    """K-means result: ``users`` with their ``segment`` and ``distance``, and ``centres`` with a ``taste`` per ``label``."""

    users: DataFrame
    centres: DataFrame


def segment_by_preference(
    ratings: DataFrame,
    movies: DataFrame,
    n_segments: int = 10,
    penalty: float = DEFAULT_PENALTY,
) -> Segmentation:
    """Cluster users with valid ratings into at most ``n_segments`` and compute each one's distance to the segment mean.

    Users with identical preferences share a segment. A user with only unlabelled movies or constant ratings has a zero vector.
    """
    movie_labels = movies.select(
        "movie_id", explode(split_genres(col("genres"))).alias("label")
    )
    label_index = materialize(
        add_row_number(movie_labels.select("label").distinct(), ["label"], "number")
    )
    indexed_labels = lookup_join(movie_labels, label_index, "label", "inner")
    labels = materialize_if_large(
        aggregate(
            indexed_labels, ["movie_id"], numbers="sort_array(collect_list(number))"
        )
    )
    vectors = materialize(
        _build_preference_vectors(
            ratings.withColumn("user_id", expr("bigint(user_id)")), labels, penalty
        )
    )

    centres = _init_centroids(vectors, n_segments, label_index.count())
    means, inertia = _update_centroids(vectors, centres)
    while inertia - (next_iteration := _update_centroids(vectors, means))[
        1
    ] > CONVERGENCE_TOLERANCE * abs(inertia):
        centres, (means, inertia) = means, next_iteration

    schema = "user_id bigint, n_ratings bigint, segment int, distance double"
    means_by_label = create_small_table(
        ratings.sparkSession,
        enumerate(means.T.tolist()),
        "number bigint, tastes array<double>",
    )
    exploded_means = means_by_label.join(label_index, "number").selectExpr(
        "label", "posexplode(tastes) AS (position, taste)"
    )
    users = vectors.mapInArrow(partial(_assign_segments, centres, means), schema)
    return Segmentation(
        users, exploded_means.selectExpr("position + 1 AS segment", "label", "taste")
    )
