"""Principal components of the sparse user-by-movie matrix, using the block Lanczos method.

The matrix, the user vectors and the movie vectors all stay distributed. Each step
multiplies a block of movie vectors by the matrix and by its transpose, which takes two joins,
and collects only their inner products with the earlier vectors to the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from halfstar.functions.ratings import USER_MOVIE_KEY
from halfstar.functions.stats import hashed_uniform, sql_double
from halfstar.operators.batches import (
    collect_sums,
    compute_partial_sums,
    build_sums_schema,
    to_matrix,
    to_vectors,
)
from halfstar.operators.entities import aggregate
from halfstar.operators.joins import UserMovieRows, lookup_join, materialize_if_large
from halfstar.operators.skew import HotKeys
from halfstar.session import (
    session_defaults,
    get_shuffle_partitions,
    estimate_task_count,
)
from halfstar.sources.scratch import materialize, materialize_and_measure, release
from halfstar.sources.tables import create_small_table

# Deviations below this threshold are floating-point noise and are treated as zero.
_ZERO_DEVIATION = 1e-12
# Directions whose squared norm is below this fraction of the largest are also treated as noise.
_EIGENVALUE_TOLERANCE = 1e-11
_N_OVERSAMPLES = 5
_SCHEMA = "component int, movie_id bigint, loading double, variance_share double"
# Use sort-based aggregation on sorted rows, so Spark does not buffer them a second time in a hash table.
_SORT_AGGREGATE_CONF = {"spark.sql.execution.replaceHashWithSortAgg": "true"}


def centre_ratings(ratings: DataFrame, group_key: str) -> DataFrame:
    """Materialize each user-movie pair's ``residual``: its mean rating minus the average of those means per ``group_key``.

    One shuffle and sort by that key gives both means. Only hot keys, which are too large for one task,
    are aggregated separately and joined back.
    """
    spark = ratings.sparkSession
    keys = [group_key, *(key for key in USER_MOVIE_KEY if key != group_key)]
    rows = ratings.select(*USER_MOVIE_KEY, "rating").filter(f"{group_key} IS NOT NULL")
    hot_keys = HotKeys(rows, group_key)
    non_hot_rows = hot_keys.flag(rows, "_is_hot").filter("NOT _is_hot").drop("_is_hot")
    n_tasks = max(
        estimate_task_count(spark, hot_keys.n_rows()), get_shuffle_partitions(spark)
    )
    pair_means = aggregate(
        non_hot_rows.repartition(n_tasks, group_key).sortWithinPartitions(*keys),
        keys,
        rating="avg(rating)",
    )
    with_means = pair_means.selectExpr(
        "*", f"avg(rating) OVER (PARTITION BY {group_key}) AS centre"
    )
    intermediates = []
    if hot_keys:
        hot_pair_means = materialize_if_large(
            aggregate(hot_keys.only_hot(rows), USER_MOVIE_KEY, rating="avg(rating)")
        )
        hot_key_means = materialize_if_large(
            aggregate(hot_pair_means, [group_key], centre="avg(rating)")
        )
        with_means = with_means.unionByName(
            lookup_join(hot_pair_means, hot_key_means, group_key, "inner", hot=hot_keys)
        )
        intermediates = [hot_pair_means, hot_key_means]
    deviation = (
        f"if(abs(rating - centre) < {sql_double(_ZERO_DEVIATION)}, 0D, rating - centre)"
    )
    with session_defaults(spark, _SORT_AGGREGATE_CONF):
        residuals = materialize(
            with_means.selectExpr(
                "user_id", "bigint(movie_id)", f"{deviation} AS residual"
            )
        )
    release(*intermediates)
    return residuals


def _inner_products(vectors: DataFrame, n_last: int) -> np.ndarray:
    """Compute the inner products of all vectors with the last ``n_last`` vectors."""

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matrices = (to_matrix(batch["entries"]) for batch in batches)
        return compute_partial_sums(
            (((), (matrix.T @ matrix[:, -n_last:]).ravel()) for matrix in matrices), []
        )

    (products,) = collect_sums(
        vectors.select("entries").mapInArrow(multiply, build_sums_schema([])), []
    ).values()
    return products.reshape(-1, n_last)


def _combine_vectors(vectors: DataFrame, coefficients: np.ndarray) -> DataFrame:
    """Return linear combinations of the vectors, one per column of ``coefficients``."""

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            combined = to_vectors(to_matrix(batch["entries"]) @ coefficients)
            yield pa.record_batch({"movie_id": batch["movie_id"], "entries": combined})

    return vectors.mapInArrow(multiply, "movie_id bigint, entries array<double>")


def _extend_krylov_basis(
    matrix: UserMovieRows, basis: DataFrame, start: int, block_size: int
) -> DataFrame:
    """Multiply ``block_size`` basis vectors, from index ``start``, by A^T A and append the results to the basis."""
    columns = [f"v{i}" for i in range(block_size)]
    sums = {name: f"sum(residual * {name})" for name in columns}
    block = basis.selectExpr(
        "movie_id",
        *(f"entries[{start + i}] AS {name}" for i, name in enumerate(columns)),
    )
    block = materialize_if_large(block)
    per_user = matrix.per_user(block, **sums)
    products = aggregate(matrix.join(per_user), ["movie_id"], **sums)
    appended = f"concat(entries, array({', '.join(columns)})) AS entries"
    extended = materialize(
        basis.join(products, "movie_id").selectExpr("movie_id", appended)
    )
    release(block, per_user)
    return extended


def _top_eigenpairs(
    symmetric_matrix: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return up to ``n`` of the largest non-negligible eigenvalues, in descending order, and their eigenvectors."""
    eigenvalues, eigenvectors = np.linalg.eigh(symmetric_matrix)
    top_indices = np.flatnonzero(eigenvalues > _EIGENVALUE_TOLERANCE * eigenvalues[-1])[
        ::-1
    ][:n]
    return eigenvalues[top_indices], eigenvectors[:, top_indices]


def _lanczos(
    matrix: UserMovieRows,
    vectors: DataFrame,
    block_size: int,
    n: int,
    tolerance: float,
    max_steps: int,
) -> tuple[np.ndarray, DataFrame]:
    """Compute the ``n`` leading eigenpairs of A^T A from ``block_size`` materialized start vectors."""
    # `vectors` holds `basis_size` orthonormal vectors followed by `block_size` new ones.
    # `projected` is the projection of A^T A onto the orthonormal vectors.
    basis_size, projected = 0, np.zeros((0, 0))
    for step in count():
        overlap, block_gram = np.split(
            _inner_products(vectors, block_size), [basis_size]
        )
        residual_gram = block_gram - overlap.T @ overlap
        squared_norms, axes = np.linalg.eigh(residual_gram)
        is_independent = (
            squared_norms > _EIGENVALUE_TOLERANCE * block_gram.diagonal().max()
        )
        if step:
            projected = np.pad(projected, (0, block_size))
            projected[:, -block_size:], projected[-block_size:] = overlap, overlap.T
            eigenvalues, eigenvectors = _top_eigenpairs(projected, n)
            squared_residuals = np.einsum(
                "ik,ij,jk->k",
                eigenvectors[-block_size:],
                residual_gram,
                eigenvectors[-block_size:],
            )
            if (
                not is_independent.any()
                or (squared_residuals <= (tolerance * eigenvalues) ** 2).all()
            ):
                return eigenvalues, _combine_vectors(
                    vectors, np.pad(eigenvectors, ((0, block_size), (0, 0)))
                )
            if step >= max_steps:
                raise ArithmeticError(
                    f"principal components did not reach the tolerance in {step} steps"
                )
        normaliser = axes[:, is_independent] / np.sqrt(squared_norms[is_independent])
        to_basis = np.hstack(
            [
                np.eye(basis_size + block_size, basis_size),
                np.vstack([-overlap @ normaliser, normaliser]),
            ]
        )
        previous = vectors
        block_size = int(is_independent.sum())
        vectors = _extend_krylov_basis(
            matrix, _combine_vectors(previous, to_basis), basis_size, block_size
        )
        basis_size += block_size
        release(previous)


def principal_components(
    ratings: DataFrame,
    n_components: int = 5,
    tolerance: float = 0.01,
    max_steps: int = 40,
    seed: int = 1,
) -> DataFrame:
    """Return each movie's ``loading`` on each leading ``component``, with that component's ``variance_share``.

    Ratings are centred on their movie's mean and missing entries are 0. Each share is within
    the relative ``tolerance`` of an exact value; ``ArithmeticError`` is raised if the iteration does
    not converge within ``max_steps``. Components with zero variance are omitted.
    """
    centred = centre_ratings(ratings, "movie_id")
    block_size = n_components + _N_OVERSAMPLES
    # Weight the random start vectors toward high-variance movies so they start closer to the solution.
    entries = (
        f"sqrt(energy) * {hashed_uniform('movie_id', seed, i)}"
        for i in range(block_size)
    )
    sums_of_squares = aggregate(
        centred, ["movie_id"], energy="sum(residual * residual)"
    )
    start_vectors, metrics = materialize_and_measure(
        sums_of_squares.selectExpr("*", f"array({', '.join(entries)}) AS entries"),
        total="sum(energy)",
    )
    if not metrics["total"]:
        return create_small_table(ratings.sparkSession, [], _SCHEMA)
    with UserMovieRows(centred) as matrix:
        variances, loadings = _lanczos(
            matrix, start_vectors, block_size, n_components, tolerance, max_steps
        )
    release(centred)
    variance_shares = ", ".join(
        sql_double(variance / metrics["total"]) for variance in variances
    )
    return loadings.selectExpr(
        "movie_id", "posexplode(entries) AS (position, loading)"
    ).selectExpr(
        "position + 1 AS component",
        "movie_id",
        "loading",
        f"array({variance_shares})[position] AS variance_share",
    )
