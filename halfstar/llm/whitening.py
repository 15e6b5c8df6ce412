"""PCA whitening: centre, rotate and scale embeddings so that their covariance is the identity.

Spark computes the mean first and then sums the outer products of the centred vectors, so a large common offset
causes no loss of precision. Only that square matrix, whose size depends on the dimension and not the row count, is
collected to the driver, where :mod:`halfstar.llm.feast` finds its leading components. No vectors are shuffled.

Moments are mergeable, so a stored whitener can be updated with a new batch without rereading earlier vectors.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    desc,
    forall,
    lit,
    size,
    when,
)

from halfstar.llm.documents import Batches
from halfstar.llm.feast import leading_eigenpairs
from halfstar.operators.batches import (
    collect_sums,
    compute_partial_sums,
    build_sums_schema,
    to_matrix,
    to_vectors,
)
from halfstar.operators.entities import aggregate
from halfstar.sources.store import Commit, TableStore
from halfstar.sources.tables import create_small_table

# Larger entries could overflow the sum of squares, so they are treated as non-finite.
_MAX_ABS_ENTRY = 1e140
_DIMENSIONS_SCHEMA = (
    "dimension int, total double, covariances array<double>, loadings array<double>"
)


def is_finite(vector: Column | str) -> Column:
    """Return true where a vector is non-empty and has no null, NaN or infinite entries, and false otherwise."""
    all_finite = forall(
        vector, lambda entry: F.abs(entry.cast("double")) < _MAX_ABS_ENTRY
    )
    return coalesce((size(vector) > 0) & all_finite, lit(False))


@dataclass(frozen=True)
class Moments:
    """The count ``n``, per-dimension ``sums`` and population ``covariance`` (divisor ``n``) of a set of vectors."""

    n: int
    sums: np.ndarray
    covariance: np.ndarray

    @property
    def identity_error(self) -> float:
        """The maximum absolute difference between the covariance and the identity, or 0 if there are no dimensions."""
        return float(np.abs(self.covariance - np.eye(len(self.sums))).max(initial=0))

    def merged(self, other: Moments) -> Moments:
        """Return the combined moments of both sets of vectors, using only centred terms (Chan et al., 1979)."""
        if not self.n or not other.n:
            return self if self.n else other
        if len(self.sums) != len(other.sums):
            raise ValueError(
                f"vectors of {len(self.sums)} and of {len(other.sums)} dimensions cannot be merged"
            )
        n = self.n + other.n
        delta = self.sums / self.n - other.sums / other.n
        within_cov = self.n / n * self.covariance + other.n / n * other.covariance
        return Moments(
            n,
            self.sums + other.sums,
            within_cov + self.n * other.n / n**2 * np.outer(delta, delta),
        )


def _sum_centred_outer_products(mean: np.ndarray, batches: Batches) -> Batches:
    centred = (to_matrix(batch["vector"]) - mean for batch in batches if batch.num_rows)
    return compute_partial_sums(
        (((), (matrix.T @ matrix)[np.triu_indices(len(mean))]) for matrix in centred),
        [],
    )


def moments(df: DataFrame, vector: Column | str) -> Moments:
    """Compute the moments of all finite vectors of the most common length, including duplicates.

    If several lengths are equally common, the largest is used.
    """
    vectors_df = (
        df.select(vector)
        .toDF("vector")
        .filter(is_finite("vector"))
        .selectExpr("vector::array<double> vector")
    )
    entries_df = vectors_df.selectExpr(
        "size(vector) AS size", "posexplode(vector) AS (dimension, entry)"
    )
    totals_df = aggregate(
        entries_df, ["size", "dimension"], n="count(*)", total="sum(entry)"
    )
    by_size_df = aggregate(
        totals_df,
        ["n", "size"],
        sums="sort_array(collect_list(struct(dimension, total))).total",
    )
    if (stats := by_size_df.orderBy(desc("n"), desc("size")).first()) is None:
        return Moments(0, np.empty(0), np.empty((0, 0)))
    sums = np.array(stats.sums)
    upper = np.zeros((stats.size, stats.size))
    sum_products = partial(_sum_centred_outer_products, sums / stats.n)
    products_df = vectors_df.filter(f"size(vector) = {stats.size}").mapInArrow(
        sum_products, build_sums_schema([])
    )
    upper[np.triu_indices(stats.size)] = collect_sums(products_df, [])[()] / stats.n
    return Moments(stats.n, sums, upper + np.triu(upper, 1).T)


@dataclass(frozen=True)
class Whitener:
    """A fitted whitening transform: the input ``moments``, leading ``components`` (as columns) and ``variances``."""

    moments: Moments
    variances: np.ndarray
    components: np.ndarray

    @classmethod
    def of(cls, stats: Moments, n_components: int) -> Whitener:
        """Build a whitener from precomputed moments; see :func:`fit`."""
        if n_components < 1:
            raise ValueError("n_components must be positive")
        variances, components = leading_eigenpairs(stats.covariance, n_components)
        # Rounding error in the mean can give identical vectors a spurious non-zero variance.
        is_above_noise = variances > np.sum(
            (np.finfo(float).eps * stats.sums) ** 2
        ) / max(stats.n, 1)
        return cls(stats, variances[is_above_noise], components[:, is_above_noise])

    @classmethod
    def read_from(cls, store: TableStore) -> Whitener:
        """Load the whitener from an open store, bit for bit as it was saved."""
        rows = sorted(store.read("whitener").collect())
        metadata = store.properties["whitener"]
        n_dims = len(rows)
        variances = np.array(metadata["variances"])
        covariance = np.reshape([row.covariances for row in rows], (n_dims, n_dims))
        components = np.reshape(
            [row.loadings for row in rows], (n_dims, len(variances))
        )
        return cls(
            Moments(metadata["n"], np.array([row.total for row in rows]), covariance),
            variances,
            components,
        )

    def write_to(self, commit: Commit) -> None:
        """Write the ``whitener`` table, one row per dimension, so the same transform can be applied later."""
        columns = (
            array.tolist()
            for array in (self.moments.sums, self.moments.covariance, self.components)
        )
        rows = zip(range(len(self.components)), *columns)
        commit.replace(
            "whitener", create_small_table(commit.store.spark, rows, _DIMENSIONS_SCHEMA)
        )
        commit.properties["whitener"] = {
            "n": self.moments.n,
            "variances": self.variances.tolist(),
        }

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / (self.moments.covariance.trace() or 1.0)

    def whiten(self, vector: Column | str) -> Column:
        """Return the whitened vector, one value per component, or null if it is non-finite or has the wrong length."""
        mean = self.moments.sums / max(self.moments.n, 1)
        projection = self.components / np.sqrt(self.variances)

        @arrow_udf("array<double>")
        def whiten_udf(vectors: pa.Array) -> pa.Array:
            non_null = vectors.drop_null()
            whitened = to_vectors(
                (to_matrix(non_null).reshape(len(non_null), len(mean)) - mean)
                @ projection
            )
            return whitened.take(
                pc.if_else(vectors.is_valid(), np.cumsum(vectors.is_valid()) - 1, None)
            )

        vector = col(vector) if isinstance(vector, str) else vector
        return whiten_udf(
            when(
                is_finite(vector) & (size(vector) == len(mean)),
                vector.cast("array<double>"),
            )
        )


def fit(df: DataFrame, vector: Column | str, n_components: int) -> Whitener:
    """Fit a whitener on the vectors selected by :func:`moments`.

    Zero-variance directions cannot be whitened, so the result has fewer than ``n_components`` components if the
    vectors span fewer dimensions, and none if ``df`` is empty or all its vectors are identical.
    """
    return Whitener.of(moments(df, vector), n_components)


def fit_incremental(
    store: TableStore,
    batch_name: str,
    df: DataFrame,
    vector: Column | str,
    n_components: int,
) -> Whitener:
    """Update the stored whitener with a new batch and return it. An already processed ``batch_name`` is skipped.

    A batch with no valid vectors contributes nothing, and one with a different vector length raises an error. The
    components change with every batch, so whitened vectors are only comparable if they come from the same whitener.
    """
    if not store.is_done(commit_label := f"whitener/{batch_name}"):
        stats = moments(df, vector)
        if "whitener" in store:
            stats = Whitener.read_from(store).moments.merged(stats)
        with store.commit(commit_label) as commit:
            Whitener.of(stats, n_components).write_to(commit)
    return Whitener.read_from(store)
