"""Test FEAST contour integration against a dense eigensolver, and whitening against NumPy on the full dataset."""

from __future__ import annotations

import math
from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from halfstar.llm import feast, queries, whitening
from halfstar.sources.store import TableStore
from tests.llm.corpus import read_sample_rows, table, write_corpus

VECTOR_SCHEMA = "vec_id bigint, vector array<double>"
INVALID_VECTORS = [
    None,
    [],
    [1.0, None, 2.0],
    [math.nan, 0.0, 0.0],
    [0.0, -math.inf, 0.0],
    [1.0, 2.0],
]
EIGENVALUES = st.lists(
    st.sampled_from([0, 0, 1, 1, 1 + 1e-9, 0.5, 1e-7]) | st.floats(0.01, 9),
    min_size=1,
    max_size=40,
)


def make_matrix_with_eigenvalues(eigenvalues: list[float], seed: int = 0) -> np.ndarray:
    basis = np.linalg.qr(
        np.random.default_rng(seed).normal(size=(len(eigenvalues), len(eigenvalues)))
    )[0]
    return (
        basis * eigenvalues @ basis.T if seed else np.diag(np.array(eigenvalues, float))
    )


@settings(deadline=None, database=None, max_examples=300)
@given(EIGENVALUES, st.integers(0, 9), st.integers(1, 40))
def test_finds_all_leading_eigenpairs_with_clustered_and_zero_eigenvalues(
    spectrum, seed, n
):
    matrix = make_matrix_with_eigenvalues(spectrum, seed)
    eigenvalues, eigenvectors = feast.leading_eigenpairs(matrix, n)
    np.testing.assert_allclose(
        eigenvalues,
        sorted(filter(None, spectrum), reverse=True)[:n],
        rtol=0,
        atol=1e-12,
    )
    np.testing.assert_allclose(
        matrix @ eigenvectors, eigenvectors * eigenvalues, rtol=0, atol=1e-11
    )
    np.testing.assert_allclose(
        eigenvectors.T @ eigenvectors, np.eye(len(eigenvalues)), rtol=0, atol=1e-8
    )


def test_inertia_counts_and_contour_projection_match_known_spectrum():
    matrix = make_matrix_with_eigenvalues([1, 2, 5, 5, 9], seed=1)
    assert feast.InertiaCounter.of(matrix).n_above(
        np.array([0, 1.5, 4.9, 5.1, 10])
    ).tolist() == [5, 4, 3, 1, 0]
    eigenspace = np.linalg.eigh(matrix)[1][:, 2:4]
    np.testing.assert_allclose(
        feast.project_onto_eigenspace(matrix, 4, 6.5, np.eye(5)),
        eigenspace @ eigenspace.T,
        atol=1e-4,
    )


def test_inaccurate_projection_iterates_until_all_eigenvalues_are_found():
    spectrum = np.linspace(1, 2, 60)
    with patch.object(feast, "_N_NODES", 1):
        eigenvalues, _ = feast.leading_eigenpairs(
            make_matrix_with_eigenvalues(spectrum, seed=2), 8
        )
    np.testing.assert_allclose(eigenvalues, spectrum[:-9:-1], rtol=1e-12)


def test_whitening_handles_large_offset_duplicates_and_invalid_rows(spark):
    points = (
        np.random.default_rng(0).normal(size=(200, 3))
        @ [[5, 1, 0], [0, 1, 1], [0, 0, 0.1]]
        + 1e9
    )
    vectors = table(
        spark,
        enumerate(INVALID_VECTORS + points.tolist() + [points[0].tolist()] * 100),
        VECTOR_SCHEMA,
    )
    model = whitening.fit(vectors, "vector", 5)
    actual = [
        row[0]
        for row in vectors.orderBy("vec_id").select(model.whiten("vector")).collect()
    ]
    whitened = np.array(actual[len(INVALID_VECTORS) :])
    assert (
        actual[: len(INVALID_VECTORS)] == [None] * len(INVALID_VECTORS)
        and model.moments.n == len(whitened) == 300
    )
    np.testing.assert_allclose(whitened.T @ whitened / 300, np.eye(3), atol=1e-8)
    assert model.explained.sum() == pytest.approx(1)


@pytest.mark.parametrize(
    ("vectors", "n_components"),
    [
        ([None], 0),
        ([[0.1, 0.7]] * 49, 0),
        ([[0.0, 0.0, 1.0], [1.0, 2.0, 1.0], [3.0, 6.0, 1.0]], 1),
    ],
)
def test_drops_zero_variance_components(spark, vectors, n_components):
    df = table(spark, enumerate(vectors), VECTOR_SCHEMA)
    actual = df.select(whitening.fit(df, "vector", 2).whiten("vector")).collect()
    assert [whitened and len(whitened) or 0 for (whitened,) in actual] == [
        n_components
    ] * len(vectors)


def test_incremental_fit_matches_full_fit_and_is_idempotent(spark, tmp_path):
    def fit_batch(batch_id: str, vectors: list) -> whitening.Whitener:
        df = table(spark, enumerate(vectors), VECTOR_SCHEMA)
        return whitening.fit_incremental(
            TableStore(spark, tmp_path), batch_id, df, "vector", 2
        )

    points = np.random.default_rng(1).normal(size=(90, 3)) * [4, 2, 1] + 1e6
    points[60:] += [0, 9, 3]
    assert fit_batch("nothing", [None]).moments.n == 0
    fit_batch("monday", points[:60].tolist())
    for _ in range(2):
        model = fit_batch("tuesday", points[60:].tolist())
    assert model.moments.n == 90
    np.testing.assert_allclose(
        model.moments.covariance, np.cov(points.T, bias=True), rtol=0, atol=1e-8
    )
    np.testing.assert_array_equal(
        model.components, whitening.Whitener.of(model.moments, 2).components
    )
    whitened = table(spark, enumerate(points.tolist()), VECTOR_SCHEMA).select(
        model.whiten("vector").alias("white")
    )
    assert whitening.moments(whitened, "white").identity_error < 1e-8
    with pytest.raises(ValueError, match="3 and of 2 dimensions"):
        fit_batch("other model", [[1.0, 2.0]])


def test_whitened_embeddings_query_matches_numpy(spark, small_folder, tmp_path):
    rows = read_sample_rows(small_folder, "embeddings", "vec_id", "embedding")
    invalid_rows = [
        (-1 - i, [value, *rows[0][1][1:]])
        for i, value in enumerate([None, math.nan, math.inf, 3e38])
    ]
    folder = write_corpus(
        spark, tmp_path, embeddings=[*rows, *invalid_rows, (-9, None)]
    )
    actual = (
        queries.whitened_embeddings(spark, folder)
        .toPandas()
        .sort_values(["vec_id", "component"])
    )

    quantized = (
        np.floor(1024 * np.array([vector for _, vector in rows])).astype(np.int64)
        + 100_000
    )
    n = len(rows)
    covariance = np.cov(quantized.T, bias=True)
    eigenvalues, eigenvectors = (
        part[..., :-9:-1] for part in np.linalg.eigh(covariance)
    )
    deviations = ((n * quantized - quantized.sum(axis=0)) ** 2).sum(axis=1)
    expected_rows = [
        [vec_id, k, n, deviation]
        for (vec_id, _), deviation in zip(rows, deviations)
        for k in range(1, 9)
    ]
    assert (
        actual[["vec_id", "component", "n", "deviation"]].values.tolist()
        == expected_rows
    )
    whitened = actual.whitened.values.reshape(n, 8)
    expected = (
        (quantized - quantized.mean(axis=0)) @ eigenvectors / np.sqrt(eigenvalues)
    )
    np.testing.assert_allclose(
        whitened * np.sign(whitened[0] * expected[0]), expected, atol=1e-9
    )
    np.testing.assert_allclose(
        actual.explained, np.tile(eigenvalues / covariance.trace(), n), rtol=1e-12
    )
    assert (
        actual.identity_error.nunique() == 1 and 0 < actual.identity_error.max() < 1e-12
    )


def test_deviation_is_null_on_int64_overflow(spark, tmp_path):
    folder = write_corpus(
        spark, tmp_path, embeddings=[(1, [-2e6]), (2, [0.0]), (3, [2e6])]
    )
    actual = queries.whitened_embeddings(spark, folder).select("vec_id", "deviation")
    assert dict(actual.collect()) == {1: None, 2: 0, 3: None}
