"""Test that splitting texts into segments preserves results and keeps task memory close to the text size."""

from __future__ import annotations

import tracemalloc
from collections.abc import Callable
from unittest.mock import patch

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from halfstar.llm import (
    crf,
    decontamination,
    language,
    pseudo_likelihood,
    quality,
    segments,
    simhash,
    toxicity,
)
from halfstar.llm.window_network import WindowNetwork
from tests.llm.corpus import generate_text

RNG = np.random.default_rng(0)
TOXICITY_MODEL = toxicity.ToxicityModel(
    crf.LinearChainCRF(
        RNG.normal(0, 2, crf.N_FEATURES),
        np.array([0.0]),
        np.array([[1.0, -1.5], [-0.5, 2.0]]),
    ),
    np.array([-1.0, 1.0, 0.3, -0.2]),
)
TOXICITY_MODEL.chain.weights[0] = 0
MASKED_MODEL = pseudo_likelihood.MaskedLanguageModel(
    pseudo_likelihood.Lexicon(
        pd.Index([0]), RNG.integers(0, 512, 129), -RNG.random(129)
    ),
    WindowNetwork(),
    RNG.normal(0, 0.3, len(WindowNetwork().start(np.ones(512)))),
)
# Deliberately includes a byte that is not valid UTF-8.
TEXT_FRAGMENTS = [
    b"a",
    b"B",
    b"kalomi",
    "é".encode(),
    "😀".encode(),
    b"\xe2",
    b"7",
    b"!",
    b" ",
    b" ",
    b" ",
    b"\n",
    b"\t\x0b",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=60).map(b"".join),
    min_size=1,
    max_size=4,
)


def gram_counts(texts: list[bytes]) -> np.ndarray:
    return np.column_stack(language._count_ngrams(texts))


def fingerprints(texts: list[bytes]) -> list:
    return [
        simhash._compute_fingerprints(width, texts)["fingerprint"].view(np.uint8)
        for width in (1, 3)
    ]


def quality_features(texts: list[bytes]) -> list:
    return quality._extract_batch_features(texts)["features"].to_pylist()


def likelihoods(texts: list[bytes]) -> list:
    return list(MASKED_MODEL.score(texts).values())


def toxic_spans(texts: list[bytes]) -> list:
    tagged = TOXICITY_MODEL.tag(texts)
    spans = [
        (row_idx, *span.values())
        for row_idx, row_spans in enumerate(tagged["spans"].to_pylist())
        for span in row_spans
    ]
    return [*tagged["score"], *np.ravel(spans)]


def windows(texts: list[bytes], bitmap: np.ndarray | None) -> tuple[list, set]:
    winnowed = decontamination._winnow([1, 2, 4], bitmap, texts)
    marks = [
        (row_idx, *mark.values())
        for row_idx, row_marks in enumerate(winnowed["marks"].to_pylist())
        for mark in row_marks
    ]
    return winnowed["n_words"].tolist(), {
        (
            row_idx,
            fingerprint,
            start + offset,
            *passage.split()[offset : offset + width],
        )
        for row_idx, fingerprint, start, width, passage in marks
        for offset in range(len(passage.split()) - width + 1)
    }


def call_with_segment_size(n_bytes: int, function: Callable, *args: object) -> object:
    with patch.object(segments, "SEGMENT_BYTES", n_bytes):
        return function(*args)


@pytest.mark.parametrize(
    "function", [gram_counts, fingerprints, quality_features, likelihoods, toxic_spans]
)
@settings(deadline=None, database=None)
@given(TEXTS, st.integers(1, 12))
def test_results_are_independent_of_segment_size(function, texts, n_bytes):
    np.testing.assert_allclose(
        call_with_segment_size(n_bytes, function, texts), function(texts), rtol=1e-9
    )


@pytest.mark.parametrize("bitmap", [None, np.array([-1])], ids=["items", "documents"])
@settings(deadline=None, database=None)
@given(TEXTS, st.integers(1, 12))
def test_windows_are_unchanged_across_segment_boundaries(bitmap, texts, n_bytes):
    assert call_with_segment_size(n_bytes, windows, texts, bitmap) == windows(
        texts, bitmap
    )


@pytest.mark.parametrize(
    "function",
    [
        gram_counts,
        fingerprints,
        likelihoods,
        toxicity.ToxicityModel(
            crf.LinearChainCRF(
                TOXICITY_MODEL.chain.weights, np.array([-30.0]), np.eye(2)
            ),
            np.zeros(4),
        ).tag,
        lambda texts: windows(texts, np.array([0])),
    ],
)
def test_peak_memory_is_small_multiple_of_text_size(function):
    text = generate_text(1, 1_000).encode() * 200
    tracemalloc.start()
    try:
        call_with_segment_size(10_000, function, [text])
        assert tracemalloc.get_traced_memory()[1] < 6 * len(text)
    finally:
        tracemalloc.stop()
