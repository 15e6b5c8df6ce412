"""Test quality ranking on held-out texts, and its threshold against a sort-based quantile."""

from __future__ import annotations

from zlib import crc32

import numpy as np
import pytest

from halfstar.llm import quality, queries
from halfstar.llm.logistic import fit_logistic_regression, sigmoid
from halfstar.sources.tables import create_small_table
from tests.llm.corpus import (
    to_multiset,
    make_edge_case_rows,
    generate_text,
    table,
    write_corpus,
)

LABEL_SCHEMA = "doc_id bigint, quality int"


def make_document_text(doc_id: int) -> str:
    """Generate a document's text, deliberately corrupting every fourth one in one of three ways."""
    words = generate_text(doc_id, 30 + doc_id % 50).split()
    corrupted_texts = [
        " | ".join(words),
        "!! ".join(words).upper(),
        f"{words[0]} " * len(words),
    ]
    return " ".join(words) + "." if doc_id % 4 else corrupted_texts[doc_id % 3]


@pytest.fixture(scope="module")
def measured(spark):
    return quality.extract_features(
        table(
            spark,
            [(i, make_document_text(i)) for i in range(240)] + make_edge_case_rows(),
        )
    )


def test_ranks_held_out_corrupted_text_below_prose_and_drops_bottom_quantile(
    spark, measured
):
    labels = [(i, int(i % 4 > 0)) for i in range(160)] + [
        (None, 1),
        (200, None),
        (777, 0),
        (1, 1),
    ]
    model = quality.fit(
        measured, quality.preferences_from_labels(table(spark, labels, LABEL_SCHEMA))
    )
    rows = quality.score(measured, model, drop_share=0.2).collect()
    assert len(rows) == 240 + len(make_edge_case_rows()) and all(
        0 <= row.score <= 1 for row in rows
    )
    assert all(
        (row.score > 0.5) == (row.doc_id % 4 > 0)
        for row in rows
        if row.doc_id in range(160, 240)
    )
    threshold = sorted(row.strength for row in rows)[int(0.2 * len(rows))]
    assert all(row.keep == (row.strength >= threshold) for row in rows)
    assert len({row.score for row in rows if row.doc_id in (9_001, 9_002)}) == 1


def test_weights_minimise_pairwise_loss_and_determine_scores(spark, measured):
    pairs = [(winner, loser) for winner in range(1, 40, 2) for loser in range(0, 40, 4)]
    model = quality.fit(
        measured, create_small_table(spark, pairs, "winner bigint, loser bigint")
    )
    ramp_features = {
        doc_id: np.array(
            [
                min(max((value - low) / max(high - low, 0.001), 0), 1)
                for lows, highs in zip(model.knots, model.knots[1:])
                for value, low, high in zip(features, lows, highs)
            ]
        )
        for doc_id, features in measured.filter("doc_id BETWEEN 0 AND 239").collect()
    }
    differences = [
        ramp_features[winner] - ramp_features[loser] for winner, loser in pairs
    ]
    gradient = sum(
        difference / (1 + np.exp(difference @ model.weights))
        for difference in differences
    )
    np.testing.assert_allclose(gradient, quality.PENALTY * model.weights, atol=1e-4)
    for row in (
        quality.score(measured, model, 0).filter("doc_id BETWEEN 0 AND 239").collect()
    ):
        odds = np.exp(ramp_features[row.doc_id] @ model.weights - model.borderline)
        assert row.score == pytest.approx(odds / (1 + odds), abs=2e-4)


def test_query_predicts_held_out_labels_without_leakage(spark, tmp_path):
    held_out = [crc32(b"%d" % i) % 5 == 0 for i in range(200)]
    documents = [(i, make_document_text(i), None, None, None) for i in range(200)]
    results = []
    for flipped in (False, True):
        labels = [
            (i, int((i % 4 > 0) != (flipped and held_out[i])), 0) for i in range(200)
        ]
        corpus_dir = write_corpus(
            spark, tmp_path / str(flipped), documents=documents, labels=labels
        )
        results.append(sorted(queries.quality_scores(spark, corpus_dir).collect()))
    assert results[0] == results[1]
    assert [(row.held_out, row.predicted) for row in results[0]] == [
        (held_out[i], i % 4 > 0) for i in range(200)
    ]


def test_all_texts_tie_and_are_kept_without_preferences(spark, measured):
    preferences_df = quality.preferences_from_labels(
        create_small_table(spark, [(1, 1), (2, 1)], LABEL_SCHEMA)
    )
    scored_df = quality.score(
        measured, quality.fit(measured, preferences_df), drop_share=0.5
    )
    assert set(to_multiset(scored_df.drop("doc_id"))) == {(0.0, 0.5, True)}


def test_recovers_weights_from_noisy_preferences():
    rng = np.random.default_rng(0)
    true_weights = np.array([2.0, -1.0, 0.0])
    differences = rng.normal(size=(20_000, 3))
    first_wins = rng.random(len(differences)) < sigmoid(differences @ true_weights)
    fitted_weights = fit_logistic_regression(
        np.where(first_wins[:, None], differences, -differences), penalty=1.0
    )
    np.testing.assert_allclose(fitted_weights, true_weights, atol=0.08)
