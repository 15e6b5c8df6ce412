"""Test the CRF against brute-force enumeration of tag sequences, and the toxicity model on held-out data."""

from __future__ import annotations

import random
from itertools import product
from zlib import crc32

import numpy as np
import pytest
from xxhash import xxh64_digest

from halfstar.llm import crf, queries, segments, toxicity
from halfstar.llm.documents import text_bytes
from tests.llm.corpus import make_edge_case_rows, generate_text, table, write_corpus

# Fictional insults, used only for testing.
INSULTS = ["grobnik", "Zlorp", "fnärd"]
LABEL_SCHEMA = "doc_id bigint, toxic int"


def make_text_with_spans(doc_id: int) -> tuple[str, list[tuple[int, int]]]:
    """Return a text and its toxic span offsets. Every third document contains two consecutive insults."""
    prefix = f"😀 {generate_text(doc_id, 20)}, "
    suffix = f"! {generate_text(doc_id + 1_000, 25)}"
    insult = (
        " ".join(random.Random(doc_id).choices(INSULTS, k=2)) if doc_id % 3 == 0 else ""
    )
    return prefix + insult + suffix, (
        [(len(prefix), len(prefix + insult))] if insult else []
    )


def test_crf_marginals_and_gradient_match_brute_force():
    rng = np.random.default_rng(0)
    offsets = np.array([0, 0, 1, 8, 8, 11])
    model = crf.LinearChainCRF(
        rng.normal(0, 2, 12), np.array([-0.5]), rng.normal(size=(2, 2))
    )
    tokens = crf.TokenSequences(rng.integers(0, 12, (2, 11)), offsets)
    tags = rng.integers(0, 2, 11)
    scores = model.weights[tokens.features].sum(axis=0) + model.bias
    marginals = []
    expected_gradient = np.zeros((2, 2))
    for start, end in zip(offsets, offsets[1:]):
        tag_sequences = np.array(list(product((0, 1), repeat=end - start)), int)
        potentials = np.exp(
            tag_sequences @ scores[start:end]
            + model.transitions[tag_sequences[:, :-1], tag_sequences[:, 1:]].sum(axis=1)
        )
        marginals += list(potentials @ tag_sequences / potentials.sum())
        np.add.at(expected_gradient, (tags[start:end][:-1], tags[start:end][1:]), 1)
        np.add.at(
            expected_gradient,
            (tag_sequences[:, :-1], tag_sequences[:, 1:]),
            -potentials[:, None] / potentials.sum(),
        )
    residuals, actual_gradient = model.gradient(tokens, tags)
    np.testing.assert_allclose(
        [model.marginals(tokens), tags - residuals], [marginals] * 2, atol=1e-12
    )
    np.testing.assert_allclose(actual_gradient, expected_gradient, atol=1e-12)


def test_score_and_spans_match_brute_force_marginals():
    rng = np.random.default_rng(1)
    words = generate_text(1, 8).split()
    crf_model = crf.LinearChainCRF(
        rng.normal(size=crf.N_FEATURES), np.array([-0.5]), rng.normal(size=(2, 2))
    )
    emissions = [
        crf_model.weights[
            toxicity._WordFeatures.of([word.encode()]).sequences.features
        ].sum()
        - 0.5
        for word in words
    ]
    tag_sequences = np.array(list(product((0, 1), repeat=len(words))))
    potentials = np.exp(
        tag_sequences @ emissions
        + crf_model.transitions[tag_sequences[:, :-1], tag_sequences[:, 1:]].sum(axis=1)
    )
    marginals = potentials @ tag_sequences / potentials.sum()
    sum_of_squares = (marginals**2).sum()
    logit = (
        -2
        + marginals.max()
        + 0.5 * np.log(1 + sum_of_squares)
        + 0.25 * np.log(1 + 100 * sum_of_squares / (len(words) + 10))
    )
    actual = toxicity.ToxicityModel(crf_model, np.array([-2, 1, 0.5, 0.25])).tag(
        [(text := " ".join(words)).encode()]
    )
    assert actual["score"] == pytest.approx([1 / (1 + np.exp(-logit))])
    flagged_words = [
        word
        for span in actual["spans"][0].as_py()
        for word in text[span["start"] : span["end"]].split()
    ]
    assert flagged_words == [
        word for word, marginal in zip(words, marginals) if marginal > 0.5
    ]


def test_toxicity_query_predicts_held_out_labels_without_leakage(spark, tmp_path):
    held_out = [crc32(b"%d" % i) % 4 == 2 for i in range(200)]
    documents = [(i, make_text_with_spans(i)[0], None, None, None) for i in range(200)]
    results = []
    for flipped in (False, True):
        labels = [
            (i, 0, int((i % 3 == 0) != (flipped and held_out[i]))) for i in range(200)
        ]
        folder = write_corpus(
            spark, tmp_path / str(flipped), documents=documents, labels=labels
        )
        results.append(sorted(queries.toxicity_scores(spark, folder).collect()))
    assert results[0] == results[1]
    assert [(row.held_out, row.predicted) for row in results[0]] == [
        (held_out[i], i % 3 == 0) for i in range(200)
    ]


def assert_finds_insults(spark, model: toxicity.ToxicityModel) -> None:
    held_out = [(i, make_text_with_spans(i)[0]) for i in range(300, 360)]
    scored_rows = toxicity.score(
        table(spark, held_out + make_edge_case_rows()), model
    ).collect()
    assert len(scored_rows) == len(held_out) + len(make_edge_case_rows())
    for row in scored_rows:
        expected = (
            make_text_with_spans(row.doc_id)[1] if row.doc_id in range(300, 360) else []
        )
        assert [span[:2] for span in row.spans] == expected
        assert 0.5 < row.score <= 1 if expected else 0 <= row.score < 0.3


def test_learns_spans_from_document_level_labels(spark):
    labels = [(i, int(i % 3 == 0)) for i in range(150)] + [
        (None, 1),
        (9_001, 0),
        (9_002, None),
        (9_006, 0),
        (0, 1),
    ]
    documents = table(
        spark,
        [(i, make_text_with_spans(i)[0]) for i in range(150)] + make_edge_case_rows(),
    )
    assert_finds_insults(
        spark, toxicity.fit(documents, table(spark, labels, LABEL_SCHEMA))
    )


@pytest.mark.parametrize("segment_bytes", [segments.SEGMENT_BYTES, 100])
def test_learns_spans_from_span_annotations(spark, monkeypatch, segment_bytes):
    monkeypatch.setattr(segments, "SEGMENT_BYTES", segment_bytes)
    schema = "doc_id bigint, text string, spans array<struct<start int, end int>>"
    annotated = spark.createDataFrame(
        [(i, *make_text_with_spans(i)) for i in range(90)] + [(90, "unlabelled", None)],
        schema,
    )
    assert_finds_insults(spark, toxicity.fit_to_spans(annotated))


def test_sample_deduplicates_texts_and_stops_at_per_class_byte_budget(spark):
    texts = [make_text_with_spans(i)[0] for i in range(60)]
    rows = [*enumerate(texts), *((i + 60, text) for i, text in enumerate(texts))] * 3
    labels = table(spark, [(i, int(i % 3 == 0)) for i in range(120)], LABEL_SCHEMA)
    sample = toxicity._collect_sample(
        table(spark, rows).select("doc_id", text_bytes()), labels, 100, 2_000
    )

    expected, bytes_per_class = [], [0, 0]
    for i in sorted(
        range(60),
        key=lambda i: int.from_bytes(
            xxh64_digest(texts[i].encode(), 42), "big", signed=True
        ),
    ):
        if bytes_per_class[label := int(i % 3 == 0)] < 2_000:
            expected.append((i, label, texts[i].encode()))
            bytes_per_class[label] += len(texts[i].encode())
    assert 2 < len(expected) < 40
    assert [
        (row["doc_id"], row["label"], row["text"])
        for batch in sample
        for row in batch.to_pylist()
    ] == expected


def test_model_fit_without_labels_predicts_non_toxic(spark):
    documents = table(spark, [(1, make_text_with_spans(3)[0]), (2, None)])
    scored_rows = toxicity.score(
        documents, toxicity.fit(documents, table(spark, [], LABEL_SCHEMA))
    ).collect()
    assert [(row.score < 0.3, row.spans) for row in scored_rows] == [(True, [])] * 2
