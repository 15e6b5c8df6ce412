"""Test language identification on held-out texts and edge cases, and against reference cosine similarities."""

from __future__ import annotations

import random
from string import ascii_lowercase
from zlib import crc32

import numpy as np
import pytest

from halfstar.llm import language, queries
from tests.llm.corpus import (
    SYLLABLES,
    to_multiset,
    make_edge_case_rows,
    generate_text,
    table,
    write_corpus,
)

LABELLED_DOC_SCHEMA = "doc_id bigint, text string, lang string"


@pytest.fixture(scope="module")
def model(spark) -> language.LanguageModel:
    rows = [
        (i, generate_text(i, 40 + i % 20, lang), lang)
        for lang in SYLLABLES
        for i in range(40)
    ]
    edge_case_rows = [
        (1, None, "dd"),
        (2, "123", "dd"),
        (3, "unlabelled words", None),
        (None, generate_text(0, 40), "aa"),
    ]
    return language.fit(
        table(spark, rows + edge_case_rows, LABELLED_DOC_SCHEMA), sample_per_language=25
    )


def test_each_language_has_multiple_unit_norm_centroids(model):
    block = model.block(0)
    assert set(block.languages) == set(SYLLABLES) and len(block.languages) >= 2 * len(
        SYLLABLES
    )
    np.testing.assert_allclose(np.linalg.norm(block.centroids, axis=1), 1, rtol=1e-4)


def test_identifies_language_of_unseen_texts_of_any_length(spark, model):
    cases = [(lang, n_words) for lang in SYLLABLES for n_words in (2, 5, 50, 5_000)]
    rows = [
        (i, generate_text(100 + i, n_words, lang))
        for i, (lang, n_words) in enumerate(cases)
    ]
    predictions_df = (
        language.identify_languages(table(spark, rows), model)
        .filter("score > 0 AND score <= 1")
        .drop("score")
    )
    assert to_multiset(predictions_df) == to_multiset(
        (i, lang, False) for i, (lang, _) in enumerate(cases)
    )


def test_rejects_unknown_languages_and_texts_without_letters(spark, model):
    rows = [
        (1, "жил был пёс да кот " * 30),
        (2, "xyzzy wyrd qophs crwth " * 30),
        *make_edge_case_rows(),
    ]
    documents_df = table(spark, rows)
    predictions = language.identify_languages(documents_df, model).collect()
    expected_undetermined = [
        (doc_id, "und", 0.0, True) for doc_id in (9_001, 9_002, 9_003, 9_004, None)
    ]
    assert to_multiset(
        row for row in predictions if row.lang_pred == "und"
    ) == to_multiset(expected_undetermined)
    assert [
        row.rejected for row in predictions if row.doc_id in (1, 2, 9_005, 9_006)
    ] == [True, True, False, False, False]
    identified_df = language.drop_unidentified(documents_df, model)
    assert identified_df.columns == documents_df.columns
    assert to_multiset(identified_df.select("doc_id")) == to_multiset(
        row[:1] for row in predictions if not row.rejected
    )


def test_rejects_language_excluded_from_training(spark):
    rows = [
        (i, generate_text(i, 60, lang), lang)
        for i, lang in enumerate(list(SYLLABLES) * 30)
    ]
    documents_df = table(spark, rows, LABELLED_DOC_SCHEMA)
    identified_df = language.drop_unidentified(
        documents_df, language.fit(documents_df.filter("lang != 'cc'"))
    )
    assert to_multiset(identified_df.select("lang")) == to_multiset(
        [("aa",), ("bb",)] * 30
    )


def test_learns_language_from_duplicates_of_single_text(spark):
    duplicates_df = spark.range(600).selectExpr(
        "id AS doc_id", "'kalo mine' AS text", "'aa' AS lang"
    )
    assert list(
        language.fit(duplicates_df, sample_per_language=1).block(0).languages
    ) == ["aa"]


def test_model_fit_without_labels_accepts_texts_with_letters(spark):
    documents_df = table(
        spark, [(1, "some words", None), (2, None, None)], LABELLED_DOC_SCHEMA
    )
    predictions_df = language.identify_languages(
        documents_df, language.fit(documents_df)
    )
    assert to_multiset(predictions_df) == to_multiset(
        [(1, "und", 0.0, False), (2, "und", 0.0, True)]
    )


def test_scores_600_languages_in_multiple_blocks(spark):
    def make_text(lang: int, seed: int) -> str:
        """Generate text in a synthetic language with a five-word vocabulary."""
        letters = "".join(random.Random(lang).choices(ascii_lowercase, k=30))
        return " ".join(
            random.Random(seed).choices([letters[i::5] for i in range(5)], k=20)
        )

    rows = [(i, make_text(i % 600, i), f"l{i % 600}") for i in range(1_800)]
    model = language.fit(table(spark, rows[:1_200], LABELLED_DOC_SCHEMA))
    predictions_df = language.identify_languages(
        table(spark, rows[1_200:], LABELLED_DOC_SCHEMA), model
    )
    assert model.n_blocks > 1 and to_multiset(
        predictions_df.select("doc_id", "lang_pred")
    ) == to_multiset(row[::2] for row in rows[1_200:])


def test_predictions_are_independent_of_block_size(spark, as_if_large):
    rows = [
        (i, generate_text(i, 60, lang), lang)
        for i, lang in enumerate(list(SYLLABLES) * 15)
    ]
    documents_df = table(
        spark,
        rows
        + [(*row, None) for row in [(50, "xyzzy crwth " * 30), *make_edge_case_rows()]],
        LABELLED_DOC_SCHEMA,
    )
    single_block_model, multi_block_model = (
        language.fit(documents_df, block_centroids=size) for size in (512, 3)
    )
    predictions = [
        to_multiset(language.identify_languages(documents_df, model).drop("score"))
        for model in (single_block_model, multi_block_model)
    ]
    assert multi_block_model.n_blocks == 4 and predictions[0] == predictions[1]
    identified_df = language.drop_unidentified(documents_df, multi_block_model)
    assert identified_df.columns == documents_df.columns and to_multiset(
        identified_df
    ) == to_multiset(language.drop_unidentified(documents_df, single_block_model))


def plain_counts(text: str) -> np.ndarray:
    """Count bigrams and trigrams of letters and word boundaries, hashed with the first three xxHash32 primes."""
    codes = [ord(c) if c.isalpha() else 0 for c in f"  {text.lower()} "]
    counts = np.zeros(1 << 14)
    for first, second, third in zip(codes, codes[1:], codes[2:]):
        bigram_hash = (second * 0x9E3779B1 + third) * 0x85EBCA77
        for ngram_hash in (
            bigram_hash,
            (bigram_hash + first) * 0xC2B2AE3D if second else 0,
        ):
            counts[ngram_hash % 2**32 >> 18] += 1
    return counts[1:]


def test_query_returns_nearest_neighbor_cosine_and_ignores_held_out_labels(
    spark, tmp_path
):
    split_ids = [
        [i for i in range(60) if (crc32(b"%d" % i) % 3 == 1) == held_out][:12]
        for held_out in (False, True)
    ]
    langs = list(SYLLABLES) * 4
    texts = [
        generate_text(i, 30, lang)
        for split in split_ids
        for i, lang in zip(split, langs)
    ]
    rows = [
        (i, text, lang, None, None)
        for i, text, lang in zip(
            split_ids[0] + split_ids[1], texts, langs + ["wrong"] * 12
        )
    ]
    predictions = queries.language_predictions(
        spark, write_corpus(spark, tmp_path, documents=rows)
    ).collect()

    # With only four training texts per language, each text becomes its own centroid.
    counts = np.array(list(map(plain_counts, texts)))
    vectors = np.sqrt(counts) * (1 - np.log(0.001 + (counts[:12] > 0).mean(axis=0)))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    assert {row.doc_id: row[1:4] for row in predictions} == {
        i: (
            i in split_ids[1],
            langs[cosines.argmax()],
            pytest.approx(cosines.max(), abs=1e-5),
        )
        for i, cosines in zip(split_ids[0] + split_ids[1], vectors @ vectors[:12].T)
    }
