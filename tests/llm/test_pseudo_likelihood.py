"""Test the window network's gradient against finite differences, and its scores on held-out text."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest

from halfstar.llm import pseudo_likelihood, queries
from halfstar.llm.texts import TextBatch
from halfstar.llm.window_network import WindowNetwork
from tests.compare import session_settings
from tests.llm.corpus import make_edge_case_rows, table, write_corpus

TINY_NETWORK = WindowNetwork(reach=2, embedding=3, hidden=4, n_classes=3, n_members=2)


def generate_cyclic_words(seed: int, n_words: int = 200) -> list[str]:
    """Generate words that repeat in a fixed cycle."""
    return [f"w{(seed + i) % 23}" for i in range(n_words)]


def make_random_parameters() -> np.ndarray:
    return np.random.default_rng(0).normal(size=len(TINY_NETWORK.start(np.ones(6))))


def test_context_is_bidirectional_within_text_and_excludes_target_token():
    contexts = TINY_NETWORK.contexts(
        TextBatch(np.array([0, 1, 2, 3]), np.array([0, 3, 3, 4])), np.arange(4)
    )
    assert contexts.tolist() == [[6, 6, 1, 2], [6, 0, 2, 6], [0, 1, 6, 6], [6, 6, 6, 6]]


@pytest.mark.parametrize("length", [1, 3, 20])
def test_excerpts_cover_each_token_once_with_its_context(length):
    symbols = TextBatch(np.arange(13) % 6, np.array([0, 0, 6, 7, 7, 13]))
    contexts, targets = TINY_NETWORK.examples(TINY_NETWORK.excerpts(symbols, length)[2])
    assert (contexts.tolist(), list(targets)) == (
        TINY_NETWORK.contexts(symbols, np.arange(13)).tolist(),
        list(symbols.values),
    )


def test_probabilities_sum_to_one():
    log_probs = TINY_NETWORK.log_probabilities(
        make_random_parameters(),
        np.tile([1, 6, 0, 3], (6, 1)),
        np.array([3, 0, 5, 1, 4, 2]),
    )
    assert np.exp(log_probs).sum() == pytest.approx(1)


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(1)
    parameters = make_random_parameters()
    examples = (rng.integers(0, 7, (20, 4)), rng.integers(0, 6, 20))
    gradient = np.zeros_like(parameters)
    TINY_NETWORK.log_probabilities(parameters, *examples, gradient)

    def compute_log_likelihood(step: np.ndarray) -> float:
        return TINY_NETWORK.log_probabilities(parameters + step, *examples).sum()

    numerical_gradient = [
        (compute_log_likelihood(step) - compute_log_likelihood(-step)) / 2e-6
        for step in 1e-6 * np.eye(len(gradient))
    ]
    np.testing.assert_allclose(gradient, numerical_gradient, atol=1e-5)


def test_ordered_held_out_text_has_much_lower_perplexity_than_shuffled_text(spark):
    training_df = table(
        spark,
        [(i, " ".join(generate_cyclic_words(i))) for i in range(9_000)]
        + [(None, None), (1, "")],
    )
    model = pseudo_likelihood.fit(training_df, lexicon_size=100)
    words = generate_cyclic_words(5, 150)
    rows = [
        (1, " ".join(words)),
        (2, " ".join(random.Random(0).sample(words, 150))),
        (3, " ".join(words).upper()),
    ]
    scored_rows = pseudo_likelihood.score(
        table(spark, rows + make_edge_case_rows()), model
    ).collect()
    assert len(scored_rows) == len(rows) + len(make_edge_case_rows()) and all(
        -math.inf < row[2] <= 0 for row in scored_rows
    )
    by_id = {row.doc_id: row for row in scored_rows}
    assert by_id[1].pseudo_perplexity < 2 and by_id[2].pseudo_perplexity > 23
    assert by_id[3].log_pseudo_likelihood == pytest.approx(
        by_id[1].log_pseudo_likelihood, abs=1e-3
    )
    assert [by_id[i][1:] for i in (9_001, 9_002, 9_003)] == [(0, 0.0, None)] * 3
    assert [by_id[i].n_tokens for i in (9_004, 9_005)] == [3, 45_000]


def test_scores_are_independent_of_lexicon_size(spark, either_join):
    # Synthetic words with a common suffix, so they share a bucket. Word ``i`` occurs ``1 + i % 5`` times.
    words = [f"w{i}ab" for i in range(1_500) for _ in range(1 + i % 5)]
    training_rows = [(i, " ".join(words[i::50])) for i in range(50)]
    rows = [
        *training_rows,
        (100, "w0ab"),
        (101, "w2ab"),
        (102, "unseen"),
        (103, None),
        (7, "w1ab w1ab"),
    ]
    documents_df = table(spark, rows + [(None, "w1ab w2ab w1ab")] * 40)

    def fit_and_score(lexicon_size: int) -> list[tuple]:
        model = pseudo_likelihood.fit(
            table(spark, training_rows), lexicon_size=lexicon_size
        )
        return sorted(
            row[:3]
            for row in pseudo_likelihood.score(documents_df, model)
            .fillna({"doc_id": -1})
            .collect()
        )

    small_lexicon_scores = fit_and_score(10)
    np.testing.assert_allclose(small_lexicon_scores, fit_and_score(10_000), rtol=1e-9)
    by_id = {
        doc_id: log_likelihood for doc_id, _, log_likelihood in small_lexicon_scores
    }
    assert by_id[101] - by_id[100] == pytest.approx(math.log(3), abs=1e-5)


def compute_reference_log_probability(
    model: pseudo_likelihood.MaskedLanguageModel, context: list[int], target: int
) -> float:
    embeddings, hidden_weights, class_weights, member_weights = model.network._views(
        model.parameters.astype(float)
    )
    hidden = np.append(np.maximum(hidden_weights @ embeddings[context].ravel(), 0), 1)
    class_idx, member_idx = divmod(target, model.network.n_members)
    class_exp_logits = np.exp(class_weights @ hidden)
    member_exp_logits = np.exp(member_weights[class_idx] @ hidden)
    return math.log(
        class_exp_logits[class_idx]
        / class_exp_logits.sum()
        * member_exp_logits[member_idx]
        / member_exp_logits.sum()
    )


def test_query_matches_per_token_reference_regardless_of_partitioning(spark, tmp_path):
    rng = random.Random(1)
    texts = [
        [
            word if rng.random() < 0.8 else f"r{rng.randrange(900)}"
            for word in generate_cyclic_words(i)
        ]
        for i in range(100)
    ]
    rows = [(i, " ".join(words)) for i, words in enumerate(texts)]
    corpus_dir = write_corpus(
        spark, tmp_path, documents=[(*row, None, None, None) for row in rows]
    )
    scored_rows = sorted(queries.pseudo_likelihood_scores(spark, corpus_dir).collect())
    with session_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        model = pseudo_likelihood.fit(table(spark, rows).repartition(23))

    # Each of the 128 buckets reserves a pseudocount of one for unseen tokens.
    word_counts = Counter(word for words in texts for word in words)
    symbol_counts = Counter(range(128))
    symbols = dict(
        zip(
            word_counts,
            model.lexicon.encode([word.encode() for word in word_counts])[
                0
            ].values.tolist(),
        )
    )
    for word, n in word_counts.items():
        symbol_counts[symbols[word]] += n
    for row, words in zip(scored_rows, texts, strict=True):
        padded = [512, 512, *map(symbols.get, words), 512, 512]
        expected = 0.0
        for i, word in enumerate(words):
            expected += compute_reference_log_probability(
                model, padded[i : i + 2] + padded[i + 3 : i + 5], symbols[word]
            )
            expected += math.log(word_counts[word] / symbol_counts[symbols[word]])
        assert row[1:] == pytest.approx(
            (len(words), expected, math.exp(-expected / len(words))), rel=1e-3
        )
