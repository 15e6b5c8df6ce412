"""Score document quality from pairwise preferences with a Bradley-Terry model.

A text's *strength* is a linear function of its features, and one text is preferred to another with
probability ``sigmoid(difference of strengths)``. The weights minimise the logistic loss on the feature
differences of preference pairs. Features are language-agnostic statistics of characters, words, lines and
repetition. Each is piecewise-linearly encoded with knots at its quantiles, so that both low and high values can
be penalised. The lowest-scoring fraction of the whole corpus is then flagged for removal.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, xxhash64

from halfstar.llm.documents import Batches, collect_columns, sample_labels, map_texts
from halfstar.llm.logistic import fit_logistic_regression, sigmoid
from halfstar.llm.segments import iter_segment_batches
from halfstar.llm.texts import TextBatch, ngram_hashes
from halfstar.operators.batches import to_matrix, to_vectors
from halfstar.operators.entities import aggregate
from halfstar.sources.scratch import materialize

MAX_PAIRS = 20_000
PENALTY = 1.0
_PAIRS_PER_DOCUMENT = 8
_N_RAMPS = 6
# Strengths are quantised to this many steps per unit, so that their histogram is small and their quantiles are exact.
_STRENGTH_STEPS = 1_000
_SPACE, _NEWLINE, _LOWER, _UPPER, _DIGIT, _STOP, _PUNCTUATION, _SYMBOL = _KINDS = range(
    8
)


def _classify_character(character: str) -> int:
    if character.isspace():
        return _NEWLINE if character == "\n" else _SPACE
    if character.isalnum():
        return (
            _UPPER if character.isupper() else _LOWER if character.isalpha() else _DIGIT
        )
    return (
        _STOP
        if character in ".,"
        else _PUNCTUATION if character in "!?;:'\"()-" else _SYMBOL
    )


def _count_repeats(
    hashes: np.ndarray, row_indices: np.ndarray, n_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's total number of duplicate hashes, and the number of duplicates of its most frequent hash."""
    shift = np.uint64(63 - n_rows.bit_length())
    keys, counts = np.unique(
        row_indices.astype(np.uint64) << shift | hashes >> (np.uint64(64) - shift),
        return_counts=True,
    )
    row_indices = (keys >> shift).astype(np.int64)
    max_repeats = np.zeros(n_rows, np.int64)
    np.maximum.at(max_repeats, row_indices, counts - 1)
    return np.bincount(row_indices, counts - 1, n_rows), max_repeats


def _count_segment_features(
    segments: Sequence[bytes],
) -> tuple[np.ndarray, np.ndarray, TextBatch]:
    """Return the character class counts, word shape counts and word hashes of each segment."""
    texts = TextBatch.of_characters(segments)
    n_segments = len(segments)
    char_classes = texts.map_characters(_classify_character, np.uint8)
    spans = texts.runs(char_classes > _NEWLINE)
    row_indices = spans.rows
    word_lengths = spans.ends - spans.starts
    shape_masks = (
        word_lengths == 1,
        word_lengths <= 3,
        word_lengths > 12,
        char_classes[spans.starts] == _UPPER,
        char_classes[spans.ends - 1] >= _PUNCTUATION,
    )
    return (
        np.bincount(
            texts.rows * len(_KINDS) + char_classes, minlength=n_segments * len(_KINDS)
        )
        .reshape(n_segments, -1)
        .T,
        np.array([np.bincount(row_indices, mask, n_segments) for mask in shape_masks]),
        TextBatch(texts.range_hasher()(spans.starts, spans.ends), spans.offsets),
    )


def _repeated_line_share(text: bytes) -> float:
    lines = list(filter(None, text.split(b"\n")))
    return (len(lines) - len(set(lines))) / max(len(lines), 1)


def _extract_batch_features(raw: list[bytes]) -> dict[str, pa.Array]:
    """Compute each text's character class fractions, word shape and repetition rates, and log word count."""
    class_counts, shape_counts, words = zip(
        *map(_count_segment_features, iter_segment_batches(raw))
    )
    class_counts = sum(class_counts)
    shape_counts = sum(shape_counts)
    words = TextBatch.joined(words)
    row_indices = words.rows
    n_rows = len(raw)
    is_trigram_start = words.has_room(3)
    word_level_counts = [
        *shape_counts,
        np.bincount(
            row_indices,
            (words.values == np.roll(words.values, -1)) & words.has_room(2),
            n_rows,
        ),
        *_count_repeats(words.values, row_indices, n_rows),
        _count_repeats(
            ngram_hashes(words.values, 3)[is_trigram_start[:-2]],
            row_indices[is_trigram_start],
            n_rows,
        )[0],
    ]
    features = [
        *(class_counts / np.maximum(class_counts.sum(axis=0), 1)),
        *(np.array(word_level_counts) / np.maximum(words.lengths, 1)),
        list(map(_repeated_line_share, raw)),
        np.log1p(words.lengths),
    ]
    return {"features": to_vectors(np.column_stack(features).astype(np.float32))}


def extract_features(documents: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and ``features``, materialized for reuse in fitting and scoring.

    All features are 0 for a null or empty text.
    """
    return materialize(
        map_texts(documents, _extract_batch_features, "features array<float>", "doc_id")
    )


def _piecewise_linear_encode(features: np.ndarray, knots: np.ndarray) -> np.ndarray:
    """Expand each feature into ramp functions, each rising from 0 to 1 between two adjacent knots."""
    scaled = (features[:, None, :] - knots[:-1]) / np.maximum(
        np.diff(knots, axis=0), 1e-3
    )
    return np.clip(scaled, 0, 1).reshape(len(features), -1)


@dataclass(frozen=True)
class QualityModel:
    """A linear model over features that are piecewise-linearly encoded at ``knots``.

    ``borderline`` is the decision threshold that best separates winners from losers.
    """

    knots: np.ndarray
    weights: np.ndarray
    borderline: float

    def strengths(self, features: np.ndarray) -> np.ndarray:
        """Return the log-odds of being preferred to a text at the threshold, or 0 if fitted on no preferences."""
        if not self.weights.size:
            return np.zeros(len(features))
        return (
            _piecewise_linear_encode(features, self.knots) @ self.weights
            - self.borderline
        )


def preferences_from_labels(labels: DataFrame, max_pairs: int = MAX_PAIRS) -> DataFrame:
    """Build up to ``max_pairs`` pairs of a ``winner`` (``quality`` 1) and a ``loser`` (0), sampling IDs evenly."""
    doc_ids, label_values = collect_columns(
        sample_labels(labels, "quality", max_pairs // 2)
    )
    ids_by_class = [
        np.sort(doc_ids[label_values == 1]),
        np.sort(doc_ids[label_values == 0]),
    ]
    rng = np.random.default_rng(0)
    n_pairs = (
        min(max_pairs, _PAIRS_PER_DOCUMENT * max(map(len, ids_by_class)))
        if all(map(len, ids_by_class))
        else 0
    )
    winner_ids, loser_ids = (
        rng.permutation(np.resize(class_ids, n_pairs)) for class_ids in ids_by_class
    )
    return labels.sparkSession.createDataFrame(
        pa.table({"winner": winner_ids, "loser": loser_ids})
    )


def fit(
    features_df: DataFrame,
    preferences: DataFrame,
    max_pairs: int = MAX_PAIRS,
    penalty: float = PENALTY,
) -> QualityModel:
    """Fit a model to a sample of up to ``max_pairs`` (``winner``, ``loser``) pairs of documents in ``features_df``.

    Pairs with a null or unknown ID are skipped. If an ID has several feature rows, only one of them is used.
    """
    sampled_pairs = (
        preferences.select("winner", "loser")
        .dropna()
        .orderBy(xxhash64("winner", "loser"))
        .limit(max_pairs)
    )
    pairs = np.array(collect_columns(sampled_pairs))
    sampled_ids = features_df.sparkSession.createDataFrame(
        pa.table({"doc_id": np.unique(pairs)})
    )
    matched_features = aggregate(
        features_df.join(broadcast(sampled_ids), "doc_id"),
        ["doc_id"],
        features="min(features)",
    )
    doc_ids, features = matched_features.toArrow().sort_by("doc_id").columns
    winner_indices, loser_indices = np.searchsorted(
        doc_ids, pairs[:, np.isin(pairs, doc_ids).all(axis=0)]
    )
    if not len(winner_indices):
        return QualityModel(np.empty(0), np.empty(0), 0.0)
    features = to_matrix(features.combine_chunks())
    knots = np.quantile(features, np.linspace(0, 1, _N_RAMPS + 1), axis=0)
    encoded = _piecewise_linear_encode(features, knots)
    weights = fit_logistic_regression(
        encoded[winner_indices] - encoded[loser_indices], penalty
    )
    strengths = encoded @ weights
    signs = np.repeat([1.0, -1.0], len(winner_indices))
    (threshold,) = fit_logistic_regression(
        -signs[:, None],
        1e-6,
        signs * strengths[np.append(winner_indices, loser_indices)],
    )
    return QualityModel(knots, weights, float(threshold))


def score(features_df: DataFrame, model: QualityModel, drop_share: float) -> DataFrame:
    """Return ``doc_id``, ``strength``, ``score`` and ``keep`` for each row.

    ``score`` is the probability of being preferred to a text at the model's decision threshold. ``keep`` is false
    below the exact ``drop_share`` quantile of all strengths. Ties at the quantile are kept, so at most that
    fraction of rows is dropped.
    """
    if not 0 <= drop_share < 1:
        raise ValueError("drop_share must be at least 0 and below 1")

    def score_batches(batches: Batches) -> Batches:
        for batch in batches:
            strength = (
                np.round(
                    model.strengths(to_matrix(batch["features"])) * _STRENGTH_STEPS
                )
                / _STRENGTH_STEPS
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "strength": strength,
                    "score": sigmoid(strength),
                }
            )

    scored_df = features_df.selectExpr("bigint(doc_id) AS doc_id", "features")
    scored_df = scored_df.mapInArrow(
        score_batches, "doc_id bigint, strength double, score double"
    )
    strengths, counts = collect_columns(
        scored_df.groupBy("strength").count().orderBy("strength")
    )
    retained_strengths = strengths[
        np.cumsum(counts) > math.floor(drop_share * counts.sum())
    ]
    return scored_df.withColumn(
        "keep", col("strength") >= float(retained_strengths.min(initial=math.inf))
    )
