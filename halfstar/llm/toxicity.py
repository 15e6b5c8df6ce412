"""Toxic span detection and document scoring with a word-level conditional random field (CRF).

The CRF is trained on token labels. These come from annotated spans or, when only document labels exist, from
*cues*: words and prefixes that are much more frequent in toxic documents than in clean ones, by a statistically
significant margin. There is no built-in word list. A document's forward-backward marginals give its toxic spans,
and a logistic regression on their peak, mass and density gives its score.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import cycle, islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from halfstar.llm import crf
from halfstar.llm.documents import (
    sample_labels,
    map_texts,
    text_bytes,
    iter_text_chunks,
)
from halfstar.llm.logistic import fit_logistic_regression, sigmoid
from halfstar.llm.segments import iter_segment_batches
from halfstar.llm.texts import Spans, TextBatch, build_list_column, mix64

SAMPLE_PER_CLASS = 4_000
SAMPLE_BYTES_PER_CLASS = 16_000_000
_PREFIX_LENGTHS = (4, 5, 6, 7)
_MIN_CUE_RATIO = 20
_CONTEXT_BITS = 25
_EPOCHS, _MIN_STEPS = 2, 40
_PRIOR_LOG_ODDS = -6.0
_SCORE_SCHEMA = (
    "score double, spans array<struct<start bigint, end bigint, probability double>>"
)


@dataclass(frozen=True)
class _WordFeatures:
    """The spans, hashes and CRF features of the words in a batch of texts."""

    texts: TextBatch
    spans: Spans
    hashes: np.ndarray
    sequences: crf.TokenSequences

    @classmethod
    def of(cls, raw_texts: Sequence[bytes]) -> _WordFeatures:
        """Tokenise into lowercase alphanumeric words. The features are hashes of each word and its proper prefixes."""
        texts = TextBatch.of_characters(raw_texts).folded(str.isalnum)
        spans = texts.runs(texts.values != 0)
        hash_ranges = texts.range_hasher()
        hashes = hash_ranges(spans.starts, spans.ends)
        lengths = spans.ends - spans.starts
        starts = spans.starts
        prefix_hashes = [
            ~hash_ranges(starts, starts + np.minimum(lengths, n)) * (lengths > n)
            for n in _PREFIX_LENGTHS
        ]
        features = (
            np.array([hashes, *prefix_hashes]) & np.uint64(crf.N_FEATURES - 1)
        ).view(np.int64)
        return cls(texts, spans, hashes, crf.TokenSequences(features, spans.offsets))


def _iter_marginals(
    chain: crf.LinearChainCRF, raw_texts: list[bytes]
) -> Iterator[tuple[_WordFeatures, np.ndarray]]:
    """Yield the words of each segment batch with their marginals, conditioned on the whole text.

    A backward pass over the later batches runs first to compute the backward messages.
    """
    segment_batches = list(iter_segment_batches(raw_texts))
    forward_msg = np.ones(len(raw_texts))
    backward_msgs = [forward_msg]
    for segments in reversed(segment_batches[1:]):
        backward_msgs.append(
            chain.between(
                _WordFeatures.of(segments).sequences, forward_msg, backward_msgs[-1]
            ).for_previous
        )
    for words in map(_WordFeatures.of, segment_batches):
        posterior = chain.between(words.sequences, forward_msg, backward_msgs.pop())
        forward_msg = posterior.for_next
        yield words, posterior.marginals


def _merge_toxic_spans(flagged: np.ndarray, n_texts: int) -> pa.Array:
    """Merge adjacent toxic words into spans.

    ``flagged`` has one column per word, holding its text index, word index within the text, start, end and marginal.
    """
    *positions, marginals = flagged[:, np.argsort(flagged[0], kind="stable")]
    rows, word_indices, starts, ends = np.array(positions, np.int64)
    is_start = (np.diff(rows, prepend=-1) != 0) | (
        np.diff(word_indices, prepend=0) != 1
    )
    span_ids = np.cumsum(is_start) - 1
    probability = np.bincount(span_ids, marginals) / np.bincount(span_ids)
    return build_list_column(
        rows[is_start],
        n_texts,
        start=starts[is_start],
        end=ends[np.roll(is_start, -1)],
        probability=probability,
    )


def _read(
    chain: crf.LinearChainCRF, raw_texts: list[bytes]
) -> tuple[np.ndarray, pa.Array]:
    """Return the calibration features and toxic spans of each text.

    The features are an intercept and the peak, mass and density of the marginals. Marginals are squared before
    summing so that many small values do not inflate the score.
    """
    (peak, mass, n_words, n_characters), flagged = np.zeros((4, len(raw_texts))), []
    for words, marginals in _iter_marginals(chain, raw_texts):
        spans, rows = words.spans, words.spans.rows
        np.maximum.at(peak, rows, marginals)
        mass += np.bincount(rows, marginals**2, len(raw_texts))
        toxic = np.flatnonzero(marginals > 0.5)
        row = rows[toxic]
        word_indices = n_words[row] + toxic - spans.offsets[row]
        shift = n_characters[row] - words.texts.offsets[row]
        flagged.append(
            [
                row,
                word_indices,
                spans.starts[toxic] + shift,
                spans.ends[toxic] + shift,
                marginals[toxic],
            ]
        )
        n_words += spans.counts
        n_characters += words.texts.lengths
    features = np.column_stack(
        [
            np.ones(len(raw_texts)),
            peak,
            np.log1p(mass),
            np.log1p(100 * mass / (n_words + 10)),
        ]
    )
    return features, _merge_toxic_spans(np.hstack(flagged), len(raw_texts))


@dataclass(frozen=True)
class ToxicityModel:
    """A CRF word tagger and the calibration weights that turn its marginals into a document score."""

    chain: crf.LinearChainCRF
    calibration: np.ndarray

    def tag(self, raw_texts: list[bytes]) -> dict:
        """Return each text's score and its spans of consecutive words with a toxicity probability above 0.5."""
        features, spans = _read(self.chain, raw_texts)
        return {"score": sigmoid(features @ self.calibration), "spans": spans}


def _select_sample(
    texts_df: DataFrame, labels_df: DataFrame, per_class: int, bytes_per_class: int
) -> DataFrame:
    """Select a deduplicated sample within both limits, without shuffling any text.

    Returns ``doc_id``, ``label`` and ``draw``, the hash of the text.
    """
    sample_df = texts_df.join(
        broadcast(sample_labels(labels_df, "toxic", per_class)), "doc_id"
    )
    sample_df = sample_df.selectExpr(
        "doc_id", "label", "xxhash64(text) AS draw", "length(text) AS size"
    )
    for dedup_key in ("doc_id", "draw"):
        row_number = F.row_number().over(
            Window.partitionBy(dedup_key).orderBy("draw", "doc_id")
        )
        sample_df = sample_df.withColumn("place", row_number).where("place = 1")
    bytes_before = F.sum("size").over(
        Window.partitionBy("label").orderBy("draw")
    ) - col("size")
    capped_df = sample_df.withColumn("before", bytes_before).where(
        f"before < {bytes_per_class}"
    )
    return capped_df.select("doc_id", "label", "draw")


def _collect_sample(
    texts_df: DataFrame, labels_df: DataFrame, per_class: int, bytes_per_class: int
) -> list[pa.RecordBatch]:
    """Collect a deduplicated sample of whole texts and their ``label`` within both limits, in pseudorandom order."""
    selected_df = broadcast(
        _select_sample(texts_df, labels_df, per_class, bytes_per_class)
    )
    sample_df = (
        texts_df.join(selected_df, "doc_id")
        .where("xxhash64(text) = draw")
        .dropDuplicates(["doc_id"])
    )
    return sample_df.toArrow().sort_by("draw").to_batches()


def _iter_training_batches(
    sample: list[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, Sequence[bytes]]]:
    """Yield ``(batch, segments)`` pairs, adding a column with each segment's character ``offset`` in its text."""
    for batch, raw_texts in iter_text_chunks(sample):
        offsets = np.zeros(len(raw_texts), np.int64)
        for segments in iter_segment_batches(raw_texts):
            yield batch.append_column("offset", pa.array(offsets)), segments
            offsets = offsets + [
                len(segment.decode(errors="replace")) for segment in segments
            ]


def _find_cue_features(sample: list[pa.RecordBatch]) -> np.ndarray:
    """Return a mask of the features strongly overrepresented in toxic texts, corrected for multiple testing.

    A word is counted once per text and once per context (its two neighbours), so duplicated passages do not
    inflate the counts.
    """
    counts = np.zeros((2, crf.N_FEATURES), np.int32)
    seen = np.zeros(1 << _CONTEXT_BITS, bool)
    for batch, segments in _iter_training_batches(sample):
        words = _WordFeatures.of(segments)
        row, hashes = words.spans.rows, words.hashes
        label = batch["label"].to_numpy()[row]
        context_hashes = mix64(
            hashes
            + 3 * np.roll(hashes, 1)
            + 5 * np.roll(hashes, -1)
            + label.astype(np.uint64)
        )
        context = (context_hashes >> np.uint64(64 - _CONTEXT_BITS)).astype(np.int64)
        is_dup = (
            seen[context]
            | pd.Index(context).duplicated()
            | pd.Index(hashes + row.astype(np.uint64)).duplicated()
        )
        seen[context] = True
        np.add.at(
            counts.ravel(),
            (label * crf.N_FEATURES + words.sequences.features)[:, ~is_dup].ravel(),
            np.int32(1),
        )

    counts[:, 0] = 0
    candidates = np.flatnonzero(counts[1])
    is_cue = np.zeros(crf.N_FEATURES, bool)
    class_priors = (counts.sum(axis=1) + 1)[:, None] / (counts.sum() + 2)
    observed = counts[:, candidates]
    lift = observed / (class_priors * observed.sum(axis=0))
    log_likelihood_ratio = (observed * np.log(np.maximum(lift, 1e-12))).sum(axis=0)
    is_cue[candidates] = (lift[1] >= _MIN_CUE_RATIO * lift[0]) & (
        log_likelihood_ratio >= math.log(len(candidates) + 1) + 1
    )
    return is_cue


def _train(
    sample: list[pa.RecordBatch],
    get_tags: Callable[[pa.RecordBatch, _WordFeatures], np.ndarray],
) -> ToxicityModel:
    batches = list(_iter_training_batches(sample))
    chunks = iter_text_chunks(sample)
    steps = (
        (batch, _WordFeatures.of(segments))
        for batch, segments in islice(
            cycle(batches), max(_EPOCHS * len(batches), _MIN_STEPS)
        )
    )
    chain = crf.train(
        ((words.sequences, get_tags(batch, words)) for batch, words in steps),
        _PRIOR_LOG_ODDS,
    )
    # Include an empty text as a clean example to keep scores low when there is no training data.
    examples = [np.array([[-1.0, 0, 0, 0]])]
    examples += [
        (2 * batch["label"].to_numpy() - 1)[:, None] * _read(chain, texts)[0]
        for batch, texts in chunks
    ]
    return ToxicityModel(
        chain, fit_logistic_regression(np.vstack(examples), penalty=0.1)
    )


def fit(
    documents_df: DataFrame,
    labels_df: DataFrame,
    per_class: int = SAMPLE_PER_CLASS,
    bytes_per_class: int = SAMPLE_BYTES_PER_CLASS,
) -> ToxicityModel:
    """Fit a model on the document-level labels in ``labels_df`` (``doc_id``, ``toxic`` 0 or 1).

    Training uses at most ``per_class`` distinct texts from each class, and stops adding texts to a class once it
    reaches ``bytes_per_class``. Null ids and labels are skipped. Without labels, the model flags nothing as toxic.
    """
    sample = _collect_sample(
        documents_df.select("doc_id", text_bytes()),
        labels_df,
        per_class,
        bytes_per_class,
    )
    is_cue = _find_cue_features(sample)

    def get_tags(batch: pa.RecordBatch, words: _WordFeatures) -> np.ndarray:
        return (
            is_cue[words.sequences.features].any(axis=0)
            * batch["label"].to_numpy()[words.spans.rows]
        )

    return _train(sample, get_tags)


def fit_to_spans(
    annotated_df: DataFrame,
    per_class: int = SAMPLE_PER_CLASS,
    bytes_per_class: int = SAMPLE_BYTES_PER_CLASS,
) -> ToxicityModel:
    """Like :func:`fit`, but train on annotated toxic ``spans`` (``start``, ``end``). Null spans mean unlabelled."""
    annotated_df = annotated_df.where("spans IS NOT NULL").select(
        "doc_id", "spans", text_bytes()
    )
    labels_df = annotated_df.selectExpr("doc_id", "size(spans) > 0 AS toxic")

    def get_tags(batch: pa.RecordBatch, words: _WordFeatures) -> np.ndarray:
        char_tags = np.zeros(len(words.texts.values), np.int64)
        for segment, row in zip(
            np.split(char_tags, words.texts.offsets[1:-1]), batch.to_pylist()
        ):
            for span in row["spans"]:
                segment[
                    max(span["start"] - row["offset"], 0) : max(
                        span["end"] - row["offset"], 0
                    )
                ] = 1
        return char_tags[words.spans.starts]

    return _train(
        _collect_sample(annotated_df, labels_df, per_class, bytes_per_class), get_tags
    )


def score(documents_df: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id``, ``score`` from 0 to 1, and toxic ``spans`` (``start``, ``end``, ``probability``).

    Offsets are zero-based code point positions, and ``end`` is exclusive. A null, empty or wordless text gets no
    spans and the baseline score of a text with no sign of toxicity.
    """
    return map_texts(documents_df, model.tag, _SCORE_SCHEMA, "doc_id")
