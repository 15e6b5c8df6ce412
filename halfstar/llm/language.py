"""Nearest-centroid language identification with multiple centroids per language.

Each text is represented as an L2-normalized TF-IDF vector of hashed character bigrams and trigrams. Spherical
k-means fits a few centroids per language to capture different registers or spellings, and a text is assigned the
language of the centroid with the highest cosine similarity. Short texts score low against every centroid by chance
alone, so a text is rejected only if its score is well below what is typical for its language and length.

Centroids are stored in a table and sent to tasks one block at a time. This supports any number of languages:
each additional block costs one more pass over the texts but no extra memory.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    arrow_udf,
    lit,
    pmod,
    row_number,
    sha1,
    struct,
    unhex,
    xxhash64,
)

from halfstar.llm.documents import Batches, map_texts, text_bytes, iter_text_chunks
from halfstar.llm.segments import iter_segment_batches
from halfstar.llm.texts import TextBatch
from halfstar.operators.batches import (
    collect_sums,
    compute_partial_sums,
    build_sums_schema,
    to_matrix,
    to_vectors,
)
from halfstar.operators.entities import aggregate
from halfstar.operators.joins import lookup_join
from halfstar.sources.scratch import (
    materialize,
    materialize_and_measure,
    materialize_result,
    release,
)

UNDETERMINED = "und"
CENTROIDS_PER_LANGUAGE = 4
SAMPLE_PER_LANGUAGE = 1_000
# At 64 KB per centroid, a block takes about 32 MB.
BLOCK_CENTROIDS = 512
_FEATURE_BITS = 14
_N_FEATURES = 1 << _FEATURE_BITS
_IDF_SMOOTHING = 0.001
_N_LENGTH_BUCKETS = 33
_MIN_CALIBRATION_TEXTS = 10
_CENTROIDS_SCHEMA = "lang string, centroid array<float>"
_MATCHES_SCHEMA = "lang_pred string, score double, rejected boolean, length_class int"


def _count_segment_ngrams(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    letters = TextBatch.of_characters([b"  %b " % text for text in texts]).folded(
        str.isalpha
    )
    is_letter = letters.values != 0
    row_offsets = letters.rows[1:-1] << _FEATURE_BITS
    # Odd 32-bit multipliers, the first three primes of xxHash32.
    bigram_hashes = (
        letters.values[1:-1] * np.uint32(0x9E3779B1) + letters.values[2:]
    ) * np.uint32(0x85EBCA77)
    trigram_hashes = (
        (bigram_hashes + letters.values[:-2]) * np.uint32(0xC2B2AE3D) * is_letter[1:-1]
    )
    flat_indices = np.concatenate(
        [
            row_offsets + (hashes >> np.uint32(32 - _FEATURE_BITS))
            for hashes in (bigram_hashes, trigram_hashes)
        ]
    )
    counts = np.bincount(flat_indices, minlength=len(texts) * _N_FEATURES).reshape(
        len(texts), -1
    )
    counts[:, 0] = 0
    return counts, np.add.reduceat(is_letter, letters.offsets[:-1], dtype=np.int64)


def _count_ngrams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashed n-gram counts and the number of letters for each text. N-grams include word boundaries."""
    segment_results = map(_count_segment_ngrams, iter_segment_batches(texts))
    counts, n_letters = next(segment_results)
    for segment_counts, segment_n_letters in segment_results:
        counts += segment_counts
        n_letters += segment_n_letters
    return counts, n_letters


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    vectors *= (
        1 / np.sqrt(np.maximum(np.einsum("ij,ij->i", vectors, vectors), 1e-30))[:, None]
    )
    return vectors


def _tfidf_vectors(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    weights = np.sqrt(counts, dtype=np.float32)
    weights *= idf
    return _l2_normalize(weights)


@dataclass(frozen=True)
class CentroidBlock:
    """A block of ``centroids`` with their ``languages`` and inclusive rejection thresholds per length bucket."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: np.ndarray
    floors: np.ndarray

    def match(self, texts: list[bytes]) -> dict[str, np.ndarray]:
        """Return the nearest language, cosine similarity, rejection flag and length bucket for each text."""
        counts, n_letters = _count_ngrams(texts)
        length_bucket = np.frexp(n_letters)[1]
        predictions = [UNDETERMINED] * len(texts)
        score = np.zeros(len(texts))
        rejected = n_letters == 0
        if len(self.languages):
            similarities = _tfidf_vectors(counts, self.idf) @ self.centroids.T
            nearest = similarities.argmax(axis=1)
            score = np.clip(similarities.max(axis=1), 0, 1)
            predictions = np.where(n_letters > 0, self.languages[nearest], UNDETERMINED)
            rejected = score <= self.floors[nearest, length_bucket]
        return {
            "lang_pred": predictions,
            "score": score,
            "rejected": rejected,
            "length_class": length_bucket,
        }


@dataclass(frozen=True)
class LanguageModel:
    """IDF weights, per-language ``centroids`` partitioned by ``block``, and rejection thresholds (``floors``)."""

    idf: np.ndarray
    n_blocks: int
    centroids: DataFrame
    floors: DataFrame | None = None

    def block(self, block_id: int) -> CentroidBlock:
        """Collect one block of centroids to the driver, sorted by language."""
        table = self.centroids.filter(f"block = {block_id}").toArrow().sort_by("lang")
        languages = table["lang"].to_numpy()
        thresholds = np.zeros((table.num_rows, _N_LENGTH_BUCKETS))
        if self.floors is not None:
            for lang, length_bucket, threshold in sorted(
                self.floors.filter(_block_id(self.n_blocks) == block_id).collect()
            ):
                thresholds[languages == lang, length_bucket:] = threshold
        return CentroidBlock(
            self.idf,
            to_matrix(table["centroid"].combine_chunks()),
            languages,
            thresholds,
        )


def _block_id(n_blocks: int) -> Column:
    return pmod(xxhash64("lang"), lit(n_blocks))


def _find_best_matches(
    documents: DataFrame, model: LanguageModel, *passthrough_cols: Column | str
) -> DataFrame:
    """Return ``passthrough_cols`` and the best match across all centroid blocks for each row."""
    if model.n_blocks == 1:
        return map_texts(
            documents, model.block(0).match, _MATCHES_SCHEMA, *passthrough_cols
        )
    digest = unhex(sha1(text_bytes())).alias("digest")
    best_matches = []
    for block in (
        block
        for block in map(model.block, range(model.n_blocks))
        if len(block.languages)
    ):
        block_matches = map_texts(documents, block.match, _MATCHES_SCHEMA, digest)
        nearest_expr = "min_by(struct(lang_pred, score, rejected, length_class), struct(-score, lang_pred))"
        merged_df = aggregate(
            block_matches.union(*best_matches) if best_matches else block_matches,
            ["digest"],
            nearest=nearest_expr,
        )
        previous_matches = best_matches
        best_matches = [materialize(merged_df.select("digest", "nearest.*"))]
        release(*previous_matches)
    return lookup_join(
        documents.select(*passthrough_cols, digest), *best_matches, "digest"
    ).drop("digest")


def _count_document_frequencies(batches: Batches) -> Batches:
    """Compute partial sums of n-gram document frequencies, weighting each text by its ``share`` of its language."""
    sums = (
        rows["share"].to_numpy() @ (_count_ngrams(texts)[0] > 0)
        for rows, texts in iter_text_chunks(batches)
    )
    return compute_partial_sums((((), vector) for vector in sums), [])


def _fit_centroids(idf: np.ndarray, n_centroids: int, batches: Batches) -> Batches:
    """Run spherical k-means to convergence on one language's sample. Only the vectors are kept in memory."""
    vectors_by_rank = {}
    for rows, texts in iter_text_chunks(batches):
        vectors_by_rank.update(
            zip(rows["place"].to_pylist(), _tfidf_vectors(_count_ngrams(texts)[0], idf))
        )
    vectors = np.array([vectors_by_rank.pop(rank) for rank in sorted(vectors_by_rank)])
    assignments = np.arange(len(vectors)) % n_centroids
    prev_objective = -1.0
    while True:
        centroids = _l2_normalize(
            (assignments == np.unique(assignments)[:, None]).astype(np.float32)
            @ vectors
        )
        similarities = vectors @ centroids.T
        assignments = similarities.argmax(axis=1)
        objective = similarities.max(axis=1).mean()
        if objective <= prev_objective + 1e-5:
            break
        prev_objective = objective
    yield pa.record_batch(
        {
            "lang": pa.repeat(rows["lang"][0], len(centroids)),
            "centroid": to_vectors(centroids),
        }
    )


def _sample_per_language(training_df: DataFrame, sample_size: int) -> DataFrame:
    """Sample up to ``sample_size`` distinct texts per language, prefiltering so only a few times that are shuffled."""
    hashed_df = training_df.withColumn(
        "draw", pmod(xxhash64("text"), lit(1 << 52)) / (1 << 52)
    )
    rank = row_number().over(Window.partitionBy("lang").orderBy("draw"))
    candidates = hashed_df.filter(f"draw * n_texts < {2 * sample_size}").distinct()
    return candidates.withColumn("place", rank).filter(f"place <= {sample_size}")


def _compute_rejection_thresholds(
    training_df: DataFrame, model: LanguageModel
) -> DataFrame:
    """Compute thresholds per language and length bucket: half the median score, or Tukey's outer fence if lower."""
    quartiles = "percentile(round(score, 3), array(0.25, 0.5, 0.75))"
    bucket_stats = aggregate(
        _find_best_matches(training_df, model),
        ["lang_pred", "length_class"],
        q=quartiles,
        n="count(*)",
    )
    threshold_expr = "greatest(least(q[1] / 2, q[0] - 3 * (q[2] - q[0])), 0) AS floor"
    return bucket_stats.filter(f"n >= {_MIN_CALIBRATION_TEXTS}").selectExpr(
        "lang_pred AS lang", "length_class", threshold_expr
    )


def fit(
    documents: DataFrame,
    n_centroids: int = CENTROIDS_PER_LANGUAGE,
    sample_per_language: int = SAMPLE_PER_LANGUAGE,
    block_centroids: int = BLOCK_CENTROIDS,
) -> LanguageModel:
    """Fit a model on ``text`` and ``lang``, skipping rows with a null ``lang`` or no letters.

    IDF weights and rejection thresholds are computed from all remaining rows. Only the centroids are
    fitted on a sample, of at most ``sample_per_language`` distinct texts per language.
    ``block_centroids`` is the approximate number of centroids a task holds in memory and does not affect results.
    """
    labelled_df = documents.filter(r"lang IS NOT NULL AND text RLIKE '\\p{L}'").select(
        "lang", text_bytes()
    )
    # Weight all languages equally in the IDF. Otherwise mixed-language text would be biased toward the rarer one.
    language_sizes = aggregate(
        labelled_df,
        ["lang"],
        share="1 / count(*)",
        n_texts="approx_count_distinct(text)",
    )
    language_sizes, language_stats = materialize_and_measure(
        language_sizes, n="greatest(count(*), 1)"
    )
    training_df = lookup_join(labelled_df, language_sizes, "lang", "inner")
    doc_freqs = collect_sums(
        training_df.mapInArrow(_count_document_frequencies, build_sums_schema([])), []
    )
    idf = (
        1
        - np.log(
            _IDF_SMOOTHING
            + doc_freqs.get((), np.zeros(_N_FEATURES)) / language_stats["n"]
        )
    ).astype(np.float32)

    def fit_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _fit_centroids(idf, n_centroids, batches)

    fitted_df = (
        _sample_per_language(training_df, sample_per_language)
        .groupBy("lang")
        .applyInArrow(fit_group, _CENTROIDS_SCHEMA)
    )
    n_blocks = -(-language_stats["n"] * n_centroids // block_centroids)
    centroids = materialize(
        fitted_df.withColumn("block", _block_id(n_blocks)), partition_by=["block"]
    )
    release(language_sizes)
    model = LanguageModel(idf, n_blocks, centroids)
    return replace(
        model,
        floors=materialize_result(
            lambda: _compute_rejection_thresholds(labelled_df, model)
        ),
    )


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, the predicted language ``lang_pred``, its cosine ``score`` and a ``rejected`` flag per row.

    Ties go to the first language in sort order. Text that is null, empty or has no letters is labelled ``und``,
    scores 0 and is rejected. A model with no languages labels every text ``und`` and rejects only those cases.
    """
    return _find_best_matches(documents, model, "doc_id").drop("length_class")


def drop_unidentified(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Drop rows rejected by :func:`identify_languages`, keeping all columns. Single-block models need no shuffle."""
    if model.n_blocks > 1:
        return (
            _find_best_matches(documents, model, struct("*").alias("row"))
            .filter("NOT rejected")
            .select("row.*")
        )
    block = model.block(0)

    @arrow_udf("boolean")
    def is_rejected(texts: pa.Array) -> pa.Array:
        rejected_masks = (
            block.match(chunk)["rejected"]
            for _, chunk in iter_text_chunks([pa.record_batch({"text": texts})])
        )
        return pa.array(np.concatenate([np.empty(0, bool), *rejected_masks]))

    return documents.filter(~is_rejected(text_bytes()))
