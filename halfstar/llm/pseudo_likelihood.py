"""Score documents by masked pseudo-likelihood (Besag, 1975; Salazar et al., 2020).

Each token is masked in turn and predicted from its left and right context, and a document's score is the sum of
these conditional log-probabilities. The network's vocabulary has one symbol for each of the most frequent tokens.
All other tokens are hashed into buckets by their last two characters, and a token's probability within its bucket
is estimated from corpus counts. The counts of the most frequent tokens are sent to every task; the remaining counts
stay in a DataFrame and are joined to the documents.

Counting and training both cover every token in the corpus. Texts are split into short excerpts, which are
hash-partitioned into a fixed number of slices. In each training step, Spark sums the gradient over one slice and a
single optimiser updates a single network, so the model does not depend on the number of tasks.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from halfstar.llm.documents import (
    Batches,
    collect_columns,
    map_texts,
    text_bytes,
    iter_text_chunks,
)
from halfstar.llm.segments import iter_segment_batches
from halfstar.llm.texts import TextBatch, build_list_column
from halfstar.llm.window_network import WindowNetwork, train
from halfstar.operators.batches import (
    collect_sums,
    compute_partial_sums,
    build_sums_schema,
)
from halfstar.operators.entities import aggregate
from halfstar.operators.joins import lookup_join
from halfstar.session import get_shuffle_partitions
from halfstar.sources.scratch import materialize, materialize_and_measure, release

LEXICON_SIZE = 1 << 17
N_SLICES = 40
_N_BUCKETS = 128
_BATCH_TOKENS = 4_096
_CHUNKS_PER_COUNT = 64
_EXCERPT_TOKENS = 128
_TASK_TOKENS = 250_000
_SCORE_SCHEMA = "n_tokens bigint, log_pseudo_likelihood double"
_OOV_SCHEMA = "unlisted array<struct<token bigint, n bigint>>"


def _tokenize(raw: Sequence[bytes]) -> TextBatch:
    """Split texts into lower-cased alphanumeric runs and runs of other non-whitespace characters.

    Each token is returned as a hash whose low bits hold its bucket.
    """
    texts = TextBatch.of_characters(raw)
    spans = texts.runs(
        texts.map_characters(lambda c: 0 if c.isspace() else 1 + c.isalnum(), np.uint8)
    )
    hash_range = texts.folded(bool).range_hasher()
    bucket_mask = np.uint64(_N_BUCKETS - 1)
    suffix_hashes = hash_range(np.maximum(spans.starts, spans.ends - 2), spans.ends)
    return TextBatch(
        (
            hash_range(spans.starts, spans.ends) & ~bucket_mask
            | suffix_hashes & bucket_mask
        ).view(np.int64),
        spans.offsets,
    )


def _count_row_tokens(row_indices: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """Count the distinct (row, token) pairs, returning stacked arrays of row indices, tokens and counts."""
    codes, unique_tokens = pd.factorize(tokens)
    pair_keys, counts = np.unique(
        row_indices * len(unique_tokens) + codes, return_counts=True
    )
    row_indices, codes = np.divmod(pair_keys, len(unique_tokens))
    return np.array([row_indices, unique_tokens[codes], counts])


@dataclass(frozen=True)
class Lexicon:
    """A mapping from ``tokens`` to network ``symbols`` and log-probabilities within each symbol (``log_shares``).

    Both arrays have one entry per token, followed by one out-of-vocabulary (OOV) entry per bucket with a count of 1.
    """

    tokens: pd.Index
    symbols: np.ndarray
    log_shares: np.ndarray

    def encode(
        self, raw: list[bytes], oov_counts: list[np.ndarray] | None = None
    ) -> tuple[TextBatch, np.ndarray]:
        """Return the texts encoded as symbols, and each text's sum of within-symbol log-probabilities.

        OOV tokens are assumed to have a corpus count of 1. If ``oov_counts`` is given, their per-row counts are
        appended to it.
        """
        encoded_segments = []
        log_shares = np.zeros(len(raw))
        symbol_dtype = np.min_scalar_type(self.symbols.max())
        for tokens in map(_tokenize, iter_segment_batches(raw)):
            token_indices = self.tokens.get_indexer(tokens.values)
            row_indices = tokens.rows
            entry_indices = np.where(
                token_indices >= 0,
                token_indices,
                len(self.tokens) + (tokens.values & _N_BUCKETS - 1),
            )
            encoded_segments.append(
                TextBatch(
                    self.symbols.take(entry_indices).astype(symbol_dtype),
                    tokens.offsets,
                )
            )
            log_shares += np.bincount(
                row_indices, self.log_shares.take(entry_indices), len(raw)
            )
            if oov_counts is not None:
                oov_counts.append(
                    _count_row_tokens(
                        row_indices[token_indices < 0], tokens.values[token_indices < 0]
                    )
                )
        return TextBatch.joined(encoded_segments), log_shares


@dataclass(frozen=True)
class MaskedLanguageModel:
    """A lexicon, a trained network and optional ``rare_counts`` for OOV tokens that occur more than once."""

    lexicon: Lexicon
    network: WindowNetwork
    parameters: np.ndarray
    rare_counts: DataFrame | None = None

    def examples(
        self, symbols: TextBatch
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of positions, contexts and targets. Each batch is strided across all the texts."""
        n_batches = -(-len(symbols.values) // _BATCH_TOKENS)
        for positions in (
            np.arange(start, len(symbols.values), n_batches)
            for start in range(n_batches)
        ):
            yield positions, self.network.contexts(
                symbols, positions
            ), symbols.values.take(positions).astype(np.int64)

    def score(
        self, raw: list[bytes], oov_counts: list[np.ndarray] | None = None
    ) -> dict[str, np.ndarray]:
        """Return each text's token count and sum of conditional log-probabilities, ignoring ``rare_counts``."""
        symbols, log_likelihoods = self.lexicon.encode(raw, oov_counts)
        for positions, contexts, targets in self.examples(symbols):
            log_probs = self.network.log_probabilities(
                self.parameters, contexts, targets
            )
            log_likelihoods += np.bincount(
                symbols.rows_at(positions), log_probs, len(raw)
            )
        return {"n_tokens": symbols.lengths, "log_pseudo_likelihood": log_likelihoods}

    def score_and_tally(self, raw: list[bytes]) -> dict[str, np.ndarray | pa.Array]:
        """Like :meth:`score`, but also return each text's OOV tokens (``unlisted``) and per-segment counts ``n``."""
        oov_counts = []
        scores = self.score(raw, oov_counts)
        row_indices, tokens, counts = np.hstack(oov_counts)
        order = np.argsort(row_indices, kind="stable")
        return scores | {
            "unlisted": build_list_column(
                row_indices[order], len(raw), token=tokens[order], n=counts[order]
            )
        }


def _count_tokens(batches: Batches) -> Batches:
    token_arrays = (
        _tokenize(segments).values
        for _, raw in iter_text_chunks(batches)
        for segments in iter_segment_batches(raw)
    )
    while chunks := list(islice(token_arrays, _CHUNKS_PER_COUNT)):
        value_counts = pa.chunked_array(chunks).value_counts()
        yield pa.record_batch(
            {"token": value_counts.field("values"), "n": value_counts.field("counts")}
        )


def _build_lexicon(
    token_counts: DataFrame, n_symbols: int, lexicon_size: int
) -> tuple[Lexicon, np.ndarray, DataFrame | None]:
    """Build a lexicon of the most frequent tokens, up to ``lexicon_size`` but including all with a dedicated symbol.

    Also returns each symbol's frequency and, if there are any, the counts above 1 that are too low for the lexicon.
    """
    # The top ``lexicon_size`` distinct counts cover at least that many tokens.
    distinct_counts, n_types = collect_columns(
        token_counts.groupBy("n")
        .count()
        .orderBy("n", ascending=False)
        .limit(lexicon_size + 1)
    )
    max_rare_count = distinct_counts[np.cumsum(n_types) > lexicon_size].max(initial=0)
    n_dedicated = n_symbols - _N_BUCKETS
    if n_types[distinct_counts > max_rare_count].sum() >= n_dedicated:
        tokens, counts = collect_columns(token_counts.where(f"n > {max_rare_count}"))
    else:
        tokens, counts = collect_columns(
            token_counts.orderBy("n", "token", ascending=[False, True]).limit(
                n_dedicated
            )
        )
    bucketed = token_counts.selectExpr(f"token & {_N_BUCKETS - 1} AS bucket", "n")
    buckets, bucket_totals = collect_columns(
        aggregate(bucketed, ["bucket"], n="sum(n)")
    )

    order = np.lexsort([tokens, -counts])
    tokens, counts, dedicated_symbols = (
        tokens[order],
        counts[order],
        _N_BUCKETS + np.arange(len(tokens)),
    )
    symbols = np.where(
        dedicated_symbols < n_symbols, dedicated_symbols, tokens & _N_BUCKETS - 1
    )
    oov_totals = np.bincount(buckets, bucket_totals, _N_BUCKETS) - np.bincount(
        tokens & _N_BUCKETS - 1, counts, _N_BUCKETS
    )
    # Reserve a pseudocount of 1 in each bucket for unseen tokens.
    symbols = np.append(symbols, np.arange(_N_BUCKETS))
    frequencies = np.maximum(
        np.bincount(symbols, np.append(counts, oov_totals + 1), n_symbols), 1e-6
    )
    log_shares = np.log(np.append(counts, np.ones(_N_BUCKETS)) / frequencies[symbols])
    rare_counts = (
        materialize(token_counts.where(f"n BETWEEN 2 AND {max_rare_count}"))
        if max_rare_count > 1
        else None
    )
    return Lexicon(pd.Index(tokens), symbols, log_shares), frequencies, rare_counts


def _extract_excerpts(
    lexicon: Lexicon, network: WindowNetwork, batches: Batches
) -> Batches:
    for rows, raw in iter_text_chunks(batches):
        row_indices, excerpt_numbers, excerpts = network.excerpts(
            lexicon.encode(raw)[0], _EXCERPT_TOKENS
        )
        symbols = pa.array([excerpt.tobytes() for excerpt in excerpts], pa.binary())
        yield pa.record_batch(
            {
                "draw": rows["draw"].take(row_indices),
                "number": excerpt_numbers,
                "symbols": symbols,
            }
        )


def _build_training_slices(
    documents: DataFrame,
    lexicon: Lexicon,
    network: WindowNetwork,
    n_slices: int,
    n_tokens: int,
) -> DataFrame:
    """Materialize the ``symbols`` of all excerpts, partitioned by ``slice``.

    Each slice is split into enough parts to be processed in parallel across the cluster.
    """
    n_tasks = get_shuffle_partitions(documents.sparkSession)
    n_parts = min(n_tokens // (n_slices * _TASK_TOKENS) + 1, n_tasks)
    texts = documents.select(xxhash64("doc_id", "text").alias("draw"), text_bytes())
    excerpts = texts.mapInArrow(
        partial(_extract_excerpts, lexicon, network),
        "draw bigint, number bigint, symbols binary",
    )
    sliced_excerpts = excerpts.selectExpr(
        "symbols",
        f"pmod(xxhash64(draw, number), {n_slices}) AS slice",
        f"pmod(xxhash64(draw, number, spark_partition_id()), {n_parts}) AS part",
    )
    return materialize(
        sliced_excerpts.repartition(n_tasks, "slice", "part").drop("part"),
        partition_by=["slice"],
    )


def _sum_gradients(
    network: WindowNetwork, parameters: np.ndarray, batches: Batches
) -> Batches:
    """Sum the log-probability gradients over a partition's tokens, with the token count as the last element."""
    totals = np.zeros(len(parameters) + 1)
    gradient = np.empty_like(parameters)
    for batch in batches:
        for start in range(
            0, batch.num_rows, chunk_size := _BATCH_TOKENS // _EXCERPT_TOKENS
        ):
            excerpts = batch["symbols"][start : start + chunk_size].to_pylist()
            contexts, targets = network.examples(
                np.frombuffer(b"".join(excerpts), np.uint16).reshape(len(excerpts), -1)
            )
            network.log_probabilities(parameters, contexts, targets, gradient)
            totals[:-1] += gradient
            totals[-1] += len(targets)
    return compute_partial_sums(iter([((), totals)]), [])


def fit(
    documents: DataFrame,
    network: WindowNetwork = WindowNetwork(),
    epochs: int = 1,
    lexicon_size: int = LEXICON_SIZE,
    n_slices: int = N_SLICES,
) -> MaskedLanguageModel:
    """Count tokens and train on every ``text`` for ``epochs`` epochs. With no tokens, all buckets stay equally likely.

    Each epoch takes ``n_slices`` steps, or fewer if a slice would have less than a few thousand tokens.
    Every token keeps its exact count: ``lexicon_size`` controls how many counts are sent to each task and does not
    affect scores. The input partitioning affects only floating-point rounding in sums.
    """
    if not _N_BUCKETS <= network.n_symbols < 1 << 16 or n_slices < 1:
        raise ValueError(
            f"the network needs from {_N_BUCKETS} to 65,535 symbols, and n_slices must be positive"
        )
    partial_counts = documents.select(text_bytes()).mapInArrow(
        _count_tokens, "token bigint, n bigint"
    )
    token_counts, corpus_stats = materialize_and_measure(
        aggregate(partial_counts, ["token"], n="sum(n)"), n_tokens="zeroifnull(sum(n))"
    )
    lexicon, frequencies, rare_counts = _build_lexicon(
        token_counts, network.n_symbols, lexicon_size
    )
    release(token_counts)
    n_slices = min(n_slices, corpus_stats["n_tokens"] // _BATCH_TOKENS + 1)
    slices = _build_training_slices(
        documents, lexicon, network, n_slices, corpus_stats["n_tokens"]
    )

    def compute_mean_gradient(step: int, parameters: np.ndarray) -> np.ndarray:
        excerpts = slices.where(f"slice = {step % n_slices}").select("symbols")
        sums = collect_sums(
            excerpts.mapInArrow(
                partial(_sum_gradients, network, parameters), build_sums_schema([])
            ),
            [],
        )
        totals = sums.get((), np.zeros(len(parameters) + 1))
        return totals[:-1] / max(totals[-1], 1)

    parameters = train(
        network.start(frequencies), compute_mean_gradient, epochs * n_slices
    )
    release(slices)
    return MaskedLanguageModel(lexicon, network, parameters, rare_counts)


def _score_with_rare_counts(
    documents: DataFrame, model: MaskedLanguageModel
) -> DataFrame:
    """Score with the lexicon, then correct each OOV token's assumed count of 1 to its actual corpus count."""
    executor_model = replace(model, rare_counts=None)
    scores_with_oov = map_texts(
        documents,
        executor_model.score_and_tally,
        f"{_SCORE_SCHEMA}, {_OOV_SCHEMA}",
        "doc_id",
    )
    # IDs may be null or duplicated, so add a surrogate key and materialize it so that both reads see the same values.
    scores = materialize(
        scores_with_oov.selectExpr("*", "monotonically_increasing_id() AS row")
    )
    log_counts = model.rare_counts.selectExpr("token", "ln(n) AS log_count")
    matched_tokens = lookup_join(
        scores.selectExpr("row", "inline(unlisted)"), log_counts, "token", "inner"
    )
    corrections = aggregate(matched_tokens, ["row"], gain="sum(n * log_count)")
    corrected_score_sql = (
        "log_pseudo_likelihood + zeroifnull(gain) AS log_pseudo_likelihood"
    )
    return scores.join(corrections, "row", "left").selectExpr(
        "doc_id", "n_tokens", corrected_score_sql
    )


def score(documents: DataFrame, model: MaskedLanguageModel) -> DataFrame:
    """Return each row's ``doc_id``, ``n_tokens``, ``log_pseudo_likelihood`` (nats) and per-token ``pseudo_perplexity``.

    A null, empty or blank text has no tokens, a log pseudo-likelihood of 0 and a null perplexity.
    """
    if model.rare_counts is None:
        scores = map_texts(documents, model.score, _SCORE_SCHEMA, "doc_id")
    else:
        scores = _score_with_rare_counts(documents, model)
    return scores.selectExpr(
        "*", "exp(try_divide(-log_pseudo_likelihood, n_tokens)) AS pseudo_perplexity"
    )
