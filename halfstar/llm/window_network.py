"""A small neural network that predicts a masked symbol from its left and right context.

The context embeddings are concatenated and passed through one ReLU layer. The output is a class-factored
softmax (Goodman, 2001): a softmax over classes of symbols, then one over the members of the target
class. All parameters are views of one flat vector, so gradients are easy to sum across tasks.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from halfstar.llm.texts import TextBatch, lengths_to_offsets, expand_ranges

# Adam is tuned for few steps on very large batches: a high learning rate and low betas.
_RATE, _MEAN_DECAY, _SQUARE_DECAY = 0.15, 0.7, 0.9
_WARMING_STEPS, _COOLING_SHARE = 3, 0.4


@dataclass(frozen=True)
class WindowNetwork:
    """The network dimensions. The context window covers ``reach`` symbols on each side of the target."""

    reach: int = 2
    embedding: int = 8
    hidden: int = 16
    n_classes: int = 16
    n_members: int = 32

    @property
    def n_symbols(self) -> int:
        """The vocabulary size, which is also the padding id for positions beyond either end of a text."""
        return self.n_classes * self.n_members

    def _shapes(self) -> list[tuple[int, ...]]:
        # The hidden layer has an extra unit, fixed at 1, whose outgoing weights are the biases.
        return [
            (self.n_symbols + 1, self.embedding),
            (self.hidden, 2 * self.reach * self.embedding),
            (self.n_classes, self.hidden + 1),
            (self.n_classes, self.n_members, self.hidden + 1),
        ]

    def _views(self, vector: np.ndarray) -> list[np.ndarray]:
        offsets = lengths_to_offsets([math.prod(shape) for shape in self._shapes()])
        return [
            vector[start:end].reshape(shape)
            for start, end, shape in zip(offsets, offsets[1:], self._shapes())
        ]

    def start(self, frequencies: np.ndarray) -> np.ndarray:
        """Return initial parameters that predict the unigram distribution. ``frequencies`` must be positive."""
        parameters = np.zeros(sum(map(math.prod, self._shapes())), np.float32)
        embeddings, w_hidden, w_class, w_member = self._views(parameters)
        rng = np.random.default_rng(0)
        by_class = frequencies.reshape(self.n_classes, -1)
        embeddings[:] = rng.normal(0, 0.3, embeddings.shape)
        w_hidden[:] = rng.normal(0, w_hidden.shape[1] ** -0.5, w_hidden.shape)
        w_class[:, -1] = np.log(by_class.sum(axis=1) / by_class.sum())
        w_member[:, :, -1] = np.log(by_class / by_class.sum(axis=1, keepdims=True))
        return parameters

    def contexts(self, symbols: TextBatch, positions: np.ndarray) -> np.ndarray:
        """Return the context window of each position, padded at text boundaries and excluding the target symbol."""
        rows = symbols.rows_at(positions)
        neighbours = (
            positions
            + np.delete(np.arange(-self.reach, self.reach + 1), self.reach)[:, None]
        )
        contexts = symbols.values.take(neighbours, mode="clip").astype(np.int64)
        contexts[: self.reach][
            neighbours[: self.reach] < symbols.offsets.take(rows)
        ] = self.n_symbols
        contexts[self.reach :][
            neighbours[self.reach :] >= symbols.offsets.take(rows + 1)
        ] = self.n_symbols
        return contexts.T

    def excerpts(
        self, symbols: TextBatch, length: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Split texts into chunks of ``length``; return each chunk's text row, index, and symbols with context."""
        n_chunks = -(-symbols.lengths // length)
        rows = np.repeat(np.arange(len(symbols)), n_chunks)
        chunk_ids = expand_ranges(np.zeros_like(n_chunks), n_chunks)
        starts = lengths_to_offsets(n_chunks * length + self.reach)
        padded = np.full(
            starts[-1] + length + 2 * self.reach, self.n_symbols, np.uint16
        )
        for start, text in zip(
            starts + self.reach, np.split(symbols.values, symbols.offsets[1:-1])
        ):
            padded[start : start + len(text)] = text
        return (
            rows,
            chunk_ids,
            sliding_window_view(padded, length + 2 * self.reach)[
                starts[rows] + chunk_ids * length
            ],
        )

    def examples(self, chunks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Extract the contexts and targets from chunks produced by :meth:`excerpts`."""
        windows = sliding_window_view(
            chunks.astype(np.int64), 2 * self.reach + 1, axis=1
        )
        windows = windows[windows[:, :, self.reach] != self.n_symbols]
        return np.delete(windows, self.reach, axis=1), windows[:, self.reach]

    def log_probabilities(
        self,
        parameters: np.ndarray,
        contexts: np.ndarray,
        targets: np.ndarray,
        gradient: np.ndarray | None = None,
    ) -> np.ndarray:
        """Return the log-probability of each target given its context.

        If ``gradient`` is provided, it is overwritten with the gradient of the summed log-probabilities.
        """
        embeddings, w_hidden, w_class, w_member = self._views(parameters)
        order = np.argsort((targets // self.n_members).astype(np.uint16), kind="stable")
        contexts = contexts.take(order, axis=0)
        n = len(order)
        target_class, target_member = np.divmod(targets[order], self.n_members)
        bounds = np.searchsorted(target_class, np.arange(self.n_classes + 1)).tolist()
        groups = list(map(slice, bounds, bounds[1:]))

        inputs = embeddings.take(contexts, axis=0).reshape(n, w_hidden.shape[1])
        hidden = np.ones((self.hidden + 1, n), parameters.dtype)
        np.maximum(w_hidden @ inputs.T, 0, out=hidden[:-1])
        class_errors = w_class @ hidden
        member_errors = np.hstack(
            [weights @ hidden[:, group] for weights, group in zip(w_member, groups)]
        )
        log_probs = np.empty(n)
        needs_grad = gradient is not None
        log_probs[order] = _log_softmax(
            class_errors, target_class, needs_grad
        ) + _log_softmax(member_errors, target_member, needs_grad)
        if not needs_grad:
            return log_probs

        d_embeddings, d_w_hidden, d_w_class, d_w_member = self._views(gradient)
        d_w_class[:] = class_errors @ hidden.T
        d_hidden = w_class[:, :-1].T @ class_errors
        for weights, d_weights, group in zip(w_member, d_w_member, groups):
            d_weights[:] = member_errors[:, group] @ hidden[:, group].T
            d_hidden[:, group] += weights[:, :-1].T @ member_errors[:, group]
        d_hidden *= hidden[:-1] > 0
        d_w_hidden[:] = d_hidden @ inputs
        d_inputs = (
            w_hidden.reshape(self.hidden, -1, self.embedding).T.reshape(-1, self.hidden)
            @ d_hidden
        )
        context_ids = contexts.T.ravel()
        for dimension, grads in enumerate(d_inputs.reshape(self.embedding, -1)):
            d_embeddings[:, dimension] = np.bincount(
                context_ids, grads, len(embeddings)
            )
        return log_probs


def train(
    parameters: np.ndarray,
    mean_gradient: Callable[[int, np.ndarray], np.ndarray],
    n_steps: int,
) -> np.ndarray:
    """Run Adam gradient ascent on ``mean_gradient(step, parameters)``, with linear learning-rate warmup and decay."""
    first_moment, second_moment = np.zeros((2, len(parameters)))
    for step in range(n_steps):
        gradient = mean_gradient(step, parameters)
        n = step + 1
        first_moment += (
            (1 - _MEAN_DECAY) / (1 - _MEAN_DECAY**n) * (gradient - first_moment)
        )
        second_moment += (
            (1 - _SQUARE_DECAY) / (1 - _SQUARE_DECAY**n) * (gradient**2 - second_moment)
        )
        learning_rate = _RATE * min(
            1, n / _WARMING_STEPS, (n_steps - step) / (_COOLING_SHARE * n_steps)
        )
        parameters = (
            parameters + learning_rate * first_moment / (np.sqrt(second_moment) + 1e-6)
        ).astype(parameters.dtype)
    return parameters


def _log_softmax(
    logits: np.ndarray, targets: np.ndarray, needs_grad: bool
) -> np.ndarray:
    """Return the log-probability of each column's target row.

    ``logits`` is modified in place. With ``needs_grad``, it holds the gradient of the result on return.
    """
    flat_indices = targets * logits.shape[1] + np.arange(len(targets))
    logits -= logits.max(axis=0)
    target_logits = logits.ravel().take(flat_indices)
    sum_exp = np.exp(logits, out=logits).sum(axis=0)
    if needs_grad:
        logits *= -1 / sum_exp
        logits.ravel()[flat_indices] += 1
    return target_logits - np.log(sum_exp)
