"""A linear-chain conditional random field with binary tags (Lafferty, McCallum and Pereira, 2001).

The score of a tag sequence is the sum of the feature weights of tokens tagged 1, plus a transition weight
for each pair of adjacent tags. Sequences are concatenated into batches, and the forward-backward recursions
run as a parallel scan, so the number of array operations is logarithmic in the sequence length.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pandas as pd

N_FEATURES = 1 << 22
_LEARNING_RATE = 0.7
_MAX_SCORE = 30.0


@dataclass(frozen=True)
class TokenSequences:
    """One column of feature IDs per token (0 is padding). Sequence ``i`` spans ``offsets[i]:offsets[i + 1]``."""

    features: np.ndarray
    offsets: np.ndarray

    def continues(self) -> np.ndarray:
        """Return whether each token continues the previous token's sequence, plus one entry past the last token."""
        continues = np.ones(self.features.shape[1] + 1, bool)
        continues[self.offsets] = False
        return continues


def _scan(matrices: np.ndarray) -> np.ndarray:
    """Return the first row of each prefix product of 2 x 2 matrices, normalized to sum to 1."""
    n = matrices.shape[2]
    result = matrices[0].copy()
    if n > 1:
        left = matrices[:, :, : n - 1 : 2]
        right = matrices[:, :, 1::2]
        products = left[:, 0, None] * right[0] + left[:, 1, None] * right[1]
        result[:, 1::2] = _scan(products / products.sum(axis=(0, 1)))
        prefixes = result[:, 1 : n - 1 : 2]
        result[:, 2::2] = (
            prefixes[0] * matrices[0, :, 2::2] + prefixes[1] * matrices[1, :, 2::2]
        )
    return result / result.sum(axis=0)


def _propagate_odds(odds: np.ndarray, potentials: np.ndarray) -> np.ndarray:
    """Propagate a token's ``odds`` of tag 1 to an adjacent token through the transition ``potentials``."""
    return (potentials[0, 1] + odds * potentials[1, 1]) / (
        potentials[0, 0] + odds * potentials[1, 0]
    )


@dataclass(frozen=True)
class SegmentPosterior:
    """Token ``marginals`` for a batch of segments, and the odds each segment passes to the tokens on either side."""

    marginals: np.ndarray
    for_next: np.ndarray
    for_previous: np.ndarray


@dataclass(frozen=True)
class LinearChainCRF:
    """CRF parameters: the feature ``weights``, a ``bias`` for tag 1, and the ``transitions`` weight matrix."""

    weights: np.ndarray
    bias: np.ndarray
    transitions: np.ndarray

    def _odds(self, tokens: TokenSequences) -> np.ndarray:
        """Return each token's emission odds of tag 1, based only on its own features."""
        return np.exp(
            np.clip(
                self.weights.take(tokens.features).sum(axis=0) + self.bias,
                -_MAX_SCORE,
                _MAX_SCORE,
            )
        )

    def _messages(
        self, tokens: TokenSequences, odds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the forward and backward messages (both include the emission ``odds``) and the tag 1 marginals."""
        emissions = np.stack([np.ones(len(odds)), odds])
        potentials = np.exp(self.transitions)[:, :, None]
        continues = tokens.continues()
        forward = _scan(np.where(continues[:-1], potentials, 1) * emissions)
        backward = _scan(
            (np.where(continues[1:], potentials.swapaxes(0, 1), 1) * emissions)[
                :, :, ::-1
            ]
        )[:, ::-1]
        joint = forward * backward / emissions
        return forward, backward, joint[1] / joint.sum(axis=0)

    def marginals(self, tokens: TokenSequences) -> np.ndarray:
        """Return each token's probability of tag 1, conditioned on its full sequence."""
        return self._messages(tokens, self._odds(tokens))[2]

    def between(
        self, tokens: TokenSequences, left_odds: np.ndarray, right_odds: np.ndarray
    ) -> SegmentPosterior:
        """Run inference on segments of longer sequences, with exactly the same result as on the full sequences.

        ``left_odds`` and ``right_odds`` are the incoming odds of tag 1 for each segment's first and last token,
        or 1 at a sequence boundary. Empty segments pass them through unchanged.
        """
        non_empty = np.diff(tokens.offsets) > 0
        odds = self._odds(tokens)
        potentials = np.exp(self.transitions)
        first = tokens.offsets[:-1][non_empty]
        last = tokens.offsets[1:][non_empty] - 1
        odds[first] *= left_odds[non_empty]
        odds[last] *= right_odds[non_empty]
        forward, backward, marginals = self._messages(tokens, odds)
        to_next = left_odds.copy()
        to_prev = right_odds.copy()
        to_next[non_empty] = _propagate_odds(
            forward[1, last] / forward[0, last] / right_odds[non_empty], potentials
        )
        to_prev[non_empty] = _propagate_odds(
            backward[1, first] / backward[0, first] / left_odds[non_empty], potentials.T
        )
        return SegmentPosterior(marginals, to_next, to_prev)

    def gradient(
        self, tokens: TokenSequences, tags: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the gradient of the log-likelihood of ``tags`` with respect to token scores and transitions."""
        forward, backward, marginals = self._messages(tokens, self._odds(tokens))
        pair_ends = np.flatnonzero(tokens.continues())
        pairwise = (
            forward[:, None, pair_ends - 1]
            * np.exp(self.transitions)[:, :, None]
            * backward[:, pair_ends]
        )
        observed = np.bincount(
            2 * tags[pair_ends - 1] + tags[pair_ends], minlength=4
        ).reshape(2, 2)
        return tags - marginals, observed - (pairwise / pairwise.sum(axis=(0, 1))).sum(
            axis=2
        )


def train(
    batches: Iterable[tuple[TokenSequences, np.ndarray]], initial_bias: float
) -> LinearChainCRF:
    """Train a CRF by maximum likelihood on tagged sequences, taking one AdaGrad step per batch."""
    model = LinearChainCRF(
        np.zeros(N_FEATURES, np.float32), np.array([initial_bias]), np.zeros((2, 2))
    )
    parameters = (model.weights, model.bias, model.transitions)
    squared_grad_sums = [np.ones_like(param) for param in parameters]
    for tokens, tags in batches:
        residuals, transition_grads = model.gradient(tokens, tags)
        codes, feature_ids = pd.factorize(tokens.features.ravel())
        weight_grads = np.bincount(codes, np.tile(residuals, len(tokens.features))) * (
            feature_ids != 0
        )
        grads = (
            (feature_ids, weight_grads),
            (..., residuals.sum()),
            (..., transition_grads),
        )
        for param, squared_grad_sum, (index, grad) in zip(
            parameters, squared_grad_sums, grads
        ):
            squared_grad_sum[index] += grad**2
            param[index] += _LEARNING_RATE * grad / np.sqrt(squared_grad_sum[index])
    return model
