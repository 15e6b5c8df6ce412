"""Suffix array construction for one shard with the DC3 algorithm (Kärkkäinen, Sanders and Burkhardt, 2006)."""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

_COMPARED_BYTES = 1 << 20


def _sort_keys(
    radix: int, first: np.ndarray, second: np.ndarray, third: np.ndarray
) -> np.ndarray:
    """Encode triples as integer keys that preserve lexicographic order. All elements must be below ``radix``."""
    pair_keys = first.astype(np.int64) * radix + second
    if radix**3 >= 1 << 63:
        pair_keys = np.unique(pair_keys, return_inverse=True)[1]
    return pair_keys * radix + third


def _sort_sample_suffixes(text: np.ndarray, n: int) -> np.ndarray:
    """Sort the suffixes at positions 1 and 2 modulo 3 by ranking their leading triples and recursing on ties."""
    # If needed, append the empty suffix to the first half as a sentinel, so no comparison crosses into the second.
    sample = np.concatenate(
        [np.arange(1, n + (n % 3 == 1), 3), np.arange(2, n, 3)]
    ).astype(np.int32)
    keys = _sort_keys(
        int(text.max()) + 1, *(text[shift:].take(sample) for shift in range(3))
    )
    order = np.argsort(keys)
    ranks = np.empty(len(sample), np.int32)
    ranks[order] = np.cumsum(np.diff(keys.take(order), prepend=-1) > 0)
    if ranks.max() < len(ranks):
        del keys, order
        order = build_suffix_array(ranks)
    return sample.take(order)


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes of a sequence of positive integers, in lexicographic order."""
    n = len(symbols)
    if n < 2:
        return np.arange(n, dtype=np.int32)
    text = np.concatenate([symbols, np.zeros(3, symbols.dtype)])
    sample = _sort_sample_suffixes(text, n)
    sample = sample[sample < n]
    rank = np.zeros(n + 3, np.int32)
    rank[sample] = np.arange(1, len(sample) + 1)
    radix = max(int(text.max()), len(sample)) + 1

    def build_pair_keys(positions: np.ndarray) -> np.ndarray:
        return text.take(positions).astype(np.int64) * radix + rank[1:].take(positions)

    # Any two suffixes are both in the sample after skipping one or two symbols, so ranks decide the rest.
    mod0 = np.arange(0, n, 3, dtype=np.int32)
    mod0 = mod0.take(np.argsort(build_pair_keys(mod0)))
    is_mod1 = sample % 3 == 1
    mod02 = np.concatenate([mod0, sample[~is_mod1]])
    triple_keys = _sort_keys(
        radix, text.take(mod02), text[1:].take(mod02), rank[2:].take(mod02)
    )
    n_smaller = np.searchsorted(build_pair_keys(sample[is_mod1]), build_pair_keys(mod0))
    n_smaller += np.searchsorted(triple_keys[len(mod0) :], triple_keys[: len(mod0)])

    is_mod0 = np.zeros(n, bool)
    is_mod0[n_smaller + np.arange(len(mod0))] = True
    merged = np.empty(n, np.int32)
    merged[is_mod0], merged[~is_mod0] = mod0, sample
    return merged


def build_lcp_array(
    values: np.ndarray, suffix_array: np.ndarray, limit: int
) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each suffix in ``suffix_array`` and its predecessor.

    Lengths are capped at ``limit``, and the first entry is 0.
    """
    prefixes = sliding_window_view(np.pad(values, (0, limit + 1)), limit + 1)
    lcp = np.zeros(len(suffix_array), np.int32)
    chunk_size = _COMPARED_BYTES // limit + 1
    for start in range(1, len(suffix_array), chunk_size):
        adjacent = prefixes[suffix_array[start - 1 : start + chunk_size]]
        mismatches = adjacent[:-1] != adjacent[1:]
        mismatches[:, limit] = True
        lcp[start : start + chunk_size] = mismatches.argmax(axis=1)
    return lcp
