"""Partition and compare suffix prefixes (*heads*). A substring can only be duplicated if its prefix is."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from halfstar.llm.suffix_array import build_lcp_array, build_suffix_array
from halfstar.llm.texts import TextBatch, ngram_hashes, expand_ranges, range_minima

_IS_WHITE_SPACE = np.array([bytes([byte]).isspace() for byte in range(256)])
# All prefixes in a run of one repeated byte are equal. Splitting it at this length leaves only a few distinct chunks.
_MAX_EQUAL_PREFIXES = 64


@dataclass(frozen=True)
class PrefixRule:
    """Defines a prefix as ``n_bytes`` bytes or, if ``n_words`` is set, that many whole words in under ``n_bytes``."""

    n_bytes: int
    n_words: int | None = None

    @property
    def shortest(self) -> int:
        """A lower bound on the prefix length in bytes."""
        return min(self.n_bytes, 2 * (self.n_words or self.n_bytes) - 1)


@dataclass(frozen=True)
class Suffixes:
    """The first ``counts`` suffixes of each text. Texts start with the preceding byte, to detect word boundaries."""

    texts: TextBatch
    counts: np.ndarray

    @cached_property
    def _in_word(self) -> np.ndarray:
        return ~_IS_WHITE_SPACE.take(self.texts.values)

    def _reach(self, rule: PrefixRule) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions of suffixes long enough for the rule, and the bytes needed. May start mid-word."""
        first_positions = self.texts.offsets[:-1] + 1
        size = len(self.texts.values)
        positions = expand_ranges(first_positions, first_positions + self.counts)
        ends = positions + rule.n_bytes
        if rule.n_words:
            word_ends = self.texts.runs(self._in_word).ends
            nth_word_ends = np.append(
                word_ends, np.full(rule.n_words, size + rule.n_bytes)
            )[rule.n_words - 1 :]
            np.minimum(
                ends,
                np.repeat(
                    nth_word_ends, np.diff(word_ends, prepend=0, append=size)
                ).take(positions),
                out=ends,
            )
        in_bounds = ends <= np.repeat(self.texts.offsets[1:], self.counts)
        return positions[in_bounds], (ends - positions)[in_bounds]

    def heads(self, rule: PrefixRule) -> tuple[np.ndarray, np.ndarray]:
        """Return the position and length of every prefix that satisfies the rule."""
        positions, lengths = self._reach(rule)
        if not rule.n_words:
            return positions, lengths
        is_word_aligned = (
            self._in_word.take(positions)
            & ~self._in_word.take(positions - 1)
            & (lengths < rule.n_bytes)
        )
        return positions[is_word_aligned], lengths[is_word_aligned]

    def located(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Convert position ranges to row indices and start and end offsets relative to each row's first suffix."""
        rows = self.texts.rows_at(starts)
        return (
            rows,
            starts - self.texts.offsets[rows] - 1,
            ends - self.texts.offsets[rows] - 1,
        )

    def stretches(
        self, rule: PrefixRule, anchor_length: int | None
    ) -> dict[str, np.ndarray]:
        """Group consecutive suffixes into runs by ``anchor``: the ``anchor_length``-byte minimizer or the prefix hash.

        ``length`` is the number of bytes a run's last suffix needs. ``recurs`` flags runs that may have equal prefixes.
        """
        if anchor_length:
            (positions, prefix_lengths), hashes = self._reach(rule), ngram_hashes(
                self.texts.values, anchor_length
            )
            anchors = range_minima(
                hashes, positions, prefix_lengths - anchor_length + 1
            )
            leading_hashes = hashes.take(positions)
            lengths = np.broadcast_to(rule.n_bytes, len(positions))
        else:
            positions, lengths = self.heads(rule)
            anchors = leading_hashes = self.texts.range_hasher()(
                positions, positions + lengths
            )
        continues_run = np.zeros(len(positions), bool)
        continues_run[:-1] = (anchors[1:] == anchors[:-1]) & (np.diff(positions) == 1)
        if not anchor_length:
            continues_run[::_MAX_EQUAL_PREFIXES] = False
        last_idx = np.flatnonzero(~continues_run)
        first_idx = np.append(0, last_idx + 1)[:-1]
        rows, starts, stops = self.located(
            positions[first_idx], positions[last_idx] + 1
        )
        # Two suffixes in a run can only match if the anchor is still the minimum after the window slides past it.
        recurs = np.logical_or.reduceat(
            continues_run & (leading_hashes == anchors), first_idx
        )
        columns = {
            "row": rows,
            "start": starts,
            "stop": stops,
            "length": lengths[last_idx].astype(np.int32),
        }
        return columns | {"anchor": anchors[first_idx].view(np.int64), "recurs": recurs}

    def equal_heads(
        self, rules: Sequence[PrefixRule]
    ) -> Iterator[tuple[PrefixRule, np.ndarray, np.ndarray, np.ndarray]]:
        """Yield each rule that has prefixes, with their positions, lengths and group ids. Equal prefixes share an id.

        All rules use one suffix array. The LCP of two suffixes is the minimum of the adjacent LCPs between them.
        """
        # Sort end-of-text first and whitespace next, so that suffixes starting with the same whole words are adjacent.
        symbols = self.texts.values + np.where(
            self._in_word, np.int32(258), np.int32(2)
        )
        symbols[self.texts.offsets[:-1]] = 1
        lengths_by_rule = np.zeros((len(rules), len(symbols)), np.int32)
        for lengths, rule in zip(lengths_by_rule, rules):
            lengths.put(*self.heads(rule))
        suffix_order = build_suffix_array(symbols)
        suffix_order = suffix_order[lengths_by_rule.any(axis=0).take(suffix_order)]
        lcp = build_lcp_array(
            self.texts.values, suffix_order, max(rule.n_bytes for rule in rules)
        )
        for lengths, rule in zip(lengths_by_rule, rules):
            if len(ranks := np.flatnonzero(lengths.take(suffix_order))):
                rule_lcp = np.minimum.reduceat(
                    lcp[: ranks[-1] + 1], np.append(0, ranks[:-1] + 1)
                )
                prefix_lengths = lengths.take(suffix_order[ranks])
                group_ids = np.empty_like(lengths)
                group_ids[suffix_order[ranks]] = (
                    np.cumsum(
                        (rule_lcp < prefix_lengths)
                        | (prefix_lengths != np.roll(prefix_lengths, 1))
                    )
                    - 1
                )
                positions = np.flatnonzero(lengths)
                yield rule, positions, lengths[positions], group_ids[positions]
