"""Vectorised text processing within a task: texts are concatenated into one flat NumPy array with offsets."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Odd 64-bit multipliers: the golden ratio constant and the two SplitMix64 finaliser constants.
_HASH_BASE = 0x9E3779B97F4A7C15
_MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit values, so every output bit depends on every input bit."""
    for multiplier in _MIX_MULTIPLIERS:
        values = (values ^ (values >> np.uint64(31))) * np.uint64(multiplier)
    return values ^ (values >> np.uint64(31))


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offsets of concatenated items with the given lengths, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given half-open ranges."""
    offsets = lengths_to_offsets(ends - starts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], ends - starts)


def iter_chunk_slices(
    sizes: np.ndarray, max_size: int, max_items: int
) -> Iterator[slice]:
    """Yield consecutive slices within both limits. An item larger than ``max_size`` gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        max_stop = int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1
        stop = min(max(max_stop, start + 1), start + max_items)
        yield slice(start, stop)
        start = stop


def ngram_hashes(values: np.ndarray, k: int) -> np.ndarray:
    """Compute a 64-bit polynomial hash of every window of ``k`` values, in ``log k`` passes."""
    if len(values) < k:
        return np.empty(0, np.uint64)
    hashes = unigrams = (values.astype(np.uint64) + np.uint64(1)) * np.uint64(
        _MIX_MULTIPLIERS[0]
    )
    width = 1
    for bit in bin(k)[3:]:
        hashes = (
            hashes[:-width] * np.uint64(pow(_HASH_BASE, width, 1 << 64))
            + hashes[width:]
        )
        width = 2 * width
        if bit == "1":
            hashes = hashes[:-1] * np.uint64(_HASH_BASE) + unigrams[width:]
            width = width + 1
    return hashes


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Compute the minimum of every sliding window of ``width`` values, in ``log width`` passes."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def range_minima(
    values: np.ndarray, starts: np.ndarray, widths: np.ndarray
) -> np.ndarray:
    """Return the minimum of ``values[start:start + width]`` for each start and width. Widths must be positive."""
    minima = np.empty(len(starts), values.dtype)
    for span in (
        1 << power for power in range(int(widths.max(initial=0)).bit_length())
    ):
        if 2 * span > widths.min():
            queries = np.flatnonzero((widths >= span) & (widths < 2 * span))
            left = starts.take(queries)
            minima[queries] = np.minimum(
                values.take(left), values.take(left + widths.take(queries) - span)
            )
        values = np.minimum(values[:-span], values[span:])
    return minima


def build_list_column(
    rows: np.ndarray, n_rows: int, **fields: np.ndarray | pa.Array
) -> pa.Array:
    """Build an Arrow column with a list of structs per row. ``rows`` holds each struct's row index, ascending."""
    records = pa.StructArray.from_arrays(
        [pa.array(values) for values in fields.values()], list(fields)
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(rows, np.arange(n_rows + 1)).astype(np.int32), records
    )


@dataclass(frozen=True)
class Spans:
    """Sorted half-open ranges in a :class:`TextBatch`. Text ``i`` has spans ``offsets[i]:offsets[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of spans in each text."""
        return np.diff(self.offsets)

    @property
    def rows(self) -> np.ndarray:
        """The index of the text containing each span."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts)


@dataclass(frozen=True)
class TextBatch:
    """Sequences of bytes, code points or tokens. Text ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_bytes(cls, texts: Sequence[bytes]) -> TextBatch:
        """Create a batch from the raw bytes of the texts."""
        return cls(
            np.frombuffer(b"".join(texts), np.uint8),
            lengths_to_offsets([len(text) for text in texts]),
        )

    @classmethod
    def of_characters(cls, texts: Sequence[bytes]) -> TextBatch:
        """Decode UTF-8 texts into a batch of code points. Malformed bytes are replaced with U+FFFD."""
        decoded = [text.decode(errors="replace") for text in texts]
        code_points = np.frombuffer("".join(decoded).encode("utf-32-le"), "<u4")
        return cls(code_points, lengths_to_offsets([len(text) for text in decoded]))

    @classmethod
    def joined(cls, batches: Sequence[TextBatch]) -> TextBatch:
        """Concatenate batches element-wise: text ``i`` of the result joins text ``i`` of every batch, in order."""
        segments = zip(
            *(np.split(batch.values, batch.offsets[1:-1]) for batch in batches)
        )
        return cls(
            np.concatenate([seg for text in segments for seg in text]),
            sum(batch.offsets for batch in batches),
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        """The length of each text."""
        return np.diff(self.offsets)

    @property
    def rows(self) -> np.ndarray:
        """The index of the text containing each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def rows_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each position."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def map_characters(self, func: Callable[[str], int], dtype: type) -> np.ndarray:
        """Map every character through ``func``, using a lookup table to call it once per distinct character."""
        lookup = np.zeros(max(int(self.values.max(initial=0)) + 1, 128), dtype)
        code_points = [
            *range(128),
            *np.flatnonzero(np.bincount(self.values[self.values >= 128])).tolist(),
        ]
        lookup[code_points] = [func(chr(code)) for code in code_points]
        return lookup.take(self.values)

    def folded(self, keep: Callable[[str], bool]) -> TextBatch:
        """Lowercase the characters that satisfy ``keep`` and replace the rest with 0, preserving positions."""
        return TextBatch(
            self.map_characters(
                lambda c: ord(c.lower()[0]) if keep(c) else 0, np.uint32
            ),
            self.offsets,
        )

    def has_room(self, width: int) -> np.ndarray:
        """Return a mask of the start positions where a window of ``width`` values fits within one text."""
        n_valid = np.maximum(self.lengths - width + 1, 0)
        return np.repeat(
            np.tile([True, False], len(self)),
            np.column_stack([n_valid, self.lengths - n_valid]).ravel(),
        )

    def runs(self, labels: np.ndarray) -> Spans:
        """Return the maximal runs of equal ``labels`` within each text, skipping labels that are 0 or false."""
        mask = labels.astype(bool, copy=False)
        continues_run = np.zeros(len(labels) + 1, bool)
        continues_run[1:-1] = labels[:-1] == labels[1:]
        continues_run[self.offsets] = False
        starts = np.flatnonzero(mask & ~continues_run[:-1])
        return Spans(
            starts,
            np.flatnonzero(mask & ~continues_run[1:]) + 1,
            np.searchsorted(starts, self.offsets),
        )

    def range_hasher(self) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
        """Return a function that maps ranges ``(starts, ends)`` to 64-bit content hashes, in O(1) per range."""

        def compute_powers(base: int) -> np.ndarray:
            low_powers = np.cumprod(np.full(1024, base, np.uint64))
            return np.multiply.outer(
                np.cumprod(np.full(len(self.values) // 1024 + 1, low_powers[-1])),
                low_powers,
            ).ravel()

        prefix_sums = np.zeros(len(self.values) + 1, np.uint64)
        np.cumsum(
            self.values * compute_powers(_HASH_BASE)[: len(self.values)],
            out=prefix_sums[1:],
        )
        inv_powers = compute_powers(pow(_HASH_BASE, -1, 1 << 64))
        return lambda starts, ends: mix64(
            (prefix_sums.take(ends) - prefix_sums.take(starts))
            * inv_powers.take(starts)
        )
