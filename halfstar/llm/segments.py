"""Split very long texts into segments to bound memory use.

An operator's intermediate arrays are about forty times the size of the text, so a whole book or log file would
exhaust a task's memory. Texts are therefore split at word boundaries and processed in batches: the first segment of
every text, then the second, and so on. Typical texts need one batch. No data is dropped, and results do not depend
on the split points.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from itertools import zip_longest

SEGMENT_BYTES = 1 << 18
_WHITE_SPACE = re.compile(rb"\s")


def _split_segments(text: bytes) -> Iterator[bytes]:
    start = 0
    while boundary := _WHITE_SPACE.search(text, start + SEGMENT_BYTES):
        yield text[start : boundary.start()]
        start = boundary.start()
    yield text[start:]


def _split_overlapping_segments(text: bytes, width: int) -> Iterator[bytes]:
    buffer, is_short = b"", True
    for segment in _split_segments(text):
        buffer += segment
        if len(words := buffer.rsplit(None, width - 1)) == width:
            yield buffer
            buffer, is_short = b" ".join(words[1:]), False
    if is_short:
        yield buffer


def iter_segment_batches(texts: Iterable[bytes]) -> Iterator[Sequence[bytes]]:
    """Yield batches of one segment per text, split before ASCII whitespace. Exhausted texts yield empty segments."""
    return zip_longest(*map(_split_segments, texts), fillvalue=b"")


def iter_overlapping_segment_batches(
    texts: Iterable[bytes], width: int
) -> Iterator[Sequence[bytes]]:
    """Like :func:`iter_segment_batches`, but each segment starts with the last ``width - 1`` words of the previous one.

    Every window of ``width`` consecutive words thus falls in exactly one segment. A shorter text is a single segment.
    """
    return zip_longest(
        *(_split_overlapping_segments(text, width) for text in texts), fillvalue=b""
    )
