"""FracMinHash text sketches (Irber et al., 2022), implemented with native Spark expressions.

A sketch contains every shingle hash in the lowest ``1 / scale`` of the hash range. Its size grows with the text,
and all sketches sample the same range. Sketch containment therefore estimates shingle containment even for texts
of very different lengths, and the sketch of several texts is the union of their individual sketches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_remove,
    array_union,
    coalesce,
    col,
    concat,
    concat_ws,
    contains,
    conv,
    explode,
    greatest,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    transform,
    try_divide,
    when,
    xxhash64,
)

SHINGLE_WORDS = 5
SCALE = 8


def _tokenize(text: Column | str) -> Column:
    return array_remove(split(lower(text), r"\s+"), "")


def sketch(
    text: Column | str, shingle_words: int = SHINGLE_WORDS, scale: int = SCALE
) -> Column:
    """Return the sorted, distinct 63-bit hashes of a text's lowercased word shingles that fall below the threshold.

    A text with fewer than ``shingle_words`` words forms a single shingle. Null or blank text has an empty sketch.
    Short texts may too, since only about one in ``scale`` shingles is retained.
    """
    if shingle_words < 1 or scale < 1:
        raise ValueError("shingle_words and scale must be positive")

    def sketch_words(words: Column) -> Column:
        starts = sequence(lit(1), greatest(size(words) - (shingle_words - 1), lit(1)))
        hashes = transform(
            starts,
            lambda i: shiftrightunsigned(xxhash64(F.slice(words, i, shingle_words)), 1),
        )
        return when(
            size(words) > 0,
            sort_array(array_distinct(downsample_sketch(hashes, scale))),
        )

    # Bind the words to a lambda argument so the text is tokenized once rather than once per shingle.
    words = array(_tokenize(text))
    return coalesce(transform(words, sketch_words)[0], array().cast("array<bigint>"))


def downsample_sketch(hashes: Column | str, scale: int) -> Column:
    """Downsample a sketch to a larger ``scale``, equivalent to sketching the text at that scale."""
    return F.filter(hashes, lambda value: value <= ((1 << 63) - 1) // scale)


def merge(left: Column | str, right: Column | str) -> Column:
    """Return the sorted union of two sketches."""
    return sort_array(array_union(left, right))


def containment(part: Column | str, whole: Column | str) -> Column:
    """Estimate the fraction of ``part``'s shingles in ``whole``. An empty sketch is contained only in an empty one."""
    ratio = try_divide(size(array_intersect(part, whole)), size(part))
    return coalesce(ratio, (size(whole) == 0).cast("double"))


def jaccard_similarity(left: Column | str, right: Column | str) -> Column:
    """Estimate the Jaccard similarity of two shingle sets from their sketches. Two empty sketches score 1."""
    ratio = try_divide(
        size(array_intersect(left, right)), size(array_union(left, right))
    )
    return coalesce(ratio, lit(1.0))


def text_containment(
    part: Column | str,
    whole: Column | str,
    part_sketch: Column | str,
    whole_sketch: Column | str,
    shingle_words: int = SHINGLE_WORDS,
) -> Column:
    """Estimate the :func:`containment` of two texts from their sketches, or from all shingles if either is empty.

    A ``part`` with fewer than ``shingle_words`` words is contained if its words appear consecutively in ``whole``.
    """
    padded_part, padded_whole = (
        concat(lit(" "), concat_ws(" ", _tokenize(text)), lit(" "))
        for text in (part, whole)
    )
    return (
        when(
            (size(part_sketch) > 0) & (size(whole_sketch) > 0),
            containment(part_sketch, whole_sketch),
        )
        .when(
            size(_tokenize(part)).between(1, shingle_words - 1),
            contains(padded_whole, padded_part).cast("double"),
        )
        .otherwise(
            containment(sketch(part, shingle_words, 1), sketch(whole, shingle_words, 1))
        )
    )


def text_resemblance(
    left: Column | str,
    right: Column | str,
    left_sketch: Column | str,
    right_sketch: Column | str,
    shingle_words: int = SHINGLE_WORDS,
) -> Column:
    """Estimate two texts' :func:`jaccard_similarity` from their sketches, or from all shingles if either is empty."""
    estimate = when(
        (size(left_sketch) > 0) & (size(right_sketch) > 0),
        jaccard_similarity(left_sketch, right_sketch),
    )
    return estimate.otherwise(
        jaccard_similarity(
            sketch(left, shingle_words, 1), sketch(right, shingle_words, 1)
        )
    )


def to_hex(hashes: Column | str) -> Column:
    """Encode a sketch as a string with 16 lowercase hex digits per hash."""
    return lower(
        array_join(transform(hashes, lambda value: lpad(F.hex(value), 16, "0")), "")
    )


def from_hex(fingerprint: Column | str) -> Column:
    """Decode a sketch encoded by :func:`to_hex`."""
    return transform(
        regexp_extract_all(fingerprint, lit(".{16}"), 0),
        lambda x: conv(x, 16, 10).cast("bigint"),
    )


def sketch_documents(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS, scale: int = SCALE
) -> DataFrame:
    """Return ``doc_id`` and the :func:`sketch` of ``text`` for each row."""
    return documents.select(
        "doc_id", sketch("text", shingle_words, scale).alias("sketch")
    )


def merge_sketches_by_group(sketches: DataFrame, group_col: Column | str) -> DataFrame:
    """Merge the sketches of each ``group``, including null. Returns one row per ``hash`` so groups can be any size."""
    group_key = col(group_col) if isinstance(group_col, str) else group_col
    return sketches.select(
        group_key.alias("group"), explode("sketch").alias("hash")
    ).distinct()
