"""String formatting and parsing expressions for reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    call_function,
    coalesce,
    concat,
    concat_ws,
    lit,
    split,
    transform,
    trim,
)

MISSING_TEXT = "NA"


def movie_label(movie_id: Column, title: Column) -> Column:
    """Format a movie as ``<id>_<title>``, substituting ``NA`` for nulls."""
    return concat_ws(
        "_",
        *(
            coalesce(part.cast("string"), lit(MISSING_TEXT))
            for part in (movie_id, title)
        ),
    )


def percent_label(numerator: Column, denominator: Column) -> Column:
    """Format ``numerator / denominator`` as an integer percentage such as ``29%``, rounding half to even.

    Uses integer arithmetic so that ties are detected exactly for counts of any size.
    """
    percent = call_function("div", numerator * 100, denominator)
    twice_remainder = (numerator * 100 - percent * denominator) * 2
    round_up = (twice_remainder > denominator) | (
        (twice_remainder == denominator) & (percent % 2 == 1)
    )
    return concat((percent + round_up.cast("long")).cast("string"), lit("%"))


def split_genres(genres: Column) -> Column:
    """Split a ``|``-delimited genres string into an array of distinct, trimmed, non-empty labels."""
    labels = transform(split(genres, r"\|"), lambda label: trim(label))
    return array_distinct(array_remove(labels, ""))


def is_blank(text: Column) -> Column:
    """Return true where the text is null, empty or only spaces."""
    return text.isNull() | (trim(text) == "")
