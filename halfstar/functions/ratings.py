"""Validation rules and timestamp conversion for ratings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, when

USER_MOVIE_KEY = ["user_id", "movie_id"]
RATING_COLUMNS = [*USER_MOVIE_KEY, "rating", "ts"]

# Valid ratings: 0.5 to 5 in steps of 0.5.
RATING_SCALE = [step / 2 for step in range(1, 11)]

# The last second of 2099. Larger values are usually epoch milliseconds; 0 is a sentinel for "unknown".
MAX_VALID_TS = 4_102_444_799
SECONDS_PER_DAY = 86_400

_HAS_IDS_SQL = "user_id IS NOT NULL AND movie_id IS NOT NULL"
_VALID_RATING_SQL = f"rating IS NOT NULL AND rating IN ({', '.join(f'{value}D' for value in RATING_SCALE)})"
_VALID_TIMESTAMP_SQL = f"ts IS NOT NULL AND ts >= 1 AND ts <= {MAX_VALID_TS}"


def has_ids() -> Column:
    """Return true where both ``user_id`` and ``movie_id`` are non-null."""
    return expr(_HAS_IDS_SQL)


def rating_is_missing() -> Column:
    """Return true where the rating is null or NaN."""
    return expr("rating IS NULL OR isnan(rating)")


def rating_is_valid() -> Column:
    """Return true where the rating is 0.5 to 5 in steps of 0.5. Never null, so it is safe to negate."""
    return expr(_VALID_RATING_SQL)


def is_valid() -> Column:
    """Return true for rows usable in training: both IDs are present and the rating is valid. Never null."""
    return expr(f"{_HAS_IDS_SQL} AND {_VALID_RATING_SQL}")


def has_valid_timestamp() -> Column:
    """Return true where ``ts`` is a positive Unix timestamp in seconds, from 1970 through 2099. Never null."""
    return expr(_VALID_TIMESTAMP_SQL)


def rating_date() -> Column:
    """Return the UTC date of ``ts`` regardless of the session time zone, or null if the timestamp is invalid."""
    return expr(
        f"CASE WHEN {_VALID_TIMESTAMP_SQL} THEN date_from_unix_date(int(ts div {SECONDS_PER_DAY})) END"
    )


def filter_valid_ratings(ratings: DataFrame) -> DataFrame:
    """Return the valid rows, including duplicates."""
    return ratings.filter(is_valid())


def filter_invalid_ratings(ratings: DataFrame) -> DataFrame:
    """Return the rows rejected by :func:`filter_valid_ratings`, with the first failed check as ``reason``."""
    reason = (
        when(~has_ids(), "missing_id")
        .when(rating_is_missing(), "missing_rating")
        .otherwise("off_scale")
    )
    return ratings.filter(~is_valid()).withColumn("reason", reason)
