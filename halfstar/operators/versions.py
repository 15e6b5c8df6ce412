"""Deduplication and upserts that resolve duplicate, updated and withdrawn records to their latest version.

Each rule takes the maximum under a total order, so the result does not depend on
how the records are ordered, duplicated or split into batches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnull, lit, struct, when

from halfstar.functions.ratings import (
    USER_MOVIE_KEY,
    has_ids,
    filter_invalid_ratings,
    rating_is_valid,
    filter_valid_ratings,
)

# Version columns in order of precedence; nulls sort lowest. A stored rating has no event id, so an event with the
# same timestamp supersedes it. A withdrawn pair keeps a tombstone (null rating) so late events cannot restore it.
RATING_VERSION_COLUMNS = ["ts", "event_id", "rating"]
# A change id uniquely identifies a change, so the columns after it are payload and never break ties.
MOVIE_VERSION_COLUMNS = ["changed_at", "change_id", "removed", "title", "genres"]


def get_latest_records(
    df: DataFrame, keys: Sequence[str], version: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the greatest tuple of ``version`` columns for each key, along with any extra aggregates."""
    latest = df.groupBy(*keys).agg(
        F.max(struct(*version)).alias("_newest"), *extra_aggs
    )
    return latest.select(*keys, "_newest.*", *latest.columns[len(keys) + 1 :])


def get_latest_ratings(ratings: DataFrame) -> DataFrame:
    """Return the latest rating and ``n_versions`` per user-movie pair. Timestamp ties go to the higher rating."""
    latest = get_latest_records(
        ratings, USER_MOVIE_KEY, ["ts", "rating"], count("*").alias("n_versions")
    )
    return latest.select(*USER_MOVIE_KEY, "rating", "ts", "n_versions")


def filter_rating_events(events: DataFrame) -> DataFrame:
    """Return the events with a valid rating, excluding withdrawals. Redelivered events are not deduplicated."""
    return filter_valid_ratings(events).filter("NOT withdrawn")


def _is_valid_event() -> Column:
    return has_ids() & (col("withdrawn") | rating_is_valid())


def get_invalid_events(events: DataFrame) -> DataFrame:
    """Return the distinct events that are neither valid ratings nor valid withdrawals, with the rejection ``reason``."""
    return filter_invalid_ratings(events.filter(~_is_valid_event())).distinct()


def get_valid_events(events: DataFrame) -> DataFrame:
    """Return the valid ratings and withdrawals that have both ids, setting ``rating`` to null for withdrawals."""
    return events.filter(_is_valid_event()).withColumn(
        "rating", when(~col("withdrawn"), col("rating"))
    )


def keep_newer(
    stored: DataFrame,
    offered: DataFrame,
    keys: Sequence[str],
    version: Sequence[str],
    derived: Sequence[str],
) -> DataFrame:
    """Upsert ``offered`` into ``stored``, replacing an existing row only if the incoming ``version`` is greater.

    Both inputs must have unique keys. ``derived`` holds SQL expressions for the stored table's
    remaining columns, which may refer to the existing row as ``previous``.
    """
    existing = stored.select(
        *keys, struct(*stored.drop(*keys).columns).alias("previous")
    )
    joined = existing.join(
        offered.withColumn("_is_offered", lit(True)), list(keys), "full"
    )
    is_newer = struct(*version) > struct(*(f"previous.{name}" for name in version))
    should_upsert = isnull("previous") | (col("_is_offered") & is_newer)
    merged_row = when(should_upsert, struct(*version, *map(expr, derived))).otherwise(
        col("previous")
    )
    return joined.select(*keys, merged_row.alias("row")).select(*keys, "row.*")
