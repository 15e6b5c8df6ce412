"""Incrementally upsert batches of changes into the stored ratings and catalog.

Each batch is joined to the partitions it affects, and only those are rewritten. Deleted rows are kept as
tombstones so that a late-arriving older record cannot restore them; the ``read_current_*`` functions filter them out.
Merges are idempotent: a batch whose name has already been applied is skipped.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from halfstar.functions.ratings import USER_MOVIE_KEY, filter_valid_ratings
from halfstar.operators.versions import (
    MOVIE_VERSION_COLUMNS,
    RATING_VERSION_COLUMNS,
    keep_newer,
    get_latest_ratings,
    get_latest_records,
    get_invalid_events,
    get_valid_events,
)
from halfstar.session import run_concurrently
from halfstar.sources.partitioned import PartitionedTable
from halfstar.sources.store import Commit, TableStore

_RATINGS = PartitionedTable("ratings", USER_MOVIE_KEY)
_INVALID_EVENTS = PartitionedTable("unusable_events", ["event_id"])
_MOVIES = PartitionedTable("movies", ["movie_id"])


def _create_table_if_missing(
    store: TableStore, table: PartitionedTable, df: DataFrame
) -> None:
    if table.name not in store:
        with store.commit() as commit:
            table.create(commit, df)


def _upsert_latest(
    commit: Commit,
    table: PartitionedTable,
    records: DataFrame,
    version: list[str],
    *derived: str,
    start: DataFrame | None = None,
) -> None:
    """Upsert the latest record for each key, replacing a stored row only if the record is newer."""
    merge_fn = partial(keep_newer, keys=table.keys, version=version, derived=derived)
    table.merge(
        commit,
        get_latest_records(records, table.keys, version),
        merge_fn,
        by_join=True,
        start=start,
    )


def _build_initial_rows(ratings: DataFrame) -> DataFrame:
    return get_latest_ratings(filter_valid_ratings(ratings)).selectExpr(
        *USER_MOVIE_KEY,
        "ts",
        "bigint(NULL) AS event_id",
        "rating",
        "double(NULL) AS previous_rating",
        "'insert' AS action",
    )


def init_ratings_table(store: TableStore, ratings: DataFrame) -> None:
    """Create the ``ratings`` table, if missing, from the latest valid rating of each user-movie pair."""
    _create_table_if_missing(store, _RATINGS, _build_initial_rows(ratings))


def merge_rating_delivery(
    store: TableStore, name: str, events: DataFrame, history: DataFrame | None = None
) -> None:
    """Apply rating inserts, updates and deletes, recording ``previous_rating`` and ``action`` for each.

    Invalid events are written to ``unusable_events``. Passing ``history`` is equivalent to calling
    :func:`init_ratings_table` first, but shares one shuffle and write with the batch.
    """
    if store.is_done(label := f"ratings/{name}"):
        return
    action_expr = "CASE WHEN rating IS NULL THEN 'delete' WHEN previous.rating IS NULL THEN 'insert' ELSE 'update' END"
    audit_exprs = ("previous.rating AS previous_rating", f"{action_expr} AS action")
    initial_rows = (
        None
        if history is None or _RATINGS.name in store
        else _build_initial_rows(history)
    )
    with store.commit(label) as commit:
        run_concurrently(
            store.spark,
            partial(
                _upsert_latest,
                commit,
                _RATINGS,
                get_valid_events(events),
                RATING_VERSION_COLUMNS,
                *audit_exprs,
                start=initial_rows,
            ),
            partial(
                _INVALID_EVENTS.merge,
                commit,
                get_invalid_events(events),
                lambda a, b: a.unionByName(b).distinct(),
            ),
        )


def read_current_ratings(store: TableStore) -> DataFrame:
    """Return the current rating of each user-movie pair with its source ``event_id``, if any, excluding tombstones."""
    return (
        store.read("ratings")
        .filter("rating IS NOT NULL")
        .select(*USER_MOVIE_KEY, "rating", "ts", "event_id")
    )


def init_catalog_table(store: TableStore, movies: DataFrame) -> None:
    """Create the ``movies`` table, if missing, from a catalog."""
    change_defaults = (
        "CAST(NULL AS timestamp_ntz) AS changed_at",
        "bigint(NULL) AS change_id",
        "false AS removed",
    )
    initial_rows = movies.selectExpr(
        "movie_id", *change_defaults, "title", "genres", "genres AS first_genres"
    )
    _create_table_if_missing(store, _MOVIES, initial_rows)


def merge_movie_delivery(store: TableStore, name: str, changes: DataFrame) -> None:
    """Apply movie inserts, updates and deletes. Each change record holds the movie's full new state."""
    if not store.is_done(label := f"movies/{name}"):
        with store.commit(label) as commit:
            _upsert_latest(
                commit,
                _MOVIES,
                changes,
                MOVIE_VERSION_COLUMNS,
                "previous.first_genres AS first_genres",
            )


def read_current_catalog(store: TableStore) -> DataFrame:
    """Return active movies. ``regrouped`` flags genres that differ from the initial load, which makes their means stale."""
    active_movies = store.read("movies").filter("NOT removed")
    return active_movies.selectExpr(
        "movie_id",
        "title",
        "genres",
        "change_id",
        "NOT genres <=> first_genres AS regrouped",
    )


def split_log_into_batches(
    log: DataFrame, arrival_expr: str, n_batches: int
) -> dict[str, DataFrame]:
    """Split a stored log into ordered batches over equal-width ranges of the numeric SQL expression ``arrival_expr``."""
    min_arrival, max_arrival = (
        value or 0
        for value in log.selectExpr(
            f"min({arrival_expr})", f"max({arrival_expr})"
        ).first()
    )
    upper_bounds = sorted(
        {
            min_arrival + (max_arrival - min_arrival) * i // n_batches
            for i in range(1, n_batches + 1)
        }
    )
    ranges = zip([min_arrival, *(end + 1 for end in upper_bounds)], upper_bounds)
    return {
        f"{start}..{end}": log.filter(expr(arrival_expr).between(start, end))
        for start, end in ranges
    }
