"""Stateful streaming counts, top-N rankings and means. Late events are attributed to their event date."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from halfstar.functions.ratings import USER_MOVIE_KEY, has_valid_timestamp, rating_date
from halfstar.operators.entities import ENTITY_KEY, TOTAL_COLUMNS, sum_by_key, aggregate
from halfstar.operators.ranking import top_n_with_ties_per_group
from halfstar.operators.versions import get_valid_events
from halfstar.session import get_shuffle_partitions
from halfstar.sources.store import Commit, TableStore
from halfstar.streaming.changes import ChangelogTable
from halfstar.streaming.runner import (
    CATCH_UP,
    StreamOptions,
    commit_each_batch,
    deduplicate_live_ratings,
)

DAILY_COUNTS = ChangelogTable("daily_counts", ["rating_date", "rating"])
GROUP_TOTALS = ChangelogTable("group_totals", ENTITY_KEY)
MOVIE_TOTALS = ChangelogTable("movie_totals", ["movie_id"])

_TOTALS_SCHEMA = "n_ratings bigint, rating_sum double"
_MEAN_RATING_EXPR = "try_divide(rating_sum, n_ratings) AS mean_rating"
# Non-null sort keys, in priority order, that pick the latest event per user-movie pair. Withdrawals have rating 0.
_VERSION_FIELDS = ["has_time", "time", "event_id", "stars"]
_EVENT_DTYPE = np.dtype(
    list(
        zip(USER_MOVIE_KEY + _VERSION_FIELDS, ["<i8", "<i8", "?", "<i8", "<i8", "<f8"])
    )
)
# State is grouped into hash buckets because one Python call costs as much as processing thousands of pairs.
_BUCKETS_PER_PARTITION = 64
_N_BUCKETS_KEY = "n_pair_buckets"


def get_dated_ratings(feed: DataFrame) -> DataFrame:
    """Return deduplicated live ratings that have a valid timestamp, adding their UTC ``rating_date``."""
    return deduplicate_live_ratings(feed.where(has_valid_timestamp())).withColumn(
        "rating_date", rating_date()
    )


def count_daily_ratings(
    feed: DataFrame, output: str, options: StreamOptions = CATCH_UP
) -> StreamingQuery:
    """Maintain counts by date and rating value in the ``daily_counts`` table; see :func:`read_daily_distribution`."""
    return DAILY_COUNTS.follow(
        aggregate(get_dated_ratings(feed), DAILY_COUNTS.keys, n_ratings="count(*)"),
        output,
        options,
    )


def read_daily_distribution(store: TableStore) -> DataFrame:
    """Return ``n_ratings`` and its ``share`` of the daily total for each date and rating value."""
    share_expr = "n_ratings / sum(n_ratings) OVER (PARTITION BY rating_date) AS share"
    return DAILY_COUNTS.read(store).selectExpr("*", share_expr)


def rank_recent_movies(
    feed: DataFrame,
    output: str,
    n: int = 10,
    days: int = 7,
    options: StreamOptions = CATCH_UP,
) -> StreamingQuery:
    """Maintain ``top_movies``: the ``n`` most-rated movies, including ties, per sliding window of ``days`` days."""
    keys = ["window_start", "movie_id"]
    window_expr = f"explode(sequence(date_sub(rating_date, {days - 1}), rating_date)) AS window_start"
    counts_df = aggregate(
        get_dated_ratings(feed).selectExpr("movie_id", window_expr),
        keys,
        n_ratings="count(*)",
    )

    def write_batch(commit: Commit, candidates_df: DataFrame) -> None:
        # Counts never decrease, so the only candidates are the previous top N and the movies rated in this batch.
        if "top_movies" in commit.store:
            previous_top_df = commit.store.read("top_movies").drop("place")
            candidates_df = aggregate(
                candidates_df.unionByName(previous_top_df),
                keys,
                n_ratings="max(n_ratings)",
            )
        top_df = top_n_with_ties_per_group(
            candidates_df, ["window_start"], "n_ratings", n
        )
        commit.replace("top_movies", top_df.select(*keys, "n_ratings", "place"))

    return commit_each_batch(
        counts_df, TableStore(feed.sparkSession, output), write_batch, options, "update"
    )


def _compute_partial_totals(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for ratings in map(pa.table, batches):
        for entity in ("user", "movie"):
            totals = ratings.group_by(f"{entity}_id", use_threads=False).aggregate(
                [("rating", "count"), ("rating", "sum")]
            )
            renamed = totals.select(
                [f"{entity}_id", "rating_count", "rating_sum"]
            ).rename_columns(["id", *TOTAL_COLUMNS])
            yield from renamed.append_column(
                "kind", pa.repeat(entity, len(totals))
            ).to_batches()


def maintain_group_means(
    feed: DataFrame, movies: DataFrame, output: str, options: StreamOptions = CATCH_UP
) -> StreamingQuery:
    """Maintain the mean of all live ratings per user, movie and genres string; see :func:`get_live_group_means`."""
    # A stream allows only one aggregation, so pre-aggregate map-side to keep hot movies from skewing the catalog join.
    partial_df = deduplicate_live_ratings(feed).mapInArrow(
        _compute_partial_totals, f"id bigint, {_TOTALS_SCHEMA}, kind string"
    )
    joined_df = partial_df.join(
        movies.selectExpr("movie_id AS id", "genres AS listed"), "id", "left"
    )
    exploded_df = joined_df.selectExpr(
        "*", "explode(if(kind = 'movie', array(kind, 'genres'), array(kind))) AS entity"
    )
    keyed_df = exploded_df.selectExpr(
        "*",
        "if(entity = kind, id, NULL) entity_id",
        "if(entity = kind, NULL, listed) genres",
    )
    return GROUP_TOTALS.follow(
        sum_by_key(keyed_df, ENTITY_KEY, TOTAL_COLUMNS), output, options
    )


def get_live_group_means(store: TableStore) -> DataFrame:
    """Return ``n_ratings`` and ``mean_rating`` for each user, movie and genres string."""
    return GROUP_TOTALS.read(store).selectExpr(
        *ENTITY_KEY, "n_ratings", _MEAN_RATING_EXPR
    )


def _deduplicate_event_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Keep the latest event per user-movie pair in each Arrow batch, so hot keys do not skew the shuffle."""
    for events in map(pa.table, batches):
        grouped = events.sort_by(
            [(name, "ascending") for name in _VERSION_FIELDS]
        ).group_by(USER_MOVIE_KEY, use_threads=False)
        latest = grouped.aggregate([(name, "last") for name in _VERSION_FIELDS])
        yield from latest.rename_columns(
            {f"{name}_last": name for name in _VERSION_FIELDS}
        ).select(USER_MOVIE_KEY + _VERSION_FIELDS).to_batches()


def _update_bucket_state(
    bucket: tuple, events: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Store the latest event per user-movie pair in the bucket's state and emit deltas to the movie totals."""
    stored_events = np.frombuffer(state.get[0] if state.exists else b"", _EVENT_DTYPE)
    incoming_events = (
        np.rec.fromarrays(
            [pdf[name].to_numpy() for name in _EVENT_DTYPE.names], _EVENT_DTYPE
        )
        for pdf in events
    )
    # The sort is stable, so a stored event takes precedence over its redelivered duplicates.
    all_events = np.concatenate([*incoming_events, stored_events])
    sort_idx = np.lexsort([all_events[name] for name in reversed(_EVENT_DTYPE.names)])
    user_ids, movie_ids = (all_events[name][sort_idx] for name in USER_MOVIE_KEY)
    latest_idx = sort_idx[
        np.append(
            (user_ids[1:] != user_ids[:-1]) | (movie_ids[1:] != movie_ids[:-1]), True
        )
    ]

    # +1 for an incoming event that is now the latest, -1 for a stored event that has been superseded.
    signs = np.bincount(latest_idx, minlength=len(all_events))
    signs[len(all_events) - len(stored_events) :] -= 1
    if signs.any():
        state.update((all_events[latest_idx].tobytes(),))
        changed_events = all_events[signs != 0]
        signs = signs[signs != 0]
        deltas = {
            "n_ratings": signs * (changed_events["stars"] > 0),
            "rating_sum": signs * changed_events["stars"],
        }
        yield pd.DataFrame({"movie_id": changed_events["movie_id"]} | deltas)


def average_current_ratings(
    feed: DataFrame, output: str, options: StreamOptions = CATCH_UP
) -> StreamingQuery:
    """Maintain each movie's mean over its users' current ratings; see :func:`get_current_movie_means`.

    A correction or withdrawal retracts the pair's previous rating from the movie's totals. Updates are
    idempotent, so this job does not need to deduplicate by event ID. Like Spark's own state partitioning,
    the number of state buckets is fixed by the shuffle partition count on the first run.
    """
    spark = feed.sparkSession
    n_buckets = TableStore(spark, output).properties.get(
        _N_BUCKETS_KEY, _BUCKETS_PER_PARTITION * get_shuffle_partitions(spark)
    )
    version_exprs = (
        "ts IS NOT NULL AS has_time",
        "zeroifnull(ts) AS time",
        "event_id",
        "zeroifnull(rating) AS stars",
    )
    events_df = get_valid_events(feed).selectExpr(
        *(f"bigint({key})" for key in USER_MOVIE_KEY), *version_exprs
    )
    deduplicated_df = events_df.mapInArrow(_deduplicate_event_batches, events_df.schema)
    buckets = deduplicated_df.selectExpr(
        f"pmod(xxhash64(user_id, movie_id), {n_buckets}) AS bucket", "*"
    ).groupBy("bucket")
    deltas_df = buckets.applyInPandasWithState(
        _update_bucket_state,
        f"movie_id bigint, {_TOTALS_SCHEMA}",
        "events binary",
        "append",
        GroupStateTimeout.NoTimeout,
    )
    return MOVIE_TOTALS.follow(
        sum_by_key(deltas_df, ["movie_id"], TOTAL_COLUMNS),
        output,
        options,
        {_N_BUCKETS_KEY: n_buckets},
    )


def get_current_movie_means(store: TableStore) -> DataFrame:
    """Return each movie's current ``n_ratings`` and ``mean_rating``. The mean is null if all ratings were withdrawn."""
    return MOVIE_TOTALS.read(store).selectExpr(
        "movie_id", "n_ratings", _MEAN_RATING_EXPR
    )
