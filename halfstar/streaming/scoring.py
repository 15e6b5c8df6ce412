"""Streaming inference, error monitoring and incremental updates for a saved blend model."""

from __future__ import annotations

from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from halfstar.functions.ratings import USER_MOVIE_KEY
from halfstar.models.blend import BlendModel
from halfstar.models.online import (
    SUM_COLUMNS,
    added_totals,
    model_from_totals,
    model_totals,
)
from halfstar.operators.entities import sum_by_key, aggregate
from halfstar.sources.scratch import materialize_result, release
from halfstar.sources.store import Commit, TableStore
from halfstar.streaming.runner import (
    CATCH_UP,
    StreamOptions,
    commit_each_batch,
    deduplicate_live_ratings,
)
from halfstar.streaming.statistics import get_dated_ratings


def score_request_stream(
    requests: DataFrame,
    model_folder: str,
    output: str,
    options: StreamOptions = CATCH_UP,
) -> StreamingQuery:
    """Append each request, with the saved model's ``baseline`` and ``prediction``, to the ``predictions`` table."""
    store = TableStore(requests.sparkSession, output)
    model = BlendModel.load(store.spark, model_folder)

    def write_batch(commit: Commit, batch_df: DataFrame) -> None:
        commit.append("predictions", model.predict(batch_df))

    return commit_each_batch(requests, store, write_batch, options)


def monitor_errors(
    feed: DataFrame, model_folder: str, output: str, options: StreamOptions = CATCH_UP
) -> StreamingQuery:
    """Aggregate the saved model's squared errors on live ratings by date; see :func:`read_daily_errors`."""
    store = TableStore(feed.sparkSession, output)
    model = BlendModel.load(store.spark, model_folder)
    agg_exprs = {
        "n_tested": "count(prediction)",
        "n_unseen": "count(*) - count(prediction)",
        "squared_error": "zeroifnull(sum(pow(rating - prediction, 2)))",
    }

    def write_batch(commit: Commit, ratings_df: DataFrame) -> None:
        # The table has only one row per date, so each batch overwrites it in full.
        totals_df = aggregate(model.predict(ratings_df), ["rating_date"], **agg_exprs)
        if "error_totals" in store:
            totals_df = sum_by_key(
                totals_df.unionByName(store.read("error_totals")),
                ["rating_date"],
                list(agg_exprs),
            )
        commit.replace("error_totals", totals_df)

    return commit_each_batch(get_dated_ratings(feed), store, write_batch, options)


def read_daily_errors(store: TableStore) -> DataFrame:
    """Return the daily ``rmse``, with counts of scored ratings and of ratings with an unseen user or movie."""
    rmse_expr = "sqrt(try_divide(squared_error, n_tested)) AS rmse"
    return store.read("error_totals").selectExpr(
        "rating_date", "n_tested", "n_unseen", rmse_expr
    )


def _compute_updated_totals(feed: DataFrame, store: TableStore) -> DataFrame:
    """Emit an ``event`` row for each new rating in a micro-batch, plus its ``user`` and ``movie`` running totals.

    The fitted totals are streamed in once, ahead of the feed, to seed the state store. After that, each
    batch reads state only for the users and movies it updates.
    """
    reader = store.spark.readStream.schema(store.read("fitted").schema)
    fitted_df = reader.parquet(*store.locations()["fitted"]).selectExpr(
        "*", "n_ratings AS n_fitted"
    )
    stack_args = "'user', user_id, NULL, NULL, 'movie', NULL, movie_id, NULL, 'event', user_id, movie_id, event_id"
    value_exprs = (
        "1L AS n_ratings",
        "rating AS rating_sum",
        "0L AS n_fitted",
        "0D AS explained",
    )
    live_df = deduplicate_live_ratings(feed).selectExpr(
        f"stack(3, {stack_args}) AS (entity, user_id, movie_id, event_id)", *value_exprs
    )
    combined_df = live_df.unionByName(fitted_df, allowMissingColumns=True)
    return sum_by_key(
        combined_df, ["entity", *USER_MOVIE_KEY, "event_id"], [*SUM_COLUMNS, "n_fitted"]
    )


def refresh_model(
    feed: DataFrame,
    movies: DataFrame,
    model_folder: str,
    output: str,
    options: StreamOptions = CATCH_UP,
) -> StreamingQuery:
    """Incrementally update a copy of a saved model with live ratings, so new users and movies can be scored.

    Each batch appends its totals to the ``added`` table; see :func:`read_refreshed_model`. Withdrawals are not
    applied until the next full fit, which requires a new output folder.
    """
    store = TableStore(feed.sparkSession, output)
    if "fitted" not in store:
        model = BlendModel.load(store.spark, model_folder)
        totals_df = model_totals(model)
        is_genres = "entity = 'genres'"
        with store.commit() as commit:
            commit.replace_all(
                fitted=totals_df.filter(f"NOT {is_genres}"),
                fitted_genres=totals_df.filter(is_genres),
            )
            commit.properties["setting"] = asdict(model.setting)
    genres_df = store.read("fitted_genres")
    setting = BlendModel.saved_setting(store)

    def write_batch(commit: Commit, updates_df: DataFrame) -> None:
        ratings_df = updates_df.filter("entity = 'event'").selectExpr(
            *USER_MOVIE_KEY, "rating_sum AS rating"
        )
        added_df = materialize_result(
            partial(added_totals, ratings_df, movies, updates_df, genres_df, setting)
        )
        commit.append("added", added_df)
        release(added_df)

    return commit_each_batch(
        _compute_updated_totals(feed, store), store, write_batch, options, "update"
    )


def read_refreshed_model(store: TableStore) -> BlendModel:
    """Return the model as of the last batch of :func:`refresh_model`. Save it to serve from materialized tables."""
    fitted_df = store.read("fitted").unionByName(store.read("fitted_genres"))
    added_df = store.read("added") if "added" in store else fitted_df.limit(0)
    return model_from_totals(fitted_df, added_df, BlendModel.saved_setting(store))
