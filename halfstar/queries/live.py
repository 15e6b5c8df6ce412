"""Queries that run a streaming job until all available input is processed, then return its results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from halfstar.queries.inputs import fit_and_save_default_model
from halfstar.queries.sql import (
    DEFAULT_FIT_CTES,
    FIRST_MODEL,
    LIVE_CTE,
    IS_PLAUSIBLE_TIME,
    RATING_DATE,
    RMSE,
    SCORED_REQUESTS_CTE,
    IS_VALID,
    build_entity_aggregates_sql,
    build_scored_cte,
)
from halfstar.sources.scratch import create_scratch_folder
from halfstar.sources.store import TableStore
from halfstar.sources.tables import read_table, stream_table
from halfstar.streaming import ingest, scoring, statistics


def _read_feed_stream(spark: SparkSession, folder: str) -> DataFrame:
    return stream_table(spark, folder, "rating_feed")


def stream_enrich_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the streamed ratings and enrich them with movie title and genres."""
    output_folder = create_scratch_folder(spark, "enriched")
    ingest.enrich_feed(
        _read_feed_stream(spark, folder),
        read_table(spark, folder, "movies"),
        output_folder,
    ).awaitTermination()
    return TableStore(spark, output_folder).read("ratings")


STREAM_ENRICH_RATINGS_SQL = f"WITH {LIVE_CTE} SELECT event_id, user_id, movie_id, rating, ts, title, genres FROM live"


def stream_rating_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Return the daily distribution of streamed rating values."""
    output_folder = create_scratch_folder(spark, "distribution")
    statistics.count_daily_ratings(
        _read_feed_stream(spark, folder), output_folder
    ).awaitTermination()
    return statistics.read_daily_distribution(TableStore(spark, output_folder))


STREAM_RATING_DISTRIBUTION_SQL = f"""
WITH {LIVE_CTE}
SELECT *, n_ratings / sum(n_ratings) OVER (PARTITION BY rating_date) AS share
FROM (SELECT {RATING_DATE} AS rating_date, rating, count(*) AS n_ratings FROM live WHERE {IS_PLAUSIBLE_TIME} GROUP BY 1, 2)
"""


def stream_top_movies(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten most rated movies in each seven-day sliding window, including ties."""
    output_folder = create_scratch_folder(spark, "top")
    statistics.rank_recent_movies(
        _read_feed_stream(spark, folder), output_folder
    ).awaitTermination()
    return TableStore(spark, output_folder).read("top_movies")


STREAM_TOP_MOVIES_SQL = f"""
WITH {LIVE_CTE}, counts AS (
    SELECT {RATING_DATE} - back::INT AS window_start, movie_id, count(*) AS n_ratings
    FROM live, range(7) t(back) WHERE {IS_PLAUSIBLE_TIME} GROUP BY 1, 2
)
SELECT *, (rank() OVER (PARTITION BY window_start ORDER BY n_ratings DESC))::INT AS place
FROM counts QUALIFY place <= 10
"""


def stream_group_means(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mean streamed rating for each user, movie and genres string."""
    output_folder = create_scratch_folder(spark, "means")
    statistics.maintain_group_means(
        _read_feed_stream(spark, folder),
        read_table(spark, folder, "movies"),
        output_folder,
    ).awaitTermination()
    return statistics.get_live_group_means(TableStore(spark, output_folder))


STREAM_GROUP_MEANS_SQL = f"WITH {LIVE_CTE} {build_entity_aggregates_sql('live', 'count(*) AS n_ratings, avg(rating) AS mean_rating')}"


def stream_current_movie_means(spark: SparkSession, folder: str) -> DataFrame:
    """Return each movie's mean streamed rating, excluding superseded and withdrawn ratings."""
    output_folder = create_scratch_folder(spark, "current")
    statistics.average_current_ratings(
        _read_feed_stream(spark, folder), output_folder
    ).awaitTermination()
    return statistics.get_current_movie_means(TableStore(spark, output_folder))


STREAM_CURRENT_MOVIE_MEANS_SQL = f"""
SELECT movie_id, count(*) FILTER (NOT withdrawn) AS n_ratings, avg(rating) FILTER (NOT withdrawn) AS mean_rating
FROM (
    SELECT * FROM rating_feed WHERE {IS_VALID} OR (withdrawn AND user_id IS NOT NULL AND movie_id IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY ts DESC NULLS LAST, event_id DESC) = 1
)
GROUP BY movie_id
"""


def stream_score_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Score a stream of requests with the saved model and return the predictions."""
    requests = stream_table(spark, folder, "score_requests")
    output_folder = create_scratch_folder(spark, "answers")
    scoring.score_request_stream(
        requests, fit_and_save_default_model(spark, folder), output_folder
    ).awaitTermination()
    return TableStore(spark, output_folder).read("predictions").drop("baseline")


STREAM_SCORE_REQUESTS_SQL = f"""
WITH {DEFAULT_FIT_CTES}, {SCORED_REQUESTS_CTE} SELECT request_id, user_id, movie_id, prediction FROM scored
"""


def stream_daily_rmse(spark: SparkSession, folder: str) -> DataFrame:
    """Return the saved model's daily RMSE and cold-start count on the streamed ratings."""
    output_folder = create_scratch_folder(spark, "errors")
    scoring.monitor_errors(
        _read_feed_stream(spark, folder),
        fit_and_save_default_model(spark, folder),
        output_folder,
    ).awaitTermination()
    return scoring.read_daily_errors(TableStore(spark, output_folder))


STREAM_DAILY_RMSE_SQL = f"""
WITH {DEFAULT_FIT_CTES}, {LIVE_CTE}, {build_scored_cte(f"live, {FIRST_MODEL}")}
SELECT {RATING_DATE} AS rating_date, count(prediction) AS n_tested, count(*) - n_tested AS n_unseen, {RMSE} AS rmse
FROM scored WHERE {IS_PLAUSIBLE_TIME} GROUP BY 1
"""


def stream_update_model(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally update the saved model from the stream and return its entities, including new users and movies."""
    movies = read_table(spark, folder, "movies")
    output_folder = create_scratch_folder(spark, "refreshed")
    scoring.refresh_model(
        _read_feed_stream(spark, folder),
        movies,
        fit_and_save_default_model(spark, folder),
        output_folder,
    ).awaitTermination()
    return scoring.read_refreshed_model(TableStore(spark, output_folder)).entities()
