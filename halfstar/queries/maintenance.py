"""Queries that incrementally update stored tables as new batches arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from halfstar.operators.versions import get_latest_ratings
from halfstar.plans import merge, retrain, summaries
from halfstar.queries.inputs import read_ratings_and_movies, read_train_ratings
from halfstar.queries.sql import (
    FIRST_MODEL,
    PROBE_CTE,
    TRAIN_CTE,
    IS_VALID,
    build_fit_ctes,
    build_entity_aggregates_sql,
    build_scored_cte,
)
from halfstar.sources.scratch import create_scratch_folder
from halfstar.sources.store import TableStore
from halfstar.sources.tables import read_table

_N_DELIVERIES = 3


def latest_rating_per_pair(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest valid rating for each user-movie pair."""
    return get_latest_ratings(read_train_ratings(spark, folder))


LATEST_RATING_PER_PAIR_SQL = f"""
SELECT *, count(*) OVER (PARTITION BY user_id, movie_id) AS n_versions FROM ratings WHERE {IS_VALID}
QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY ts DESC NULLS LAST, rating DESC) = 1
"""


def merge_rating_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the feed into the stored table in three batches by arrival date, and return the current ratings."""
    store = TableStore(spark, create_scratch_folder(spark, "ratings"))
    merge.init_ratings_table(store, read_table(spark, folder, "ratings"))
    feed = read_table(spark, folder, "rating_feed")
    for batch_name, events in merge.split_log_into_batches(
        feed, "unix_date(date(received_at))", _N_DELIVERIES
    ).items():
        merge.merge_rating_delivery(store, batch_name, events)
    return merge.read_current_ratings(store)


MERGE_RATING_FEED_SQL = f"""
SELECT user_id, movie_id, rating, ts, event_id
FROM (SELECT *, false AS withdrawn FROM ratings UNION ALL BY NAME SELECT * FROM rating_feed)
WHERE {IS_VALID} OR (withdrawn AND user_id IS NOT NULL AND movie_id IS NOT NULL)
QUALIFY NOT withdrawn AND row_number() OVER (
    PARTITION BY user_id, movie_id ORDER BY ts DESC NULLS LAST, event_id DESC NULLS LAST, rating DESC
) = 1
"""


def merge_movie_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the movie changes into the stored table in three batches, and return the current catalog."""
    store = TableStore(spark, create_scratch_folder(spark, "catalog"))
    merge.init_catalog_table(store, read_table(spark, folder, "movies"))
    for batch_name, changes in merge.split_log_into_batches(
        read_table(spark, folder, "movie_changes"), "change_id", _N_DELIVERIES
    ).items():
        merge.merge_movie_delivery(store, batch_name, changes)
    return merge.read_current_catalog(store)


MERGE_MOVIE_CHANGES_SQL = """
WITH deciding AS (
    SELECT * FROM (SELECT *, false AS removed FROM movies UNION ALL BY NAME SELECT * FROM movie_changes)
    QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY changed_at DESC NULLS LAST, change_id DESC) = 1
)
SELECT movie_id, d.title, d.genres, change_id, d.genres IS DISTINCT FROM m.genres AS regrouped
FROM deciding d LEFT JOIN movies m USING (movie_id) WHERE NOT removed
"""


def refresh_group_means(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stored user, movie and genres means after adding the holdout ratings as an incremental batch."""
    store = TableStore(spark, create_scratch_folder(spark, "means"))
    movies = read_table(spark, folder, "movies")
    for batch_name in ("ratings", "probe_ratings"):
        summaries.update_group_means(
            store, batch_name, read_table(spark, folder, batch_name), movies
        )
    return summaries.read_group_means(store)


REFRESH_GROUP_MEANS_SQL = f"""
WITH {TRAIN_CTE}, {PROBE_CTE}, history AS (SELECT *, false AS added FROM train UNION ALL SELECT *, true FROM probe)
{build_entity_aggregates_sql("history", "count(*) AS n_ratings, avg(rating) AS mean_rating, count(*) FILTER (added) AS n_added")}
"""


def regroup_genres_means(spark: SparkSession, folder: str) -> DataFrame:
    """Apply catalog changes to the stored genres means and return them with each group's net change in rating count."""
    store = TableStore(spark, create_scratch_folder(spark, "means"))
    movies = read_table(spark, folder, "movies")
    summaries.update_group_means(
        store, "ratings", read_table(spark, folder, "ratings"), movies
    )
    summaries.apply_genres_changes(
        store, "edits", movies, merge_movie_changes(spark, folder)
    )
    return (
        summaries.read_group_means(store)
        .filter("entity = 'genres'")
        .drop("entity", "entity_id")
    )


REGROUP_GENRES_MEANS_SQL = f"""
WITH {TRAIN_CTE}
SELECT edited.genres, count(*) AS n_ratings, avg(rating) AS mean_rating,
       count(*) - (SELECT count(*) FROM train t WHERE t.genres IS NOT DISTINCT FROM edited.genres) AS n_added
FROM train LEFT JOIN ({MERGE_MOVIE_CHANGES_SQL}) edited USING (movie_id) GROUP BY edited.genres
"""


def retrain_and_promote(spark: SparkSession, folder: str) -> DataFrame:
    """Retrain after merging the feed and catalog changes, and return both versions' holdout metrics and live flag."""
    cycle_inputs = (
        read_table(spark, folder, table_name)
        for table_name in ("rating_feed", "movie_changes", "probe_ratings")
    )
    cycle = retrain.RetrainCycle("first", *cycle_inputs)
    output_folder = create_scratch_folder(spark, "versions")
    return retrain.retrain_and_promote(
        *read_ratings_and_movies(spark, folder), cycle, output_folder
    ).read("results")


RETRAIN_AND_PROMOTE_SQL = f"""
WITH catalogs AS MATERIALIZED (
    SELECT 1 AS version, * FROM movies UNION ALL SELECT 2, movie_id, title, genres FROM ({MERGE_MOVIE_CHANGES_SQL})
), histories AS MATERIALIZED (
    FROM (SELECT 1 AS version, * FROM ratings UNION ALL SELECT 2, * EXCLUDE (event_id) FROM ({MERGE_RATING_FEED_SQL}))
    LEFT JOIN catalogs USING (version, movie_id) WHERE {IS_VALID}
), versions(version) AS (VALUES (1), (2)), held_out AS (
    FROM (FROM versions, (SELECT *, row_number() OVER () AS number FROM probe_ratings))
    LEFT JOIN catalogs USING (version, movie_id) WHERE {IS_VALID}
), {build_fit_ctes(f"histories, {FIRST_MODEL}", "version")}, {build_scored_cte(f"held_out, {FIRST_MODEL}", "version")}, figures AS (
    SELECT version, (SELECT count(*) FROM histories h WHERE h.version = versions.version) AS n_train,
           count(prediction) AS n_scorable, count(*) FILTER (n_scoring = 2) AS n_tested,
           sqrt(avg((rating - prediction) ^ 2) FILTER (n_scoring = 2)) AS rmse
    FROM versions LEFT JOIN (SELECT *, count(prediction) OVER (PARTITION BY number) AS n_scoring FROM scored)
    USING (version) GROUP BY version
)
SELECT *, version = coalesce(arg_min(version, (rmse, -version)) FILTER (n_tested > 0) OVER (), 1) AS is_live
FROM figures
"""
