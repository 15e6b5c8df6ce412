"""Exploratory queries that profile the ratings data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from halfstar.models.settings import DEFAULT_PENALTY
from halfstar.operators import breakdowns, profile, sketches
from halfstar.operators.profile import RatingCounts
from halfstar.plans.report import write_profile
from halfstar.plans.summaries import append_audience_sketches, read_genres_audiences
from halfstar.queries.inputs import (
    read_ratings_and_movies,
    read_train_and_movies,
    read_train_ratings,
)
from halfstar.queries.sql import (
    JOINED_CTE,
    RATING_DATE,
    TRAIN_CTE,
    build_entity_aggregates_sql,
)
from halfstar.sources.scratch import create_scratch_folder
from halfstar.sources.store import TableStore
from halfstar.sources.tables import read_table

_RATING = "if(isnan(rating), NULL, rating)"
_COUNT_AND_SHARE = (
    "count(*) AS n_ratings, count(*) / (SELECT count(*) FROM ratings) AS share"
)
_PLACE = "(rank() OVER (ORDER BY count(*) DESC))::INT AS place"


def preview_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first six joined ratings, ordered by user, movie, timestamp and rating."""
    return profile.preview_joined(*read_ratings_and_movies(spark, folder))


PREVIEW_RATINGS_SQL = f"""
WITH {JOINED_CTE}
SELECT (row_number() OVER (ORDER BY user_id, movie_id, ts, rating))::INT AS row_no, * FROM joined QUALIFY row_no <= 6
"""


def missing_cells_by_column(spark: SparkSession, folder: str) -> DataFrame:
    """Count the null or NaN values in each column of the joined ratings."""
    return RatingCounts.of(*read_ratings_and_movies(spark, folder)).missing_cells()


MISSING_CELLS_BY_COLUMN_SQL = f"""
WITH {JOINED_CTE}
SELECT unnest(['user_id', 'movie_id', 'rating', 'ts', 'title', 'genres']) AS column_name,
       count(*) - unnest([count(user_id), count(movie_id), count({_RATING}), count(ts), count(title),
                          count(genres)]) AS n_missing,
       count(*) AS n_rows
FROM joined
"""


def group_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rating count and share of all ratings for each user, movie and genres string."""
    return RatingCounts.of(*read_ratings_and_movies(spark, folder)).shares()


GROUP_SHARES_SQL = (
    f"WITH {JOINED_CTE} {build_entity_aggregates_sql('joined', _COUNT_AND_SHARE)}"
)


def top_users(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten most active users, including ties, and their combined rating count."""
    return profile.get_top_users(
        profile.count_ratings_by_user(read_table(spark, folder, "ratings"))
    )


TOP_USERS_SQL = f"""
SELECT *, (sum(n_ratings) OVER ())::BIGINT AS top_total
FROM (SELECT user_id, count(*) AS n_ratings, {_PLACE} FROM ratings GROUP BY user_id QUALIFY place <= 10)
"""


def top_movies(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten most rated movies, including ties, with a label and their share of all ratings."""
    return profile.top_movies(
        profile.count_ratings_by_movie(*read_ratings_and_movies(spark, folder))
    )


TOP_MOVIES_SQL = f"""
WITH {JOINED_CTE}
SELECT movie_id, coalesce(movie_id::VARCHAR, 'NA') || '_' || coalesce(title, 'NA') AS label,
       {_COUNT_AND_SHARE}, {_PLACE}
FROM joined GROUP BY movie_id, title QUALIFY place <= 10
"""


def top_genres(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten most rated genres strings, including ties, with their share of all ratings."""
    return profile.get_top_genres(
        profile.count_ratings_by_movie(*read_ratings_and_movies(spark, folder))
    )


TOP_GENRES_SQL = f"""
WITH {JOINED_CTE} SELECT genres, {_COUNT_AND_SHARE}, {_PLACE} FROM joined GROUP BY genres QUALIFY place <= 10
"""


def rating_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Return the count, share and percentage label of each rating value, for use in a bar chart."""
    return profile.compute_rating_distribution(
        profile.count_ratings_by_value(read_table(spark, folder, "ratings"))
    )


RATING_DISTRIBUTION_SQL = f"""
SELECT {_RATING} AS rating, {_COUNT_AND_SHARE},
       round_even(100 * count(*) / (SELECT count(*) FROM ratings), 0)::INT || '%' AS label
FROM ratings GROUP BY 1
"""


def explore_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Return a one-row profile with the table size, distinct counts and missing value count.

    Also writes the top-N tables and the rating distribution.
    """
    return write_profile(
        *read_ratings_and_movies(spark, folder), create_scratch_folder(spark, "profile")
    ).read("profile")


EXPLORE_RATINGS_SQL = f"""
WITH {JOINED_CTE}
SELECT count(*) AS n_rows, 6 AS n_columns, count(DISTINCT [user_id]) AS n_users, count(DISTINCT [movie_id]) AS n_movies,
       count(DISTINCT [genres]) AS n_genres, count(DISTINCT [{_RATING}]) AS n_rating_values,
       (SELECT coalesce(max(top_total), 0) FROM ({TOP_USERS_SQL})) AS top_users_ratings,
       (SELECT sum(n_missing)::BIGINT FROM ({MISSING_CELLS_BY_COLUMN_SQL})) AS missing_cells
FROM joined
"""


def activity_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Return a histogram of valid rating counts per user and per movie, in power-of-two buckets."""
    return breakdowns.compute_activity_histogram(read_train_ratings(spark, folder))


ACTIVITY_HISTOGRAM_SQL = f"""
WITH {TRAIN_CTE}
SELECT entity, 1::BIGINT << (length(bin(n)) - 1) AS band, count(*) AS n_members, sum(n)::BIGINT AS n_ratings,
       sum(n) / (SELECT count(*) FROM train) AS share
FROM ({build_entity_aggregates_sql("train", "count(*) AS n")}) WHERE entity != 'genres' GROUP BY 1, 2
"""


def genre_label_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rating count, distinct movie and user counts, and mean rating for each individual genre label."""
    return breakdowns.compute_label_statistics(*read_train_and_movies(spark, folder))


GENRE_LABEL_STATS_SQL = f"""
WITH {TRAIN_CTE}
SELECT label, count(*) AS n_ratings, count(DISTINCT movie_id) AS n_movies, count(DISTINCT user_id) AS n_users,
       avg(rating) AS mean_rating
FROM (SELECT *, unnest(list_distinct([trim(x, ' ') FOR x IN string_split(genres, '|')])) AS label FROM train)
WHERE label != '' GROUP BY label
"""


def yearly_rating_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rating count, distinct user and movie counts, mean rating and half-star share for each year."""
    return breakdowns.compute_yearly_trend(read_train_ratings(spark, folder))


YEARLY_RATING_TREND_SQL = f"""
WITH {TRAIN_CTE}
SELECT year({RATING_DATE})::INT AS rating_year, count(*) AS n_ratings, count(DISTINCT user_id) AS n_users,
       count(DISTINCT movie_id) AS n_movies, avg(rating) AS mean_rating,
       avg((rating != floor(rating))::INT) AS half_star_share
FROM train GROUP BY 1
"""


def best_movies_per_genres(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten highest-rated movies for each genres string.

    Scores of movies with few ratings are shrunk toward the group mean.
    """
    return breakdowns.get_top_movies_per_genres(
        *read_train_and_movies(spark, folder), DEFAULT_PENALTY
    )


BEST_MOVIES_PER_GENRES_SQL = f"""
WITH {TRAIN_CTE}, scores AS (
    SELECT movie_id, title, genres, count(*) AS n_ratings, mean + sum(rating - mean) / (count(*) + 6.5) AS score
    FROM (SELECT *, avg(rating) OVER (PARTITION BY genres) AS mean FROM train) GROUP BY movie_id, title, genres, mean
)
SELECT *, (rank() OVER (PARTITION BY genres ORDER BY round(score, 9) DESC))::INT AS place
FROM scores QUALIFY place <= 10
"""


def approx_distinct_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the distinct counts of users, movies, user-movie pairs and genres strings using sketches."""
    return sketches.estimate_distinct_counts(*read_ratings_and_movies(spark, folder))


def approx_popular_movies(spark: SparkSession, folder: str) -> DataFrame:
    """Return the movies with at least 0.1% of all ratings, with counts estimated from a sketch."""
    return sketches.estimate_popular_movies(read_table(spark, folder, "ratings"))


def approx_genres_audience(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the distinct users per genres string by merging the stored sketches of two batches."""
    store = TableStore(spark, create_scratch_folder(spark, "audiences"))
    movies = read_table(spark, folder, "movies")
    for batch_name in ("ratings", "probe_ratings"):
        append_audience_sketches(
            store, batch_name, read_table(spark, folder, batch_name), movies
        )
    return read_genres_audiences(store)
