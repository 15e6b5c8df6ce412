"""Data quality checks for the ratings, the movie catalog and the holdout set."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from halfstar.operators import audit
from halfstar.queries.inputs import (
    read_probe_ratings,
    read_ratings_and_movies,
    read_train_ratings,
)
from halfstar.queries.sql import IS_ON_SCALE, IS_PLAUSIBLE_TIME, PROBE_CTE, TRAIN_CTE


def audit_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Count duplicates and ratings with missing values, off-scale sentinels, invalid timestamps or unknown movies."""
    return audit.audit_ratings(*read_ratings_and_movies(spark, folder))


AUDIT_RATINGS_SQL = f"""
UNPIVOT (
    SELECT count(*) FILTER (user_id IS NULL OR movie_id IS NULL) AS missing_id,
           count(*) FILTER (rating IS NULL OR isnan(rating)) AS missing_rating,
           count(*) FILTER (NOT isnan(rating) AND NOT {IS_ON_SCALE}) AS off_scale,
           count(*) FILTER (NOT {IS_PLAUSIBLE_TIME}) AS bad_time,
           count(movie_id) FILTER (movie_id NOT IN (SELECT movie_id FROM movies)) AS unlisted_movie,
           count(*) - count(DISTINCT (user_id, movie_id, rating, ts)) AS repeated_row,
           count(*) FILTER (user_id IS NOT NULL AND movie_id IS NOT NULL AND nth > 1) AS repeated_pair
    FROM (SELECT *, row_number() OVER (PARTITION BY user_id, movie_id) AS nth FROM ratings)
) ON COLUMNS(*) INTO NAME check_name VALUE n_rows
"""


def audit_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Find movies that are missing from the catalog, are unrated, lack a title or genres, or have a duplicate title."""
    return audit.audit_catalog(*read_ratings_and_movies(spark, folder))


AUDIT_CATALOG_SQL = """
WITH findings AS (
    SELECT DISTINCT movie_id, 'unlisted' AS finding
    FROM ratings ANTI JOIN movies USING (movie_id) WHERE movie_id IS NOT NULL
    UNION ALL SELECT movie_id, 'unrated' FROM movies ANTI JOIN ratings USING (movie_id)
    UNION ALL SELECT movie_id, 'no_title' FROM movies WHERE coalesce(trim(title, ' '), '') = ''
    UNION ALL SELECT movie_id, 'no_genres' FROM movies WHERE coalesce(trim(genres, ' '), '') = ''
    UNION ALL SELECT movie_id, 'shared_title' FROM movies WHERE trim(title, ' ') != ''
              QUALIFY count(*) OVER (PARTITION BY title) > 1
)
SELECT *, (SELECT count(*) FROM ratings r WHERE r.movie_id = findings.movie_id) AS n_ratings FROM findings
"""


def compare_train_and_probe(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the training and holdout rating distributions and count leaked rows.

    A holdout row is leaked if its user-movie pair also appears in the training set.
    """
    return audit.compare_split_distributions(
        read_train_ratings(spark, folder), read_probe_ratings(spark, folder)
    )


COMPARE_TRAIN_AND_PROBE_SQL = f"""
WITH {TRAIN_CTE}, {PROBE_CTE}, counts AS (
    SELECT rating, count(*) FILTER (side = 'train') AS n_train, count(*) FILTER (side = 'probe') AS n_probe,
           count(*) FILTER (side = 'leaked') AS n_leaked
    FROM (SELECT rating, 'train' AS side FROM train
          UNION ALL SELECT rating, 'probe' FROM probe
          UNION ALL SELECT rating, 'leaked' FROM probe SEMI JOIN train USING (user_id, movie_id))
    GROUP BY rating
)
SELECT rating, n_train, n_probe, n_train / nullif(sum(n_train) OVER (), 0) AS train_share,
       n_probe / nullif(sum(n_probe) OVER (), 0) AS probe_share, n_leaked
FROM counts
"""
