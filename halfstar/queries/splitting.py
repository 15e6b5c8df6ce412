"""Queries that split and filter the ratings for modelling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from halfstar.operators import cold_start, holdout
from halfstar.plans.matrix import export_matrices
from halfstar.plans.split import split_ratings
from halfstar.plans.training import extract_k_core
from halfstar.queries.inputs import (
    read_probe_ratings,
    read_ratings_and_movies,
    read_train_ratings,
)
from halfstar.queries.sql import PROBE_CTE, TRAIN_CTE
from halfstar.sources.scratch import create_scratch_folder
from halfstar.sources.tables import read_table

_DRAWN = f"""{TRAIN_CTE}, breaks AS (
    SELECT list_distinct(quantile_cont(rating, [0, 0.25, 0.5, 0.75, 1])) AS breaks FROM train
), strata AS (
    SELECT train.*, greatest(1, len([b FOR b IN breaks IF b < rating]))::INT AS stratum,
           md5(concat_ws('|', 1, user_id, movie_id, (rating * 2)::INT, ts)) AS digest
    FROM train, breaks
), drawn AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY stratum ORDER BY digest)
              <= (count(*) OVER (PARTITION BY stratum) + 9) // 10 AS held
    FROM strata
)"""


def stratified_holdout(spark: SparkSession, folder: str) -> DataFrame:
    """Return valid ratings with their quartile stratum, flagging 10% of each stratum (rounded up) as held out."""
    return holdout.stratified_holdout(read_train_ratings(spark, folder))


STRATIFIED_HOLDOUT_SQL = (
    f"WITH {_DRAWN} SELECT user_id, movie_id, rating, ts, stratum, held FROM drawn"
)


def split_train_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Write, validate and return a 90/10 split in which all validation users and movies also appear in training."""
    store = split_ratings(
        *read_ratings_and_movies(spark, folder), create_scratch_folder(spark, "split")
    )
    train_df, validation_df = (
        store.read(split).selectExpr("*", f"'{split}' AS side")
        for split in ("train", "validation")
    )
    return train_df.union(validation_df)


SPLIT_TRAIN_VALIDATION_SQL = f"""
WITH {_DRAWN}
SELECT user_id, movie_id, rating, ts, title, genres,
       CASE WHEN held AND user_id IN (SELECT user_id FROM drawn WHERE NOT held)
                 AND movie_id IN (SELECT movie_id FROM drawn WHERE NOT held) THEN 'validation' ELSE 'train' END AS side
FROM drawn
"""


def cold_start_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return holdout ratings that cannot be scored because their user or movie is missing from the training set."""
    return cold_start.find_cold_start_rows(
        cold_start.union_splits(
            read_train_ratings(spark, folder), read_probe_ratings(spark, folder)
        )
    )


COLD_START_ROWS_SQL = f"""
WITH {TRAIN_CTE}, {PROBE_CTE}
SELECT user_id, movie_id, rating, ts,
       CASE WHEN movie_known THEN 'user' WHEN user_known THEN 'movie' ELSE 'both' END AS unseen
FROM (SELECT *, user_id IN (SELECT user_id FROM train) AS user_known,
             movie_id IN (SELECT movie_id FROM train) AS movie_known FROM probe)
WHERE NOT (user_known AND movie_known)
"""


def repair_cold_start(spark: SparkSession, folder: str) -> DataFrame:
    """Move holdout rows with an unseen user or movie to the training set and return both splits."""
    train_df = read_table(spark, folder, "ratings")
    holdout_df = read_table(spark, folder, "probe_ratings")
    return cold_start.repair_split(cold_start.union_splits(train_df, holdout_df))


REPAIR_COLD_START_SQL = """
SELECT *, 'train' AS side, false AS moved FROM ratings
UNION ALL
SELECT * EXCLUDE (known), if(known, 'validation', 'train'), NOT known
FROM (SELECT *, EXISTS (FROM ratings r WHERE r.user_id IS NOT DISTINCT FROM p.user_id)
                AND EXISTS (FROM ratings r WHERE r.movie_id IS NOT DISTINCT FROM p.movie_id) AS known
      FROM probe_ratings p)
"""


def dense_rating_core(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 20-core of the user-movie graph: the largest subgraph where every node has at least 20 neighbours."""
    return extract_k_core(
        read_table(spark, folder, "ratings"), create_scratch_folder(spark, "core")
    ).read("members")


def export_rating_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Export the training and test matrices and return their entries with shared row and column indices."""
    ratings_df, holdout_df = (
        read_table(spark, folder, name) for name in ("ratings", "probe_ratings")
    )
    store = export_matrices(
        ratings_df, holdout_df, create_scratch_folder(spark, "matrices")
    )
    train_df, test_df = (
        store.read(split).selectExpr(f"'{split}' AS side", "*")
        for split in ("train", "test")
    )
    return train_df.union(test_df)


EXPORT_RATING_MATRIX_SQL = f"""
WITH {TRAIN_CTE}, {PROBE_CTE}
SELECT side, user_id, movie_id, user_index, movie_index, avg(rating) AS mean_rating
FROM (SELECT 'train' AS side, * FROM train UNION ALL SELECT 'test', * FROM probe)
JOIN (SELECT DISTINCT user_id, dense_rank() OVER (ORDER BY user_id) - 1 AS user_index FROM train) USING (user_id)
JOIN (SELECT DISTINCT movie_id, dense_rank() OVER (ORDER BY movie_id) - 1 AS movie_index FROM train) USING (movie_id)
GROUP BY ALL
"""
