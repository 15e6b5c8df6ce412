"""Single-pass estimates using Spark's mergeable sketches, for tables too large to count exactly every day."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    spark_partition_id,
)

from halfstar.functions.ratings import USER_MOVIE_KEY
from halfstar.functions.stats import sql_double
from halfstar.operators.entities import aggregate
from halfstar.operators.joins import join_catalog

# A theta sketch with 2^14 entries is exact up to that cardinality and has a standard error of 0.8% above it.
DISTINCT_SKETCH_BITS = 14
# An HLL sketch with 2^13 registers takes at most 8 KB and has a standard error of 1.2%.
AUDIENCE_SKETCH_BITS = 13
# A frequent-items sketch that tracks k items overcounts by less than 2.7 / k of the total row count.
_TRACKED_PER_INVERSE_SHARE = 10
_TASKS_PER_MERGE = 1_000


def _merge_group_id() -> Column:
    """Return the grouping key for a two-stage merge, so that no single task receives every partial sketch."""
    return floor(spark_partition_id() / _TASKS_PER_MERGE).alias("merge_group")


def estimate_distinct_counts(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return an ``estimate`` per ``measure``: distinct non-null users, movies, pairs and rated genres strings.

    A theta sketch retains the smallest hashes, so duplicates and row order do not affect the estimates.
    """
    ids = ratings.selectExpr("user_id AS users", "movie_id AS movies")
    pairs = ids.selectExpr(
        "*",
        "CASE WHEN users IS NOT NULL AND movies IS NOT NULL THEN xxhash64(*) END AS pairs",
    )
    # Deduplicate movie ids before the catalog join. Genres are hashed because the sketch ignores empty strings.
    rated_movies = movies.filter("genres IS NOT NULL").join(
        ratings.select("movie_id").distinct(), "movie_id", "left_semi"
    )
    values = pairs.unionByName(
        rated_movies.selectExpr("xxhash64(genres) AS genres"), allowMissingColumns=True
    )
    sketches = {
        name: f"theta_sketch_agg({name}, {DISTINCT_SKETCH_BITS})"
        for name in values.columns
    }
    estimates = {
        name: f"theta_sketch_estimate(theta_union_agg({name}, {DISTINCT_SKETCH_BITS}))"
        for name in sketches
    }
    partial_sketches = aggregate(
        values.select("*", _merge_group_id()), ["merge_group"], **sketches
    )
    return aggregate(partial_sketches, [], **estimates).unpivot(
        [], list(estimates), "measure", "estimate"
    )


def estimate_popular_movies(ratings: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Return every movie with at least ``min_share`` of the ratings, with an ``estimate`` of its rating count.

    Estimates never undercount, and overcount by less than a third of the threshold,
    so movies just below the threshold may also be returned.
    """
    n_tracked = math.ceil(_TRACKED_PER_INVERSE_SHARE / min_share)
    n_candidates = math.ceil(2 / min_share)
    movie_ids = ratings.filter(isnotnull("movie_id")).select(
        "movie_id", _merge_group_id()
    )
    partial_sketches = aggregate(
        movie_ids,
        ["merge_group"],
        n="count(*)",
        sketch=f"approx_top_k_accumulate(movie_id, {n_tracked})",
    )
    # Spark cannot combine an empty set of sketches. Grouping by a constant returns no rows for empty input.
    merged = aggregate(
        partial_sketches,
        [lit("all")],
        n="sum(n)",
        sketch=f"approx_top_k_combine(sketch, {n_tracked})",
    )
    candidates = merged.selectExpr(
        "n",
        f"inline(approx_top_k_estimate(sketch, {n_candidates})) AS (movie_id, estimate)",
    )
    return candidates.filter(f"estimate / n >= {sql_double(min_share)}").drop("n")


def build_audience_sketches(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return the exact ``n_ratings`` and an HLL sketch of ``users`` per genres string, excluding null user ids."""
    with_genres = join_catalog(
        ratings.filter(isnotnull("user_id")).select(*USER_MOVIE_KEY), movies, ["genres"]
    )
    return with_genres.groupBy("genres").agg(
        count("*").alias("n_ratings"),
        hll_sketch_agg("user_id", AUDIENCE_SKETCH_BITS).alias("users"),
    )


def merge_audience_sketches(sketches: DataFrame) -> DataFrame:
    """Return ``n_ratings`` and the estimated ``n_users`` per genres string, counting each user once across sketches."""
    return sketches.groupBy("genres").agg(
        F.sum("n_ratings").alias("n_ratings"),
        hll_sketch_estimate(hll_union_agg("users")).alias("n_users"),
    )
