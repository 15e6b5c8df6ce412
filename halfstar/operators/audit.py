"""Data quality checks that go beyond missing values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    try_divide,
    when,
    zeroifnull,
)

from halfstar.functions.labels import is_blank
from halfstar.functions.ratings import (
    USER_MOVIE_KEY,
    RATING_COLUMNS,
    has_ids,
    has_valid_timestamp,
    rating_is_missing,
    rating_is_valid,
)
from halfstar.functions.stats import grand_total, row_count
from halfstar.operators.entities import sum_by_key, aggregate
from halfstar.operators.joins import lookup_join, materialize_if_large


def _count_ratings_by_movie(ratings: DataFrame) -> DataFrame:
    return (
        ratings.filter(isnotnull("movie_id"))
        .groupBy("movie_id")
        .agg(count("*").alias("n_ratings"))
    )


def audit_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Count the rows that fail each of seven checks, as ``check_name`` and ``n_rows``. A row may fail several.

    ``repeated_row`` counts exact duplicates and ``repeated_pair`` counts duplicates of a
    user-movie pair. Both exclude the first occurrence.
    """
    unmatched_movies = _count_ratings_by_movie(ratings).join(
        movies, "movie_id", "left_anti"
    )
    n_distinct_rows = row_count(ratings.select(*RATING_COLUMNS).distinct())
    n_distinct_pairs = row_count(
        ratings.filter(has_ids()).select(*USER_MOVIE_KEY).distinct()
    )
    row_checks = {
        "missing_id": ~has_ids(),
        "missing_rating": rating_is_missing(),
        "off_scale": ~rating_is_missing() & ~rating_is_valid(),
        "bad_time": ~has_valid_timestamp(),
    }
    counts = ratings.agg(
        count("*").alias("n"),
        *(count_if(condition).alias(name) for name, condition in row_checks.items()),
    )
    checks = counts.select(
        *row_checks,
        grand_total(unmatched_movies, "n_ratings").alias("unlisted_movie"),
        (col("n") - n_distinct_rows).alias("repeated_row"),
        (col("n") - col("missing_id") - n_distinct_pairs).alias("repeated_pair"),
    )
    return checks.unpivot([], checks.columns, "check_name", "n_rows")


def audit_catalog(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return one row per movie and ``finding``: unlisted, unrated, no_title, no_genres or shared_title."""
    title_counts = (
        movies.filter(~is_blank(col("title")))
        .groupBy("title")
        .agg(count("*").alias("n_with_title"))
    )
    catalog_flags = lookup_join(
        movies, title_counts.filter("n_with_title > 1"), "title"
    ).select(
        "movie_id",
        is_blank(col("title")).alias("no_title"),
        is_blank(col("genres")).alias("no_genres"),
        isnotnull("n_with_title").alias("shared_title"),
    )
    findings = array(
        when(isnull("no_title"), "unlisted"),
        when(isnull("n_ratings"), "unrated"),
        *(when(col(name), name) for name in ("no_title", "no_genres", "shared_title")),
    )
    return catalog_flags.join(
        _count_ratings_by_movie(ratings), "movie_id", "full"
    ).select(
        "movie_id",
        explode(array_compact(findings)).alias("finding"),
        zeroifnull("n_ratings").alias("n_ratings"),
    )


def compare_split_distributions(train: DataFrame, holdout: DataFrame) -> DataFrame:
    """Return the count and share of each rating value among the valid rows of each split.

    ``n_leaked`` counts the holdout rows whose user-movie pair also occurs in training.
    """
    holdout_pairs = materialize_if_large(holdout.select(*USER_MOVIE_KEY).distinct())
    shared_pairs = lookup_join(
        train.select(*USER_MOVIE_KEY), holdout_pairs, USER_MOVIE_KEY, "left_semi"
    ).distinct()
    # Aggregate before the join so each pair has at most one row per rating value.
    leaked = (
        aggregate(holdout, [*USER_MOVIE_KEY, "rating"], n_leaked="count(*)")
        .join(shared_pairs, USER_MOVIE_KEY, "left_semi")
        .drop(*USER_MOVIE_KEY)
    )
    combined = (
        train.select("rating", lit(1).alias("n_train"))
        .unionByName(
            holdout.select("rating", lit(1).alias("n_probe")), allowMissingColumns=True
        )
        .unionByName(leaked, allowMissingColumns=True)
    )
    counts = sum_by_key(
        combined, ["rating"], ["n_train", "n_probe", "n_leaked"]
    ).fillna(0)
    return counts.select(
        "rating",
        "n_train",
        "n_probe",
        try_divide("n_train", row_count(train)).alias("train_share"),
        try_divide("n_probe", row_count(holdout)).alias("probe_share"),
        "n_leaked",
    )
