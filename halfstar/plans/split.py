"""Create, validate and write a train/validation split.

Output tables: ``train``, ``validation`` and ``invalid_ratings``.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    count,
    count_if,
    lit,
    when,
    xxhash64,
)

from halfstar.functions.ratings import (
    USER_MOVIE_KEY,
    RATING_COLUMNS,
    RATING_SCALE,
    has_ids,
    filter_invalid_ratings,
    is_valid,
    filter_valid_ratings,
)
from halfstar.functions.stats import row_count
from halfstar.operators.cold_start import union_splits, repair_split, find_unseen_ids
from halfstar.operators.holdout import stratified_holdout
from halfstar.operators.joins import join_catalog
from halfstar.operators.skew import HotKeys
from halfstar.session import run_concurrently
from halfstar.sources.store import Commit, TableStore

SPLIT_NAMES = ("train", "validation")


class SplitValidationError(RuntimeError):
    """Raised when the written splits fail validation, in which case they are not published."""


def _build_checksum_aggregates(condition: Column) -> list[Column]:
    """Build a row count and two order-independent checksums over the rows matching ``condition``."""
    row_hash = when(condition, xxhash64(*RATING_COLUMNS))
    aggregates = {
        "n_rows": count(row_hash),
        "checksum": F.sum(row_hash % 65521),
        "parity": bit_xor(row_hash),
    }
    return [coalesce(value, lit(0)).alias(name) for name, value in aggregates.items()]


def observe_valid_checksums(ratings: DataFrame) -> tuple[DataFrame, Observation]:
    """Attach an observation of the checksums that :func:`validate_split` expects, available after an action runs."""
    observation = Observation()
    return (
        ratings.observe(observation, *_build_checksum_aggregates(is_valid())),
        observation,
    )


def _observe_rating_counts(ratings: DataFrame) -> tuple[DataFrame, Observation]:
    """Attach an observation of the valid row count per ``RATING_SCALE`` value, available after an action runs."""
    observation = Observation()
    rating = when(has_ids(), col("rating"))
    return (
        ratings.observe(
            observation,
            *(count_if(rating == value).alias(str(value)) for value in RATING_SCALE),
        ),
        observation,
    )


def validate_split(
    expected: dict[str, int], train: DataFrame, validation: DataFrame
) -> None:
    """Raise unless the splits reconcile with the valid input and every validation user and movie occurs in train."""
    split_df = union_splits(train, validation)
    unseen = find_unseen_ids(split_df).selectExpr(
        *(f"count_if(key = '{key}') AS unseen_{key}" for key in USER_MOVIE_KEY)
    )
    actual, unseen_counts = run_concurrently(
        split_df.sparkSession,
        split_df.select(_build_checksum_aggregates(lit(True))).first,
        unseen.first,
    )
    differences = {
        name: actual[name] - value for name, value in expected.items()
    } | unseen_counts.asDict()
    if mismatches := {name: value for name, value in differences.items() if value}:
        raise SplitValidationError(
            f"these differences should all be zero: {mismatches}"
        )


def assign_split(
    ratings: DataFrame,
    fraction: float = 0.1,
    seed: int = 1,
    rating_counts: Mapping[float, int] | None = None,
) -> DataFrame:
    """Add a ``side`` column to valid ratings: validation if held out and scorable from the other rows, else train."""
    tiebreak_columns = ["genres"] if "genres" in ratings.columns else []
    split_df = stratified_holdout(
        ratings, fraction, seed, tiebreak_columns, rating_counts
    )
    return repair_split(split_df.drop("stratum")).drop("moved")


def write_split(
    commit: Commit,
    ratings: DataFrame,
    movies: DataFrame | None = None,
    fraction: float = 0.1,
    seed: int = 1,
) -> None:
    """Split the valid ratings and write both sets. If ``movies`` is given, join title and genres after splitting."""
    # The pass that writes the invalid ratings also collects the valid-row metrics used for sampling and validation.
    observed_df, checksum_observation = observe_valid_checksums(ratings)
    counted_df, count_observation = _observe_rating_counts(observed_df)
    commit.replace("invalid_ratings", filter_invalid_ratings(counted_df))
    rating_counts = {float(value): n for value, n in count_observation.get.items() if n}

    split_df = assign_split(
        filter_valid_ratings(ratings), fraction, seed, rating_counts
    ).select(*ratings.columns, "side")
    output_df = (
        split_df
        if movies is None
        else join_catalog(split_df, movies, hot=HotKeys(ratings, "movie_id"))
    )
    validate_split(
        checksum_observation.get, *commit.replace_by("side", SPLIT_NAMES, output_df)
    )


def split_ratings(
    ratings: DataFrame,
    movies: DataFrame,
    output: str,
    fraction: float = 0.1,
    seed: int = 1,
) -> TableStore:
    """Hold out ``fraction`` of each rating quartile, then move cold-start rows back to the training set."""
    store = TableStore(ratings.sparkSession, output)
    with store.commit() as commit:
        write_split(commit, ratings, movies, fraction, seed)
    return store


def get_split_size_columns(train: DataFrame, validation: DataFrame) -> list[Column]:
    """Return ``n_train`` and ``n_validation`` as scalar subqueries."""
    return [
        row_count(train).alias("n_train"),
        row_count(validation).alias("n_validation"),
    ]
