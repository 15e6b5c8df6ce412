"""Cold-start handling for holdout ratings that cannot be scored because their user or movie is not in training."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, lit

from halfstar.operators.entities import aggregate
from halfstar.operators.joins import fits_broadcast, lookup_join
from halfstar.operators.skew import HotKeys
from halfstar.sources.scratch import materialize

_UNSEEN_FLAG_COLUMNS = {"user_id": "user_unseen", "movie_id": "movie_unseen"}


def union_splits(train: DataFrame, holdout: DataFrame) -> DataFrame:
    """Union both splits with a boolean ``held`` column, the input format for the other functions in this module."""
    return train.selectExpr("*", "false AS held").unionByName(
        holdout.selectExpr("*", "true AS held")
    )


def find_unseen_ids(df: DataFrame) -> DataFrame:
    """Return the ``key`` and ``id`` of users and movies found only in holdout rows, in one pass. Null counts as an id."""
    ids = df.selectExpr(
        "held",
        "stack(2, true, bigint(user_id), false, bigint(movie_id)) AS (is_user, id)",
    )
    unseen_ids = aggregate(ids, ["is_user", "id"], always_held="bool_and(held)").filter(
        "always_held"
    )
    return unseen_ids.selectExpr("if(is_user, 'user_id', 'movie_id') AS key", "id")


def _flag_unseen(df: DataFrame, unseen_ids: DataFrame) -> DataFrame:
    """Flag unseen users and movies by joining to the unseen ids, which are usually few, instead of all training ids."""
    flagged = df
    for key, flag in _UNSEEN_FLAG_COLUMNS.items():
        ids = unseen_ids.filter(f"key = '{key}'").selectExpr(
            f"id AS {key}", f"true AS {flag}"
        )
        flagged = lookup_join(flagged, ids, key, match_nulls=True, hot=HotKeys(df, key))
    return flagged.select(
        *df.columns,
        *(isnotnull(flag).alias(flag) for flag in _UNSEEN_FLAG_COLUMNS.values()),
    )


def find_cold_start_rows(df: DataFrame) -> DataFrame:
    """Return the holdout rows that cannot be scored, with ``unseen`` giving the reason: user, movie or both."""
    reason_sql = "CASE WHEN NOT movie_unseen THEN 'user' WHEN NOT user_unseen THEN 'movie' ELSE 'both' END AS unseen"
    flagged = _flag_unseen(df.filter("held"), materialize(find_unseen_ids(df)))
    return (
        flagged.filter("user_unseen OR movie_unseen")
        .selectExpr("*", reason_sql)
        .drop("held", *_UNSEEN_FLAG_COLUMNS.values())
    )


def repair_split(df: DataFrame) -> DataFrame:
    """Assign each row its final split (``side``), moving cold-start holdout rows to train and flagging them as ``moved``.

    Both ids are checked against the original training set, so moving one row never affects another.
    """
    unseen_ids = materialize(find_unseen_ids(df))
    if fits_broadcast(unseen_ids):
        flagged = _flag_unseen(df, unseen_ids)
    else:
        # Scanning the input twice is cheaper than shuffling the training rows, which cannot have an unseen id.
        train = df.filter("NOT held").withColumns(
            dict.fromkeys(_UNSEEN_FLAG_COLUMNS.values(), lit(False))
        )
        flagged = train.unionByName(_flag_unseen(df.filter("held"), unseen_ids))
    is_cold_start = "(user_unseen OR movie_unseen)"
    assigned = flagged.selectExpr(
        "*",
        f"if(held AND NOT {is_cold_start}, 'validation', 'train') AS side",
        f"{is_cold_start} AS moved",
    )
    return assigned.drop("held", *_UNSEEN_FLAG_COLUMNS.values())
