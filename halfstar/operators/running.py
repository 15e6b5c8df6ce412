"""Point-in-time means over strictly earlier rows, with skew handling for hot keys and timestamps.

A regular key uses a single window partition. That would sort a popular movie's entire history in
one task, so hot keys are bucketed into time slots: each row combines the running totals within its
own slot with the totals of all earlier slots. A slot is a period of several weeks or, if that
period is itself hot, a single second. Rows with the same timestamp do not affect each other's
means, so they can be salted across partitions.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from halfstar.operators.entities import aggregate
from halfstar.operators.skew import HotKeys
from halfstar.session import run_concurrently

# About 48 days. A key has at most 979 periods before 2100, and a period has at most this many one-second slots.
PERIOD_SECONDS = 1 << 22

_TOTAL_AGGREGATES = {"_n": "count(*)", "_sum": "sum(rating)"}


def _build_preceding_window(order_by: str, *partition_by: str) -> str:
    frame = "RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    return f"OVER (PARTITION BY {', '.join(partition_by)} ORDER BY {order_by} {frame})"


def _sum_preceding_slots(totals: DataFrame, *partition_by: str) -> DataFrame:
    """Replace each ``_slot``'s totals with the cumulative totals of the preceding slots in its window partition."""
    sums = (
        f"zeroifnull(sum({name}) {_build_preceding_window('_slot', *partition_by)}) AS {name}"
        for name in _TOTAL_AGGREGATES
    )
    return totals.selectExpr(*partition_by, "_slot", *sums)


def _compute_prior_slot_totals(
    history: DataFrame, key: str, hot_periods: HotKeys
) -> DataFrame:
    """Return the count and sum of the ratings in all earlier slots, per key and ``_slot``."""
    period_totals = _sum_preceding_slots(
        aggregate(history, [key, expr("_period AS _slot")], **_TOTAL_AGGREGATES), key
    )
    if not hot_periods:
        return period_totals
    period_totals = hot_periods.flag(
        period_totals.selectExpr("*", "_slot AS _period"), "_crowded"
    )
    per_second = aggregate(
        hot_periods.only_hot(history),
        [key, "_period", expr("ts AS _slot")],
        **_TOTAL_AGGREGATES,
    )
    # Seed each hot period with the totals of earlier periods, as a synthetic slot just before its first second.
    seed_totals = (
        period_totals.filter("_crowded")
        .drop("_crowded")
        .withColumn("_slot", expr("_period - 1"))
    )
    second_totals = _sum_preceding_slots(
        per_second.unionByName(seed_totals), key, "_period"
    ).filter("_slot >= _period")
    return (
        period_totals.filter("NOT _crowded")
        .drop("_crowded")
        .unionByName(second_totals)
        .drop("_period")
    )


def _with_prior_mean(
    df: DataFrame, history: DataFrame, key: str, output_col: str, hot_keys: HotKeys
) -> DataFrame:
    if not hot_keys:
        return df.selectExpr(
            "*", f"avg(rating) {_build_preceding_window('ts', key)} AS {output_col}"
        )
    history = hot_keys.only_hot(history)
    hot_periods = HotKeys(history, [key, "_period"])
    slot_sql = (
        "CASE WHEN NOT _hot THEN 0 WHEN _crowded THEN ts ELSE _period END AS _slot"
    )
    df = hot_periods.flag(hot_keys.flag(df, "_hot"), "_crowded").selectExpr(
        "* EXCEPT (_hot, _crowded)", slot_sql
    )
    prior_totals = _compute_prior_slot_totals(history, key, hot_periods)
    join_keys = [key, "_slot"]
    if hot_periods and (
        hot_seconds := HotKeys(
            hot_periods.only_hot(history).selectExpr("*", "ts AS _slot"), join_keys
        )
    ):
        df = hot_seconds.salt(df)
        prior_totals = hot_seconds.replicate(prior_totals)
        join_keys = [*join_keys, "_salt"]
    # The join and the window use the same keys, so they share one shuffle.
    slot_window = _build_preceding_window("ts", *join_keys)
    count, total = (
        f"zeroifnull({column}) + zeroifnull({sql} {slot_window})"
        for column, sql in _TOTAL_AGGREGATES.items()
    )
    with_mean = df.join(prior_totals, join_keys, "left").selectExpr(
        "*", f"try_divide({total}, {count}) AS {output_col}"
    )
    return with_mean.drop("_slot", "_salt", *_TOTAL_AGGREGATES)


def with_point_in_time_means(
    ratings: DataFrame, output_cols: Mapping[str, str]
) -> DataFrame:
    """For each ``{key: output_col}``, add the mean rating of rows with the same non-null key and an earlier ``ts``."""
    df = history = ratings.selectExpr(
        "*", f"ts - pmod(ts, {PERIOD_SECONDS}) AS _period"
    )
    hot_keys = {key: HotKeys(ratings, key) for key in output_cols}
    run_concurrently(ratings.sparkSession, *(hot.find for hot in hot_keys.values()))
    for key, output_col in output_cols.items():
        df = _with_prior_mean(df, history, key, output_col, hot_keys[key])
    return df.select(*ratings.columns, *output_cols.values())
