"""Top-N ranking and row numbering without moving a whole table or a large group into a single partition."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    broadcast,
    col,
    collect_list,
    count,
    desc,
    expr,
    monotonically_increasing_id,
    size,
    spark_partition_id,
    zeroifnull,
)

from halfstar.operators.joins import lookup_join
from halfstar.sources.scratch import materialize
from halfstar.sources.tables import create_small_table


def top_n_with_ties(df: DataFrame, score_col: str, n: int) -> DataFrame:
    """Return the rows ranked ``n`` or better. The rank, ``place``, is 1 plus the number of rows with a higher score.

    Ranks are derived from the ``n`` highest scores alone, so tied rows are never shuffled.
    """
    top_scores = (
        df.select(score_col)
        .orderBy(desc(score_col))
        .limit(n)
        .agg(collect_list(score_col))
    )
    top_rows = df.withColumn("_highest", top_scores.scalar()).filter(
        col(score_col) >= array_min("_highest")
    )
    n_higher = size(F.filter("_highest", lambda score: score > col(score_col)))
    return top_rows.withColumn("place", n_higher + 1).drop("_highest")


def first_n_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their row number as ``place``.

    Spark applies the limit before the shuffle, so each task emits at most ``n`` rows per group.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= n)


def top_n_with_ties_per_group(
    df: DataFrame, group_by: Sequence[str], score_col: str, n: int
) -> DataFrame:
    """Like :func:`top_n_with_ties`, but within each group. ``df`` is scanned twice.

    Distinct scores are ranked instead of rows, so a large number of ties cannot overload a single task.
    """
    score_counts = df.groupBy(*group_by, score_col).agg(count("*").alias("_n_tied"))
    top_scores = first_n_per_group(score_counts, group_by, [desc(score_col)], n)
    window = (
        Window.partitionBy(*group_by)
        .orderBy(desc(score_col))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    ranks = top_scores.select(
        *group_by,
        score_col,
        (zeroifnull(F.sum("_n_tied").over(window)) + 1).alias("place"),
    )
    top_ranks = ranks.filter(col("place") <= n).withColumn(
        "place", col("place").cast("int")
    )
    return lookup_join(df, top_ranks, [*group_by, score_col], "inner", match_nulls=True)


def _build_argmin_expr(metric: str, tiebreakers: Sequence[str]) -> Column:
    fields = ", ".join([metric, *tiebreakers])
    return expr(f"min(struct({fields})) FILTER (WHERE {metric} IS NOT NULL)")


def argmin_per_group(
    df: DataFrame, group_by: Sequence[str], metric: str, tiebreakers: Sequence[str]
) -> DataFrame:
    """Return each group's minimum ``metric`` and that row's ``tiebreakers``, or nulls if every metric is null."""
    min_rows = df.groupBy(*group_by).agg(
        _build_argmin_expr(metric, tiebreakers).alias("_lowest")
    )
    return min_rows.select(
        *group_by, *(f"_lowest.{name}" for name in (metric, *tiebreakers))
    )


def flag_best_row(df: DataFrame, metric: str, key: str) -> DataFrame:
    """Add ``is_best``, true only for the row with the lowest non-null ``metric``. Ties go to the smallest ``key``."""
    best_key = df.agg(_build_argmin_expr(metric, [key])[key]).scalar()
    return df.withColumn("is_best", col(key).eqNullSafe(best_key))


def add_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a global zero-based row number by range partitioning on a total order and offsetting each partition."""
    sorted_df = materialize(
        df.orderBy(*order_by).withColumns(
            {"_range": spark_partition_id(), output_col: monotonically_increasing_id()}
        )
    )
    # Collects only one row per range partition.
    partition_stats = sorted(
        sorted_df.groupBy("_range")
        .agg(count("*").alias("size"), F.min(output_col).alias("first"))
        .collect()
    )
    starts = accumulate((row.size for row in partition_stats), initial=0)
    offsets = [
        (row["_range"], start - row.first)
        for start, row in zip(starts, partition_stats)
    ]
    with_offsets = sorted_df.join(
        broadcast(
            create_small_table(df.sparkSession, offsets, "_range int, _shift bigint")
        ),
        "_range",
    )
    return with_offsets.withColumn(output_col, col(output_col) + col("_shift")).drop(
        "_range", "_shift"
    )


def add_row_number_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a zero-based row number within each group, breaking ties arbitrarily. ``group_by`` columns must be non-null.

    Range partitioning splits large groups, and even long runs of identical rows, across partitions. Row numbers
    are then offset by the group's row count in the preceding partitions.
    """
    # Sort first so that the generated ids are deterministic across task retries.
    with_ids = df.sortWithinPartitions(*group_by, *order_by).withColumn(
        "_place", monotonically_increasing_id()
    )
    position_cols = {
        "_range": spark_partition_id(),
        "_place": monotonically_increasing_id(),
    }
    sorted_df = materialize(
        with_ids.orderBy(*group_by, *order_by, "_place").withColumns(position_cols)
    )
    partition_stats = sorted_df.groupBy(*group_by, "_range").agg(
        count("*").alias("_size"), F.min("_place").alias("_first")
    )
    offset = (
        F.sum("_size").over(Window.partitionBy(*group_by).orderBy("_range"))
        - col("_size")
        - col("_first")
    )
    with_offsets = sorted_df.join(
        partition_stats.withColumn("_shift", offset), [*group_by, "_range"]
    )
    return with_offsets.select(
        *df.columns, (col("_place") + col("_shift")).alias(output_col)
    )
