"""Test that all join strategies return the same rows and that the strategy is chosen by table size."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from halfstar.operators.joins import (
    UserMovieRows,
    fits_broadcast,
    lookup_join,
    lookup_join_by_block,
)
from halfstar.operators.running import with_point_in_time_means
from halfstar.operators.skew import HotKeys
from halfstar.sources.scratch import materialize
from halfstar.sources.tables import create_small_table
from tests.compare import assert_rows, assert_same_table, session_settings

SKEWED_ROWS = [(1, "hot")] * 60 + [(None, "null")] * 60 + [(2, "twice"), (3, "absent")]
LOOKUP_ROWS = [(1, "a"), (2, "b"), (2, "c"), (None, "n"), (4, "unused")]


@pytest.mark.parametrize("match_nulls", [False, True])
@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_join_matches_nested_loop_join(spark, either_join, how, match_nulls):
    expected = []
    for key, label in SKEWED_ROWS:
        matches = [
            value
            for lookup_key, value in LOOKUP_ROWS
            if lookup_key == key and (match_nulls or key is not None)
        ]
        if how in ("left", "inner"):
            expected += [
                (key, label, value) for value in matches or [None] * (how == "left")
            ]
        elif bool(matches) == (how == "left_semi"):
            expected.append((key, label))
    df = create_small_table(spark, SKEWED_ROWS, "k int, label string")
    lookup_df = create_small_table(spark, LOOKUP_ROWS, "k bigint, v string")
    assert_rows(lookup_join(df, lookup_df, "k", how, match_nulls=match_nulls), expected)


@pytest.mark.parametrize("other", ["0", "id"], ids=["exact copies", "different rows"])
def test_hot_key_is_spread_across_partitions(spark, as_if_large, other):
    df = spark.range(0, 24_000, numPartitions=1).selectExpr(
        "if(id % 2 = 0, -1, id) AS k", f"{other} AS x"
    )
    conf = {"spark.sql.adaptive.enabled": "false", "spark.halfstar.hotKeyRows": "1000"}
    with session_settings(spark, conf):
        assert len(HotKeys(df, "k").find()) == 1
        joined = lookup_join(
            df, spark.range(-1, 24_000).selectExpr("id AS k", "id AS v"), "k"
        )
        partition_counts = (
            joined.groupBy(spark_partition_id()).agg(count("v").alias("n")).collect()
        )
    assert sum(row.n for row in partition_counts) == 24_000
    assert max(row.n for row in partition_counts) < 5_000


def test_salts_thousands_of_hot_keys(spark, as_if_large):
    df = spark.range(400_000).selectExpr("concat('genres ', id % 2000) AS genres", "id")
    lookup_df = spark.range(2_500).selectExpr(
        "concat('genres ', id) AS genres", "id AS v"
    )
    hot_keys = HotKeys(df, "genres")
    assert (
        hot_keys.salt(df)
        .groupBy("genres", "_salt")
        .count()
        .agg(F.max("count"))
        .first()[0]
        <= 30
    )
    joined = lookup_join(df, lookup_df, "genres", hot=hot_keys)
    assert tuple(joined.selectExpr("count(*)", "count_if(v = id % 2000)").first()) == (
        400_000,
        400_000,
    )


def test_point_in_time_means_split_thousands_of_hot_keys_across_partitions(
    spark, as_if_large
):
    columns = [
        "concat('genres ', id % 2000) AS genres",
        "id DIV 2000 AS ts",
        "double(ts) AS rating",
    ]
    df = spark.range(128_000).selectExpr(*columns)
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        means = (
            with_point_in_time_means(df, {"genres": "mean"})
            .withColumn("task", spark_partition_id())
            .toPandas()
        )
    assert means.groupby(["genres", "task"]).size().max() <= 30
    assert (
        len(means) == 128_000
        and (means["mean"].fillna(-0.5) == (means.ts - 1) / 2).all()
    )


def test_lookup_join_by_block_partitions_rows_by_block(spark, either_join):
    df = spark.range(60).selectExpr(
        "id", "nullif(id % 6, 5) AS k", "int(id % 4) AS _block"
    )
    lookup_df = create_small_table(
        spark, [(0, "a"), (1, "b"), (None, "n"), (9, "unused")], "k bigint, v string"
    )
    joined = lookup_join_by_block(df, lookup_df, ["k"], 4).select(
        "id", "v", spark_partition_id()
    )
    assert_rows(
        joined, [(i, {0: "a", 1: "b", 5: "n"}.get(i % 6), i % 4) for i in range(60)]
    )


def test_fan_out_join_is_not_broadcastable(spark):
    materialized = materialize(spark.range(50_000).selectExpr("id", "0 AS k"))
    assert fits_broadcast(materialized) and not fits_broadcast(
        materialized.join(materialized.toDF("other", "k"), "k")
    )


def test_only_tables_known_to_be_small_are_broadcast(spark):
    materialized = materialize(
        spark.range(50_000).selectExpr("id", "xxhash64(id) AS noise")
    )
    assert fits_broadcast(materialized)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100KB"}):
        assert not fits_broadcast(materialized)
        assert not fits_broadcast(materialized.join(materialized.select("id"), "id"))
    assert not fits_broadcast(spark.sparkContext.parallelize([(1,)]).toDF("id bigint"))


def test_user_movie_rows_matches_plain_joins_and_unpersists_on_exit(spark, as_if_large):
    df = materialize(
        spark.range(300).selectExpr(
            "if(id % 3 = 0, 0, id % 40) AS user_id", "id % 7 AS movie_id"
        )
    )
    users = spark.range(30).selectExpr("id AS user_id", "id * 2 AS u")
    movies = spark.range(5).selectExpr("id AS movie_id", "id * 3 AS m")
    get_cached_rdds = spark.sparkContext._jsc.getPersistentRDDs
    n_cached = get_cached_rdds().size()
    with UserMovieRows(df) as pairs:
        assert_same_table(
            pairs.join(users, how="left"), df.join(users, "user_id", "left")
        )
        assert get_cached_rdds().size() == n_cached + 1
        assert_same_table(
            pairs.join(users, movies),
            df.join(users, "user_id").join(movies, "movie_id"),
        )
        assert_same_table(pairs.join(movies), df.join(movies, "movie_id"))
    assert get_cached_rdds().size() == n_cached
