"""Test edge cases of the column expressions."""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql.functions import col

from halfstar.functions.labels import split_genres, movie_label, percent_label
from halfstar.functions.ratings import (
    filter_invalid_ratings,
    rating_date,
    filter_valid_ratings,
)
from halfstar.functions.stats import power_of_ten_bucket, power_of_two_bucket
from halfstar.sources.tables import RATING_SCHEMA, create_small_table


def values(spark, schema: str, rows: list[tuple], expression) -> list:
    return [
        value
        for (value,) in create_small_table(spark, rows, schema)
        .select(expression)
        .collect()
    ]


def test_percent_label_rounds_half_to_even(spark):
    rows = [(29, 100), (1, 8), (3, 8), (1, 200), (1, 1), (10**15 // 8 + 1, 10**15)]
    labels = values(
        spark, "a bigint, b bigint", rows, percent_label(col("a"), col("b"))
    )
    assert labels == ["29%", "12%", "38%", "0%", "100%", "13%"]


def test_movie_label_formats_nulls_as_na(spark):
    rows = [(10, "Ten"), (99, None), (None, None), (1, "")]
    labels = values(spark, "a bigint, b string", rows, movie_label(col("a"), col("b")))
    assert labels == ["10_Ten", "99_NA", "NA_NA", "1_"]


def test_split_genres_trims_and_deduplicates(spark):
    labels = values(
        spark, "g string", [(" A ||A|a|\tB",), ("",), (None,)], split_genres(col("g"))
    )
    assert labels == [["A", "a", "\tB"], [], None]


def test_buckets_are_exact_at_boundaries(spark):
    counts = [(1,), (999,), (1_000,), (2**53 - 1,)]
    assert values(spark, "n bigint", counts, power_of_two_bucket(col("n"))) == [
        1,
        512,
        512,
        2**52,
    ]
    assert values(spark, "n bigint", counts, power_of_ten_bucket(col("n"))) == [
        1,
        100,
        1_000,
        10**15,
    ]


def test_rating_date_is_utc_and_null_for_out_of_range_timestamps(spark):
    timestamps = [
        (86_399,),
        (86_400,),
        (4_102_444_799,),
        (4_102_444_800,),
        (0,),
        (None,),
        (2**63 - 1,),
    ]
    expected = [
        date(1970, 1, 1),
        date(1970, 1, 2),
        date(2099, 12, 31),
        None,
        None,
        None,
        None,
    ]
    assert values(spark, "ts bigint", timestamps, rating_date()) == expected


def test_every_rating_is_valid_or_has_a_rejection_reason(spark):
    rows = [
        (1, 1, 0.5, 0),
        (None, 1, None, 1),
        (1, None, 4.0, 2),
        (1, 1, None, 3),
        (1, 1, math.nan, 4),
        (1, 1, 3.7, 5),
    ]
    ratings = create_small_table(spark, rows, RATING_SCHEMA)
    assert [row.ts for row in filter_valid_ratings(ratings).collect()] == [0]
    reasons = [
        row.reason for row in filter_invalid_ratings(ratings).orderBy("ts").collect()
    ]
    assert reasons == [
        "missing_id",
        "missing_id",
        "missing_rating",
        "missing_rating",
        "off_scale",
    ]
