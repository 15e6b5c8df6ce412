"""The load and split jobs avoid redundant scans of the ratings and unnecessary tasks."""

from __future__ import annotations

import pytest

from halfstar.functions.ratings import filter_valid_ratings
from halfstar.plans.load import parse_and_write_lines
from halfstar.plans.split import assign_split, write_split
from halfstar.sources.archives import ArchiveFolder, coalesce_small_files
from halfstar.sources.scratch import materialize
from halfstar.sources.store import TableStore
from halfstar.sources.tables import RATING_SCHEMA, create_small_table
from tests.compare import assert_rows, assert_same_table, session_settings
from tests.made_up import make_zip_archive
from tests.work import measured

N_ROWS = 10_000


def test_rejected_lines_are_found_without_rescanning_accepted_lines(spark, tmp_path):
    # The malformed lines are synthetic test data.
    line_expr = "CASE id WHEN 0 THEN 'cut' WHEN 1 THEN 'a::b::c::d' WHEN 2 THEN NULL ELSE '::1::4::' END AS line"
    rating_lines = materialize(spark.range(0, N_ROWS, 1, 1).selectExpr(line_expr))
    store = TableStore(spark, tmp_path)
    with measured(spark) as metrics, store.commit() as commit:
        parse_and_write_lines(
            commit, rating_lines, create_small_table(spark, [], "line string")
        )
    assert metrics.rows_read < 2.1 * N_ROWS
    assert_rows(
        store.read("ratings").groupBy("user_id", "title").count(),
        [(None, None, N_ROWS - 3)],
    )
    expected_rejected = [
        ("cut", "field_count"),
        ("a::b::c::d", "bad_value"),
        (None, "field_count"),
    ]
    assert_rows(
        store.read("rejected_lines").select("line", "reason"), expected_rejected
    )


@pytest.mark.parametrize("n_rows", [N_ROWS, 0])
def test_invalid_ratings_scan_also_computes_sampling_counts(spark, tmp_path, n_rows):
    user_expr = "nullif(id % 50, 0) AS user_id"
    rating_expr = "if(id % 7 = 0, NULL, pmod(hash(id), 13) / 2) AS rating"
    generated_df = spark.range(0, n_rows, 1, 1).selectExpr(
        user_expr, "id % 31 AS movie_id", rating_expr, "id AS ts"
    )
    invalid_df = create_small_table(
        spark, [(1, None, 1.0, 1), (1, 1, float("nan"), 1)], RATING_SCHEMA
    )
    ratings = materialize(generated_df.union(invalid_df).coalesce(1))
    store = TableStore(spark, tmp_path)
    with measured(spark) as metrics, store.commit() as commit:
        write_split(commit, ratings)
    n_valid = filter_valid_ratings(ratings).count()
    assert metrics.rows_read < 4 * n_rows + 2 * n_valid + 100
    assert store.read("invalid_ratings").count() == n_rows + 2 - n_valid
    assert_same_table(
        store.read("validation"),
        assign_split(filter_valid_ratings(ratings))
        .filter("side != 'train'")
        .drop("side"),
    )


def test_small_zip_files_are_coalesced_into_few_partitions(spark, tmp_path):
    for i in range(100):
        (tmp_path / f"{i}.zip").write_bytes(make_zip_archive("1"))
    with session_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "16m",
            "spark.sql.files.minPartitionNum": "1",
        },
    ):
        with coalesce_small_files(spark):
            assert (
                ArchiveFolder.open(spark, tmp_path).read().rdd.getNumPartitions() < 10
            )
    assert spark.conf.get("spark.sql.files.openCostInBytes", None) is None
