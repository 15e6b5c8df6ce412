"""Tests for the table store, partitioned tables and scratch tables."""

from __future__ import annotations

import tempfile
from pathlib import Path
from types import SimpleNamespace

import pyarrow.dataset as ds
import pytest

from halfstar.operators.entities import sum_by_key
from halfstar.queries import selection
from halfstar.sources import scratch
from halfstar.sources.partitioned import PartitionedTable
from halfstar.sources.scratch import materialize, release, create_scratch_folder
from halfstar.sources.store import TableStore, publish_tables
from halfstar.sources.tables import create_small_table
from tests.compare import assert_rows, session_settings


def table(spark, *rows):
    return create_small_table(spark, rows, "k string, n bigint")


def test_failed_commit_preserves_previous_tables(spark, tmp_path):
    store = publish_tables(tmp_path, a=table(spark, ("x", 1)), b=table(spark))
    with pytest.raises(InterruptedError), store.commit("second") as commit:
        commit.replace("a", table(spark, ("x", 2)))
        raise InterruptedError
    for snapshot in (store, TableStore(spark, tmp_path)):
        assert not snapshot.is_done("second")
        assert_rows(snapshot.read("a"), [("x", 1)])
        assert_rows(snapshot.read("b"), [])


def test_publish_never_deletes_existing_files(spark, tmp_path):
    (tmp_path / "a").mkdir()
    (tmp_path / "a" / "notes.txt").write_text("kept")
    publish_tables(tmp_path, a=table(spark, ("x", 1)))
    paths_before = set(tmp_path.rglob("*"))
    assert_rows(
        publish_tables(tmp_path, a=table(spark, ("x", 2))).read("a"), [("x", 2)]
    )
    assert paths_before < set(tmp_path.rglob("*"))


def test_concurrent_commit_is_rejected(spark, tmp_path):
    stale_store = TableStore(spark, tmp_path)
    publish_tables(tmp_path, a=table(spark, ("x", 1)))
    with pytest.raises(FileExistsError), stale_store.commit() as commit:
        commit.replace("a", table(spark, ("x", 2)))
    assert_rows(TableStore(spark, tmp_path).read("a"), [("x", 1)])


def summed(stored, added):
    return sum_by_key(stored.union(added), ["k"], ["n"])


def test_totals_accumulate_across_merges(spark, tmp_path):
    expected = {None: 0}
    for i in range(1, 6):
        with TableStore(spark, tmp_path).commit() as commit:
            PartitionedTable("t", ["k"]).merge(
                commit, table(spark, (None, i), (f"k{i % 3}", 1)), summed
            )
        expected[None] += i
        expected[f"k{i % 3}"] = expected.get(f"k{i % 3}", 0) + 1
        assert_rows(TableStore(spark, tmp_path).read("t"), expected.items())


def test_merge_rewrites_only_affected_partitions(spark, tmp_path):
    store = TableStore(spark, tmp_path)
    totals_table = PartitionedTable("t", ["k"])
    with store.commit() as commit:
        totals_table.create(commit, spark.range(1_000).selectExpr("id AS k", "1L AS n"))
    files_before = set(store.read("t").inputFiles())
    with store.commit() as commit:
        totals_table.merge(
            commit, spark.range(1).selectExpr("int(7) AS k", "1L AS n"), summed
        )
    assert (
        len(files_before) == 8
        and len(set(store.read("t").inputFiles()) - files_before) == 1
    )
    assert_rows(store.read("t"), [(k, 1 + (k == 7)) for k in range(1_000)])


def test_commit_marker_size_does_not_grow_with_history(spark, tmp_path):
    store = publish_tables(tmp_path, a=table(spark, ("x", -1)))
    for step in range(4):
        previous_snapshot = TableStore(spark, tmp_path)
        with store.commit(f"step {step}") as commit:
            commit.append("a", table(spark, ("x", step)))
    assert (
        len(
            {
                marker.stat().st_size
                for marker in sorted((tmp_path / "_commits").glob("*.json"))[1:]
            }
        )
        == 1
    )
    assert [previous_snapshot.is_done(f"step {step}") for step in (0, 3)] == [
        True,
        False,
    ]
    assert_rows(previous_snapshot.read("a"), [("x", n) for n in range(-1, 3)])
    assert_rows(
        publish_tables(tmp_path, a=table(spark, ("y", 0))).read("a"), [("y", 0)]
    )


def test_reading_unknown_table_raises_with_table_name(spark, tmp_path):
    with pytest.raises(KeyError, match="no table 'absent'"):
        TableStore(spark, tmp_path).read("absent")


def test_scratch_tables_remain_in_checkpoint_dir_until_released(spark, tmp_path):
    with session_settings(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with session_settings(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            materialized_df = materialize(table(spark, ("x", 1)))
    assert list(tmp_path.rglob("*.parquet"))
    release(
        materialized_df.select("k"), spark.read.parquet(*materialized_df.inputFiles())
    )
    assert_rows(materialized_df, [("x", 1)])
    release(materialized_df)
    assert not list(tmp_path.rglob("*.parquet"))
    assert Path(tmp_path).exists()


@pytest.mark.parametrize("query", [selection.build_report_figures])
def test_job_cleans_up_scratch_copies_of_ratings(
    spark, small_folder, tmp_path, as_if_large, query
):
    with session_settings(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with session_settings(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            query(spark, small_folder)
    datasets = (
        ds.dataset(folder)
        for folder in {file.parent for file in tmp_path.rglob("*.parquet")}
    )
    max_row_count = max(
        (
            dataset.count_rows()
            for dataset in datasets
            if "user_id" in dataset.schema.names
        ),
        default=0,
    )
    assert (
        max_row_count < ds.dataset(f"{small_folder}/ratings.parquet").count_rows() / 4
    )


def test_local_session_falls_back_to_temp_dir_without_changing_conf():
    local_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="local[2]", getCheckpointDir=lambda: None),
    )
    assert (
        scratch._get_scratch_root(local_session) == tempfile.gettempdir()
        and local_session.conf == {}
    )


def test_cluster_session_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(cluster_session, "table")
