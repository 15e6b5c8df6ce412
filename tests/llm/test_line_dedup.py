"""Test line deduplication against an in-memory reference, and the compaction of sorted runs."""

from __future__ import annotations

import random
from collections import Counter
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from halfstar.llm import line_dedup, queries
from halfstar.llm.sorted_runs import SortedRuns
from halfstar.sources.store import TableStore
from halfstar.sources.tables import create_small_table
from tests.compare import assert_same_table, session_settings
from tests.llm.corpus import to_multiset, make_edge_case_rows, run_sql, table


def remove_common_lines(rows: list[tuple], min_documents: int) -> list[tuple]:
    doc_lines = [(text or "").encode().split(b"\n") for _, text in rows]
    doc_counts = Counter(
        key
        for lines in doc_lines
        for key in {line.strip().lower() for line in lines}
        if key
    )
    remaining_lines = [
        [line for line in lines if doc_counts[line.strip().lower()] < min_documents]
        for lines in doc_lines
    ]
    return [
        (i, len(before), len(before) - len(after), b"\n".join(after).decode())
        for (i, _), before, after in zip(rows, doc_lines, remaining_lines)
    ]


def test_removes_common_lines_ignoring_ascii_case_and_surrounding_whitespace(
    spark, either_join
):
    rng = random.Random(1)
    variants = [
        "Menu",
        " MENU\t",
        "menu\r",
        "\x0bmenu",
        "menu ",
        "MÉNU",
        "ménu",
        "",
        "  ",
    ]
    rows = [
        (
            i,
            "\n".join(
                rng.choices([*variants, *map(str, range(60))], k=rng.randint(0, 9))
            ),
        )
        for i in range(60)
    ]
    rows += [(100 + i, f"own {i}\nfooter\n") for i in range(40)] + [
        (200, "in one text\n" * 60_000 + "footer")
    ]
    rows += [(201, "repeated row")] * 4 + [(202, "footer"), *make_edge_case_rows()]
    actual_df = line_dedup.find_common_lines(
        table(spark, rows), min_documents=4, n_batches=5
    )
    assert to_multiset(actual_df) == to_multiset(remove_common_lines(rows, 4))


def test_removal_preserves_schema_and_drops_documents_left_blank(spark):
    rows = [
        (1, "a\nMenu\né", -1),
        (2, "menu\n\n", -1),
        (3, "own", -1),
        (4, None, -1),
        (5, "", -1),
    ]
    documents_df = table(spark, rows, "doc_id bigint, text string, n_chars bigint")
    cleaned_df = line_dedup.remove_common_lines(
        documents_df, min_documents=2, n_batches=1
    )
    assert cleaned_df.dtypes == documents_df.dtypes
    assert to_multiset(cleaned_df.select("doc_id", "text", "n_chars")) == to_multiset(
        [(1, "a\né", 3), *rows[2:]]
    )


def test_runs_are_sorted_compacted_by_level_and_merged_without_shuffle(spark, tmp_path):
    store_dir, levels = tmp_path / "it's runs", []
    for batch in range(5):
        runs = SortedRuns(TableStore(spark, store_dir), limit=3, fanout=2)
        counts_df = create_small_table(
            spark,
            [(b"hot", 3), (b"slow", 1), (b"own %d" % batch, 1)],
            "hash binary, n bigint",
        )
        with session_settings(
            spark, {"spark.sql.shuffle.partitions": str(2 + batch)}
        ), runs.store.commit() as commit:
            runs.add(commit, counts_df)
        levels.append(list(runs.levels.values()))
    assert levels == [[0], [1], [1, 0], [2], [2, 0]]
    compacted_run, latest_run = (
        to_multiset(
            spark.read.parquet(str(store_dir / run)).selectExpr("string(hash)", "n")
        )
        for run in runs.levels
    )
    assert compacted_run >= to_multiset(
        [("hot", 3), ("slow", 4)]
    ) and latest_run == to_multiset([("own 4", 1)])
    hashes_per_file = [
        pq.read_table(file)["hash"].to_pylist() for file in store_dir.rglob("*.parquet")
    ]
    assert all(hashes == sorted(hashes) for hashes in hashes_per_file)

    assert to_multiset(runs.full().selectExpr("string(hash)")) == to_multiset(
        [("hot",), ("slow",)]
    )
    merge_plan, join_plan = (
        df._jdf.queryExecution().simpleString()
        for df in (runs.full(), runs.not_full(counts_df))
    )
    assert (
        merge_plan.count("Exchange"),
        join_plan.count("Exchange"),
        join_plan.count("SortMergeJoin"),
    ) == (0, 1, 2)
    matched_df = runs.full_among(counts_df.filter("string(hash) != 'hot'"))
    assert matched_df._jdf.queryExecution().simpleString().count("Exchange") == 1
    assert to_multiset(matched_df.selectExpr("string(hash)")) == to_multiset(
        [("slow",)]
    )
    assert spark.catalog.listTables() == []
    with pytest.raises(ValueError, match="counts up to 3"):
        SortedRuns(TableStore(spark, store_dir), limit=5)


def test_ingest_batch_deduplicates_against_earlier_batches_and_is_idempotent(
    spark, tmp_path
):
    def ingest(batch_name: str, *rows: tuple) -> None:
        line_dedup.ingest_batch(
            TableStore(spark, tmp_path), batch_name, table(spark, rows)
        )

    ingest("monday", (1, "a\nb"), (2, "b"))
    with patch.object(SortedRuns, "add", side_effect=InterruptedError), pytest.raises(
        InterruptedError
    ):
        ingest("tuesday", (3, "B\nc"), (4, "a"))
    for _ in range(2):
        ingest("tuesday", (3, "B\nc"), (4, "a"))
    ingested_df = TableStore(spark, tmp_path).read("documents").select("doc_id", "text")
    assert to_multiset(ingested_df) == to_multiset([(1, "a\nb"), (2, "b"), (3, "c")])


def test_ingest_stream_accumulates_document_counts_across_micro_batches_and_restarts(
    spark, tmp_path
):
    input_dir = str(tmp_path / "arriving")
    output_dir = str(tmp_path / "output")
    footers = [f"footer {i}" for i in range(200)]
    batches = [
        [(1, "\n".join(footers)), (2, None)],
        [(3, "\n".join(footers[1:]))],
        [(4, "\n".join(footers))],
    ]
    for rows in batches:
        (batch_df := table(spark, rows)).write.mode("append").parquet(input_dir)
        stream_df = spark.readStream.schema(batch_df.schema).parquet(input_dir)
        line_dedup.ingest_stream(
            stream_df, output_dir, min_documents=2
        ).awaitTermination()
    ingested_df = (
        TableStore(spark, output_dir).read("documents").select("doc_id", "text")
    )
    assert to_multiset(ingested_df) == to_multiset(
        [*batches[0], *batches[1], (4, "footer 0")]
    )


def test_query_matches_reference_sql(spark, small_folder):
    assert_same_table(
        queries.common_lines(spark, small_folder),
        run_sql(queries.COMMON_LINES_SQL, small_folder),
    )
