"""Test the corpus pipeline end to end, and each operator on an empty corpus."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col

import corpus_pipeline
from halfstar.llm import fingerprints, queries
from halfstar.llm.documents import SCHEMAS, read_corpus_table
from halfstar.sources.scratch import materialize
from tests.llm.corpus import (
    to_multiset,
    make_edge_case_rows,
    generate_text,
    table,
    write_corpus,
)


@pytest.fixture(scope="module")
def empty_corpus(spark, tmp_path_factory) -> str:
    return write_corpus(
        spark, tmp_path_factory.mktemp("empty_corpus"), **dict.fromkeys(SCHEMAS, [])
    )


def test_each_stage_removes_only_its_target_content(spark, tmp_path):
    passage = " ".join(word[:5] for word in generate_text(500, 55).split())
    benchmark_item = generate_text(501, 15)
    halves = generate_text(502, 60), generate_text(503, 60)
    assert len(passage) < 320
    corpus_dir = write_corpus(spark, tmp_path, benchmark=[(1, benchmark_item)])
    injected_rows = [
        (50, "жил был пёс " * 60),
        (51, generate_text(0, 70)),
        (54, f"{generate_text(54, 70)} {benchmark_item}"),
    ]
    injected_rows += [(i, f"{generate_text(i, 70)} {passage}") for i in (52, 53)]
    # Near-duplicates whose fingerprints differ in more than three bits.
    injected_rows += [(i, f" {generate_text(i, 4)} ".join(halves)) for i in (55, 56)]
    rows = [(i, generate_text(i, 70), "aa", f"s{i % 3 // 2}", 0) for i in range(30)]
    rows += [
        (*row, None, None, None) for row in injected_rows + make_edge_case_rows()[:-2]
    ]
    documents_df = table(spark, rows, SCHEMAS["documents"])
    results = []
    initial_conf = spark.conf.getAll
    input_dtypes = documents_df.dtypes
    for _, stage in corpus_pipeline.STAGES:
        assert documents_df.dtypes == input_dtypes
        documents_df = materialize(stage(spark, documents_df, corpus_dir))
        results.append(documents_df.collect())

    def get_non_baseline_ids(stage_rows: list) -> list[int]:
        assert {row[:2] for row in stage_rows} >= {row[:2] for row in rows[:30]}
        return sorted(
            row.doc_id or -1 for row in stage_rows if row.doc_id not in range(30)
        )

    assert get_non_baseline_ids(results[0]) == [
        -1,
        51,
        52,
        53,
        54,
        55,
        56,
        9_005,
        9_006,
        9_006,
        9_007,
        9_007,
    ]
    assert (
        get_non_baseline_ids(results[1])
        == get_non_baseline_ids(results[2])
        == [-1, 52, 53, 54, 55, 56, 9_005, 9_006, 9_007, 9_007]
    )
    assert [
        [row.doc_id for row in results[2] if text in row.text]
        for text in (passage, *halves)
    ] == [[52], [55], [55]]
    remaining_text = f"{generate_text(53, 70)} "
    assert [(row.text, row.n_chars) for row in results[2] if row.doc_id == 53] == [
        (remaining_text, len(remaining_text))
    ]
    assert get_non_baseline_ids(results[3]) == [
        -1,
        52,
        53,
        55,
        56,
        9_005,
        9_006,
        9_007,
        9_007,
    ]
    assert sorted(row.position for row in results[4]) == list(range(39))
    assert {row.text for row in results[4]} <= {row.text for row in results[3]}
    assert (
        documents_df.filter(col("`odd.name`") == "extra").count() == 39
        and spark.conf.getAll == initial_conf
    )


@pytest.mark.parametrize(
    ("number", "kept"),
    [(1, [1, 3]), (2, [1, 1, 2, 3]), (3, [1, 1, 2, 3]), (4, [1, 1, 2, 3])],
)
def test_downstream_stages_handle_null_and_empty_texts(
    spark, empty_corpus, number, kept
):
    texts = {1: None, 2: "", 3: "some words"}
    documents_df = table(
        spark,
        [(i, texts[i], None, None, None) for i in (1, 1, 2, 3)],
        SCHEMAS["documents"],
    )
    actual_df = corpus_pipeline.STAGES[number][1](spark, documents_df, empty_corpus)
    assert to_multiset(actual_df.select("doc_id", "text")) == to_multiset(
        (i, texts[i]) for i in kept
    )


def test_cli_runs_all_stages_on_empty_corpus(spark, empty_corpus, tmp_path):
    corpus_pipeline.main(["--tables", empty_corpus, "--output", f"{tmp_path}/mix"])
    output_df = spark.read.parquet(f"{tmp_path}/mix")
    assert output_df.isEmpty() and output_df.columns[:6] == [
        "doc_id",
        "text",
        "lang",
        "source",
        "n_chars",
        "position",
    ]


@pytest.mark.parametrize(
    "job",
    [
        queries.simhash_groups,
        queries.quality_scores,
        queries.language_predictions,
        queries.pseudo_likelihood_scores,
        queries.toxicity_scores,
        queries.benchmark_overlap,
        queries.url_verdicts,
        queries.source_mix,
        queries.repeated_passages,
        lambda spark, corpus_dir: fingerprints.sketch_documents(
            read_corpus_table(spark, corpus_dir, "documents")
        ),
    ],
)
def test_empty_corpus_returns_empty_result(spark, empty_corpus, job):
    assert job(spark, empty_corpus).collect() == []
