"""Tests for benchmark decontamination, checked against a brute-force n-gram comparison."""

from __future__ import annotations

import random
import re

from halfstar.llm import decontamination, queries
from tests.compare import assert_same_table
from tests.llm.corpus import (
    to_multiset,
    make_edge_case_rows,
    generate_text,
    run_sql,
    positions_to_ranges,
    table,
)

ITEM_SCHEMA = "item_id bigint, text string"


def tokenize(text: str | None) -> tuple[bytes, ...]:
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def compute_expected_overlaps(rows: list[tuple], items: list[tuple]) -> list[tuple]:
    ngram_index: dict[tuple, set] = {}
    for item_id, words in (
        (item_id, tokenize(text)) for item_id, text in items if tokenize(text)
    ):
        for i in range(max(len(words) - 9, 1)):
            ngram_index.setdefault(words[i : i + 10], set()).add(item_id)
    result = []
    ngram_sizes = set(map(len, ngram_index))
    for doc_id, words in ((doc_id, tokenize(text)) for doc_id, text in rows):
        hits = [
            (i, i + n)
            for n in ngram_sizes
            for i in range(len(words) - n + 1)
            if words[i : i + n] in ngram_index
        ]
        matched_ids = {
            item_id for start, end in hits for item_id in ngram_index[words[start:end]]
        } - {None}
        result.append(
            (
                doc_id,
                len(words),
                positions_to_ranges({i for hit in hits for i in range(*hit)}),
                sorted(matched_ids),
            )
        )
    return result


def test_detects_shared_10_grams_and_full_matches_of_short_items(spark):
    item_words = generate_text(1, 30).split()
    items = [
        (2, " ".join(item_words)),
        (10, " ".join(item_words[5:20])),
        (3, "Two Words"),
        (4, "é"),
    ]
    items += [(None, "no id"), (5, None), (6, "?")]
    texts = [
        "before " + ", ".join(item_words[3:13]).upper() + " after",
        " ".join(item_words[:9]),
        " ".join(item_words[9:12]),
        " ".join([*item_words[:18], "changed", *item_words[19:]]),
        "two-words two_words two other words É é no id",
    ]
    rows = [*enumerate(texts), *make_edge_case_rows()]
    benchmark_df = table(spark, items + items[:1], ITEM_SCHEMA)
    documents_df = table(spark, rows)
    expected = compute_expected_overlaps(rows, items)
    assert to_multiset(
        decontamination.find_contamination(documents_df, benchmark_df)
    ) == to_multiset(expected)
    clean_df = decontamination.drop_contaminated(documents_df, benchmark_df)
    assert clean_df.columns == documents_df.columns
    assert to_multiset(clean_df.select("doc_id", "text")) == to_multiset(
        row for row in rows if row[0] not in (0, 3, 4)
    )


def test_finds_all_ngrams_with_tied_hashes_and_hot_keys(spark, as_if_large):
    rng = random.Random(2)
    items = [
        (i, " ".join(rng.choices("ab", k=n)))
        for i, n in enumerate([6, 7, 8, 9, 10, 11, 25])
    ] + [(9, "a " * 30)]
    rows = [
        (i, " ".join(rng.choices("ab", [3, 1], k=rng.randint(0, 80))))
        for i in range(100)
    ]
    rows += [(100 + i, items[6][1]) for i in range(50)]
    result_df = decontamination.find_contamination(
        table(spark, rows), table(spark, items, ITEM_SCHEMA)
    )
    assert to_multiset(result_df) == to_multiset(compute_expected_overlaps(rows, items))


def test_shared_prompt_does_not_cause_join_fanout(spark):
    shared_prompt = generate_text(3, 19)
    documents_df = table(spark, [(i, f"{shared_prompt} text{i}") for i in range(2_000)])
    benchmark_df = table(
        spark, [(i, f"{shared_prompt} item{i}") for i in range(500)], ITEM_SCHEMA
    )
    assert decontamination.search(documents_df, benchmark_df).hits.count() == 2_000 * 10
    result_df = (
        decontamination.find_contamination(documents_df, benchmark_df)
        .groupBy("spans", "item_ids")
        .count()
    )
    assert to_multiset(result_df) == to_multiset([([(0, 19)], list(range(500)), 2_000)])


def test_empty_benchmark_produces_no_matches(spark):
    result_df = decontamination.find_contamination(
        table(spark, [(1, "a b")]), table(spark, [], ITEM_SCHEMA)
    )
    assert to_multiset(result_df) == to_multiset([(1, 2, [], [])])


def test_benchmark_overlap_matches_reference_sql(spark, small_folder):
    expected = run_sql(queries.BENCHMARK_OVERLAP_SQL, small_folder)
    assert_same_table(queries.benchmark_overlap(spark, small_folder), expected)
