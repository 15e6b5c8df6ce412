"""Test shingle sketches against exact shingle sets."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import lit

from halfstar.llm import fingerprints
from halfstar.llm.fingerprints import containment, jaccard_similarity, sketch
from halfstar.sources.tables import create_small_table
from tests.llm.corpus import to_multiset, make_edge_case_rows, generate_text, table


def extract_shingles(text: str | None) -> set[tuple]:
    words = (text or "").lower().encode().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} - {()}


def make_text_pairs_df(spark, *text_pairs: tuple[str | None, str | None]):
    return create_small_table(spark, text_pairs, "a string, b string")


def test_sketch_contains_all_shingle_hashes_below_threshold(spark):
    rows = [(1, "a b c d e A B C D E"), *make_edge_case_rows()]
    columns = [
        sketch("text", scale=1),
        sketch("text"),
        fingerprints.from_hex(fingerprints.to_hex(sketch("text"))),
    ]
    for text, unscaled, scaled, round_tripped in (
        table(spark, rows).select("text", *columns).collect()
    ):
        assert len(unscaled) == len(extract_shingles(text)) and unscaled == sorted(
            unscaled
        )
        assert scaled == round_tripped == [value for value in unscaled if value < 2**60]
    assert to_multiset(
        fingerprints.sketch_documents(table(spark, rows)).select("doc_id")
    ) == to_multiset(row[:1] for row in rows)


def test_containment_is_accurate_for_texts_of_very_different_lengths(spark):
    long_text = generate_text(1, 40_000)
    quoting_text = (
        " ".join(long_text.split()[700:1_700]) + " " + generate_text(2, 1_000)
    )
    metrics = [
        containment(sketch("a", scale=scale), sketch("b", scale=scale))
        for scale in (1, 8)
    ]
    metrics.append(jaccard_similarity(sketch("a"), sketch("b")))
    exact, estimate, jaccard = (
        make_text_pairs_df(spark, (quoting_text, long_text)).select(*metrics).first()
    )
    assert exact == len(
        extract_shingles(quoting_text) & extract_shingles(long_text)
    ) / len(extract_shingles(quoting_text))
    assert estimate == pytest.approx(exact, abs=0.08) and jaccard < 0.05


def test_empty_sketches_only_match_other_empty_sketches(spark):
    pairs_df = make_text_pairs_df(
        spark, (None, ""), (None, generate_text(1, 200)), (generate_text(1, 200), " ")
    )
    actual = pairs_df.select(
        containment(sketch("a"), sketch("b")),
        jaccard_similarity(sketch("a"), sketch("b")),
    ).collect()
    assert list(map(tuple, actual)) == [(1, 1), (0, 0), (0, 0)]


def test_merged_sketches_of_overlapping_halves_equal_full_text_sketch(spark):
    words = generate_text(3, 600).split()
    full_text = lit(" ".join(words))
    halves = (" ".join(words[:304]), " ".join(words[300:]))
    merged, expected = (
        make_text_pairs_df(spark, halves)
        .select(fingerprints.merge(sketch("a"), sketch("b")), sketch(full_text))
        .first()
    )
    sketches_df = fingerprints.sketch_documents(
        table(spark, [(None, half) for half in halves])
    )
    grouped_df = fingerprints.merge_sketches_by_group(sketches_df, "doc_id")
    assert merged == expected and to_multiset(grouped_df) == to_multiset(
        (None, value) for value in expected
    )


def test_empty_sketch_falls_back_to_exact_comparison(spark):
    words = [f"w{i}" for i in range(200)]
    long_text = " ".join(words)
    short_texts = [" ".join(words[i : i + 6]) for i in range(20)]
    expected = {(a, b): (1 / 2, 1 / 3) for a, b in zip(short_texts, short_texts[1:])}
    expected |= {(a, long_text): (1, 2 / 196) for a in short_texts} | {
        (a, "other words"): (0, 0) for a in short_texts
    }
    expected |= {
        ("W3  w4", long_text): (1, 0),
        ("3 w4", long_text): (0, 0),
        (None, ""): (1, 1),
        ("w1", None): (0, 0),
    }
    sketched_df = make_text_pairs_df(spark, *expected).select(
        "a", "b", sketch("a").alias("of_a"), sketch("b").alias("of_b")
    )
    metrics = [
        metric_fn(*sketched_df.columns)
        for metric_fn in (fingerprints.text_containment, fingerprints.text_resemblance)
    ]
    actual = {
        row[:2]: row[2:]
        for row in sketched_df.filter("size(of_a) = 0")
        .select("a", "b", *metrics)
        .collect()
    }
    assert actual.items() <= expected.items() and set(actual.values()) == set(
        expected.values()
    )
