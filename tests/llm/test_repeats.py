"""Test repeated passage detection against brute-force substring counting, and the suffix array against a naive sort."""

from __future__ import annotations

import random
import re
from collections import defaultdict
from hashlib import sha256
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from halfstar.llm import queries, repeats
from halfstar.llm.heads import PrefixRule, Suffixes
from halfstar.llm.suffix_array import build_lcp_array, build_suffix_array
from halfstar.llm.texts import TextBatch
from tests.llm.corpus import (
    to_multiset,
    make_edge_case_rows,
    generate_text,
    positions_to_ranges,
    read_sample_rows,
    table,
)

# Includes a control character whose byte value lies between those of two whitespace characters.
SHORT_TEXTS = st.lists(
    st.lists(st.sampled_from(b"aab  \n\x10"), max_size=30).map(bytes),
    min_size=1,
    max_size=5,
)


def find_word_ngram_spans(text: bytes, rule: PrefixRule) -> list[tuple[int, int]]:
    if not rule.n_words:
        return [(i, i + rule.n_bytes) for i in range(len(text) - rule.n_bytes + 1)]
    word_spans = [word.span() for word in re.finditer(rb"\S+", text)]
    return [
        (start, end)
        for (start, _), (_, end) in zip(word_spans, word_spans[rule.n_words - 1 :])
    ]


def compute_expected_repeats(
    rows: list[tuple], n_bytes: int = 400, n_words: int = 51, keep_first: bool = False
) -> list[tuple]:
    """Compute the expected output of ``find_repeats``. With ``keep_first``, the rows must be sorted by ID."""
    texts = [(text or "").encode() for _, text in rows]
    removed_positions = [set() for _ in rows]
    result = [[doc_id, len(text)] for (doc_id, _), text in zip(rows, texts)]
    for rule in (PrefixRule(n_bytes), PrefixRule(n_bytes, n_words)):
        occurrences, masks = defaultdict(list), [
            np.zeros(len(text), bool) for text in texts
        ]
        for row_idx, text in enumerate(texts):
            for start, end in find_word_ngram_spans(text, rule):
                occurrences[text[start:end]].append((row_idx, start, end))
        for row_idx, start, end in (
            occurrence
            for group in occurrences.values()
            if group[1:]
            for occurrence in group[keep_first:]
        ):
            masks[row_idx][start:end] = True
        for result_row, text, positions, mask in zip(
            result, texts, removed_positions, masks
        ):
            positions.update(np.flatnonzero(mask).tolist())
            result_row += [
                positions_to_ranges(positions),
                bytes(byte for i, byte in enumerate(text) if i not in positions),
            ]
    return result


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.sampled_from([1, 2, 2**30]), max_size=80)
    | st.lists(st.just(1), max_size=40)
)
def test_suffix_and_lcp_arrays_match_naive_reference(symbols):
    values = np.array(symbols, np.int32)
    suffix_array = build_suffix_array(values)
    suffixes = [symbols[i:] for i in suffix_array]
    assert sorted(suffix_array) == list(range(len(symbols))) and suffixes == sorted(
        suffixes
    )
    expected = [len(commonprefix(pair)[:7]) for pair in zip([[], *suffixes], suffixes)]
    assert build_lcp_array(values, suffix_array, 7).tolist() == expected


@settings(deadline=None, database=None, max_examples=500)
@given(SHORT_TEXTS, st.integers(1, 9), st.integers(1, 3))
def test_single_sort_groups_equal_prefixes_for_byte_and_word_rules(
    texts, n_bytes, n_words
):
    suffixes = Suffixes(
        TextBatch.of_bytes([b" " + text for text in texts]),
        np.array(list(map(len, texts))),
    )
    rules = [PrefixRule(n_bytes), PrefixRule(n_bytes, n_words)]
    data = suffixes.texts.values.tobytes()
    prefixes_by_rule = {
        rule: list(zip(*columns)) for rule, *columns in suffixes.equal_heads(rules)
    }
    for rule in rules:
        expected = [
            text[a:b]
            for text in texts
            for a, b in find_word_ngram_spans(text, rule)
            if b - a < n_bytes or not rule.n_words
        ]
        prefixes = [
            (data[offset : offset + length], group_id)
            for offset, length, group_id in prefixes_by_rule.get(rule, [])
        ]
        assert [prefix for prefix, _ in prefixes] == expected
        assert (
            len(set(prefixes))
            == len(set(expected))
            == len({group_id for _, group_id in prefixes})
        )


def test_removes_only_repeats_of_at_least_400_bytes_or_51_words(spark):
    passage = generate_text(1, 300)
    long_text = dict(make_edge_case_rows())[9_005]
    short_words = [f"w{i}" for i in range(101)]
    texts = [
        *(f"{delimiter}{passage[:400]}{delimiter}" for delimiter in "<>"),
        *(f"{delimiter}{passage[500:899]}{delimiter}" for delimiter in "<>"),
        *(
            " ".join([delimiter, *words, delimiter])
            for delimiter in "<>"
            for words in (short_words[:51], short_words[51:])
        ),
        " ".join(short_words[:51]),
        f"x{' '.join(short_words[:51])}",
        passage[1_000:1_200],
        passage[1_200:1_400],
        passage[1_000:1_400],
        f"{passage[1_500:1_950]} and once more {passage[1_500:1_950]}",
        "x" * 400,
        "y" * 401,
        "start " + "über " * 30_000,
        long_text[65_300:65_800],
    ]
    rows = [*enumerate(texts), *make_edge_case_rows()]
    actual = repeats.find_repeats(table(spark, rows)).collect()
    assert to_multiset(actual) == to_multiset(compute_expected_repeats(rows))
    assert sorted(
        row.doc_id
        for row in actual
        if row.passages and not row.spans and row.doc_id > 3
    ) == [4, 6, 8]


@pytest.mark.parametrize("keep_first", [False, True])
def test_repartitioning_oversized_shards_preserves_result(
    spark, as_if_large, keep_first
):
    rng = random.Random(4)

    def make_random_text(n_chars: int) -> str:
        return "".join(rng.choices("ab ", k=n_chars))

    passage = make_random_text(40)
    rows = [
        (
            i - 9,
            make_random_text(rng.randint(0, 60))
            + passage[: rng.randint(8, 40)]
            + make_random_text(20),
        )
        for i in range(90)
    ]
    rows += [(100 + i, rows[0][1]) for i in range(45)] + [
        (200 + i, "=" * (10 + 30 * i)) for i in range(8)
    ]
    actual_df = repeats.find_repeats(
        table(spark, reversed(rows)), 16, 4, keep_first, shard_bytes=150
    )
    assert to_multiset(actual_df) == to_multiset(
        compute_expected_repeats(rows, 16, 4, keep_first)
    )


def test_removal_preserves_first_occurrence_utf8_validity_and_schema(spark):
    passage = generate_text(5, 80)
    # In UTF-8, "ä" and "Ĥ" share their last byte, and "é" and "è" share their first byte.
    texts = [
        f"one ä{passage}é end",
        f"two Ĥ{passage}è fin",
        f"{passage}\n",
        "left alone",
        "",
        None,
    ]
    rows = [(None, passage, -1)] + [(i - 1, text, -1) for i, text in enumerate(texts)]
    documents_df = table(spark, rows, "doc_id bigint, text string, n_chars bigint")
    cleaned_df = repeats.remove_repeats(documents_df, min_words=None)
    assert cleaned_df.dtypes == documents_df.dtypes
    expected = [
        (-1, texts[0], -1),
        (0, "two  fin", 8),
        (2, "left alone", -1),
        (3, "", -1),
        (4, None, -1),
    ]
    assert to_multiset(cleaned_df.select("doc_id", "text", "n_chars")) == to_multiset(
        expected
    )


def test_query_matches_brute_force_reference(spark, small_folder):
    def summarize_removal(n_bytes: int, ranges: list, remaining_text: bytes) -> tuple:
        return (
            n_bytes - len(remaining_text),
            len(ranges),
            sha256(remaining_text).hexdigest(),
        )

    reference_rows = compute_expected_repeats(
        read_sample_rows(small_folder, "documents", "doc_id", "text")
    )
    expected = [
        (
            doc_id,
            n,
            *summarize_removal(n, *rule_outputs[:2]),
            *summarize_removal(n, *rule_outputs[2:]),
        )
        for doc_id, n, *rule_outputs in reference_rows
    ]
    assert to_multiset(queries.repeated_passages(spark, small_folder)) == to_multiset(
        expected
    )
