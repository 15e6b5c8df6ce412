"""Test SimHash grouping against a bitwise reference fingerprint and brute-force pairwise comparison."""

from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from xxhash import xxh64_intdigest

from halfstar.llm import queries, simhash
from halfstar.llm.bktree import BKTree, hamming_distance
from halfstar.llm.components import find_connected_components
from halfstar.sources.tables import create_small_table
from tests.llm.corpus import (
    to_multiset,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
    table,
)


def to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


def distance(a: int, b: int) -> int:
    return ((a ^ b) % 2**64).bit_count()


def fingerprint(text: str | None) -> int:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = (
        [b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxh64_intdigest(shingle, 42) for shingle in shingles]
    return to_signed_int64(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
        )
    )


def compute_expected_groups(rows: list[tuple[int | None, int]]) -> list[tuple]:
    members = {value: {value} for _, value in rows}
    for a, b in combinations(members, 2):
        if distance(a, b) <= 3 and members[a] is not members[b]:
            members |= dict.fromkeys(merged := members[a] | members[b], merged)
    group_ids = {
        v: min(
            (i for i, other in rows if other in members[v] and i is not None),
            default=None,
        )
        for v in members
    }
    return [(doc_id, value, group_ids[value]) for doc_id, value in rows]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    original = generate_text(1, 1_500)
    near_duplicates = [
        (10 + i, original.replace(" ", f" edit{i} ", 1)) for i in range(6)
    ]
    return [
        *near_duplicates,
        (3, original.upper()),
        (4, "one two"),
        (5, "ONE\ttwo"),
        (6, "a b c d"),
        *make_edge_case_rows(),
    ]


def test_near_duplicate_groups_match_reference(spark, rows):
    expected = compute_expected_groups(
        [(doc_id, fingerprint(text)) for doc_id, text in rows]
    )
    assert len({value for _, value, group in expected if group == 3}) > 1
    assert to_multiset(
        simhash.near_duplicate_groups(table(spark, rows))
    ) == to_multiset(expected)


def test_simhash_groups_query_matches_reference(spark, small_folder):
    documents = read_sample_rows(small_folder, "documents", "doc_id", "text")
    groups = compute_expected_groups(
        [(doc_id, fingerprint(text)) for doc_id, text in documents]
    )
    expected = [
        (doc_id, f"{value % 2**64:016x}", group) for doc_id, value, group in groups
    ]
    assert to_multiset(queries.simhash_groups(spark, small_folder)) == to_multiset(
        expected
    )


def test_drop_near_duplicates_keeps_one_full_row_per_group(spark, rows):
    documents = table(spark, rows)
    deduplicated = simhash.drop_near_duplicates(documents)
    assert deduplicated.columns == documents.columns
    expected_ids = [
        3,
        4,
        6,
        9_001,
        9_004,
        9_005,
        9_006,
        9_007,
        9_007,
        None,
        -(2**63),
        2**63 - 1,
    ]
    assert to_multiset(deduplicated.select("doc_id", "key")) == to_multiset(
        (doc_id, "extra") for doc_id in expected_ids
    )


def test_skewed_shard_is_split_without_losing_edges(spark, either_join):
    rng = random.Random(2)
    cluster = [
        to_signed_int64(
            2**63 + sum(1 << bit for bit in rng.sample(range(14), rng.randint(0, 7)))
        )
        for _ in range(70)
    ]
    rows = list(
        enumerate(
            cluster
            + cluster[:1] * 50
            + [to_signed_int64(rng.getrandbits(64)) for _ in range(40)]
        )
    )
    actual = simhash.group_fingerprints(
        create_small_table(spark, rows, "doc_id bigint, fingerprint bigint"),
        tree_nodes=3,
    )
    assert to_multiset(
        actual.select("doc_id", "fingerprint", "component_id")
    ) == to_multiset(compute_expected_groups(rows))


def test_connected_components_map_chain_and_hub_to_min_node(spark):
    chain = random.Random(3).sample(range(24), 24)
    edges = [(max(pair), min(pair)) for pair in zip(chain, chain[1:])] + [
        (200, leaf) for leaf in range(100, 120)
    ]
    roots = find_connected_components(
        create_small_table(spark, edges, "node bigint, parent bigint")
    )
    assert to_multiset(roots) == to_multiset(
        [(node, 0) for node in range(1, 24)]
        + [(node, 100) for node in (*range(101, 120), 200)]
    )


@settings(deadline=None, database=None)
@given(
    st.sets(st.integers(-64, 63), min_size=1),
    st.sets(st.integers(-64, 63), min_size=1),
    st.integers(0, 4),
)
def test_bktree_radius_search_matches_brute_force(nodes, probes, radius):
    tree = BKTree.build(np.array(list(nodes)))
    assert np.array_equal(
        hamming_distance(tree.nodes[1:], tree.nodes[tree.edges // 65]), tree.edges % 65
    )
    actual = [
        pair
        for batch in tree.search(np.array(list(probes)), radius, step=5)
        for pair in zip(*batch)
    ]
    assert sorted(actual) == sorted(
        (p, n) for p in probes for n in nodes if distance(p, n) <= radius
    )


@given(st.sets(st.integers(0, 63), max_size=3), st.sampled_from([1, 10**6, 10**9]))
def test_near_duplicate_fingerprints_match_under_some_block_mask(
    flipped_bits, n_shards
):
    assert any(
        mask & sum(1 << bit for bit in flipped_bits) == 0
        for mask in simhash.block_masks(3, n_shards)
    )
