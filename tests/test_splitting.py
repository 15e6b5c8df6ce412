"""Tests for stratified holdout sampling, cold-start repair and k-core filtering."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from halfstar.functions.ratings import USER_MOVIE_KEY, RATING_COLUMNS, RATING_SCALE
from halfstar.operators import holdout
from halfstar.operators.cold_start import union_splits, repair_split
from halfstar.operators.dense_core import compute_k_core
from halfstar.operators.holdout import compute_quartile_breaks, stratified_holdout
from halfstar.plans.split import (
    SplitValidationError,
    validate_split,
    observe_valid_checksums,
)
from halfstar.queries import splitting
from halfstar.sources.tables import RATING_SCHEMA, create_small_table
from tests import brute_force
from tests.compare import assert_rows

PAIR_SCHEMA = "user_id bigint, movie_id bigint"


def make_random_ratings(n: int) -> list[tuple]:
    rng = random.Random(n)
    return [
        (
            rng.randrange(99),
            rng.randrange(99),
            rng.choice(RATING_SCALE),
            rng.choice([None, i]),
        )
        for i in range(n)
    ]


def assert_sample_matches_sorted_reference(spark, rows, tenths=1, seed=1):
    expected_flags = brute_force.held_out(
        pd.DataFrame(rows, columns=RATING_COLUMNS), tenths, seed
    )
    actual_df = stratified_holdout(
        create_small_table(spark, rows, RATING_SCHEMA).repartition(3), tenths / 10, seed
    )
    assert_rows(
        actual_df.drop("stratum"),
        [(*row, flag) for row, flag in zip(rows, expected_flags)],
    )


@settings(deadline=None, database=None)
@given(st.lists(st.sampled_from(RATING_SCALE), min_size=1, max_size=40))
def test_breaks_match_interpolated_quartiles(ratings):
    assert compute_quartile_breaks(Counter(ratings)) == list(
        np.unique(np.quantile(ratings, [0, 0.25, 0.5, 0.75, 1]))
    )


def test_holdout_samples_ten_percent_of_each_stratum(spark):
    ratings_df = create_small_table(
        spark,
        [(user_id, 1, rating, 5) for rating in RATING_SCALE for user_id in range(10)],
        RATING_SCHEMA,
    )
    counts_df = stratified_holdout(ratings_df).groupBy("stratum", "held").count()
    expected = [
        (stratum, is_holdout, n * (1 if is_holdout else 9))
        for stratum, n in enumerate([3, 2, 3, 2], 1)
        for is_holdout in (True, False)
    ]
    assert_rows(counts_df, expected)


@pytest.mark.parametrize(
    ("n", "tenths", "seed"), [(1, 1, 1), (5_000, 1, 1), (500, 7, 2), (50, 10, 1)]
)
def test_holdout_selects_rows_with_smallest_hashes(spark, n, tenths, seed):
    assert_sample_matches_sorted_reference(spark, make_random_ratings(n), tenths, seed)


def test_holdout_matches_reference_with_multi_step_cutoff_search(spark, monkeypatch):
    monkeypatch.setattr(holdout, "_BUCKETS_PER_STEP", 16)
    assert_sample_matches_sorted_reference(spark, make_random_ratings(5_000))


@pytest.mark.parametrize("user", range(4))
def test_holdout_splits_heavily_duplicated_rows_exactly(spark, monkeypatch, user):
    monkeypatch.setattr(holdout, "_COPIES_PER_TASK", 700)
    assert_sample_matches_sorted_reference(
        spark, make_random_ratings(3_000) + [(user, 1, 4.0, 1)] * 2_000, tenths=3
    )


def test_holdout_breaks_ties_between_duplicates_by_tie_order(spark):
    rows = [(1, 1, 4.0, 1, "z", "a")] * 2 + [(1, 1, 4.0, 1, "y", "b")] * 28
    ratings_df = create_small_table(
        spark, rows, f"{RATING_SCHEMA}, title string, genres string"
    )
    holdout_df = stratified_holdout(ratings_df, tie_order=["genres"]).where("held")
    assert_rows(holdout_df.select("genres"), [("a",), ("a",), ("b",)])


def test_repair_split_checks_cold_start_against_original_train_set(spark, either_join):
    train_df = create_small_table(spark, [(1, 10), (2, 20), (None, 20)], PAIR_SCHEMA)
    holdout_df = create_small_table(
        spark, [(1, 20), (None, 10), (9, 10), (9, 99), (1, 99), (1, None)], PAIR_SCHEMA
    )
    repaired_df = repair_split(union_splits(train_df, holdout_df))
    assert_rows(
        repaired_df.where("side = 'validation'").select(*USER_MOVIE_KEY),
        [(1, 20), (None, 10)],
    )
    assert_rows(
        repaired_df.where("moved").select(*USER_MOVIE_KEY),
        [(9, 10), (9, 99), (1, 99), (1, None)],
    )


@pytest.mark.parametrize(
    ("validation", "fault"),
    [
        ([(1, 10, 3.0, 2)], "n_rows"),
        ([(1, 10, 3.0, 2), (1, 10, 3.0, 2)], "checksum"),
        ([(1, 10, 3.0, 2), (2, 10, 5.0, 3)], "unseen_user_id"),
    ],
)
def test_validate_split_rejects_invalid_split(spark, validation, fault):
    rows = [(1, 10, 4.0, 1), (1, 10, 3.0, 2), (2, 10, 5.0, 3)]
    ratings_df, observation = observe_valid_checksums(
        create_small_table(spark, rows, RATING_SCHEMA)
    )
    ratings_df.collect()
    with pytest.raises(SplitValidationError, match=fault):
        validate_split(
            observation.get,
            *(
                create_small_table(spark, split_rows, RATING_SCHEMA)
                for split_rows in (rows[:1], validation)
            ),
        )


def peeled(edges: set[tuple[int, int]], min_degree: int) -> list[tuple]:
    while True:
        user_degrees, movie_degrees = (
            Counter(edge[side] for edge in edges) for side in (0, 1)
        )
        remaining_edges = {
            (user, movie)
            for user, movie in edges
            if min(user_degrees[user], movie_degrees[movie]) >= min_degree
        }
        if remaining_edges == edges:
            return [("user", *item) for item in user_degrees.items()] + [
                ("movie", *item) for item in movie_degrees.items()
            ]
        edges = remaining_edges


def test_k_core_iteratively_prunes_chain(spark, either_join):
    biclique_edges = [(user, movie) for user in range(2) for movie in range(2)]
    chain_edges = [(user, user + offset) for user in range(1, 4) for offset in (0, 1)]
    ratings_df = create_small_table(
        spark, biclique_edges + chain_edges + chain_edges, PAIR_SCHEMA
    )
    k_core = compute_k_core(ratings_df, min_links=2)
    assert_rows(k_core.members(), peeled(set(biclique_edges + chain_edges), 2))
    assert_rows(k_core.restrict(ratings_df), [*biclique_edges, (1, 1), (1, 1)])


def test_k_core_matches_reference_on_sample_ratings(spark, small_folder):
    edges = set(
        brute_force.read_ratings_with_genres(small_folder)[USER_MOVIE_KEY].itertuples(
            index=False, name=None
        )
    )
    assert_rows(splitting.dense_rating_core(spark, small_folder), peeled(edges, 20))
