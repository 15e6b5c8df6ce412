"""Check queries against hand-computed results, and hyperparameter searches against one reference fit per config."""

from __future__ import annotations

import math
from itertools import combinations, product

import numpy as np
import pandas as pd
import pytest

from halfstar.models.settings import PENALTY_GRID, WEIGHT_SETS, BlendWeights
from halfstar.queries import (
    diagnostics,
    exploration,
    maintenance,
    predicting,
    quality,
    selection,
)
from tests import brute_force
from tests.compare import assert_rows
from tests.made_up import NEW_YEAR, NEW_YEAR_TS, write_tables

LAST_YEAR_TS = NEW_YEAR_TS - 1

# The first five ratings are valid.
DIRTY_TABLES = {
    "ratings": [
        (1, 10, 4.0, LAST_YEAR_TS),
        (1, 10, 4.0, LAST_YEAR_TS),
        (1, 20, 2.5, NEW_YEAR_TS),
        (2, 10, 5.0, NEW_YEAR_TS),
        (2, 99, 1.0, 0),
        (2, 10, 3.7, 5),
        (None, 20, math.nan, None),
    ],
    "movies": [(10, "Twin", "A|B"), (20, "Twin", "A|B"), (30, " ", None)],
    "probe_ratings": [
        (1, 10, 1.0, 7),
        (3, 10, 1.0, 7),
        (1, 30, 3.0, 7),
        (1, 20, 99.0, 7),
    ],
    "movie_changes": [(1, 20, "Twin", "C", False, NEW_YEAR)],
}
EXPECTED_DIRTY_RESULTS = {
    quality.audit_ratings: [
        ("missing_id", 1),
        ("missing_rating", 1),
        ("off_scale", 1),
        ("bad_time", 2),
        ("unlisted_movie", 1),
        ("repeated_row", 1),
        ("repeated_pair", 2),
    ],
    quality.audit_catalog: [
        (99, "unlisted", 1),
        (10, "shared_title", 4),
        (20, "shared_title", 2),
        *((30, finding, 0) for finding in ("unrated", "no_title", "no_genres")),
    ],
    quality.compare_train_and_probe: [
        (1.0, 1, 2, 0.2, 2 / 3, 1),
        (2.5, 1, 0, 0.2, 0.0, 0),
        (3.0, 0, 1, 0.0, 1 / 3, 0),
        (4.0, 2, 0, 0.4, 0.0, 0),
        (5.0, 1, 0, 0.2, 0.0, 0),
    ],
    exploration.activity_histogram: [
        ("user", 2, 2, 5, 1.0),
        ("movie", 1, 2, 2, 0.4),
        ("movie", 2, 1, 3, 0.6),
    ],
    exploration.yearly_rating_trend: [
        (2024, 2, 1, 1, 4.0, 0.0),
        (2025, 2, 2, 2, 3.75, 0.5),
        (None, 1, 1, 1, 1.0, 0.0),
    ],
    exploration.genre_label_stats: [(label, 4, 2, 2, 3.875) for label in "AB"],
    exploration.best_movies_per_genres: [
        (10, "Twin", "A|B", 3, 3.875 + 1.375 / 9.5, 1),
        (20, "Twin", "A|B", 1, 3.875 - 1.375 / 7.5, 2),
        (99, None, None, 1, 1.0, 1),
    ],
    maintenance.regroup_genres_means: [
        ("A|B", 3, 13 / 3, -1),
        ("C", 1, 2.5, 1),
        (None, 1, 1.0, 0),
    ],
}

# One user gave ratings of 4 and 2 to two movies with the same genres string, so the user and genres means are both 3.
BASELINES = (0.33 * (3 + 4 + 3), 0.33 * (3 + 2 + 3))
MOVIE_BIASES = ((4 - BASELINES[0]) / 7.5, (2 - BASELINES[1]) / 7.5)
RESIDUAL_AFTER_MOVIE_BIASES = 6 - sum(BASELINES) - sum(MOVIE_BIASES)
USER_BIAS = RESIDUAL_AFTER_MOVIE_BIASES / 8.5
GENRES_BIAS = (RESIDUAL_AFTER_MOVIE_BIASES - 2 * USER_BIAS) / 8.5
HIGH, LOW = (
    baseline + bias + USER_BIAS + GENRES_BIAS
    for baseline, bias in zip(BASELINES, MOVIE_BIASES)
)
EXPECTED_RMSE = brute_force.rms([5 - HIGH, 2 - LOW])
TWO_RATINGS_TABLES = {
    "ratings": [(1, 10, 4.0, 1), (1, 20, 2.0, 1)],
    "movies": [(10, "", "A"), (20, "", "A"), (30, "", "A")],
    "probe_ratings": [(1, 10, 5.0, 2), (1, 20, 2.0, 2), (2, 10, 1.0, 2)],
    "score_requests": [(0, 1, 10), (1, 2, 10), (2, 1, 30), (3, None, None)],
}
EXPECTED_TWO_RATINGS_RESULTS = {
    predicting.predict_with_fallback: [
        (0, True, True, HIGH),
        (1, False, True, HIGH - USER_BIAS),
        (2, True, False, 0.99 * 3 + USER_BIAS + GENRES_BIAS),
        (3, False, False, 0.99 * 3),
    ],
    diagnostics.error_by_genres: [("A", 2, (7 - HIGH - LOW) / 2, EXPECTED_RMSE)],
    diagnostics.error_by_support: [
        (1, 1, 2, EXPECTED_RMSE, brute_force.rms([5 - 3.3, 2 - 2.64]))
    ],
    diagnostics.prediction_calibration: [
        (3.0, 1, HIGH, 5.0, 5 - HIGH),
        (2.5, 1, LOW, 2.0, LOW - 2),
    ],
    # With a global mean of 3, the movie biases are +/- 1 / (1 + lam), so the user and genres biases are zero.
    diagnostics.stepwise_model_rmse: [
        (lam, n, brute_force.rms([2 - bool(n) / (1 + lam), bool(n) / (1 + lam) - 1]))
        for lam, n in product((0.0, 6.5), range(4))
    ],
}


@pytest.fixture(scope="module")
def train(awkward_folder) -> pd.DataFrame:
    return brute_force.read_ratings_with_genres(awkward_folder)


@pytest.fixture(scope="module")
def probe(awkward_folder) -> pd.DataFrame:
    return brute_force.read_ratings_with_genres(awkward_folder, "probe_ratings")


def compute_fold_errors(
    train: pd.DataFrame, fold: int, model: int, lam: float
) -> np.ndarray:
    in_fold = (train.user_id % 5 + train.movie_id % 5) % 5 == fold
    return brute_force.errors(
        train[~in_fold], train[in_fold], WEIGHT_SETS[model], [lam] * 3
    )


@pytest.mark.parametrize("query", EXPECTED_DIRTY_RESULTS)
def test_query_on_dirty_ratings(spark, tmp_path, query):
    assert_rows(
        query(spark, write_tables(tmp_path, **DIRTY_TABLES)),
        EXPECTED_DIRTY_RESULTS[query],
    )


@pytest.mark.parametrize("query", EXPECTED_TWO_RATINGS_RESULTS)
def test_query_with_model_trained_on_two_ratings(spark, tmp_path, query):
    assert_rows(
        query(spark, write_tables(tmp_path, **TWO_RATINGS_TABLES)),
        EXPECTED_TWO_RATINGS_RESULTS[query],
    )


def test_backtest_trains_on_prior_years(spark, tmp_path):
    ratings = TWO_RATINGS_TABLES["ratings"] + [
        (*row[:3], NEW_YEAR_TS) for row in TWO_RATINGS_TABLES["probe_ratings"]
    ]
    backtest = selection.backtest_by_year(
        spark, write_tables(tmp_path, ratings=ratings)
    )
    assert_rows(backtest, [(1970, 0, 0, None), (2025, 2, 2, EXPECTED_RMSE)])


def test_paired_differences(spark, awkward_folder, train, probe):
    penalties = {1: 6.5, 2: 6.75, 3: 6.75, 4: 6.25}
    squared_errors = {
        m: brute_force.errors(train, probe, WEIGHT_SETS[m], [lam] * 3) ** 2
        for m, lam in penalties.items()
    }
    diffs = {
        pair: pd.Series(squared_errors[pair[0]] - squared_errors[pair[1]])
        for pair in combinations(squared_errors, 2)
    }
    expected = [
        (*pair, len(diff), diff.mean(), diff.sem()) for pair, diff in diffs.items()
    ]
    assert_rows(diagnostics.paired_model_difference(spark, awkward_folder), expected)


def test_weight_grid_rmse_matches_brute_force(spark, awkward_folder, train, probe):
    rows = sorted(selection.weight_grid_rmse(spark, awkward_folder).collect())
    assert len({row[:3] for row in rows if sum(row[:3]) == 100}) == len(rows) == 231
    for *percents, rmse in rows[::23]:
        errors = brute_force.errors(
            train, probe, BlendWeights(*(percent / 100 for percent in percents))
        )
        assert rmse == pytest.approx(brute_force.rms(errors), rel=1e-9)


def test_cross_validation_pools_errors_across_folds(
    spark, awkward_folder, train, as_if_large
):
    rows = sorted(selection.cross_validate_lambda(spark, awkward_folder).collect())
    assert [row.lam for row in rows if row.is_best] == [
        min(rows, key=lambda row: row.rmse).lam
    ]
    for row in rows[::10]:
        errors = np.concatenate(
            [compute_fold_errors(train, fold, 1, row.lam) for fold in range(5)]
        )
        assert (row.n_tested, row.rmse) == (
            len(errors),
            pytest.approx(brute_force.rms(errors), abs=1e-12, rel=0),
        )


def test_models_are_tuned_and_ranked_within_a_fold(spark, awkward_folder, train):
    best = {
        m: min(
            (brute_force.rms(compute_fold_errors(train, 3, m, lam)), lam)
            for lam in PENALTY_GRID
        )
        for m in WEIGHT_SETS
    }
    expected = [
        (3, m, best[m][1], best[m][0], rank)
        for rank, m in enumerate(sorted(best, key=best.get), 1)
    ]
    assert_rows(
        selection.compare_models_by_fold(spark, awkward_folder).where("fold = 3"),
        expected,
    )


def test_config_is_tuned_on_validation_set_and_evaluated_on_test_set(
    spark, awkward_folder, train, probe
):
    def compute_rmse(test: pd.DataFrame, model: int, lam: float) -> float:
        return brute_force.rms(
            brute_force.errors(train, test, WEIGHT_SETS[model], [lam] * 3)
        )

    live_ratings = (
        brute_force.read_ratings_with_genres(awkward_folder, "rating_feed")
        .drop_duplicates("event_id")
        .query("not withdrawn")
    )
    validation_rmse, *best_config = min(
        (compute_rmse(probe, *config), *config)
        for config in product(WEIGHT_SETS, PENALTY_GRID)
    )
    assert_rows(
        selection.tune_then_test(spark, awkward_folder),
        [(*best_config, validation_rmse, compute_rmse(live_ratings, *best_config))],
    )
