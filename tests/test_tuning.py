"""A hyperparameter sweep must give the same results as fitting each configuration separately."""

from __future__ import annotations

from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from halfstar.models import evaluation, sweep, tuning
from halfstar.models.settings import EQUAL_WEIGHTS, BlendWeights
from halfstar.models.sweep import ParamGrid
from halfstar.models.trials import Trial
from halfstar.operators import batches
from halfstar.queries import diagnostics, selection
from halfstar.queries.inputs import read_train_probe_and_movies
from halfstar.sources.tables import MOVIE_SCHEMA, create_small_table
from tests import brute_force, made_up
from tests.compare import assert_rows, assert_same_table, run_sql, session_settings


def read_train_and_probe(folder: str) -> tuple:
    return brute_force.read_ratings_with_genres(
        folder
    ), brute_force.read_ratings_with_genres(folder, "probe_ratings")


def test_sweep_with_small_batches_and_hot_users_matches_separate_fits(
    spark, awkward_folder, as_if_large, monkeypatch
):
    monkeypatch.setattr(sweep, "_ROWS_PER_STEP", 20)
    monkeypatch.setattr(batches, "MAX_HELD_NUMBERS", 200)
    weight_sets = {3: BlendWeights(0.1, 0.7, 0.4), 8: BlendWeights(-0.5, 0, 1)}
    penalties = [0, 2.5]
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        curves = tuning.compute_error_curves(
            *read_train_probe_and_movies(spark, awkward_folder), weight_sets, penalties
        )
    expected = []
    for (model, weights), lam in product(weight_sets.items(), penalties):
        errors = brute_force.errors(
            *read_train_and_probe(awkward_folder), weights, [lam] * 3
        )
        expected.append((model, lam, len(errors), brute_force.rms(errors)))
    assert_rows(curves, expected)


def test_hot_users_in_overlapping_trials(spark, awkward_folder, as_if_large):
    backtest = selection.backtest_by_year(spark, awkward_folder)
    assert_same_table(backtest, run_sql(selection.BACKTEST_BY_YEAR_SQL, awkward_folder))


def test_scores_movie_genres_pair_unseen_in_training(spark):
    train = [(1, 10, 5.0, "A"), (2, 10, 3.0, "C"), (2, 20, 2.0, "B"), (1, 30, 3.5, "B")]
    test = [(1, 10, 4.0, "B"), (1, 20, 1.0, "B"), (1, 20, 4.0, "never trained on")]
    tables = [
        create_small_table(spark, rows, f"{made_up.RATING_SCHEMA}, genres string")
        for rows in (train, test)
    ]
    errors = brute_force.errors(*(table.toPandas() for table in tables))
    curve = tuning.compute_error_curves(*tables, None, {1: EQUAL_WEIGHTS}, [6.5])
    assert_rows(curve, [(1, 6.5, 2, brute_force.rms(errors[:2]))])


def test_ties_resolve_to_lowest_penalty_and_model(spark):
    train, test = (
        create_small_table(spark, [(1, 1, rating)], made_up.RATING_SCHEMA)
        for rating in (4.0, 3.0)
    )
    curves = tuning.compute_error_curves(
        train, test, create_small_table(spark, [], MOVIE_SCHEMA)
    )
    # Weights that sum to 1 fit a single rating with zero residual, so the penalty has no effect.
    best = tuning.select_best_configs(curves.where("model > 1")).select(
        "model", "lam", "is_best"
    )
    assert_rows(best, [(2, 0.0, True), (3, 0.0, False), (4, 0.0, False)])


def test_separate_penalties_match_exhaustive_grid_search(spark, small_folder):
    penalties, (train, probe) = [0.0, 4.0, 10.0], read_train_and_probe(small_folder)

    def compute_rmse(lambdas):
        return brute_force.rms(brute_force.errors(train, probe, EQUAL_WEIGHTS, lambdas))

    best = min(product(penalties, repeat=3), key=compute_rmse)
    result = tuning.tune_separate_penalties(
        *read_train_probe_and_movies(spark, small_folder), penalties=penalties
    )
    assert_rows(result, [(*best, compute_rmse(best))])
    *lambdas, fine_grid_rmse = selection.tune_separate_lambdas(
        spark, small_folder
    ).first()
    assert fine_grid_rmse == pytest.approx(compute_rmse(lambdas), rel=1e-9)
    assert fine_grid_rmse <= compute_rmse(best) + 1e-12


def test_searched_weights_are_locally_optimal(spark, small_folder):
    *weights, rmse = selection.search_blend_weights(spark, small_folder).first()
    train, probe = read_train_and_probe(small_folder)
    assert min(weights) >= 0 and sum(weights) == pytest.approx(1)
    assert rmse == pytest.approx(
        brute_force.rms(brute_force.errors(train, probe, BlendWeights(*weights))),
        rel=1e-9,
    )
    for vertex in np.eye(3):
        perturbed = BlendWeights(*(0.99 * np.array(weights) + 0.01 * vertex))
        assert (
            brute_force.rms(brute_force.errors(train, probe, perturbed)) >= rmse - 1e-12
        )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 9), max_size=60), st.integers(1, 8), st.integers(1, 20))
def test_rebatching_never_splits_a_group(keys, batch_rows, min_rows):
    input_batches = pa.table({"k": pa.array(sorted(keys), pa.int64())}).to_batches(
        batch_rows
    )
    keys_per_batch = [
        batch["k"].to_pylist()
        for batch in batches.rebatch_by_group(input_batches, ["k"], min_rows)
    ]
    assert [key for batch_keys in keys_per_batch for key in batch_keys] == sorted(keys)
    assert sum(len(set(batch_keys)) for batch_keys in keys_per_batch) == len(set(keys))


def test_rebatching_splits_salted_group_into_bounded_batches():
    salted = pa.table({"k": [7] * 1_000, "salt": [i // 7 for i in range(1_000)]})
    output_batches = batches.rebatch_by_group(salted.to_batches(10), ["k", "salt"], 20)
    assert max(batch.num_rows for batch in output_batches) <= 30


def test_invalid_param_grids_and_trials_raise():
    for factory in (
        lambda: ParamGrid({}),
        lambda: ParamGrid({1: EQUAL_WEIGHTS}, [1, 1]),
        lambda: Trial([0], [0]),
    ):
        with pytest.raises(ValueError, match="needs"):
            factory()


def test_approx_error_quantiles_are_within_rank_tolerance(spark, medium_folder):
    errors = np.sort(np.abs(brute_force.errors(*read_train_and_probe(medium_folder))))
    quantiles = diagnostics.approx_error_quantiles(spark, medium_folder).collect()
    assert [row.probability for row in quantiles] == [0.25, 0.5, 0.75, 0.9, 0.99]
    for probability, value in quantiles:
        ranks = np.flatnonzero(np.abs(errors - value) < 1e-9) + 1
        assert np.abs(ranks - probability * len(errors)).min() <= len(errors) / 1000 + 1


def test_bootstrap_interval_matches_row_level_resampling(spark, awkward_folder):
    errors = brute_force.errors(*read_train_and_probe(awkward_folder))
    resampled_mse = (
        np.random.default_rng(5).choice(errors**2, (20_000, len(errors))).mean(axis=1)
    )
    low, high = np.sqrt(np.quantile(resampled_mse, [0.025, 0.975]))
    result = diagnostics.bootstrap_rmse_interval(spark, awkward_folder).first()
    assert (result.n_tested, result.rmse) == (
        len(errors),
        pytest.approx(brute_force.rms(errors), rel=1e-9),
    )
    assert [result.rmse_low, result.rmse_high] == pytest.approx(
        [low, high], abs=0.06 * (high - low)
    )


def test_bootstrap_interval_does_not_collapse_for_low_variance_errors(spark):
    errors = 0.5 + np.arange(50) * 1e-5
    resampled_mse = (
        np.random.default_rng(5).choice(errors**2, (20_000, 50)).mean(axis=1)
    )
    low, high = np.sqrt(np.quantile(resampled_mse, [0.025, 0.975]))
    result = evaluation.bootstrap_interval(
        create_small_table(spark, errors[:, None], "error double")
    ).first()
    assert [result.rmse_low, result.rmse_high] == pytest.approx(
        [low, high], abs=0.08 * (high - low), rel=0
    )
