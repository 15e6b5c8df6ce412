"""Grid search over weights and penalties, computing all hold-out errors in three passes over the ratings.

The first two passes compute the movie statistics, which do not depend on the hyperparameters.
The third shuffles the narrow training and test rows by user and joins those statistics only
after the shuffle. Each task then fits its users' biases for every setting and sums the
residuals per genres string. This avoids storing or shuffling a users-by-settings table,
which would be far larger than the ratings.

The genres bias is fitted last and is constant within its group, so the squared error
can be derived from those sums: ``sum((x - b)^2) = sum(x^2) - 2 b sum(x) + n b^2``.

Hot users, who have too many ratings for one task, are salted across many tasks. The few sums
that determine their biases are pre-aggregated and replicated to each salt bucket.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from contextlib import nullcontext
from dataclasses import dataclass
from functools import partial
from itertools import islice, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from halfstar.functions.ratings import USER_MOVIE_KEY
from halfstar.functions.stats import regularized_mean, sql_double
from halfstar.models.settings import PENALTY_GRID, BlendWeights, validate_penalty
from halfstar.models.trials import (
    STATISTIC_COLUMNS,
    Trial,
    get_statistics_join_keys,
    compute_trial_statistics,
    compute_trial_user_means,
    filter_trial_rows,
)
from halfstar.operators.batches import (
    KeyedVectors,
    factorize_keys,
    compute_partial_sums,
    build_sums_schema,
    to_matrix,
    merge_partial_sums,
    rebatch_by_group,
)
from halfstar.operators.entities import aggregate
from halfstar.operators.joins import (
    fits_broadcast,
    kept_in_blocks,
    lookup_join_by_block,
)
from halfstar.operators.skew import HotKeys
from halfstar.session import estimate_task_count
from halfstar.sources.scratch import materialize, release

SETTING = ["model", "lam_movie", "lam_user", "lam_genres"]

_USER = ["user_id", "trial"]
_PIECE = ["user_id", "_salt"]
_GENRES = ["genres_id", "trial"]
_ERRORS_SCHEMA = "part int, n_tested bigint, model int, lam_movie double, lam_user double, lam_genres double, squared_error double"
# Role codes for a row within a trial. Test parts are numbered from 1.
_UNUSED, _TRAIN = -1, 0
_ROWS_PER_STEP = 40_000
# A block holds twice the usual rows per task, or fewer if each movie has more statistics values than this.
_NUMBERS_PER_MOVIE = 24
# Digits beyond this depend on summation order and would break ties between mathematically equivalent settings.
_TRUSTED_DECIMALS = 14

ColumnArrays = dict[str, np.ndarray]
BatchIterator = Iterator[pa.RecordBatch]
UserSums = Mapping[tuple[int, int], np.ndarray]


@dataclass(frozen=True)
class ParamGrid:
    """Hyperparameter grid: each weight set crossed with each penalty or, if ``separate``, each triple of penalties."""

    weight_sets: Mapping[int, BlendWeights]
    penalties: Sequence[float] = PENALTY_GRID
    separate: bool = False

    def __post_init__(self) -> None:
        distinct_penalties = {validate_penalty(penalty) for penalty in self.penalties}
        if (
            not self.weight_sets
            or not distinct_penalties
            or len(distinct_penalties) < len(self.penalties)
        ):
            raise ValueError(
                "a grid needs at least one weight set and one penalty, and no penalty twice"
            )

    def later_penalties(self, lam_movie: float) -> Sequence[float]:
        """Return the candidate user and genres penalties for a given movie penalty."""
        return self.penalties if self.separate else [lam_movie]

    def user_fits(self) -> list[tuple[int, float, float]]:
        """Return the (model, movie penalty, user penalty) of each distinct user bias fit."""
        return [
            (model, m, u)
            for model in self.weight_sets
            for m in self.penalties
            for u in self.later_penalties(m)
        ]

    def statistics(self) -> Sequence[str]:
        """Return the statistics needed per movie and trial. A single setting reduces ``STATISTIC_COLUMNS`` to one offset."""
        return (
            ("trial", "offset")
            if len(self.weight_sets) == len(self.penalties) == 1
            else STATISTIC_COLUMNS
        )


def evaluate_grid(
    ratings: DataFrame,
    movies: DataFrame | None,
    trials: Sequence[Trial],
    grid: ParamGrid,
    per_part: bool = False,
) -> DataFrame:
    """Compute ``n_tested`` and ``rmse`` for each grid setting, omitting results with no tested rows.

    ``ratings`` must have a ``part`` column. A trial only tests rows whose user and movie appear in its training data.
    Errors are pooled across trials unless ``per_part`` is set. If the ``movies`` catalog is ``None``,
    ``ratings`` must also have a ``genres`` column.
    """
    spark = ratings.sparkSession
    rows = filter_trial_rows(ratings, trials).select(
        "part", *USER_MOVIE_KEY, "rating", *(["genres"] if movies is None else [])
    )
    user_means = compute_trial_user_means(rows, trials)
    hot = HotKeys(rows, "user_id", counts=user_means)
    width_factor = max(len(trials) * len(grid.statistics()) / _NUMBERS_PER_MOVIE, 1)
    n_blocks = estimate_task_count(spark, hot.n_rows() * width_factor / 2)
    # Materialize the salts when there are hot keys, because several branches of the plan must see the same values.
    entries = salted = materialize(hot.salt(rows)) if hot else hot.salt(rows)
    with_blocks = salted.withColumn("_block", hot.block(n_blocks))
    # If the user join needs a shuffle, reuse its block partitioning for the movie join.
    kept = not hot and not fits_broadcast(user_means)
    with (
        kept_in_blocks(with_blocks, n_blocks, ["user_id"])
        if kept
        else nullcontext(with_blocks)
    ) as with_blocks:
        statistics = compute_trial_statistics(
            with_blocks, user_means, movies, trials, n_blocks, kept
        )
        release(user_means)
        if "offset" in grid.statistics():
            statistics = _compute_movie_offsets(
                statistics, *grid.weight_sets.values(), *grid.penalties
            )
        if hot:
            hot_sums = (
                _by_user(hot.only_hot(salted), statistics, hot, n_blocks)
                .mapInArrow(
                    partial(_compute_partial_user_sums, trials, grid),
                    build_sums_schema(_USER),
                )
                .repartition(*_USER)
                .sortWithinPartitions(*_USER)
                .mapInArrow(
                    lambda batches: compute_partial_sums(
                        merge_partial_sums(batches, _USER), _USER
                    ),
                    build_sums_schema(_USER),
                )
            )
            entries = salted.unionByName(
                hot.replicate(materialize(hot_sums)), allowMissingColumns=True
            )
        errors = (
            _by_user(with_blocks if kept else entries, statistics, hot, n_blocks, kept)
            .mapInArrow(partial(_fit_users, trials, grid), build_sums_schema(_GENRES))
            .repartition(*_GENRES)
            .sortWithinPartitions(*_GENRES)
            .mapInArrow(partial(_fit_genres, trials, grid), _ERRORS_SCHEMA)
        )
        rmse_sql = f"round(sqrt(try_divide(greatest(sum(squared_error), 0), sum(n_tested))), {_TRUSTED_DECIMALS})"
        metrics = aggregate(
            errors,
            ["part", *SETTING] if per_part else SETTING,
            n_tested="sum(n_tested)",
            rmse=rmse_sql,
        )
        result = metrics.filter("n_tested > 0")
        if hot or kept:
            result = materialize(result)
            release(salted)
    return result


def _compute_movie_offsets(
    statistics: DataFrame, weights: BlendWeights, penalty: float
) -> DataFrame:
    """Reduce each trial's statistics to an ``offset``: the movie term of the baseline plus the movie bias."""
    trial, genres_mean, movie_genres_mean, n_movie, rating_sum, rater_mean = (
        f"statistics[i + {position}]" for position in range(len(STATISTIC_COLUMNS))
    )
    movie_mean = f"({rating_sum} / {n_movie})"
    w_genres, w_movie, w_user = map(
        sql_double, (weights.genres, weights.movie, weights.user)
    )
    baseline = f"{w_genres} * {movie_genres_mean} + {w_movie} * {movie_mean} + {w_user} * {rater_mean}"
    bias = regularized_mean(
        f"{n_movie} * ({movie_mean} - ({baseline}))", n_movie, penalty
    )
    offset = f"{w_genres} * {genres_mean} + {w_movie} * {movie_mean} + {bias}"
    start_indices = f"sequence(0, size(statistics) - 1, {len(STATISTIC_COLUMNS)})"
    offsets_sql = f"flatten(transform({start_indices}, i -> array({trial}, {offset})))"
    return statistics.selectExpr(
        "* EXCEPT (statistics)", f"{offsets_sql} AS statistics"
    )


def _by_user(
    entries: DataFrame,
    statistics: DataFrame,
    hot: HotKeys,
    n_blocks: int,
    kept: bool = False,
) -> DataFrame:
    """Partition and sort rows by user, or by user and salt for hot users, and join the movie statistics."""
    with_blocks = entries if kept else entries.withColumn("_block", hot.block(n_blocks))
    join_keys = get_statistics_join_keys(statistics)
    sort_keys = _PIECE if hot else ["user_id"]
    return lookup_join_by_block(
        with_blocks, statistics, join_keys, n_blocks, sort_keys, kept
    ).drop("_block", *join_keys)


def _expand_rows_by_trial(
    trials: Sequence[Trial], grid: ParamGrid, rows: pa.Table | pa.RecordBatch
) -> ColumnArrays:
    """Explode each row into one entry per trial that uses it, with the row's ``role`` in that trial."""
    roles = np.full(
        (len(trials), max(max(trial.parts) for trial in trials) + 1), _UNUSED
    )
    for trial_index, trial in enumerate(trials):
        roles[trial_index, trial.parts] = [_TRAIN] * len(trial.train) + list(
            range(1, len(trial.tests) + 1)
        )

    rows = (
        rows.filter(rows["statistics"].is_valid())
        if rows["statistics"].null_count
        else rows
    )
    stat_names = grid.statistics()
    statistics = (
        pc.list_flatten(rows["statistics"]).to_numpy().reshape(-1, len(stat_names))
    )
    row_indices = np.repeat(
        np.arange(rows.num_rows),
        pc.list_value_length(rows["statistics"]).to_numpy() // len(stat_names),
    )
    trial = statistics[:, 0].astype(np.int64)
    role = roles[trial, rows["part"].to_numpy()[row_indices]]
    is_used = role != _UNUSED
    row_columns = {
        name: rows[name].to_numpy()[row_indices[is_used]]
        for name in ("user_id", "genres_id", "rating")
    }
    return (
        row_columns
        | dict(zip(stat_names, statistics[is_used].T.copy()))
        | {"trial": trial[is_used], "role": role[is_used]}
    )


def _iter_user_terms(grid: ParamGrid, rows: ColumnArrays) -> Iterator[np.ndarray]:
    """Yield the terms to sum over each user's training rows.

    These are 1 (for the count), the rating and then, for each weight set and movie penalty, the rating
    minus the user-independent terms: the movie term of the baseline and the movie bias.
    """
    rating = rows["rating"]
    yield from (np.ones(len(rating)), rating)
    if "offset" in rows:
        yield rating - rows["offset"]
        return
    n_movie = rows["n_movie"]
    movie_mean = rows["rating_sum"] / rows["n_movie"]
    for w in grid.weight_sets.values():
        residual = rating - w.genres * rows["genres_mean"] - w.movie * movie_mean
        movie_baseline = (
            w.genres * rows["movie_genres_mean"]
            + w.movie * movie_mean
            + w.user * rows["rater_mean"]
        )
        movie_residual_sum = n_movie * (movie_mean - movie_baseline)
        for lam_movie in grid.penalties:
            yield residual - movie_residual_sum / (n_movie + lam_movie)


def _compute_partial_user_sums(
    trials: Sequence[Trial], grid: ParamGrid, batches: BatchIterator
) -> BatchIterator:
    """Aggregate a partition's rows into partial sums of the user terms. The rows need not be sorted."""

    def iter_sums() -> KeyedVectors:
        for rows in (_expand_rows_by_trial(trials, grid, batch) for batch in batches):
            user_codes, keys = factorize_keys(*(rows[name] for name in _USER))
            is_train = rows["role"] == _TRAIN
            totals = np.column_stack(
                [
                    np.bincount(user_codes, is_train * term)
                    for term in _iter_user_terms(grid, rows)
                ]
            )
            yield from zip(map(tuple, keys.tolist()), totals)

    return compute_partial_sums(iter_sums(), _USER)


def _compute_user_totals(
    grid: ParamGrid, hot_sums: UserSums, rows: ColumnArrays
) -> tuple[np.ndarray, Iterator[tuple[np.ndarray, np.ndarray]]]:
    """Return each row's factorized user code and an iterator of (user term, per-user totals) pairs."""
    user_codes, keys = factorize_keys(*(rows[name] for name in _USER))
    hot_indices = np.flatnonzero(
        np.isin(keys[:, 0], np.array([user_id for user_id, _ in hot_sums], np.int64))
    )
    is_train = (rows["role"] == _TRAIN).astype(float)

    def iter_terms_with_totals() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for term_index, term in enumerate(_iter_user_terms(grid, rows)):
            totals = np.bincount(user_codes, is_train * term)
            totals[hot_indices] = [
                hot_sums[tuple(key)][term_index] for key in keys[hot_indices].tolist()
            ]
            yield term, totals

    return user_codes, iter_terms_with_totals()


def _compute_residuals(
    grid: ParamGrid, hot_sums: UserSums, rows: ColumnArrays
) -> tuple[np.ndarray, Iterator[np.ndarray]]:
    """Return a mask of rows whose user was seen in training, and each user fit's residuals before the genres bias."""
    user_codes, terms = _compute_user_totals(grid, hot_sums, rows)
    (_, n_train), (_, rating_sum) = next(terms), next(terms)
    n_user = np.maximum(n_train, 1)

    def iter_residuals() -> Iterator[np.ndarray]:
        for (w, lam_movie), (term, totals) in zip(
            product(grid.weight_sets.values(), grid.penalties), terms
        ):
            weighted_mean = w.user * rating_sum / n_user
            residual_sum = totals - w.user * rating_sum
            for lam_user in grid.later_penalties(lam_movie):
                yield term - (weighted_mean + residual_sum / (n_user + lam_user)).take(
                    user_codes
                )

    return n_train[user_codes] > 0, iter_residuals()


def _sum_residuals_per_fit(
    grid: ParamGrid,
    hot_sums: UserSums,
    n_tests: int,
    rows: ColumnArrays,
    group: np.ndarray,
) -> np.ndarray:
    """Build the :func:`_compute_genres_sums` matrix for each ``group``, with one pass over the rows per user fit."""
    is_known, residuals = _compute_residuals(grid, hot_sums, rows)
    role = rows["role"]
    n_groups = group.max(initial=-1) + 1
    train_group = np.where(role == _TRAIN, group, n_groups)
    test_indices = [
        np.flatnonzero(is_known & (role == test_role))
        for test_role in range(1, n_tests + 1)
    ]
    test_groups = [group[indices] for indices in test_indices]

    def sum_by_group(x: np.ndarray) -> list[np.ndarray]:
        columns = [np.bincount(train_group, x, n_groups + 1)[:n_groups]]
        for indices, test_group in zip(test_indices, test_groups):
            values = x.take(indices)
            columns += [
                np.bincount(test_group, values, n_groups),
                np.bincount(test_group, values * values, n_groups),
            ]
        return columns

    return np.array(
        [sum_by_group(np.ones(len(role))), *map(sum_by_group, residuals)], float
    ).T.copy()


def _sum_crossed_fits(
    grid: ParamGrid,
    hot_sums: UserSums,
    n_tests: int,
    rows: ColumnArrays,
    group: np.ndarray,
) -> np.ndarray:
    """Build the :func:`_compute_genres_sums` matrices for every pair of movie penalty ``m`` and user penalty ``u``.

    A residual is ``base[m] - user_sum[m] * shrinkage[u]``, so its sums for all ``m`` and ``u`` are matrix products.
    """
    user_codes, terms = _compute_user_totals(grid, hot_sums, rows)
    (_, n_train), (_, rating_sum) = next(terms), next(terms)
    n_user = np.maximum(n_train, 1)
    n_fits = len(grid.penalties) ** 2
    shrinkage_factors = 1 / np.add.outer(n_user, grid.penalties)
    totals = np.zeros(
        (group.max(initial=-1) + 1, 1 + 2 * n_tests, 1 + len(grid.weight_sets) * n_fits)
    )
    known_indices = np.flatnonzero(n_train[user_codes] > 0)
    group_role_keys = group[known_indices] * (n_tests + 1) + rows["role"][known_indices]
    order = np.argsort(group_role_keys, kind="stable")
    runs = np.split(
        known_indices[order],
        np.flatnonzero(np.diff(group_role_keys[order], prepend=-1)),
    )[1:]
    for model_index, w in enumerate(grid.weight_sets.values()):
        term_values, term_totals = map(
            np.array, zip(*islice(terms, len(grid.penalties)))
        )
        base_residuals = (
            term_values - (w.user * rating_sum / n_user)[user_codes]
        ).T.copy()
        user_residual_sums = (term_totals - w.user * rating_sum).T.copy()
        fit_columns = slice(1 + model_index * n_fits, 1 + (model_index + 1) * n_fits)
        for run in runs:
            base = base_residuals[run]
            user_sum = user_residual_sums[user_codes[run]]
            shrinkage = shrinkage_factors[user_codes[run]]
            group_totals = totals[group[run[0]]]
            role = rows["role"][run[0]]
            sum_row = max(2 * role - 1, 0)
            group_totals[sum_row, 0], group_totals[sum_row, fit_columns] = (
                len(run),
                (base.sum(axis=0)[:, None] - user_sum.T @ shrinkage).ravel(),
            )
            if role != _TRAIN:
                sum_squares = (
                    (base**2).sum(axis=0)[:, None]
                    - 2 * (base * user_sum).T @ shrinkage
                    + (user_sum**2).T @ shrinkage**2
                )
                group_totals[sum_row + 1, fit_columns] = sum_squares.ravel()
    return totals


def _compute_genres_sums(
    grid: ParamGrid, hot_sums: UserSums, n_tests: int, rows: ColumnArrays
) -> KeyedVectors:
    """Yield a flattened matrix of sums for each genres group and trial.

    The first column holds counts and each other column sums one user fit's residuals. The rows are the
    training sum and then, for each test part, the sum and the sum of squares. Only the total of the squares
    across groups is needed, so it is stored under one group and the zeros in the others compress well.
    """
    group, keys = factorize_keys(*(rows[name] for name in _GENRES))
    totals = (_sum_crossed_fits if grid.separate else _sum_residuals_per_fit)(
        grid, hot_sums, n_tests, rows, group
    )
    is_square = np.append(False, np.tile([False, True], n_tests))[:, None]
    for trial in np.unique(keys[:, 1]).tolist():
        yield (0, trial), (totals[keys[:, 1] == trial].sum(axis=0) * is_square).ravel()
    totals[:, 2::2] = 0
    yield from zip(map(tuple, keys.tolist()), map(np.ravel, totals))


def _extract_hot_user_sums(entries: pa.Table) -> UserSums:
    """Extract the pre-aggregated sums of any hot users in ``entries``."""
    if "sums" not in entries.column_names:
        return {}
    hot_rows = entries.select([*_USER, "sums"]).drop_null()
    return dict(
        zip(
            zip(*(hot_rows[key].to_pylist() for key in _USER)),
            to_matrix(hot_rows["sums"].combine_chunks()),
        )
    )


def _fit_users(
    trials: Sequence[Trial], grid: ParamGrid, batches: BatchIterator
) -> BatchIterator:
    """Fit the user biases of a partition sorted by user, and return partial residual sums per genres group."""
    n_tests = max(len(trial.tests) for trial in trials)
    chunks = (
        (_extract_hot_user_sums(rows), _expand_rows_by_trial(trials, grid, rows))
        for rows in rebatch_by_group(batches, _PIECE, _ROWS_PER_STEP)
    )
    sums = (
        entry
        for hot_sums, rows in chunks
        for entry in _compute_genres_sums(grid, hot_sums, n_tests, rows)
    )
    return compute_partial_sums(sums, _GENRES)


def _fit_genres(
    trials: Sequence[Trial], grid: ParamGrid, batches: BatchIterator
) -> BatchIterator:
    """Fit the genres biases of a partition, and yield partial squared errors per test part and setting."""
    fits = grid.user_fits()
    lam_genres = np.array(
        [grid.later_penalties(lam_movie) for _, lam_movie, _ in fits], float
    )
    n_tested, squared_error = Counter(), Counter()
    for (_, trial), sums in merge_partial_sums(batches, _GENRES):
        # Each is a column vector holding a count followed by one sum per user fit.
        train_sums, *test_stats = sums.reshape(-1, len(fits) + 1, 1)
        bias = train_sums[1:] / np.maximum(train_sums[0] + lam_genres, 1)
        for part, test_sums, sum_squares in zip(
            trials[trial].tests, test_stats[::2], test_stats[1::2]
        ):
            n_tested[part] += (n := int(test_sums[0, 0]))
            squared_error[part] += sum_squares[1:] + bias * (
                n * bias - 2 * test_sums[1:]
            )

    model, lam_movie, lam_user = np.repeat(
        np.array(fits, float), lam_genres.shape[1], axis=0
    ).T
    setting_columns = dict(
        zip(SETTING, [model.astype(np.int32), lam_movie, lam_user, lam_genres.ravel()])
    )
    for part, errors in squared_error.items():
        constant_columns = {
            "part": np.full(errors.size, part, np.int32),
            "n_tested": np.full(errors.size, n_tested[part]),
        }
        yield pa.record_batch(
            constant_columns | setting_columns | {"squared_error": errors.ravel()}
        )
