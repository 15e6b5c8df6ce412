"""Run several train/test trials on one table without duplicating its rows.

Every rating belongs to a numbered ``part``, such as a train/holdout split, a fold or a year. A trial
specifies its training parts and its test parts. Trial-specific values are stored in one array
per user or movie, so the ratings are joined and shuffled only once for all trials.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, monotonically_increasing_id

from halfstar.operators.entities import aggregate, with_genres
from halfstar.operators.joins import (
    fits_broadcast,
    lookup_join,
    lookup_join_by_block,
    materialize_if_large,
)
from halfstar.sources.scratch import materialize

# Per-trial sufficient statistics for a movie's baseline and bias, for any weights and penalty.
# ``movie_genres_mean`` and ``rater_mean`` are the genres mean and the user mean, averaged over the movie's ratings.
# The movie's own mean is stored as a sum of half-star ratings, which compresses better.
STATISTIC_COLUMNS = (
    "trial",
    "genres_mean",
    "movie_genres_mean",
    "n_movie",
    "rating_sum",
    "rater_mean",
)


@dataclass(frozen=True)
class Trial:
    """The parts a model is trained on and the parts it is evaluated on, each one separately."""

    train: Sequence[int]
    tests: Sequence[int]

    def __post_init__(self) -> None:
        if (
            not self.train
            or not self.tests
            or set(self.train) & set(self.tests)
            or min(self.parts) < 0
        ):
            raise ValueError(
                f"a trial needs training parts and other test parts, numbered from 0, not {self}"
            )

    @property
    def parts(self) -> list[int]:
        """All training and test parts of the trial."""
        return [*self.train, *self.tests]


def union_with_part_index(*dfs: DataFrame) -> DataFrame:
    """Union the DataFrames, adding each one's index as the ``part`` column."""
    parts = (df.selectExpr("*", f"{index} AS part") for index, df in enumerate(dfs))
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), parts
    )


def _to_sql_list(values: Iterable[int]) -> str:
    return ", ".join(map(str, values))


def _group_trials_by_part(
    parts_per_trial: Iterable[Sequence[int]],
) -> dict[int, list[int]]:
    trials_by_part: dict[int, list[int]] = {}
    for trial_id, parts in enumerate(parts_per_trial):
        for part in parts:
            trials_by_part.setdefault(part, []).append(trial_id)
    return trials_by_part


def _explode_by_trial(
    df: DataFrame, parts_per_trial: Iterable[Sequence[int]]
) -> DataFrame:
    """Repeat each row once per ``trial`` that uses its part. Only used as direct input to an aggregation."""
    trials_by_part = _group_trials_by_part(parts_per_trial)
    cases = " ".join(
        f"WHEN {part} THEN array({_to_sql_list(trial_ids)})"
        for part, trial_ids in trials_by_part.items()
    )
    return df.selectExpr("*", f"explode(CASE part {cases} END) AS trial")


def compute_trial_user_means(ratings: DataFrame, trials: Sequence[Trial]) -> DataFrame:
    """Materialize each user's ``n_rows`` across all parts and ``user_means``, the mean training rating per trial."""
    means_sql = ", ".join(
        f"avg(rating) FILTER (WHERE part IN ({_to_sql_list(trial.train)}))"
        for trial in trials
    )
    return materialize(
        aggregate(
            ratings, ["user_id"], n_rows="count(*)", user_means=f"array({means_sql})"
        )
    )


def _aggregate_training_totals(
    ratings: DataFrame,
    users: DataFrame,
    keys: Sequence[str],
    trials: Sequence[Trial],
    n_blocks: int,
    prepartitioned: bool,
) -> DataFrame:
    """Aggregate training rows per ``trial`` and key: count ``n``, rating sum ``total`` and sum of user means ``raters``."""
    train = ratings.filter(
        f"part IN ({_to_sql_list(_group_trials_by_part(trial.train for trial in trials))})"
    )
    if fits_broadcast(users):
        joined = train.join(broadcast(users), "user_id")
    else:
        joined = lookup_join_by_block(
            train, users, ["user_id"], n_blocks, kept=prepartitioned
        )

    def build_totals_sql(trial_id: int, trial: Trial) -> str:
        aggs = {
            "n": "count(*)",
            "total": "sum(rating)",
            "raters": f"sum(user_means[{trial_id}])",
        }
        fields = (
            f"{sql} FILTER (WHERE part IN ({_to_sql_list(trial.train)})) AS {name}"
            for name, sql in aggs.items()
        )
        return f"struct({trial_id} AS trial, {', '.join(fields)})"

    # Aggregate all trials in one group per key, so each task buffers and shuffles a key only once.
    per_key = aggregate(
        joined,
        keys,
        totals=f"array({', '.join(build_totals_sql(*entry) for entry in enumerate(trials))})",
    )
    return per_key.selectExpr(*keys, "inline(totals)").filter("n > 0")


def _compute_genres_means(totals: DataFrame) -> DataFrame:
    """Return ``means``, a map from trial to mean rating, and the minimum movie id for each genres string."""
    per_trial = aggregate(
        totals,
        ["genres", "trial"],
        mean="sum(total) / sum(n)",
        first_movie="min(movie_id)",
    )
    means_sql = "map_from_entries(collect_list(struct(trial, mean)))"
    return aggregate(
        per_trial, ["genres"], first_movie="min(first_movie)", means=means_sql
    )


def _compute_movie_statistics(totals: DataFrame, movies: DataFrame) -> DataFrame:
    """Compute ``STATISTIC_COLUMNS`` and ``genres_id`` per trial and movie, given one catalog genres string per movie."""
    per_movie = materialize_if_large(with_genres(totals, movies))
    return lookup_join(
        per_movie, _compute_genres_means(per_movie), "genres", match_nulls=True
    ).selectExpr(
        "*",
        "first_movie AS genres_id",
        "n AS n_movie",
        "total AS rating_sum",
        "means[trial] AS genres_mean",
        "raters / n AS rater_mean",
        "means[trial] AS movie_genres_mean",
    )


def _compute_movie_genres_statistics(
    totals: DataFrame, required_keys: DataFrame
) -> DataFrame:
    """Compute ``STATISTIC_COLUMNS`` and ``genres_id`` for each trial, movie and genres string in ``required_keys``.

    A movie may have several genres strings. A test row can be scored if its movie and its genres
    both occur in training, even if they never occur together.
    """
    totals = materialize(totals)
    per_genres = materialize(
        _compute_genres_means(totals).withColumn(
            "genres_id", monotonically_increasing_id()
        )
    )
    per_movie = aggregate(
        lookup_join(totals, per_genres, "genres", match_nulls=True),
        ["trial", "movie_id"],
        n_movie="sum(n)",
        rating_sum="sum(total)",
        rater_mean="sum(raters) / sum(n)",
        movie_genres_mean="sum(n * means[trial]) / sum(n)",
    )
    matched = lookup_join(
        materialize_if_large(required_keys), per_movie, ["trial", "movie_id"], "inner"
    )
    stats = lookup_join(matched, per_genres, "genres", match_nulls=True).selectExpr(
        "*", "means[trial] AS genres_mean"
    )
    return stats.filter("genres_mean IS NOT NULL")


def compute_trial_statistics(
    ratings: DataFrame,
    users: DataFrame,
    movies: DataFrame | None,
    trials: Sequence[Trial],
    n_blocks: int,
    prepartitioned: bool,
) -> DataFrame:
    """Materialize each movie's numeric ``genres_id`` and ``statistics``, its ``STATISTIC_COLUMNS`` flattened in trial order.

    The array only includes trials whose training data contains the movie. If the ``movies`` catalog is None,
    each rating must have its own ``genres``, and the result has one row per movie and genres string.
    Each rating needs a ``_block`` (one of ``n_blocks``) for the join to ``users``, unless the ratings
    are already ``prepartitioned`` by block.
    """
    keys = ["movie_id", "genres"] if movies is None else ["movie_id"]
    totals = _aggregate_training_totals(
        ratings, users, keys, trials, n_blocks, prepartitioned
    )
    if movies is None:
        required_keys = (
            _explode_by_trial(ratings, (trial.parts for trial in trials))
            .select("trial", *keys)
            .distinct()
        )
        stats = _compute_movie_genres_statistics(totals, required_keys)
    else:
        stats = _compute_movie_statistics(totals, movies)
    statistics_sql = (
        f"flatten(sort_array(collect_list(array({', '.join(STATISTIC_COLUMNS)}))))"
    )
    return materialize(
        aggregate(stats, [*keys, "genres_id"], statistics=statistics_sql)
    )


def get_statistics_join_keys(statistics: DataFrame) -> list[str]:
    """Return the keys for joining ratings to the output of :func:`compute_trial_statistics`."""
    return [key for key in ("movie_id", "genres") if key in statistics.columns]


def filter_trial_rows(df: DataFrame, trials: Sequence[Trial]) -> DataFrame:
    """Keep the rows whose part is used for training or testing by at least one trial."""
    return df.filter(
        f"part IN ({_to_sql_list(_group_trials_by_part(trial.parts for trial in trials))})"
    )
