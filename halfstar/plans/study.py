"""Run the end-to-end study as one restartable job: load, profile, split, tune every model and select the best."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import SparkSession

from halfstar.models.settings import PENALTY_GRID, WEIGHT_SETS, BlendWeights
from halfstar.models.tuning import select_best_configs, compute_error_curves
from halfstar.operators.profile import RatingCounts
from halfstar.plans.load import write_archives
from halfstar.plans.split import get_split_size_columns, write_split
from halfstar.session import run_concurrently
from halfstar.sources.archives import (
    MOVIES_MEMBER,
    RATINGS_MEMBER,
    ArchiveFolder,
    coalesce_small_files,
)
from halfstar.sources.store import Commit, TableStore


@dataclass(frozen=True)
class StudyOptions:
    """Archive members, split parameters and hyperparameter grid for a study."""

    ratings_member: str = RATINGS_MEMBER
    movies_member: str = MOVIES_MEMBER
    fraction: float = 0.1
    seed: int = 1
    weight_sets: Mapping[int, BlendWeights] = field(default_factory=WEIGHT_SETS.copy)
    penalties: Sequence[float] = PENALTY_GRID


def run_study(
    spark: SparkSession,
    archive_folder: str,
    output: str,
    options: StudyOptions | None = None,
) -> TableStore:
    """Run the study on a folder of zip files and write the outcome to the ``results`` table.

    Each stage commits its tables along with a cache key covering all its dependencies. Later runs
    skip stages whose key is unchanged: an interrupted run resumes, changing the penalties
    reruns only tuning, and changing the archives reruns everything.
    """
    options = options or StudyOptions()
    with coalesce_small_files(spark):
        archives = ArchiveFolder.open(spark, archive_folder)
        fingerprint = archives.fingerprint()
    store = TableStore(spark, output)

    def run_stage(
        name: str, cache_key: tuple, write_fn: Callable[[Commit], object]
    ) -> None:
        if store.properties.get(name) != repr(cache_key):
            with store.commit() as commit:
                write_fn(commit)
                commit.properties[name] = repr(cache_key)

    def load(commit: Commit) -> None:
        write_archives(commit, archives, options.ratings_member, options.movies_member)

    def profile(commit: Commit) -> None:
        commit.replace_all(
            **RatingCounts.of_joined(store.read("ratings")).stored().tables()
        )

    def split(commit: Commit) -> None:
        write_split(
            commit, store.read("ratings"), fraction=options.fraction, seed=options.seed
        )

    def tune(commit: Commit) -> None:
        train = store.read("train")
        validation = store.read("validation")
        curves = compute_error_curves(
            train, validation, None, options.weight_sets, options.penalties
        )
        results = select_best_configs(curves, options.weight_sets).select(
            "*", *get_split_size_columns(train, validation)
        )
        commit.replace_all(error_curves=curves, results=results)

    load_key = (fingerprint, options.ratings_member, options.movies_member)
    split_key = (*load_key, options.fraction, options.seed)
    tune_key = (*split_key, dict(options.weight_sets), tuple(options.penalties))

    def split_and_tune() -> None:
        run_stage("split", split_key, split)
        run_stage("tune", tune_key, tune)

    run_stage("load", load_key, load)
    run_concurrently(
        spark, split_and_tune, partial(run_stage, "profile", load_key, profile)
    )
    return store
