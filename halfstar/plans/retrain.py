"""Periodic retraining: merge changes, fit a new version, and promote it only if it is no worse than the live one.

Under the output folder, ``current`` holds the merged ratings and catalog, and ``version-1``, ``version-2`` ...
each hold a model with its catalog. The output folder itself holds the ``results`` table and records the live
version. Each stage commits separately and is skipped once complete, so an interrupted cycle can resume.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from halfstar.functions.ratings import USER_MOVIE_KEY, filter_valid_ratings
from halfstar.functions.stats import rmse
from halfstar.models.blend import BlendModel, fit
from halfstar.models.settings import DEFAULT_MODEL_CONFIG, ModelConfig
from halfstar.operators.joins import UserMovieRows, fits_broadcast
from halfstar.operators.versions import filter_rating_events
from halfstar.plans import merge
from halfstar.session import run_concurrently
from halfstar.sources.scratch import materialize, temporary_tables
from halfstar.sources.store import TableStore


@dataclass(frozen=True)
class RetrainCycle:
    """Inputs for one retraining cycle: feed ``events``, catalog ``changes`` and ``held_out`` ratings for evaluation."""

    name: str
    events: DataFrame
    changes: DataFrame
    held_out: DataFrame


def _open_version(store: TableStore, version_id: int) -> TableStore:
    return TableStore(store.spark, f"{store.folder}/version-{version_id}")


def open_live_version(spark: SparkSession, output: str) -> TableStore:
    """Open the live version's store, which holds its ``catalog`` and its model (see ``BlendModel.read_from``)."""
    store = TableStore(spark, output)
    return _open_version(store, store.properties["live_version"])


def _prepare_training_rows(ratings: DataFrame) -> UserMovieRows:
    return UserMovieRows(
        filter_valid_ratings(ratings).select(*USER_MOVIE_KEY, "rating")
    )


def _fit_or_load_model(
    version: TableStore,
    label: str,
    train: UserMovieRows,
    movies: DataFrame,
    config: ModelConfig,
) -> BlendModel:
    if not version.is_done(label):
        with version.commit(label) as commit:
            catalog = commit.replace(
                "catalog", movies.select("movie_id", "title", "genres")
            )
            with train:
                model = fit(train, catalog, config)
            model.write_to(commit)
    return BlendModel.read_from(version)


def compare_versions(models: dict[int, BlendModel], held_out: DataFrame) -> DataFrame:
    """Return a metrics row each for the live and challenger models, evaluated on the valid ratings both can score."""
    scored, (live, challenger) = (
        filter_valid_ratings(held_out).select(*USER_MOVIE_KEY, "rating"),
        models,
    )
    for version_id, model in models.items():
        if version_id == challenger and not all(
            map(fits_broadcast, (model.users, model.movies))
        ):
            # Materialize so that each hot-key detection pass does not recompute the joins with the live model.
            scored = materialize(scored)
        scored = model.predict(scored).selectExpr(
            *scored.columns, f"rating - prediction AS error_{version_id}"
        )
    scored_by_both = f"error_{live} IS NOT NULL AND error_{challenger} IS NOT NULL"
    metrics = scored.selectExpr(
        f"count_if({scored_by_both}) AS n_both",
        *(
            f"count(error_{version_id}) AS n_scorable_{version_id}"
            for version_id in models
        ),
        *(
            f"{rmse(f'if({scored_by_both}, error_{version_id}, NULL)')} AS rmse_{version_id}"
            for version_id in models
        ),
    ).withColumns(
        {
            f"n_train_{version_id}": model.n_train()
            for version_id, model in models.items()
        }
    )
    winner_expr = f"if(rmse_{challenger} <= rmse_{live}, {challenger}, {live})"
    stack_args = ", ".join(
        f"{v}, n_train_{v}, n_scorable_{v}, n_both, rmse_{v}, {winner_expr} = {v}"
        for v in models
    )
    return metrics.selectExpr(
        f"stack(2, {stack_args}) AS (version, n_train, n_scorable, n_tested, rmse, is_live)"
    )


def retrain_and_promote(
    ratings: DataFrame,
    movies: DataFrame,
    cycle: RetrainCycle,
    output: str,
    config: ModelConfig = DEFAULT_MODEL_CONFIG,
) -> TableStore:
    """Run one cycle, unless one with the same name has completed. Only the first cycle reads ``ratings`` and ``movies``.

    The live version is updated in the same commit as the comparison results, and is unchanged if no rating
    can be scored by both models.
    """
    store = TableStore(ratings.sparkSession, output)
    if store.is_done(cycle.name):
        return store
    history = None
    if "live_version" not in store.properties:
        history = _prepare_training_rows(ratings)
        _fit_or_load_model(_open_version(store, 1), "start", history, movies, config)
        with store.commit() as commit:
            commit.properties.update(live_version=1, last_version=1)
    current_store = TableStore(store.spark, f"{store.folder}/current")
    merge_ratings = partial(
        merge.merge_rating_delivery,
        current_store,
        cycle.name,
        cycle.events,
        history=ratings,
    )
    merge.init_catalog_table(current_store, movies)
    run_concurrently(
        store.spark,
        merge_ratings,
        partial(merge.merge_movie_delivery, current_store, cycle.name, cycle.changes),
    )

    live = store.properties["live_version"]
    challenger = store.properties["last_version"] + 1
    merged = _prepare_training_rows(merge.read_current_ratings(current_store))
    if history is not None:
        merged.merged_from(
            history, filter_rating_events(cycle.events).select(*USER_MOVIE_KEY)
        )
    models = {live: BlendModel.read_from(_open_version(store, live))}
    models[challenger] = _fit_or_load_model(
        _open_version(store, challenger),
        cycle.name,
        merged,
        merge.read_current_catalog(current_store),
        config,
    )
    with store.commit(cycle.name) as commit, temporary_tables():
        winner = (
            commit.replace("results", compare_versions(models, cycle.held_out))
            .filter("is_live")
            .first()
        )
        commit.properties.update(live_version=winner.version, last_version=challenger)
    return store
