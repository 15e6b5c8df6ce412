"""Update stored aggregates incrementally from new batches of ratings, without rescanning the history.

Updates are idempotent: a batch whose name has already been applied is skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from halfstar.functions.ratings import filter_valid_ratings
from halfstar.operators.entities import (
    ENTITY_KEY,
    TOTAL_COLUMNS,
    aggregate,
    compute_entity_totals,
)
from halfstar.operators.sketches import build_audience_sketches, merge_audience_sketches
from halfstar.sources.partitioned import PartitionedTable
from halfstar.sources.store import Commit, TableStore

_GROUP_TOTALS = PartitionedTable("group_totals", ENTITY_KEY)


def _merge_totals(stored: DataFrame, added: DataFrame) -> DataFrame:
    combined = stored.unionByName(added)
    sum_exprs = {column: f"sum({column})" for column in TOTAL_COLUMNS}
    return aggregate(
        combined,
        ENTITY_KEY,
        **sum_exprs,
        n_added="max_by(n_added, batch)",
        batch="max(batch)",
    )


def _upsert_totals(commit: Commit, totals: DataFrame) -> None:
    batch_id = commit.properties["last_batch"] = (
        commit.store.properties.get("last_batch", 0) + 1
    )
    batch_totals = totals.selectExpr(
        *ENTITY_KEY, *TOTAL_COLUMNS, "n_ratings AS n_added", f"{batch_id} AS batch"
    )
    _GROUP_TOTALS.merge(commit, batch_totals, _merge_totals)


def update_group_means(
    store: TableStore, name: str, ratings: DataFrame, movies: DataFrame
) -> None:
    """Update the mean per user, movie and genres string with a batch's valid ratings."""
    if not store.is_done(label := f"group_totals/{name}"):
        with store.commit(label) as commit:
            _upsert_totals(
                commit, compute_entity_totals(filter_valid_ratings(ratings), movies)
            )


def apply_genres_changes(
    store: TableStore, name: str, old_catalog: DataFrame, new_catalog: DataFrame
) -> None:
    """Update the genres means after a catalog change by moving each changed movie's totals to its new genres."""
    if store.is_done(label := f"regrouping/{name}"):
        return
    old_genres = old_catalog.selectExpr("movie_id", "genres AS old")
    new_genres = new_catalog.selectExpr("movie_id", "genres AS new")
    changed = old_genres.join(new_genres, "movie_id", "full").filter("NOT old <=> new")
    movie_totals = (
        store.read("group_totals")
        .filter("entity = 'movie'")
        .selectExpr("entity_id AS movie_id", *TOTAL_COLUMNS)
    )
    deltas = movie_totals.join(changed, "movie_id").selectExpr(
        *TOTAL_COLUMNS, "stack(2, old, -1, new, 1) AS (genres, sign)"
    )
    net_deltas = aggregate(
        deltas,
        ["genres"],
        **{column: f"sum(sign * {column})" for column in TOTAL_COLUMNS},
    )
    with store.commit(label) as commit:
        _upsert_totals(
            commit,
            net_deltas.selectExpr(
                "*", "'genres' AS entity", "bigint(NULL) AS entity_id"
            ),
        )


def read_group_means(store: TableStore) -> DataFrame:
    """Return each group's ``n_ratings``, ``mean_rating`` and ``n_added`` (net ratings added by the latest batch)."""
    n_added_expr = (
        f"if(batch = {store.properties['last_batch']}, n_added, 0) AS n_added"
    )
    mean_expr = "rating_sum / n_ratings AS mean_rating"
    return (
        store.read("group_totals")
        .filter("n_ratings > 0")
        .selectExpr(*ENTITY_KEY, "n_ratings", mean_expr, n_added_expr)
    )


def append_audience_sketches(
    store: TableStore, name: str, ratings: DataFrame, movies: DataFrame
) -> None:
    """Append a batch's rating count and distinct-user sketch per genres string to the ``audiences`` table."""
    if not store.is_done(label := f"audiences/{name}"):
        with store.commit(label) as commit:
            commit.append(
                "audiences",
                build_audience_sketches(ratings, movies).withColumn("batch", lit(name)),
            )


def read_genres_audiences(store: TableStore) -> DataFrame:
    """Return ``n_ratings`` and approximate ``n_users`` per genres string across all batches, using only the summaries."""
    return merge_audience_sketches(store.read("audiences"))
