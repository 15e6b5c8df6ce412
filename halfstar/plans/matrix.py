"""Export ratings as sparse user-by-movie matrices, for models that index arrays instead of joining tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from halfstar.functions.ratings import USER_MOVIE_KEY, filter_valid_ratings
from halfstar.functions.stats import row_count
from halfstar.operators.entities import aggregate
from halfstar.operators.joins import UserMovieRows
from halfstar.operators.ranking import add_row_number
from halfstar.session import run_concurrently
from halfstar.sources.store import Commit, TableStore


def _write_index(commit: Commit, train: DataFrame, entity: str) -> DataFrame:
    ids = train.select(f"{entity}_id").distinct()
    return commit.replace(
        f"{entity}s", add_row_number(ids, [f"{entity}_id"], f"{entity}_index")
    )


def export_matrices(ratings: DataFrame, held_out: DataFrame, output: str) -> TableStore:
    """Write ``train`` and ``test`` (``mean_rating`` per rated cell), the ``users`` and ``movies`` indices, and ``shape``.

    Ids with a valid training rating get contiguous zero-based indices in id order. Both matrices share these
    indices, so held-out ratings of unseen users or movies are dropped. Each task indexes only one range of ids.
    """
    store = TableStore(ratings.sparkSession, output)
    train = filter_valid_ratings(ratings)
    with store.commit() as commit:
        index_tasks = (
            partial(_write_index, commit, train, entity) for entity in ("user", "movie")
        )
        users, movies = run_concurrently(store.spark, *index_tasks)

        def build_matrix(df: DataFrame) -> DataFrame:
            means = UserMovieRows(
                aggregate(df, USER_MOVIE_KEY, mean_rating="avg(rating)")
            )
            return means.join(users, movies).select(
                *USER_MOVIE_KEY, "user_index", "movie_index", "mean_rating"
            )

        shape = users.selectExpr("count(*) AS n_rows").withColumn(
            "n_columns", row_count(movies)
        )
        commit.replace_all(
            train=build_matrix(train),
            test=build_matrix(filter_valid_ratings(held_out)),
            shape=shape,
        )
    return store
