"""Many-to-one joins that handle data skew on user, movie or genres keys."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, spark_partition_id

from halfstar.functions.ratings import USER_MOVIE_KEY
from halfstar.operators.batches import rebatch_by_group
from halfstar.operators.entities import aggregate
from halfstar.operators.skew import HotKeys, MergedHotKeys
from halfstar.session import get_min_tasks, get_shuffle_partitions, estimate_task_count
from halfstar.sources.scratch import materialize

# Movie rows are replicated to every block that rates them, so blocks of narrow rating rows are larger than usual tasks.
_TASKS_PER_BLOCK = 5
_ROWS_PER_STEP = 50_000


def fits_broadcast(table: DataFrame) -> bool:
    """Whether Spark's own estimate of the table is within ``spark.sql.autoBroadcastJoinThreshold``.

    A table whose size Spark cannot tell counts as large, and a join as the product of its sides.
    """
    threshold = (
        table.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
        <= threshold
    )


def materialize_if_large(table: DataFrame) -> DataFrame:
    """Materialize a derived table for :func:`lookup_join` unless it is small enough to broadcast.

    A table known to be small is cheaper to recompute than to write. Materializing any other table
    also gives Spark its actual size, which may turn out to be within the broadcast threshold.
    """
    return table if fits_broadcast(table) else materialize(table)


def join_matching_nulls(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str,
    never_null: Sequence[str] = (),
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti join.

    Additional join keys in ``never_null`` use plain equality, so Spark can reuse an existing partitioning on them.
    """
    operators = dict.fromkeys(never_null, "=") | dict.fromkeys(on, "<=>")
    aliases = {key: f"_right_{key}" for key in operators}
    condition = expr(
        " AND ".join(
            f"`{key}` {operators[key]} `{alias}`" for key, alias in aliases.items()
        )
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    *,
    match_nulls: bool = False,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join ``rows``, whose keys may be heavily skewed, to a lookup ``table`` with one or a few rows per key.

    Spark broadcasts the table if it is small enough. Otherwise both sides are shuffled and
    hot keys are salted. Pass ``hot`` to reuse hot key detection across joins.
    ``how`` is left, inner, left_semi or left_anti.
    """
    keys = [on] if isinstance(on, str) else list(on)
    join = join_matching_nulls if match_nulls else DataFrame.join
    if fits_broadcast(table):
        return join(rows, table, keys, how)
    hot = HotKeys(rows, keys) if hot is None else hot
    if hot:
        rows, table, keys = hot.salt(rows), hot.replicate(table), [*keys, "_salt"]
    spark = rows.sparkSession
    if not match_nulls and (
        n_tasks := estimate_task_count(spark, hot.n_rows())
    ) > get_min_tasks(spark):
        # Spark would size partitions by compressed bytes, but narrow rows need many times that space when sorted.
        rows, table = (
            side.repartition(max(n_tasks, get_shuffle_partitions(spark)), *keys)
            for side in (rows, table)
        )
    joined = join(rows, table, keys, how)
    return joined.drop("_salt") if hot else joined


@contextmanager
def kept_in_blocks(
    rows: DataFrame, n_blocks: int, order: Sequence[str] = ("_block",)
) -> Iterator[DataFrame]:
    """Yield ``rows`` partitioned by ``_block``, sorted within partitions and persisted to disk until exit."""
    partitioned = rows.repartitionById(n_blocks, "_block").sortWithinPartitions(*order)
    try:
        yield _persist_table(partitioned, StorageLevel.DISK_ONLY)
    finally:
        partitioned.unpersist()


def lookup_join_by_block(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    n_blocks: int,
    order: Sequence[str] = (),
    kept: bool = False,
) -> DataFrame:
    """Partition ``rows`` by ``_block``, then do a null-safe left join to a wide ``table`` with one row per key.

    The rows are shuffled once and sorted by ``order`` before the table's columns are added. If the table is too large
    to broadcast, each of its rows is replicated once to every block that needs it, and each task holds its block's
    subset in memory. Set ``kept`` for rows from :func:`kept_in_blocks` to skip the shuffle.
    """
    partitioned = rows if kept else rows.repartitionById(n_blocks, "_block")
    if order:
        # Spark eliminates a sort below a join unless a partition-dependent operator sits between them.
        partitioned = partitioned.sortWithinPartitions(*order).filter(
            spark_partition_id() >= 0
        )
    if fits_broadcast(table):
        joined = join_matching_nulls(partitioned, broadcast(table), on, "left")
    else:
        replicated = join_matching_nulls(
            rows.select("_block", *on).distinct(), table.hint("merge"), on, "inner"
        )
        build_side = replicated.repartitionById(n_blocks, "_block").hint("shuffle_hash")
        joined = join_matching_nulls(
            partitioned, build_side, on, "left", never_null=["_block"]
        )
    # Both join strategies preserve row order, so Spark can skip this sort.
    return joined.sortWithinPartitions(*order) if order else joined


class UserMovieRows:
    """Rows with ``user_id`` and ``movie_id`` columns that are repeatedly joined to per-user and per-movie tables.

    When used as a context manager, if the rows or a lookup table are too large to broadcast, the rows are partitioned
    into blocks by user, cached and never shuffled again. Per-user rows are routed to the user's block, and per-movie
    rows are replicated to the blocks that rate the movie. The cache retains lineage, so losing an executor only
    causes recomputation.
    """

    def __init__(self, rows: DataFrame) -> None:
        self.rows = rows
        self._hot = {key: HotKeys(rows, key) for key in ("user_id", "movie_id")}
        self._may_cache = False
        self._n_blocks = 0
        self._by_user: DataFrame | None = None
        self._routes: DataFrame | None = None

    def __enter__(self) -> UserMovieRows:
        self._may_cache = True
        return self

    def __exit__(self, *exc_info: object) -> None:
        for cached in (self._routes, self._by_user):
            if cached is not None:
                cached.unpersist()
        self._may_cache, self._by_user, self._routes = False, None, None

    def merged_from(self, base: UserMovieRows, new_rows: DataFrame) -> None:
        """Reuse the hot keys of ``base`` so that only ``new_rows`` is scanned. Call this before any join."""
        self._hot = {
            key: MergedHotKeys(self.rows, hot, new_rows)
            for key, hot in base._hot.items()
        }

    def join(self, *tables: DataFrame, how: str = "inner") -> DataFrame:
        """Join each table in turn on ``user_id`` or ``movie_id``, whichever it contains."""
        return self._join(tables, how).drop("_block", "_salt")

    def per_user(self, *tables: DataFrame, **values: str) -> DataFrame:
        """Join the rows to ``tables`` and compute SQL aggregates per user, for use with :meth:`join`.

        If no user spans multiple blocks, the result stays partitioned by ``_block`` and is not shuffled or materialized.
        """
        aggregated = self._per_user(tables, values)
        return (
            aggregated
            if "_block" in aggregated.columns
            else materialize_if_large(aggregated)
        )

    def stored_per_user(self, *tables: DataFrame, **values: str) -> DataFrame:
        """Like :meth:`per_user`, but materialize the result so it remains usable after the context exits."""
        return materialize(self._per_user(tables, values).drop("_block"))

    def pair_means(self, *tables: DataFrame, **values: str) -> DataFrame:
        """Join to ``tables`` and materialize the mean of each non-null SQL expression per user-movie pair."""
        joined = self._join(tables, "inner")
        if not self._has_whole_users():
            return materialize(
                aggregate(
                    joined,
                    USER_MOVIE_KEY,
                    **{name: f"avg({sql})" for name, sql in values.items()},
                )
            )
        # Spark's built-in aggregation would hold all of a block's pairs in memory at once.
        sorted_df = joined.sortWithinPartitions(*self._user_keys())
        rows = sorted_df.selectExpr(
            *USER_MOVIE_KEY,
            *(f"double({sql}) AS {name}" for name, sql in values.items()),
        )
        return materialize(rows.mapInArrow(_compute_pair_means, rows.schema))

    def _has_whole_users(self) -> bool:
        return self._by_user is not None and not self._hot["user_id"]

    def _per_user(
        self, tables: Sequence[DataFrame], values: dict[str, str]
    ) -> DataFrame:
        joined = self._join(tables, "inner")
        return aggregate(
            joined,
            self._user_keys() if self._has_whole_users() else ["user_id"],
            **values,
        )

    def _join(self, tables: Sequence[DataFrame], how: str) -> DataFrame:
        if (
            self._may_cache
            and self._by_user is None
            and not all(map(fits_broadcast, [self.rows, *tables]))
        ):
            self._cache_by_user()
        joined = self.rows if self._by_user is None else self._by_user
        for table in tables:
            (key,) = self._hot.keys() & table.columns
            if self._by_user is None:
                joined = lookup_join(joined, table, key, how, hot=self._hot[key])
            elif "_block" not in table.columns and fits_broadcast(table):
                joined = joined.join(broadcast(table), key, how)
            elif key == "user_id":
                joined = joined.join(
                    self._users_in_blocks(table).hint("merge"), self._user_keys(), how
                )
            else:
                joined = joined.join(
                    self._movies_in_blocks(table).hint("shuffle_hash"),
                    ["_block", key],
                    how,
                )
        return joined

    def _user_keys(self) -> list[str]:
        return (
            ["_block", "user_id", "_salt"]
            if self._hot["user_id"]
            else ["_block", "user_id"]
        )

    def _deal(self, rows: DataFrame) -> DataFrame:
        with_block = rows.withColumn(
            "_block", self._hot["user_id"].block(self._n_blocks)
        )
        return with_block.repartitionById(self._n_blocks, "_block")

    def _cache_by_user(self) -> None:
        hot = self._hot["user_id"]
        self._n_blocks = estimate_task_count(
            self.rows.sparkSession, hot.n_rows() / _TASKS_PER_BLOCK
        )
        partitioned = self._deal(hot.salt(self.rows) if hot else self.rows)
        self._by_user = _persist_table(
            partitioned.sortWithinPartitions(*self._user_keys())
        )

    def _users_in_blocks(self, users: DataFrame) -> DataFrame:
        hot = self._hot["user_id"]
        return (
            users
            if "_block" in users.columns
            else self._deal(hot.replicate(users) if hot else users)
        )

    def _movies_in_blocks(self, movies: DataFrame) -> DataFrame:
        if self._routes is None:
            routes = (
                self._by_user.select("_block", "movie_id")
                .distinct()
                .repartition(self._n_blocks, "movie_id")
            )
            self._routes = _persist_table(routes.sortWithinPartitions("movie_id"))
        return self._routes.join(movies.hint("merge"), "movie_id").repartitionById(
            self._n_blocks, "_block"
        )


def _compute_pair_means(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in rebatch_by_group(batches, ["user_id"], _ROWS_PER_STEP):
        value_cols = chunk.column_names[len(USER_MOVIE_KEY) :]
        means = chunk.group_by(USER_MOVIE_KEY, use_threads=False).aggregate(
            [(name, "mean") for name in value_cols]
        )
        sorted_means = means.select(
            [*USER_MOVIE_KEY, *(f"{name}_mean" for name in value_cols)]
        ).sort_by("user_id")
        yield from sorted_means.rename_columns(chunk.column_names).to_batches()


def _persist_table(
    table: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK_DESER
) -> DataFrame:
    # Spark only uses a cached table's partitioning once the cache is populated.
    table.persist(level).count()
    return table


def join_catalog(
    rows: DataFrame,
    movies: DataFrame,
    columns: Sequence[str] = ("title", "genres"),
    hot: HotKeys | None = None,
) -> DataFrame:
    """Left-join movie catalog columns to ``rows``. They are null for movies missing from the catalog."""
    return lookup_join(
        rows, movies.select("movie_id", *columns), "movie_id", hot=hot
    ).select(*rows.columns, *columns)
