"""Hot key detection and salting for keys with too many rows for a single task."""

from __future__ import annotations

import threading
from collections.abc import Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, expr, lit
from pyspark.sql.types import IntegralType

from halfstar.operators.entities import aggregate
from halfstar.session import get_shuffle_partitions, estimate_task_count

HOT_KEY_ROWS_CONF = "spark.halfstar.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 100_000
# Hashing keys into a fixed number of buckets caps the hot bucket table at 9 MB, however many keys are hot.
N_HASH_BUCKETS = 1 << 20
_SAMPLED_ROWS_PER_HOT_KEY = 100
# Use more salts than strictly needed, because hash partitioning distributes them unevenly across tasks.
_SALTS_PER_LIMIT = 8
_MIN_SALT_CEILING = 64
_NOT_HOT = -1


def _get_integer_columns(rows: DataFrame) -> list[str]:
    return [
        f"`{field.name}`"
        for field in rows.schema
        if isinstance(field.dataType, IntegralType)
    ]


class HotKeys:
    """The hot keys of a table, detected lazily on first use. Truthy if any key is hot.

    Each hot key is salted in proportion to its row count. Row counts are estimated from a sample unless
    ``counts`` provides ``n_rows`` per key. A key in the same hash bucket as a hot key is also treated
    as hot, which affects only partitioning and never the results.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: str | Sequence[str],
        counts: DataFrame | None = None,
    ) -> None:
        self._rows = rows
        self._counts = counts
        self._keys = [keys] if isinstance(keys, str) else list(keys)
        self._found: pa.Table | None = None
        self._lock = threading.Lock()

    def __bool__(self) -> bool:
        return self.find().num_rows > 0

    def find(self) -> pa.Table:
        """Return each hot bucket (``_cell``), its ``_n_salts`` and whether duplicate rows make it hot (``copies``).

        The table is scanned once and the result is cached.
        """
        return (
            self._cells().filter(pc.field("_cell") != _NOT_HOT).drop_columns("n_rows")
        )

    def n_rows(self) -> float:
        """Return the table's estimated row count, reusing the hot key detection scan."""
        return pc.sum(self._cells()["n_rows"], min_count=0).as_py()

    def block(self, n_blocks: int) -> Column:
        """Return a row's partition id in ``[0, n_blocks)``. Requires a ``_salt`` column if any key is hot."""
        return expr(
            f"int((pmod({self._hash()}, {n_blocks}) + {'_salt' if self else 0}) % {n_blocks})"
        )

    def flag(self, rows: DataFrame, output_col: str) -> DataFrame:
        """Add a boolean column that is true for rows with a hot key."""
        return (
            self._with_n_salts(rows)
            .withColumn(output_col, col("_n_salts") > 1)
            .drop("_n_salts")
        )

    def only_hot(self, rows: DataFrame) -> DataFrame:
        """Return only the rows with a hot key."""
        return self.flag(rows, "_is_hot").filter("_is_hot").drop("_is_hot")

    def salt(self, rows: DataFrame) -> DataFrame:
        """Add a ``_salt`` column that distributes each hot key's rows and is 0 for all other keys.

        Salts must be deterministic across task retries, or rows could be lost. The salt is therefore a hash of
        the row or, when there are many duplicate rows to split up, the row's position in a sorted partition.
        """
        if not self:
            return rows.withColumn("_salt", lit(0))
        salt_source = f"xxhash64({', '.join(['spark_partition_id()', *_get_integer_columns(rows)])})"
        with_n_salts = self._with_n_salts(rows)
        if pc.any(self.find()["copies"]).as_py():
            sortable_cols = (
                f"`{name}`" for name, dtype in rows.dtypes if "map<" not in dtype
            )
            with_n_salts = with_n_salts.sortWithinPartitions(*sortable_cols)
            salt_source = "monotonically_increasing_id()"
        return with_n_salts.withColumn(
            "_salt", expr(f"int(pmod({salt_source}, _n_salts))")
        ).drop("_n_salts")

    def replicate(self, table: DataFrame) -> DataFrame:
        """Replicate each hot key's rows once for every ``_salt`` value that :meth:`salt` can assign."""
        salts = expr("explode(sequence(0, _n_salts - 1))")
        return self._with_n_salts(table).withColumn("_salt", salts).drop("_n_salts")

    def spread(self, rows: DataFrame) -> DataFrame:
        """Repartition narrow rows by key into partitions of bounded size. Only hot keys span multiple partitions."""
        n_tasks = estimate_task_count(rows.sparkSession, self.n_rows())
        if not self:
            return rows.repartition(n_tasks, *self._keys)
        return self.salt(rows).repartition(n_tasks, *self._keys, "_salt").drop("_salt")

    def _cells(self) -> pa.Table:
        with self._lock:
            if self._found is None:
                self._found = self._search()
        return self._found

    def _with_n_salts(self, rows: DataFrame) -> DataFrame:
        if not self:
            return rows.withColumn("_n_salts", lit(1))
        hot_buckets = rows.sparkSession.createDataFrame(
            self.find().drop_columns("copies"), "_cell int, _n_salts int"
        )
        joined = rows.join(broadcast(hot_buckets), self._cell() == col("_cell"), "left")
        return joined.withColumn("_n_salts", expr("coalesce(_n_salts, 1)")).drop(
            "_cell"
        )

    def _hash(self) -> str:
        # Equal values of different types hash differently, so cast both sides of a join to the same type.
        cast_keys = (
            f"try_cast(`{key}` AS {self._rows.schema[key].dataType.simpleString()})"
            for key in self._keys
        )
        return f"xxhash64({', '.join(cast_keys)})"

    def _cell(self) -> Column:
        return expr(f"int(pmod({self._hash()}, {N_HASH_BUCKETS}))")

    def _count(self, fraction: float) -> DataFrame:
        """Return the row count ``n`` per hashed ``key``, and ``n_copies``, an upper bound on duplicates of one row."""
        if self._counts is not None:
            return self._counts.selectExpr(
                f"{self._hash()} AS key", "n_rows AS n", "n_rows AS n_copies"
            )
        row_hash = f"xxhash64({', '.join(['0', *_get_integer_columns(self._rows)])})"
        sample = self._rows.sample(fraction, seed=0).selectExpr(
            f"{self._hash()} AS key", f"{row_hash} AS row"
        )
        return aggregate(
            aggregate(sample, ["key", "row"], n="count(*)"),
            ["key"],
            n="sum(n)",
            n_copies="max(n)",
        )

    def _search(self) -> pa.Table:
        spark = self._rows.sparkSession
        threshold = int(spark.conf.get(HOT_KEY_ROWS_CONF, str(DEFAULT_HOT_KEY_ROWS)))
        fraction = (
            min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / threshold)
            if self._counts is None
            else 1.0
        )
        sample_threshold = threshold * fraction
        max_salts = max(get_shuffle_partitions(spark), _MIN_SALT_CEILING)
        return aggregate(
            self._count(fraction),
            [
                expr(
                    f"if(n > {sample_threshold}, int(pmod(key, {N_HASH_BUCKETS})), {_NOT_HOT}) AS _cell"
                )
            ],
            _n_salts=f"int(least(ceil({_SALTS_PER_LIMIT} * max(n) / {sample_threshold}), {max_salts}))",
            copies=f"max(n_copies) > {sample_threshold}",
            n_rows=f"double(sum(n)) / {fraction}",
        ).toArrow()


class MergedHotKeys(HotKeys):
    """Incremental hot key detection for ``rows`` produced by merging ``new_rows`` into an already scanned table.

    The hot keys in ``base`` are reused, so only the new rows are scanned. A key that is hot in neither
    source has at most twice as many rows as the hot key threshold.
    """

    def __init__(self, rows: DataFrame, base: HotKeys, new_rows: DataFrame) -> None:
        super().__init__(rows, base._keys)
        cast_rows = new_rows.withColumns(
            {key: col(key).try_cast(rows.schema[key].dataType) for key in self._keys}
        )
        self._sources = (base, HotKeys(cast_rows, self._keys))

    def _search(self) -> pa.Table:
        buckets = pa.concat_tables([source._cells() for source in self._sources])
        if pc.any(buckets["copies"]).as_py():
            # Rescan, because the merge may have removed the duplicates and salting them requires a sort.
            return super()._search()
        aggregations = {"_n_salts": "max", "copies": "any", "n_rows": "sum"}
        merged = buckets.group_by("_cell").aggregate(list(aggregations.items()))
        return pa.table(
            {"_cell": merged["_cell"]}
            | {name: merged[f"{name}_{func}"] for name, func in aggregations.items()}
        )
