"""A Bloom filter cascade (Larisch et al., 2017): exact membership within a known universe of keys, without a join.

Level 0 stores the member keys. Level 1 stores the non-members in the universe that pass level 0, level 2
the members that pass level 1, and so on until a level has no false positives. A key is a member if an
odd number of levels accept it before the first rejection. Levels are built by aggregation and queried
with a column expression, so no Python runs on executors.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    forall,
    get,
    getbit,
    lit,
    pmod,
    sequence,
    shiftright,
    split,
    when,
    xxhash64,
)

from halfstar.operators.entities import aggregate
from halfstar.sources.scratch import materialize_and_measure, release

_LATER_LEVEL_HASHES = 6


@dataclass(frozen=True)
class BloomFilter:
    """One cascade level: a bit array stored as signed 64-bit ``words``, with ``n_hashes`` bits set per key."""

    seed: int
    n_hashes: int
    words: tuple[int, ...]

    @classmethod
    def build(
        cls, keys: DataFrame, n_keys: int, n_hashes: int, seed: int
    ) -> BloomFilter:
        """Build a filter over the ``key`` column with a false positive rate of about ``2 ** -n_hashes``."""
        n_words = math.ceil(n_keys * n_hashes / math.log(2) / 64)
        bits = array(
            *(_bit_index(col("key"), seed, lit(i), n_words) for i in range(n_hashes))
        )
        by_word = keys.select(explode(bits).alias("bit")).groupBy(expr("bit DIV 64"))
        words = dict(
            by_word.agg(expr("bit_or(shiftleft(1L, int(bit % 64)))")).collect()
        )
        return cls(seed, n_hashes, tuple(words.get(i, 0) for i in range(n_words)))

    def accepts(self, key: Column) -> Column:
        """Return true if the key might be in the filter. False positives are possible; false negatives are not."""
        # Spark constant-folds this into a single array literal.
        words = split(lit(",".join(map(str, self.words))), ",").cast("array<bigint>")

        def is_bit_set(hash_index: Column) -> Column:
            bit = _bit_index(key, self.seed, hash_index, len(self.words))
            return (
                getbit(
                    get(words, shiftright(bit, 6).cast("int")), (bit % 64).cast("int")
                )
                == 1
            )

        return forall(sequence(lit(0), lit(self.n_hashes - 1)), is_bit_set)


def _bit_index(key: Column, seed: int, hash_index: Column, n_words: int) -> Column:
    return pmod(xxhash64(lit(seed), hash_index, key), lit(64 * n_words))


@dataclass(frozen=True)
class BloomCascade:
    """A sequence of Bloom filters whose levels alternate between member keys and false positives."""

    levels: tuple[BloomFilter, ...]

    @classmethod
    def build(
        cls, members: DataFrame, universe: DataFrame, n_universe: int
    ) -> BloomCascade:
        """Encode the string ``key`` column of ``members`` against a ``universe`` of about ``n_universe`` rows.

        The first level is sized to produce about as many false positives as there are members. The universe is
        scanned once, little of it is shuffled, and each member costs under 16 bytes regardless of universe size.
        """
        n_members = members.count()
        if not n_members:
            return cls(())
        levels = [
            BloomFilter.build(
                members,
                n_members,
                max(math.ceil(math.log2(max(n_universe, 1) / n_members)), 1),
                0,
            )
        ]
        accepted = universe.filter(levels[0].accepts(col("key"))).select(
            "key", lit(False).alias("is_listed")
        )
        candidates = aggregate(
            accepted.union(members.select("key", lit(True))),
            ["key"],
            is_listed="any(is_listed)",
        )
        materialized = []
        while True:
            predicate = "NOT is_listed" if len(levels) % 2 else "is_listed"
            candidates, metrics = materialize_and_measure(
                candidates, n=f"count_if({predicate})"
            )
            materialized.append(candidates)
            if not metrics["n"]:
                release(*materialized)
                return cls(tuple(levels))
            levels.append(
                BloomFilter.build(
                    candidates.filter(predicate),
                    metrics["n"],
                    _LATER_LEVEL_HASHES,
                    len(levels),
                )
            )
            candidates = candidates.filter(levels[-1].accepts(col("key")))

    def contains(self, key: Column) -> Column:
        """Test membership. Exact for members and keys in the universe; other keys may be false positives."""
        is_member = lit(len(self.levels) % 2 == 1)
        for depth, level in reversed(list(enumerate(self.levels))):
            is_member = when(level.accepts(key), is_member).otherwise(depth % 2 == 1)
        return is_member
