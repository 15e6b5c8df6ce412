"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002) and BK-tree search.

Fingerprints are deduplicated first, so any number of exact copies costs one node. Fingerprints within a small
Hamming distance agree on whole blocks of bits (Manku et al., 2007), so they are partitioned into shards by
those blocks and only compared within a shard. A skewed shard is repartitioned by blocks of its remaining
bits until it fits in a few BK-trees of bounded size. The trees are broadcast to the probes if they pass
the session's size check. Otherwise, each tree is shuffled only to the tasks that probe its shard.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import partial, reduce
from itertools import combinations, count, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, expr, xxhash64
from xxhash import xxh64_intdigest

from halfstar.llm.bktree import BKTree
from halfstar.llm.components import find_connected_components, union_components
from halfstar.llm.documents import Batches, map_texts, pack_rows, row_key
from halfstar.llm.segments import iter_overlapping_segment_batches
from halfstar.llm.texts import TextBatch
from halfstar.operators.entities import aggregate
from halfstar.operators.joins import fits_broadcast, lookup_join
from halfstar.session import get_shuffle_partitions
from halfstar.sources.scratch import (
    materialize,
    materialize_and_measure,
    materialize_result,
    release,
)

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
TREE_NODES = 2_048
_SEED = 42
_MAX_MASKS = 64
_MAX_TREES_PER_SHARD = 8


def _count_bit_votes(shingle_words: int, texts: Sequence[bytes]) -> np.ndarray:
    """For each text and bit, count the shingle XXH64 hashes with the bit set minus those with it unset."""
    normalized = TextBatch.of_bytes([b" ".join(text.lower().split()) for text in texts])
    words = normalized.runs(normalized.values != ord(" "))
    rows, word_idx = words.rows, np.arange(len(words.starts))
    stop = words.offsets[rows + 1]
    is_shingle_start = (word_idx + shingle_words <= stop) | (
        word_idx == words.offsets[rows]
    )
    ends = words.ends[np.minimum(word_idx + shingle_words, stop)[is_shingle_start] - 1]
    data = normalized.values.tobytes()
    shingles = [
        data[start:end]
        for start, end in zip(words.starts[is_shingle_start].tolist(), ends.tolist())
    ]
    hashes = np.fromiter(
        map(xxh64_intdigest, shingles, repeat(_SEED)), "<u8", len(shingles)
    )

    rows, signs = (
        rows[is_shingle_start],
        2.0 * (np.arange(256)[:, None] >> np.arange(8) & 1) - 1,
    )
    byte_counts = (
        np.bincount(rows * 256 + b, minlength=256 * len(texts))
        for b in hashes.view("u1").reshape(-1, 8).T
    )
    return np.hstack([counts.reshape(-1, 256) @ signs for counts in byte_counts])


def _compute_fingerprints(
    shingle_words: int, texts: list[bytes]
) -> dict[str, np.ndarray]:
    """Compute each text's SimHash, setting the bits that are set in more than half of its shingle hashes."""
    votes = sum(
        _count_bit_votes(shingle_words, segments)
        for segments in iter_overlapping_segment_batches(texts, shingle_words)
    )
    return {
        "fingerprint": np.packbits(votes > 0, axis=1, bitorder="little")
        .view("<i8")
        .ravel()
    }


def block_masks(max_distance: int, n_shards: int) -> list[int]:
    """Return signed bit masks such that fingerprints within ``max_distance`` match under at least one.

    The number and width of the masks grow until a mask has enough distinct values to address ``n_shards``.
    """
    n_blocks = max_distance + 1
    while (
        2 ** (64 - 64 * max_distance / n_blocks) < n_shards
        and math.comb(n_blocks + 1, max_distance) <= _MAX_MASKS
    ):
        n_blocks += 1
    blocks = [
        sum(1 << bit for bit in range(block, 64, n_blocks)) for block in range(n_blocks)
    ]
    return [
        mask - (mask >> 63 << 64)
        for mask in map(sum, combinations(blocks, n_blocks - max_distance))
    ]


def _build_trees(batches: Batches) -> Batches:
    for batch in batches:
        trees = [BKTree.build(nodes.values.to_numpy()) for nodes in batch["nodes"]]
        arrays = {
            name: pa.array([getattr(tree, name) for tree in trees])
            for name in ("nodes", "edges")
        }
        yield pa.record_batch(
            {name: batch[name] for name in ("shard", "part", "n_parts")} | arrays
        )


def _wider_masks_sql(max_distance: int) -> str:
    """Build SQL that extends ``mask`` with each of ``max_distance + 1`` blocks of its unset bits.

    Near-duplicate fingerprints match on at least one of these blocks.
    """
    unset_bits = "filter(sequence(0, 63), bit -> bit_get(mask, bit) = 0)"
    block = f"filter({unset_bits}, (bit, i) -> i % {max_distance + 1} = number)"
    return f"transform(sequence(0, {max_distance}), number -> aggregate({block}, mask, (m, b) -> m | shiftleft(1L, b)))"


def _build_sharded_trees(
    fingerprints: DataFrame, n_fingerprints: int, max_distance: int, tree_nodes: int
) -> DataFrame:
    """Build the BK-trees, one per row, with their ``shard``, ``part`` (of ``n_parts``), ``nodes`` and ``edges``."""
    n_shards = 4 * n_fingerprints // tree_nodes + 1
    masks = f"array({', '.join(f'{mask}L' for mask in block_masks(max_distance, n_shards))})"
    # A shard with at most max_distance unmasked bits cannot be split further.
    is_skewed = f"count(*) > {_MAX_TREES_PER_SHARD * tree_nodes} AND min(bit_count(~mask)) > {max_distance}"
    pending_df = fingerprints
    assigned_dfs = []
    temp_dfs = []
    for depth in count():
        shard = f"xxhash64({depth}, mask, pmod(xxhash64(fingerprint & mask), {n_shards})) AS shard"
        sharded_df = pending_df.selectExpr(
            "fingerprint", f"explode({masks}) AS mask"
        ).selectExpr("*", shard)
        shard_sizes = aggregate(
            sharded_df,
            ["shard"],
            n_parts=f"ceil(count(*) / {tree_nodes})",
            is_crowded=is_skewed,
        )
        shard_sizes, stats = materialize_and_measure(
            shard_sizes, any_crowded="any(is_crowded)"
        )
        sized_df = lookup_join(sharded_df, shard_sizes, "shard", "inner")
        assigned_dfs.append(sized_df.filter("NOT is_crowded"))
        temp_dfs.append(shard_sizes)
        if not stats["any_crowded"]:
            break
        pending_df = materialize(sized_df.filter("is_crowded"))
        masks = _wider_masks_sql(max_distance)
        temp_dfs.append(pending_df)

    tree_keys = [
        "shard",
        expr("pmod(xxhash64(fingerprint, shard), n_parts) AS part"),
        "n_parts",
    ]
    nodes_df = aggregate(
        reduce(DataFrame.union, assigned_dfs),
        tree_keys,
        nodes="sort_array(collect_set(fingerprint))",
    )
    schema = "shard bigint, part bigint, n_parts bigint, nodes array<bigint>, edges array<bigint>"
    trees = materialize(nodes_df.mapInArrow(_build_trees, schema))
    release(*temp_dfs)
    return trees


def _search_trees(max_distance: int, batches: Batches) -> Batches:
    """Search each tree with its block of probes, yielding a spanning forest of the matches rather than every pair."""
    for batch in batches:
        for row in zip(batch["nodes"], batch["edges"], batch["probes"]):
            nodes, edges, probes = (items.values.to_numpy() for items in row)
            fingerprints = np.union1d(nodes, probes)
            roots = np.arange(len(fingerprints))
            for matches in BKTree(nodes, edges).search(probes, max_distance):
                union_components(
                    roots, *(np.searchsorted(fingerprints, side) for side in matches)
                )
            has_parent = fingerprints[roots] != fingerprints
            yield pa.record_batch(
                {
                    "node": fingerprints[has_parent],
                    "parent": fingerprints[roots[has_parent]],
                }
            )


def _find_near_duplicate_edges(trees: DataFrame, max_distance: int) -> DataFrame:
    """Probe each tree with its own nodes and with those of its shard's later parts."""
    join_keys = ["shard", "part", "probe_part"]
    n_partitions = get_shuffle_partitions(trees.sparkSession)
    probes = trees.selectExpr(
        "shard",
        "part AS probe_part",
        "nodes AS probes",
        "explode(sequence(0, part)) AS part",
    )
    probes = probes.repartition(n_partitions, *join_keys)
    if fits_broadcast(trees):
        joined_df = probes.join(broadcast(trees), ["shard", "part"])
    else:
        replicated_trees = trees.selectExpr(
            "*", "explode(sequence(part, n_parts - 1)) AS probe_part"
        )
        joined_df = probes.join(
            replicated_trees.repartition(n_partitions, *join_keys), join_keys
        )
    search = partial(_search_trees, max_distance)
    return joined_df.select("nodes", "edges", "probes").mapInArrow(
        search, "node bigint, parent bigint"
    )


def group_fingerprints(
    df: DataFrame, max_distance: int = MAX_DISTANCE, tree_nodes: int = TREE_NODES
) -> DataFrame:
    """Add the group's ``root`` fingerprint and ``component_id`` to materialized ``doc_id`` and ``fingerprint`` rows.

    ``tree_nodes`` is the size above which a shard is split. It has no effect on the result.
    """
    if not 0 <= max_distance < 64 or tree_nodes < 1:
        raise ValueError("max_distance must be from 0 to 63, and tree_nodes positive")
    distinct_df, stats = materialize_and_measure(
        aggregate(df, ["fingerprint"], first_id="min(doc_id)"), n="count(*)"
    )
    trees = _build_sharded_trees(distinct_df, stats["n"], max_distance, tree_nodes)
    roots = find_connected_components(
        _find_near_duplicate_edges(trees, max_distance)
    ).toDF("fingerprint", "root")
    with_roots = distinct_df.join(roots, "fingerprint", "left").withColumn(
        "root", coalesce("root", "fingerprint")
    )
    with_component_ids = lookup_join(
        with_roots,
        aggregate(with_roots, ["root"], component_id="min(first_id)"),
        "root",
        "inner",
    )
    groups = materialize(with_component_ids.drop("first_id"))
    release(distinct_df, trees)
    return lookup_join(df, groups, "fingerprint", "inner")


def _group_documents(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    fingerprints = map_texts(
        documents,
        partial(_compute_fingerprints, shingle_words),
        "fingerprint bigint",
        "doc_id",
        row_key(),
    )
    return group_fingerprints(materialize(fingerprints), max_distance)


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, signed 64-bit ``fingerprint``, and ``component_id`` (its group's smallest id).

    Words are split on ASCII whitespace and only A-Z is lowercased. A text with fewer than ``shingle_words`` words
    is one shingle; a null or blank text has fingerprint 0; a tied bit is 0. A group is a connected component of
    fingerprints linked by a Hamming distance of at most ``max_distance``. Its id is null only if all its ids are.
    """
    return _group_documents(documents, shingle_words, max_distance).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, from each of the :func:`near_duplicate_groups`.

    The row with the smallest ``doc_id`` is kept. Ties, including duplicate rows, are broken by hash.
    """

    def select_representative_keys() -> DataFrame:
        candidates = _group_documents(documents, shingle_words, max_distance).filter(
            "doc_id <=> component_id"
        )
        return aggregate(candidates, ["root"], key="min(key)").select("key")

    representatives = lookup_join(
        pack_rows(documents),
        materialize_result(select_representative_keys),
        "key",
        "left_semi",
    )
    # Spark applies this window limit within each task before the shuffle, so duplicate rows do not cause skew.
    row_number = F.row_number().over(
        Window.partitionBy("key").orderBy(xxhash64(col("row").cast("string")))
    )
    return (
        representatives.withColumn("place", row_number)
        .filter("place = 1")
        .select("row.*")
    )
