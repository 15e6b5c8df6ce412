"""Incremental, idempotent ingestion of zip archives, deduplicated by content.

Output tables: ``ledger`` (one row per archive ever seen), ``rating_lines`` and
``movie_lines``. Each run appends to all three in one atomic commit, so a failure at
any point neither loses nor duplicates lines.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from halfstar.operators.entities import aggregate
from halfstar.session import run_concurrently
from halfstar.sources.archives import (
    MOVIES_MEMBER,
    RATINGS_MEMBER,
    classify_archives,
    unpack_archives,
)
from halfstar.sources.scratch import materialize_and_measure, release
from halfstar.sources.store import TableStore

_MEMBERS = {"rating_lines": RATINGS_MEMBER, "movie_lines": MOVIES_MEMBER}


def _find_new_archives(archives: DataFrame, ledger: DataFrame) -> DataFrame | None:
    """Return the archives missing from the ledger, or ``None`` if there are none.

    The new ids are resolved first, so the content of older archives is skipped and never shuffled.
    """
    unseen_ids = archives.select("archive_id").join(ledger, "archive_id", "left_anti")
    new_ids, metrics = materialize_and_measure(unseen_ids, first_id="min(archive_id)")
    if metrics["first_id"] is None:
        return None
    return archives.filter(f"archive_id >= {metrics['first_id']}").join(
        new_ids, "archive_id", "left_semi"
    )


def load_new_archives(archives: DataFrame, output_dir: str) -> TableStore:
    """Load the archives (``archive_id``, ``content``) that are not yet recorded in the ledger.

    The ledger ``status`` is ``unreadable``, ``duplicate`` (same bytes as an earlier archive) or ``loaded``.
    """
    store = TableStore(archives.sparkSession, output_dir)
    ledger = store.read("ledger") if "ledger" in store else None
    new_archives = archives if ledger is None else _find_new_archives(archives, ledger)
    if new_archives is None:
        return store

    unpacked = unpack_archives(
        new_archives, "archive_id", list(_MEMBERS.values())
    ).stored()
    line_counts = {
        f"n_{table}": f"sum(n_lines) FILTER (WHERE member = '{member}')"
        for table, member in _MEMBERS.items()
    }
    manifest = aggregate(
        unpacked.pieces,
        ["archive_id"],
        digest="max(digest)",
        problem="max(problem)",
        **line_counts,
    )
    loaded_digests = (
        None if ledger is None else ledger.filter("status = 'loaded'").select("digest")
    )
    loaded_counts = (
        f"if(status = 'loaded', zeroifnull({name}), 0) AS {name}"
        for name in line_counts
    )
    entries = classify_archives(manifest, "archive_id", loaded_digests).selectExpr(
        "archive_id", "status", *loaded_counts, "digest", "problem"
    )
    with store.commit() as commit:
        skipped = commit.append("ledger", entries).filter("status != 'loaded'")
        appends = (
            partial(commit.append, table, unpacked.lines(member, skipped))
            for table, member in _MEMBERS.items()
        )
        run_concurrently(store.spark, *appends)
    release(unpacked.pieces)
    return store
