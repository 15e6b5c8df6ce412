"""Test source mixing against a reference scheduler that keeps each source within one block of its share in every prefix."""

from __future__ import annotations

import math
import random
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql.functions import count, expr, length

from halfstar.llm import mixing, pfair, queries
from halfstar.sources.tables import create_small_table
from tests.compare import session_settings
from tests.llm.corpus import to_multiset, table, write_corpus

DOC_SCHEMA = "doc_id bigint, source string, text string"


def compute_reference_schedule(weights: dict[str, int], n_slots: int) -> list[tuple]:
    """Return (slot, source, block, release, deadline) tuples by scheduling one slot at a time."""
    shares = {s: Fraction(w, sum(weights.values())) for s, w in weights.items()}
    counts = Counter()
    schedule = []
    for slot in range(n_slots):
        windows = (
            (math.ceil((counts[s] + 1) / w), math.floor(counts[s] / w), s)
            for s, w in shares.items()
        )
        deadline, release, source = min(
            window for window in windows if window[1] <= slot
        )
        schedule.append((slot, source, counts[source], release, deadline))
        counts[source] += 1
        assert all(
            abs(counts[s] - (slot + 1) * share) < 1 for s, share in shares.items()
        )
    return schedule


def test_schedule_matches_sequential_reference(spark):
    rng = random.Random(0)
    raw_weights = [900, 310, *[7] * 25, *(rng.randint(1, 60) for _ in range(30)), 5]
    weights = {f"s{i:02}": max(weight, 5) for i, weight in enumerate(raw_weights)}
    shares = pfair.StreamShares.of(
        create_small_table(spark, weights.items(), "stream string, weight double")
    )
    assert sorted(
        map(tuple, pfair.build_schedule(shares, 2_000).collect())
    ) == compute_reference_schedule(weights, 2_000)


def test_mix_follows_weights_and_accounts_for_every_document(spark):
    rows = (
        [(i, "web", "x") for i in range(200)]
        + [(200 + i, None, None) for i in range(2)]
        + [(None, "", "")] * 2
    )
    rows += [(300, "unweighted", "y" * 100_000), (None, "", "other")]
    weights_df = mixing.create_weight_table(
        spark, {"web": 0.3, None: 0.5, "": 0.1, "absent": 9}
    )
    mixed_rows = mixing.mix(
        table(spark, rows, DOC_SCHEMA), weights_df, n_blocks=31, block_size=4
    ).collect()
    scheduled_rows = sorted(
        (row for row in mixed_rows if row.position is not None),
        key=lambda row: row.position,
    )
    assert [row.position for row in scheduled_rows] == list(range(124))
    sources = {"1": None, "2": "", "3": "web"}
    expected = [
        (slot, sources[s], *window)
        for slot, s, _, *window in compute_reference_schedule(
            {"1": 5, "2": 1, "3": 3}, 31
        )
    ]
    assert to_multiset(
        (row.slot, row.document.source, row.release, row.deadline)
        for row in scheduled_rows
    ) == to_multiset(expected * 4)
    assert to_multiset(
        row.document[:3] for row in mixed_rows if not row.epoch
    ) == to_multiset(rows)
    assert [row.epoch for row in scheduled_rows if row.document.source is None][:5] == [
        0,
        0,
        1,
        1,
        2,
    ]
    assert {row.document.source: row.target_share for row in mixed_rows} == {
        "web": 3 / 9,
        None: 5 / 9,
        "": 1 / 9,
        "unweighted": 0,
    }


def test_mix_supports_weighting_by_character_count(spark):
    rows = [
        (i, "long", "x" * 50) if i < 9 else (i, "short", "y" * 5) for i in range(108)
    ]
    weights_df = mixing.create_weight_table(spark, {"long": 1, "short": 1})
    mixed_df = mixing.mix(
        table(spark, rows, DOC_SCHEMA),
        weights_df,
        n_blocks=20,
        block_size=20,
        size=length("text"),
    )
    scheduled_rows = (
        mixed_df.filter("position IS NOT NULL")
        .select("position", "document.source")
        .collect()
    )
    assert Counter(row.source for row in scheduled_rows) == {"long": 4, "short": 40}
    assert sorted(row.position for row in scheduled_rows if row.source == "long") == [
        0,
        90,
        200,
        290,
    ]


def test_positions_are_independent_of_partitioning_with_skewed_doc_id(spark):
    def collect_positions(n_partitions: int) -> list:
        range_df = spark.range(45_000, numPartitions=n_partitions)
        documents_df = range_df.selectExpr(
            "if(id % 3 = 0, 7, id) AS doc_id",
            "string(id % 2) AS source",
            "string(id) AS text",
        )
        with session_settings(
            spark, {"spark.sql.shuffle.partitions": str(n_partitions)}
        ):
            mixed_df = mixing.mix(
                documents_df, mixing.temperature_weights(documents_df)
            )
            return sorted(mixed_df.select("position", "document.text").collect())

    actual = collect_positions(3)
    assert (
        [row.position for row in actual]
        == sorted(int(row.text) for row in actual)
        == list(range(45_000))
    )
    assert 250 < sum(int(row.text) % 3 == 0 for row in actual[:1_000]) < 420
    assert actual == collect_positions(5)


def test_mix_meets_target_shares_for_30000_sources(spark):
    source_expr = "if(id < 20000, 'small ' || id, 'large ' || id DIV 16) AS source"
    documents_df = spark.range(180_000).selectExpr("id AS doc_id", source_expr)
    scheduled_df = mixing.mix(
        documents_df, mixing.temperature_weights(documents_df)
    ).filter("position IS NOT NULL")
    source_counts_df = scheduled_df.groupBy("document.source", "target_share").agg(
        count("*").alias("n_uses")
    )
    summary_df = source_counts_df.groupBy(
        expr("left(source, 5)"), "target_share", "n_uses"
    ).count()
    assert to_multiset(summary_df) == to_multiset(
        [("small", 1 / 60_000, 3, 20_000), ("large", 4 / 60_000, 12, 10_000)]
    )


def test_query_weights_sources_by_square_root_of_size(spark, tmp_path):
    sources = ["web"] * 81 + ["books"] * 16 + ["code"]
    corpus_dir = write_corpus(
        spark,
        tmp_path,
        documents=[(i, "", "aa", source, 0) for i, source in enumerate(sources)],
    )
    mixed_df = queries.source_mix(spark, corpus_dir)
    mixed_rows = mixed_df.collect()
    scheduled_rows = [
        (row.position, row.source, row.release, row.deadline)
        for row in mixed_rows
        if row.position is not None
    ]
    expected = compute_reference_schedule(
        {"web": 9, "books": 4, "code": 1}, len(sources)
    )
    assert sorted(scheduled_rows) == [
        (slot, source, *window) for slot, source, _, *window in expected
    ]
    assert sorted(
        (row.doc_id, row.source) for row in mixed_rows if not row.epoch
    ) == list(enumerate(sources))
    plan = mixed_df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan


def test_rejects_negative_weights(spark):
    with pytest.raises(ValueError, match="not negative"):
        pfair.StreamShares.of(
            create_small_table(
                spark, [("a", 1.0), ("b", -1.0)], "stream string, weight double"
            )
        )
