"""Test URL classification against brute-force rule matching, and the Bloom cascade against exact set membership."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql.functions import col, lit

from halfstar.llm import queries
from halfstar.llm.bloom_cascade import BloomCascade
from halfstar.llm.url_filter import classify_urls, create_rule_table
from tests.compare import assert_same_table
from tests.llm.corpus import to_multiset, run_sql, table

PAGE_SCHEMA = "page_id bigint, url string"
# Synthetic URLs, each with its expected host, path, matched rule and verdict.
URL_CASES = [
    (
        "https://WWW.Example.ORG/es/x?q=/en/1#top",
        "www.example.org",
        "/es/x",
        "example.org/es/",
        "block",
    ),
    ("http://example.org/en/15", "example.org", "/en/15", "example.org/en/1", "block"),
    ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
    ("http://badexample.org/es/", "badexample.org", "/es/", "org/", "allow"),
    ("http://example.org?x=/es/", "example.org", "", None, "allow"),
    ("x://com/de/\nhttp://b.org/", "com", "/de/\nhttp://b.org/", "com/de/", "block"),
    ("http://É.com:80/de/", "É.com:80", "/de/", None, "allow"),
    ("example.org/es/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
    (
        "http://" + "a." * 9_000 + "com/de/",
        "a." * 9_000 + "com",
        "/de/",
        "com/de/",
        "block",
    ),
]


def test_applies_longest_matching_rule_without_join_shuffle_or_python_udf(
    spark, capsys
):
    pages = table(
        spark,
        [(i or None, case[0]) for i, case in enumerate(URL_CASES)] * 2,
        PAGE_SCHEMA,
    )
    classified = classify_urls(
        pages.withColumn("host", lit("extra")),
        create_rule_table(spark, queries.URL_RULES),
    )
    assert to_multiset(classified) == to_multiset(
        [(i or None, *case[1:]) for i, case in enumerate(URL_CASES)] * 2
    )
    classified.explain()
    assert not re.search("Join|Exchange|Python|Arrow", capsys.readouterr().out)


def test_handles_ties_and_invalid_rules_across_multiple_passes(spark):
    rules = [
        ("allow", "A.net", "/"),
        ("block", "net", "/xy"),
        ("allow", "b.net", None),
        ("block", "b.net", ""),
    ]
    rules += [(None, "net", "/"), ("allow", None, "/"), ("allow", "c.n", "et")]
    pages = table(
        spark, enumerate(["s://a.net/xy", "s://b.net", "s://c.net/"]), PAGE_SCHEMA
    )
    classified = classify_urls(
        pages, create_rule_table(spark, rules), default="block", rules_per_pass=2
    )
    expected = [(0, "a.net/", "allow"), (1, "b.net", "block"), (2, None, "block")]
    assert to_multiset(classified.select("page_id", "rule", "verdict")) == to_multiset(
        expected
    )
    assert to_multiset(
        classify_urls(pages, create_rule_table(spark, [])).select("rule", "verdict")
    ) == to_multiset([(None, "allow")] * 3)


def _compute_reference_verdict(host, path, rules):
    matches = [
        (
            len(domain + path_prefix),
            len(domain),
            verdict == "block",
            domain + path_prefix,
            verdict,
        )
        for verdict, domain, path_prefix in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(path_prefix)
    ]
    return max(matches)[-2:] if matches else (None, "allow")


@pytest.mark.parametrize("rules_per_pass", [1_000, 150])
def test_classification_with_random_rules_matches_brute_force(spark, rules_per_pass):
    rng = random.Random(5)

    # Generate URLs from a small alphabet so that rules nest, tie and repeat.
    def make_url_parts(max_labels):
        host = ".".join(
            rng.choices(["a", "b", "ab", "é", "net"], k=rng.randint(1, max_labels))
        )
        return host, ("/" + "".join(rng.choices("x/😀", k=12)))[: rng.randint(0, 12)]

    rules = [(rng.choice(["allow", "block"]), *make_url_parts(3)) for _ in range(300)]
    url_parts = [make_url_parts(5) for _ in range(1_500)]
    pages = table(
        spark,
        [(i, f"s://{host}{path}") for i, (host, path) in enumerate(url_parts)],
        PAGE_SCHEMA,
    )
    classified = classify_urls(
        pages, create_rule_table(spark, rules), rules_per_pass=rules_per_pass
    )
    expected = [
        (i, *parts, *_compute_reference_verdict(*parts, rules))
        for i, parts in enumerate(url_parts)
    ]
    assert len({row[3] for row in expected}) > 50
    assert to_multiset(classified) == to_multiset(expected)


def test_checks_path_prefixes_only_for_hosts_with_rules(spark, monkeypatch):
    original_build = BloomCascade.build
    universe_sizes = []

    def build_spy(listed, universe, n_universe):
        universe_sizes.append(universe.count())
        return original_build(listed, universe, n_universe)

    monkeypatch.setattr(BloomCascade, "build", build_spy)
    rules = create_rule_table(
        spark, [("block", "site7.test", "/" + "p" * n) for n in range(100)]
    )
    pages = spark.range(2_000).selectExpr(
        "id AS page_id", "'s://site' || id || '.test/' || repeat('p', 59) AS url"
    )
    blocked = classify_urls(pages, rules).filter("verdict = 'block'")
    assert to_multiset(blocked.select("page_id", "rule")) == to_multiset(
        [(7, "site7.test/" + "p" * 59)]
    )
    assert universe_sizes == [2_000, 60, 100]


def test_multilevel_bloom_cascade_is_exact_on_its_universe(spark):
    universe = spark.range(60_000).selectExpr(
        "string(id) AS key", "id % 13 = 0 AS is_listed"
    )
    cascade = BloomCascade.build(universe.filter("is_listed"), universe, 60_000)
    assert len(cascade.levels) >= 3
    assert (
        universe.filter(cascade.contains(col("key")) != col("is_listed")).count() == 0
    )


def test_url_verdicts_query_matches_reference_sql(spark, medium_folder):
    assert_same_table(
        queries.url_verdicts(spark, medium_folder),
        run_sql(queries.URL_VERDICTS_SQL, medium_folder),
    )
