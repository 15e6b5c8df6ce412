"""Apply URL allow and block rules using Bloom filter cascades instead of a join.

A rule consists of a host and a path prefix, and its key is their concatenation. One cascade finds the suffixes of
a URL's host that have rules. Only those suffixes are combined with the URL's path prefixes, at the lengths used by
the rules, and a second cascade checks which of the resulting keys are rules. Each cascade is built over every key
the pages will look up, so there are no false positives, and the pages are never shuffled.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    call_function,
    coalesce,
    col,
    concat,
    explode,
    expr,
    flatten,
    from_json,
    greatest,
    isnull,
    left,
    lit,
    regexp_extract,
    struct,
    transform,
    translate,
    when,
)

from halfstar.llm.bloom_cascade import BloomCascade
from halfstar.sources.scratch import materialize, materialize_and_measure, release

# Three cascades are shipped with the tasks, each under 16 bytes per rule. Larger rule sets take multiple passes.
RULES_PER_PASS = 2_000_000

# Maps the number of labels in a rule's host to the path lengths of the rules with that label count.
_RuleShapes = dict[int, list[int]]


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a DataFrame of ``verdict``, ``host`` and ``path`` from a small collection of rules."""
    rules_array = from_json(lit(json.dumps(list(rules))), "array<array<string>>")
    rules_df = spark.range(1, numPartitions=1).select(
        explode(rules_array).alias("rule")
    )
    return rules_df.selectExpr(
        "rule[0] AS verdict", "rule[1] AS host", "rule[2] AS path"
    )


def _lower_ascii(text: Column | str) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)


def _parse_urls(pages_df: DataFrame) -> DataFrame:
    host, path = (
        regexp_extract(coalesce("url", lit("")), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    return pages_df.select(
        "page_id", _lower_ascii(host).alias("host"), path.alias("path")
    )


def _prepare_rules(rules_df: DataFrame) -> DataFrame:
    """Normalise and deduplicate the rules, dropping invalid ones.

    Returns ``key``, ``host``, ``shape`` (host label count and path length) and a ``blocks`` flag.
    """
    cleaned_df = rules_df.select(
        "verdict",
        _lower_ascii("host").alias("host"),
        coalesce("path", lit("")).alias("path"),
    )
    valid_df = cleaned_df.filter(
        "verdict IN ('allow', 'block') AND host RLIKE '^[^/]+$' AND left(path, 1) IN ('', '/')"
    )
    shape = expr("array(size(split(host, '[.]')), length(path)) AS shape")
    grouped = valid_df.groupBy(concat("host", "path").alias("key"), "host", shape)
    return grouped.agg(expr("any(verdict = 'block') AS blocks"))


def _group_shapes_by_label_count(pairs: Iterable[list[int]]) -> _RuleShapes:
    shapes: _RuleShapes = {}
    for n_labels, length in sorted(map(tuple, pairs)):
        shapes.setdefault(n_labels, []).append(length)
    return shapes


def _host_suffixes(shapes: _RuleShapes) -> Column:
    """Return the ``host`` suffixes that could match a rule, each as a ``key`` with the path ``lengths`` to check."""

    def build_suffix(shape: Column) -> Column:
        key = call_function(
            "substring_index", col("host"), lit("."), -shape["n_labels"]
        )
        return struct(key.alias("key"), shape["lengths"].alias("lengths"))

    shapes_json = json.dumps(
        [
            {"n_labels": n_labels, "lengths": lengths}
            for n_labels, lengths in shapes.items()
        ]
    )
    return transform(
        from_json(lit(shapes_json), "array<struct<n_labels int, lengths array<int>>>"),
        build_suffix,
    )


def _candidate_rules(suffixes: Column) -> Column:
    """Combine host suffixes with prefixes of the row's ``path`` into candidate structs that sort by precedence."""

    def add_path_prefixes(suffix: Column) -> Column:
        def build_candidate(length: Column) -> Column:
            host_length = F.length(suffix["key"])
            key = concat(suffix["key"], left("path", length))
            return struct(
                (host_length + length).alias("length"),
                host_length.alias("host_length"),
                key.alias("key"),
            )

        return transform(
            F.filter(suffix["lengths"], lambda length: length <= F.length("path")),
            build_candidate,
        )

    return flatten(transform(suffixes, add_path_prefixes))


def _filter_listed_records(
    records: Column, keys_df: DataFrame, urls_df: DataFrame, max_records: int
) -> Column:
    """Keep the ``records`` whose ``key`` is in ``keys_df``, using a cascade built over all records of ``urls_df``."""
    cascade = BloomCascade.build(
        keys_df, urls_df.select(explode(records["key"]).alias("key")), max_records
    )
    return F.filter(records, lambda record: cascade.contains(record["key"]))


def _best_rule(
    urls_df: DataFrame, n_urls: int, rules_df: DataFrame, shapes: _RuleShapes
) -> Column:
    """Return the highest-precedence matching rule and whether it blocks, using one cascade per membership test."""
    hosts_df = rules_df.selectExpr("host AS key").distinct()
    suffixes = _filter_listed_records(
        _host_suffixes(shapes), hosts_df, urls_df, n_urls * len(shapes)
    )
    matches = _filter_listed_records(
        _candidate_rules(suffixes),
        rules_df,
        urls_df,
        n_urls * sum(map(len, shapes.values())),
    )
    block_cascade = BloomCascade.build(
        rules_df.filter("blocks"), rules_df, rules_df.count()
    )
    return array_max(
        transform(
            matches,
            lambda rule: rule.withField("blocks", block_cascade.contains(rule["key"])),
        )
    )


def classify_urls(
    pages_df: DataFrame,
    rules_df: DataFrame,
    default: str = "allow",
    rules_per_pass: int = RULES_PER_PASS,
) -> DataFrame:
    """Return each page's ``page_id``, ``host``, ``path``, deciding ``rule`` (or null) and ``verdict``.

    The host follows the first ``://`` in ``url`` and is ASCII-lowercased; the path ends at ``?`` or ``#``.
    Both are empty if the URL is null or has no ``://``. A rule (``verdict`` allow or block, ``host``, ``path``)
    matches its host and all subdomains when its path is a prefix of the URL's path; a null path counts as empty.
    The longest match takes precedence, then the longer host, then block over allow. Rules without a host or
    verdict are ignored. Unmatched pages get the ``default`` verdict. Duplicate pages are kept, and other columns
    are ignored.
    """
    if default not in ("allow", "block"):
        raise ValueError("the default verdict must be 'allow' or 'block'")
    valid_rules_df, stats = materialize_and_measure(
        _prepare_rules(rules_df), n="count(*)", shapes="collect_set(shape)"
    )
    urls_df = _parse_urls(pages_df)
    n_pages = pages_df.count()
    n_passes = max(math.ceil(stats["n"] / rules_per_pass), 1)
    for pass_index in range(n_passes):
        pass_rules_df = valid_rules_df.filter(
            f"pmod(xxhash64(key), {n_passes}) = {pass_index}"
        )
        best = _best_rule(
            urls_df,
            n_pages,
            pass_rules_df,
            _group_shapes_by_label_count(stats["shapes"]),
        )
        previous_df = urls_df
        urls_df = urls_df.withColumn(
            "best", greatest("best", best) if pass_index else best
        )
        if pass_index + 1 < n_passes:
            urls_df = materialize(urls_df)
            release(previous_df)
    release(valid_rules_df)
    verdict = (
        when(isnull("best"), default)
        .when(col("best.blocks"), "block")
        .otherwise("allow")
    )
    return urls_df.select(
        "page_id",
        "host",
        "path",
        col("best.key").alias("rule"),
        verdict.alias("verdict"),
    )
