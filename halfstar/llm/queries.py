"""Predefined corpus queries. Each takes a session and the folder containing the tables, and reads them in full."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    get,
    lit,
    try_add,
    try_multiply,
    try_subtract,
    zip_with,
)

from halfstar.llm import (
    decontamination,
    filter_audit,
    language,
    line_dedup,
    mixing,
    pseudo_likelihood,
    quality,
    repeats,
    simhash,
    toxicity,
    whitening,
)
from halfstar.llm.documents import read_corpus_table
from halfstar.llm.url_filter import classify_urls, create_rule_table
from halfstar.operators.entities import aggregate
from halfstar.operators.joins import lookup_join
from halfstar.sources.scratch import materialize

# Classifiers predict label 1 for scores at or above this threshold.
DECISION_THRESHOLD = 0.3
LOW_QUALITY_SHARE = 0.1
# Each rule is (verdict, host, path prefix).
URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)
# Failure condition per audited filter: too short, repetitive, too much uppercase, markup symbols, or duplicate.
AUDITED_FILTERS = {
    "A": "n_words < 200",
    "B": "100 * n_distinct_words < 50 * n_words",
    "C": "100 * n_capitals > 2 * n_characters",
    "D": "n_symbols > 0",
    "E": "is_copy",
}
N_WHITENED_COMPONENTS = 8
# Fixed-point quantization of embeddings: the scale (steps per unit) and the zero point.
FIXED_POINT_STEPS = 1_024
FIXED_POINT_ZERO = 100_000


def _is_held_out(n_folds: int, fold: int) -> Column:
    """Return whether a row's ``doc_id`` is in the held-out fold. Null ids are never held out."""
    return expr(f"crc32(string(doc_id)) % {n_folds} <=> {fold}")


def _select_predictions(
    scored_df: DataFrame, held_out: Column, *extra_cols: str
) -> DataFrame:
    predicted = (col("score") >= DECISION_THRESHOLD).cast("int")
    return scored_df.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        *extra_cols,
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(
        read_corpus_table(spark, folder, "documents")
    )
    return groups.withColumn(
        "fingerprint", expr("lower(lpad(hex(fingerprint), 16, '0'))")
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score document quality, training on four of five folds, and flag documents above the bottom decile."""
    held_out = _is_held_out(5, 0)
    features = quality.extract_features(read_corpus_table(spark, folder, "documents"))
    preferences = quality.preferences_from_labels(
        read_corpus_table(spark, folder, "labels").filter(~held_out)
    )
    scored_df = quality.score(
        features, quality.fit(features, preferences), LOW_QUALITY_SHARE
    )
    return _select_predictions(scored_df, held_out, "strength", "keep")


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, training on two of three folds, and flag those too far from any language."""
    held_out = _is_held_out(3, 1)
    documents = read_corpus_table(spark, folder, "documents")
    predictions = language.identify_languages(
        documents, language.fit(documents.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def pseudo_likelihood_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's masked pseudo-likelihood under a network trained on the whole corpus."""
    documents = read_corpus_table(spark, folder, "documents")
    return pseudo_likelihood.score(documents, pseudo_likelihood.fit(documents))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score and toxic spans, training on the labels of three of four folds."""
    held_out = _is_held_out(4, 2)
    documents = read_corpus_table(spark, folder, "documents")
    model = toxicity.fit(
        documents, read_corpus_table(spark, folder, "labels").filter(~held_out)
    )
    return _select_predictions(toxicity.score(documents, model), held_out, "spans")


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's count of words that overlap a benchmark passage, and a digest of the matched item ids."""
    documents, benchmark = (
        read_corpus_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_contamination(documents, benchmark).selectExpr(
        "doc_id",
        "n_words",
        "aggregate(spans, 0L, (n, span) -> n + span.end - span.start) AS n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(CAST(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "size(spans) > 0 AS contaminated",
    )


BENCHMARK_OVERLAP_SQL = r"""
WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
        UNION ALL SELECT true, item_id, text FROM benchmark)),
items AS (SELECT *, least(len(words), 10) AS width FROM texts WHERE is_item AND len(words) > 0),
sized AS (FROM items UNION ALL FROM texts, (SELECT DISTINCT width FROM items) WHERE NOT is_item),
windows AS (
    SELECT is_item, id, width, unnest(range(1, len(words) - width + 2)) AS start,
        unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS passage
    FROM sized),
hits AS (
    SELECT d.id, i.id::VARCHAR AS item, unnest(range(d.start, d.start + d.width)) AS word
    FROM windows d JOIN windows i USING (passage) WHERE i.is_item AND NOT d.is_item),
found AS (SELECT id, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item)) AS items FROM hits GROUP BY id)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, found.id IS NOT NULL AS contaminated
FROM texts LEFT JOIN found USING (id) WHERE NOT is_item
"""


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's verdict under ``URL_RULES``. Pages that match no rule are allowed."""
    return classify_urls(
        read_corpus_table(spark, folder, "pages"), create_rule_table(spark, URL_RULES)
    )


URL_VERDICTS_SQL = f"""
WITH rules(verdict, host, path) AS (VALUES {", ".join(map(repr, URL_RULES))}),
urls AS (
    SELECT page_id, regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host
    FROM pages)
SELECT page_id, u.host, u.path, r.host || r.path AS rule, coalesce(r.verdict, 'allow') AS verdict
FROM urls u LEFT JOIN rules r ON ends_with('.' || u.host, '.' || r.host) AND starts_with(u.path, r.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return document positions in a corpus-sized mix that weights each source by the square root of its size."""
    documents = read_corpus_table(spark, folder, "documents").select("doc_id", "source")
    return mixing.mix(documents, mixing.temperature_weights(documents)).selectExpr(
        "document.*", "* EXCEPT (document)"
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's count of bytes in repeated 400-byte substrings, and a digest of the remaining text.

    The last three columns also count repeated passages of over 50 words, regardless of their length in bytes.
    """
    return repeats.find_repeats(
        read_corpus_table(spark, folder, "documents")
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
        "n_bytes - length(rest) AS n_passage_bytes",
        "bigint(size(passages)) AS n_passages",
        "sha2(rest, 256) AS rest_sha256",
    )


def common_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's count of lines that occur in ten or more documents, and a digest of its other lines."""
    deduplicated_df = line_dedup.find_common_lines(
        read_corpus_table(spark, folder, "documents")
    )
    return deduplicated_df.selectExpr(
        "doc_id", "n_lines", "n_dropped", "sha2(kept, 256) AS kept_sha256"
    )


COMMON_LINES_SQL = r"""
WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents),
lines AS (SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS number FROM split),
keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines),
judged AS (SELECT *, key != '' AND count(DISTINCT doc_id) OVER (PARTITION BY key) >= 10 AS is_common FROM keyed)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (is_common) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (NOT is_common), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """Count removals per source at each step of every ``AUDITED_FILTERS`` ordering, including good and toxic ones."""
    metrics = filter_audit.compute_document_metrics(
        read_corpus_table(spark, folder, "documents"), "source"
    )
    label_aggs = {"good": "any(quality = 1)", "toxic": "any(toxic = 1)"}
    labelled_df = lookup_join(
        metrics,
        aggregate(read_corpus_table(spark, folder, "labels"), ["doc_id"], **label_aggs),
        "doc_id",
    )
    fail_conditions = {
        name: expr(condition) for name, condition in AUDITED_FILTERS.items()
    }
    tracked_labels = {label: col(label) for label in label_aggs}
    return filter_audit.audit_filters(
        labelled_df, fail_conditions, expr("coalesce(source, '')"), tracked_labels
    ).steps()


FILTER_INTERACTIONS_SQL = r"""
WITH RECURSIVE orders(filter_order) AS (
    SELECT '' UNION ALL
    SELECT filter_order || name FROM orders, unnest(['A', 'B', 'C', 'D', 'E']) t(name)
    WHERE NOT contains(filter_order, name)),
steps AS (
    SELECT filter_order, step::INT AS step, filter_order[step] AS name, left(filter_order, step - 1) AS earlier
    FROM orders, range(1, 6) t(step) WHERE length(filter_order) = 5),
texts AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS body, quality, toxic,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents LEFT JOIN labels USING (doc_id)),
judged AS (
    SELECT part, quality, toxic, concat(
        if(len(words) < 200, 'A', ''),
        if(100 * len(list_distinct(words)) < 50 * len(words), 'B', ''),
        if(100 * len(regexp_extract_all(body, '[A-Z]')) > 2 * length(body), 'C', ''),
        if(regexp_matches(body, '[#$%&*|]'), 'D', ''),
        if(doc_id > min(doc_id) OVER (PARTITION BY body), 'E', '')) AS failed
    FROM texts),
walked AS (
    SELECT *, contains(failed, name) AS fails, translate(failed, earlier, '') != failed AS gone FROM judged, steps),
counted AS (
    SELECT part, filter_order, step, name, count(*) FILTER (NOT fails AND NOT gone) AS kept,
        count(*) FILTER (fails AND NOT gone) AS removed, count(*) FILTER (fails AND gone) AS redundant,
        count(*) FILTER (failed = name) AS unique_fails,
        count(*) FILTER (fails AND NOT gone AND quality = 1) AS good_lost,
        count(*) FILTER (fails AND NOT gone AND toxic = 1) AS toxic_lost
    FROM walked GROUP BY ALL)
SELECT * EXCLUDE (name), (sum(removed) OVER (PARTITION BY part, name))::BIGINT AS shapley FROM counted
"""


def _squared_deviation(levels_col: str, moments: whitening.Moments) -> Column:
    """Sum ``(n * level - sum of all levels) ** 2`` over all dimensions. The result is null on 64-bit overflow."""
    sums = lit([int(total) for total in moments.sums if abs(total) < 2**53]).cast(
        "array<bigint>"
    )
    diffs = zip_with(
        levels_col,
        sums,
        lambda x, total: try_subtract(try_multiply(x, lit(moments.n)), total),
    )
    return F.aggregate(
        diffs,
        lit(0).cast("bigint"),
        lambda acc, diff: try_add(acc, try_multiply(diff, diff)),
    )


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top eight whitened components of each finite embedding, and their covariance's error from identity.

    Entries are quantized to fixed point, so each vector's ``deviation`` from the mean is an integer.
    """
    quantize_sql = (
        f"try_add(floor({FIXED_POINT_STEPS} * double(entry)), {FIXED_POINT_ZERO})"
    )
    finite_df = read_corpus_table(spark, folder, "embeddings").filter(
        whitening.is_finite("embedding")
    )
    vectors = finite_df.selectExpr(
        "vec_id", f"transform(embedding, entry -> {quantize_sql}) AS levels"
    )
    model = whitening.fit(vectors, "levels", N_WHITENED_COMPONENTS)
    deviation = _squared_deviation("levels", model.moments).alias("deviation")
    whitened_df = materialize(
        vectors.select("vec_id", deviation, model.whiten("levels").alias("coordinates"))
    )
    return whitened_df.selectExpr(
        "*", "posexplode(coordinates) AS (position, whitened)"
    ).select(
        "vec_id",
        (col("position") + 1).alias("component"),
        lit(model.moments.n).cast("bigint").alias("n"),
        "deviation",
        "whitened",
        get(lit(model.explained.tolist()).cast("array<double>"), "position").alias(
            "explained"
        ),
        lit(whitening.moments(whitened_df, "coordinates").identity_error).alias(
            "identity_error"
        ),
    )
