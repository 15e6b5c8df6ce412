"""Build a training mix from raw documents: language filtering, deduplication, decontamination and source mixing.

Each stage takes a SparkSession, the previous stage's output and the input table directory.
All stages accept nulls in any column, duplicate rows and empty input, and pass extra columns through
unchanged. Every stage except the last preserves the input columns.
"""

from __future__ import annotations

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from halfstar.llm import decontamination, language, mixing, repeats, simhash
from halfstar.llm.documents import read_corpus_table
from halfstar.session import build_session, session_defaults
from halfstar.sources.scratch import materialize_result, release

# Limit Arrow batches to 2 MB unless the session overrides it, because each batch is held twice in off-heap memory.
_SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "2m"}


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language identifier on ``lang`` and drop texts that are null, have no letters or match no language."""
    with session_defaults(spark, _SMALL_ARROW_BATCH_CONF):
        return language.drop_unidentified(docs, language.fit(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping each group's lowest ``doc_id``. Texts without words form one group."""
    with session_defaults(spark, _SMALL_ARROW_BATCH_CONF):
        return simhash.drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep only the first occurrence of each passage of over 50 words or of 400 bytes, and update ``n_chars``.

    This also deduplicates text shared by near duplicates that the previous stage missed. Documents that
    become blank are dropped; those that were already null or empty are kept.
    """
    with session_defaults(spark, _SMALL_ARROW_BATCH_CONF):
        return repeats.remove_repeats(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share ten consecutive words with a benchmark item or contain a shorter item in full."""
    with session_defaults(spark, _SMALL_ARROW_BATCH_CONF):
        return decontamination.drop_contaminated(
            docs, read_corpus_table(spark, sf_dir, "benchmark")
        )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the corpus into a mix of the same size, weighting each source by the square root of its size.

    Returns one row per position. Adds ``position``, ``slot``, ``epoch`` and ``target_share``, overwriting any
    existing columns with those names.
    """
    mixed_df = mixing.mix(docs, mixing.temperature_weights(docs)).filter(
        "position IS NOT NULL"
    )
    row = col("document")
    for name in ("position", "slot", "epoch", "target_share"):
        row = row.withField(name, col(name))
    return mixed_df.select(row.alias("row")).select("row.*")


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", remove_repeated_passages),
    ("decontamination", drop_contaminated),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each as Parquet in the shared scratch directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous_docs = docs
        docs = materialize_result(partial(stage, spark, docs, sf_dir))
        release(previous_docs)
    return docs


def main(argv: list[str] | None = None) -> None:
    """Run the pipeline and write the mix to a new directory, sorted by ``position``."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--tables",
        required=True,
        help="folder with documents.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "--output", required=True, help="folder for the mix; it must not exist yet"
    )
    args = parser.parse_args(argv)
    run(build_session(), args.tables).orderBy("position").write.parquet(args.output)


if __name__ == "__main__":
    main()
