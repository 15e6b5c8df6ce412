"""Utilities for reading a corpus, processing its texts in batches, and applying the results to its rows."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    isnull,
    length,
    lpad,
    struct,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from halfstar.llm.texts import iter_chunk_slices
from halfstar.operators.joins import lookup_join

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "embeddings": "vec_id bigint, embedding array<float>",
    "pages": "page_id bigint, url string, html string",
}
# Limits on the chunk a task processes at a time. A longer text gets its own chunk and is processed in segments.
CHUNK_BYTES = 1 << 18
CHUNK_ROWS = 256

Batches = Iterator[pa.RecordBatch]


def read_corpus_table(
    spark: SparkSession, base_path: str, table_name: str
) -> DataFrame:
    """Read ``<base_path>/<table_name>.parquet``, which may be a single file or a directory."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{base_path}/{table_name}.parquet"
    )


def text_bytes() -> Column:
    """Return the ``text`` column as UTF-8 bytes, treating null as empty."""
    return expr("binary(coalesce(text, '')) AS text")


def row_key() -> Column:
    """Build a binary ``key`` from ``doc_id`` and a hash of ``text``. Keys sort in ``doc_id`` order, nulls last."""
    key_parts = ("coalesce(doc_id ^ shiftleft(1L, 63), -1L)", "xxhash64(doc_id, text)")
    return unhex(
        concat(*(lpad(F.hex(expr(part)), 16, "0") for part in key_parts))
    ).alias("key")


def pack_rows(documents: DataFrame) -> DataFrame:
    """Return each row's ``key``, with its columns nested in a ``row`` struct to avoid column name collisions."""
    return documents.select(row_key(), struct("*").alias("row"))


def unpack_with_text(packed_df: DataFrame, new_text: Column) -> DataFrame:
    """Unpack ``row`` and update ``text`` and ``n_chars``. A null ``new_text`` is a no-op; a blank one drops the row."""
    row_schema = packed_df.schema["row"].dataType
    updated_row = col("row").withField("text", col("new"))
    if "n_chars" in row_schema.names:
        updated_row = updated_row.withField(
            "n_chars", length("new").cast(row_schema["n_chars"].dataType)
        )
    non_blank_df = packed_df.select("row", new_text.alias("new")).where(
        r"(new RLIKE '\\S') IS NOT FALSE"
    )
    return non_blank_df.select(
        when(isnull("new"), col("row")).otherwise(updated_row).alias("row")
    ).select("row.*")


def exclude_documents(documents: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Return the documents whose :func:`row_key` is not in ``excluded_keys``."""
    return lookup_join(
        pack_rows(documents), excluded_keys.select("key").distinct(), "key", "left_anti"
    ).select("row.*")


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Split batches into bounded chunks, yielding the non-text columns and the :func:`text_bytes` values of each."""
    for batch in batches:
        for chunk_slice in iter_chunk_slices(
            pc.binary_length(batch["text"]).to_numpy(), CHUNK_BYTES, CHUNK_ROWS
        ):
            yield batch[chunk_slice].drop_columns("text"), batch["text"][
                chunk_slice
            ].to_pylist()


def map_texts(
    documents: DataFrame,
    func: Callable[[list[bytes]], Mapping[str, Any]],
    schema: str,
    *passthrough_cols: Column | str,
) -> DataFrame:
    """Apply ``func`` to batches of texts and return ``passthrough_cols`` plus the output columns in ``schema``."""
    input_df = documents.select(*passthrough_cols, text_bytes())
    result_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(result_schema)

    def process_batches(batches: Batches) -> Batches:
        for result, texts in iter_text_chunks(batches):
            columns = func(texts)
            for field in arrow_schema:
                result = result.append_column(
                    field.name, pa.array(columns[field.name]).cast(field.type)
                )
            yield result

    return input_df.mapInArrow(
        process_batches, StructType([*input_df.drop("text").schema, *result_schema])
    )


def sample_labels(labels: DataFrame, label_col: str, max_per_class: int) -> DataFrame:
    """Sample up to ``max_per_class`` ids from each of classes 0 and 1 by hash, returning ``doc_id`` and ``label``.

    Null ids and other label values are ignored. An id with both labels is assigned to class 1.
    """
    valid_df = labels.selectExpr("doc_id", f"int(`{label_col}`) AS label").where(
        "doc_id IS NOT NULL AND label IN (0, 1)"
    )
    deduped_df = valid_df.groupBy("doc_id").agg(F.max("label").alias("label"))
    negatives, positives = (
        deduped_df.where(f"label = {c}")
        .orderBy(xxhash64("doc_id"))
        .limit(max_per_class)
        for c in (0, 1)
    )
    return negatives.union(positives)


def collect_columns(df: DataFrame) -> list[np.ndarray]:
    """Collect each column to the driver as a NumPy array. The DataFrame must be of bounded size."""
    return [column.to_numpy() for column in df.toArrow().columns]
