"""Small test corpora and helpers. All text, languages and insults here are synthetic."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from halfstar.llm.documents import SCHEMAS
from halfstar.sources.tables import create_small_table

SYLLABLES = {
    "aa": "ka lo mi ne su ta ri po an el".split(),
    "bb": "schä ung ver ich dor wü ten grz be ost".split(),
    "cc": "qué ois eau lle çon je ux fra vi è".split(),
}
# Column names the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMN_NAMES = (
    "key",
    "row",
    "score",
    "spans",
    "fingerprint",
    "position",
    "place",
    "document",
    "_salt",
    "odd.name",
)


def generate_text(seed: int, n_words: int, lang: str = "aa") -> str:
    """Generate ``n_words`` random words of two to four syllables each."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4)))
        for _ in range(n_words)
    )


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering nulls, empty, blank and very long texts, duplicate rows, duplicate IDs and boundary IDs."""
    duplicate_text = generate_text(901, 90)
    return [
        (9_001, None),
        (9_002, ""),
        (9_003, " \t\r\n\x0b\x0c"),
        (9_004, "12 34 !!"),
        (9_005, generate_text(902, 45_000)),
        (9_006, duplicate_text),
        (9_006, duplicate_text),
        (9_007, generate_text(903, 70)),
        (9_007, generate_text(904, 70)),
        (None, generate_text(905, 70)),
        (None, None),
        (-(2**63), "ÀB\u00a0c \x00 İx 😀"),
        (2**63 - 1, "kalo"),
    ]


def table(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = "doc_id bigint, text string",
) -> DataFrame:
    """Create a DataFrame coalesced to three partitions, with extra columns to expose name collisions."""
    return (
        create_small_table(spark, rows, schema)
        .coalesce(3)
        .withColumns({name: lit("extra") for name in CONFLICTING_COLUMN_NAMES})
    )


def read_sample_rows(folder: str, name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a table as tuples, sorted by the first column."""
    arrow_table = pq.read_table(
        Path(folder) / f"{name}.parquet", columns=list(columns)
    ).sort_by(columns[0])
    return [tuple(row.values()) for row in arrow_table.to_pylist()]


def write_corpus(
    spark: SparkSession, folder: Path, **tables: Iterable[Sequence]
) -> str:
    """Write the given corpus tables as Parquet and return the folder path."""
    for name, rows in tables.items():
        create_small_table(spark, rows, SCHEMAS[name]).write.parquet(
            f"{folder}/{name}.parquet"
        )
    return str(folder)


def to_multiset(rows: DataFrame | Iterable[Sequence]) -> Counter:
    """Return the rows as a multiset, converting nested arrays and structs to tuples."""

    def to_hashable(value: object) -> object:
        return (
            tuple(map(to_hashable, value)) if isinstance(value, list | tuple) else value
        )

    return Counter(
        map(to_hashable, rows.collect() if isinstance(rows, DataFrame) else rows)
    )


def positions_to_ranges(positions: set[int]) -> list[tuple[int, int]]:
    """Merge consecutive positions into maximal half-open ranges."""
    starts, ends = (
        sorted(p for p in positions if p + offset not in positions)
        for offset in (-1, 1)
    )
    return [(start, end + 1) for start, end in zip(starts, ends)]


def run_sql(sql: str, folder: str) -> pa.Table:
    """Run a DuckDB query with the folder's corpus tables registered as views."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(str(Path(folder) / f"{name}.parquet")).create_view(
                name
            )
        return connection.sql(sql).to_arrow_table()
