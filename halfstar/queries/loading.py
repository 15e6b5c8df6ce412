"""Queries that ingest raw exports and parse them into typed, joined rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from halfstar.functions.ratings import RATING_COLUMNS
from halfstar.operators.joins import join_catalog
from halfstar.plans import ledger
from halfstar.plans.load import extract_member
from halfstar.plans.merge import split_log_into_batches
from halfstar.queries.inputs import read_ratings_and_movies
from halfstar.sources.archives import RATINGS_MEMBER, unpack_archives
from halfstar.sources.lines import drop_carriage_returns, parse_movies, parse_ratings
from halfstar.sources.scratch import create_scratch_folder
from halfstar.sources.store import TableStore
from halfstar.sources.tables import read_table


def scan_archive_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the numbered lines of the ratings file from each readable archive."""
    return extract_member(
        read_table(spark, folder, "rating_archives"),
        create_scratch_folder(spark, "member"),
    ).read("lines")


def archive_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each archive is readable and contains the ratings file, along with that file's line count."""
    archives = unpack_archives(
        read_table(spark, folder, "rating_archives"), "archive_id", [RATINGS_MEMBER]
    )
    return archives.report(RATINGS_MEMBER).drop("problem")


def load_new_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the archives in three incremental runs, in arrival order, and return the ingestion ledger."""
    output_folder = create_scratch_folder(spark, "ledger")
    for archives in split_log_into_batches(
        read_table(spark, folder, "rating_archives"), "archive_id", 3
    ).values():
        ledger.load_new_archives(archives, output_folder)
    return (
        TableStore(spark, output_folder)
        .read("ledger")
        .select("archive_id", "status", "n_rating_lines", "n_movie_lines")
    )


def parse_rating_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each rating line into typed columns, with a status giving the reason for any parse failure."""
    lines = drop_carriage_returns(read_table(spark, folder, "rating_lines"))
    return parse_ratings(lines).select("line_id", *RATING_COLUMNS, "status")


PARSE_RATING_LINES_SQL = r"""
WITH fields AS (
    SELECT line_id, [trim(field, ' ') FOR field IN string_split(regexp_replace(line, '\r$', ''), '::')] AS f
    FROM rating_lines
), checked AS (
    SELECT *, CASE WHEN len(f) != 4 THEN 'field_count'
                   WHEN list_bool_and([regexp_full_match(x, '[0-9]{1,18}|NA|') FOR x IN [f[1], f[2], f[4]]])
                        AND regexp_full_match(f[3], '-?[0-9]{1,18}(\.[0-9]+)?|NA|') THEN 'ok'
                   ELSE 'bad_value' END AS status,
           CASE WHEN status = 'ok' THEN f END AS v
    FROM fields
)
SELECT line_id, try_cast(v[1] AS BIGINT) AS user_id, try_cast(v[2] AS BIGINT) AS movie_id,
       try_cast(v[3] AS DOUBLE) AS rating, try_cast(v[4] AS BIGINT) AS ts, status
FROM checked
"""


def parse_movie_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each movie line into movie ID, title and genres."""
    lines = drop_carriage_returns(read_table(spark, folder, "movie_lines"))
    return parse_movies(lines).select("line_id", "movie_id", "title", "genres")


PARSE_MOVIE_LINES_SQL = r"""
SELECT line_id, CASE WHEN regexp_full_match(f[1], ' *[0-9]{1,18} *') THEN trim(f[1])::BIGINT END AS movie_id,
       coalesce(f[2], '') AS title, coalesce(array_to_string(f[3:], '::'), '') AS genres
FROM (SELECT line_id, string_split(regexp_replace(line, '\r$', ''), '::') AS f FROM movie_lines)
"""


def enrich_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Left join the ratings to the movie catalog to add title and genres."""
    return join_catalog(*read_ratings_and_movies(spark, folder))


ENRICH_RATINGS_SQL = (
    "SELECT ratings.*, title, genres FROM ratings LEFT JOIN movies USING (movie_id)"
)
