"""Load a zipped or plain-text export into a single ratings table enriched with title and genres.

Output tables:

* ``ratings``: accepted rating lines left-joined to movie lines on movie id. Duplicates and out-of-scale
  ratings are kept, and ratings with no matching movie have a null title and genres.
* ``rejected_lines``: lines that failed to parse, with their ``kind``, file and ``reason``.
* ``repeated_movies``: duplicate movie ids, which fan out their ratings in the join.
* ``rejected_archives`` (zipped exports only): unreadable and duplicate archives.
* ``skipped_files`` (plain exports only): files that were not read, with their ``kind``, ``path`` and ``reason``.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from halfstar.functions.ratings import RATING_COLUMNS
from halfstar.operators.entities import aggregate
from halfstar.operators.joins import join_catalog
from halfstar.session import run_concurrently, session_defaults
from halfstar.sources.archives import (
    MOVIES_MEMBER,
    RATINGS_MEMBER,
    ArchiveFolder,
    classify_archives,
    coalesce_small_files,
    unpack_archives,
)
from halfstar.sources.lines import (
    filter_accepted,
    nullify_accepted_lines,
    parse_movies,
    parse_ratings,
    list_skipped_files,
    read_lines,
    rejected,
)
from halfstar.sources.scratch import materialize, release
from halfstar.sources.store import Commit, TableStore

# Keep one writer open per status partition so that tasks can skip the sort before writing.
_CONCURRENT_WRITER_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "4"}


def parse_and_write_lines(
    commit: Commit, rating_lines: DataFrame, movie_lines: DataFrame
) -> None:
    """Parse rating and movie lines once, then write the joined ratings, rejected lines and duplicate movie ids."""
    parsed_dfs = (
        nullify_accepted_lines(lines)
        for lines in (parse_ratings(rating_lines), parse_movies(movie_lines))
    )
    # Partition by status so that the few rejected lines can be read without scanning the accepted ones.
    write_tasks = (
        partial(materialize, lines, partition_by=["status"]) for lines in parsed_dfs
    )
    with session_defaults(commit.store.spark, _CONCURRENT_WRITER_CONF):
        ratings, movies = run_concurrently(commit.store.spark, *write_tasks)
    rejected_ratings = rejected(ratings).selectExpr("'rating' AS kind", "*")
    commit.replace_all(
        ratings=join_catalog(
            filter_accepted(ratings).select(*RATING_COLUMNS), filter_accepted(movies)
        ),
        rejected_lines=rejected_ratings.unionByName(
            rejected(movies).selectExpr("'movie' AS kind", "*")
        ),
        repeated_movies=aggregate(
            filter_accepted(movies), ["movie_id"], n_listings="count(*)"
        ).filter("n_listings > 1"),
    )
    release(ratings, movies)


def write_archives(
    commit: Commit, archives: ArchiveFolder, ratings_member: str, movies_member: str
) -> None:
    """Unpack each archive once and load the ratings and movies members, skipping duplicate or incomplete archives."""
    with coalesce_small_files(commit.store.spark):
        unpacked = unpack_archives(
            archives.read(), "file_name", [ratings_member, movies_member]
        ).stored()
    not_loaded = classify_archives(unpacked.manifest(), "file_name").filter(
        "status != 'loaded'"
    )
    skipped = commit.replace("rejected_archives", not_loaded)
    parse_and_write_lines(
        commit,
        unpacked.lines(ratings_member, skipped),
        unpacked.lines(movies_member, skipped),
    )
    release(unpacked.pieces)


def load_archives(
    spark: SparkSession,
    archive_folder: str,
    output: str,
    ratings_member: str = RATINGS_MEMBER,
    movies_member: str = MOVIES_MEMBER,
) -> TableStore:
    """Load a folder of zip files. Ratings are joined to the movies from all archives."""
    store = TableStore(spark, output)
    with store.commit() as commit:
        write_archives(
            commit,
            ArchiveFolder.open(spark, archive_folder),
            ratings_member,
            movies_member,
        )
    return store


def load_text_files(
    spark: SparkSession, ratings_folder: str, movies_folder: str, output: str
) -> TableStore:
    """Load a folder of rating files and a folder of movie files."""
    store = TableStore(spark, output)
    with store.commit() as commit:
        skipped = list_skipped_files(spark, ratings_folder).selectExpr(
            "'rating' AS kind", "*"
        )
        skipped = skipped.union(
            list_skipped_files(spark, movies_folder).selectExpr("'movie'", "*")
        )
        commit.replace("skipped_files", skipped)
        parse_and_write_lines(
            commit,
            read_lines(spark.read, ratings_folder),
            read_lines(spark.read, movies_folder),
        )
    return store


def extract_member(
    archives: DataFrame, output: str, member: str = RATINGS_MEMBER
) -> TableStore:
    """Extract ``member`` from each (``archive_id``, ``content``) row into numbered ``lines`` and a per-archive ``report``."""
    store = TableStore(archives.sparkSession, output)
    unpacked = unpack_archives(archives, "archive_id", [member]).stored()
    with store.commit() as commit:
        commit.replace_all(lines=unpacked.lines(member), report=unpacked.report(member))
    release(unpacked.pieces)
    return store
