"""Tests for line parsing, zip extraction and the load jobs. All input files, including corrupt ones, are synthetic."""

from __future__ import annotations

import io
import zipfile
from collections import Counter

import pytest

from halfstar.plans import ledger
from halfstar.plans.load import load_archives, load_text_files
from halfstar.queries import loading
from halfstar.sources.archives import (
    MOVIES_MEMBER,
    RATINGS_MEMBER,
    ArchiveFolder,
    unpack_archives,
)
from halfstar.sources.lines import drop_carriage_returns, parse_movies, parse_ratings
from halfstar.sources.store import Commit, TableStore
from halfstar.sources.tables import create_small_table
from tests import brute_force
from tests.compare import assert_rows, session_settings
from tests.made_up import (
    EDGE_CASE_MOVIE_LINES,
    EDGE_CASE_RATING_LINES,
    make_edge_case_tables,
    make_zip_archive,
)

EXPECTED_EDGE_CASE_ROWS = [
    (1, 10, 4.5, 1000, "Alpha: One (1999)", "A|B"),
    (1, 10, 4.5, 1000, "Alpha: One (1999)", "A|B"),
    (2, 20, 3.0, 1001, '"Quoted Café (2001)', "C"),
    (7, 30, -1.25, 0, "Odd", "Name::D"),
    (7, 30, -1.25, 0, " Listed twice ", "E"),
    (None, None, None, None, None, None),
    (3, 99, 99.0, 10**18 - 1, None, None),
]


def make_lines_df(spark, lines):
    return drop_carriage_returns(
        create_small_table(spark, [[line] for line in lines], "line string")
    )


def make_archives_df(spark, contents):
    return create_small_table(
        spark, enumerate(contents), "archive_id bigint, content binary"
    )


def test_parse_ratings_reports_failure_reason(spark):
    parsed = parse_ratings(make_lines_df(spark, EDGE_CASE_RATING_LINES)).collect()
    assert [row.status for row in parsed] == ["ok"] * 6 + ["bad_value"] * 14 + [
        "field_count"
    ] * 5
    assert {tuple(row[1:5]) for row in parsed[6:]} == {(None,) * 4}


def test_parse_movies_always_returns_three_fields(spark):
    parsed = [
        tuple(row[1:4])
        for row in parse_movies(
            make_lines_df(spark, EDGE_CASE_MOVIE_LINES[4:])
        ).collect()
    ]
    assert parsed == [
        (40, "Short", ""),
        (50, "", ""),
        (None, "Bad id", "E"),
        (None, "No id", "E"),
        (60, ":Colon", "\r"),
        (None, "", ""),
    ]


@pytest.mark.parametrize("block_bytes", [1, 5, 1_000])
def test_member_lines_are_independent_of_block_size(spark, block_bytes):
    texts = [
        "a\r\nb\n\n\r\nlast",
        "\n",
        "",
        "é語\nlone\rcr\r\r\n",
        "ends in cr\r",
        "x" * 50 + "\n\n",
    ]
    contents = [make_zip_archive(text) for text in texts]
    expected = [
        (archive_id, line_no, line)
        for archive_id, content in enumerate(contents)
        for line_no, line in enumerate(
            brute_force.read_zip_member_lines(content, RATINGS_MEMBER), start=1
        )
    ]
    unpacked = unpack_archives(
        make_archives_df(spark, contents), "archive_id", block_bytes=block_bytes
    )
    assert_rows(unpacked.lines(RATINGS_MEMBER), expected)


def test_corrupt_archives_are_reported_and_yield_no_lines(spark):
    valid_zip = make_zip_archive("1\n2\nmarker\n", stored=True)
    contents = [
        valid_zip,
        valid_zip[:-10],
        valid_zip.replace(b"marker", b"broken"),
        b"",
        make_zip_archive(None, "1"),
        make_zip_archive(""),
    ]
    unpacked = unpack_archives(
        make_archives_df(spark, contents), "archive_id", block_bytes=1
    ).stored()
    statuses = ["ok", "unreadable", "unreadable", "unreadable", "no_member", "ok"]
    assert_rows(
        unpacked.report(RATINGS_MEMBER).drop("problem"),
        zip(range(6), statuses, [3, 0, 0, 0, 0, 0]),
    )
    assert_rows(unpacked.lines(RATINGS_MEMBER).select("archive_id"), [(0,)] * 3)


def test_corruption_is_reported_only_for_requested_members(spark):
    corrupt_notes_zip = make_zip_archive(
        "1\n2\n", stored=True, **{"export/notes.txt": "marker"}
    ).replace(b"marker", b"broken")
    with zipfile.ZipFile(buffer := io.BytesIO(), "w", zipfile.ZIP_BZIP2) as archive:
        archive.writestr(RATINGS_MEMBER, "1\n2\n")
    unpacked = unpack_archives(
        make_archives_df(
            spark, [corrupt_notes_zip, buffer.getvalue().replace(b"BZh", b"???")]
        ),
        "archive_id",
    )
    assert_rows(
        unpacked.report(RATINGS_MEMBER).drop("problem"),
        [(0, "ok", 2), (1, "unreadable", 0)],
    )


def test_every_zip_in_folder_is_read_or_reported(spark, tmp_path):
    (tmp_path / "odd name 100%41+.zip").write_bytes(
        make_zip_archive("x" * 900 + "\ny", stored=True)
    )
    (tmp_path / "cut off.zip").write_bytes(
        make_zip_archive("x" * 900, stored=True)[:700]
    )
    (tmp_path / "small.ZIP").write_bytes(make_zip_archive("z"))
    (tmp_path / "_hidden.zip").write_bytes(make_zip_archive("z"))
    (tmp_path / "notes.txt").write_text("not an archive")
    initial_fingerprint = ArchiveFolder.open(spark, str(tmp_path)).fingerprint()
    (tmp_path / "empty.zip").touch()
    folder = ArchiveFolder.open(spark, str(tmp_path))
    assert folder.fingerprint() != initial_fingerprint
    unreadable = [
        (name, "unreadable", 0) for name in ("cut off.zip", "_hidden.zip", "empty.zip")
    ]
    expected = [("odd name 100%41+.zip", "ok", 2), ("small.ZIP", "ok", 1), *unreadable]
    assert_rows(
        unpack_archives(folder.read(), "file_name")
        .report(RATINGS_MEMBER)
        .drop("problem"),
        expected,
    )


def test_oversized_zip_fails_fast_with_file_name(spark, tmp_path):
    (tmp_path / "small.zip").write_bytes(make_zip_archive("z"))
    (tmp_path / "large.zip").write_bytes(make_zip_archive("x" * 900, stored=True))
    with session_settings(spark, {"spark.sql.sources.binaryFile.maxLength": "800"}):
        with pytest.raises(ValueError, match=r"1 zip.* 800 bytes.*: large\.zip$"):
            load_archives(spark, tmp_path, tmp_path / "out")
    assert not (tmp_path / "out").exists()


def test_every_text_file_is_read_or_reported(spark, tmp_path):
    hidden_files = [
        "ratings/_b.dat",
        "ratings/.c.dat",
        "ratings/d.dat._COPYING_",
        "movies/_m.dat",
    ]
    for name in [
        "ratings/a.dat",
        "ratings/_SUCCESS",
        "ratings/old/e.dat",
        "movies/m.dat",
        *hidden_files,
    ]:
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text("1::10::4::5")
    store = load_text_files(
        spark, tmp_path / "ratings", tmp_path / "movies", tmp_path / "out"
    )
    skipped_df = store.read("skipped_files").selectExpr(
        "kind", f"substring_index(path, '{tmp_path.name}/', -1)", "reason"
    )
    expected = [(name.split("s/")[0], name, "hidden_name") for name in hidden_files]
    assert_rows(
        skipped_df, [*expected, ("rating", "ratings/old/e.dat", "in_subfolder")]
    )
    assert store.read("ratings").count() == 1


def test_load_text_files_is_idempotent(spark, tmp_path):
    for kind, lines in (
        ("ratings", EDGE_CASE_RATING_LINES),
        ("movies", EDGE_CASE_MOVIE_LINES),
    ):
        (tmp_path / kind).mkdir()
        for part in range(2):
            (tmp_path / kind / f"{part}.dat").write_bytes(
                "".join(f"{line}\n" for line in lines[part::2]).encode()
            )
    for _ in range(2):
        store = load_text_files(
            spark, tmp_path / "ratings", tmp_path / "movies", tmp_path / "out"
        )
        assert_rows(store.read("ratings"), EXPECTED_EDGE_CASE_ROWS)
    reason_counts = Counter(
        (row.kind, row.reason) for row in store.read("rejected_lines").collect()
    )
    assert reason_counts == {
        ("rating", "bad_value"): 14,
        ("rating", "field_count"): 5,
        ("movie", "bad_id"): 3,
    }
    assert_rows(store.read("repeated_movies"), [(30, 2)])


def test_load_archives_deduplicates_by_content(spark, tmp_path, either_join):
    contents = [content for *_, content in make_edge_case_tables()["rating_archives"]]
    (tmp_path / "in").mkdir()
    for index, content in enumerate(contents):
        (tmp_path / "in" / f"{index}.zip").write_bytes(content)
    store = load_archives(spark, tmp_path / "in", tmp_path / "out")
    assert_rows(store.read("ratings"), brute_force.load_joined_ratings(contents))
    expected_rejected = [
        (f"{index}.zip", "duplicate" if index == 6 else "unreadable")
        for index in range(4, 9)
    ]
    assert_rows(
        store.read("rejected_archives").select("file_name", "status"), expected_rejected
    )


def test_archive_queries_match_reference_reader(spark, awkward_folder):
    expected_lines = []
    expected_report = []
    expected_ledger = []
    seen = set()
    for archive_id, _, content in make_edge_case_tables()["rating_archives"]:
        ratings, movies = (
            brute_force.read_zip_member_lines(content, member)
            for member in (RATINGS_MEMBER, MOVIES_MEMBER)
        )
        expected_lines += [
            (archive_id, *numbered_line)
            for numbered_line in enumerate(ratings or [], start=1)
        ]
        expected_report.append(
            (archive_id, "unreadable" if ratings is None else "ok", len(ratings or []))
        )
        status = (
            "unreadable"
            if ratings is None
            else "duplicate" if content in seen else "loaded"
        )
        expected_ledger.append(
            (
                archive_id,
                status,
                *((len(ratings), len(movies)) if status == "loaded" else (0, 0)),
            )
        )
        seen.add(content)
    assert_rows(loading.scan_archive_lines(spark, awkward_folder), expected_lines)
    assert_rows(loading.archive_report(spark, awkward_folder), expected_report)
    assert_rows(loading.load_new_archives(spark, awkward_folder), expected_ledger)


def test_ledger_recovers_from_interruption_and_skips_processed_archives(
    spark, tmp_path, monkeypatch
):
    first_zip = make_zip_archive("a\nb", "m")
    second_zip = make_zip_archive("c")
    ledger.load_new_archives(make_archives_df(spark, [first_zip]), tmp_path)

    original_append = Commit.append

    def fail_on_movie_lines(commit, table, rows):
        if table == "movie_lines":
            raise InterruptedError
        return original_append(commit, table, rows)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Commit, "append", fail_on_movie_lines)
        ledger.load_new_archives(
            make_archives_df(spark, [first_zip, second_zip]), tmp_path
        )
    assert TableStore(spark, tmp_path).read("rating_lines").count() == 2

    # Change the first archive's content so that reprocessing it would show up in the output.
    archives_df = make_archives_df(
        spark, [make_zip_archive("changed"), second_zip, first_zip]
    )
    locations = ledger.load_new_archives(archives_df, tmp_path).locations()
    store = ledger.load_new_archives(archives_df, tmp_path)
    assert store.locations() == locations
    assert_rows(store.read("rating_lines"), [(0, 1, "a"), (0, 2, "b"), (1, 1, "c")])
    ledger_df = store.read("ledger").drop("digest", "problem")
    assert_rows(
        ledger_df, [(0, "loaded", 2, 1), (1, "loaded", 1, 0), (2, "duplicate", 0, 0)]
    )
