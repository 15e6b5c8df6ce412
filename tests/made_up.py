"""Synthetic test data. All users, movies, raw lines and corrupt files are fictional."""

from __future__ import annotations

import io
import math
import random
import zipfile
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from halfstar.sources.archives import MOVIES_MEMBER, RATINGS_MEMBER
from halfstar.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}
RATING_SCHEMA = "user_id bigint, movie_id bigint, rating double"
NEW_YEAR = datetime(2025, 1, 1)
NEW_YEAR_TS = 1_735_689_600
SECONDS_PER_DAY = 86_400

EDGE_CASE_RATING_LINES = [
    "1::10::4.5::1000",
    "1::10::4.5::1000",
    "2::20::3::1001\r",
    " 007 :: 30::-1.25 ::0 ",
    "NA::::NA::",
    "3::99::99::999999999999999999",
    "3::40::2::1000000000000000000",
    "1::10::4.::5",
    "1::10::.5::5",
    "1::10::1e1::5",
    "1::10::NaN::5",
    "1::10::na::5",
    "-1::10::4::5",
    "+1::10::4::5",
    "1\t::10::4::5",
    "١::10::4::5",
    "1:::10::4::5",
    '1::10::"4"::5',
    "1::10::4::5\r\r",
    "1::10::4\r::5",
    "1::10::4",
    "1::10::4::5::",
    "1,10,4,5",
    "",
    "\r",
]
EDGE_CASE_MOVIE_LINES = [
    "10::Alpha: One (1999)::A|B",
    '20::"Quoted Café (2001)::C\r',
    "30::Odd::Name::D",
    "30:: Listed twice ::E",
    " 040 ::Short",
    "50",
    "x::Bad id::E",
    "::No id::E",
    "60:::Colon::\r\r",
    "",
]


def make_arrow_table(table_name: str, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table from rows, using the schema of the named input table."""
    fields = (field.split() for field in SCHEMAS[table_name].split(","))
    schema = pa.schema(
        [(column, _ARROW_TYPES[sql_type]) for column, sql_type in fields]
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_tables(folder: Path, **tables: Sequence[Sequence]) -> str:
    """Write each input table as a directory of two Parquet files. Omitted tables are written empty."""
    for name in SCHEMAS:
        (folder / f"{name}.parquet").mkdir(parents=True)
        for part in range(2):
            rows = tables.get(name, [])[part::2]
            pq.write_table(
                make_arrow_table(name, rows),
                folder / f"{name}.parquet" / f"part-{part}.parquet",
            )
    return str(folder)


def make_zip_archive(
    ratings: str | None = None,
    movies: str | None = None,
    stored: bool = False,
    **extra_members: str,
) -> bytes:
    """Return the bytes of a ZIP archive containing the given members."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, text in {
            RATINGS_MEMBER: ratings,
            MOVIES_MEMBER: movies,
            **extra_members,
        }.items():
            if text is not None:
                archive.writestr(
                    zipfile.ZipInfo(name),
                    text,
                    zipfile.ZIP_STORED if stored else zipfile.ZIP_DEFLATED,
                )
    return buffer.getvalue()


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Generate small tables with skew (a hot user, movie, timestamp and duplicate row), extreme IDs, missing values and ties."""
    rng = random.Random(7)
    user_ids = [*range(1, 70), 0, -3, 2**40, 2**63 - 1]
    movie_ids = [*range(1, 80), 0, -2, 2**63 - 2]
    genres = ["Drama"] * 4 + [
        "drama",
        "Drama ",
        "A|B",
        "B|A",
        " A ||A| C",
        "",
        None,
        "é",
        "é",
    ]
    titles = ["Same", "Same ", "", "  ", "NA", None]
    movies = [
        (m, rng.choice([*titles, *[f"Film {m}"] * 9]), rng.choice(genres))
        for m in movie_ids[3:] + [500, 501]
    ]

    def maybe_corrupt(value: object, *edge_cases: object) -> object:
        return rng.choice(edge_cases) if rng.random() < 0.06 else value

    def make_rating_row(
        start_ts: int, n_days: int, extra_ids: Sequence[int] = ()
    ) -> tuple:
        user_id = 5 if rng.random() < 0.3 else rng.choice([*user_ids, *extra_ids])
        movie_id = 7 if rng.random() < 0.2 else rng.choice([*movie_ids, *extra_ids])
        rating = (
            min(10, max(1, round(rng.gauss(6 + user_id % 3 - movie_id % 4 / 2, 1.6))))
            / 2
        )
        ts = start_ts + rng.choice(
            [
                SECONDS_PER_DAY,
                rng.randrange(5 * SECONDS_PER_DAY),
                rng.randrange(n_days) * SECONDS_PER_DAY - rng.randrange(2),
            ]
        )
        return (
            maybe_corrupt(user_id, None),
            maybe_corrupt(movie_id, None),
            maybe_corrupt(rating, None, math.nan, math.inf, 0.0, 3.7, 99.0),
            maybe_corrupt(ts, None, 0, -5, 1, 4_102_444_799, 4_102_444_800, ts * 1000),
        )

    start_ts = NEW_YEAR_TS - 1_500 * SECONDS_PER_DAY
    ratings = (
        [make_rating_row(start_ts, 1_400) for _ in range(1_500)]
        + [(9, 11, 4.0, start_ts)] * 700
        + [(None,) * 4] * 2
    )
    rng.shuffle(ratings)
    unseen_ids = [500, 900, 901, 902]
    probe = [
        make_rating_row(start_ts, 1_400, unseen_ids) for _ in range(300)
    ] + ratings[:30]
    feed = [
        (
            event_id,
            *make_rating_row(NEW_YEAR_TS, 20, unseen_ids),
            rng.random() < 0.2,
            NEW_YEAR + timedelta(hours=event_id),
        )
        for event_id in range(500)
    ]
    changes = [
        (
            change_id,
            movie_id,
            *rng.choice(movies)[1:],
            rng.random() < 0.3,
            NEW_YEAR + timedelta(change_id % 3),
        )
        for change_id, movie_id in enumerate(rng.choices([*range(12), 900], k=40))
    ]
    rating_lines = [
        "::".join("NA" if value is None else str(value) for value in row)
        for row in ratings
    ]
    movie_lines = [
        f"{movie_id}::{title}::{genre or ''}" for movie_id, title, genre in movies
    ] + ["7::Listed again::Other"]
    archives = [
        make_zip_archive(
            "\n".join(rating_lines[:1_500]) + "\n", "\r\n".join(movie_lines[:40])
        ),
        make_zip_archive("\r\n".join(rating_lines[1_500:]), stored=True),
        make_zip_archive(
            "\n".join(EDGE_CASE_RATING_LINES),
            "\n".join(movie_lines[40:] + EDGE_CASE_MOVIE_LINES),
        ),
        make_zip_archive("", **{f"old/{RATINGS_MEMBER}": "1::1::1::1"}),
        b"",
        b"<html>not found</html>",
    ]
    archives += [archives[1], archives[0][:-30], b""]
    return {
        "ratings": ratings,
        "movies": movies,
        "probe_ratings": probe,
        "rating_feed": feed + feed[::7],
        "movie_changes": changes + changes[::5],
        "score_requests": [(i, *row[:2]) for i, row in enumerate(probe)],
        "rating_lines": [
            (i, "r.dat", line) for i, line in enumerate(EDGE_CASE_RATING_LINES)
        ],
        "movie_lines": [
            (i, "m.dat", line) for i, line in enumerate(EDGE_CASE_MOVIE_LINES)
        ],
        "rating_archives": [
            (3 * i, "export.zip", content) for i, content in enumerate(archives)
        ],
    }
