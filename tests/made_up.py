"""Small synthetic test tables, including deliberately malformed lines."""

import os
import random
import time
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from halfstar.sources.tables import TABLE_SCHEMAS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}

GUEST_USER_ID = 7
HUGE_ID = 2**59 + 1
YEAR_2000_EPOCH_SECONDS = 946_684_800

MOVIES = [
    (1, "Alpha, The (1995)", "Comedy|Romance"),
    (2, '"Quoted" Story: Part II (2001)', "Drama"),
    (3, "Été (Summer) (1968)", "Drama|Film-Noir"),
    (4, "No Year Given", "(unlisted)"),
    (5, "Alpha, The (1995)", "Thriller"),
    (6, "E\u0301te\u0301 (Summer) (1968)", "Film-Noir|Drama"),
    (7, None, None),
    (8, "", ""),
    (9, "  Padded (1999) ", " Drama | Comedy |"),
    (10, "alpha, the (1995)", "Dark Comedy|drama|Dark Comedy"),
    (11, 'Back\\slash \\" (2010-)', "|"),
    (12, "\U0001f3ac Clapper 1987\U0001f3ac", "\U0001f3ac|Ａ"),
    (13, "Ａ Wide (１９９５)", "\tDrama"),
    (14, "1995", "Docudrama"),
    (15, "Two\nLines\r\n(0477)", "null"),
    (16, "Long " + "na" * 3_000 + " (2030)", "Comedy|Romance"),
    (17, "Never Rated (1980)", "Western"),
    (18, "Never Rated (1980)", "Western"),
    (-19, "Below Zero (2005)", "Drama"),
    (HUGE_ID, "Huge (2015)", "Drama"),
    (HUGE_ID + 1, "Huger (2015)", "Drama"),
]

BAD_RATING_LINES = [
    "",
    "   ",
    "\t",
    "user_id::movie_id::rating::rated_at",
    "1::2::3",
    "1::2::3::4::5",
    "1::2::3::",
    "::::::",
    "1:::2::3::4",
    "1,2,3,4",
    " 1:: 2 ::3.5 ::4 ",
    '"1"::2::3::4',
    "-1::-2::-3.25::-4",
    "3.7::2::3::4",
    "1::1234567890123456789::3::4",
    "1::2::5.5::4",
    "1::2::3,5::4",
    "1::2::NaN::4",
    "1::2::3.::4",
    "1::2::４::4",
    "1::2::3::12345678901",
    "1::2::3::4\u2028",
    "\ufeff1::2::3::4",
]

MOVIE_LINES = [
    "1::Alpha, The (1995)::Comedy|Romance",
    "1::Alpha, The (1995)::Comedy|Romance",
    '2::"Quoted" Story: Part II (2001)::Drama|War',
    "3::Zulu (1964)::War",
    "003::Yankee (1966)::Western",
    "4::::",
    "7::::",
    "8::::",
    "9::  Padded (1999) :: Drama | Comedy |",
    "30::Colon:::Drama",
    "31::Back\\slash\\::\\N",
    "32::\U0001f3ac (1990)::Drama",
    "32::Ａ (1990)::Drama",
    "33::Too::Many (1990)::Drama",
    "34::Too Few (1990)",
    "x::Bad Id (1990)::Drama",
    " 35::Padded Id (1990)::Drama",
    "",
]


def write_tables(data_dir: Path, **tables: list[tuple]) -> str:
    """Write each named input table as Parquet and return the directory path."""
    for name, rows in tables.items():
        write_rows(data_dir / f"{name}.parquet", name, rows)
    return str(data_dir)


def write_rows(path: Path, table: str, rows: list[tuple]) -> None:
    fields = [field.split() for field in TABLE_SCHEMAS[table].split(", ")]
    columns = {
        name: pa.array([row[i] for row in rows], ARROW_TYPES[dtype])
        for i, (name, dtype) in enumerate(fields)
    }
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(columns), path)


def backdate_file(path: Path, days: int = 365) -> None:
    """Set a file's access and modification times to `days` ago, as if it had been copied from an archive."""
    os.utime(path, (time.time() - days * 86_400,) * 2)


def build_edge_case_tables() -> dict[str, list[tuple]]:
    """Build all input tables with nulls, ties and unusual text.

    The ratings are skewed: one user and one duplicated row each account for about a third of them.
    """
    rng = random.Random(0)
    user_ids = [*range(-2, 30), HUGE_ID, HUGE_ID + 1]
    movie_ids = [
        movie_id for movie_id, title, _ in MOVIES if title != "Never Rated (1980)"
    ] + [98, 99]

    def generate_rating(extra_ids: list[int]) -> tuple:
        user_id = (
            GUEST_USER_ID if rng.random() < 0.5 else rng.choice(user_ids + extra_ids)
        )
        movie_id = rng.choice(movie_ids + extra_ids)
        stars = min(10, movie_id % 4 + user_id % 3 + rng.randrange(7)) / 2
        timestamps = [
            None,
            0,
            2**31 - 1,
            YEAR_2000_EPOCH_SECONDS - 1,
            YEAR_2000_EPOCH_SECONDS,
            *(rng.randrange(2**31) for _ in range(10)),
        ]
        return (
            user_id,
            movie_id,
            None if rng.random() < 0.05 else stars,
            rng.choice(timestamps),
        )

    singleton_ratings = [
        (40, 1, 5.0, 5),
        (41, 60, 5.0, 6),
        (42, 61, None, 7),
        (1, 62, 0.0, None),
    ]
    ratings = (
        [generate_rating([]) for _ in range(2_200)]
        + [(3, 1, 4.0, YEAR_2000_EPOCH_SECONDS)] * 1_100
        + singleton_ratings
    )
    rng.shuffle(ratings)
    validation, holdout = (
        [generate_rating([42, 61, 77]) for _ in range(300)] + ratings[:40]
        for _ in range(2)
    )

    event_ratings = [generate_rating([77]) for _ in range(300)] + ratings[:30]
    events = [(i, *row[:3], row[3] or 0, i) for i, row in enumerate(event_ratings)]
    valid_lines = [
        f"{u:03d}::{m}::{stars:g}::{rated_at}"
        for u, m, stars, rated_at in ratings[:900]
        if stars is not None
    ]
    file_names = ["a.dat", "_b c+%41.dat", ".é=1.dat", "007"]
    lines = [
        (rng.choice(file_names), line)
        for line in valid_lines + BAD_RATING_LINES * 2 + ["1::2::5.0::9999999999"]
    ]
    lines += [("only blank.dat", ""), ("marked.dat", "\ufeff1::2::3::4")]
    return {
        "movies": MOVIES,
        "ratings": ratings,
        "validation_ratings": validation,
        "holdout_ratings": holdout,
        "rating_events": events + events[::7],
        "score_requests": [
            (i, user_id, movie_id, requested_at)
            for i, (user_id, movie_id, _, requested_at) in enumerate(holdout)
        ],
        "rating_lines": [(i, *line) for i, line in enumerate(lines)],
        "movie_lines": [
            (i, file_names[i % 2], line) for i, line in enumerate(MOVIE_LINES)
        ],
    }
