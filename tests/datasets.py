"""Small test datasets. All titles, lines and ratings are synthetic."""

import random
from collections.abc import Mapping, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

Tables = Mapping[str, Sequence[tuple]]

_RATING = [
    ("user_id", pa.int64()),
    ("movie_id", pa.int64()),
    ("rating", pa.float64()),
    ("rated_at", pa.int64()),
]
_LINES = [("line_no", pa.int64()), ("line", pa.string())]
SCHEMAS = {
    "ratings": pa.schema(_RATING),
    "test_ratings": pa.schema(_RATING),
    "validation_ratings": pa.schema(_RATING),
    "rating_feed": pa.schema([*_RATING, ("received_at", pa.timestamp("us"))]),
    "movies": pa.schema(
        [("movie_id", pa.int64()), ("title", "string"), ("genres", "string")]
    ),
    "rating_lines": pa.schema(_LINES),
    "movie_lines": pa.schema(_LINES),
}

HOT_USER_ID = 1
LARGE_ID = 5_000_000_000

EDGE_CASE_MOVIES = [
    (101, None, "Drama"),
    (102, "No Year", "Comedy|Drama"),
    (103, "Twice Told (1950) (1999)", None),
    (104, "2001 Nights (1968)", ""),
    (105, "Range (1990-1995)", "Drama|"),
    (106, "Wide Digits (１９８７)", "Drama|Drama|Comedy"),
    (107, "Early Bird (2031)", "drama| Drama"),
    (108, " Padded (1977) again ", "Drama,Comedy"),
    (109, "Café (1925)", "Féerie"),
    (110, "Cafe\N{COMBINING ACUTE ACCENT} (1925)", "Fe\N{COMBINING ACUTE ACCENT}erie"),
    (111, "Café (1925)", "ｚ|🎞|it's"),
    (112, '"Quoted", The:: Reel (0001)', "null|age=3"),
    (113, "Only Held Out (1931)", "Unheard Of|Drama"),
    (114, "Never Rated (2001)", "Drama"),
    (115, "Never Rated (2001)", "Drama"),
    (116, None, None),
    (LARGE_ID, "🎞 (1925)", "Western"),
]

# Synthetic lines that are intentionally malformed.
EDGE_CASE_RATING_LINES = [
    "\N{BYTE ORDER MARK}1::2::3::4",
    "",
    "",
    "user::movie::stars::seconds",
    "1::2::3",
    "1::2::3::4::",
    "1:2:3:4",
    "1:::2::3::4",
    "1::2:::3::4",
    "::::::",
    " 1 :: 002 :: 4.5 :: 1000000000 ",
    "1\t::2::3::4",
    "1::2::NA::2019-03-07",
    "1::2::3,5::12345678901",
    "1::2::-1::-5",
    "1::2::.5::",
    "1::2::4.::0",
    "1::2::1e0::1\N{LINE SEPARATOR}",
    '1::"2"::3::4',
    "1::1234567890123456789::3::4",
    "１::2::3::4",
    "123456789012345678::999::5::9999999999",
]
EDGE_CASE_MOVIE_LINES = [
    "",
    "id::title::genres",
    "3::Second Line (1960)::Western|Drama",
    " 201 ::Padded Id (1990)::Drama",
    "202",
    "203::No Genres (1980)",
    "204:::Colon (1970):::Drama::More",
]


def seconds(year: int, month: int = 1, day: int = 1) -> int:
    """Return the Unix timestamp of midnight UTC on the given date."""
    return int(datetime(year, month, day, tzinfo=UTC).timestamp())


def make_edge_case_tables(seed: int = 7) -> Tables:
    """Build tables with nulls, edge-case values, a hot user key and a heavily duplicated row."""
    rng = random.Random(seed)
    genres = ["Action", "Comedy", "Drama", "Sci-Fi", "Western"]
    movies = [
        (
            n,
            f"Film {n} ({rng.randint(1960, 2020)})",
            "|".join(rng.sample(genres, n % 3 + 1)),
        )
        for n in range(1, 91)
    ] + EDGE_CASE_MOVIES
    rated_movie_ids = [movie[0] for movie in movies if not 113 <= movie[0] <= 116] + [
        201,
        202,
        204,
    ]
    edge_case_ratings = [None, float("nan"), -1.0, 0.0, 5.5, 3.7, 4.25]
    edge_case_timestamps = [None, 0, seconds(2020) - 1, seconds(2020), 9_999_999_999]

    def make_rating(user_id: int, movie_id: int) -> tuple:
        rating = min(
            max(round(4 + user_id % 3 + movie_id % 4 + rng.gauss(0, 2)) / 2, 0.5), 5.0
        )
        rated_at = rng.randrange(seconds(2017), seconds(2023))
        rating = rng.choice(edge_case_ratings) if rng.random() < 0.05 else rating
        return (
            user_id,
            movie_id,
            rating,
            rng.choice(edge_case_timestamps) if rng.random() < 0.08 else rated_at,
        )

    def make_ratings(n: int, n_users: int, movie_ids: Sequence[int]) -> list[tuple]:
        user_ids = [*range(1, n_users), LARGE_ID]
        rows = [
            make_rating(rng.choice(user_ids), rng.choice(movie_ids)) for _ in range(n)
        ]
        return rows + rows[:5]

    history = make_ratings(700, 30, rated_movie_ids) + [
        make_rating(HOT_USER_ID, movie_id) for movie_id in rated_movie_ids
    ]
    history += [(2, 5, 4.0, seconds(2021, 6))] * 400
    history += [(500 + n, 600 + n % 20, 3.0, seconds(2019)) for n in range(30)]
    history += [(77, 114, None, seconds(2019))]
    rng.shuffle(history)
    feed = (
        make_ratings(200, 34, [*rated_movie_ids, 113, 900]) + history[:40] + history[:5]
    )
    feed += [(3, 7, rating, seconds(2025, 1, 5)) for rating in (2.0, 4.5, 1.0)] + [
        (3, 7, 5.0, None)
    ]
    rng.shuffle(feed)

    def format_line(row: tuple) -> str:
        return "::".join("" if field is None else str(field) for field in row)

    return {
        "ratings": history,
        "test_ratings": make_ratings(300, 33, [*rated_movie_ids, 113, 114, 116, 900]),
        "validation_ratings": make_ratings(
            250, 33, [*rated_movie_ids, 113, 115, 116, 901]
        ),
        "rating_feed": [
            (*row, datetime(2025, 1, 1) + timedelta(hours=n, microseconds=n))
            for n, row in enumerate(feed)
        ],
        "movies": movies,
        "rating_lines": list(
            enumerate([*EDGE_CASE_RATING_LINES, *map(format_line, history)])
        ),
        "movie_lines": list(
            enumerate([*EDGE_CASE_MOVIE_LINES, *map(format_line, movies)])
        ),
    }


def make_single_rating_tables() -> Tables:
    """Build tables that share a single rating, so every range has equal min and max."""
    row = (1, 1, 4.0, seconds(2020))
    return {
        "ratings": [row],
        "test_ratings": [row],
        "validation_ratings": [row],
        "rating_feed": [(*row, datetime(2025, 1, 1))],
        "movies": [(1, "Only One (2000)", "Drama"), (2, "Unrated (2000)", "Drama")],
        "rating_lines": [(1, "::".join(map(str, row)))],
        "movie_lines": [(1, "1::Only One (2000)::Drama")],
    }


def make_many_genres_tables(n_genres: int = 1_500) -> Tables:
    """Build one rated and one unrated movie per genre; the genre determines the rating (1 or 5)."""
    return {
        "movies": [
            (n, "Film (2000)", f"genre {n % n_genres}") for n in range(2 * n_genres)
        ],
        "ratings": [
            (user_id, movie_id, 1.0 + movie_id % 2 * 4, seconds(2010 + user_id))
            for movie_id in range(n_genres)
            for user_id in (movie_id % 7, 7 + movie_id % 3)
        ],
    }


def add_parquet_file(data_dir: Path | str, name: str, rows: Sequence[tuple]) -> None:
    """Append `rows` to a table in `data_dir` as a new Parquet file."""
    table_dir = Path(data_dir, f"{name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    schema = SCHEMAS[name]
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    table = pa.Table.from_pylist(records, schema)
    pq.write_table(table, table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet")


def write_tables(data_dir: Path, tables: Tables, n_files: int = 1) -> str:
    """Write all tables to `data_dir`, creating empty ones for any missing from `tables`."""
    for name in SCHEMAS:
        for file_index in range(n_files):
            add_parquet_file(data_dir, name, tables.get(name, [])[file_index::n_files])
    return str(data_dir)
