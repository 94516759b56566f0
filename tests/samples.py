"""Small test tables with hot keys, ties, duplicates and edge-case rows. All data is synthetic."""

import math
import random
from datetime import datetime, timedelta

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from reelpick.sources import tables

GUEST, HIT = 7, 2**33
USER_IDS = [GUEST, 0, -3, 2**63 - 1, *range(100, 140)]
MOVIE_IDS = [HIT, 0, -5, -(2**63), *range(10, 90)]

GENRES = [
    *(
        "Action|Adventure",
        "adventure | ACTION",
        "Science fiction|War",
        "Musical",
        "Music|Award",
        "War|War|Crime",
    ),
    *(
        "|Horror|",
        "Épopée\tWar",
        "Crime||Drama",
        "Drama\xa0War",
        "Tv movie",
        "100%_(x)",
        "|",
        " ",
        "",
        None,
    ),
]
TAGS = [
    "fun",
    " Fun\t",
    "FUN",
    "a|b",
    "a",
    "b",
    "été",
    "e\u0301te\u0301",
    "🎬",
    "￮",
    'say "hi"',
    "",
    " ",
    None,
]
EDGE_CASE_SCORES = [None, math.nan, math.inf, -math.inf, 0.0, -1.0, 10.0]
EDGE_CASE_TIMESTAMPS = [None, 0, -1, 2**31 - 1, -(2**31), 1704067199, 1704067200]
MALFORMED_FIELDS = [
    *("", " ", "x", "NaN", "Infinity", "1e999", "4d", "12.0", "4,5"),
    *("١٢", "5\xa0", "9" * 20, "1704067200000"),
]


def write_tables(output_dir, **rows: list[tuple]) -> str:
    """Write each list of rows to Parquet, using its keyword as the table name."""
    for name, table_rows in rows.items():
        pq.write_table(
            to_arrow_table(tables.BY_NAME[name], table_rows),
            f"{output_dir}/{name}.parquet",
        )
    return str(output_dir)


def to_arrow_table(table: tables.Table, rows: list[tuple]) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(table.schema.names, row)) for row in rows],
        to_arrow_schema(table.schema),
    )


def movie(
    mid: int,
    genres: str | None = "Drama",
    description: str | None = "",
    title: str | None = "Title",
) -> tuple:
    return (
        mid,
        title,
        description,
        "90 minutes",
        "May 1, 2001",
        "2000",
        "English",
        genres,
        "An Actor",
        "A Director",
    )


def add_line_numbers(lines: list[str]) -> list[tuple]:
    return list(enumerate(lines, 1))


def make_messages(payloads: list, first_seq: int = 0) -> list[tuple]:
    """Build message rows with gaps in `seq` and slightly out-of-order arrival times."""
    start_time = datetime(2025, 1, 31, 23, 58)
    return [
        (first_seq + 3 * i, start_time + timedelta(seconds=0.7 * i - i % 5), payload)
        for i, payload in enumerate(payloads)
    ]


def make_edge_case_tables() -> dict[str, list[tuple]]:
    gen = _SampleGenerator(1)
    movies = [gen.movie(mid) for mid in MOVIE_IDS[:-8]]
    ratings = [gen.rating() for _ in range(900)] + [
        (GUEST, mid, 4.0, 1700000000) for mid in MOVIE_IDS[:-16]
    ]
    ratings += [
        (gen.user(), gen.mid(), score, ts)
        for score in [*EDGE_CASE_SCORES, 3.0]
        for ts in EDGE_CASE_TIMESTAMPS
    ]
    ratings += [
        (500, 501, None, 5),
        (502, HIT, 4.0, None),
        (503, 504, 2.0, 9),
        (505, 506, 0.0, 1),
    ]
    tags = [gen.tag() for _ in range(400)] + [(1, 999, None, None)]
    return {
        "genre_names": [
            (name,)
            for name in ("Drama", "Music", "War", "ÉPOPÉE", "%_(", "Tv", "Western", "")
        ],
        "movies": [*movies, *movies[:5], *movies[:2], movie(999, None, None, None)],
        "ratings": ratings + ratings[::9],
        "user_tags": tags + tags[::7],
        "movie_lines": add_line_numbers(
            gen.lines("^", [gen.movie(gen.mid()) for _ in range(200)])
        ),
        "rating_lines": add_line_numbers(
            gen.lines(",", [gen.rating() for _ in range(500)] + ratings[::11])
        ),
        "tag_lines": add_line_numbers(gen.lines(",", [gen.tag() for _ in range(300)])),
        "rating_messages": make_messages(
            [None, *gen.lines("|", [gen.rating() for _ in range(600)]), "600|601|5|1"]
        ),
        "app_log": make_messages(
            [
                gen.log_record(text)
                for text in gen.lines("|", [gen.rating() for _ in range(600)])
            ]
        ),
        "movie_neighbors": [(mid, gen.neighbors()) for mid in MOVIE_IDS[:-4]]
        + [(777, [])],
        "movie_factors": gen.factors([*MOVIE_IDS[:-12], *MOVIE_IDS[-6:]]),
        "user_factors": gen.factors([*USER_IDS[:-6], 888]),
    }


class _SampleGenerator(random.Random):
    def user(self) -> int:
        return GUEST if self.random() < 1 / 3 else self.choice(USER_IDS)

    def mid(self) -> int:
        return HIT if self.random() < 1 / 3 else self.choice(MOVIE_IDS)

    def time(self) -> int:
        return 1704067200 + self.randrange(-8, 8) * 500_000

    def rating(self) -> tuple:
        return (self.user(), self.mid(), self.randint(1, 10) / 2, self.time())

    def tag(self) -> tuple:
        return (self.user(), self.mid(), self.choice(TAGS), self.time())

    def movie(self, mid: int) -> tuple:
        if mid % 3 == 0:
            return movie(mid, "Drama", "No plot is known.", f"Movie {mid}")
        topic_words = [
            f"wört{mid % 5}x{self.randrange(6)}"
            for _ in range(self.choice([0, 3, 12, 400]))
        ]
        plot = (
            " ".join(topic_words)
            + "; THE "
            + "-".join(f"r{self.randrange(5000)}" for _ in range(self.randrange(14)))
        )
        return movie(
            mid,
            self.choice(GENRES),
            self.choice([plot] * 9 + ["", "?!", None]),
            f"Cut {self.randrange(99)}",
        )

    def lines(self, separator: str, records: list[tuple]) -> list[str]:
        """Serialize records as delimited lines, intentionally duplicating some and corrupting others."""
        lines = [separator.join(["uid", "mid", "score", "ts"]), "", separator * 12]
        for record in records:
            fields = ["" if value is None else str(value) for value in record]
            field_index = self.randrange(len(fields))
            match self.randrange(14):
                case 0:
                    fields[field_index] = self.choice(MALFORMED_FIELDS)
                case 1:
                    fields[field_index] = f" \t{fields[field_index]}\x00\r"
                case 2:
                    fields[field_index] = f"+00{fields[field_index]}"
                case 3:
                    fields = (
                        fields[:field_index]
                        if self.random() < 0.5
                        else [*fields, "surplus", ""]
                    )
            lines.append(separator.join(fields))
        return lines + lines[5::13]

    def log_record(self, text: str) -> bytes | None:
        """Return a log record with the rating prefix, or an intentionally corrupted or unrelated record."""
        record = f"MOVIE_RATING_PREFIX:{text}".encode()
        edge_cases = [
            None,
            b"",
            b"page view",
            b"12:30:05 " + record,
            record + b":retry=1",
            record + b" " + record,
        ]
        edge_cases += [
            b"\xff\xfe " + record,
            record + b"|\xc3",
            record.lower(),
            b"MOVIE_RATING_PREFIX: ",
            b"trace\n" + record,
        ]
        return record if self.random() < 0.6 else self.choice(edge_cases)

    def neighbors(self) -> list:
        scores = [0.55, 0.6, 0.7, 0.7, 1.0, None, math.nan, math.inf]
        neighbor_ids = self.choices([*MOVIE_IDS, None], k=self.choice([3, 30, 200]))
        return [
            None,
            *(
                (mid, self.choice([self.uniform(0.5, 1), self.choice(scores)]))
                for mid in neighbor_ids
            ),
        ]

    def factors(self, ids: list[int]) -> list[tuple]:
        """Generate factor vectors in four clusters, with a third of them identical and some invalid."""
        rng = np.random.default_rng(self.randrange(100))
        centers = rng.normal(0.1, 0.3, (4, 50))
        vectors = (
            centers[np.arange(len(ids)) % 4] + rng.normal(0, 0.2, (len(ids), 50))
        ).tolist()
        vectors[::3] = [vectors[0]] * len(vectors[::3])
        tail = vectors[1][1:]
        vectors[10:17] = [
            [0.0] * 50,
            [-1.0] * 50,
            [math.nan, *tail],
            [-math.inf, *tail],
            [None, *tail],
            tail,
            [],
        ]
        return list(zip(ids, vectors))
