"""Small synthetic source tables with as many edge cases as their schemas allow.

Every key column is skewed, with one value in a third of the rows. Row positions have huge gaps,
and text is deliberately dirty: padded, inconsistently cased, truncated or quoted.
"""

import csv
import io
import json
import math
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tests import rows
from tracklore import rules, schemas

TITLES = [
    "Intro",
    " intro\t",
    "INTRO\u3000",
    "Intros",
    "Intra",
    "",
    " ",
    "NA",
    "null",
    "Ночь",
    "ночь\u00a0",
    'A "B", C',
    "two\nlines",
    "back\\slash\\",
    "Café",
    "Cafe\u0301",
    "🌙" * 200,
    "x" * 300,
    '12" Mix',
    *[f"Song {number}" for number in range(40)],
]
NAMES = [
    "Ana",
    " ANA",
    "Bo",
    "bo\u00a0",
    "Cy, Di & Sons",
    "Ана",
    "",
    "(Various Artists)",
    "Ed",
    "Flo",
]
CREDITS = [
    *NAMES,
    "Ana;Bo",
    "Ana, Bo",
    "Bo;;bo",
    ", Ana",
    "Ed Featuring Flo",
    "Ana & Ed",
]
GENRES = ["rock", "pop", "Pop", "edm", "salsa", "tango", "sad", "unlisted", "", "All"]
WORKERS = [
    None,
    "",
    " Ana ",
    "P, producer (Ana)",
    "P (Ana (Bo) Cy)",
    "Ana, conductor ()",
    "(open\nclose)",
    "; Ana, conductor",
    " Bo ; P, producer",
    "The Artistic Duo; P, mixer",
    "Ana, artists, Bo, SOLOIST",
    "P & Q, producers; P,\u00a0; R",
    "Ana\u3000,\u00a0composer; Ana, composer",
    "(Various Artists)",
]
CATEGORIES = [
    *rules.MAJOR_CATEGORIES,
    " Best New Artist",
    rules.EXCLUDED_CATEGORIES[0],
    rules.NO_AWARD,
]
TRACK_IDS = [
    "hot7",
    "",
    "t1",
    "T1",
    *[f"id{number}{'3Bz'[number % 3]}" for number in range(160)],
]
ARTIST_IDS = [
    "star",
    "",
    None,
    "a1",
    "A1",
    *[f"artist{number}" for number in range(40)],
]


class _RowGenerator(random.Random):
    def skewed(self, values: list):
        return values[0] if self.random() < 1 / 3 else self.choice(values)

    def holes(self, row: dict, missing_rate: float) -> dict:
        def pick_missing_value(value):
            return (
                math.nan if isinstance(value, float) and self.random() < 0.5 else None
            )

        return {
            name: pick_missing_value(value) if self.random() < missing_rate else value
            for name, value in row.items()
        }

    def positions(self, count: int) -> list[int]:
        dense = range(-5, count // 2 - 5)
        positions = [*dense, *self.sample(range(2**40, 2**62), count - len(dense))]
        return self.sample(positions, count)

    def track(self) -> dict:
        if self.random() < 0.2:
            return {**rows.DEFAULT_TRACK, "track_id": TRACK_IDS[0]}
        measures = {name: round(self.random(), 2) for name in rules.AUDIO_MEASURES}
        values = {
            "track_id": self.skewed(TRACK_IDS),
            "artists": self.skewed(CREDITS),
            "album_name": self.skewed(TITLES),
            "track_name": self.skewed(TITLES),
            "popularity": self.skewed([0, 30, 31, 70, 71, 90, 91, 95, 100]),
            "duration_ms": self.choice(
                [0, 149_999, 150_000, 300_000, 300_001, 600_000, 4_000_000]
            ),
            "explicit": self.random() < 0.3,
            "key": self.randrange(12),
            "valence": self.choice([0.0, 0.3, 0.305, 0.31, 0.6, 0.601]),
            "track_genre": self.skewed(GENRES),
        }
        return self.holes({**rows.DEFAULT_TRACK, **measures, **values}, 0.01)

    def nomination(self) -> dict:
        values = {
            "year": self.skewed([2005, 1958, 2009, 2010, 2019]),
            "title": "Ceremony",
            "category": self.skewed(CATEGORIES),
            "nominee": self.choice(TITLES + NAMES + ["Song 1x"]),
            "artist": self.skewed([None, *CREDITS]),
            "workers": self.skewed(WORKERS),
            "winner": self.random() < 0.3,
        }
        return self.holes(values, 0.05)

    def update(self, update_id: int) -> dict:
        changed = self.randrange(120)
        received = changed + self.choice([0, 1, 48, 49, 200])
        removed = self.choice([False, False, False, None, True])
        return {
            **rows.update(update_id, None, changed, received),
            **self.track(),
            "removed": removed,
        }

    def csv_record(self, width: int) -> str:
        fields = [
            "7",
            *("NA" if value is None else str(value) for value in self.track().values()),
        ]
        fields = fields[-width:]
        if self.random() < 0.3:
            fields[self.randrange(width)] = self.choice(
                ["", " 1", "+1", "1e2", "1.5", "tRUE", "9" * 20]
            )
        fields = self.choice([fields] * 12 + [fields[:-1], [*fields, ""]])
        buffer = io.StringIO()
        csv.writer(
            buffer, quoting=self.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        ).writerow(fields)
        return buffer.getvalue().removesuffix("\r\n")

    def csv_lines(self) -> list[dict]:
        header = ",".join(schemas.CATALOG.names)
        files = {
            "b ü.csv": ("," + header, 21, 90),
            "_a.csv": (header, 20, 60),
            "B:1%.csv": (header, 20, 30),
            "only header.csv": (header, 20, 0),
            "bad.csv": (header.upper(), 20, 5),
        }
        lines = []
        for name, (file_header, width, count) in files.items():
            lines += [
                (name, file_header),
                *[(name, self.csv_record(width)) for _ in range(count)],
            ]
        numbered_lines = zip(sorted(self.positions(len(lines))), lines)
        return [
            dict(line_id=line_id, file_name=name, line_text=text)
            for line_id, (name, text) in numbered_lines
        ]

    def track_entry(self, _requested_id: str):
        artists = [
            self.choice([None] + [{"id": self.skewed(ARTIST_IDS)}] * 9)
            for _ in range(3)
        ]
        return self.choice(
            [None, {}] + [{"id": "other", "artists": artists[: self.randrange(4)]}] * 8
        )

    def artist_entry(self, requested_id: str):
        entry = {
            "id": requested_id,
            "name": self.choice(NAMES),
            "popularity": self.randrange(3),
            "followers": {"total": self.choice([0, 5, 2**40, None])},
            "genres": self.choice([[], ["pop"], ["pop", None, ""]]),
        }
        return self.choice([None] + [self.holes(entry, 0.1)] * 9)

    def calls(self, endpoint: str, ids: list, make_entry, count: int) -> list[dict]:
        call_rows = []
        for call_id in self.positions(count):
            requested_ids = [self.skewed(ids) for _ in range(self.randrange(8))]
            body = json.dumps(
                {endpoint: [make_entry(requested_id) for requested_id in requested_ids]}
            )
            body = self.choice(
                [body] * 12 + [body[:-2], body + "x", "{}", "<html>", None]
            )
            status = self.choice([200] * 12 + [429, 429, 500, None])
            retry_after = self.choice(
                [None, "7", "0", " 7", "1234567890", "Sat, 29 Mar 2025 00:00:00 GMT"]
            )
            hours = self.choice([0, 1.5, 24, 168, 169.5, 194.5, 400])
            call_rows.append(
                rows.make_call(
                    call_id, hours, requested_ids, body, status, retry_after=retry_after
                )
            )
        return call_rows + self.sample(call_rows, count // 5)


def generate_dirty_rows(seed: int = 7) -> dict[str, list[dict]]:
    """Generate rows for every source table, keyed by table name."""
    generator = _RowGenerator(seed)
    updates = [generator.update(update_id) for update_id in generator.positions(300)]
    return {
        "tracks_raw": [
            {"track_row": position, **generator.track()}
            for position in generator.positions(600)
        ],
        "track_csv": generator.csv_lines(),
        "track_updates": updates + [updates[0]] * 100 + generator.sample(updates, 20),
        "awards_raw": [
            {"award_row": position, **generator.nomination()}
            for position in generator.positions(300)
        ],
        "artists_raw": [
            rows.make_profile(
                position,
                generator.choice([None, *NAMES]),
                generator.choice([None, 0, 5, 2**40]),
                artist_id=generator.skewed(ARTIST_IDS),
                popularity=generator.choice([None, 0, 1]),
                genres="pop",
            )
            for position in generator.positions(60)
        ],
        "track_responses": generator.calls(
            "tracks", [*TRACK_IDS, None], generator.track_entry, 80
        ),
        "artist_responses": generator.calls(
            "artists", ARTIST_IDS, generator.artist_entry, 60
        ),
        "genre_map": [
            {"track_genre": genre, "genre_category": category}
            for category, genres in rules.GENRE_CATEGORIES.items()
            for genre in genres
        ],
        "excluded_categories": [
            {"category": category} for category in rules.EXCLUDED_CATEGORIES
        ],
    }


def write_rows(path: Path, table_name: str, records: list[dict]) -> None:
    """Write records to a single Parquet file using the schema of the given source table."""
    pq.write_table(
        pa.Table.from_pylist(
            records, to_arrow_schema(schemas.SOURCE_TABLES[table_name])
        ),
        path,
    )


def write_tables(folder: Path, rows_by_table: dict[str, list[dict]]) -> str:
    """Write all source tables to a folder and return its path. Omitted tables are written empty."""
    for name in schemas.SOURCE_TABLES:
        write_rows(folder / f"{name}.parquet", name, rows_by_table.get(name, []))
    return str(folder)
