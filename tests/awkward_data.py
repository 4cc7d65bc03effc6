"""Small datasets that cover edge cases. All values are synthetic.

The data is skewed, with one hot key holding about a third of each table. Ids are sparse 64-bit
integers, and rows are shuffled across several files. The CSV records and JSON responses include
deliberately malformed ones.
"""

import json
import math
import random
from datetime import datetime, timedelta
from pathlib import Path
from typing import Any

from tests.support import append_parquet_file
from tunemill.sources import datasets
from tunemill.sources.csv_records import AWARD_LAYOUT, TRACK_LAYOUT, CsvLayout
from tunemill.sources.datasets import AUDIO_FEATURES, Dataset

Row = dict[str, Any]

NAMES = [
    "Ana",
    *(
        "ANA ",
        " ana\t",
        "Anna",
        "Ána",
        "Bo",
        "B",
        "Nan",
        "N/a",
        " ",
        "Cy 🎵",
        "Дина",
        "ルナ",
    ),
    *(
        'Ed "Q" O\\Hara',
        "Line\r\nBreak",
        "#Hash, Inc.",
        "x" * 300,
        "x" * 150 + "y" + "x" * 149,
    ),
    *(f"Band {number}" for number in range(25)),
]
GENRES = ["pop", "Pop", "rock", " rock", "jazz, cool", "Éthio", "zydeco"]
DATES = [
    *(
        "1970",
        "1981-05",
        "1992-05-17",
        "0001-01-01",
        "1582-10-10",
        "9999-12-31",
        "2024-02-29",
    ),
    *(
        "0000",
        "2023-02-29",
        "2024-13",
        "1970-1-1",
        " 1970",
        "1970\n",
        "May 1970",
        "????-05-17",
    ),
]
TIMESTAMPS = [
    *("2025-03-09T02:30:00.000001", "2025-03-09t02:30:00", "2025-01-01 00:00:00.5"),
    *(
        "2025-01-01T24:00:00",
        "2025-01-01T10:00:00Z",
        "2025-01-01T10:00:00.1234567",
        "2025-01-01",
    ),
]
INSTANTS = [
    *("2021-03-04T22:15:00-07:00", "2021-03-05T05:15:00Z", "1969-12-31T23:59:58+05:30")
    * 3,
    *(
        "2025-03-09T02:30:01+00:00",
        "2019-02-30T10:00:00Z",
        "2021-03-05T05:15:00",
        "soon",
    ),
]
CRAWL_START = datetime(2025, 3, 9, 1, 30)


def write_edge_case_datasets(data_dir: Path, seed: int = 7, num_files: int = 3) -> None:
    """Write each of the seven datasets as ``num_files`` Parquet files."""
    for dataset, rows in generate_edge_case_rows(seed).items():
        for file_index in range(num_files):
            append_parquet_file(data_dir, dataset, rows[file_index::num_files])


def generate_edge_case_rows(seed: int = 7) -> dict[Dataset, list[Row]]:
    """Generate the rows of each dataset in random order."""
    generator = _RowGenerator(seed)
    listings = generator.repeating(generator.listing, 420)
    # Rows that differ in only one column must not be treated as duplicates.
    listings[100:130] = [
        listings[index] | {name: listings[-index][name]}
        for index, name in enumerate(TRACK_LAYOUT.fields.names * 2, start=1)
    ]
    tables = {
        datasets.TRACKS: generator.numbered("row_no", listings[:300]),
        datasets.TRACK_CSV: generator.delivery(TRACK_LAYOUT, listings[260:]),
        datasets.AWARDS: [*generator.repeating(generator.award, 70), {}],
        datasets.AWARD_CSV: generator.delivery(
            AWARD_LAYOUT, generator.repeating(generator.award, 60)
        ),
        datasets.ARTIST_EXTRACTS: generator.numbered(
            "row_no", generator.repeating(generator.extract, 70)
        ),
        datasets.ARTIST_PAGES: generator.replies(
            "page_id", [generator.page() for _ in range(30)]
        ),
        datasets.ARTIST_DETAILS: generator.replies(
            "lookup_id", [generator.lookup() for _ in range(220)]
        ),
    }
    return {
        dataset: generator.sample(rows, len(rows)) for dataset, rows in tables.items()
    }


class _RowGenerator(random.Random):
    def skewed(self, values: list) -> Any:
        return values[0] if self.random() < 1 / 3 else self.choice(values)

    def artist_id(self) -> str:
        return self.choice(["id-", "id-", "id-", "ID-"]) + str(
            self.skewed(list(range(30)))
        )

    def with_gaps(self, row: Row, missing_rate: float) -> Row:
        missing_values = {
            str: [None, "", "NA", "null", "#N/A N/A"],
            float: [None, math.nan, math.inf],
        }
        return {
            name: (
                self.choice(missing_values.get(type(value), [None]))
                if self.random() < missing_rate
                else value
            )
            for name, value in row.items()
        }

    def repeating(self, row_factory: Any, count: int) -> list[Row]:
        rows = [row_factory()]
        while len(rows) < count:
            rows.append(self.skewed(rows) if self.random() < 0.2 else row_factory())
        return rows

    def numbered(self, id_column: str, rows: list[Row]) -> list[Row]:
        row_ids = sorted(self.sample(range(2**62), len(rows)))
        return [
            row | {id_column: row_id} for row_id, row in zip(row_ids, rows, strict=True)
        ]

    def listing(self) -> Row:
        featured_artists = self.choices(
            [*NAMES, ""], k=self.choice([0, 0, 0, 0, 0, 1, 2])
        )
        row = {
            "track_id": self.choice("Tt") + str(self.skewed(list(range(120)))),
            "artists": ";".join([self.skewed(NAMES), *featured_artists]),
            "album_name": self.skewed(NAMES),
            "track_name": self.choice(["Song", "SONG", 'A, "B"\nC']),
            "popularity": self.choice(
                [-1, 0, 20, 21, 40, 60, 80, 100, 101, 255, 33, 50]
            ),
            "duration_ms": self.choice(
                [180_000, 181_001, 200_000, 240_000, 5_000_000_000]
            ),
            "explicit": self.random() < 0.3,
            **{name: self.randrange(-20, 200) / 100 for name in AUDIO_FEATURES},
            "time_signature": 4,
            "track_genre": self.skewed(GENRES),
        }
        return self.with_gaps(row, 0.01)

    def award(self) -> Row:
        row = {
            "year": self.choice([-5, 1969, 1970, 2019, 2020, 2024]),
            "title": "The Prize",
            "published_at": self.choice(INSTANTS),
            "updated_at": self.choice(INSTANTS),
            "category": self.choice(["Best", "BEST", "New,\rRising "]),
            "nominee": self.choice(NAMES[:20]),
            "artist": self.skewed(
                [*NAMES[:24], "Cy 🎶", "Band 1x", "Bnad 2", "x" * 301, "an"]
            ),
            "workers": "Crew",
            "img": "picture.jpg",
            "winner": self.random() < 0.4,
        }
        return self.with_gaps(row, 0.03)

    def extract(self) -> Row:
        row = {
            "artist_id": self.artist_id(),
            "name": self.skewed(NAMES[:20]),
            "sort_name": self.choice(NAMES),
            "type": self.choice(["Person", "Group", "N/a"]),
            "country": self.choice(["US", "us", "NA", "DE", "ALL"]),
            "begin_area": self.choice([None] * 12 + ["Town"]),
            "begin_date": self.choice(DATES),
            "end_date": self.choice(DATES),
            "genres": ", ".join(self.choices([*GENRES, "", "NA"], k=self.randrange(4))),
            "tags": self.choice(["live,,live", "　loud ,", None]),
            "release_groups": "One, Two",
            "timestamp": self.choice(TIMESTAMPS),
        }
        return self.with_gaps(row, 0.05)

    def delivery(self, layout: CsvLayout, rows: list[Row]) -> list[Row]:
        lines = [
            layout.header,
            "",
            *(self.record(layout, row) for row in rows),
            layout.header,
        ]
        file_names = ["a.csv", "A.csv", "b.csv"]
        records = [
            {"file_name": self.skewed(file_names), "line": line} for line in lines
        ]
        return self.numbered("line_id", records)

    def record(self, layout: CsvLayout, row: Row) -> str:
        fields = ["7"] * layout.unnamed
        for value in row.values():
            text = "" if value is None else str(value)
            should_quote = any(char in text for char in ',"\r\n') or self.random() < 0.1
            fields.append('"' + text.replace('"', '""') + '"' if should_quote else text)
        if self.random() < 0.3:
            corrupt_values = [
                '"open',
                'a"b',
                '"a"b',
                "a,b",
                "a\nb",
                " 1",
                "+1",
                "1.",
                "1e2",
                "1d",
                "tRuE",
            ]
            fields[self.randrange(len(fields))] = self.choice(
                [*corrupt_values, str(2**63), "yes"]
            )
        return ",".join(fields)

    def page(self) -> Row:
        entries = [
            {"id": self.artist_id(), "score": 100} for _ in range(self.randrange(9))
        ]
        entries += self.choice([[], [None], [{"name": "No id"}]])
        self.shuffle(entries)
        return {"page_offset": 0, "body": self.sparse({"count": 9, "artists": entries})}

    def lookup(self) -> Row:
        requested_id = self.artist_id()
        name = NAMES[int(requested_id[3:])]
        body = {
            "id": (
                requested_id
                if self.random() < 0.9
                else self.choice(["null", "ana", "id-1"])
            ),
            "name": name,
            "sort-name": name,
            "type": "Person",
            "country": self.choice(["DE"] * 6 + ["NA", "FR"]),
            "begin-area": self.sparse({"name": "Town"}),
            "life-span": self.sparse(
                {"begin": self.choice(DATES), "end": "2001", "ended": True}
            ),
            "aliases": [{"name": self.choice([*NAMES, "None"])}]
            * (self.random() < 0.06),
            "genres": [
                self.sparse({"name": genre}) for genre in self.sample(GENRES, 2)
            ],
            "tags": [],
            "release-groups": [{"title": "One, Two"}, None],
        }
        return {"artist_id": requested_id, "body": self.sparse(body)}

    def sparse(self, document: Row) -> Row:
        retained_fields = {
            key: value for key, value in document.items() if self.random() > 0.03
        }
        return {
            key: value if self.random() > 0.03 else None
            for key, value in retained_fields.items()
        }

    def replies(self, id_column: str, requests: list[Row]) -> list[Row]:
        rows = []
        for request in requests:
            body = json.dumps(request["body"], ensure_ascii=self.random() < 0.5)
            malformed_bodies = [
                None,
                "",
                "null",
                "<html>",
                body[:-1],
                f"[{body}]",
                f"{body} x",
                body * 2,
            ]
            response = {
                "run_id": self.skewed([2**40, 1, 2]),
                "fetched_at": CRAWL_START
                + timedelta(
                    minutes=20 * self.randrange(12), microseconds=self.choice([0, 0, 1])
                ),
                "status": self.choice([200] * 12 + [503, None]),
                "body": (
                    self.choice(malformed_bodies)
                    if self.random() < 0.12
                    else f" {body}\n"
                ),
            }
            rows.append(request | response)
        rows = self.numbered(id_column, rows)
        return rows + [self.skewed(rows) for _ in range(len(rows) // 4)]
