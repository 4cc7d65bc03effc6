"""Row builders with valid defaults, so each test specifies only the fields it cares about.

All names and values are synthetic.
"""

import json
from dataclasses import dataclass
from datetime import datetime, timedelta
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tunemill.sources.datasets import AUDIO_FEATURES, TRACK_FIELDS, Dataset

Row = dict[str, Any]
NOON = datetime(2025, 3, 1, 12)


@dataclass(frozen=True)
class DataFrameSource:
    """Job source backed by an existing DataFrame."""

    df: DataFrame

    def read(self) -> DataFrame:
        return self.df


def frame(spark: SparkSession, dataset: Dataset, rows: list[Row]) -> DataFrame:
    table = pa.Table.from_pylist(rows, to_arrow_schema(dataset.schema))
    return spark.createDataFrame(table, dataset.schema)


def track(row_no: int, track_id: str, **values: Any) -> Row:
    return {
        "row_no": row_no,
        "track_id": track_id,
        "artists": "Ana",
        "album_name": "Album",
        "track_name": "Song",
        "popularity": 50,
        "duration_ms": 200_000,
        "explicit": False,
        **dict.fromkeys(AUDIO_FEATURES, 0.5),
        "time_signature": 4,
        "track_genre": "Pop",
    } | values


def track_record(line_id: int, track_id: str, **values: Any) -> Row:
    row = track(line_id, track_id, **values)
    line = ",".join(str(row[name]) for name in ["row_no", *TRACK_FIELDS.names])
    return {"line_id": line_id, "file_name": "tracks.csv", "line": line}


def award(year: int, artist: str, **values: Any) -> Row:
    return {
        "year": year,
        "title": "Prize",
        "published_at": "2020-01-01T00:00:00Z",
        "updated_at": "2020-01-01T00:00:00Z",
        "category": "Best",
        "nominee": "Work",
        "artist": artist,
        "workers": "Crew",
        "img": "picture.jpg",
        "winner": True,
    } | values


def lookup_response(
    lookup_id: int, artist_id: str, minute: float = 0, **body: Any
) -> Row:
    return {
        "lookup_id": lookup_id,
        "run_id": 1,
        "artist_id": artist_id,
        "fetched_at": NOON + timedelta(minutes=minute),
        "status": 200,
        "body": json.dumps({"id": artist_id, "name": "Ana"} | body),
    }


def page_response(page_id: int, *artist_ids: str, minute: float = 0) -> Row:
    return {
        "page_id": page_id,
        "run_id": 1,
        "page_offset": 0,
        "fetched_at": NOON + timedelta(minutes=minute),
        "status": 200,
        "body": json.dumps(
            {"artists": [{"id": artist_id} for artist_id in artist_ids]}
        ),
    }
