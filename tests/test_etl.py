"""Tests for cleaning and join rules against hand-computed results, and for ETL job failures."""

import pytest

from tests.builders import (
    DataFrameSource,
    award,
    frame,
    lookup_response,
    page_response,
    track,
    track_record,
)
from tests.support import append_parquet_file, collect_sorted_rows
from tunemill.errors import DataQualityError, SourceError
from tunemill.plans.etl import clean, extract
from tunemill.plans.profiling.queries import lookup_most_repeated_track
from tunemill.sources import datasets
from tunemill.sources.datasets import ARTIST_EXTRACTS, AWARDS, TRACK_CSV, TRACKS
from tunemill.sources.stored import create_scratch_table
from tunemill.sources.tables import FileSource

LISTINGS = [
    track(0, "T1", artists="Ana ", album_name="X", popularity=10),
    track(1, "T1", artists="Ana ", album_name="X", popularity=10),
    track(2, "T1", artists="Ana ", album_name="Y", popularity=32, track_genre="Rock"),
    track(3, "T2", artists="Bo", album_name="Z", popularity=20, track_genre="Jazz"),
    track(4, "T3", artists="Ana;Bo", album_name="Nan", popularity=0),
    track(5, "T4", artists="NA"),
    track(6, "T5", artists="Cy", popularity=101),
    track(7, "t2", artists="Bo", album_name="W", popularity=20, track_genre="Blues"),
]
NOMINATIONS = [
    award(2001, "ANA"),
    award(2002, "Ana", winner=False),
    award(2003, "Label", nominee="Ana"),
    award(2004, "Label", nominee="Bo"),
    award(2005, "Bo", workers=None),
]
ARTIST_RECORDS = [
    {
        "row_no": 0,
        "artist_id": "i1",
        "name": "Ana",
        "country": "US",
        "begin_date": "1970",
    },
    {"row_no": 1, "artist_id": "i1", "name": "Other", "country": "GB", "type": "Group"},
    {
        "row_no": 2,
        "artist_id": "i2",
        "name": "Bo",
        "country": "NA",
        "begin_date": "1981-05",
    },
    {"row_no": 3, "artist_id": "i3", "name": "", "country": "FR"},
]


def test_mean_includes_duplicates_in_track_popularity_but_not_clean_tracks(spark):
    tracks_df = frame(spark, TRACKS, LISTINGS[::-1])
    columns = ["track_id", "track_genre", "album_name", "popularity_category"]
    assert collect_sorted_rows(clean.clean_tracks(tracks_df).select(columns)) == [
        ("t1", "pop, rock", "x", "low"),
        ("t2", "blues, jazz", "z", "very low"),
        ("t3", "pop", "nan", "very low"),
    ]
    assert collect_sorted_rows(clean.track_popularity(tracks_df).select(columns)) == [
        ("T1", "Pop, Rock", "X", "Very Low"),
        ("T2", "Jazz", "Z", "Very Low"),
        ("T3", "Pop", "Nan", "Very Low"),
        ("T5", "Pop", "Album", None),
        ("t2", "Blues", "W", "Very Low"),
    ]


@pytest.mark.parametrize(
    "job",
    [clean.store_clean_tracks, clean.store_clean_awards, clean.store_clean_artists],
)
def test_cleaning_job_raises_on_missing_input(spark, tmp_path, job):
    with pytest.raises(SourceError, match="absent.parquet"):
        job(
            FileSource(spark, f"{tmp_path}/absent.parquet"),
            create_scratch_table(spark, "output"),
        )


def test_invalid_records_are_quarantined_or_raise_in_strict_mode(spark):
    records = [
        track_record(5, "good"),
        track_record(9, "bad", popularity="high", tempo="fast"),
    ]
    source = DataFrameSource(frame(spark, TRACK_CSV, records))
    output = create_scratch_table(spark, "output")
    rejects = create_scratch_table(spark, "rejects")
    with pytest.raises(DataQualityError, match="line 9 of tracks.csv"):
        extract.extract_tracks(source, output, rejects, strict=True)
    assert not output.exists()
    assert extract.extract_tracks(source, output, rejects) == 1
    assert collect_sorted_rows(rejects.read().select("line_id", "misfits")) == [
        (9, "popularity,tempo")
    ]


def test_logs_skipped_responses(spark, caplog):
    caplog.set_level("INFO", "tunemill")
    pages = [page_response(0, "a", "b", "a"), page_response(1, "a") | {"status": 503}]
    truncated = lookup_response(0, "a") | {"body": '{"id": "a"'}
    lookups = [
        truncated,
        truncated,
        lookup_response(2, "a", name="Late"),
        lookup_response(1, "a"),
    ]
    output = create_scratch_table(spark, "artists")
    extract.extract_artists(
        DataFrameSource(frame(spark, datasets.ARTIST_PAGES, pages)),
        DataFrameSource(frame(spark, datasets.ARTIST_DETAILS, lookups)),
        output,
    )
    assert collect_sorted_rows(output.read().select("entry_no", "name")) == [
        (0, "Ana"),
        (2, "Ana"),
    ]
    assert "Skipped 1 failed or unreadable search pages" in caplog.text
    assert "Skipped 1 failed or unreadable lookups" in caplog.text


def test_looks_up_track_by_explicit_id(spark, tmp_path):
    append_parquet_file(tmp_path, TRACKS, LISTINGS)
    result_df = lookup_most_repeated_track(spark, str(tmp_path), track_id="T2")
    assert collect_sorted_rows(result_df.select("row_no")) == [(3,)]
