"""Test analytics and audit queries on small inputs against hand-computed results."""

from datetime import datetime, timedelta

import pytest

from tests.builders import (
    NOON,
    DataFrameSource,
    award,
    lookup_response,
    page_response,
    track,
    track_record,
)
from tests.support import append_parquet_file, assert_same_rows, collect_sorted_rows
from tunemill.operators.reshape import create_local_df
from tunemill.plans.etl.changes import compare_refreshes
from tunemill.registry import QUERIES
from tunemill.sources import datasets
from tunemill.sources.csv_records import TRACK_LAYOUT
from tunemill.sources.stored import create_scratch_table


def artist(row_no, artist_id, name, country=None, artist_type="Person"):
    return dict(
        row_no=row_no, artist_id=artist_id, name=name, country=country, type=artist_type
    )


def at_minute(minute):
    return NOON + timedelta(minutes=minute)


# Ana has two tracks, two awards as artist (one also as nominee) and two artist records with her name.
# Bo has one duplicated nomination. They share a track, and Cy has no valid match in the other sources.
CATALOGUE = {
    datasets.TRACKS: [
        track(0, "T1", popularity=90),
        track(1, "T2", artists=" ANA "),
        track(2, "T3", artists="Bo"),
        track(3, "T4", artists="Bo; Ana;;bo"),
        track(4, "T5", artists="Cy", track_genre="Jazz"),
    ],
    datasets.AWARDS: [
        award(1999, "Ana", nominee="Ana"),
        award(2005, "ana", nominee="Bo", winner=False),
        award(2001, "Bo", winner=False),
        award(2001, "Bo", winner=False),
        award(2010, "Cy", img=None),
    ],
    datasets.ARTIST_EXTRACTS: [
        artist(0, "X2", "Ana", "SE"),
        artist(1, "x1", "ANA", "DE"),
        artist(2, "x3", "Bo", "NA", "Group"),
    ],
}
EXPECTED_CATALOGUE_RESULTS = {
    "credited_artist_awards": [
        ("t1", 1, 2, 1),
        ("t2", 1, 2, 1),
        ("t3", 1, 3, 0),
        ("t4", 2, 4, 1),
        ("t5", 1, 0, 0),
    ],
    "artist_scorecard": [
        ("ana", 2, 1, 2, 1, 1999, 2005),
        ("bo", 1, 0, 3, 0, 2001, 2005),
        ("bo; ana;;bo", 1, 0, 0, 0, None, None),
        ("cy", 1, 0, 0, 0, None, None),
    ],
    "popularity_by_award_status": [
        ("winner", "very high", 1, 0.5),
        ("winner", "medium", 1, 0.5),
        ("nominated", "medium", 1, 1.0),
        ("none", "medium", 2, 1.0),
    ],
    "awards_by_country_and_decade": [
        ("se", 1990, 1, 1, 1),
        ("de", 1990, 1, 1, 1),
        ("se", 2000, 1, 0, 1),
        ("de", 2000, 1, 0, 1),
        ("N/A", 2000, 2, 0, 1),
    ],
    "country_type_totals": [
        ("se", "person", 4, 2, 2),
        ("de", "person", 4, 2, 2),
        ("N/A", "group", 2, 1, 0),
        ("N/A", "N/A", 2, 2, 0),
        ("se", "ALL", 4, 2, 2),
        ("de", "ALL", 4, 2, 2),
        ("N/A", "ALL", 4, 3, 0),
        ("ALL", "person", 8, 2, 2),
        ("ALL", "group", 2, 1, 0),
        ("ALL", "N/A", 2, 2, 0),
        ("ALL", "ALL", 12, 5, 2),
    ],
    "top_artists_per_genre": [
        ("pop", 1, "ana", 2),
        ("pop", 2, "bo", 1),
        ("pop", 3, "bo; ana;;bo", 1),
        ("jazz", 1, "cy", 1),
    ],
    "collaboration_groups": [("ana", "ana", 2), ("bo", "ana", 2), ("cy", "cy", 1)],
    "join_fanout_by_artist": [
        ("ana", 2, 2, 1, 2, 8),
        ("bo", 1, 2, 1, 1, 2),
        ("bo; ana;;bo", 1, 0, 0, 0, 1),
        ("cy", 1, 0, 0, 0, 1),
    ],
    "join_coverage": [
        (True, True, True, True, 2, 3),
        (True, True, False, False, 1, 1),
        (True, False, False, False, 1, 1),
        (False, False, True, False, 1, 0),
    ],
    "artist_namesakes": [("ana", 2, "x2", 2)],
}


@pytest.fixture
def assert_gives(spark, tmp_path):
    def assert_query_result(name, tables, expected):
        for dataset, rows in tables.items():
            append_parquet_file(tmp_path, dataset, rows)
        assert_same_rows(
            collect_sorted_rows(QUERIES[name](spark, str(tmp_path))), expected
        )

    return assert_query_result


@pytest.mark.parametrize("name", EXPECTED_CATALOGUE_RESULTS)
def test_query_results_on_small_catalogue(assert_gives, name):
    assert_gives(name, CATALOGUE, EXPECTED_CATALOGUE_RESULTS[name])


def test_genre_summary_counts_track_once_per_genre(assert_gives):
    tracks = [
        track(0, "a", popularity=10, duration_ms=100, explicit=True),
        track(1, "A", popularity=99, track_genre="POP"),
        track(2, "b", popularity=120, duration_ms=201, energy=1.0),
        track(3, "a", track_genre="Jazz"),
        track(4, "c", tempo=float("inf")),
    ]
    expected = [
        ("pop", 2, 0.5, 150.5, 65.0, 0.5, 0.75, 0.5),
        ("jazz", 1, 0.0, 200_000.0, 50.0, 0.5, 0.5, 0.5),
    ]
    assert_gives("genre_summary", {datasets.TRACKS: tracks}, expected)


LISTING = [
    track(0, "A", album_name="null"),
    track(1, "A"),
    track(2, "A"),
    track(3, "a", popularity=150),
    track(4, "B", popularity=100),
    track(5, "B", popularity=101, track_genre="Jazz"),
    track(6, "B", popularity=100),
]


def test_each_row_gets_first_matching_cleaning_outcome(assert_gives):
    outcomes = [
        ("incomplete", None),
        ("first", "a"),
        ("duplicate", None),
        ("merged", "a"),
    ]
    outcomes += [("out_of_range", None), ("out_of_range", None), ("duplicate", None)]
    expected = [(row_no, *outcome) for row_no, outcome in enumerate(outcomes)]
    assert_gives("track_row_fates", {datasets.TRACKS: LISTING}, expected)


def test_track_conflicts_list_differing_columns(assert_gives):
    expected = [
        ("A", 2, 1, 50, 50, ""),
        ("B", 3, 2, 100, 101, "popularity,track_genre"),
    ]
    assert_gives("repeated_track_conflicts", {datasets.TRACKS: LISTING}, expected)


def test_reverting_to_previous_values_creates_new_version(assert_gives):
    responses = [
        lookup_response(4, "x", minute=0),
        lookup_response(3, "x", minute=1, country="NA"),
        *[lookup_response(1, "x", minute=2, name="Bo")] * 2,
        lookup_response(2, "x", minute=2),
        lookup_response(0, "x", minute=3, name="Refused") | {"status": 503},
    ]
    expected = [
        ("x", 1, "Ana", None, None, None, at_minute(0), at_minute(2), 2),
        ("x", 2, "Bo", None, None, None, at_minute(2), at_minute(2), 1),
        ("x", 3, "Ana", None, None, None, at_minute(2), None, 1),
    ]
    assert_gives(
        "artist_change_history", {datasets.ARTIST_DETAILS: responses}, expected
    )


def test_keeps_latest_award_version_and_breaks_ties_by_winner_descending(assert_gives):
    awards = [
        award(1, "Ana", winner=False, updated_at="2020-01-01T01:00:00+01:00"),
        award(1, "Ana"),
        award(2, "Ana", updated_at="2020-13-01T00:00:00Z"),
        award(2, "Ana", winner=None),
        award(3, "N/A", winner=None, updated_at=None),
        award(3, None, winner=False, updated_at="soon"),
    ]
    expected = [
        (1, "Best", "Work", "Ana", True, datetime(2020, 1, 1), 2, True),
        (2, "Best", "Work", "Ana", None, datetime(2020, 1, 1), 2, False),
        (3, "Best", "Work", None, False, None, 2, False),
    ]
    assert_gives("latest_award_versions", {datasets.AWARDS: awards}, expected)


def test_crawl_audit_resolves_artists_only_within_same_run(assert_gives):
    pages = [
        *[page_response(0, "a", "b", "c", "a")] * 2,
        page_response(1, "d", minute=9) | {"body": "{"},
    ]
    lookups = [
        lookup_response(0, "a", minute=1),
        lookup_response(1, "b", minute=2) | {"status": None, "body": None},
        lookup_response(2, "c", minute=3) | {"run_id": 2},
    ]
    expected = [
        (1, 2, 1, 2, 1, 3, 2, at_minute(0), at_minute(9)),
        (2, 0, 0, 1, 1, 0, 0, at_minute(3), at_minute(3)),
    ]
    tables = {datasets.ARTIST_PAGES: pages, datasets.ARTIST_DETAILS: lookups}
    assert_gives("crawl_run_audit", tables, expected)


def test_csv_audit_counts_each_line_in_one_category(assert_gives):
    records = [
        track_record(i, "a", tempo=tempo) for i, tempo in enumerate(["1", "NA", " 1"])
    ]
    records += [track_record(3, "a,b"), track_record(4, '"a')]
    records += [track_record(5, "") | {"line": ""}]
    records += [track_record(6, "") | {"line": TRACK_LAYOUT.header}]
    tables = {datasets.TRACK_CSV: records, datasets.AWARD_CSV: []}
    assert_gives(
        "csv_delivery_audit", tables, [("track_csv", "tracks.csv", 7, 2, 2, 1, 2)]
    )


def test_comparison_counts_duplicates_and_treats_dropped_column_as_null(spark):
    old_rows = [
        ("same", 1, None),
        ("gone", 1, None),
        *[("fewer", 1, None)] * 3,
        ("pruned", 1, "rock"),
    ]
    new_rows = [
        ("same", 1, None),
        ("new", 1, 1999),
        ("fewer", 1, None),
        ("pruned", 1, None),
    ]
    change_table = create_scratch_table(spark, "changes")
    changes = compare_refreshes(
        DataFrameSource(
            create_local_df(spark, old_rows, "track_id STRING, plays INT, tags STRING")
        ),
        DataFrameSource(
            create_local_df(spark, new_rows, "track_id STRING, plays INT, year INT")
        ),
        change_table,
    )
    assert (changes.dropped_columns, changes.restored_columns) == (["tags"], ["year"])
    assert collect_sorted_rows(changes.per_track) == [
        ("fewer", "changed", 3, 1, 0, 2),
        ("gone", "removed", 1, 0, 0, 1),
        ("new", "added", 0, 1, 1, 0),
        ("pruned", "changed", 1, 1, 1, 1),
    ]
    assert collect_sorted_rows(change_table.read()) == [
        ("fewer", 1, None, None, "removed", 2),
        ("gone", 1, None, None, "removed", 1),
        ("new", 1, None, 1999, "added", 1),
        ("pruned", 1, "rock", None, "removed", 1),
        ("pruned", 1, None, None, "added", 1),
    ]
