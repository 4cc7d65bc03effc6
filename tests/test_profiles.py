"""Test the side tables written by the profiling queries against hand-computed results."""

from datetime import datetime

import pytest

from tests.builders import award, track
from tests.support import append_parquet_file, assert_same_rows, collect_sorted_rows
from tunemill.plans.profiling import queries, reports
from tunemill.sources.datasets import ARTIST_EXTRACTS, AWARDS, TRACKS
from tunemill.sources.stored import StoredTable

# Five complete rows, including a duplicate pair, and two incomplete rows that differ only in null markers.
LISTING = [
    *(
        track(
            row_no,
            "AABCD"[row_no],
            popularity=popularity,
            duration_ms=1000 - popularity,
        )
        for row_no, popularity in enumerate([10, 10, 20, 30, 100])
    ),
    track(5, "E", artists="N/A", tempo=float("nan")),
    track(6, "E", artists=None, tempo=None),
]


@pytest.fixture
def side_tables(spark, tmp_path):
    def read_table(name, condition="true", columns="*"):
        df = StoredTable(spark, f"{tmp_path}/profile/{name}").read()
        return collect_sorted_rows(df.filter(condition).select(columns.split()))

    def run_profile(query, dataset, rows):
        append_parquet_file(tmp_path, dataset, rows)
        query(spark, str(tmp_path), folder=f"{tmp_path}/profile")
        return read_table

    return run_profile


def test_track_profile(side_tables):
    read_table = side_tables(queries.profile_tracks, TRACKS, LISTING)
    popularity_filter = "series = 'popularity'"
    assert read_table(
        "report", "section IN ('rows', 'missing', 'outliers') AND n > 0", "item n"
    ) == [
        ("artists", 2),
        ("complete", 5),
        ("distinct", 4),
        ("duration_ms", 1),
        ("popularity", 1),
        ("raw", 7),
        ("tempo", 2),
        ("tracks", 4),
    ]
    incomplete_rows = read_table(
        "incomplete_rows", columns="row_no artists missing_columns"
    )
    assert incomplete_rows == [(5, None, "artists,tempo"), (6, None, "artists,tempo")]
    duplicate_rows = read_table(
        "duplicated_rows", columns="row_no track_id copy_count first_row_no"
    )
    assert duplicate_rows == [
        (0, "A", 2, 0),
        (1, "A", 2, 0),
        (5, "E", 2, 5),
        (6, "E", 2, 5),
    ]
    assert read_table("text_summary", "column_name = 'track_id'") == [
        ("track_id", 5, 4, "A", 2)
    ]
    summary = ("popularity", 5, 34.0, 1430**0.5, 10.0, 10.0, 20.0, 30.0, 100.0)
    assert_same_rows(read_table("numeric_summary", popularity_filter), [summary])
    assert read_table("boxes", popularity_filter) == [
        ("popularity", 5, 10, 10, 20, 30, 30, 1)
    ]
    bins = read_table(
        "histograms", f"{popularity_filter} AND n > 0", "bin_start bin_end n"
    )
    assert sorted(bins) == [(10, 13, 2), (19, 22, 1), (28, 31, 1), (97, 100, 1)]
    correlations = read_table(
        "correlations", "column_a = 'popularity' AND correlation IS NOT NULL"
    )
    assert_same_rows(
        correlations,
        [("popularity", "duration_ms", 5, -1.0), ("popularity", "popularity", 5, 1.0)],
    )


def test_track_profile_scans_input_four_times(spark, tmp_path):
    append_parquet_file(tmp_path, TRACKS, LISTING)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    tracks = TRACKS.read(spark, str(tmp_path)).mapInArrow(count_rows, TRACKS.schema)
    reports.write_profile(reports.profile_tracks(tracks), f"{tmp_path}/profile")
    assert rows_read.value == 4 * len(LISTING)


def test_award_profile(side_tables):
    rows = [
        award(2000, "Ana", updated_at="2020-01-01T02:00:00+02:00"),
        award(2000, "Ana", updated_at="2020-01-03T00:00:00Z"),
        award(2030, "Bo", updated_at="2020-01-05T00:00:00Z", category="best "),
        award(1990, "Cy", updated_at="2020-02-30T00:00:00Z", category="Never complete"),
    ]
    read_table = side_tables(queries.profile_awards, AWARDS, rows)
    assert read_table("categories") == [("Best", 2), ("best ", 1)]
    assert read_table("text_summary", "column_name = 'artist'") == [
        ("artist", 3, 2, "Ana", 2)
    ]
    expected_dates = [datetime(2020, 1, day) for day in (3, 1, 2, 3, 4, 5)]
    assert read_table("time_summary", "series = 'updated_at'") == [
        ("updated_at", 3, *expected_dates)
    ]
    summary = ("year", 3, 2010.0, 300**0.5, 2000.0, 2000.0, 2000.0, 2015.0, 2030.0)
    assert_same_rows(read_table("numeric_summary"), [summary])
    assert read_table("boxes") == [("year", 3, 2000, 2000, 2000, 2015, 2030, 0)]
    assert read_table("histograms", "n > 0") == [
        ("year", 1, 2000, 2001, 2),
        ("year", 30, 2029, 2030, 1),
    ]


def test_artist_profile(side_tables):
    artists = [
        ("SE", "1970"),
        ("NA", "1970-01"),
        ("DE", "1970-01-13"),
        ("NA", "spring 1970"),
    ]
    rows = [
        {"row_no": row_no, "country": country, "begin_date": begin_date}
        for row_no, (country, begin_date) in enumerate(artists)
    ]
    read_table = side_tables(queries.profile_artists, ARTIST_EXTRACTS, rows)
    text_summary = read_table("text_summary", "column_name IN ('country', 'name')")
    assert text_summary == [("country", 2, 2, "DE", 1), ("name", 0, 0, None, None)]
    expected_dates = [datetime(1970, 1, day) for day in (5, 1, 1, 1, 7, 13)]
    assert read_table("time_summary", "n > 0") == [("begin_date", 3, *expected_dates)]


def test_null_marker_is_not_treated_as_track_id(spark, tmp_path):
    append_parquet_file(
        tmp_path, TRACKS, [track(0, "NA"), track(1, "NA"), track(2, "Na")]
    )
    assert queries.lookup_most_repeated_track(
        spark, str(tmp_path), track_id="NA"
    ).isEmpty()
    assert queries.lookup_most_repeated_track(spark, str(tmp_path)).first().row_no == 2


def test_counts_by_year_is_sorted_by_year(spark, sample_dir):
    years = [row.year for row in queries.counts_by_year(spark, sample_dir).collect()]
    assert years == sorted(years)
