"""Test that jobs avoid redundant table scans and still return correct results."""

import pytest

from tests.builders import DataFrameSource, frame, track
from tests.support import collect_sorted_rows, settings
from tunemill.operators.gaps import column_completeness
from tunemill.operators.joins import ROWS_PER_CELL_SETTING, gather_light_keys
from tunemill.operators.reshape import create_local_df
from tunemill.plans.etl import changes, clean
from tunemill.plans.profiling.reports import profile_published
from tunemill.sources.datasets import TRACKS
from tunemill.sources.stored import create_scratch_table

PLAYS_SCHEMA = "track_id STRING, plays INT"
PUBLISHED_SCHEMA = "track_id STRING, country STRING, winner BOOLEAN"


def with_read_counter(df):
    """Return an equivalent DataFrame and an accumulator that counts every row read from it."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


def collect_changed_tracks(old_df, new_df):
    output = create_scratch_table(old_df.sparkSession, "changes")
    return collect_sorted_rows(
        changes.compare_refreshes(
            DataFrameSource(old_df), DataFrameSource(new_df), output
        ).per_track
    )


def test_comparison_scans_old_table_three_times_and_new_table_twice(spark):
    old_df, old_rows_read = with_read_counter(
        create_local_df(spark, [("a", 1), ("b", 1)], PLAYS_SCHEMA)
    )
    new_df, new_rows_read = with_read_counter(
        create_local_df(spark, [("a", 1), ("b", 1), ("b", 2)], PLAYS_SCHEMA)
    )
    assert collect_changed_tracks(old_df, new_df) == [("b", "changed", 1, 2, 1, 0)]
    assert (old_rows_read.value, new_rows_read.value) == (3 * 2, 2 * 3)


@pytest.mark.parametrize(
    ("old", "new", "expected"),
    [
        ([], [], []),
        ([], [("a", None)] * 2, [("a", "added", 0, 2, 2, 0)]),
        ([("", 1), (None, 1)], [], [("", "removed", 1, 0, 0, 1)]),
        (
            [(None, 1), ("same", None), ("a", 1), *[("a", None)] * 3],
            [(None, 2), ("same", None), ("a", 1), ("a", None), ("a", 2)],
            [("a", "changed", 4, 3, 1, 2)],
        ),
    ],
)
def test_comparison_handles_empty_tables_nulls_and_duplicates(
    spark, old, new, expected
):
    assert (
        collect_changed_tracks(
            *(create_local_df(spark, rows, PLAYS_SCHEMA) for rows in (old, new))
        )
        == expected
    )


def test_comparison_detects_skewed_key_with_mostly_unchanged_rows(spark, monkeypatch):
    captured_dfs = []

    def spy_gather_light_keys(*args):
        captured_dfs.extend(gather_light_keys(*args))
        return captured_dfs

    monkeypatch.setattr(changes, "gather_light_keys", spy_gather_light_keys)
    unchanged_rows = [("hot", i % 50) for i in range(200)]
    old_df, new_df = (
        create_local_df(spark, [*unchanged_rows, ("hot", n), ("a", n)], PLAYS_SCHEMA)
        for n in (-1, -2)
    )
    with settings(spark, {ROWS_PER_CELL_SETTING: "12"}):
        summary = collect_changed_tracks(old_df, new_df)
    assert summary == [("a", "changed", 1, 1, 1, 1), ("hot", "changed", 201, 201, 1, 1)]
    assert [{row.track_id for row in df.collect()} for df in captured_dfs] == [
        {"a"},
        {"hot"},
    ]


def test_incremental_cleaning_scans_existing_tracks_once(spark):
    existing_df = frame(
        spark, TRACKS, [track(0, "A"), track(1, "A"), track(2, "B"), track(3, None)]
    )
    incoming_df = frame(
        spark, TRACKS, [track(0, "a", track_genre="Rock"), track(1, None)]
    )
    tracks, rows_read = with_read_counter(existing_df)
    incremental_df = clean.clean_tracks_incremental(
        clean.clean_tracks(existing_df), tracks, incoming_df
    )
    genres = collect_sorted_rows(incremental_df.select("track_id", "track_genre"))
    assert genres == [("a", "pop, rock"), ("b", "pop")]
    assert rows_read.value == 4


def test_published_profile_scans_table_once(spark):
    rows = [
        *[("a", "se", True)] * 2,
        ("a", "se", False),
        ("", "", False),
        (None, None, None),
        ("b", "N/A", True),
    ]
    published_df, rows_read = with_read_counter(
        create_local_df(spark, rows, PUBLISHED_SCHEMA)
    )
    assert collect_sorted_rows(profile_published(published_df)["report"]) == [
        ("country", "", 1),
        ("country", "N/A", 2),
        ("country", "se", 3),
        ("filled", "country", 4),
        ("filled", "track_id", 4),
        ("filled", "winner", 5),
        ("shape", "columns", 3),
        ("shape", "rows", 6),
        ("winner", "false", 2),
        ("winner", "true", 3),
    ]
    assert rows_read.value == len(rows)


def test_published_profile_lists_columns_of_empty_table(spark):
    assert collect_sorted_rows(
        profile_published(create_local_df(spark, [], PUBLISHED_SCHEMA))["report"]
    ) == [
        *(("filled", name, 0) for name in ("country", "track_id", "winner")),
        ("shape", "columns", 3),
        ("shape", "rows", 0),
        ("winner", "false", 0),
        ("winner", "true", 0),
    ]


def test_char_count_is_pruned_from_plan_when_unused(spark, capsys):
    completeness_df = column_completeness(
        create_local_df(spark, [("né", 1), ("", None), (None, 0)], PLAYS_SCHEMA)
    )
    assert collect_sorted_rows(completeness_df) == [
        ("plays", 3, 2, None),
        ("track_id", 3, 1, 2),
    ]
    completeness_df.drop("char_count").explain("formatted")
    assert "length(" not in capsys.readouterr().out
