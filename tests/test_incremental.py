"""Tests that incremental merges are idempotent, resumable and independent of batch boundaries."""

import pytest

from tests.builders import DataFrameSource, frame, lookup_response, track, track_record
from tests.support import (
    append_parquet_file,
    assert_matches_reference_sql,
    collect_sorted_rows,
)
from tunemill.folder import Folder
from tunemill.plans.incremental.artists import ArtistStore
from tunemill.plans.incremental.queries import merge_track_deliveries, upsert_artists
from tunemill.plans.incremental.tracks import TrackStore
from tunemill.sources.datasets import ARTIST_DETAILS, ARTIST_EXTRACTS, TRACK_CSV, TRACKS
from tunemill.sources.stored import MergeOnReadTable, StoredTable


def stop(*args, **kwargs):
    raise InterruptedError("made-up stop")


def test_track_is_excluded_while_mean_popularity_is_out_of_range(spark, tmp_path):
    store = TrackStore(spark, str(tmp_path))
    categories = []
    for batch_id, popularity in enumerate([90, 130, 130, 10]):
        store.merge(
            str(batch_id), frame(spark, TRACKS, [track(0, "T", popularity=popularity)])
        )
        categories.append(
            collect_sorted_rows(store.read().select("popularity_category"))
        )
    assert categories == [[("very high",)], [], [], [("high",)]]


def test_later_delivery_can_restart_line_ids_at_zero(spark, tmp_path):
    store = TrackStore(spark, str(tmp_path))
    store.merge("start", frame(spark, TRACKS, [track(7, "T", album_name="First")]))
    records = [
        track_record(0, "t", track_genre="Jazz"),
        track_record(1, "u", tempo="fast"),
    ]
    store.merge_delivery("monday", DataFrameSource(frame(spark, TRACK_CSV, records)))
    assert collect_sorted_rows(store.read().select("album_name", "track_genre")) == [
        ("first", "jazz, pop")
    ]
    assert collect_sorted_rows(
        store.bad_records("monday").read().select("line_id")
    ) == [(1,)]


def test_interrupted_merge_resumes_with_different_batch_count(
    spark, awkward_dir, tmp_path, monkeypatch
):
    source = TRACK_CSV.source(spark, awkward_dir)
    store = TrackStore(spark, str(tmp_path))
    store.merge("start", TRACKS.read(spark, awkward_dir))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(MergeOnReadTable, "merge", stop)
        store.merge_delivery("delivery", source, batches=2)
    assert_matches_reference_sql(store.read(), "clean_tracks", awkward_dir)

    resumed_store = TrackStore(spark, str(tmp_path))
    for _ in range(2):
        resumed_store.merge_delivery("delivery", source, batches=3)
        assert_matches_reference_sql(
            resumed_store.read(), "merge_track_deliveries", awkward_dir
        )


def test_merges_new_deliveries_and_skips_duplicates_without_explicit_name(
    spark, tmp_path
):
    table = StoredTable(spark, f"{tmp_path}/store/tracks")
    versions = []
    for day, track_id in enumerate("bcc"):
        append_parquet_file(tmp_path / str(day), TRACKS, [track(0, "a")])
        append_parquet_file(tmp_path / str(day), TRACK_CSV, [track_record(0, track_id)])
        merged_df = merge_track_deliveries(
            spark, f"{tmp_path}/{day}", folder=f"{tmp_path}/store"
        )
        versions.append(table.version().number)
    assert collect_sorted_rows(merged_df.select("track_id")) == [("a",), ("b",), ("c",)]
    assert versions == [2, 3, 3] and collect_sorted_rows(
        table.read()
    ) == collect_sorted_rows(merged_df)


def test_persisted_artist_table_accumulates_daily_upserts(spark, tmp_path):
    for day, artist_id in enumerate("ab"):
        append_parquet_file(tmp_path / artist_id, ARTIST_EXTRACTS, [])
        append_parquet_file(
            tmp_path / artist_id, ARTIST_DETAILS, [lookup_response(day, artist_id)]
        )
        artists_df = upsert_artists(
            spark, f"{tmp_path}/{artist_id}", folder=f"{tmp_path}/store"
        )
    assert collect_sorted_rows(artists_df.select("artist_id")) == [("a",), ("b",)]


def test_duplicate_stale_and_interrupted_upserts_leave_table_unchanged(
    spark, tmp_path, monkeypatch
):
    extracts = [
        {"row_no": i, "artist_id": id_, "name": "Old"} for i, id_ in enumerate("AB")
    ]
    updates = [
        lookup_response(5, "a", minute=9, name="New"),
        lookup_response(6, "c", name="New"),
    ]
    store = ArtistStore(spark, str(tmp_path))
    store.start(frame(spark, ARTIST_EXTRACTS, extracts))
    for responses in (
        updates,
        updates,
        [lookup_response(7, "a", minute=1, name="Stale")],
    ):
        store.upsert(frame(spark, ARTIST_DETAILS, responses))
    monkeypatch.setattr(Folder, "add_text", stop)
    with pytest.raises(InterruptedError):
        store.upsert(
            frame(spark, ARTIST_DETAILS, [lookup_response(8, "b", name="Lost")])
        )

    stored_df = (
        StoredTable(spark, str(tmp_path)).read().select("artist_id", "name", "outcome")
    )
    assert collect_sorted_rows(stored_df) == [
        ("a", "New", "updated"),
        ("b", "Old", "kept"),
        ("c", "New", "inserted"),
    ]
