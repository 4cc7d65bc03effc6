"""Test that jobs avoid unnecessary shuffles of wide rows and still return correct results."""

from uuid import uuid4

import pytest
from pyspark.sql import functions as F

from tests.builders import DataFrameSource, award, frame, track
from tests.support import collect_sorted_rows, settings
from tunemill.operators.joins import ROWS_PER_CELL_SETTING, gather_light_keys
from tunemill.plans.etl import clean
from tunemill.plans.etl.changes import compare_refreshes
from tunemill.runtime import materialize
from tunemill.sources.datasets import ARTIST_EXTRACTS, AWARDS, TRACKS
from tunemill.sources.stored import create_scratch_table

NUM_ROWS = 2000
TITLE_BYTES = 1024


@pytest.fixture(autouse=True)
def without_automatic_broadcasts(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def wide_tracks(spark):
    """Return tracks with long synthetic titles that do not compress."""
    df = frame(
        spark,
        TRACKS,
        [track(i, f"T{i}", artists=f"Artist {i}") for i in range(NUM_ROWS)],
    )
    digests = (
        F.sha2(F.concat("track_id", F.lit(f"/{i}")), 512)
        for i in range(TITLE_BYTES // 128)
    )
    return materialize(df.withColumn("track_name", F.concat(*digests)))


def measure_shuffle_ratio(spark, action):
    """Run the action and return its result and the ratio of shuffle write bytes to total title bytes."""
    sc, tag = spark.sparkContext, uuid4().hex
    sc.addJobTag(tag)
    try:
        result = action()
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag))
    # Spark may already have evicted skipped stages from the status store.
    retained_stage_ids = filter(
        tracker.getStageInfo, {stage_id for job in jobs for stage_id in job.stageIds}
    )
    stages = map(jvm_sc.statusStore().lastStageAttempt, retained_stage_ids)
    return result, sum(stage.shuffleWriteBytes() for stage in stages) / (
        NUM_ROWS * TITLE_BYTES
    )


def test_cleaning_shuffles_full_rows_once(spark, wide_tracks):
    rows, shuffle_ratio = measure_shuffle_ratio(
        spark, lambda: collect_sorted_rows(clean.clean_tracks(wide_tracks))
    )
    assert len(rows) == NUM_ROWS
    assert 0.9 < shuffle_ratio < 1.4


def test_comparison_does_not_shuffle_unchanged_rows(spark, wide_tracks):
    old = DataFrameSource(wide_tracks.filter("row_no != 1"))
    new = DataFrameSource(wide_tracks.filter("row_no != 2"))
    output = create_scratch_table(spark, "changes")
    rows, shuffle_ratio = measure_shuffle_ratio(
        spark,
        lambda: collect_sorted_rows(compare_refreshes(old, new, output).per_track),
    )
    assert rows == [("T1", "added", 0, 1, 1, 0), ("T2", "removed", 1, 0, 0, 1)]
    assert 0 < shuffle_ratio < 0.3


def test_skewed_key_is_not_shuffled_to_single_task(spark):
    hot_key_rows = [
        track(i, "Hot" if i % 2 else "HOT", popularity=i % 30) for i in range(300)
    ]
    tracks = frame(
        spark, TRACKS, hot_key_rows + [track(i, f"T{i}") for i in range(300, 400)]
    )
    expected = collect_sorted_rows(clean.clean_tracks(tracks))
    with settings(spark, {ROWS_PER_CELL_SETTING: "12"}):
        non_skewed_df, skewed_df = gather_light_keys(
            tracks, F.lower("track_id"), tracks
        )
        assert collect_sorted_rows(clean.clean_tracks(tracks)) == expected
    assert skewed_df.filter("lower(track_id) = 'hot'").count() == 300
    assert 95 <= non_skewed_df.count() == 400 - skewed_df.count()


def test_incremental_cleaning_matches_full_recompute(spark):
    existing_rows = [track(i, f"T{i}", popularity=30 * i) for i in range(6)]
    incoming_rows = [
        track(0, "T1", popularity=30),
        track(1, "T1", popularity=56),
        track(2, "t2", album_name="Later", track_genre="Rock"),
        track(3, "T4", popularity=0),
        track(4, "T3", popularity=500),
        track(5, "New"),
        track(6, None),
    ]
    tracks = frame(spark, TRACKS, existing_rows)
    combined_df = frame(
        spark,
        TRACKS,
        [row | {"row_no": i} for i, row in enumerate(existing_rows + incoming_rows)],
    )
    cleaned_df = clean.clean_tracks(tracks)
    incremental_df = clean.clean_tracks_incremental(
        cleaned_df, tracks, frame(spark, TRACKS, incoming_rows)
    )
    assert collect_sorted_rows(incremental_df) == collect_sorted_rows(
        clean.clean_tracks(combined_df)
    )
