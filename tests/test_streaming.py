"""Tests for streaming jobs: resuming after a restart and handling late-arriving data."""

import pytest
from tests.builders import NOON, lookup_response, page_response
from tests.support import append_parquet_file, collect_sorted_rows
from tunemill.errors import PublishError, SourceError
from tunemill.registry import QUERIES
from tunemill.sources.datasets import ARTIST_DETAILS, ARTIST_PAGES, AWARDS, TRACKS
from tunemill.streaming.crawl import CrawlHealthJob
from tunemill.streaming.job import AppendSink
from tunemill.streaming.queries import stream_overdue_lookups

# Maps each job to the name of the result table in its folder.
RESULT_TABLES = {
    "stream_artist_details": "artists",
    "stream_first_artists": "artists",
    "stream_crawl_health": "windows",
    "stream_overdue_lookups": "entries",
    "stream_popularity_bands": "counts",
    "stream_award_matches": "matches",
}
STREAMING_QUERIES = [name for name in QUERIES if name.startswith("stream_")]


def test_running_job_updates_window_when_row_arrives_days_late(spark, tmp_path):
    data_dir = f"{tmp_path}/data"
    first_row = lookup_response(0, "a")
    append_parquet_file(
        data_dir,
        ARTIST_DETAILS,
        [first_row, lookup_response(1, "b", minute=9 * 24 * 60)],
    )
    job = CrawlHealthJob(ARTIST_DETAILS.stream(spark, data_dir), f"{tmp_path}/job")
    query = job.start(processingTime="0 seconds")
    try:
        query.processAllAvailable()
        assert collect_sorted_rows(job.result().orderBy("window_start").limit(1)) == [
            (NOON, 1, 1, 0, 0, 0)
        ]
        append_parquet_file(
            data_dir,
            ARTIST_DETAILS,
            [first_row, lookup_response(2, "c", 4.99) | {"status": 503}],
        )
        query.processAllAvailable()
        assert collect_sorted_rows(job.result().orderBy("window_start").limit(1)) == [
            (NOON, 2, 1, 0, 1, 0)
        ]
    finally:
        query.stop()


def test_lookups_match_within_one_hour_after_listing_in_any_arrival_order(
    spark, tmp_path
):
    data_dir = f"{tmp_path}/data"
    microsecond = 1 / 60_000_000

    def collect_overdue_ids():
        overdue_df = stream_overdue_lookups(spark, data_dir, folder=f"{tmp_path}/job")
        return [
            artist_id
            for (artist_id,) in collect_sorted_rows(overdue_df.select("artist_id"))
        ]

    append_parquet_file(data_dir, ARTIST_PAGES, [])
    append_parquet_file(data_dir, ARTIST_DETAILS, [])
    assert collect_overdue_ids() == []
    append_parquet_file(
        data_dir, ARTIST_DETAILS, [lookup_response(0, "at once", minute=30)]
    )
    assert collect_overdue_ids() == []
    append_parquet_file(
        data_dir,
        ARTIST_PAGES,
        [page_response(0, "at once", "early", "just", "late", minute=30)],
    )
    assert collect_overdue_ids() == ["early", "just", "late"]
    minutes = {"early": 30 - microsecond, "just": 90, "late": 90 + microsecond}
    responses = [
        lookup_response(i, name, minutes[name])
        for i, name in enumerate(minutes, start=1)
    ]
    append_parquet_file(data_dir, ARTIST_DETAILS, responses)
    assert collect_overdue_ids() == ["early", "late"]


def test_missing_stream_source_fails_fast(spark, tmp_path):
    with pytest.raises(SourceError, match="Cannot stream tracks"):
        TRACKS.stream(spark, str(tmp_path))


def test_sink_rejects_older_batch_id_after_checkpoint_loss(spark, tmp_path):
    sink = AppendSink(spark, str(tmp_path))
    sink.write(spark.range(1), batch_id=3)
    with pytest.raises(PublishError, match="holds batch 3"):
        sink.write(spark.range(1), batch_id=0)
