"""Entry points that run each streaming job over all available files in a data directory.

Pass ``folder`` to persist a job's state and tables, so that later calls read only new files.
"""

from pyspark.sql import DataFrame, SparkSession

from tunemill.sources.datasets import ARTIST_DETAILS, ARTIST_PAGES, AWARDS, TRACKS
from tunemill.streaming.artists import DeduplicateArtistsJob, FlattenArtistsJob
from tunemill.streaming.crawl import CrawlHealthJob, OverdueLookupsJob
from tunemill.streaming.tracks import AwardMatchesJob, PopularityBandsJob


def stream_artist_details(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Append one flattened artist row per distinct successful lookup and return the table."""
    return FlattenArtistsJob(ARTIST_DETAILS.stream(spark, data_dir), folder).catch_up()


def stream_first_artists(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Return each artist's earliest fetched record, updated if an earlier one arrives late."""
    return DeduplicateArtistsJob(
        ARTIST_DETAILS.stream(spark, data_dir), folder
    ).catch_up()


def stream_crawl_health(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Count successful, malformed, refused and unanswered lookups per five-minute window."""
    return CrawlHealthJob(ARTIST_DETAILS.stream(spark, data_dir), folder).catch_up()


def stream_overdue_lookups(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Return search-page entries with no successful lookup in the hour after they were listed."""
    pages = ARTIST_PAGES.stream(spark, data_dir)
    lookups = ARTIST_DETAILS.stream(spark, data_dir)
    return OverdueLookupsJob(pages, lookups, folder).catch_up()


def stream_popularity_bands(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Compute ``tracks_per_band`` incrementally from each micro-batch of listings."""
    return PopularityBandsJob(TRACKS.stream(spark, data_dir), folder).catch_up()


def stream_award_matches(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Append each complete listing enriched with its artist's award record and return the table."""
    tracks = TRACKS.stream(spark, data_dir)
    awards = AWARDS.read(spark, data_dir)
    return AwardMatchesJob(tracks, awards, folder).catch_up()
