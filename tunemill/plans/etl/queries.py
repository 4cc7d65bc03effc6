"""Run the refresh or one of its stages on a data folder and read back the output."""

from pyspark.sql import DataFrame, SparkSession

from tunemill.operators.reshape import create_local_df
from tunemill.plans.etl import clean, extract
from tunemill.plans.etl.changes import compare_refreshes
from tunemill.plans.etl.refresh import FullRefresh, Sources
from tunemill.runtime import scratch_folder
from tunemill.sources.datasets import (
    ARTIST_DETAILS,
    ARTIST_EXTRACTS,
    ARTIST_PAGES,
    AWARD_CSV,
    AWARDS,
    TRACK_CSV,
    TRACKS,
)
from tunemill.sources.locations import resolve_source
from tunemill.sources.stored import StoredTable, create_scratch_table
from tunemill.sources.tables import conform_to_schema


def extract_tracks(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Return the valid track CSV records as typed rows, each with its ``line_id``.

    Malformed records are quarantined so that they do not block a delivery. With ``strict``, they
    fail the job instead.
    """
    output = create_scratch_table(spark, "tracks")
    rejects = create_scratch_table(spark, "bad-track-records")
    extract.extract_tracks(
        TRACK_CSV.source(spark, data_dir), output, rejects, strict=strict
    )
    return output.read()


def extract_awards(
    spark: SparkSession,
    data_dir: str,
    *,
    table: str | None = None,
    split_by: str | None = None
) -> DataFrame:
    """Return the awards via a lossless CSV copy that decouples later stages from the database.

    ``table`` overrides the data folder with another source, such as ``jdbc:music.Awards``. The read
    is range-partitioned on ``year``; use ``split_by`` to choose a less skewed numeric column.
    """
    source = AWARDS.source(spark, data_dir)
    if table:
        source = resolve_source(spark, table, split_by=split_by or "year")
    output = create_scratch_table(spark, "awards", "csv")
    extract.extract_awards(source, output)
    return output.read()


def extract_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a flattened row of strings for each search-page entry with a successful lookup.

    ``page_id`` and ``entry_no`` define the crawl order, which cleaning uses to select each artist's
    first row.
    """
    output = create_scratch_table(spark, "artists", "csv")
    pages = ARTIST_PAGES.source(spark, data_dir)
    lookups = ARTIST_DETAILS.source(spark, data_dir)
    extract.extract_artists(pages, lookups, output)
    # The written rows contain no nulls, so every empty CSV field represents an empty string.
    return output.read().fillna("")


def clean_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the listings into one lowercased row per track, ready for joining.

    A track is listed at least once per genre. Its genres are combined into a sorted list, and its
    mean popularity is mapped to one of five buckets.
    """
    output = create_scratch_table(spark, "clean-tracks")
    clean.store_clean_tracks(TRACKS.source(spark, data_dir), output)
    return output.read()


def clean_awards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return complete nominations, lowercased and limited to the six columns enrichment uses."""
    output = create_scratch_table(spark, "clean-awards")
    clean.store_clean_awards(AWARDS.source(spark, data_dir), output)
    return output.read()


def clean_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one lowercased record per artist id, with date strings parsed.

    Rows without an id or a name cannot be joined and are dropped. The rest are deduplicated by id,
    keeping the first row.
    """
    output = create_scratch_table(spark, "clean-artists")
    clean.store_clean_artists(ARTIST_EXTRACTS.source(spark, data_dir), output)
    return output.read()


def track_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per track for analysis, with original case, all genres and mean popularity."""
    return clean.track_popularity(TRACKS.read(spark, data_dir))
