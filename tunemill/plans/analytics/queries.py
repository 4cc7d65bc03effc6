"""Analytics queries that run against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tunemill.operators.frequencies import count_by
from tunemill.plans.analytics import awards, genres, networks
from tunemill.plans.etl.clean import CleanedFolder
from tunemill.sources.datasets import ARTIST_DETAILS, TRACKS


def tracks_per_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct tracks in each popularity band."""
    counts_df = count_by(CleanedFolder(spark, data_dir).tracks(), "popularity_category")
    return counts_df.withColumnRenamed("n", "track_count")


def artist_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each artist's track count, popular track count, nominations, wins and award years."""
    cleaned = CleanedFolder(spark, data_dir)
    return awards.build_artist_scorecards(cleaned.tracks(), cleaned.awards())


def popularity_by_award_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare track popularity bands across winning, nominated and other artists."""
    cleaned = CleanedFolder(spark, data_dir)
    return awards.bands_by_award_status(cleaned.tracks(), cleaned.awards())


def credited_artist_awards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nominations and wins per track after splitting ``artists`` into credited names.

    Enrichment joins on the whole string, so it finds no match for most collaborations.
    """
    cleaned = CleanedFolder(spark, data_dir)
    return awards.count_awards_by_credits(cleaned.tracks(), cleaned.awards())


def awards_by_country_and_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nominations, wins and artists by artist country and decade."""
    cleaned = CleanedFolder(spark, data_dir)
    return awards.count_awards_by_country_and_decade(
        cleaned.awards(), cleaned.artists()
    )


def country_type_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate enriched tracks by country and artist type, labelling subtotals ``ALL``."""
    cleaned = CleanedFolder(spark, data_dir)
    return awards.enriched_totals(cleaned.tracks(), cleaned.awards(), cleaned.artists())


def genre_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize track count, explicit share, duration, popularity and audio features by genre."""
    return genres.summarize_genres(TRACKS.read(spark, data_dir))


def top_artists_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten artists in each genre by distinct track count."""
    return genres.top_artists_by_genre(TRACKS.read(spark, data_dir))


def collaboration_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each artist to a collaboration group based on shared track credits."""
    return networks.find_collaboration_groups(TRACKS.read(spark, data_dir))


def artist_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find possible duplicate artists: IDs linked transitively by shared names and aliases."""
    return networks.group_ids_by_shared_names(ARTIST_DETAILS.read(spark, data_dir))
