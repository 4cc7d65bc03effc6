"""Audit queries that run against a data directory."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tunemill.operators.reshape import union_with_label
from tunemill.plans.audits import deliveries, listings, names
from tunemill.plans.etl.clean import CleanedFolder
from tunemill.sources.csv_records import (
    AWARD_LAYOUT,
    TRACK_LAYOUT,
    CsvLayout,
    bad_records,
    infer_types,
    validate_records,
)
from tunemill.sources.datasets import (
    ARTIST_DETAILS,
    ARTIST_EXTRACTS,
    ARTIST_PAGES,
    AWARD_CSV,
    AWARDS,
    TRACK_CSV,
    TRACKS,
)


def csv_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the skipped, malformed, type-mismatched and valid lines in each input CSV file."""
    return _audit_csv_sources(spark, data_dir, deliveries.verdicts_per_file)


def bad_csv_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw CSV records rejected during loading, along with their invalid fields.

    Use this to report errors to the data provider.
    """
    return _audit_csv_sources(
        spark,
        data_dir,
        lambda records, layout: bad_records(validate_records(records, layout)),
    )


def infer_csv_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each CSV column's type under schema inference and the values that determine it.

    A single non-numeric value causes a numeric column to be inferred as a string.
    """
    return _audit_csv_sources(spark, data_dir, infer_types)


def crawl_run_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize total requests, successful requests and unresolved artists for each crawl run."""
    pages = ARTIST_PAGES.read(spark, data_dir)
    lookups = ARTIST_DETAILS.read(spark, data_dir)
    return deliveries.reconcile_runs(pages, lookups)


def artists_to_refetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listed artists that no run has fetched, with past attempts, for the next crawl."""
    pages = ARTIST_PAGES.read(spark, data_dir)
    lookups = ARTIST_DETAILS.read(spark, data_dir)
    return deliveries.find_unfetched_artists(pages, lookups)


def latest_award_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest result for each nomination and flag conflicting versions."""
    return deliveries.get_latest_nominations(AWARDS.read(spark, data_dir))


def track_row_fates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row-level lineage: each raw row's cleaning outcome and cleaned track ID."""
    return listings.classify_row_outcomes(TRACKS.read(spark, data_dir))


def repeated_track_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the column conflicts hidden by deduplicating each track to its first row."""
    return listings.find_track_conflicts(TRACKS.read(spark, data_dir))


def join_fanout_by_artist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each artist's enriched row count and the match counts that cause the fan-out.

    This uses only counts, so it can detect a row explosion before the expensive joins run.
    """
    cleaned = CleanedFolder(spark, data_dir)
    return names.compute_join_fanout(
        cleaned.tracks(), cleaned.awards(), cleaned.artists()
    )


def enriched_column_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the null count of each column added by enrichment and whether it will be pruned."""
    cleaned = CleanedFolder(spark, data_dir)
    return names.profile_enriched_nulls(
        cleaned.tracks(), cleaned.awards(), cleaned.artists()
    )


def join_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count artist names and track rows by the combination of sources each name appears in."""
    return names.compute_source_coverage(*_read_name_sources(spark, data_dir))


def approx_source_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many track artists each other source has, using sketches instead of a join."""
    return names.estimate_overlap(*_read_name_sources(spark, data_dir))


def near_miss_artist_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely misspellings: unmatched award artists and track artists at edit distance 1."""
    return names.find_near_matches(
        TRACKS.read(spark, data_dir), AWARDS.read(spark, data_dir)
    )


def artist_namesakes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find names shared by multiple artist IDs, where a join on name matches tracks to every ID."""
    return names.find_ambiguous_names(
        ARTIST_EXTRACTS.read(spark, data_dir), TRACKS.read(spark, data_dir)
    )


def _read_name_sources(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        dataset.read(spark, data_dir) for dataset in (TRACKS, AWARDS, ARTIST_EXTRACTS)
    ]


def _audit_csv_sources(
    spark: SparkSession,
    data_dir: str,
    audit: Callable[[DataFrame, CsvLayout], DataFrame],
) -> DataFrame:
    audit_dfs = {
        dataset.name: audit(dataset.read(spark, data_dir), layout)
        for dataset, layout in ((TRACK_CSV, TRACK_LAYOUT), (AWARD_CSV, AWARD_LAYOUT))
    }
    return union_with_label(audit_dfs, "table_name")
