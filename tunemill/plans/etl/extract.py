"""Extract tracks, awards and artists from their sources as typed, uncleaned rows.

Each job overwrites its output and returns the number of rows written.
"""

import logging

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tunemill.operators.duplicates import first_per_key
from tunemill.operators.gaps import column_completeness, normalize_nulls
from tunemill.operators.joins import lookup
from tunemill.plans.etl.enrich import ENRICHED
from tunemill.runtime import materialize, run_concurrently
from tunemill.sources import replies
from tunemill.sources.csv_files import CsvFiles
from tunemill.sources.csv_records import (
    AWARD_LAYOUT,
    TRACK_LAYOUT,
    CsvLayout,
    load_records,
)
from tunemill.sources.datasets import (
    ARTIST_DETAILS,
    ARTIST_PAGES,
    AWARD_FIELDS,
    CSV_RECORDS,
    ROW_NO,
)
from tunemill.sources.tables import Source, Target, open_source, open_sources

log = logging.getLogger(__name__)

# Columns added by downstream stages. Input columns with conflicting names get a suffix.
_RESERVED_COLUMNS = frozenset(
    [
        *ENRICHED.names,
        ROW_NO,
        "line_id",
        "listings",
        "popularity_sum",
        "by_artist",
        "by_nominee",
    ]
)


def seed_awards(
    source: Source, table: Target, rejects: Target, *, strict: bool = False
) -> int:
    """Load award CSV records into the awards table, writing invalid records to ``rejects``."""
    records = open_source("award records", source, CSV_RECORDS)
    layout = _resolve_layout(source, AWARD_LAYOUT)
    row_count = load_records(
        records, layout, table, rejects, strict=strict, keep_line_id=False
    )
    non_null_counts = {
        row.column_name: row.filled_count
        for row in column_completeness(table.read()).collect()
    }
    log.info("Non-null values in the awards table: %s", non_null_counts)
    return row_count


def extract_tracks(
    source: Source,
    output: Target,
    rejects: Target,
    *,
    strict: bool = False,
    layout: CsvLayout = TRACK_LAYOUT,
) -> int:
    """Parse track CSV records into typed rows, writing invalid records to ``rejects``."""
    records = open_source("track records", source, CSV_RECORDS)
    return load_records(
        records, _resolve_layout(source, layout), output, rejects, strict=strict
    )


def extract_awards(source: Source, output: Target) -> int:
    """Copy the full awards table, converting null markers to null and preserving other values."""
    return output.replace(normalize_nulls(open_source("awards", source, AWARD_FIELDS)))


def extract_artists(pages: Source, lookups: Source, output: Target) -> int:
    """Join each search-page entry to the flattened artist lookup from the same run.

    If several lookups succeeded, the first one stored is used. Entries without a successful lookup
    are dropped, and an artist listed twice yields two rows. Failed and malformed responses are
    skipped and counted.
    """
    raw_pages, raw_lookups = open_sources(
        {
            "artist pages": (pages, ARTIST_PAGES.schema),
            "artist details": (lookups, ARTIST_DETAILS.schema),
        }
    )
    parsed_pages = replies.parse_pages(raw_pages).drop("body")
    parsed_lookups = replies.parse_lookups(raw_lookups).select(
        "lookup_id",
        "run_id",
        "artist_id",
        "outcome",
        F.struct(replies.build_flat_artist_columns()).alias("flat"),
    )
    valid_pages, valid_lookups = run_concurrently(
        raw_pages.sparkSession,
        lambda: _materialize_valid_responses(parsed_pages, "search pages"),
        lambda: _materialize_valid_responses(parsed_lookups, "lookups"),
    )
    join_keys = ["run_id", "artist_id"]
    entry_keys = ["page_id", "entry_no"]
    first_lookups = first_per_key(valid_lookups, join_keys, ["lookup_id"]).select(
        *join_keys, "flat"
    )
    joined = lookup(
        replies.explode_page_entries(valid_pages), first_lookups, join_keys, entry_keys
    )
    return output.replace(
        joined.filter("flat IS NOT NULL").select(*entry_keys, "flat.*")
    )


def _resolve_layout(source: Source, layout: CsvLayout) -> CsvLayout:
    """Extend the layout with any extra header columns if the source is plain CSV files."""
    return (
        source.widen(layout, _RESERVED_COLUMNS)
        if isinstance(source, CsvFiles)
        else layout
    )


def _materialize_valid_responses(parsed: DataFrame, response_type: str) -> DataFrame:
    """Deduplicate responses, log their outcome counts and return the successful ones.

    The responses are materialized so that each body is parsed only once.
    """
    observation = Observation()
    responses = materialize(
        parsed.distinct().observe(observation, *replies.build_outcome_counts())
    )
    counts = observation.get
    skipped_count = sum(counts.values()) - counts[f"{replies.GOOD}_count"]
    log.info(
        "Skipped %d failed or unreadable %s: %s", skipped_count, response_type, counts
    )
    return responses.filter(replies.is_successful())
