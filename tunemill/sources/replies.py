"""Parsing of stored artist registry responses: search pages and single-artist lookups."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunemill.functions.json_text import parse_json_object
from tunemill.functions.times import format_iso_timestamp
from tunemill.operators.reshape import evaluate_once

GOOD, UNREADABLE, ERROR, SILENT = OUTCOMES = ("good", "unreadable", "error", "silent")

# These schemas cover only the JSON fields in use. Any key may be missing and others may appear.
_PAGE_SCHEMA = "artists ARRAY<STRUCT<id STRING>>"
_LOOKUP_SCHEMA = """
    id STRING, name STRING, `sort-name` STRING, type STRING, country STRING,
    `begin-area` STRUCT<name STRING>, `life-span` STRUCT<begin STRING, end STRING>,
    aliases ARRAY<STRUCT<name STRING>>, genres ARRAY<STRUCT<name STRING>>,
    tags ARRAY<STRUCT<name STRING>>, `release-groups` ARRAY<STRUCT<title STRING>>"""

# Flattened artist column -> (SQL expression over the lookup response, default if null).
_FLAT_COLUMNS = {
    "artist_id": ("reply.id", ""),
    "name": ("reply.name", ""),
    "sort_name": ("reply.`sort-name`", ""),
    "type": ("reply.type", ""),
    "country": ("reply.country", "N/A"),
    "begin_area": ("reply.`begin-area`.name", "N/A"),
    "begin_date": ("reply.`life-span`.begin", "N/A"),
    "end_date": ("reply.`life-span`.end", "N/A"),
    "genres": ("array_join(reply.genres.name, ', ')", ""),
    "tags": ("array_join(reply.tags.name, ', ')", ""),
    "release_groups": ("array_join(reply.`release-groups`.title, ', ')", ""),
}


def parse_pages(pages_df: DataFrame) -> DataFrame:
    """Add the ``outcome`` of each search and, if successful, the parsed ``reply``."""
    return _parse_responses(pages_df, _PAGE_SCHEMA)


def parse_lookups(lookups_df: DataFrame) -> DataFrame:
    """Add the ``outcome`` of each lookup and, if successful, the parsed ``reply``."""
    return _parse_responses(lookups_df, _LOOKUP_SCHEMA)


def is_successful() -> Column:
    """Check that a parsed response has status 200 and one complete JSON object as its body."""
    return F.col("outcome") == GOOD


def get_successful_lookups(lookups_df: DataFrame) -> DataFrame:
    """Parse the lookups and return the successful ones."""
    return parse_lookups(lookups_df).filter(is_successful())


def build_outcome_counts() -> list[Column]:
    """Build one ``<outcome>_count`` aggregate per outcome for parsed responses."""
    return [
        F.expr(f"count_if(outcome = '{name}') AS {name}_count") for name in OUTCOMES
    ]


def explode_page_entries(parsed_pages_df: DataFrame) -> DataFrame:
    """Return one row per listed artist that has an id, with its 0-based position on the page."""
    entries = F.posexplode("reply.artists.id").alias("entry_no", "artist_id")
    return (
        parsed_pages_df.select("page_id", "run_id", "fetched_at", entries)
        .filter("artist_id IS NOT NULL")
        .selectExpr(
            "page_id", "entry_no", "run_id", "artist_id", "fetched_at AS listed_at"
        )
    )


def build_flat_artist_columns() -> list[Column]:
    """Build the twelve string columns that flatten a parsed lookup into an artist row."""
    columns = [
        F.expr(f"coalesce({source_expr}, '{default}') AS {name}")
        for name, (source_expr, default) in _FLAT_COLUMNS.items()
    ]
    return [*columns, format_iso_timestamp("fetched_at").alias("timestamp")]


def _parse_responses(responses_df: DataFrame, schema: str) -> DataFrame:
    is_http_ok = F.col("status") == 200
    parsed_df = evaluate_once(
        responses_df, reply=F.when(is_http_ok, parse_json_object("body", schema))
    )
    outcome = (
        F.when(F.isnotnull("reply"), GOOD)
        .when(is_http_ok, UNREADABLE)
        .when(F.isnotnull("status"), ERROR)
        .otherwise(SILENT)
    )
    return parsed_df.withColumn("outcome", outcome)
