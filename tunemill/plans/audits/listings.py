"""Audits of track cleaning: row-level lineage and conflicts hidden by deduplication."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunemill.operators.duplicates import (
    fingerprint_rows,
    find_conflicting_columns,
    drop_exact_duplicates,
)
from tunemill.operators.gaps import filter_complete_rows, is_complete
from tunemill.operators.joins import with_group_stats
from tunemill.plans.etl.clean import popularity_band
from tunemill.runtime import materialize
from tunemill.sources.datasets import ROW_NO


def classify_row_outcomes(tracks: DataFrame) -> DataFrame:
    """Label each raw row with its cleaning outcome (``fate``) and cleaned track ID, if any.

    In order of precedence, a row is ``incomplete``, a ``duplicate``, ``out_of_range`` (based on its
    track's mean popularity), the ``first`` row of its track, or ``merged`` into that track.
    """
    deduped_df = drop_exact_duplicates(
        fingerprint_rows(
            filter_complete_rows(tracks), ROW_NO, "track_id", "popularity"
        ),
        ROW_NO,
    )
    popularity_df = materialize(
        deduped_df.selectExpr(ROW_NO, "lower(track_id) AS track", "popularity")
    )
    agg_exprs = F.min(ROW_NO).alias("first_row"), F.avg("popularity").alias("mean")
    # Most tracks have a single row, so they can skip the group statistics lookup.
    stats_df = with_group_stats(
        popularity_df, ["track"], [ROW_NO], *agg_exprs, min_size=2
    ).select(
        ROW_NO,
        "track",
        F.coalesce("first_row", ROW_NO).alias("first_row"),
        popularity_band("coalesce(mean, popularity)").alias("band"),
    )
    outcome = (
        F.when(~F.col("complete"), "incomplete")
        .when(F.isnull("track"), "duplicate")
        .when(F.isnull("band"), "out_of_range")
        .when(F.col(ROW_NO) == F.col("first_row"), "first")
        .otherwise("merged")
    )
    clean_id = F.when(F.isnotnull("band"), F.col("track"))
    return (
        tracks.select(ROW_NO, is_complete(tracks).alias("complete"))
        .join(stats_df, ROW_NO, "left")
        .select(ROW_NO, outcome.alias("fate"), clean_id.alias("clean_track_id"))
    )


def find_track_conflicts(tracks: DataFrame) -> DataFrame:
    """Return the genre count, popularity range and conflicting columns per duplicated track ID."""
    return find_conflicting_columns(
        filter_complete_rows(tracks),
        "track_id",
        ROW_NO,
        F.count_distinct("track_genre").alias("genre_count"),
        F.min("popularity").alias("min_popularity"),
        F.max("popularity").alias("max_popularity"),
    )
