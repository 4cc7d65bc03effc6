"""Audits of the join on artist name: coverage, unmatched keys and fan-out."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunemill.functions.missing import nullify_markers
from tunemill.functions.text import name_key
from tunemill.operators.near_match import one_edit_join
from tunemill.operators.reshape import create_local_df, sum_counts_by_key
from tunemill.operators.sketches import approx_overlap
from tunemill.operators.texts import with_name_key
from tunemill.plans.etl.enrich import Forecast, match_counts
from tunemill.runtime import materialize
from tunemill.sources.datasets import ROW_NO


def compute_join_fanout(
    tracks: DataFrame, awards: DataFrame, artists: DataFrame
) -> DataFrame:
    """Compute how many enriched rows each artist in the cleaned tables will produce."""
    count_cols = (
        "track_count",
        "by_artist",
        "by_nominee",
        "record_count",
        "output_rows",
    )
    match_counts_df = match_counts(tracks, awards, artists).filter("track_count > 0")
    return match_counts_df.selectExpr("artists AS artist_key", *count_cols)


def profile_enriched_nulls(
    tracks: DataFrame, awards: DataFrame, artists: DataFrame
) -> DataFrame:
    """Count nulls in each column added by joining the cleaned tables, and flag pruned columns."""
    forecast = Forecast.of(match_counts(tracks, awards, artists))
    sparse_cols = forecast.sparse_columns()
    rows = [
        (name, forecast.row_count, n, name in sparse_cols)
        for name, n in forecast.nulls.items()
    ]
    schema = "column_name STRING, row_count BIGINT, null_count BIGINT, pruned BOOLEAN"
    return create_local_df(tracks.sparkSession, rows, schema)


def compute_source_coverage(
    tracks: DataFrame, awards: DataFrame, extracts: DataFrame
) -> DataFrame:
    """Count names and track rows by the combination of raw sources each name appears in."""
    counts_df = _rows_per_name(
        track_rows=(tracks, "artists"),
        artist_rows=(awards, "artist"),
        nominee_rows=(awards, "nominee"),
        record_rows=(extracts, "name"),
    )
    return counts_df.groupBy(
        F.expr("track_rows > 0 AS in_tracks"),
        F.expr("artist_rows > 0 AS as_artist"),
        F.expr("nominee_rows > 0 AS as_nominee"),
        F.expr("record_rows > 0 AS in_records"),
    ).agg(F.count("*").alias("name_count"), F.sum("track_rows").alias("track_rows"))


def estimate_overlap(
    tracks: DataFrame, awards: DataFrame, extracts: DataFrame
) -> DataFrame:
    """Estimate how many track artists appear in each of the other sources.

    This is a cheap check to run before ``compute_source_coverage``.
    """
    other_dfs = {
        "award_artist": awards.select(name_key("artist")),
        "award_nominee": awards.select(name_key("nominee")),
        "artist_name": extracts.select(name_key("name")),
    }
    overlap_df = approx_overlap(tracks.select(name_key("artists")), other_dfs)
    return overlap_df.toDF("source", "track_names", "source_names", "shared_names")


def find_near_matches(tracks: DataFrame, awards: DataFrame) -> DataFrame:
    """Pair each award artist that has no tracks with every track artist at edit distance 1."""
    counts_df = materialize(
        _rows_per_name(track_rows=(tracks, "artists"), award_rows=(awards, "artist"))
    )
    unmatched_df = counts_df.filter("track_rows = 0").selectExpr(
        "name_key AS award_key", "award_rows"
    )
    track_artists_df = counts_df.filter("track_rows > 0").selectExpr(
        "name_key AS track_key", "track_rows"
    )
    pairs_df = one_edit_join(unmatched_df, "award_key", track_artists_df, "track_key")
    return pairs_df.select("award_key", "track_key", "award_rows", "track_rows")


def find_ambiguous_names(extracts: DataFrame, tracks: DataFrame) -> DataFrame:
    """Find names shared by multiple artist IDs and count the track rows each one affects."""
    normalized_df = extracts.withColumn(
        "artist_id", F.lower(nullify_markers("artist_id"))
    )
    ambiguous_df = (
        with_name_key(normalized_df.dropna(subset="artist_id"), "name")
        .groupBy("name_key", "artist_id")
        .agg(F.min(ROW_NO).alias(ROW_NO))
        .groupBy("name_key")
        .agg(
            F.count("*").alias("id_count"),
            F.min_by("artist_id", ROW_NO).alias("first_id"),
        )
        .filter("id_count > 1")
    )
    track_counts_df = _rows_per_name(track_rows=(tracks, "artists"))
    return ambiguous_df.join(track_counts_df, "name_key", "left").fillna(
        0, ["track_rows"]
    )


def _rows_per_name(**sources: tuple[DataFrame, str]) -> DataFrame:
    """Count rows per ``name_key``, with one count column for each (DataFrame, column) pair."""
    dfs = (
        with_name_key(df, column).select("name_key", F.lit(1).alias(count_col))
        for count_col, (df, column) in sources.items()
    )
    return sum_counts_by_key(dfs, ["name_key"])
