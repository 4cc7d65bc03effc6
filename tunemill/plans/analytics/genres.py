"""Genre reports on the raw tracks. A track counts once in each genre it is listed under."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunemill.operators.duplicates import first_per_key
from tunemill.operators.frequencies import top_per_group
from tunemill.operators.gaps import filter_complete_rows, filter_finite_rows
from tunemill.operators.quantiles import exact_quantiles, sorted_counts
from tunemill.operators.texts import with_name_key
from tunemill.runtime import materialize
from tunemill.sources.datasets import ROW_NO

_AVERAGED_COLUMNS = ("popularity", "danceability", "energy", "valence")


def summarize_genres(tracks: DataFrame) -> DataFrame:
    """Compute summary statistics for each genre.

    Includes track count, explicit share, exact median duration, mean popularity and mean audio
    features.
    """
    valid_df = filter_finite_rows(tracks).selectExpr(
        "lower(track_id) AS track",
        "lower(track_genre) AS genre",
        ROW_NO,
        "explicit",
        "duration_ms",
        *_AVERAGED_COLUMNS,
    )
    deduped_df = materialize(
        first_per_key(valid_df, ["track", "genre"], [ROW_NO]).drop("track", ROW_NO)
    )
    durations_df = deduped_df.selectExpr(
        "genre", "double(duration_ms) AS value", "1 AS n"
    )
    medians_df = exact_quantiles(sorted_counts(durations_df, "genre"), [50])
    means_df = deduped_df.groupBy("genre").agg(
        F.count("*").alias("track_count"),
        F.avg(F.col("explicit").cast("int")).alias("explicit_share"),
        *(F.avg(name).alias(f"mean_{name}") for name in _AVERAGED_COLUMNS),
    )
    return means_df.join(medians_df, "genre").selectExpr(
        "genre",
        "track_count",
        "explicit_share",
        "value AS median_duration_ms",
        *(f"mean_{name}" for name in _AVERAGED_COLUMNS),
    )


def top_artists_by_genre(tracks: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` artists with the most distinct tracks in each genre."""
    complete_df = filter_complete_rows(
        tracks.select("track_id", "track_genre", "artists")
    )
    counts_df = (
        with_name_key(complete_df, "artists", "artist_key")
        .groupBy(F.lower("track_genre").alias("genre"), "artist_key")
        .agg(F.count_distinct(F.lower("track_id")).alias("track_count"))
    )
    return top_per_group(
        counts_df, k, group="genre", item="artist_key", count="track_count"
    )
