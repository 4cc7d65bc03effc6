"""Cleaning transformations for the three sources, and the jobs that write their results.

Step order matters. Deduplication runs before lowercasing, so rows that differ only in case are both
kept. Null markers are also detected before lowercasing, so an artist named ``Nan`` is not dropped.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunemill.functions.columns import columns_except, quoted, text_columns
from tunemill.functions.fingerprint import FINGERPRINT_COLUMNS
from tunemill.functions.numbers import bucketize, bucketize_sql
from tunemill.functions.times import parse_local_timestamp, parse_partial_date
from tunemill.operators.duplicates import (
    fingerprint_rows,
    drop_exact_duplicates,
    first_per_key,
)
from tunemill.operators.gaps import filter_complete_rows, normalize_nulls
from tunemill.operators.joins import gather_light_keys
from tunemill.operators.key_filter import KeyFilter
from tunemill.operators.reshape import union_all
from tunemill.operators.texts import lowercase_string_columns
from tunemill.runtime import materialize
from tunemill.sources.datasets import ARTIST_EXTRACTS, AWARDS, ROW_NO, TRACKS
from tunemill.sources.tables import Source, Target, open_source

# Popularity buckets. Upper bounds are inclusive, and the first bucket also includes 0.
POPULARITY_EDGES = (0, 20, 40, 60, 80, 100)
POPULARITY_LABELS = ("very low", "low", "medium", "high", "very high")

# SQL expressions for the columns derived from the output of ``aggregate_track_totals``.
GENRE_LIST = "array_join(sort_array(genres), ', ')"
MEAN_POPULARITY = "popularity_sum / listings"
POPULARITY_CATEGORY = bucketize_sql(
    MEAN_POPULARITY, POPULARITY_EDGES, POPULARITY_LABELS
)

_AWARD_COLUMNS = ("year", "title", "category", "nominee", "artist", "winner")


def popularity_band(mean_expr: str) -> Column:
    """Return the bucket label for a mean popularity SQL expression, or null outside 0 to 100."""
    return bucketize(mean_expr, POPULARITY_EDGES, POPULARITY_LABELS)


def popularity_sum() -> Column:
    """Sum popularity for computing means, as a double to avoid overflow on extreme values."""
    return F.sum(F.col("popularity").cast("double"))


def aggregate_track_totals(
    listings: DataFrame, order: Sequence[str] = (ROW_NO,)
) -> DataFrame:
    """Return each track's first listing with its ``genres``, popularity sum and listing count."""
    totals = first_per_key(
        listings,
        ["track_id"],
        order,
        track_genre=F.collect_set("track_genre"),
        popularity=popularity_sum(),
        listings=F.count("*"),
    )
    return totals.withColumnsRenamed(
        {"track_genre": "genres", "popularity": "popularity_sum"}
    )


def finalize_tracks(totals: DataFrame) -> DataFrame:
    """Convert aggregated totals to cleaned tracks, dropping those with no popularity bucket."""
    category = F.expr(POPULARITY_CATEGORY).alias("popularity_category")
    return _select_track_columns(totals, category).filter(
        "popularity_category IS NOT NULL"
    )


def clean_tracks(tracks: DataFrame, details: Sequence[str] | None = None) -> DataFrame:
    """Return one lowercased row per track, with combined genres and bucketed popularity.

    Incomplete rows and exact duplicates are excluded from the mean. All other columns come from
    the track's first row; pass the required ones as ``details`` to avoid shuffling the rest.
    """
    listings = filter_complete_rows(tracks)
    if details is None:
        # Shuffle full rows only once, for both deduplication and the per-track aggregation.
        subsets = gather_light_keys(listings, F.lower("track_id"), tracks)
    else:
        subsets = [
            fingerprint_rows(
                listings, ROW_NO, "track_id", "track_genre", "popularity", *details
            )
        ]
    return finalize_tracks(union_all(map(_deduplicated_totals, subsets)))


def clean_tracks_incremental(
    cleaned: DataFrame, tracks: DataFrame, new_rows: DataFrame
) -> DataFrame:
    """Update ``cleaned`` to match ``clean_tracks`` run on ``tracks`` followed by ``new_rows``.

    Tracks are cleaned independently, so those absent from ``new_rows`` keep their existing row.
    """
    track_key = F.lower("track_id")
    affected_keys = KeyFilter.of(new_rows, track_key)
    existing_rows, _ = affected_keys.split(tracks, track_key)
    _, unchanged = affected_keys.split(cleaned, F.col("track_id"))
    # Materialize the existing rows: cleaning reads them twice, and finding them takes a full scan.
    listings = union_all(
        df.withColumn(ROW_NO, F.struct(F.lit(batch_index).alias("turn"), ROW_NO))
        for batch_index, df in enumerate([materialize(existing_rows), new_rows])
    )
    return unchanged.unionByName(materialize(clean_tracks(listings)))


def track_popularity(tracks: DataFrame) -> DataFrame:
    """Aggregate like ``clean_tracks``, but preserve case, count duplicates and include the mean."""
    labels = [label.title() for label in POPULARITY_LABELS]
    return _select_track_columns(
        aggregate_track_totals(filter_complete_rows(tracks)),
        F.expr(MEAN_POPULARITY).alias("popularity_mean"),
        bucketize(MEAN_POPULARITY, POPULARITY_EDGES, labels).alias(
            "popularity_category"
        ),
    )


def clean_awards(awards: DataFrame) -> DataFrame:
    """Select six lowercased columns from nominations complete in all ten, keeping duplicates."""
    return lowercase_string_columns(
        filter_complete_rows(awards).select(*_AWARD_COLUMNS)
    )


def filter_named_artists(artists: DataFrame) -> DataFrame:
    """Normalize null markers and drop flattened artist rows that lack an id or a name."""
    return normalize_nulls(artists).dropna(subset=["artist_id", "name"])


def clean_artists(artists: DataFrame, order: Sequence[str] = (ROW_NO,)) -> DataFrame:
    """Return the first row with a name for each artist id, lowercased and with dates parsed."""
    deduplicated = first_per_key(
        filter_named_artists(artists), ["artist_id"], order
    ).drop(*order)
    parsed = deduplicated.withColumns(
        {
            "begin_date": parse_partial_date("begin_date"),
            "end_date": parse_partial_date("end_date"),
            "timestamp": parse_local_timestamp("timestamp"),
        }
    )
    return lowercase_string_columns(parsed).replace("n/a", None)


@dataclass(frozen=True)
class CleanedFolder:
    """A cleaned view of a data folder, for reports that read it once and persist nothing."""

    spark: SparkSession
    data_dir: str

    def tracks(self) -> DataFrame:
        """Return the id, genres, artists and popularity bucket of the cleaned tracks."""
        return clean_tracks(TRACKS.read(self.spark, self.data_dir), details=["artists"])

    def awards(self) -> DataFrame:
        """Return the cleaned nominations."""
        return clean_awards(AWARDS.read(self.spark, self.data_dir))

    def artists(self) -> DataFrame:
        """Return the cleaned artist extracts."""
        return clean_artists(ARTIST_EXTRACTS.read(self.spark, self.data_dir))


def store_clean_tracks(source: Source, output: Target) -> int:
    """Overwrite ``output`` with the cleaned tracks and return its row count."""
    return output.replace(clean_tracks(open_source("tracks", source, TRACKS.schema)))


def store_clean_awards(source: Source, output: Target) -> int:
    """Overwrite ``output`` with the cleaned nominations and return its row count."""
    return output.replace(clean_awards(open_source("awards", source, AWARDS.schema)))


def store_clean_artists(source: Source, output: Target) -> int:
    """Overwrite ``output`` with the cleaned artist rows and return its row count."""
    return output.replace(
        clean_artists(open_source("artists", source, ARTIST_EXTRACTS.schema))
    )


def _deduplicated_totals(listings: DataFrame) -> DataFrame:
    """Drop exact duplicates, lowercase string columns and aggregate the totals per track."""
    keyed = listings.withColumn("_track", F.lower("track_id"))
    deduplicated = drop_exact_duplicates(keyed, ROW_NO).drop(
        "track_id", *FINGERPRINT_COLUMNS
    )
    # Lowercasing the id again would stop Spark from reusing the existing partitioning on it.
    string_columns = text_columns(deduplicated.drop("_track"))
    lowercased = deduplicated.withColumns(
        {name: F.lower(quoted(name)) for name in string_columns}
    )
    return aggregate_track_totals(lowercased.withColumnRenamed("_track", "track_id"))


def _select_track_columns(totals: DataFrame, *popularity_columns: Column) -> DataFrame:
    genres = F.expr(GENRE_LIST).alias("track_genre")
    details = columns_except(
        totals, ROW_NO, "track_id", "genres", "popularity_sum", "listings"
    )
    return totals.select("track_id", genres, *details, *popularity_columns)
