"""Principal component analysis, factor analysis and clustering of track audio features."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunemill.operators.clustering import assign_clusters
from tunemill.operators.duplicates import first_per_key
from tunemill.operators.factors import mixed_factors, principal_components
from tunemill.operators.gaps import filter_finite_rows
from tunemill.runtime import materialize
from tunemill.sources.datasets import AUDIO_FEATURES, ROW_NO


def distinct_tracks(tracks: DataFrame, *columns: str) -> DataFrame:
    """Select columns from each track's first valid listing, so duplicates do not bias a model."""
    listings = filter_finite_rows(tracks).select("track_id", ROW_NO, *columns)
    return first_per_key(listings, ["track_id"], [ROW_NO])


def audio_components(tracks: DataFrame) -> DataFrame:
    """Compute the principal components of the audio features."""
    return principal_components(
        distinct_tracks(tracks, *AUDIO_FEATURES), AUDIO_FEATURES
    )


def track_factors(tracks: DataFrame, num_components: int = 2) -> DataFrame:
    """Run a mixed-data factor analysis on the audio features, explicit flag and genre."""
    numeric_columns = [*AUDIO_FEATURES, "explicit"]
    features = distinct_tracks(tracks, *numeric_columns, "track_genre").select(
        *numeric_columns, F.lower("track_genre").alias("track_genre")
    )
    return mixed_factors(
        materialize(features), numeric_columns, "track_genre", num_components
    )


def cluster_tracks(tracks: DataFrame, k: int = 8) -> DataFrame:
    """Assign each track to one of ``k`` clusters (``cluster_no``) by its audio features."""
    features = materialize(distinct_tracks(tracks, *AUDIO_FEATURES).drop(ROW_NO))
    return assign_clusters(features, AUDIO_FEATURES, k)
