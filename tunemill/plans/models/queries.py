"""Fit the models on a data folder and return their results."""

from pyspark.sql import DataFrame, SparkSession

from tunemill.plans.models import forecasts, sound
from tunemill.sources.datasets import AWARDS, TRACKS


def audio_principal_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run PCA on the six audio features and return the loadings and explained variance."""
    return sound.audio_components(TRACKS.read(spark, data_dir))


def mixed_factor_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return contributions of audio features, explicit flag and genre to the top two factors."""
    return sound.track_factors(TRACKS.read(spark, data_dir))


def audio_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each track to one of eight k-means clusters of the standardised audio features."""
    return sound.cluster_tracks(TRACKS.read(spark, data_dir))


def predict_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual track popularity with the prediction from audio features, genre and artist.

    Tracks whose ``row_no`` is divisible by five are flagged ``held_out`` and excluded from training
    so that they can be used for evaluation.
    """
    return forecasts.forecast_popularity(TRACKS.read(spark, data_dir))


def predict_award_winners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted win probability and actual outcome per nominated artist and year.

    Years from 2020 onward are flagged ``held_out`` and reserved for evaluation.
    """
    return forecasts.forecast_winners(
        AWARDS.read(spark, data_dir), TRACKS.read(spark, data_dir)
    )
