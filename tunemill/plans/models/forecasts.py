"""Predict popularity and award wins, with a holdout set for evaluation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunemill.functions.text import name_key
from tunemill.operators.joins import lookup
from tunemill.operators.regression import (
    add_group_effect,
    fit_linear_regression,
    fit_logistic_regression,
)
from tunemill.operators.texts import with_name_key
from tunemill.plans.etl.clean import POPULARITY_EDGES
from tunemill.plans.models.sound import distinct_tracks
from tunemill.runtime import materialize
from tunemill.sources.datasets import AUDIO_FEATURES, ROW_NO

_LOWEST = float(POPULARITY_EDGES[0])
_HIGHEST = float(POPULARITY_EDGES[-1])
_POPULARITY_MIDPOINT = (_LOWEST + _HIGHEST) / 2


def forecast_popularity(tracks: DataFrame, hold_out_every: int = 5) -> DataFrame:
    """Predict popularity from audio features, genre and artist for tracks with valid popularity.

    A linear regression on the audio features is adjusted for genre effects, then artist effects.
    Tracks whose row number is divisible by ``hold_out_every`` are scored but not used for training.
    """
    is_holdout = F.col(ROW_NO) % hold_out_every == 0
    examples = materialize(
        distinct_tracks(tracks, "popularity", "track_genre", "artists", *AUDIO_FEATURES)
        .filter(F.col("popularity").between(_LOWEST, _HIGHEST))
        .withColumns(
            {
                "held_out": is_holdout,
                "label": F.when(~is_holdout, F.col("popularity")),
                "track_genre": F.lower("track_genre"),
                "artists": name_key("artists"),
            }
        )
    )
    features = [F.col(name) for name in AUDIO_FEATURES]
    scored = examples.withColumn(
        "predicted",
        fit_linear_regression(examples, "label", features, _POPULARITY_MIDPOINT),
    )
    for group_column in ("track_genre", "artists"):
        scored = add_group_effect(
            scored, "label", "predicted", group_column, ["track_id"]
        )
    return scored.select(
        "track_id", "held_out", "popularity", _clamp_popularity("predicted")
    )


def forecast_winners(
    awards: DataFrame, tracks: DataFrame, hold_out_from: int = 2020
) -> DataFrame:
    """Predict the probability that each nominated artist wins at least one award in each year.

    The logistic regression uses the artist's nomination count that year, whether they have tracks
    in the catalogue, and the mean popularity of those tracks. Years from ``hold_out_from`` onward
    are excluded from training.
    """
    is_holdout = F.col("year") >= hold_out_from
    nominees = materialize(
        with_name_key(awards.dropna(subset=["year", "winner"]), "artist", "artist_key")
        .groupBy("artist_key", "year")
        .agg(
            F.bool_or("winner").alias("won"),
            F.count_distinct(F.struct("category", "nominee")).alias("nominations"),
        )
        .withColumns(
            {"held_out": is_holdout, "label": F.when(~is_holdout, F.col("won"))}
        )
    )
    artist_popularity = (
        with_name_key(tracks, "artists", "artist_key")
        .groupBy("artist_key")
        .agg(F.avg("popularity").alias("popularity"))
    )
    examples = materialize(
        lookup(nominees, artist_popularity, ["artist_key"], ["year"])
        .withColumn("has_tracks", F.isnotnull("popularity"))
        .fillna(_POPULARITY_MIDPOINT, ["popularity"])
    )
    features = [
        _clamp_popularity("popularity"),
        F.col("has_tracks"),
        F.log("nominations"),
    ]
    probability = fit_logistic_regression(examples, "label", features).alias(
        "probability"
    )
    return examples.select("artist_key", "year", "won", "held_out", probability)


def _clamp_popularity(column: str) -> Column:
    return F.least(F.greatest(column, F.lit(_LOWEST)), F.lit(_HIGHEST)).alias(column)
