"""Compare the popularity of tracks listed multiple times with that of tracks listed once."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunemill.operators.distributions import Series
from tunemill.operators.reshape import sum_counts_by_key

ALL = "all"
REPEATED = "repeated"
UNIQUE = "unique"


def popularity_cohorts(
    listings: DataFrame, cohorts: Sequence[str], prefix: str = ""
) -> Series:
    """Build one popularity series per requested cohort. Every listing must have a track id.

    Counts for the repeated cohort are the overall counts minus the unique counts, which avoids
    joining the listings to their per-track counts.
    """
    per_track = listings.groupBy("track_id").agg(
        F.count("*").alias("listings"), F.max("popularity").alias("popularity")
    )
    counts = sum_counts_by_key(
        [
            listings.select("popularity", F.lit(1).alias(ALL)),
            per_track.filter("listings = 1").select(
                "popularity", F.lit(1).alias(UNIQUE)
            ),
        ],
        ["popularity"],
    ).withColumn(REPEATED, F.col(ALL) - F.col(UNIQUE))
    value_counts = (
        counts.unpivot("popularity", list(cohorts), "cohort", "n")
        .filter("n > 0 AND popularity IS NOT NULL")
        .select(
            F.concat(F.lit(prefix), "cohort").alias("series"),
            F.col("popularity").cast("double").alias("value"),
            "n",
        )
    )
    return Series(tuple(prefix + cohort for cohort in cohorts), value_counts)
