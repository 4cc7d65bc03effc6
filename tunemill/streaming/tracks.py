"""Streaming jobs that incrementally update tables from track listings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunemill.functions.text import strip
from tunemill.operators.duplicates import fingerprint_rows
from tunemill.operators.gaps import filter_complete_rows
from tunemill.operators.joins import LookupTable
from tunemill.operators.reshape import sum_counts_by_key
from tunemill.plans.analytics.awards import award_records
from tunemill.plans.etl.clean import clean_awards, popularity_band
from tunemill.sources.datasets import ROW_NO
from tunemill.sources.stored import StoredTable
from tunemill.streaming.job import (
    AppendSink,
    StreamJob,
    UpsertSink,
    deduplicate_stream,
    is_new_batch,
)

_POPULARITY_BAND_COLUMN = "popularity_category"


class PopularityBandsJob(StreamJob):
    """Maintains the track count for each popularity band.

    A new listing can move its track to another band. For each track in a micro-batch, the job
    decrements the previous band's count and increments the new one, avoiding a full recount.
    """

    def __init__(self, tracks: DataFrame, folder: str | None) -> None:
        listings = fingerprint_rows(
            filter_complete_rows(tracks).drop(ROW_NO), "track_id", "popularity"
        )
        track_bands = (
            deduplicate_stream(listings, *listings.columns)
            .groupBy(F.lower("track_id").alias("track_id"))
            .agg(popularity_band("avg(popularity)").alias(_POPULARITY_BAND_COLUMN))
        )
        super().__init__(track_bands, folder)
        self._tracks = UpsertSink(self.spark, f"{self.folder}/tracks", "track_id")
        self._counts = StoredTable(self.spark, f"{self.folder}/counts")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Update the counts before upserting track bands, as the deltas need the previous bands."""
        if is_new_batch(self._counts, batch_id):
            partial_counts = [
                batch.selectExpr(_POPULARITY_BAND_COLUMN, "1 AS track_count")
            ]
            if self._counts.exists():
                previous_bands = self._tracks.read_matching(batch, ["track_id"])
                partial_counts += [
                    previous_bands.selectExpr(
                        _POPULARITY_BAND_COLUMN, "-1 AS track_count"
                    ),
                    self._counts.read(),
                ]
            counts = sum_counts_by_key(
                partial_counts, [_POPULARITY_BAND_COLUMN]
            ).filter(f"{_POPULARITY_BAND_COLUMN} IS NOT NULL AND track_count > 0")
            self._counts.replace(counts, batch_id=batch_id)
        self._tracks.write(batch, batch_id)

    def result(self) -> DataFrame:
        """Return the track count for each non-empty band."""
        return self._counts.read()


class AwardMatchesJob(StreamJob):
    """Appends each complete listing, enriched with its artist's award record as of job start."""

    def __init__(
        self, tracks: DataFrame, awards: DataFrame, folder: str | None
    ) -> None:
        listings = filter_complete_rows(tracks).select(
            ROW_NO,
            F.lower("track_id").alias("track_id"),
            strip(F.lower("artists")).alias("artist_key"),
        )
        super().__init__(listings, folder)
        artist_awards = award_records(clean_awards(awards)).drop("first_year")
        self._records = LookupTable.of(artist_awards, ["artist_key"])
        self._matches = AppendSink(self.spark, f"{self.folder}/matches")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Join the micro-batch to the award lookup table and append the enriched rows."""
        enriched_listings = self._records.narrowed_to(batch).attach_to(batch, [ROW_NO])
        self._matches.write(
            enriched_listings.fillna(0, ["nominations", "wins"]), batch_id
        )

    def result(self) -> DataFrame:
        """Return one enriched row per complete listing."""
        return self._matches.read()
