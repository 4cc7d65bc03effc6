"""Streaming jobs that maintain artist tables from stored lookups."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunemill.operators.duplicates import first_per_key
from tunemill.plans.etl.clean import filter_named_artists
from tunemill.sources import replies
from tunemill.streaming.job import AppendSink, StreamJob, UpsertSink, deduplicate_stream


class FlattenArtistsJob(StreamJob):
    """Appends one flattened row per distinct successful lookup and quarantines failed lookups."""

    def __init__(self, lookups_df: DataFrame, folder: str | None) -> None:
        is_successful = replies.is_successful()
        classified_df = replies.parse_lookups(lookups_df).select(
            "lookup_id",
            F.when(is_successful, F.struct(replies.build_flat_artist_columns())).alias(
                "flat"
            ),
            F.when(~is_successful, F.struct(*lookups_df.columns, "outcome")).alias(
                "failed"
            ),
        )
        super().__init__(deduplicate_stream(classified_df, "lookup_id"), folder)
        self._artists = AppendSink(self.spark, f"{self.folder}/artists")
        self.failed_lookups = AppendSink(self.spark, f"{self.folder}/failed_lookups")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append the batch's successful and failed lookups to separate tables."""
        self._artists.write(
            batch_df.filter("failed IS NULL").select("lookup_id", "flat.*"), batch_id
        )
        self.failed_lookups.write(
            batch_df.filter("failed IS NOT NULL").select("failed.*"), batch_id
        )

    def result(self) -> DataFrame:
        """Return one flattened artist row per successful lookup."""
        return self._artists.read()


class DeduplicateArtistsJob(StreamJob):
    """Keeps the earliest fetched record for each artist, even if it arrives out of order."""

    def __init__(self, lookups_df: DataFrame, folder: str | None) -> None:
        order_by = ("fetched_at", "lookup_id")
        flattened_df = replies.get_successful_lookups(lookups_df).select(
            *order_by, *replies.build_flat_artist_columns()
        )
        artists_df = filter_named_artists(flattened_df).select(
            "artist_id",
            "lookup_id",
            "fetched_at",
            *(F.lower(name).alias(name) for name in ("name", "type", "country")),
        )
        deduplicated_df = deduplicate_stream(artists_df, "lookup_id")
        earliest_df = first_per_key(
            deduplicated_df, ["artist_id"], order_by, reply_count=F.count("*")
        )
        super().__init__(earliest_df, folder)
        self._artists = UpsertSink(self.spark, f"{self.folder}/artists", "artist_id")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert the artists whose earliest record or response count has changed."""
        self._artists.write(batch_df, batch_id)

    def result(self) -> DataFrame:
        """Return each artist's earliest record and response count."""
        return self._artists.read()
