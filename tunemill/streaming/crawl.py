"""Streaming jobs that monitor the artist crawl."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunemill.functions.times import local_epoch_seconds
from tunemill.operators.joins import lookup
from tunemill.runtime import materialize
from tunemill.sources import replies
from tunemill.sources.stored import MergeOnReadTable, MergeRule
from tunemill.streaming.job import (
    StreamJob,
    UpsertSink,
    deduplicate_stream,
    is_new_batch,
)

_ARTIST_KEY = ("run_id", "artist_id")
_TIME_SLOT_KEY = (*_ARTIST_KEY, "slot")
_ENTRY_KEY = ("page_id", "entry_no")
_ENTRY_COLUMNS = (*_ENTRY_KEY, *_ARTIST_KEY, "listed_at")
_TIME_BOUNDS_MERGE_RULE = MergeRule(
    _TIME_SLOT_KEY,
    totals={"last_within": "max(last_within)", "first_after": "min(first_after)"},
)


class CrawlHealthJob(StreamJob):
    """Counts lookups by outcome per fetch-time window. Late-arriving rows update their window."""

    def __init__(
        self, lookups: DataFrame, folder: str | None, window: str = "5 minutes"
    ) -> None:
        outcomes = replies.parse_lookups(lookups).select(
            "lookup_id", "fetched_at", "outcome"
        )
        window_counts = (
            deduplicate_stream(outcomes, "lookup_id")
            .groupBy(F.window("fetched_at", window)["start"].alias("window_start"))
            .agg(F.count("*").alias("lookup_count"), *replies.build_outcome_counts())
        )
        super().__init__(window_counts, folder)
        self._windows = UpsertSink(self.spark, f"{self.folder}/windows", "window_start")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Upsert the window counts updated by this micro-batch."""
        self._windows.write(batch, batch_id)

    def result(self) -> DataFrame:
        """Return the lookup counts by outcome for each window."""
        return self._windows.read()


class OverdueLookupsJob(StreamJob):
    """Tracks listed artists with no successful lookup in the same run within the deadline.

    Timestamps are bucketed into slots of ``deadline_seconds``. An entry meets its deadline if the
    last lookup in its slot is at or after its listing time, or the first lookup in the next slot
    is within the deadline. Storing these two timestamps per artist and slot avoids a range join,
    which would pair every listing of an artist with every lookup. Each micro-batch re-evaluates
    only the entries for the artists it contains.
    """

    def __init__(
        self,
        pages: DataFrame,
        lookups: DataFrame,
        folder: str | None,
        deadline_seconds: int = 3600,
    ) -> None:
        entries = replies.explode_page_entries(replies.parse_pages(pages))
        fetches = replies.get_successful_lookups(lookups).select(
            *_ARTIST_KEY, "fetched_at"
        )
        super().__init__(entries.unionByName(fetches, allowMissingColumns=True), folder)
        self._deadline_seconds = deadline_seconds
        self._fetches = MergeOnReadTable(
            self.spark, f"{self.folder}/fetches", _TIME_BOUNDS_MERGE_RULE
        )
        self._overdue = UpsertSink(
            self.spark, f"{self.folder}/entries", *_ARTIST_KEY, *_ENTRY_KEY
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Merge lookup times, insert overdue entries and delete any that now meet the deadline."""
        if is_new_batch(self._fetches, batch_id):
            fetches = batch.filter("fetched_at IS NOT NULL")
            fetch_times = fetches.withColumn(
                "slot", self._slot("fetched_at")
            ).selectExpr(
                *_ARTIST_KEY,
                """stack(2, slot, fetched_at, NULL, slot - 1, NULL, fetched_at)
                   AS (slot, last_within, first_after)""",
            )
            self._fetches.merge(
                _TIME_BOUNDS_MERGE_RULE.merged(fetch_times), batch_id=batch_id
            )

        artist_keys = materialize(batch.select(*_ARTIST_KEY).distinct())
        entries = batch.filter("page_id IS NOT NULL").selectExpr(
            *_ENTRY_COLUMNS, "false AS stored"
        )
        if self._overdue.exists():
            stored_entries = self._overdue.read_matching(artist_keys, _ARTIST_KEY)
            entries = entries.union(stored_entries.selectExpr(*_ENTRY_COLUMNS, "true"))
        entries = entries.groupBy(*_ENTRY_COLUMNS).agg(
            F.bool_or("stored").alias("stored")
        )

        time_bounds = self._fetches.read_matching(artist_keys, _ARTIST_KEY)
        deadline = f"listed_at + INTERVAL {self._deadline_seconds} SECONDS"
        meets_deadline = (
            f"(last_within >= listed_at OR first_after <= {deadline}) IS TRUE"
        )
        entries_with_slot = entries.withColumn("slot", self._slot("listed_at"))
        changes = lookup(
            entries_with_slot, time_bounds, _TIME_SLOT_KEY, _ENTRY_KEY
        ).filter(f"stored = ({meets_deadline})")
        self._overdue.write(
            changes.selectExpr(*_ENTRY_COLUMNS, "stored AS deleted"), batch_id
        )

    def result(self) -> DataFrame:
        """Return the entries that currently have no successful lookup within the deadline."""
        return self._overdue.read()

    def _slot(self, timestamp_column: str) -> Column:
        return F.floor(local_epoch_seconds(timestamp_column) / self._deadline_seconds)
