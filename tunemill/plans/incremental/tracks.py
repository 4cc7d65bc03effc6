"""Incrementally merge deliveries into the cleaned tracks, matching the result of a full refresh."""

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunemill.functions.fingerprint import FINGERPRINT_COLUMNS, fingerprint
from tunemill.operators.duplicates import drop_exact_duplicates
from tunemill.operators.gaps import filter_complete_rows
from tunemill.operators.joins import prefilter_by_keys
from tunemill.operators.texts import lowercase_string_columns
from tunemill.plans.etl.clean import (
    GENRE_LIST,
    POPULARITY_CATEGORY,
    aggregate_track_totals,
)
from tunemill.plans.etl.enrich import CLEAN_TRACKS
from tunemill.plans.etl.extract import extract_tracks
from tunemill.sources.datasets import CSV_RECORDS, ROW_NO, TRACK_FIELDS, TRACKS
from tunemill.sources.stored import MergeOnReadTable, MergeRule, StoredTable
from tunemill.sources.tables import Source, conform_to_schema, open_source

_ORDER = ("batch_no", ROW_NO)
_DERIVED_COLUMNS = {
    "track_genre": GENRE_LIST,
    "popularity_category": POPULARITY_CATEGORY,
}
_RUNNING_TOTALS_RULE = MergeRule(
    keys=["track_id"],
    order=_ORDER,
    first_wins=True,
    totals={
        "genres": "array_distinct(flatten(collect_set(genres)))",
        "popularity_sum": "sum(popularity_sum)",
        "listings": "sum(listings)",
    },
    shown_if=f"{POPULARITY_CATEGORY} IS NOT NULL",
    shown_as=[
        f"{_DERIVED_COLUMNS.get(name, name)} AS {name}" for name in CLEAN_TRACKS.names
    ],
)


class TrackStore:
    """The cleaned tracks, stored in two tables under ``folder``.

    ``listings`` stores each distinct complete row once, to deduplicate across deliveries.
    ``tracks`` is derived from it and stores running totals for every track, including those
    currently outside all popularity buckets. Reading it returns the cleaned tracks.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder
        self._listings = StoredTable(spark, f"{folder}/listings")
        self._tracks = MergeOnReadTable(spark, f"{folder}/tracks", _RUNNING_TOTALS_RULE)

    def read(self) -> DataFrame:
        """Return the cleaned tracks as of the last completed merge."""
        return self._tracks.read()

    def merge(self, batch_name: str, df: DataFrame) -> None:
        """Merge listings, ordered after all earlier batches. The first batch creates the table.

        An already merged ``batch_name`` is skipped. The same rows under a new name are read, but
        also leave the result unchanged.
        """
        merged_batches = self._listings.note("batches", [])
        if batch_name not in merged_batches:
            new_rows = self._unseen(df).withColumn(
                "batch_no", F.lit(len(merged_batches))
            )
            self._listings.append(new_rows, batches=[*merged_batches, batch_name])
        self._update_totals()

    def merge_delivery(self, name: str, records: Source, batches: int = 2) -> None:
        """Validate a delivery of CSV records and merge it in batches of ascending ``line_id``.

        A delivery is identified by its name and content checksum. A rerun resumes after the last
        merged batch, while different records under an existing name are merged as a new delivery.
        """
        checksum = _checksum(open_source("track records", records, CSV_RECORDS))
        staging = StoredTable(
            self._spark, f"{self._folder}/deliveries/{name}/rows-{checksum}"
        )
        if not staging.exists():
            extract_tracks(records, staging, self.bad_records(name))
        delivery_df = staging.read().withColumnRenamed("line_id", ROW_NO)
        min_line, max_line = delivery_df.agg(F.min(ROW_NO), F.max(ROW_NO)).first()
        if min_line is None:
            return
        bounds = {
            min_line + (max_line + 1 - min_line) * i // batches
            for i in range(batches + 1)
        }
        for start, end in pairwise(sorted(bounds)):
            in_batch = F.col(ROW_NO).between(start, end - 1)
            self.merge(
                f"{name} {checksum}, lines {start} to {end - 1}",
                delivery_df.filter(in_batch),
            )

    def bad_records(self, name: str) -> StoredTable:
        """Return the table of records rejected from the latest delivery with this name."""
        return StoredTable(self._spark, f"{self._folder}/deliveries/{name}/bad_records")

    def _unseen(self, df: DataFrame) -> DataFrame:
        complete = filter_complete_rows(conform_to_schema(df, TRACKS.schema))
        hash_columns = fingerprint(TRACK_FIELDS.names)
        deduplicated = drop_exact_duplicates(complete, ROW_NO).select(
            *hash_columns, "*"
        )
        if not self._listings.exists():
            return deduplicated
        existing = prefilter_by_keys(
            self._listings.read(), complete.select(hash_columns), FINGERPRINT_COLUMNS
        )
        return deduplicated.join(existing, list(FINGERPRINT_COLUMNS), "left_anti")

    def _update_totals(self) -> None:
        """Add pending batches to the totals, including any left by an interrupted run."""
        stored_count = len(self._listings.live_folders())
        processed_count = self._tracks.note("batches_counted", 0)
        if processed_count < stored_count:
            listings = lowercase_string_columns(
                self._listings.read_writes(skip=processed_count).drop(
                    *FINGERPRINT_COLUMNS
                )
            )
            self._tracks.merge(
                aggregate_track_totals(listings, _ORDER), batches_counted=stored_count
            )


def _checksum(records: DataFrame) -> str:
    """Return an order-independent checksum that identifies a delivery by its rows."""
    hash_sum = F.sum(F.xxhash64(*records.columns).cast("decimal(19)"))
    return f"{int(records.agg(hash_sum).first()[0] or 0) % 2**64:016x}"
