"""Run the incremental jobs on a data folder and read back their output.

Pass a ``folder`` to persist the table; later calls then merge into it instead of rebuilding it.
"""

from pyspark.sql import DataFrame, SparkSession

from tunemill.plans.incremental.artists import ArtistStore, build_change_history
from tunemill.plans.incremental.tracks import TrackStore
from tunemill.runtime import scratch_folder
from tunemill.sources.datasets import ARTIST_DETAILS, ARTIST_EXTRACTS, TRACK_CSV, TRACKS
from tunemill.sources.stored import create_scratch_table


def upsert_artists(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Upsert new lookups into the artist table seeded from the extracts, and return the table.

    There is one row per lowercased id; ``outcome`` shows whether it was kept, updated or inserted.
    """
    store = ArtistStore(spark, folder or scratch_folder(spark, "artist-store"))
    if not store.exists():
        store.start(ARTIST_EXTRACTS.read(spark, data_dir))
    store.upsert(ARTIST_DETAILS.read(spark, data_dir))
    return store.read()


def merge_track_deliveries(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    delivery: str | None = None
) -> DataFrame:
    """Incrementally merge the CSV deliveries and return the cleaned tracks.

    The result matches cleaning the base listings and the delivered rows together. The base listings
    only seed the table. A later call with the same folder merges a new delivery, and resumes or
    skips a known one. ``delivery`` names the folder for its rejected records.
    """
    store = TrackStore(spark, folder or scratch_folder(spark, "track-store"))
    store.merge(TRACKS.name, TRACKS.read(spark, data_dir))
    store.merge_delivery(delivery or TRACK_CSV.name, TRACK_CSV.source(spark, data_dir))
    return store.read()


def artist_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each artist's registry history as versions with validity periods (SCD Type 2).

    A new version starts when name, type, country or end date differs from the previous response.
    """
    output = create_scratch_table(spark, "artist-history")
    output.replace(build_change_history(ARTIST_DETAILS.read(spark, data_dir)))
    return output.read()
