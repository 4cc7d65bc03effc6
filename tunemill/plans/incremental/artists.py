"""Current state and change history of artist records across crawls."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunemill.operators.duplicates import first_per_key
from tunemill.operators.gaps import normalize_nulls
from tunemill.operators.ordered import OrderedGroups
from tunemill.plans.etl.clean import filter_named_artists
from tunemill.sources.datasets import ARTIST_FIELDS, ROW_NO
from tunemill.sources.replies import build_flat_artist_columns, get_successful_lookups
from tunemill.sources.stored import MergeOnReadTable, MergeRule

_RECORD_COLUMNS = [name for name in ARTIST_FIELDS.names if name != "timestamp"]
_RESPONSE_ORDER = ("fetched_at", "lookup_id")
_TRACKED_COLUMNS = ("name", "type", "country", "end_date")

_OUTCOME = "IF(lookup_id IS NULL, 'kept', IF(from_start, 'updated', 'inserted'))"
_LATEST_RECORD_RULE = MergeRule(
    keys=["artist_id"],
    order=_RESPONSE_ORDER,
    totals={"from_start": "bool_or(from_start)"},
    shown_as=[*_RECORD_COLUMNS, f"{_OUTCOME} AS outcome"],
)


class ArtistStore:
    """The stored artist table, with one row per lowercased id.

    Each row records its source response, so upserts are idempotent and updates older than the
    stored row have no effect.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._table = MergeOnReadTable(spark, folder, _LATEST_RECORD_RULE)

    def exists(self) -> bool:
        """Return whether the table has been initialized."""
        return self._table.exists()

    def start(self, extracts: DataFrame) -> None:
        """Overwrite the table with the first row that has a name for each id in ``extracts``."""
        artists = first_per_key(
            _normalize_artist_ids(extracts), ["artist_id"], [ROW_NO]
        )
        lineage = [
            "CAST(NULL AS TIMESTAMP_NTZ) AS fetched_at",
            "CAST(NULL AS BIGINT) AS lookup_id",
        ]
        self._table.replace(
            artists.selectExpr(*_RECORD_COLUMNS, *lineage, "true AS from_start")
        )

    def upsert(self, lookups: DataFrame) -> None:
        """Upsert each artist's latest successful lookup, replacing any existing row in full."""
        updates = _normalize_artist_ids(
            get_successful_lookups(lookups).select(
                *build_flat_artist_columns(), *_RESPONSE_ORDER
            )
        )
        updates = updates.selectExpr(
            *_RECORD_COLUMNS, *_RESPONSE_ORDER, "false AS from_start"
        )
        self._table.merge(_LATEST_RECORD_RULE.merged(updates))

    def read(self) -> DataFrame:
        """Return records and their ``outcome`` since initial load: kept, updated or inserted."""
        return self._table.read()


def build_change_history(lookups: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each artist's name, type, country and end date.

    A version is valid from its first response until the first response of the next version.
    Reverting to earlier values also starts a new version.
    """
    responses = get_successful_lookups(lookups).select(
        F.col("artist_id").alias("asked_for"),
        *_RESPONSE_ORDER,
        *build_flat_artist_columns(),
    )
    states = (
        normalize_nulls(responses, _TRACKED_COLUMNS)
        .select(
            "asked_for", *_RESPONSE_ORDER, F.struct(*_TRACKED_COLUMNS).alias("state")
        )
        .distinct()
    )
    ordered = OrderedGroups.of(states, ["asked_for"], _RESPONSE_ORDER)
    with_next_state = ordered.with_next("next", F.struct("state", "fetched_at"))
    is_version_end = F.expr("next IS NOT NULL AND next.state != state")
    versions = (
        with_next_state.running_total(is_version_end.cast("int"))
        .groupBy("asked_for", "before", "state")
        .agg(
            F.min("fetched_at").alias("valid_from"),
            F.max(F.when(is_version_end, F.col("next.fetched_at"))).alias("valid_to"),
            F.count("*").alias("reply_count"),
        )
    )
    return versions.selectExpr(
        "asked_for AS artist_id",
        "int(before + 1) AS version_no",
        "state.*",
        "valid_from",
        "valid_to",
        "reply_count",
    )


def _normalize_artist_ids(artists: DataFrame) -> DataFrame:
    return filter_named_artists(artists).withColumn("artist_id", F.lower("artist_id"))
