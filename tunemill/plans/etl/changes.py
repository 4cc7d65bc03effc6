"""Row-level diff of the enriched table between two refreshes.

Most rows are unchanged, so the tables are first compared by row fingerprint. Only rows whose
fingerprint counts may differ are shuffled and compared in full.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunemill.functions.columns import columns_except, quoted
from tunemill.functions.fingerprint import FINGERPRINT_COLUMNS, fingerprint
from tunemill.operators.joins import gather_light_keys, key_bucket
from tunemill.operators.key_filter import KeyFilter
from tunemill.operators.reshape import sum_counts_by_key, union_all
from tunemill.runtime import materialize_with_count
from tunemill.sources.datasets import TEXT, schema_of
from tunemill.sources.tables import Source, Target, open_sources

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Changes:
    """Old and new row counts per changed track, and the columns present in only one table."""

    per_track: DataFrame
    dropped_columns: list[str]
    restored_columns: list[str]


def compare_refreshes(old: Source, new: Source, change_table: Target) -> Changes:
    """Overwrite ``change_table`` with the added and removed rows, and summarize them by track.

    Each distinct row is written once, with the columns of both tables, its ``change`` type and the
    number of ``times`` it was added or removed. A column missing from a table is treated as null.
    """
    key_schema = schema_of(track_id=TEXT)
    old_df, new_df = open_sources(
        {"old table": (old, key_schema), "new table": (new, key_schema)}
    )
    union_df = union_all(
        [old_df.selectExpr("*", "-1 AS _sign"), new_df.selectExpr("*", "1 AS _sign")]
    )
    signed_df = union_df.filter("track_id IS NOT NULL")
    columns = columns_except(signed_df, "_sign")

    hash_cols = fingerprint(columns)
    changed_filter, bucket_sizes_df = _count_rows(signed_df, hash_cols)
    candidates_df, _ = changed_filter.split(signed_df, hash_cols[0])
    # Rows for the same track are similar, so co-locating them improves compression.
    part_dfs = gather_light_keys(
        candidates_df, F.col("track_id"), signed_df, bucket_sizes_df
    )
    change_count = change_table.replace(
        union_all(_diff_row_counts(df, columns) for df in part_dfs)
        .selectExpr(
            "*", "IF(_net > 0, 'added', 'removed') AS change", "abs(_net) AS times"
        )
        .drop("_net")
    )

    dropped_cols = columns_except(old_df, *new_df.columns)
    restored_cols = columns_except(new_df, *old_df.columns)
    log.info(
        "Pruning newly drops %s and restores %s",
        dropped_cols or "nothing",
        restored_cols or "nothing",
    )
    return Changes(
        _summarize_by_track(old_df, change_table.read(), change_count),
        dropped_cols,
        restored_cols,
    )


def _count_rows(
    signed_df: DataFrame, hash_cols: Sequence[Column]
) -> tuple[KeyFilter, DataFrame]:
    """Compute a filter of fingerprints whose counts differ, and track bucket sizes, in one scan."""
    hash1, hash2 = FINGERPRINT_COLUMNS
    bucket = key_bucket(signed_df.sparkSession, F.col("track_id")).alias("bucket")
    # Each row contributes its sign to its fingerprint and 1 to its bucket. Bucket rows reuse the
    # fingerprint columns to keep the aggregate narrow, and are identified by a null second hash.
    stack_sql = f"stack(2, {hash1}, {hash2}, _sign, bucket, NULL, 1) AS ({hash1}, {hash2}, _sign)"
    stacked_df = signed_df.select("_sign", bucket, *hash_cols).selectExpr(stack_sql)
    totals_df, row_count = materialize_with_count(
        _diff_row_counts(stacked_df, FINGERPRINT_COLUMNS)
    )
    changed_filter = KeyFilter.of(
        totals_df.filter(F.isnotnull(hash2)), F.col(hash1), row_count
    )
    bucket_sizes_df = totals_df.filter(F.isnull(hash2)).selectExpr(
        f"{hash1} AS bucket", "array(_net) AS sizes"
    )
    return changed_filter, bucket_sizes_df


def _diff_row_counts(signed_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Group by ``columns`` and return the groups with a non-zero ``_net`` change in row count."""
    totals_df = signed_df.groupBy(*map(quoted, columns)).agg(
        F.sum("_sign").alias("_net")
    )
    return totals_df.filter("_net != 0")


def _summarize_by_track(
    old: DataFrame, changes_df: DataFrame, change_count: int
) -> DataFrame:
    """Summarize changes by track, deriving the new row counts without reading the new table."""
    track_id = F.col("track_id")
    candidates_df, _ = KeyFilter.of(changes_df, track_id, change_count).split(
        old, track_id
    )
    old_counts_df = candidates_df.selectExpr("track_id", "1 AS old_rows")
    deltas_df = changes_df.selectExpr(
        "track_id",
        "IF(change = 'added', times, 0) AS added_rows",
        "IF(change = 'removed', times, 0) AS removed_rows",
    )
    totals_df = sum_counts_by_key([old_counts_df, deltas_df], ["track_id"]).filter(
        "added_rows + removed_rows > 0"
    )
    return totals_df.selectExpr(
        "*", "old_rows + added_rows - removed_rows AS new_rows"
    ).selectExpr(
        "track_id",
        "IF(old_rows = 0, 'added', IF(new_rows = 0, 'removed', 'changed')) AS change",
        "old_rows",
        "new_rows",
        "added_rows",
        "removed_rows",
    )
