"""Detect and remove duplicate rows and duplicate keys.

``order`` names a unique column that defines the source order. It determines which row is first and
is excluded from row comparisons. Comparisons are null-safe.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunemill.functions.columns import columns_except, quoted, sql_text
from tunemill.functions.fingerprint import FINGERPRINT_COLUMNS, fingerprint
from tunemill.operators.joins import with_group_stats
from tunemill.operators.ordered import OrderedGroups


def fingerprint_rows(df: DataFrame, *keep_cols: str) -> DataFrame:
    """Replace all columns except ``keep_cols`` with their fingerprint.

    This preserves row equality and inequality while reducing shuffle size.
    """
    return df.select(*keep_cols, *fingerprint(columns_except(df, *keep_cols)))


def drop_exact_duplicates(df: DataFrame, order: str) -> DataFrame:
    """Deduplicate identical rows, keeping the first occurrence."""
    deduplicated_df = df.groupBy(*columns_except(df, order)).agg(
        F.min(order).alias(order)
    )
    return deduplicated_df.select(*df.columns)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the first row for each key, including any null values in that row.

    ``aggregates`` are computed over all rows of the key and added as columns, replacing any
    existing column with the same name.
    """
    return _deduplicate_by_key(df, keys, "min_by", order, aggregates)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the last row for each key. See ``first_per_key`` for details."""
    return _deduplicate_by_key(df, keys, "max_by", order, aggregates)


def _deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    agg_function: str,
    order: Sequence[str],
    aggregates: dict[str, Column],
) -> DataFrame:
    row_struct = F.struct(*columns_except(df, *keys, *aggregates))
    sort_key = F.col(order[0]) if len(order) == 1 else F.struct(*order)
    deduplicated_df = df.groupBy(*keys).agg(
        F.call_function(agg_function, row_struct, sort_key).alias("_row"),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    )
    new_cols = [name for name in aggregates if name not in df.columns]
    return deduplicated_df.select(*keys, "_row.*", *aggregates).select(
        *df.columns, *new_cols
    )


def count_duplicates(df: DataFrame) -> DataFrame:
    """Return a single-row summary of the table's dimensions and duplicate counts.

    ``duplicate_count`` excludes the first occurrence of each duplicated row, while
    ``copied_count`` includes it.
    """
    counts_df = (
        fingerprint_rows(df)
        .groupBy(*FINGERPRINT_COLUMNS)
        .agg(F.count("*").alias("_copies"))
    )
    return counts_df.selectExpr(
        "coalesce(sum(_copies), 0) AS row_count",
        f"{len(df.columns)} AS column_count",
        "count(*) AS distinct_count",
        "coalesce(sum(_copies - 1), 0) AS duplicate_count",
        "coalesce(sum(IF(_copies > 1, _copies, 0)), 0) AS copied_count",
    )


def find_duplicate_rows(df: DataFrame, order: str) -> DataFrame:
    """Return all duplicated rows with their group's ``copy_count`` and ``first_<order>``."""
    fingerprinted_df = df.select("*", *fingerprint(columns_except(df, order)))
    first_col = f"first_{order}"
    stats_df = with_group_stats(
        fingerprinted_df,
        FINGERPRINT_COLUMNS,
        [order],
        F.min(order).alias(first_col),
        min_size=2,
    )
    duplicates_df = stats_df.filter("group_size IS NOT NULL")
    return duplicates_df.select(
        *df.columns, F.col("group_size").alias("copy_count"), first_col
    )


def find_repeat_occurrences(df: DataFrame, key: str, order: str) -> DataFrame:
    """Return the rows after the first for each non-null key, numbered by ``occurrence`` from 2."""
    ordered_groups = OrderedGroups.of(
        df.select(key, order).filter(F.isnotnull(key)), [key], [order]
    )
    repeats_df = ordered_groups.running_total(F.lit(1)).filter("before > 0")
    numbered_df = df.join(
        repeats_df.selectExpr(order, "before + 1 AS occurrence"), order
    )
    return numbered_df.select(*df.columns, "occurrence")


def flag_repeated(df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Add a ``<key>_repeated`` duplicate flag for each key. The flag is null for null keys.

    A unique value identifies its row, so those rows can be joined back on ``order``. This avoids
    joining on the key, where the most frequent value would cause skew.
    """
    flagged_df = df
    for key in keys:
        counts_df = df.groupBy(key).agg(
            F.min(order).alias(order), F.count("*").alias("_rows")
        )
        unique_df = counts_df.filter("_rows = 1").select(order, "_rows")
        is_repeated = F.when(F.isnotnull(key), F.isnull("_rows"))
        flagged_df = flagged_df.join(unique_df, order, "left").withColumn(
            f"{key}_repeated", is_repeated
        )
        flagged_df = flagged_df.drop("_rows")
    return flagged_df


def find_conflicting_columns(
    df: DataFrame, key: str, order: str, *aggregates: Column
) -> DataFrame:
    """Return one row per duplicate key with its ``differing_columns``. Assumes no null values."""
    # Compare hashes to avoid shuffling long strings.
    conflict_exprs = [
        F.expr(
            f"IF(min(xxhash64({quoted(c)})) < max(xxhash64({quoted(c)})), {sql_text(c)}, NULL)"
        )
        for c in columns_except(df, key, order)
    ]
    grouped_df = df.groupBy(key).agg(
        F.count("*").alias("row_count"),
        *aggregates,
        F.concat_ws(",", *conflict_exprs).alias("differing_columns"),
    )
    return grouped_df.filter("row_count > 1")
