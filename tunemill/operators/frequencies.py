"""Value frequencies. Missing values are ignored and ties are broken in ascending string order."""

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunemill.functions.columns import text_columns
from tunemill.functions.numbers import percentage
from tunemill.operators.gaps import normalize_nulls
from tunemill.operators.reshape import add_missing_keys, melt
from tunemill.operators.texts import melt_non_missing


def count_by(df: DataFrame, *keys: str, weight: str | None = None) -> DataFrame:
    """Return the row count ``n`` for each combination of ``keys``.

    For pre-aggregated input, ``weight`` names a column of counts to sum instead.
    """
    return df.groupBy(*keys).agg((F.sum(weight) if weight else F.count("*")).alias("n"))


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the count ``n`` for each ``column_name`` and ``value``, cast to string."""
    return count_by(melt_non_missing(df, columns), "column_name", "value")


def top_per_group(
    counts_df: DataFrame,
    k: int,
    group: str = "column_name",
    item: str = "value",
    count: str = "n",
) -> DataFrame:
    """Return the ``k`` most frequent items per group, with their 1-based rank in ``place``.

    Spark also applies the row number limit before the shuffle, so each task sends at most ``k``
    rows per group.
    """
    rank_window = Window.partitionBy(group).orderBy(F.desc(count), item)
    ranked_df = counts_df.withColumn("place", F.row_number().over(rank_window))
    return ranked_df.filter(F.col("place") <= k).select(group, "place", item, count)


def most_frequent(df: DataFrame, column: str) -> Any:
    """Return the column's most frequent non-null value, or None if there is none."""
    counts_df = count_by(df.filter(F.isnotnull(column)), column)
    top_row = counts_df.orderBy(F.desc("n"), column).first()
    return top_row[column] if top_row else None


def value_shares(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``value_counts`` with each value's ``percentage`` of its column, to one decimal."""
    counts_df = value_counts(df, columns)
    totals_df = counts_df.groupBy("column_name").agg(F.sum("n").alias("total"))
    joined_df = counts_df.join(F.broadcast(totals_df), "column_name")
    return joined_df.select(
        "column_name", "value", "n", percentage("n", "total").alias("percentage")
    )


def describe_counts(counts_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Summarise ``value_counts`` per column: total count, distinct count, mode and mode count."""
    summary_df = counts_df.groupBy("column_name").agg(
        F.sum("n").alias("n"),
        F.count("*").alias("distinct_count"),
        F.min_by("value", F.struct(-F.col("n"), "value")).alias("top_value"),
        F.max("n").alias("top_count"),
    )
    return add_missing_keys(
        summary_df, "column_name", columns, zero=["n", "distinct_count"]
    )


def describe_text(df: DataFrame) -> DataFrame:
    """Return the ``describe_counts`` summary for every string column."""
    columns = text_columns(df)
    return describe_counts(value_counts(df, columns), columns)


def distinct_values(df: DataFrame, columns: Sequence[str], order: str) -> DataFrame:
    """Return each column's distinct values, including null.

    ``first_<order>`` identifies the first occurrence of each value.
    """
    melted_df = melt(normalize_nulls(df.select(order, *columns)), columns, keep=[order])
    distinct_df = melted_df.groupBy("column_name", "value").agg(
        F.min(order).alias(f"first_{order}")
    )
    return distinct_df.select("column_name", f"first_{order}", "value")
