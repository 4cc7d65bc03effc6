"""Exact quantiles for groups of any size.

Spark's ``percentile`` buffers all distinct values of a group in one task's memory. This module
instead counts each distinct value, computes cumulative counts in sorted order across tasks, and
keeps only the two values around each requested rank.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunemill.operators.ordered import OrderedGroups


def sorted_counts(df: DataFrame, group_col: str) -> OrderedGroups:
    """Sum the counts ``n`` by ``group_col`` and ``value`` and sort them. Values must be finite."""
    counts_df = df.groupBy(group_col, "value").agg(F.sum("n").alias("n"))
    return OrderedGroups.of(counts_df, [group_col], ["value"])


def exact_quantiles(counts: OrderedGroups, percentiles: Sequence[int]) -> DataFrame:
    """Return the ``value`` at each integer percentile ``pct`` per group of ``sorted_counts``.

    The percentile is at 0-based position ``pct * (n - 1) / 100`` in the group's n sorted values,
    linearly interpolated between the two adjacent values.
    """
    if not percentiles or not set(percentiles) <= set(range(101)):
        raise ValueError("Percentages must be whole numbers from 0 to 100.")
    ranked_df = counts.running_total(
        F.col("n"), F.size(_percents_in_rank_range(percentiles, "through")) > 0
    )
    bounds_df = (
        ranked_df.withColumn(
            "pct", F.explode(_percents_in_rank_range(percentiles, "(before + n)"))
        )
        .groupBy(*counts.keys, "pct", "total")
        .agg(F.min("value").alias("below"), F.max("value").alias("above"))
        .withColumn("fraction", F.expr("(pct * (total - 1)) % 100 / 100"))
    )
    value_sql = "IF(fraction = 0, below, least(above, below + fraction * (above - below))) AS value"
    return bounds_df.selectExpr(*counts.keys, "pct", value_sql)


def _percents_in_rank_range(percentiles: Sequence[int], end_rank: str) -> Column:
    """Return the ``percentiles`` with an interpolation bound in ranks ``[before, end_rank)``."""
    rank_span = "greatest(total - 1, 1)"
    min_pct = f"(100 * greatest(before - 1, 0) + {rank_span} - 1) div {rank_span}"
    max_pct = f"IF({end_rank} = total, 100, (100 * {end_rank} - 1) div {rank_span})"
    requested_pcts = ", ".join(str(int(pct)) for pct in percentiles)
    matching_pcts = f"array_intersect(sequence(int({min_pct}), int({max_pct})), array({requested_pcts}))"
    return F.expr(f"IF({min_pct} <= {max_pct}, {matching_pcts}, NULL)")
