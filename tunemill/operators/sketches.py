"""Single-pass approximate aggregations. Each task emits a fixed-size sketch for any input."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunemill.functions.columns import sql_text, text_columns
from tunemill.operators.distributions import melt_finite_values
from tunemill.operators.reshape import add_missing_keys, union_all
from tunemill.operators.texts import melt_non_missing

# A theta sketch keeps the 2^14 lowest hashes. It is exact up to that many distinct values, has a
# standard error of 0.8% above that, and is unaffected by row order or duplicates.
_THETA_BITS = 14


def approx_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    percentiles: Sequence[int],
    rank_error: float = 0.0002,
) -> DataFrame:
    """Estimate each column's percentiles, accurate to within ``rank_error * n`` ranks."""
    fractions = [pct / 100 for pct in percentiles]
    estimates = F.percentile_approx("value", fractions, math.ceil(1 / rank_error))
    quantiles_df = (
        melt_finite_values(df, columns)
        .groupBy("column_name")
        .agg(F.count("*").alias("n"), estimates.alias("estimate"))
        .withColumn("pct", F.lit(list(percentiles)))
    )
    exploded_df = quantiles_df.select(
        "column_name", "n", F.inline(F.arrays_zip("pct", "estimate"))
    )
    return exploded_df.select("column_name", "pct", "n", "estimate")


def approx_distinct(df: DataFrame) -> DataFrame:
    """Return the exact non-missing count ``n`` and a ``distinct_estimate`` per string column."""
    columns = text_columns(df)
    estimate = F.theta_sketch_estimate(F.theta_sketch_agg("value", _THETA_BITS))
    counts_df = (
        melt_non_missing(df, columns)
        .groupBy("column_name")
        .agg(F.count("*").alias("n"), estimate.alias("distinct_estimate"))
    )
    return add_missing_keys(
        counts_df, "column_name", columns, zero=["n", "distinct_estimate"]
    )


def approx_frequent(
    df: DataFrame, columns: Sequence[str], min_share: float
) -> DataFrame:
    """Find the frequent values in each column using a top-k sketch.

    Returns every value with a share of at least ``min_share`` and none below half of that. The
    sketch tracks enough values to keep the error in ``count_estimate`` under ``min_share / 8`` of
    the total, so a threshold midway between the two bounds separates them.
    """
    k = math.ceil(2 / min_share)
    max_items_tracked = math.ceil(24 / min_share)
    top_k_df = (
        melt_non_missing(df, columns)
        .groupBy("column_name")
        .agg(
            F.count("*").alias("total"),
            F.expr(f"approx_top_k(value, {k}, {max_items_tracked}) AS top"),
        )
    )
    return (
        top_k_df.select(
            "column_name", "total", F.inline("top").alias("value", "count_estimate")
        )
        .filter(F.col("count_estimate") >= F.col("total") * (0.75 * min_share))
        .select("column_name", "value", "total", "count_estimate")
    )


def approx_overlap(base_df: DataFrame, other_dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Estimate how many distinct values ``base_df`` shares with each of ``other_dfs``.

    All inputs must have a single column. Returns one row per ``source``, with ``base_size``,
    ``source_size`` and ``shared_size``.
    """
    dfs = [base_df, *other_dfs.values()]
    union_df = union_all(df.toDF(f"set_{index}") for index, df in enumerate(dfs))
    sketches_df = union_df.agg(
        *(
            F.theta_sketch_agg(name, _THETA_BITS).alias(name)
            for name in union_df.columns
        )
    )
    structs_sql = ", ".join(
        f"""struct({sql_text(name)} AS source,
                   theta_sketch_estimate(set_0) AS base_size,
                   theta_sketch_estimate(set_{index}) AS source_size,
                   theta_sketch_estimate(theta_intersection(set_0, set_{index})) AS shared_size)"""
        for index, name in enumerate(other_dfs, start=1)
    )
    overlap_df = sketches_df.selectExpr(f"inline(array({structs_sql}))")
    return overlap_df.withColumn(
        "shared_size", F.least("shared_size", "base_size", "source_size")
    )
