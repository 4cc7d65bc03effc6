"""Summary statistics, box plot statistics, histograms and kernel density estimates."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunemill.functions.missing import is_finite_sql
from tunemill.functions.numbers import floor_div
from tunemill.operators.quantiles import exact_quantiles, sorted_counts
from tunemill.operators.reshape import add_missing_keys, melt
from tunemill.runtime import materialize

IQR_MULTIPLIER = 1.5

# Values must exceed a fence by more than this, so floating-point error cannot create outliers.
FENCE_TOLERANCE = 1e-9
_IS_LOW_OUTLIER = f"lower_fence - value > {FENCE_TOLERANCE}"
_IS_HIGH_OUTLIER = f"value - upper_fence > {FENCE_TOLERANCE}"

_NEGLIGIBLE_HEIGHT = 1e-12


def melt_finite_values(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` into one row of ``column_name`` and ``value`` per finite number."""
    return melt(df, columns, keep, as_type="double").filter(is_finite_sql("value"))


@dataclass(frozen=True)
class Series:
    """Named numeric series in long format: ``series``, a finite ``value`` and its count ``n``.

    Statistics have one row per entry in ``names``, so they are small enough to broadcast.
    """

    names: tuple[str, ...]
    values: DataFrame

    @classmethod
    def of_columns(cls, df: DataFrame, columns: Sequence[str]) -> Self:
        """Create one series per column, named after that column."""
        melted = melt_finite_values(df, columns)
        return cls(
            tuple(columns),
            melted.selectExpr("column_name AS series", "value", "1L AS n"),
        )

    def __add__(self, other: Self) -> Self:
        return type(self)(
            self.names + other.names, self.values.unionByName(other.values)
        )

    def counted(self) -> Self:
        """Aggregate each series to one row per distinct value and materialize it for reuse."""
        counts = self.values.groupBy("series", "value").agg(F.sum("n").alias("n"))
        return type(self)(self.names, materialize(counts))


class Distribution:
    """Exact order statistics for a set of series. The source is scanned once, on construction."""

    def __init__(self, series: Series) -> None:
        self._counts = sorted_counts(series.values, "series")
        self.series = Series(series.names, self._counts.rows())

    def quantiles(self, percentiles: Sequence[int]) -> DataFrame:
        """Return the ``value`` of each non-empty series at each integer percentile ``pct``."""
        return exact_quantiles(self._counts, percentiles)

    def fences(self) -> DataFrame:
        """Return the quartiles and Tukey outlier fences of each non-empty series."""
        per_series = self.quantiles([25, 50, 75]).groupBy("series")
        quartiles = per_series.agg(
            F.expr("max(IF(pct = 25, value, NULL)) AS q1"),
            F.expr("max(IF(pct = 50, value, NULL)) AS median"),
            F.expr("max(IF(pct = 75, value, NULL)) AS q3"),
        )
        fence_offset = f"{IQR_MULTIPLIER}D * (q3 - q1)"
        return quartiles.selectExpr(
            "*",
            f"q1 - {fence_offset} AS lower_fence",
            f"q3 + {fence_offset} AS upper_fence",
        )

    def describe(self) -> DataFrame:
        """Return the count, mean, sample standard deviation, min, max and quartiles."""
        return self._summary.select(
            "series",
            "n",
            "mean",
            "std_dev",
            "min_value",
            "q1",
            "median",
            "q3",
            "max_value",
        )

    def outlier_counts(self) -> DataFrame:
        """Return the fences and the number of outliers beyond each."""
        return self._summary.select(
            "series", "n", "lower_fence", "upper_fence", "low_count", "high_count"
        )

    def boxes(self) -> DataFrame:
        """Return quartiles, whiskers at the outermost non-outlier values, and outlier counts."""
        return self._summary.selectExpr(
            "series",
            "n",
            "least(lowest_inside, q1) AS lower_whisker",
            "q1",
            "median",
            "q3",
            "greatest(highest_inside, q3) AS upper_whisker",
            "low_count + high_count AS outlier_count",
        )

    @cached_property
    def _summary(self) -> DataFrame:
        """Materialized statistics for every series, even if empty, shared by the methods above."""
        fences = self.fences()
        inlier_value = f"IF({_IS_LOW_OUTLIER} OR {_IS_HIGH_OUTLIER}, NULL, value)"
        summary = (
            _with_stats(self.series.values, fences)
            .groupBy(*fences.columns)
            .agg(
                *_summary_aggregates(),
                _std_dev(around="median"),
                F.expr(f"sum(IF({_IS_LOW_OUTLIER}, n, 0)) AS low_count"),
                F.expr(f"sum(IF({_IS_HIGH_OUTLIER}, n, 0)) AS high_count"),
                F.expr(f"min({inlier_value}) AS lowest_inside"),
                F.expr(f"max({inlier_value}) AS highest_inside"),
            )
            .withColumnRenamed("size", "n")
        )
        count_cols = ["n", "low_count", "high_count"]
        return materialize(
            add_missing_keys(summary, "series", self.series.names, zero=count_cols)
        )


def find_outliers(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str]
) -> DataFrame:
    """Return each value outside its column's fences, with its ``side`` and the ``keep`` columns."""
    fences = Distribution(Series.of_columns(df, columns)).fences()
    melted = melt_finite_values(df, columns, keep).withColumnRenamed(
        "column_name", "series"
    )
    outliers = _with_stats(melted, fences).filter(
        f"{_IS_LOW_OUTLIER} OR {_IS_HIGH_OUTLIER}"
    )
    side = f"IF({_IS_LOW_OUTLIER}, 'low', 'high') AS side"
    return outliers.selectExpr(*keep, "series AS column_name", "value", side)


def histogram(series: Series, bins: int) -> DataFrame:
    """Compute an equal-width histogram over the range of each non-empty series.

    Empty bins are included. Bins are left-closed, and the last is closed on both sides. The range
    of a constant series is widened by 0.5 in each direction.
    """
    margin = "IF(min(value) = max(value), 0.5D, 0D)"
    ranges = series.values.groupBy("series").agg(
        F.expr(f"min(value) - {margin} AS lo"), F.expr(f"max(value) + {margin} AS hi")
    )
    ranges = materialize(ranges)
    bin_no = f"int(least(floor(try_divide({bins} * (value - lo), hi - lo)) + 1, {bins})) AS bin_no"
    binned = _with_stats(series.values, ranges).selectExpr(
        "series", "lo", "hi", bin_no, "n"
    )
    all_bins = ranges.selectExpr(
        "*", f"explode(sequence(1, {bins})) AS bin_no", "0L AS n"
    )
    counts = (
        binned.unionByName(all_bins).groupBy("series", "lo", "hi", "bin_no").sum("n")
    )
    return counts.selectExpr(
        "series",
        "bin_no",
        f"lo + (bin_no - 1) * (hi - lo) / {bins} AS bin_start",
        f"lo + bin_no * (hi - lo) / {bins} AS bin_end",
        "`sum(n)` AS n",
    )


def kernel_density(series: Series, bins: int, points: int = 200) -> DataFrame:
    """Compute a Gaussian KDE per series, scaled to overlay its histogram of ``bins`` bins.

    The bandwidth follows Scott's rule. Each distinct value is evaluated once per point, regardless
    of its count. Series with fewer than two distinct values are omitted.
    """
    values = series.counted().values
    stats = (
        values.groupBy("series")
        .agg(*_summary_aggregates())
        .filter("min_value < max_value")
    )
    with_std_dev = (
        _with_stats(values, stats).groupBy(*stats.columns).agg(_std_dev(around="mean"))
    )
    kde_params = with_std_dev.selectExpr(
        "series",
        "min_value",
        "max_value - min_value AS span",
        "std_dev * pow(size, -0.2) AS h",
    )
    kernel = f"exp(-pow((x - value) / h, 2) / 2) / (h * {math.sqrt(2 * math.pi)}D)"
    densities = (
        _with_stats(values, kde_params)
        .selectExpr("*", f"explode(sequence(0, {points - 1})) AS point_no")
        .selectExpr("*", f"min_value + point_no * span / {points - 1} AS x")
        .groupBy("series", "point_no", "x", "span")
        .agg(F.expr(f"span / {bins} * sum(n * {kernel}) AS height"))
    )
    height = f"IF(height < {_NEGLIGIBLE_HEIGHT}, 0D, height) AS height"
    return densities.selectExpr("series", "point_no", "x", height)


def describe_times(epoch_seconds: Series) -> DataFrame:
    """Return each series' count, plus its mean, min, max and quartiles as whole-second timestamps."""
    distribution = Distribution(epoch_seconds)
    # Use decimals for an exact sum: a double would lose precision and a bigint could overflow.
    total = F.expr("sum(CAST(value AS DECIMAL(13, 0)) * n)")
    summary = (
        _with_stats(distribution.series.values, distribution.fences())
        .groupBy("series", "q1", "median", "q3")
        .agg(
            F.sum("n").alias("n"),
            floor_div(total, F.sum("n")).alias("mean"),
            F.min("value").alias("min"),
            F.max("value").alias("max"),
        )
    )
    statistics = ("mean", "min", "q1", "median", "q3", "max")
    timestamp_exprs = [
        f"timestamp_seconds(floor({name})) AS {name}_at" for name in statistics
    ]
    all_series = add_missing_keys(summary, "series", epoch_seconds.names, zero=["n"])
    return all_series.selectExpr("series", "n", *timestamp_exprs)


def _with_stats(values: DataFrame, series_stats: DataFrame) -> DataFrame:
    return values.join(F.broadcast(series_stats), "series")


def _summary_aggregates() -> list[Column]:
    return [
        F.expr("sum(n) AS size"),
        F.expr("sum(n * value) / sum(n) AS mean"),
        F.expr("min(value) AS min_value"),
        F.expr("max(value) AS max_value"),
    ]


def _std_dev(around: str) -> Column:
    """Compute the sample standard deviation, shifting by ``around`` to avoid cancellation error."""
    offset = f"(value - {around})"
    sum_squares = f"sum(n * {offset} * {offset}) - pow(sum(n * {offset}), 2) / sum(n)"
    return F.expr(
        f"sqrt(try_divide(greatest({sum_squares}, 0D), sum(n) - 1)) AS std_dev"
    )
