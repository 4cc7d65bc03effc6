"""Test statistics of short, constant, empty and large-offset series against manual or NumPy results."""

import math

import numpy as np
import pytest

from tests.support import assert_same_rows, collect_sorted_rows
from tunemill.operators.correlation import correlation_matrix
from tunemill.operators.distributions import (
    Distribution,
    Series,
    histogram,
    kernel_density,
)
from tunemill.operators.reshape import create_local_df

pytestmark = pytest.mark.usefixtures("as_if_large")


def columns(spark, **values):
    max_length = max(map(len, values.values()))
    padded = [
        [*map(float, column), *[None] * (max_length - len(column))]
        for column in values.values()
    ]
    schema = ", ".join(f"{name} DOUBLE" for name in values)
    return create_local_df(spark, list(zip(*padded, strict=True)), schema)


def series(spark, **values):
    return Series.of_columns(columns(spark, **values), list(values))


def test_summary_statistics_for_short_and_empty_series(spark):
    distribution = Distribution(
        series(spark, four=[1, 2, 3, 10], one=[5], none=[math.nan, math.inf])
    )
    assert_same_rows(
        collect_sorted_rows(distribution.describe()),
        [
            ("four", 4, 4.0, math.sqrt(50 / 3), 1.0, 1.75, 2.5, 4.75, 10.0),
            ("one", 1, 5.0, None, 5.0, 5.0, 5.0, 5.0, 5.0),
            ("none", 0, *[None] * 7),
        ],
    )
    assert_same_rows(
        collect_sorted_rows(distribution.outlier_counts()),
        [
            ("four", 4, -2.75, 9.25, 0, 1),
            ("one", 1, 5.0, 5.0, 0, 0),
            ("none", 0, None, None, 0, 0),
        ],
    )
    assert collect_sorted_rows(distribution.boxes())[0] == (
        "four",
        4,
        1.0,
        1.75,
        2.5,
        4.75,
        4.75,
        1,
    )


def test_percentiles_match_numpy_across_series_lengths(spark):
    rng = np.random.default_rng(5)
    values = {
        f"s{n}": rng.integers(-n, n, n) / 4 for n in (1, 2, 3, 100, 101, 102, 777)
    }
    values["lumpy"] = np.r_[np.zeros(500), np.arange(30)]
    expected = [
        (name, pct, float(np.percentile(column, pct)))
        for name, column in values.items()
        for pct in range(101)
    ]
    assert_same_rows(
        collect_sorted_rows(
            Distribution(series(spark, **values)).quantiles(range(101))
        ),
        expected,
    )


def test_stddev_is_numerically_stable_for_large_values(spark):
    stats = (
        Distribution(series(spark, far=[1e12, 1e12 + 1, 1e12 + 2])).describe().first()
    )
    assert stats.std_dev == pytest.approx(1.0, rel=1e-12)


def test_value_on_iqr_fence_is_not_an_outlier(spark):
    counts = (
        Distribution(series(spark, x=[-0.2, 0.1, 0.2, 0.3, 0.6]))
        .outlier_counts()
        .first()
    )
    assert (counts.low_count, counts.high_count) == (0, 0)


def test_histogram_includes_max_in_last_bin_and_widens_constant_range(spark):
    histogram_df = histogram(
        series(spark, spread=[0, 5, 10], flat=[3, 3], none=[]), bins=2
    )
    assert collect_sorted_rows(histogram_df) == [
        ("flat", 1, 2.5, 3.0, 0),
        ("flat", 2, 3.0, 3.5, 2),
        ("spread", 1, 0.0, 5.0, 1),
        ("spread", 2, 5.0, 10.0, 2),
    ]


def test_kernel_density_skips_constant_series(spark):
    density_df = kernel_density(
        series(spark, flat=[3, 3], pair=[0, 1]), bins=10, points=3
    )
    assert [row[:3] for row in collect_sorted_rows(density_df)] == [
        ("pair", i, i / 2) for i in range(3)
    ]


def test_correlation_is_null_when_column_is_constant_over_pairwise_complete_rows(spark):
    df = columns(
        spark, a=[0.1] * 50 + [9], b=range(50), c=[-2 * i for i in range(50)], none=[]
    )
    matrix = {
        (a, b): (n, r)
        for a, b, n, r in collect_sorted_rows(correlation_matrix(df, df.columns))
    }
    assert matrix["a", "b"] == matrix["b", "a"] == (50, None)
    assert matrix["a", "a"] == (51, 1.0)
    assert matrix["b", "c"] == (50, pytest.approx(-1.0))
    assert matrix["none", "none"] == (0, None)
