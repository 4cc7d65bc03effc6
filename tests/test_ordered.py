"""Test running totals and lead values across the slices of a large group."""

import random
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, collect_sorted_rows
from tunemill.operators.ordered import OrderedGroups
from tunemill.operators.reshape import create_local_df

pytestmark = pytest.mark.usefixtures("as_if_large")

_RANDOM = random.Random(3)
WEIGHTS = {
    key: [_RANDOM.choice([None, 0, 1, 5]) for _ in range(size)]
    for key, size in {"a": 1, "big": 400, "c": 7, "d": 30}.items()
}


@pytest.fixture
def ordered(spark):
    rows = [
        (key, i * 2**50, w)
        for key, weights in WEIGHTS.items()
        for i, w in enumerate(weights)
    ]
    df = create_local_df(spark, rows[::-1], "key STRING, position BIGINT, weight INT")
    return OrderedGroups.of(df, ["key"], ["position"])


def test_large_group_is_split_into_balanced_slices(ordered):
    sizes = [
        row[-1]
        for row in collect_sorted_rows(ordered.sliced.groupBy("key", "_slice").count())
    ]
    assert max(sizes) < 150


def test_running_totals(ordered):
    expected = []
    for key, weights in WEIGHTS.items():
        prefix_sums = list(accumulate((weight or 0 for weight in weights), initial=0))
        expected += [
            (key, i * 2**50, prefix_sums[i], prefix_sums[-1])
            for i in range(len(weights))
        ]
    totals = ordered.running_total(F.col("weight")).select(
        "key", "position", "before", "total"
    )
    assert_same_rows(collect_sorted_rows(totals), expected)


def test_with_next_preserves_nulls(ordered):
    expected = [
        (key, i * 2**50, weight, next_weight)
        for key, weights in WEIGHTS.items()
        for i, (weight, next_weight) in enumerate(
            zip(weights, [*weights[1:], None], strict=True)
        )
    ]
    assert_same_rows(
        collect_sorted_rows(ordered.with_next("next", F.col("weight")).rows()), expected
    )
