"""Tests that skew joins match standard join results and distribute hot keys across partitions."""

import math

import pytest
from pyspark.sql import functions as F

from tests.support import collect_sorted_rows, settings
from tunemill.operators import joins
from tunemill.operators.reshape import create_local_df

pytestmark = pytest.mark.usefixtures("as_if_large")

# Row counts per join key in the base table and the two right-side tables.
SKEW_CASES = {
    "heavy base": (150, 2, 0),
    "heavy side": (1, 150, 1),
    "heavy product": (6, 6, 6),
    "barely split": (1, 0, 13),
    "not in base": (0, 80, 3),
    "unmatched": (40, 0, 0),
    "ordinary": (2, 1, 1),
    None: (60, 30, 1),
}


def table(spark, table_index, value_col, row_counts=SKEW_CASES):
    """Build a join input. Right-side tables contain duplicates, as only the base has a row ID."""
    rows = [
        (key, i % 2 if table_index else i)
        for key, counts in row_counts.items()
        for i in range(counts[table_index])
    ]
    return create_local_df(spark, rows, f"key STRING, {value_col} INT")


@pytest.mark.parametrize("keys_per_task", [1, 100])
@pytest.mark.parametrize("rows_per_cell", ["1", "12", "100000"])
def test_skew_join_matches_standard_left_joins(
    spark, monkeypatch, keys_per_task, rows_per_cell
):
    monkeypatch.setattr(joins, "HEAVY_KEYS_PER_TASK", keys_per_task)
    base_df = table(spark, 0, "id")
    first_df = table(spark, 1, "a")
    second_df = table(spark, 2, "b")
    with settings(spark, {joins.ROWS_PER_CELL_SETTING: rows_per_cell}):
        joined_df = joins.left_join(base_df, [first_df, second_df], ["key"], ["id"])
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        base_df.join(first_df, "key", "left").join(second_df, "key", "left")
    )


@pytest.mark.parametrize("sizes", [(2000, 1), (1, 2000), (45, 45)])
def test_hot_key_is_distributed_across_partitions(spark, sizes):
    base_df = table(spark, 0, "id", {"k": sizes})
    right_df = table(spark, 1, "a", {"k": sizes})
    with settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        joined_df = joins.left_join(base_df, [right_df], ["key"], ["id"])
        counts_df = (
            joined_df.select(F.spark_partition_id().alias("task"))
            .groupBy("task")
            .count()
        )
        partition_sizes = [count for _, count in collect_sorted_rows(counts_df)]
    assert sum(partition_sizes) == math.prod(sizes)
    assert max(partition_sizes) < sum(partition_sizes) / 5


def test_uniformly_frequent_keys_are_not_treated_as_skewed(spark, monkeypatch):
    row_counts = {f"k{i}": (20, 1) for i in range(200)} | {"hot": (2000, 1)}
    hot_key_counts = []
    monkeypatch.setattr(
        joins, "grid_shares", lambda counts, *_: hot_key_counts.append(counts) or [4, 1]
    )
    base_df = table(spark, 0, "id", row_counts)
    right_df = table(spark, 1, "a", row_counts)
    assert joins.left_join(base_df, [right_df], ["key"], ["id"]).count() == 6000
    assert hot_key_counts == [[2000, 1]]


def test_grid_shares_favor_large_tables_and_respect_max_cells():
    assert joins.grid_shares([1000, 2, 0], rows_per_cell=100, max_cells=1000) == [
        32,
        1,
        1,
    ]
    assert joins.grid_shares([100, 100], rows_per_cell=700, max_cells=1000) == [4, 4]
    assert joins.grid_shares([10**12, 3], rows_per_cell=100, max_cells=64) == [64, 1]
    assert joins.grid_shares([0, 10**6], rows_per_cell=100, max_cells=64) == [0, 1]


def test_group_stats_exclude_null_keys_and_small_groups(spark):
    rows = (
        [("big", i) for i in range(50)]
        + [("lone", 50)]
        + [(None, i) for i in range(51, 99)]
    )
    df = create_local_df(spark, rows, "key STRING, id INT")
    stats_df = joins.with_group_stats(
        df, ["key"], ["id"], F.max("id").alias("last"), min_size=2
    )
    expected = {
        (key, i, *((50, 49) if key == "big" else (None, None))) for key, i in rows
    }
    assert sorted(collect_sorted_rows(stats_df), key=str) == sorted(expected, key=str)


@pytest.mark.parametrize(("limit", "kept"), [("1k", 100), ("512b", 1000), ("-1", 1000)])
def test_prefilter_applies_only_when_batch_fits_broadcast_threshold(spark, limit, kept):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": limit}):
        assert (
            joins.prefilter_by_keys(spark.range(1000), spark.range(100), ["id"]).count()
            == kept
        )


@pytest.mark.parametrize(("width", "is_small"), [(10, True), (5000, False)])
def test_lookup_broadcast_depends_on_byte_size_not_row_count(spark, width, is_small):
    base_df = spark.range(200).selectExpr("id", "IF(id < 150, 0, id % 5) AS key")
    lookup_df = spark.range(3).selectExpr(
        "id AS key", f"repeat(string(id), {width}) AS text"
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10KB"}):
        assert joins.LookupTable.of(lookup_df, ["key"]).is_small is is_small
        joined_df = joins.lookup(base_df, lookup_df, ["key"], ["id"])
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        base_df.join(lookup_df, "key", "left").select(joined_df.columns)
    )
