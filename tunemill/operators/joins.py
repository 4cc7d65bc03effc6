"""Skew-resistant left joins for data in which a few heavy keys account for most rows.

Adaptive query execution (AQE) is not enough here. It cannot split the right side of a left join,
skips joins with an aggregated side, and detects skew from input size rather than output fan-out.

Rows are therefore counted per key first. Without heavy keys, Spark plans a regular join. Otherwise
each heavy key is salted over a grid of cells with one axis per table (the "shares" scheme of Afrati
and Ullman, EDBT 2010). A row is assigned one position on its own axis and replicated along the
others, so each row combination occurs in exactly one cell. The tables are joined on key and cell.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tunemill.functions.columns import quoted
from tunemill.operators.reshape import sum_counts_by_key
from tunemill.runtime import broadcast_threshold, materialize, shuffle_partitions

ROWS_PER_CELL_SETTING = "spark.tunemill.join.rowsPerCell"
DEFAULT_ROWS_PER_CELL = 100_000

# A key is heavy only if its load exceeds the average task load divided by this value. Fewer than
# this many keys per task can qualify, which bounds the list that is collected and broadcast.
HEAVY_KEYS_PER_TASK = 16

# More than a few cells per task would increase replication without reducing skew.
_MAX_CELLS_PER_TASK = 4

# With this many buckets, a bucket of non-skewed keys is at a quarter of the heavy-key threshold.
_BUCKETS_PER_TASK = 4 * HEAVY_KEYS_PER_TASK

# In-memory size of each field in a row, excluding variable-length data.
_FIELD_BYTES = 8


def left_join(
    base_df: DataFrame,
    right_dfs: Sequence[DataFrame],
    keys: Sequence[str],
    row_id: Sequence[str],
    counts_df: DataFrame | None = None,
) -> DataFrame:
    """Left-join ``base_df`` to each of ``right_dfs`` on the same ``keys``. Null keys never match.

    The ``row_id`` columns identify base rows within a key. To avoid a scan, pass precomputed key
    counts as ``counts_df``, with the schema returned by ``count_rows_per_key``.
    """
    keys = list(keys)
    heavy = _find_heavy_keys(
        (
            count_rows_per_key(base_df, right_dfs, keys)
            if counts_df is None
            else counts_df
        ),
        keys,
    )
    if heavy is not None:
        joined_df = _join_on_grid(base_df, right_dfs, keys, row_id, heavy)
    else:
        joined_df = base_df
        for right_df in right_dfs:
            joined_df = joined_df.join(right_df, keys, "left")
    return _select_joined_columns(joined_df, base_df, right_dfs)


@dataclass(frozen=True)
class LookupTable:
    """A materialized lookup table with at most one row per key, broadcast if ``is_small``."""

    rows: DataFrame
    keys: list[str]
    is_small: bool

    @classmethod
    def of(cls, table: DataFrame, keys: Sequence[str]) -> Self:
        """Materialize and measure the table, since size estimates for aggregates are unreliable."""
        length_exprs = [
            f"coalesce(octet_length(string({quoted(field.name)})), 0)"
            for field in table.schema
            if not isinstance(field.dataType, NumericType)
        ]
        row_bytes = " + ".join(
            [f"{_FIELD_BYTES * (len(table.columns) + 1)}L", *length_exprs]
        )
        observation = Observation()
        lookup_df = materialize(
            table.observe(
                observation, F.expr(f"coalesce(sum({row_bytes}), 0) AS bytes")
            )
        )
        return cls(
            lookup_df,
            list(keys),
            observation.get["bytes"] <= broadcast_threshold(table.sparkSession),
        )

    def attach_to(
        self, base_df: DataFrame, row_id: Sequence[str], base_rows: str | None = None
    ) -> DataFrame:
        """Left-join ``base_df`` to this lookup table. See ``left_join``.

        To avoid a scan, set ``base_rows`` to a lookup column holding the base row count per key.
        """
        if self.is_small:
            joined_df = base_df.join(F.broadcast(self.rows), self.keys, "left")
            return _select_joined_columns(joined_df, base_df, [self.rows])
        base_counts_df = self.rows if base_rows else base_df.groupBy(self.keys).count()
        counts_df = base_counts_df.select(
            *self.keys, F.array(base_rows or "count", F.lit(1)).alias("sizes")
        )
        return left_join(base_df, [self.rows], self.keys, row_id, counts_df)

    def narrowed_to(self, batch_df: DataFrame) -> Self:
        """Prefilter a large lookup table by the batch's keys, for repeated small-batch lookups."""
        return (
            self
            if self.is_small
            else replace(self, rows=prefilter_by_keys(self.rows, batch_df, self.keys))
        )


def lookup(
    base_df: DataFrame, table: DataFrame, keys: Sequence[str], row_id: Sequence[str]
) -> DataFrame:
    """Left-join to a table with at most one row per key, broadcasting it if it is small enough."""
    return LookupTable.of(table, keys).attach_to(base_df, row_id)


def with_group_stats(
    df: DataFrame,
    keys: Sequence[str],
    row_id: Sequence[str],
    *aggregates: Column,
    min_size: int = 1,
) -> DataFrame:
    """Add ``group_size`` and the group-level ``aggregates`` to each row.

    Uses a join because a window would shuffle each group into a single task. The added columns are
    null for rows with a null key or in a group with fewer than ``min_size`` rows.
    """
    stats_df = df.groupBy(*keys).agg(F.count("*").alias("group_size"), *aggregates)
    stats_lookup = LookupTable.of(
        stats_df.filter(F.col("group_size") >= min_size), keys
    )
    return stats_lookup.attach_to(df, row_id, base_rows="group_size")


def prefilter_by_keys(
    history_df: DataFrame, batch_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Drop rows of ``history_df`` that cannot match ``batch_df`` to reduce a later join's shuffle.

    This is only an optimization: the history is unchanged if the batch is too large to broadcast.
    """
    if batch_df.count() * _FIELD_BYTES > broadcast_threshold(batch_df.sparkSession):
        return history_df
    hashes_df = F.broadcast(batch_df.select(F.xxhash64(*keys).alias("_hash")))
    return history_df.join(hashes_df, F.xxhash64(*keys) == F.col("_hash"), "left_semi")


def gather_light_keys(
    df: DataFrame, key: Column, source: DataFrame, counts_df: DataFrame | None = None
) -> list[DataFrame]:
    """Split ``df`` into DataFrames with disjoint ``key`` values, to be aggregated separately.

    The first is partitioned by key, so per-key aggregations need no further shuffle. Heavy keys
    would skew those partitions, so any are returned in a second DataFrame without repartitioning.

    Keys are counted in ``source``, since ``df`` is a subset that may be expensive to compute.
    Counting by hash bucket minimizes the shuffle, and all keys in a bucket are routed together.
    To avoid a scan, pass the source's row counts by ``key_bucket`` as ``counts_df``, with the
    schema returned by ``count_rows_per_key`` and a key column named ``bucket``.
    """
    bucket = key_bucket(df.sparkSession, key)
    if counts_df is None:
        counts_df = count_rows_per_key(
            source.select(bucket.alias("bucket")), [], ["bucket"]
        )
    heavy = _find_heavy_keys(counts_df, ["bucket"])
    if heavy is None:
        return [df.repartition(key)]
    is_heavy = bucket.isin(
        [heavy_key["bucket"] for heavy_key in heavy["_key"].to_pylist()]
    )
    return [df.filter(~is_heavy).repartition(key), df.filter(is_heavy)]


def key_bucket(spark: SparkSession, key: Column) -> Column:
    """Return the hash bucket that ``gather_light_keys`` uses to count a key."""
    return F.pmod(F.xxhash64(key), _BUCKETS_PER_TASK * shuffle_partitions(spark))


def count_rows_per_key(
    base_df: DataFrame, right_dfs: Sequence[DataFrame], keys: Sequence[str]
) -> DataFrame:
    """Return a ``sizes`` array per key: row counts in ``base_df``, then each of ``right_dfs``."""
    tables = [
        base_df,
        *(right_df.filter(_keys_not_null_sql(keys)) for right_df in right_dfs),
    ]
    count_cols = [f"_rows_{axis}" for axis in range(len(tables))]
    count_dfs = [
        table.select(*keys, F.lit(1).alias(count_col))
        for table, count_col in zip(tables, count_cols, strict=True)
    ]
    return sum_counts_by_key(count_dfs, keys).select(
        *keys, F.array(*count_cols).alias("sizes")
    )


def grid_shares(
    row_counts: Sequence[int], rows_per_cell: int, max_cells: int
) -> list[int]:
    """Return the number of positions on each table's grid axis, given a key's row counts.

    Repeatedly halving the table with the most rows per cell minimizes replication of the others. A
    key missing from the base table gets no cells, so its rows are dropped before the shuffle.
    """
    if not row_counts[0]:
        return [0] + [1] * (len(row_counts) - 1)
    shares = [1] * len(row_counts)
    loads = [float(max(count, 1)) for count in row_counts]
    while math.prod(loads) > rows_per_cell and math.prod(shares) < max_cells:
        split_axis = loads.index(max(loads))
        shares[split_axis] *= 2
        loads[split_axis] /= 2
    return shares


def _select_joined_columns(
    joined_df: DataFrame, base_df: DataFrame, right_dfs: Sequence[DataFrame]
) -> DataFrame:
    """Select the base columns in their original order, then those added by ``right_dfs``."""
    names = dict.fromkeys(
        name for table in (base_df, *right_dfs) for name in table.columns
    )
    return joined_df.selectExpr(*map(quoted, names))


def _keys_not_null_sql(keys: Sequence[str]) -> str:
    return " AND ".join(f"{quoted(key)} IS NOT NULL" for key in keys)


def _find_heavy_keys(counts_df: DataFrame, keys: list[str]) -> pa.Table | None:
    """Return ``_key`` and ``sizes`` for keys that exceed one cell and cause skew, or None."""
    spark = counts_df.sparkSession
    load = F.expr(
        "aggregate(sizes, 1D, (product, size) -> product * greatest(size, 1))"
    )
    observation = Observation()
    candidates_df = materialize(
        counts_df.select(F.struct(*keys).alias("_key"), "sizes", load.alias("load"))
        .observe(
            observation, F.sum("load").alias("total"), F.max("load").alias("greatest")
        )
        .filter(F.col("load") > _rows_per_cell(spark))
    )
    total_load, max_load = (
        observation.get[name] or 0 for name in ("total", "greatest")
    )
    threshold = max(
        total_load / shuffle_partitions(spark) / HEAVY_KEYS_PER_TASK,
        _rows_per_cell(spark),
    )
    return (
        candidates_df.filter(F.col("load") > threshold).toArrow()
        if max_load > threshold
        else None
    )


def _rows_per_cell(spark: SparkSession) -> int:
    return int(spark.conf.get(ROWS_PER_CELL_SETTING, str(DEFAULT_ROWS_PER_CELL)))


def _join_on_grid(
    base_df: DataFrame,
    right_dfs: Sequence[DataFrame],
    keys: list[str],
    row_id: Sequence[str],
    heavy: pa.Table,
) -> DataFrame:
    spark = base_df.sparkSession
    limits = _rows_per_cell(spark), _MAX_CELLS_PER_TASK * shuffle_partitions(spark)
    grids = [
        grid_shares(row_counts, *limits) for row_counts in heavy["sizes"].to_pylist()
    ]

    joined_df = _assign_grid_cells(
        base_df, keys, row_id, _build_grid_axis(spark, heavy, grids, 0)
    )
    for axis, right_df in enumerate(right_dfs, start=1):
        if any(shares[axis] > 1 for shares in grids):
            # Right-side rows may be exact duplicates, so salting needs a generated ID. Materialize
            # the IDs so that a retried task assigns each row to the same cell.
            numbered_df = materialize(
                right_df.withColumn("_serial", F.monotonically_increasing_id())
            )
        else:
            numbered_df = right_df.withColumn("_serial", F.lit(0))
        salted_df = _assign_grid_cells(
            numbered_df, keys, ["_serial"], _build_grid_axis(spark, heavy, grids, axis)
        )
        # A key split on the right always has matches, so drop the unmatched rows from empty cells.
        joined_df = (
            joined_df.join(
                salted_df.drop("_shares").hint("merge"), [*keys, "_cell"], "left"
            )
            .filter(f"_serial IS NOT NULL OR coalesce(_shares[{axis}], 1) = 1")
            .drop("_serial")
        )
    return joined_df


def _build_grid_axis(
    spark: SparkSession, heavy: pa.Table, grids: list[list[int]], axis: int
) -> DataFrame:
    """Return each heavy key's axis size and the cell counts of the preceding and following axes."""
    columns = {
        "_key": heavy["_key"],
        "_shares": grids,
        "_before": [math.prod(shares[:axis]) for shares in grids],
        "_positions": [shares[axis] for shares in grids],
        "_after": [math.prod(shares[axis + 1 :]) for shares in grids],
    }
    return spark.createDataFrame(pa.table(columns))


def _assign_grid_cells(
    table: DataFrame, keys: list[str], row_id: Sequence[str], axis: DataFrame
) -> DataFrame:
    """Salt and replicate rows across their grid cells. Non-skewed keys use only cell 0."""
    # Cells are numbered in mixed radix, with the first axis as the least significant digit.
    cell_sql = (
        "_copy % _before + _before * (_position + _positions * (_copy div _before))"
    )
    salted_df = (
        table.join(F.broadcast(axis), F.struct(*keys) == F.col("_key"), "left")
        .fillna(1, ["_before", "_positions", "_after"])
        .filter("_before > 0")
        .withColumn("_position", F.pmod(F.xxhash64(*row_id), "_positions"))
        .withColumn("_copy", F.expr("explode(sequence(0, _before * _after - 1))"))
        .selectExpr(*map(quoted, table.columns), "_shares", f"{cell_sql} AS _cell")
    )
    # An explicit partition count stops AQE from coalescing small inputs that fan out in the join.
    return salted_df.repartition(shuffle_partitions(table.sparkSession), *keys, "_cell")
