"""Reshaping helpers shared by the other operators."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tunemill.functions.columns import columns_except, quoted, sql_text


def create_local_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame as a local relation, so the optimizer knows its exact size."""
    struct_type = StructType.fromDDL(schema)
    columns = {
        name: [row[index] for row in rows]
        for index, name in enumerate(struct_type.names)
    }
    return spark.createDataFrame(pa.table(columns), struct_type)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_with_label(dfs: Mapping[str, DataFrame], label_column: str) -> DataFrame:
    """Union named DataFrames, prepending ``label_column`` with the name of each row's source."""
    return union_all(
        df.select(F.lit(name).alias(label_column), "*") for name, df in dfs.items()
    )


def melt(
    df: DataFrame,
    columns: Sequence[str],
    keep: Sequence[str] = (),
    as_type: str = "string",
) -> DataFrame:
    """Unpivot ``columns`` into ``column_name`` and ``value`` rows, so one scan covers them all."""
    id_cols = [quoted(name) for name in keep]
    value_cols = [quoted(name) for name in columns]
    cast_df = df.selectExpr(
        *id_cols, *(f"CAST({c} AS {as_type}) AS {c}" for c in value_cols)
    )
    return cast_df.unpivot(id_cols, value_cols, "column_name", "value")


def add_missing_keys(
    df: DataFrame, key: str, names: Sequence[str], zero: Sequence[str]
) -> DataFrame:
    """Add a row for each of ``names`` that is missing from the ``key`` column.

    ``df`` must have at most one row per name. Added rows have 0 in the ``zero`` columns and null
    in the other non-key columns.
    """
    keys_df = create_local_df(
        df.sparkSession, [(name,) for name in names], f"{key} STRING"
    )
    summary_df = F.broadcast(df.filter(f"{key} IN ({', '.join(map(sql_text, names))})"))
    return keys_df.join(summary_df, key, "left").fillna(dict.fromkeys(zero, 0))


def sum_counts_by_key(dfs: Iterable[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Sum the count columns of several DataFrames by key, defaulting missing counts to 0.

    Equivalent to a full outer join of per-key counts, but needs only one shuffle. Partial
    aggregation within each task keeps hot keys from causing skew.
    """
    union_df = union_all(dfs)
    count_cols = [quoted(name) for name in columns_except(union_df, *keys)]
    return union_df.groupBy(*keys).agg(
        *(F.expr(f"coalesce(sum({c}), 0) AS {c}") for c in count_cols)
    )


def evaluate_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns, such as a parsed document, evaluating each only once per row.

    With a plain ``withColumn``, the optimizer inlines the expression into every downstream filter
    that uses it. Wrapping the expression in a single-row generator prevents this.
    """
    fields = (column.alias(name) for name, column in columns.items())
    return df.select("*", F.inline(F.array(F.struct(*fields))))
