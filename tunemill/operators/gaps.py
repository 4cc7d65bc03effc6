"""Normalize missing values to null, filter incomplete rows and measure completeness."""

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunemill.functions.columns import ColumnOrName, quoted, sql_text, text_columns
from tunemill.functions.missing import (
    is_finite_sql,
    is_floating,
    is_null_marker_sql,
    is_missing_sql,
)
from tunemill.operators.reshape import melt


def normalize_nulls(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Replace NaN and null markers with null in ``columns`` (all columns by default)."""
    string_cols = text_columns(df)
    fields = [df.schema[name] for name in columns or df.columns]
    return df.withColumns(
        {
            field.name: F.expr(
                f"IF({is_missing_sql(field)}, NULL, {quoted(field.name)})"
            )
            for field in fields
            if field.name in string_cols or is_floating(field)
        }
    )


def is_complete(df: DataFrame) -> Column:
    """Return a predicate that is true for rows of ``df`` with no missing values."""
    return F.expr(" AND ".join(f"NOT {is_missing_sql(field)}" for field in df.schema))


def filter_complete_rows(df: DataFrame) -> DataFrame:
    """Return rows with no missing values."""
    return df.filter(is_complete(df))


def filter_finite_rows(df: DataFrame) -> DataFrame:
    """Return rows with no missing or infinite values."""
    finite_checks = [
        is_finite_sql(quoted(field.name)) for field in df.schema if is_floating(field)
    ]
    return filter_complete_rows(df).filter(" AND ".join(finite_checks) or "true")


def incomplete_rows(df: DataFrame) -> DataFrame:
    """Return the rows that ``filter_complete_rows`` drops, listing their ``missing_columns``."""
    missing_exprs = [
        F.expr(f"IF({quoted(c)} IS NULL, {sql_text(c)}, NULL)") for c in df.columns
    ]
    incomplete_df = normalize_nulls(df.filter(~is_complete(df)))
    return incomplete_df.withColumn("missing_columns", F.concat_ws(",", *missing_exprs))


def column_info(df: DataFrame) -> DataFrame:
    """Return each column's type, filled and missing counts, and number of columns of that type."""
    type_counts = Counter(data_type for _, data_type in df.dtypes)
    missing_counts_sql = ", ".join(
        f"count_if({is_missing_sql(field)})" for field in df.schema
    )
    structs_sql = ", ".join(
        f"""struct({sql_text(name)} AS column_name, {sql_text(data_type)} AS data_type,
                   total - missing[{index}] AS filled_count, missing[{index}] AS missing_count,
                   {type_counts[data_type]} AS columns_of_type)"""
        for index, (name, data_type) in enumerate(df.dtypes)
    )
    totals_df = df.selectExpr(
        "count(*) AS total", f"array({missing_counts_sql}) AS missing"
    )
    return totals_df.selectExpr(f"inline(array({structs_sql}))")


def column_completeness(df: DataFrame, *keys: ColumnOrName) -> DataFrame:
    """Measure the completeness of cleaned data, treating only nulls and empty strings as missing.

    Returns one row per column with the table's ``row_count``, the column's ``filled_count`` and,
    for string columns, the total ``char_count``. With ``keys``, metrics are computed per group.
    """
    string_cols = text_columns(df)
    filled_exprs, char_exprs = [], []
    for name in df.columns:
        if name in string_cols:
            filled_exprs.append(f"count_if({quoted(name)} != '')")
            char_exprs.append(f"coalesce(sum(length({quoted(name)})), 0)")
        else:
            filled_exprs.append(f"count({quoted(name)})")
            char_exprs.append("CAST(NULL AS BIGINT)")
    # Keep each metric in a separate column so Spark can prune those the caller does not use.
    totals_df = df.groupBy(*keys).agg(
        F.count("*").alias("_rows"),
        F.expr(f"array({', '.join(filled_exprs)}) AS _filled"),
        F.expr(f"array({', '.join(char_exprs)}) AS _chars"),
    )
    return totals_df.select(
        "*", F.posexplode(F.lit(df.columns)).alias("_at", "_name")
    ).selectExpr(
        *map(quoted, totals_df.columns[: len(keys)]),
        "_name AS column_name",
        "_rows AS row_count",
        "_filled[_at] AS filled_count",
        "_chars[_at] AS char_count",
    )


def marker_counts(df: DataFrame) -> DataFrame:
    """Count occurrences of each null marker per string column, excluding actual nulls."""
    markers_df = melt(df, text_columns(df)).filter(is_null_marker_sql("value"))
    return markers_df.groupBy("column_name", F.col("value").alias("marker")).agg(
        F.count("*").alias("n")
    )
