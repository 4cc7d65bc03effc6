"""Parsing of date and timestamp columns, preserving the raw text alongside each result."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunemill.errors import DataQualityError
from tunemill.functions.free_dates import (
    normalize_date_text,
    is_approximate_date,
    parse_normalized_date,
)
from tunemill.functions.missing import nullify_markers
from tunemill.functions.times import parse_full_date, parse_utc_timestamp
from tunemill.operators.frequencies import value_counts
from tunemill.operators.reshape import evaluate_once
from tunemill.operators.texts import melt_non_missing


def parse_instants(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count each column's distinct values and parse each as a UTC ``instant``, null if invalid."""
    return value_counts(df, columns).select(
        "column_name",
        F.col("value").alias("raw_text"),
        parse_utc_timestamp("value").alias("instant"),
        "n",
    )


def validate_dates(
    df: DataFrame, column: str, order_by: str, *, strict: bool = False
) -> DataFrame:
    """Validate every non-missing value of ``column`` against ``yyyy-MM-dd``.

    If ``strict`` is set, raise ``DataQualityError`` for the first invalid value by ``order_by``.
    """
    parsed = parse_full_date("raw_text")
    validated = (
        df.select(order_by, nullify_markers(column).alias("raw_text"))
        .filter("raw_text IS NOT NULL")
        .withColumns({"is_valid": parsed.isNotNull(), "parsed_date": parsed})
    )
    invalid_row = (
        validated.filter("NOT is_valid").orderBy(order_by).first() if strict else None
    )
    if invalid_row:
        raise DataQualityError(
            f"{column} {invalid_row.raw_text!r} at {order_by} {invalid_row[order_by]} is no yyyy-MM-dd date."
        )
    return validated


def recover_dates(
    df: DataFrame,
    columns: Sequence[str],
    keep: Sequence[str],
    *,
    day_first: bool = False,
) -> DataFrame:
    """Parse every non-missing value of ``columns`` as a date in any common format.

    ``parsed_date`` is null if the text is not a valid date, and ``precision`` is day, month or
    year. ``approximate`` flags dates qualified as uncertain. For ambiguous text such as
    ``3/4/1970``, ``other_reading`` is the date with day and month swapped.
    """
    normalized = evaluate_once(
        melt_non_missing(df, columns, keep), parts=normalize_date_text("value")
    )
    parsed = evaluate_once(
        normalized,
        chosen=parse_normalized_date("parts", day_first),
        other=parse_normalized_date("parts", not day_first),
    )
    return parsed.select(
        *keep,
        "column_name",
        F.col("value").alias("raw_text"),
        F.col("chosen.date").alias("parsed_date"),
        "chosen.precision",
        F.when(F.isnotnull("chosen"), is_approximate_date("value")).alias(
            "approximate"
        ),
        F.nullif("other.date", "chosen.date").alias("other_reading"),
    )
