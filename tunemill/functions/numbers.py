"""Numeric expressions that must be exact for boundary values."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tunemill.functions.columns import ColumnOrName, as_column, sql_text


def bucketize(expr: str, edges: Sequence[float], labels: Sequence[str]) -> Column:
    """Return the ``bucketize_sql`` expression as a Column."""
    return F.expr(bucketize_sql(expr, edges, labels))


def bucketize_sql(expr: str, edges: Sequence[float], labels: Sequence[str]) -> str:
    """Build SQL that maps a numeric expression to its bucket label, or null if out of range.

    Each bucket includes its upper edge. The first bucket also includes its lower edge.
    """
    if len(edges) != len(labels) + 1 or list(edges) != sorted(set(edges)):
        raise ValueError("Bands need ascending edges, one more than there are labels.")
    buckets = zip(edges[1:], labels, strict=True)
    cases = " ".join(
        f"WHEN {expr} <= {upper} THEN {sql_text(label)}" for upper, label in buckets
    )
    return f"CASE WHEN {expr} < {edges[0]} THEN NULL {cases} END"


def floor_div(dividend: Column, divisor: Column) -> Column:
    """Floor-divide two integers without converting to floating point."""
    return F.call_function("div", dividend - F.pmod(dividend, divisor), divisor)


def percentage(part: ColumnOrName, whole: ColumnOrName) -> Column:
    """Compute ``100 * part / whole`` exactly for two counts, rounded half up to one decimal."""
    total = as_column(whole)
    return floor_div(as_column(part) * 2000 + total, total * 2) / 10
