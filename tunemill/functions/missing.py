"""Missing value handling: nulls, NaNs and the null markers written by CSV tools."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType, StructField

from tunemill.functions.columns import quoted, sql_text

# Strings treated as missing values. Matching is exact: case-sensitive and without trimming.
NULL_MARKERS = (
    "",
    "N/A",
    "n/a",
    "NA",
    "<NA>",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)


def is_null_marker_sql(expr: str) -> str:
    """Build a SQL predicate that checks whether a string expression is a null marker."""
    # Check the length first: it rules out most strings and is much cheaper than a set lookup.
    length_check = f"octet_length({expr}) <= {max(map(len, NULL_MARKERS))}"
    return f"({length_check} AND {expr} IN ({', '.join(map(sql_text, NULL_MARKERS))}))"


def is_floating(field: StructField) -> bool:
    """Return whether the column is floating point and so can contain NaN or infinity."""
    return isinstance(field.dataType, DoubleType | FloatType)


def is_missing_sql(field: StructField) -> str:
    """Build a SQL predicate matching nulls, NaNs and null markers. It never evaluates to null."""
    name = quoted(field.name)
    if isinstance(field.dataType, StringType):
        return f"({name} IS NULL OR {is_null_marker_sql(name)})"
    if is_floating(field):
        return f"({name} IS NULL OR isnan({name}))"
    return f"({name} IS NULL)"


def is_finite_sql(expr: str) -> str:
    """Build a SQL predicate matching finite numbers. Spark orders NaN above infinity."""
    return f"({expr} > double('-inf') AND {expr} < double('inf'))"


def nullify_markers_sql(expr: str) -> str:
    """Build SQL that converts null markers in a string expression to null."""
    return f"IF({is_null_marker_sql(expr)}, NULL, {expr})"


def nullify_markers(name: str) -> Column:
    """Convert null markers in the named string column to null."""
    return F.expr(nullify_markers_sql(quoted(name)))
