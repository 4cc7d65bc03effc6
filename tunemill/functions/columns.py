"""Helpers for referencing and selecting columns.

Expressions applied to every column of a table are written as SQL strings, so that building them
takes one JVM call instead of dozens.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(column) if isinstance(column, str) else column


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, so it can contain dots, spaces and hyphens."""
    return "`" + name.replace("`", "``") + "`"


def sql_text(text: str) -> str:
    """Escape and quote a string as a SQL literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def columns_except(df: DataFrame, *excluded: str) -> list[str]:
    """Return the column names not in ``excluded``, in schema order."""
    return [name for name in df.columns if name not in excluded]


def text_columns(df: DataFrame) -> list[str]:
    """Return the names of the string columns, in schema order."""
    return [field.name for field in df.schema if isinstance(field.dataType, StringType)]


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of the numeric columns, in schema order. Booleans are excluded."""
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]
