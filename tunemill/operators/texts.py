"""DataFrame operators for string columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunemill.functions.columns import quoted, text_columns
from tunemill.functions.missing import is_null_marker_sql
from tunemill.functions.text import name_key, pieces, strip, stripped_pieces
from tunemill.operators.reshape import evaluate_once, melt


def lowercase_string_columns(df: DataFrame) -> DataFrame:
    """Lowercase every string column, including IDs."""
    return df.withColumns({name: F.lower(quoted(name)) for name in text_columns(df)})


def strip_columns(df: DataFrame, *columns: str) -> DataFrame:
    """Strip leading and trailing Unicode whitespace from the given columns."""
    return df.withColumns({name: strip(name) for name in columns})


def with_name_key(
    df: DataFrame, column: str, key_column: str = "name_key"
) -> DataFrame:
    """Add the normalized name from ``column`` as ``key_column`` and drop rows where it is null."""
    return evaluate_once(df, **{key_column: name_key(column)}).filter(
        F.isnotnull(key_column)
    )


def melt_non_missing(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot into ``column_name`` and string ``value`` rows, dropping missing values."""
    return melt(df, columns, keep).filter(f"NOT {is_null_marker_sql('value')}")


def split_tokens(
    df: DataFrame,
    columns: Sequence[str],
    keep: Sequence[str] = (),
    *,
    separator: str = ",",
    trim: bool = False,
) -> DataFrame:
    """Explode delimited strings into ``column_name``, ``token_no`` and ``token`` rows.

    Tokens are unchanged by default. With ``trim``, they are stripped and empty ones are dropped.
    """
    split_fn = stripped_pieces if trim else pieces
    tokens = F.posexplode(split_fn("value", separator)).alias("token_no", "token")
    return melt_non_missing(df, columns, keep).select(*keep, "column_name", tokens)
