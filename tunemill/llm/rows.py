"""Helpers for applying operator results to input rows with an arbitrary schema.

Results are joined on ``row_key``, a composite of the id and a hash of the text, so they match the
right row even when ids are null or duplicated. Input columns are wrapped in a single struct during
the join to avoid column name collisions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunemill.functions.columns import quoted
from tunemill.llm.sieve import BitmapFilter


def column(name: str) -> Column:
    """Return a column by its literal name, which may contain dots or spaces."""
    return F.col(quoted(name))


def text_or_empty(name: str) -> Column:
    """Cast the column to string, replacing null with an empty string."""
    return F.coalesce(column(name).cast("string"), F.lit(""))


def row_key(id_column: str, text_column: str) -> Column:
    """Build a composite key of ``id`` and ``text_hash``. Duplicate rows share the same key."""
    text_hash = F.xxhash64(text_or_empty(text_column)).alias("text_hash")
    return F.struct(column(id_column).cast("long").alias("id"), text_hash).alias(
        "row_key"
    )


def split_rows(
    docs: DataFrame, key: Column, results: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``docs`` into rows that may match ``results`` and rows that definitely do not.

    Both outputs have the columns ``row`` and ``row_key``.
    """
    wrapped = docs.select(F.struct("*").alias("row"), key)
    key_hash = F.xxhash64("row_key")
    return BitmapFilter.of(results, key_hash).split(wrapped, key_hash)


def unwrap_rows(*parts: DataFrame) -> DataFrame:
    """Union the two outputs of ``split_rows``, restoring the original columns."""
    first, second = (part.select("row.*") for part in parts)
    return first.union(second)


def drop_rows(docs: DataFrame, key: Column, to_drop: DataFrame) -> DataFrame:
    """Drop the rows of ``docs`` whose ``row_key`` is in ``to_drop``."""
    candidates, unmatched = split_rows(docs, key, to_drop)
    return unwrap_rows(
        candidates.join(to_drop.select("row_key"), "row_key", "left_anti"), unmatched
    )


def drop_duplicate_rows(
    docs: DataFrame, key: Column, duplicates: DataFrame
) -> DataFrame:
    """Deduplicate ``docs`` by dropping the ``duplicates`` that are not marked ``kept``.

    ``duplicates`` must list every row that has a duplicate. Kept rows that share a ``row_key`` are
    reduced to one row.
    """
    candidates, unmatched = split_rows(docs, key, duplicates)
    to_drop = duplicates.filter(~F.col("kept")).select("row_key")
    return unwrap_rows(
        candidates.join(to_drop, "row_key", "left_anti").dropDuplicates(["row_key"]),
        unmatched,
    )
