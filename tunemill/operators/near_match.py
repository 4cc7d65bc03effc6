"""Find all string pairs with a Levenshtein distance of exactly 1, without a cross join.

Two strings differ by a substitution if deleting the same position from both makes them equal, and
by an insertion if one deletion turns the longer into the shorter. Both cases reduce to an equi-join
on deletion signatures. Unlike with blocking or n-grams, a shared signature implies a match, so the
join cost is proportional to its output. Skewed signatures are split across tasks.

Signatures take two rows per character, and most strings have no match. Candidates are therefore
prefiltered using a few blocking keys per string (the ``outline`` column). Signatures are generated
only for strings that share a blocking key with the other side.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunemill.operators.joins import LookupTable, left_join
from tunemill.operators.reshape import sum_counts_by_key
from tunemill.runtime import materialize, shuffle_partitions, run_concurrently

# Substitution signatures are tagged with their 1-based position. These tag insertions/deletions.
_LEFT_IS_LONGER, _RIGHT_IS_LONGER = -1, -2

# Each blocking key omits one of this many segments of the string. With only two segments, a common
# first name could be an entire blocking key.
_NUM_SEGMENTS = 3


def one_edit_join(
    left_df: DataFrame, left_key: str, right_df: DataFrame, right_key: str
) -> DataFrame:
    """Join rows whose keys differ by exactly one inserted, deleted or substituted code point.

    Keys must be non-empty and unique within each DataFrame. Both inputs are scanned three times.
    """

    def delete_char(key: str, pos_col: str) -> Column:
        return F.when(
            F.col(pos_col) > 0, F.overlay(key, F.lit(""), pos_col, 1)
        ).otherwise(F.col(key))

    return (
        match_signatures(left_df.select(left_key), right_df.select(right_key))
        .join(left_df, F.col("_left_id") == F.xxhash64(left_key))
        .join(right_df, F.col("_right_id") == F.xxhash64(right_key))
        .filter(
            delete_char(left_key, "_left_at") == delete_char(right_key, "_right_at")
        )
        .drop("_left_id", "_left_at", "_right_id", "_right_at")
    )


def match_signatures(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Return one row per pair of different string hashes that share a signature.

    Each input has a single string column. ``_left_at`` and ``_right_at`` are the positions to
    delete to make the strings equal, where 0 means no deletion.
    """
    left_df, right_df = _filter_candidates(left_df, right_df)
    left_signatures_df, right_signatures_df = run_concurrently(
        left_df.sparkSession,
        lambda: _deletion_signatures(left_df, _LEFT_IS_LONGER, _RIGHT_IS_LONGER),
        lambda: _deletion_signatures(right_df, _RIGHT_IS_LONGER, _LEFT_IS_LONGER),
    )
    # Use a sort-merge join: size estimates ignore the exploded rows and could trigger a broadcast.
    left_signatures_df = left_signatures_df.toDF(
        "signature", "_left_id", "_left_at"
    ).hint("merge")
    right_signatures_df = right_signatures_df.toDF(
        "signature", "_right_id", "_right_at"
    )
    joined_df = left_join(
        left_signatures_df, [right_signatures_df], ["signature"], ["_left_id"]
    )
    return joined_df.filter("_left_id != _right_id").drop("signature")


def _filter_candidates(left_df: DataFrame, right_df: DataFrame) -> list[DataFrame]:
    """Filter each side to the strings that share a blocking key with the other side.

    No matches are lost: an edit falls within one segment of the right string, so the left string
    has the same prefix before that segment and the same suffix after it.
    """
    sides = {
        "left_rows": _blocking_keys(left_df, (-1, 0, 1)),
        "right_rows": _blocking_keys(right_df, (0,)),
    }
    count_dfs = (
        df.selectExpr("outline", f"1 AS {count_col}") for count_col, df in sides.items()
    )
    shared_keys_df = sum_counts_by_key(count_dfs, ["outline"]).filter(
        "left_rows > 0 AND right_rows > 0"
    )
    key_lookup = LookupTable.of(shared_keys_df, ["outline"])
    joined_dfs = (
        key_lookup.attach_to(df.hint("merge"), ["text"], count_col)
        for count_col, df in sides.items()
    )
    return [
        df.filter("left_rows IS NOT NULL").select("text").distinct()
        for df in joined_dfs
    ]


def _blocking_keys(df: DataFrame, length_offsets: Sequence[int]) -> DataFrame:
    """Return one row per ``text`` and hashed blocking key (``outline``).

    Segment boundaries are computed from the string length plus each of ``length_offsets``.
    """
    length_exprs = [f"(length(text) + {offset}L)" for offset in length_offsets]
    key_exprs = (
        f"""xxhash64({length}, {segment}, left(text, {length} * {segment} div {_NUM_SEGMENTS}),
                     right(text, {length} - {length} * {segment + 1} div {_NUM_SEGMENTS}))"""
        for length in length_exprs
        for segment in range(_NUM_SEGMENTS)
    )
    return df.toDF("text").withColumn(
        "outline", F.explode(F.array(*map(F.expr, key_exprs)))
    )


def _deletion_signatures(df: DataFrame, longer_tag: int, shorter_tag: int) -> DataFrame:
    """Generate (signature, string hash, deleted position) rows in time linear in string length.

    A string's signature is the XOR of its (position, character) hashes. A deletion shifts later
    characters left by one, so all deletion signatures can be derived from two cumulative XORs.
    """
    # An explicit partition count stops AQE from coalescing inputs that are small until exploded.
    chars_df = (
        df.toDF("text")
        .selectExpr("xxhash64(text) AS id", "text")
        .repartition(shuffle_partitions(df.sparkSession), "id")
        .selectExpr("id", "posexplode(split(text, '')) AS (before, letter)")
    )
    char_window = Window.partitionBy("id").orderBy("before")
    prefix_window = char_window.rowsBetween(Window.unboundedPreceding, 0)
    full_window = char_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    char_hash = F.xxhash64(F.col("before") + 1, "letter")
    shifted_hash = F.xxhash64("before", "letter")
    hashes_df = chars_df.select(
        "id",
        (F.col("before") + 1).alias("at"),
        char_hash.alias("own"),
        F.bit_xor(char_hash).over(prefix_window).alias("prefix"),
        F.bit_xor(shifted_hash)
        .over(prefix_window)
        .bitwiseXOR(F.bit_xor(shifted_hash).over(full_window))
        .alias("suffix"),
        (F.lead("letter").over(char_window) == F.col("letter")).alias("runs_on"),
    )
    # Deleting any character in a run gives the same string, so tag only the last as an insertion.
    edits_sql = f"""stack(3, prefix ^ own ^ suffix, at, at,
                         prefix ^ own ^ suffix, IF(runs_on, NULL, {longer_tag}), at,
                         prefix, IF(runs_on IS NULL, {shorter_tag}, NULL), 0)
                AS (rest, tag, gone)"""
    tagged_df = (
        materialize(hashes_df).selectExpr("id", edits_sql).filter("tag IS NOT NULL")
    )
    return tagged_df.select(F.xxhash64("rest", "tag"), "id", "gone")
