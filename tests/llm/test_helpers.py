"""Tests for the bitmap filter and batch slicing, which bound the operators' resource usage."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.support import collect_sorted_rows, settings
from tunemill.llm.sieve import WORDS_SETTING, BitmapFilter
from tunemill.llm.tasks import iter_slices


@pytest.mark.parametrize(("words", "most_passing"), [(1, 5000), (7, 3000), (4096, 320)])
def test_bitmap_filter_has_no_false_negatives_in_spark_or_tasks(
    spark, words, most_passing
):
    df = spark.range(5000).withColumn("hashed", F.xxhash64("id"))
    with settings(spark, {WORDS_SETTING: str(words)}):
        bitmap_filter = BitmapFilter.of(df.filter("id < 300"), F.col("hashed"))
    split_dfs = bitmap_filter.split(df, F.col("hashed"))
    matched_ids, unmatched_ids = (
        {row[0] for row in collect_sorted_rows(split_df)} for split_df in split_dfs
    )
    assert set(range(300)) <= matched_ids and len(matched_ids) <= most_passing
    assert (
        unmatched_ids == set(range(5000)) - matched_ids
        and bitmap_filter.words.count() <= words
    )
    hashes = df.orderBy("id").toArrow()["hashed"].to_numpy()
    assert (
        set(np.flatnonzero(bitmap_filter.for_tasks().may_hold(hashes))) == matched_ids
    )


def test_slices_are_bounded_without_splitting_values():
    texts = pa.array([*["a" * 40, None] * 20, "b" * 5000, "", *["c" * 40] * 20])
    chunks = [chunk.to_pylist() for chunk in iter_slices(texts, 200)]
    assert sum(chunks, []) == texts.to_pylist()
    *other_sizes, largest_size = sorted(
        sum(len(text or "") for text in chunk) for chunk in chunks
    )
    assert max(other_sizes) <= 200 and 5000 <= largest_size <= 5200
    assert not list(iter_slices(texts[:0]))
