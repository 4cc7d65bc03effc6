"""Tests for connected components and fuzzy matching against brute-force results."""

import random
from itertools import product

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, collect_sorted_rows, settings
from tunemill.operators import near_match
from tunemill.operators.components import connected_components
from tunemill.operators.near_match import one_edit_join, match_signatures
from tunemill.operators.reshape import create_local_df
from tunemill.runtime import materialize

pytestmark = pytest.mark.usefixtures("as_if_large")

NODES = [f"n{i:03d}" for i in range(300)]
_RANDOM = random.Random(11)
GRAPHS = {
    "no edges": [],
    "sorted chain": list(zip(NODES, NODES[1:], strict=False)),
    "hub": [(NODES[150], node) for node in NODES[100:]],
    "sparse": [tuple(_RANDOM.choices(NODES, k=2)) for _ in range(200)],
}


@pytest.mark.parametrize("edges", GRAPHS.values(), ids=GRAPHS)
def test_connected_components_match_brute_force(spark, edges):
    reachable = {node: {node} for node in NODES}
    for a, b in edges:
        component = reachable[a] | reachable[b]
        reachable.update(dict.fromkeys(component, component))
    members = set(NODES[1::2])
    expected = [
        (node, min(reachable[node] & members), len(reachable[node] & members))
        for node in members
    ]

    components_df = connected_components(
        create_local_df(spark, [(node,) for node in members], "node STRING"),
        create_local_df(spark, edges, "a STRING, b STRING"),
    )
    assert_same_rows(collect_sorted_rows(components_df), expected)


def is_one_edit_apart(a, b):
    shorter, longer = sorted((a, b), key=len)
    if len(shorter) == len(longer):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(longer) == len(shorter) + 1 and any(
        longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer))
    )


def test_one_edit_join_finds_all_pairs_across_string_lengths(spark):
    texts = [
        "".join(chars)
        for length in range(1, 5)
        for chars in product("aá🎵", repeat=length)
    ]
    long_text = "".join(_RANDOM.choices("abc", k=1500))
    texts += [
        long_text,
        long_text[1:],
        long_text + "x",
        long_text[:700] + "x" + long_text[701:],
        f"x{long_text[1:-1]}x",
    ]
    left = _RANDOM.sample(texts[:-5], 70) + texts[-5:]
    right = texts
    pairs_df = one_edit_join(
        create_local_df(spark, [(text,) for text in left], "a STRING"),
        "a",
        create_local_df(spark, [(text,) for text in right], "b STRING"),
        "b",
    )
    expected = [pair for pair in product(left, right) if is_one_edit_apart(*pair)]
    assert_same_rows(collect_sorted_rows(pairs_df), expected)


def test_hot_signature_pairs_are_distributed_across_partitions(spark):
    left_df, right_df = (
        create_local_df(
            spark,
            [(f"name {chr(base_codepoint + i)}",) for i in range(150)],
            "text STRING",
        )
        for base_codepoint in (0x4E00, 0x5E00)
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        partition_ids_df = match_signatures(left_df, right_df).select(
            F.spark_partition_id().alias("task")
        )
        partition_sizes = [
            count
            for _, count in collect_sorted_rows(
                partition_ids_df.groupBy("task").count()
            )
        ]
    assert (
        sum(partition_sizes) == 150 * 150
        and max(partition_sizes) < sum(partition_sizes) / 5
    )


def test_matches_very_long_strings_without_quadratic_cost(spark):
    text = "".join(_RANDOM.choices("aáb", k=400_000))
    left_df = create_local_df(spark, [(text,)], "a STRING")
    right_df = create_local_df(spark, [(text[:1234] + text[1235:],)], "b STRING")
    assert one_edit_join(left_df, "a", right_df, "b").count() == 1


def collect_one_edit_pairs(spark, left, right):
    left_df = create_local_df(spark, [(text,) for text in left], "a STRING")
    right_df = create_local_df(spark, [(text,) for text in right], "b STRING")
    return collect_sorted_rows(one_edit_join(left_df, "a", right_df, "b"))


@pytest.fixture
def stored_letters(monkeypatch):
    """Capture the DataFrames (one row per character) materialized during fuzzy matching."""
    materialized_dfs = []

    def materialize_spy(df):
        chars_df = materialize(df)
        materialized_dfs.append(chars_df)
        return chars_df

    monkeypatch.setattr(near_match, "materialize", materialize_spy)
    return materialized_dfs


def test_non_candidate_strings_are_not_exploded_into_characters(spark, stored_letters):
    left = ["night owls", "the quiet hours"]
    right = ["night owl", "night trains", "brass section"]
    assert collect_one_edit_pairs(spark, left, right) == [("night owls", "night owl")]
    assert sorted(chars_df.count() for chars_df in stored_letters) == [9, 10]


def test_character_rows_are_distributed_across_partitions_for_small_inputs(
    spark, stored_letters
):
    texts = [f"the band {i:03d}" for i in range(80)]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "true"}):
        assert len(
            collect_one_edit_pairs(spark, [f"{text}!" for text in texts], texts)
        ) == len(texts)
    assert len(stored_letters) == 2
    for chars_df in stored_letters:
        partition_sizes = [
            count
            for _, count in collect_sorted_rows(
                chars_df.groupBy(F.spark_partition_id()).count()
            )
        ]
        assert max(partition_sizes) < sum(partition_sizes) / 2


def test_finds_isolated_pairs_at_every_edit_position(spark):
    edits = [
        (length, position, num_deleted, num_inserted)
        for length in range(1, 11)
        for num_deleted, num_inserted in [(1, 1), (1, 0), (0, 1)]
        for position in range(length - num_deleted + 1)
        if length - num_deleted + num_inserted
    ]
    # Use a disjoint character set per pair so that no pair becomes a candidate through another.
    pairs = []
    for pair_index, (length, position, num_deleted, num_inserted) in enumerate(edits):
        new_char, *chars = (
            chr(0x20000 + 16 * pair_index + i) for i in range(length + 1)
        )
        text = "".join(chars)
        pairs.append(
            (
                text[:position]
                + new_char * num_inserted
                + text[position + num_deleted :],
                text,
            )
        )
    left, right = zip(*pairs, strict=True)
    expected = [pair for pair in product(left, right) if is_one_edit_apart(*pair)]
    assert set(pairs) <= set(expected)
    assert_same_rows(collect_one_edit_pairs(spark, left, right), expected)


@pytest.mark.parametrize(
    ("left", "right", "expected"),
    [([], ["a"], []), ([None, "", "ab"], [None, "a", "ab"], [("", "a"), ("ab", "a")])],
)
def test_one_edit_join_handles_empty_input_nulls_and_empty_strings(
    spark, left, right, expected
):
    assert collect_one_edit_pairs(spark, left, right) == expected
