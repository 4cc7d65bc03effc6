"""Tests for exact deduplication and its radix trie against dict-based references."""

import operator
import random
import re
from collections import Counter, defaultdict
from hashlib import sha256

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from xxhash import xxh32_intdigest

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_sorted_rows
from tunemill.llm.exact_dedup import deduplicate, find_duplicates
from tunemill.llm.radix_trie import RadixTrie

KEYS = st.lists(st.text("ab", max_size=6).map(str.encode), max_size=40)


@given(KEYS)
def test_trie_counts_match_counter(keys):
    trie = RadixTrie(operator.add)
    for key in keys:
        trie.insert(key, 1)
    assert sorted(trie.drain()) == sorted(Counter(keys).items())
    assert trie.size_bytes == 0


@given(KEYS, KEYS, st.text("ab", max_size=3).map(str.encode))
def test_spill_preserves_counts_and_retains_given_prefix(
    keys_before, keys_after, prefix
):
    trie = RadixTrie(operator.add)
    for key in keys_before:
        trie.insert(key, 1)
    spilled = dict(trie.spill(0, prefix))
    retained_keys = {
        key for key in keys_before if key.startswith(prefix) or prefix.startswith(key)
    }
    assert spilled.keys() == set(keys_before) - retained_keys
    for key in keys_after:
        trie.insert(key, 1)
    assert Counter(spilled) + Counter(dict(trie.drain())) == Counter(
        keys_before + keys_after
    )


def reference_find_duplicates(texts):
    groups = defaultdict(list)
    for doc_id, text in enumerate(texts):
        groups[re.sub("[ \t-\r]", "", text or "")].append(doc_id)
    for content, members in groups.items():
        canonical_id = min(
            members, key=lambda member: (-len(texts[member] or ""), member)
        )
        digest = sha256(content.encode()).hexdigest()
        yield from (
            (member, canonical_id, len(members), member == canonical_id, digest)
            for member in members
        )


def find_hash_collision():
    """Return two distinct texts with the same length and content hash."""
    texts_by_hash = {}
    for number in range(10**7):
        text = sha256(str(number).encode()).hexdigest()[:20]
        if (
            other := texts_by_hash.setdefault(xxh32_intdigest(text.encode()), text)
        ) != text:
            return [other, text]


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("trie_bytes", [1, 5000, 1 << 25])
def test_groups_match_reference_at_any_spill_threshold(spark, trie_bytes):
    rng = random.Random(2)
    texts = ["".join(rng.choices("aé \n\u00a0", k=size % 6)) for size in range(500)]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *find_hash_collision() * 9,
        *[generate_prose(3)] * 300,
    ]
    rng.shuffle(texts)
    result_df = find_duplicates(make_documents(spark, texts), trie_bytes=trie_bytes)
    assert_same_rows(
        collect_sorted_rows(result_df), list(reference_find_duplicates(texts))
    )


def test_handles_null_ids_duplicate_ids_and_conflicting_columns(spark):
    ids = [None, 5, 1, 1, 2, 2, 3, None, None]
    texts = ["a b", "a\tb", "twice", "twice", "own", "lost", "l ost", "nobody's", None]
    docs = with_conflicting_columns(make_documents(spark, texts, ids))
    assert_same_rows(
        collect_sorted_rows(find_duplicates(docs).drop("text_sha256")),
        [
            (None, 5, 2, False),
            (5, 5, 2, True),
            (2, 2, 1, True),
            (2, 3, 2, False),
            (3, 3, 2, True),
        ]
        + [(1, 1, 2, True), (None, None, 1, True)] * 2,
    )
    expected_df = docs.filter(
        F.isnull("text") | ~F.col("text").isin("a b", "lost")
    ).distinct()
    deduplicated_df = deduplicate(docs)
    assert deduplicated_df.columns == docs.columns and collect_sorted_rows(
        deduplicated_df
    ) == collect_sorted_rows(expected_df)


def test_handles_empty_input(spark):
    assert find_duplicates(make_documents(spark, [])).isEmpty()
    assert deduplicate(make_documents(spark, [])).isEmpty()
