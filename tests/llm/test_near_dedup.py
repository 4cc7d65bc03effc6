"""Tests for near-duplicate detection against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents,
    replace_random_words,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_sorted_rows
from tunemill.llm import hamming_join
from tunemill.llm.hamming_join import SimilarityConfig
from tunemill.llm.minhash import HammingIndex, hash_shingles
from tunemill.llm.near_dedup import fuzzy_deduplicate, find_near_duplicates


def brute_force_near_duplicates(texts):
    shingle_sets = []
    for text in texts:
        words = (text or "").encode().lower().split()
        shingle_sets.append(
            {
                tuple(words[start : start + 5])
                for start in range(max(len(words) - 4, bool(words)))
            }
        )
    components = [{doc_id} for doc_id in range(len(texts))]
    for (left_id, left), (right_id, right) in combinations(enumerate(shingle_sets), 2):
        intersection_size = len(left & right)
        if left and 100 * intersection_size >= 75 * (
            len(left) + len(right) - intersection_size
        ):
            for member in (merged := components[left_id] | components[right_id]):
                components[member] = merged
    return [
        (i, len(shingle_sets[i]), min(components[i]), i == min(components[i]))
        for i in range(len(texts))
    ]


def numbered_words(prefix, start, stop):
    return " ".join(f"{prefix}{number}" for number in range(start, stop))


def get_reported_rows(index, matrix):
    matches = index.close_rows(matrix, labels=np.arange(len(matrix)))
    return [candidate for _, candidates in matches for candidate in candidates]


def make_corpus():
    rng = random.Random(3)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        replace_random_words(EDGE_CASE_TEXTS[-1], 0, 300),
        "ONE two",
        "one\nTwo",
        "É",
        "é",
    ]
    # A pair exactly at the threshold, a pair just below it, and a chain whose ends do not overlap.
    texts += [numbered_words("on", 0, 79), numbered_words("on", 0, 104)]
    texts += [numbered_words("under", 0, 78), numbered_words("under", 0, 104)]
    texts += [
        numbered_words("chain", start, start + 104) for start in range(0, 200, 10)
    ]
    texts += [
        replace_random_words(generate_prose(seed % 20), seed, rng.randint(0, 3))
        for seed in range(80)
    ]
    texts += [
        replace_random_words(generate_prose(99, 140), seed, rng.randint(0, 6))
        for seed in range(150)
    ]
    texts += [
        generate_prose(98, 60) + " " + generate_prose(seed, 5 + seed % 20)
        for seed in range(200, 240)
    ]
    rng.shuffle(texts)
    return texts


def test_components_match_brute_force(spark):
    texts = make_corpus()
    assert_same_rows(
        collect_sorted_rows(find_near_duplicates(make_documents(spark, texts))),
        brute_force_near_duplicates(texts),
    )


@pytest.mark.usefixtures("as_if_large")
def test_splitting_oversized_buckets_preserves_components(spark):
    texts = make_corpus()
    small_block_config = SimilarityConfig(block_shingles=1600, block_documents=8)
    result_df = find_near_duplicates(make_documents(spark, texts), small_block_config)
    assert_same_rows(collect_sorted_rows(result_df), brute_force_near_duplicates(texts))


@pytest.fixture
def sweeps(monkeypatch):
    """Record the tile sizes for each pass of the similarity join."""
    tile_sizes = []

    def record_tile_sizes(tiles, *args, original_confirm=hamming_join._confirm):
        tile_sizes.append(
            [size for *_, size in tiles.groupBy("anchor", "part").count().collect()]
        )
        return original_confirm(tiles, *args)

    monkeypatch.setattr(hamming_join, "_confirm", record_tile_sizes)
    return tile_sizes


def test_avoids_all_pairs_comparison_for_near_duplicates_and_shared_passages(
    spark, sweeps
):
    texts = [
        replace_random_words(generate_prose(4, 150), seed, 1) for seed in range(300)
    ]
    texts += [
        f"{generate_prose(5, 90)} {numbered_words(f'own{seed}-', 0, 30)}"
        for seed in range(300)
    ]
    result_df = find_near_duplicates(
        make_documents(spark, texts), SimilarityConfig(block_documents=20)
    )
    assert collect_sorted_rows(
        result_df.groupBy("component_id").count().filter("count > 1")
    ) == [(0, 300)]
    first_pass, second_pass = sweeps
    assert (
        max(first_pass) < 50 and sum(first_pass) < 15 * len(texts) and not second_pass
    )


def test_finds_single_edge_to_large_component_using_small_tiles(spark, sweeps):
    texts = [f"{numbered_words('w', 0, 104)} own{seed}" for seed in range(1500)]
    # Add a longer member, a text that matches only that member, and one just below the threshold.
    texts += [
        numbered_words("w", *bounds) for bounds in ((0, 130), (0, 165), (27, 104))
    ]
    result_df = find_near_duplicates(
        make_documents(spark, texts), SimilarityConfig(small_block_documents=16)
    )
    assert collect_sorted_rows(result_df.groupBy("component_id").count()) == [
        (0, 1502),
        (1502, 1),
    ]
    first_pass, second_pass = sweeps
    assert (
        second_pass
        and max(first_pass + second_pass) < 50
        and sum(first_pass + second_pass) < 10 * len(texts)
    )


@pytest.mark.parametrize(
    "index",
    [HammingIndex(), HammingIndex(6, 7, 2, bits=8), HammingIndex(9, 4, 0, bits=1)],
)
def test_pairs_within_radius_share_a_key_and_are_reported_once(index):
    rng = np.random.default_rng(5)
    length = index.chunks * index.chunk_length
    # Worst case: give every chunk one mismatch more than allowed, then remove a single mismatch.
    positions = np.arange(length).reshape(index.chunks, -1)
    for _ in range(100):
        mismatch_positions = rng.permuted(positions, axis=1)[
            :, : index.chunk_errors + 1
        ].ravel()
        pair = np.tile(
            rng.integers(2**index.bits, size=length, dtype=np.uint16), (2, 1)
        )
        pair[1, rng.permutation(mismatch_positions)[: index.radius]] ^= 1
        assert len(np.intersect1d(*index.keys(pair))) > 0
        assert get_reported_rows(index, pair) == [1]


@pytest.mark.parametrize(("distance", "reported"), [(48, [1]), (56, [1]), (57, [])])
def test_pair_sharing_a_key_is_reported_within_distance_tolerance(distance, reported):
    index = HammingIndex()
    pair = np.zeros((2, 120), np.uint16)
    pair[1, -distance:] = 1
    assert get_reported_rows(index, pair) == reported


def test_pairs_at_jaccard_threshold_fall_within_hamming_radius():
    index, distances = HammingIndex(), []
    for seed in range(1000):
        texts = (numbered_words(f"w{seed}-", 0, size).encode() for size in (79, 104))
        left, right = index.matrix(
            b"".join(index.signature(hash_shingles(t, 5)) for t in texts)
        )
        distances.append((left != right).sum())
    assert np.mean(distances) == pytest.approx(30, abs=0.5)
    assert np.std(distances) == pytest.approx(4.74, abs=0.4)
    assert np.mean(np.array(distances) <= index.radius) >= 0.998


def test_handles_null_ids_duplicate_ids_and_conflicting_columns(spark):
    text = generate_prose(6)
    ids = [4, 4, 9, None, None, 2, 3]
    texts = [text, text, replace_random_words(text, 0, 1), text, "lone", "", ""]
    docs = with_conflicting_columns(make_documents(spark, texts, ids))
    assert_same_rows(
        collect_sorted_rows(find_near_duplicates(docs).drop("n_shingles")),
        [
            (4, 4, True),
            (4, 4, True),
            (9, 4, False),
            (None, 4, False),
            (None, None, True),
        ]
        + [(2, 2, True), (3, 3, True)],
    )
    deduplicated_df = fuzzy_deduplicate(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted_rows(deduplicated_df) == collect_sorted_rows(
        docs.filter("doc_id < 9 OR text = 'lone'").distinct()
    )


def test_handles_empty_input(spark):
    assert find_near_duplicates(make_documents(spark, [])).isEmpty()
