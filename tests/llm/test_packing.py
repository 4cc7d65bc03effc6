"""Test sequence packing against the tokenizers library and a reference bin-packing algorithm."""

import random
import re
import struct
import zlib
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows
from tunemill.errors import SettingsError
from tunemill.llm.byte_bpe import STABLE_CHARACTERS, ByteBpe, tokenizer_path
from tunemill.llm.corpus import DOCUMENTS
from tunemill.llm.packing import assemble_sequences, chunk_documents, pack
from tunemill.llm.packing_plan import plan_patterns, plan_slots
from tunemill.llm.queries import BYTE_TOKENIZER, packed_sequences, packing_layout
from tunemill.operators.reshape import create_local_df


@pytest.fixture(scope="module")
def library_ids():
    reference_tokenizer = Tokenizer.from_file(tokenizer_path(BYTE_TOKENIZER))
    return lambda text: reference_tokenizer.encode(
        text or "", add_special_tokens=False
    ).ids


@pytest.fixture(scope="module")
def tokenizer():
    return ByteBpe(tokenizer_path(BYTE_TOKENIZER))


def test_token_ids_match_library_for_whitespace_and_special_tokens(
    tokenizer, library_ids
):
    rng = random.Random(9)
    whitespace = "    \n\n\t\x1c\x85\u00a0\u1680\u2003\u205f\u3000"
    fragments = [*whitespace, *"aéà1.'", "'s", "the", "<|endoftext|>"]
    texts = [
        "".join(rng.choices(fragments, k=size % 14)) for size in range(20_000)
    ] + EDGE_CASE_TEXTS
    stable_chars = re.findall(STABLE_CHARACTERS, "".join(map(chr, range(0xD800))))
    texts += [f" a{char}1{char}.{char}'s\n{char}" for char in stable_chars]
    assert tokenizer.encode(pa.array(texts)).to_pylist() == list(
        map(library_ids, texts)
    )


@settings(deadline=None)
@given(st.lists(st.text(), max_size=10))
def test_token_ids_match_library_for_arbitrary_text(tokenizer, library_ids, texts):
    encoded = tokenizer.encode(pa.array(texts, pa.string()))
    assert encoded.to_pylist() == list(map(library_ids, texts))


def test_rejects_unsupported_tokenizer_type():
    with pytest.raises(SettingsError, match="not a plain byte-level BPE"):
        ByteBpe(tokenizer_path("word_bpe_49k.json"))


def reference_bin_packing(lengths, capacity):
    """Pack items one at a time and return the sorted bin loads."""
    large_items = sorted(
        (length for length in lengths if 3 * length > capacity), reverse=True
    )
    loads = []
    while large_items:
        loads.append(large_items.pop(0))
        if candidates := [
            length for length in large_items if loads[-1] + length <= capacity
        ]:
            large_items.remove(candidates[0])
            loads[-1] += candidates[0]
    for length in sorted(
        (length for length in lengths if 3 * length <= capacity), reverse=True
    ):
        if candidates := [load for load in loads if load + length <= capacity]:
            loads[loads.index(max(candidates))] += length
        else:
            loads.append(length)
    return sorted(loads)


@settings(max_examples=500)
@given(st.lists(st.integers(1, 30), max_size=80))
def test_plan_matches_reference_bin_packing(lengths):
    patterns = plan_patterns(Counter(lengths), 30)
    loads = [30 - pattern.gap for pattern in patterns for _ in range(pattern.bins)]
    assert sorted(loads) == reference_bin_packing(lengths, 30)
    assert {slot.length: slot.end_rank for slot in plan_slots(patterns)} == Counter(
        lengths
    )


def test_plan_size_is_bounded_for_large_chunk_counts():
    rng = random.Random(10)
    counts = {length: rng.randrange(10**12) for length in range(1, 1025)}
    assert len(list(plan_slots(plan_patterns(counts, 1024)))) < 20 * 1024


def assert_valid_packing(rows, texts, library_ids):
    """Assert that the rows chunk and pack exactly these texts, and return the sequence count."""
    expected = []
    for doc_id, text in texts:
        ids = [*library_ids(text), 2]
        boundaries = sorted({0, *range(len(ids), 0, -1024)})
        for chunk_index, (start, end) in enumerate(
            zip(boundaries, boundaries[1:], strict=False)
        ):
            checksum = zlib.crc32(struct.pack(f"<{end - start}I", *ids[start:end]))
            expected.append((doc_id, chunk_index, start, end - start, checksum))
    assert Counter(row[:5] for row in rows) == Counter(expected)

    seq_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == seq_lengths[row.sequence_id]
        seq_lengths[row.sequence_id] += row.length
    assert max(seq_lengths.values()) <= 1024 and seq_lengths.keys() == set(
        range(len(seq_lengths))
    )
    return len(seq_lengths)


def test_packs_sample_documents_with_minimal_padding(spark, sample_dir, library_ids):
    rows = packed_sequences(spark, sample_dir).collect()
    texts = DOCUMENTS.read(spark, sample_dir).select("doc_id", "text").collect()
    num_sequences = assert_valid_packing(rows, texts, library_ids)
    assert num_sequences == len(
        reference_bin_packing([row.length for row in rows], 1024)
    )
    assert num_sequences < 1.02 * sum(row.length for row in rows) / 1024


@pytest.mark.usefixtures("as_if_large")
def test_handles_edge_cases_exact_fits_duplicates_and_conflicting_columns(
    spark, library_ids
):
    texts = [
        *EDGE_CASE_TEXTS,
        *(" the" * size for size in (1022, 1023, 1024, 2047)),
        *[generate_prose(1)] * 60,
    ]
    ids = [*range(len(texts) - 60), *[None, 99] * 30]
    docs = with_conflicting_columns(make_documents(spark, texts, ids))
    assert_valid_packing(
        packing_layout(docs).collect(), zip(ids, texts, strict=True), library_ids
    )
    assert packing_layout(make_documents(spark, [])).isEmpty()


def test_assembled_sequences_keep_documents_intact(spark, library_ids):
    texts = [generate_prose(seed, 1 + seed % 12) for seed in range(40)]
    chunks_df = chunk_documents(
        make_documents(spark, texts), tokenizer_path(BYTE_TOKENIZER), 64, 50256
    )
    actual = []
    for sequence in assemble_sequences(pack(chunks_df, 64)).collect():
        ids = [token for (token,) in struct.iter_unpack("<I", sequence.ids)]
        ends = [*sequence.offsets[1:], len(ids)]
        actual += [
            ids[start:end] for start, end in zip(sequence.offsets, ends, strict=True)
        ]
    assert sorted(actual) == sorted([*library_ids(text), 50256] for text in texts)


def test_pack_is_partition_independent_preserves_columns_and_rejects_oversized_chunks(
    spark,
):
    rows = [(doc_id, 0, 1 + doc_id * 7 % 10) for doc_id in range(200)]
    chunks_df = with_conflicting_columns(
        create_local_df(spark, rows, "doc_id INT, piece INT, length INT")
    )
    packed_df = pack(chunks_df.repartition(1), 10)
    assert collect_sorted_rows(packed_df) == collect_sorted_rows(
        pack(chunks_df.repartition(7), 10)
    )
    assert sorted(packed_df.columns) == sorted(chunks_df.columns)
    with pytest.raises(ValueError, match="20 pieces have no length from 1 to 9"):
        pack(chunks_df, 9)
