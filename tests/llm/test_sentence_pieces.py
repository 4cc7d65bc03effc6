"""Test suffix-array encoding against the sentencepiece library, including round trips."""

import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows
from tunemill.errors import SettingsError
from tunemill.llm.byte_bpe import tokenizer_path
from tunemill.llm.corpus import DOCUMENTS
from tunemill.llm.piece_model import PieceModel
from tunemill.llm.queries import PIECE_MODEL, sentence_piece_ids
from tunemill.llm.sentence_pieces import SentencePieceTokenizer
from tunemill.llm.suffix_array import find_occurrences, build_suffix_array
from tunemill.operators.reshape import create_local_df


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=tokenizer_path(PIECE_MODEL))


@pytest.fixture(scope="module")
def model():
    return PieceModel(tokenizer_path(PIECE_MODEL))


@pytest.fixture(scope="module")
def pieces(spark):
    return SentencePieceTokenizer(spark, tokenizer_path(PIECE_MODEL))


@given(
    st.lists(st.sampled_from([0, 1, 1, 1, 300]), min_size=1, max_size=200),
    st.integers(1, 90),
)
def test_suffix_array_is_sorted_to_given_depth(symbols, depth):
    suffix_array = build_suffix_array(np.array(symbols, np.uint16), depth).tolist()
    assert sorted(suffix_array) == list(range(len(symbols)))
    prefixes = [symbols[start : start + depth] for start in suffix_array]
    assert prefixes == sorted(prefixes)


@given(st.lists(st.sampled_from([0, 1, 2, 256]), min_size=1, max_size=60))
def test_finds_all_occurrences(symbols):
    patterns = [[1], [256], [1, 1], [1, 256], [2, 1, 2], [256, 256, 256]]
    padded = np.array([(pattern + [0, 0])[:3] for pattern in patterns], np.uint16)
    matches = zip(*find_occurrences(np.array(symbols, np.uint16), padded), strict=True)
    assert sorted(matches) == [
        (pattern_index, start)
        for pattern_index, pattern in enumerate(patterns)
        for start in range(len(symbols))
        if symbols[start : start + len(pattern)] == pattern
    ]


def test_token_ids_match_library_for_ties_and_long_merges(model, library):
    rng = random.Random(7)
    vocabulary = [library.id_to_piece(i) for i in range(259, library.get_piece_size())]
    texts = ["".join(rng.choices(vocabulary, k=5)) for _ in range(20_000)]
    texts += ["".join(rng.choices("  -=*aeln▁", k=size % 50)) for size in range(5000)]
    texts += [
        unit * size + "x" for unit in (" ", "-", "a", "ab", "\n") for size in range(70)
    ]
    assert model.encode(pa.array(texts)).to_pylist() == library.encode(texts)


@settings(deadline=None, max_examples=60)
@given(st.lists(st.text(), max_size=20))
def test_encode_matches_library_and_round_trips_for_arbitrary_text(
    model, library, texts
):
    ids = model.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [library.encode(text) for text in texts]
    assert model.decode(ids) == [text.replace("▁", " ") for text in texts]


def test_decode_matches_library_for_arbitrary_ids(model, library):
    rng = random.Random(8)
    candidate_ids = [0, 1, 2, 35, *range(131, 355)]
    id_lists = [rng.choices(candidate_ids, k=1 + size % 9) for size in range(2000)]
    assert model.decode(pa.array(id_lists)) == library.decode(id_lists)


def test_rejects_unsupported_model_type(tmp_path):
    # Patch the model type from BPE to unigram. The field precedes the vocabulary size (32,000).
    model_bytes = Path(tokenizer_path(PIECE_MODEL)).read_bytes()
    patched_bytes = model_bytes.replace(
        b"\x18\x02\x20\x80\xfa\x01", b"\x18\x01\x20\x80\xfa\x01"
    )
    (tmp_path / "unigram.model").write_bytes(patched_bytes)
    with pytest.raises(SettingsError, match="not a plain BPE model"):
        PieceModel(str(tmp_path / "unigram.model"))


def test_edge_case_texts_round_trip_through_spark(spark, pieces, library):
    texts = [*EDGE_CASE_TEXTS, "a▁b"]
    encoded_df = pieces.encode(make_documents(spark, texts))
    encoded = collect_by_id(encoded_df)
    decoded = collect_by_id(pieces.decode(encoded_df))
    for doc_id, text in enumerate(text or "" for text in texts):
        assert encoded[doc_id].ids == library.encode(text)
        assert (
            encoded[doc_id].lossless
            == (decoded[doc_id].text == text)
            == (text != "a▁b")
        )


def test_handles_null_and_duplicate_ids_conflicting_columns_and_empty_input(
    spark, pieces
):
    docs = with_conflicting_columns(
        make_documents(spark, ["a", "a", "b"], [1, 1, None])
    )
    assert collect_sorted_rows(pieces.decode(pieces.encode(docs))) == [
        (1, "a"),
        (1, "a"),
        (None, "b"),
    ]
    assert pieces.decode(pieces.encode(make_documents(spark, []))).isEmpty()
    invalid_rows = [(0, None), (1, [264, None, -1, 10**10])]
    invalid_df = create_local_df(spark, invalid_rows, "doc_id INT, ids ARRAY<LONG>")
    assert collect_sorted_rows(pieces.decode(invalid_df)) == [
        (0, ""),
        (1, "a ⁇  ⁇  ⁇ "),
    ]


def test_token_ids_match_library_for_sample_documents(spark, sample_dir, library):
    encoded = collect_by_id(sentence_piece_ids(spark, sample_dir))
    for doc in DOCUMENTS.read(spark, sample_dir).collect():
        assert (
            encoded[doc.doc_id].ids == library.encode(doc.text)
            and encoded[doc.doc_id].lossless
        )
