"""Test PII detection and redaction. All addresses, numbers and keys here are synthetic."""

import re
import time
from itertools import permutations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows
from tunemill.llm.pii import PiiDetector
from tunemill.llm.pii_mentions import BASE_KINDS, extract_mentions, find_seed_spans
from tunemill.operators.reshape import create_local_df


def extract_digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def passes_luhn(digits):
    doubled = (digit * (1 + index % 2) for index, digit in enumerate(reversed(digits)))
    return sum(value - 9 * (value > 9) for value in doubled) % 10 == 0


REFERENCE_FORMATS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda text: True),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda text: 14 <= len(extract_digits(text)) <= 19
        and passes_luhn(extract_digits(text)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 10 <= len(extract_digits(text)) <= 15,
    ),
}
FRAGMENTS = [
    *"a@._-+ ()é٣1",
    "@b.c",
    "1.2",
    ".255",
    ".256",
    ".007",
    "4111",
    "0000000",
    "+1 555",
]


@settings(max_examples=3000, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_seed_spans_match_validated_reference_formats(text):
    expected = [
        (*match.span(), kind)
        for kind, (pattern, is_valid) in REFERENCE_FORMATS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    assert [
        span for span in find_seed_spans(text) if span.kind in BASE_KINDS
    ] == expected


@pytest.mark.parametrize(
    "numbers", list(permutations(["10.0.0.17", "4111111111111111", "+1 555 555-0100"]))
)
def test_detects_adjacent_numbers_as_separate_seeds(numbers):
    text = " ".join(numbers)
    seeds = {
        text[span.start : span.end] for span, _ in extract_mentions(text) if span.kind
    }
    assert seeds == set(numbers)


@pytest.mark.parametrize("unit", ["a", "1", "1.", "a@", "+1 ", "1 ", "1.2.3.4/", '"a'])
def test_extraction_takes_linear_time_on_repetitive_input(unit):
    start = time.process_time()
    list(extract_mentions(unit * 100_000 + "@"))
    assert time.process_time() - start < 20


def get_detected_values(detector, texts):
    rows_by_id = collect_by_id(detector.spans())
    return [
        [(s.kind, t[s.start : s.end]) for s in rows_by_id[i].spans]
        for i, t in enumerate(texts)
    ]


def embed_in_prose(seed, sentence):
    return f"{generate_prose(seed, 12)} {sentence} {generate_prose(-seed - 1, 12)}"


@pytest.mark.usefixtures("as_if_large")
def test_bootstraps_new_identifiers_and_patterns_from_seeds(spark):
    usernames = [f"user{number}x" for number in range(6)]
    sentences = [f"Contact: p{number}@example.org" for number in range(20)]
    sentences += [f"contact: {username}" for username in usernames]
    sentences += [f"signed {username}" for username in usernames]
    sentences += [f"the 10.0.0.{number}" for number in range(20)]
    sentences += ["copied 10.1.1.1"] * 30
    cases = {
        "🎵 CONTACT: 030 1234-567.": [("identifier", "030 1234-567")],
        "signed jdoe77": [("identifier", "jdoe77")],
        "contact: anyone": [],
        "the 12345678": [],
        "copied 12345678": [],
        "unannounced user1x": [],
    }
    texts = [
        embed_in_prose(seed, sentence)
        for seed, sentence in enumerate([*cases, *sentences])
    ]
    detector = PiiDetector(make_documents(spark, texts + EDGE_CASE_TEXTS))
    assert get_detected_values(detector, texts)[: len(cases)] == list(cases.values())
    patterns = {row.pattern: row for row in detector.patterns().collect()}
    assert patterns.keys() == {": _", "contact : _", "signed _"}
    assert patterns["contact : _"].support == 27


def test_unknown_candidates_penalize_patterns_less_than_ordinary_words(spark):
    sentences = [
        f"{word} 10.0.0.{number}" for word in ("login", "visit") for number in range(6)
    ]
    sentences += [
        *(f"login user{n}x" for n in range(9)),
        *["visit us"] * 8,
        "visit a1234",
    ]
    detector = PiiDetector(
        make_documents(spark, [embed_in_prose(*args) for args in enumerate(sentences)])
    )
    assert collect_sorted_rows(detector.patterns().select("pattern")) == [("login _",)]


def test_uses_known_values_as_seeds(spark):
    customer_ids = [f"K-{number}9000" for number in range(8)]
    texts = [
        embed_in_prose(seed, f"customer {value}")
        for seed, value in enumerate(customer_ids)
    ]
    known_df = create_local_df(
        spark, [(value,) for value in [*customer_ids[:5], None]], "value STRING"
    )
    detector = PiiDetector(make_documents(spark, texts), known_df)
    assert get_detected_values(detector, texts) == [
        [("identifier", value)] for value in customer_ids
    ]


def test_overlapping_spans_are_sorted_by_start_and_kind_and_merged_for_redaction(spark):
    texts = [
        "é 1.2.3.4@example.org, 4111 1111 1111 1111 or +1 (555) 555-0100",
        "4111111111111112",
    ]
    detector = PiiDetector(make_documents(spark, texts))
    kinds = [
        [kind for kind, _ in spans] for spans in get_detected_values(detector, texts)
    ]
    assert kinds == [["email", "ip", "card", "phone"], []]
    assert collect_sorted_rows(detector.redacted()) == [
        (0, "é <EMAIL>, <CARD> or <PHONE>"),
        (1, texts[1]),
    ]


def test_handles_null_and_duplicate_ids_and_conflicting_columns(spark):
    ids = [1, 1, 1, None, None]
    texts = ["at 10.0.0.1", "at 10.0.0.1", "nothing here", "a@example.org", None]
    redacted_texts = ["at <IP>", "at <IP>", "nothing here", "<EMAIL>", None]
    detector = PiiDetector(with_conflicting_columns(make_documents(spark, texts, ids)))
    expected_df = with_conflicting_columns(make_documents(spark, redacted_texts, ids))
    actual_df = detector.redacted()
    assert actual_df.columns == expected_df.columns and collect_sorted_rows(
        actual_df
    ) == collect_sorted_rows(expected_df)
    span_counts = collect_sorted_rows(
        detector.spans().selectExpr("doc_id", "size(spans)")
    )
    assert span_counts == [(1, 0), (1, 1), (1, 1), (None, 0), (None, 1)]


def test_handles_empty_input(spark):
    detector = PiiDetector(make_documents(spark, []))
    assert (
        detector.spans().isEmpty()
        and detector.redacted().isEmpty()
        and detector.patterns().isEmpty()
    )
