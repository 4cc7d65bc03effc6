"""Tests for line-level deduplication against a pure-Python reference implementation."""

import random
from collections import Counter

import pytest

from tests.llm.texts import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.support import assert_same_rows, collect_sorted_rows
from tunemill.llm.boilerplate import drop_boilerplate
from tunemill.llm.corpus import load_corpus
from tunemill.llm.queries import texts_without_boilerplate
from tunemill.operators.reshape import create_local_df


def make_pages(spark, rows):
    return create_local_df(
        spark, rows, "page_id LONG, host STRING, text STRING"
    ).repartition(3)


def reference_drop_boilerplate(rows, max_ratio, min_pages):
    def trim(line):
        return line.strip(" \t\n\v\f\r")

    pages_per_host = Counter(host for *_, host, _ in rows)
    pages_per_line = Counter(
        (host, line)
        for *_, host, text in rows
        for line in set(map(trim, (text or "").split("\n")))
    )
    boilerplate = {
        (host, line)
        for (host, line), count in pages_per_line.items()
        if host is not None
        and line
        and count >= min_pages
        and count / pages_per_host[host] > max_ratio
    }
    for *ids, host, text in rows:
        lines = (text or "").split("\n")
        content_lines = [
            line for line in lines if (host, trim(line)) not in boilerplate
        ]
        yield *ids, host, text and "\n".join(content_lines), len(lines) - len(
            content_lines
        )


def test_line_frequency_is_computed_per_host(spark):
    small_host_rows = [
        (n, "small", f"Menu\n{n}\nhalf" if n < 2 else f" Menu\r\n\n{n}")
        for n in range(4)
    ]
    large_host_rows = [
        (n, "large", "Menu\nMenu\nMenu" if n < 15 else "") for n in range(10, 30)
    ]
    cleaned_df = drop_boilerplate(
        make_pages(spark, small_host_rows + large_host_rows), max_ratio=0.5, min_pages=2
    )
    assert collect_sorted_rows(cleaned_df.filter("page_id IN (0, 3, 10)")) == [
        (0, "small", "0\nhalf", 1),
        (10, "large", "Menu\nMenu\nMenu", 0),
        (3, "small", "\n3", 1),
    ]


@pytest.mark.usefixtures("as_if_large")
def test_matches_reference_with_skewed_host_and_long_pages(spark):
    rng = random.Random(11)

    def generate_text():
        numbers = (int(rng.paretovariate(0.5)) for _ in range(rng.randint(0, 8)))
        return "\n".join(rng.choice(["", f"line {n}", f" line {n}\t"]) for n in numbers)

    hosts = rng.choices(["hot", "hot", "hot", None, *"abcde"], k=500)
    rows = [(page_id, host, generate_text()) for page_id, host in enumerate(hosts)]
    long_text = "\n".join(map(str, range(40_000)))
    rows += [(None, "odd", text) for text in [*EDGE_CASE_TEXTS, long_text] * 3]
    cleaned_df = drop_boilerplate(make_pages(spark, rows))
    assert_same_rows(
        collect_sorted_rows(cleaned_df), list(reference_drop_boilerplate(rows, 0.05, 3))
    )


def test_preserves_conflicting_columns_and_handles_empty_input(spark):
    duplicates_df = with_conflicting_columns(make_pages(spark, [(1, "a", "same")] * 3))
    cleaned_df = drop_boilerplate(
        duplicates_df.selectExpr("*", "'stale' AS n_dropped_lines")
    )
    expected_df = with_conflicting_columns(
        make_pages(spark, [(1, "a", "")] * 3)
    ).selectExpr("*", "1L")
    assert cleaned_df.columns == [*duplicates_df.columns, "n_dropped_lines"]
    assert collect_sorted_rows(cleaned_df) == collect_sorted_rows(expected_df)
    assert drop_boilerplate(make_pages(spark, [])).isEmpty()


def test_matches_reference_on_sample_documents_and_pages(spark, sample_dir):
    rows = collect_sorted_rows(
        load_corpus(spark, sample_dir).select("doc_id", "page_id", "host", "text")
    )
    cleaned_rows = collect_sorted_rows(texts_without_boilerplate(spark, sample_dir))
    assert_same_rows(cleaned_rows, list(reference_drop_boilerplate(rows, 0.05, 3)))
    assert {
        page_id is None for _, page_id, *_, num_dropped in cleaned_rows if num_dropped
    } == {True, False}
