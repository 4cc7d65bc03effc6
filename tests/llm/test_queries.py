"""Test the text queries that can be expressed in SQL against their reference SQL."""

from hashlib import sha256

import pytest

from tests.llm.texts import EDGE_CASE_TEXTS, replace_random_words, generate_prose
from tests.support import append_parquet_file, assert_matches_reference_sql
from tunemill.llm import __main__ as command_line
from tunemill.llm import queries
from tunemill.llm.corpus import DOCUMENTS, PAGES
from tunemill.sources.stored import StoredTable

QUERIES_WITH_REFERENCE_SQL = [
    queries.quality_verdicts,
    queries.near_copies,
    queries.exact_copies,
    queries.archived_pages,
]


@pytest.fixture(scope="module")
def odd_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("odd")
    texts = [
        *EDGE_CASE_TEXTS[:-1] * 2,
        *(replace_random_words(generate_prose(n % 7), n, n % 4) for n in range(60)),
    ]
    for file_index in range(3):
        indexed_texts = list(enumerate(texts))[file_index::3]
        append_parquet_file(
            data_dir,
            DOCUMENTS,
            [{"doc_id": -n, "text": text} for n, text in indexed_texts],
        )
        append_parquet_file(
            data_dir,
            PAGES,
            [{"page_id": n << 40, "html": text} for n, text in indexed_texts],
        )
    return str(data_dir)


@pytest.mark.parametrize("query", QUERIES_WITH_REFERENCE_SQL)
def test_matches_reference_sql_on_sample_data(spark, sample_dir, query):
    assert_matches_reference_sql(query(spark, sample_dir), query.__name__, sample_dir)


@pytest.mark.parametrize("query", QUERIES_WITH_REFERENCE_SQL)
def test_matches_reference_sql_on_edge_cases(spark, odd_dir, query):
    assert_matches_reference_sql(query(spark, odd_dir), query.__name__, odd_dir)


def test_cli_writes_query_result(spark, odd_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(command_line, "command_session", lambda: spark)
    command_line.main(["exact_copies", "--data", odd_dir, "--out", str(tmp_path)])
    assert_matches_reference_sql(
        StoredTable(spark, str(tmp_path)).read(), "exact_copies", odd_dir
    )


def test_pii_report_lists_and_hashes_spans(spark, tmp_path):
    # The address and key are synthetic test data.
    text = f'é a@example.org "{"a1" * 16}" 10.0.0.1'
    append_parquet_file(
        tmp_path, DOCUMENTS, [{"doc_id": 1, "text": text}, {"doc_id": 2}]
    )
    pii_row, no_pii_row = (
        queries.personal_data(spark, str(tmp_path)).orderBy("doc_id").collect()
    )
    digest = sha256(b"email:2:15,ip:51:59").hexdigest()
    assert pii_row == (1, 1, 1, 0, 0, digest, "email:2:15,key:17:49,ip:51:59", 1)
    assert no_pii_row == (2, 0, 0, 0, 0, sha256().hexdigest(), "", 0)
