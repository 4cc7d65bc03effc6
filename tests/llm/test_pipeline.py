"""Test each stage of the corpus pipeline. All PII here is synthetic."""

import pytest

import corpus_pipeline
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    LANGUAGE_VOCABULARIES,
    replace_random_words,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import append_parquet_file, collect_sorted_rows
from tunemill.llm.corpus import DOCUMENTS
from tunemill.operators.reshape import create_local_df
from tunemill.runtime import materialize


def frame(spark, rows):
    """Build a documents DataFrame from (id, text, language) tuples."""
    full_rows = [
        (i, text, lang, lang and "web", len(text or "") or None)
        for i, text, lang in rows
    ]
    return create_local_df(spark, full_rows, DOCUMENTS.schema.toDDL())


def test_each_stage_changes_only_targeted_rows(spark):
    clean = [
        (n, generate_prose(n, 120, lang), lang)
        for n, lang in enumerate([*LANGUAGE_VOCABULARIES] * 10)
    ]
    clean += [(30, EDGE_CASE_TEXTS[-1], "en"), (None, generate_prose(31), None)]
    unknown_language = [
        (40, None, "en"),
        (41, "", None),
        (42, "1 2 3", "de"),
        (43, "日本語の文章" * 9, None),
    ]
    exact_duplicates = [
        clean[1],
        (50, clean[0][1], "en"),
        (51, clean[0][1].replace("\n", "\t"), "en"),
    ]
    near_duplicates = [
        (60, replace_random_words(clean[3][1], 0, 1), "en"),
        (61, clean[6][1].upper(), "en"),
    ]
    with_pii, redacted = (
        [(70, f"{generate_prose(70)} {email}", "en")]
        for email in ("a@example.org", "<EMAIL>")
    )
    expected_by_stage = {
        "language_id": clean + exact_duplicates + near_duplicates + with_pii,
        "exact_dedup": clean + near_duplicates + with_pii,
        "near_dedup": clean + with_pii,
        "pii": clean + redacted,
    }

    docs = with_conflicting_columns(
        frame(spark, unknown_language + expected_by_stage["language_id"])
    )
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, ""))
        expected_df = with_conflicting_columns(frame(spark, expected_by_stage[name]))
        assert docs.dtypes == expected_df.dtypes and collect_sorted_rows(
            docs
        ) == collect_sorted_rows(expected_df), name
    packed_df = corpus_pipeline.STAGES[-1][1](spark, docs, "")
    assert collect_sorted_rows(
        packed_df.select("doc_id").distinct()
    ) == collect_sorted_rows(docs.select("doc_id"))


def test_language_filter_keeps_all_documents_when_none_are_labeled(spark):
    docs = frame(spark, [(1, generate_prose(1), None), (2, None, None)])
    assert collect_sorted_rows(
        corpus_pipeline.keep_known_languages(spark, docs, "")
    ) == collect_sorted_rows(docs)


@pytest.mark.parametrize(
    ("texts", "packed_ids"),
    [([], []), ([generate_prose(1), generate_prose(1), None], [(0,)])],
)
def test_run_persists_each_stage_and_returns_packing_layout(
    spark, tmp_path, texts, packed_ids
):
    rows = [{"doc_id": n, "text": text, "lang": "en"} for n, text in enumerate(texts)]
    append_parquet_file(tmp_path, DOCUMENTS, rows)
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert (
        packed_df.columns
        == "doc_id piece start length ids_crc32 sequence_id offset".split()
    )
    assert collect_sorted_rows(packed_df.select("doc_id")) == packed_ids
