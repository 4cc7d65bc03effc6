"""Test quality rules against a pure Python reference. The low-quality texts are synthetic."""

import random
import re
from collections import Counter

import pytest

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows
from tunemill.llm.corpus import DOCUMENTS
from tunemill.llm.quality import QualityRule, evaluate_quality

COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
]


def reference_counts(text):
    words = re.findall("[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search("[^ \t-\r]", line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + j
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for j in range(8)
    }
    n_symbols, n_dup_lines = sum(map(text.count, "#*$%&|<>")), len(lines) - len(
        set(lines)
    )
    return [
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines),
        n_dup_lines,
        len(repeated_positions),
    ]


def test_counts_match_python_reference(spark):
    rng = random.Random(1)
    fragments = ["a ", "a ", "b ", "b\n", "é#\t", "\n", " \r\n"]
    texts = ["".join(rng.choices(fragments, k=size % 90)) for size in range(400)]
    texts += [
        *EDGE_CASE_TEXTS,
        "a " * 8,
        "a " * 9,
        generate_prose(1, 20_000) + " " + generate_prose(1, 20_000),
    ]
    results = collect_by_id(evaluate_quality(make_documents(spark, texts)))
    for doc_id, text in enumerate(texts):
        assert [results[doc_id][name] for name in COUNT_COLUMNS] == reference_counts(
            text or ""
        )


def test_each_low_quality_text_fails_only_its_expected_rule(spark):
    lines = generate_prose(2, 90).split("\n")
    cases = {
        "": generate_prose(2),
        "n_words": generate_prose(2, 19),
        "mean_word_length": generate_prose(2) + " " + "z" * 900,
        "symbol_ratio": generate_prose(2).replace("\n", " ### "),
        "stop_word_ratio": " ".join(f"item{number}" for number in range(50)),
        "repeat_word_ratio": generate_prose(2)
        + " "
        + generate_prose(2, 30).replace("\n", " "),
        "dup_line_ratio": "\nshare\n".join(lines) + "\nshare",
        "bullet_line_ratio": "\n".join(f"  • {line}" for line in lines),
        "ellipsis_line_ratio": "\n".join(f"{line}... " for line in lines),
    }
    results = collect_by_id(
        evaluate_quality(make_documents(spark, list(cases.values())))
    )
    actual = [
        (",".join(results[i].failed_rules), results[i].kept) for i in range(len(cases))
    ]
    assert actual == [(rule, not rule) for rule in cases]


def test_bounds_are_inclusive_and_empty_rule_list_keeps_all_rows(spark):
    docs = make_documents(spark, ["a", "a b", "a b c", "a b c d"])
    result_df = evaluate_quality(docs, [QualityRule("n_words", 2, 3)])
    assert collect_sorted_rows(result_df.filter("kept").select("doc_id")) == [
        (1,),
        (2,),
    ]
    assert evaluate_quality(docs, []).filter("kept").count() == 4
    with pytest.raises(ValueError, match="Unknown measure"):
        QualityRule("beauty")


def test_handles_null_and_duplicate_ids_conflicting_columns_and_empty_input(spark):
    docs = with_conflicting_columns(
        make_documents(spark, ["a b", "a b", None], [7, 7, None])
    )
    result_df = evaluate_quality(docs).select("doc_id", "n_words", "kept")
    assert collect_sorted_rows(result_df) == [
        (7, 2, False),
        (7, 2, False),
        (None, 0, False),
    ]
    assert evaluate_quality(make_documents(spark, [])).isEmpty()


def test_query_plan_only_scans_and_projects_and_splits_text_once(
    spark, sample_dir, capsys
):
    evaluate_quality(DOCUMENTS.read(spark, sample_dir)).explain()
    plan = capsys.readouterr().out
    assert not re.search("Exchange|Python|Arrow|Generate|Aggregate", plan)
    assert plan.count(r"[^\x20\x09-\x0D]+") == 1


def test_quality_results_agree_with_labels(spark, sample_dir):
    result_df = evaluate_quality(DOCUMENTS.read(spark, sample_dir)).filter(
        "n_words >= 20"
    )
    labeled_df = result_df.join(
        spark.read.parquet(f"{sample_dir}/labels.parquet"), "doc_id"
    )
    by_label = labeled_df.selectExpr("quality", "int(kept)").groupBy("quality")
    pass_rates = dict(by_label.avg("kept").collect())
    assert pass_rates[1] > 0.97 and pass_rates[0] < 0.03
