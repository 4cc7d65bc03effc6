"""Tests for language identification: held-out accuracy and each signal in isolation."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    LANGUAGE_VOCABULARIES,
    collect_by_id,
    make_documents,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows
from tunemill.llm.corpus import (
    DOCUMENTS,
    PAGES,
    extract_declared_language,
    extract_host,
    extract_visible_text,
)
from tunemill.llm.language import (
    SignalColumns,
    FusionConfig,
    filter_languages,
    identify_languages,
)
from tunemill.llm.language_model import LanguageModel
from tunemill.llm.queries import text_languages
from tunemill.operators.reshape import create_local_df

ALL_SIGNALS = SignalColumns(host="host", declared="declared")

# A word that is equally frequent in every synthetic language.
AMBIGUOUS_TEXT = "ok"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (language, generate_prose(seed, 200, language))
        for language in LANGUAGE_VOCABULARIES
        for seed in range(30)
    ]
    training_df = create_local_df(
        spark, [*rows, (None, "x"), ("en", None)], "lang STRING, text STRING"
    )
    return LanguageModel.fit(training_df)


def predict_languages(spark, model, rows, fusion_config=FusionConfig()):
    rows_with_ids = [(doc_id, *row) for doc_id, row in enumerate(rows)]
    docs = create_local_df(
        spark, rows_with_ids, "doc_id LONG, text STRING, host STRING, declared STRING"
    )
    predictions = collect_by_id(
        identify_languages(docs, model, ALL_SIGNALS, fusion_config)
    )
    return [predictions[doc_id] for doc_id in range(len(rows))]


def make_site_rows(host, language, num_pages=25):
    return [
        (generate_prose(seed, 40, language), host, None)
        for seed in range(100, 100 + num_pages)
    ]


@pytest.mark.usefixtures("as_if_large")
def test_metadata_resolves_ambiguous_text_but_does_not_override_clear_text(
    spark, model
):
    cases = {
        (AMBIGUOUS_TEXT, "news.one.com", None): "de",
        (AMBIGUOUS_TEXT, "TWO.com", None): "fr",
        (AMBIGUOUS_TEXT, "unseen.one.com", None): "de",
        (AMBIGUOUS_TEXT, "unseen.zz", None): "fr",
        (AMBIGUOUS_TEXT, "unseen.at", None): "de",
        (AMBIGUOUS_TEXT, None, " FR-ca"): "fr",
        (AMBIGUOUS_TEXT, None, None): "en",
        (generate_prose(500, 60, "en"), "news.one.com", "de"): "en",
        ("Совсем другой язык и другие буквы", "three.com", "en"): "und",
        ("12 + 34 = 46", "three.com", "en"): "und",
    }
    site_rows = [
        *make_site_rows("news.one.com", "de"),
        *make_site_rows("two.com", "fr"),
        *make_site_rows("four.zz", "fr"),
    ]
    predictions = predict_languages(
        spark, model, [*cases, *site_rows, *make_site_rows("three.com", "en", 60)]
    )
    assert [prediction.language for prediction in predictions[: len(cases)]] == list(
        cases.values()
    )
    assert not any(
        prediction.accepted
        for prediction in predictions
        if prediction.language == "und"
    )
    assert all(prediction.accepted for prediction in predictions[len(cases) :])


def test_domains_under_two_label_suffix_have_separate_priors(spark, model):
    unseen_host_rows = [
        (AMBIGUOUS_TEXT, host, None)
        for host in ("new.one.co.zz", "new.two.co.zz", "new.co.zz")
    ]
    site_rows = [
        *make_site_rows("www.one.co.zz", "de"),
        *make_site_rows("www.two.co.zz", "fr", 100),
    ]
    predictions = predict_languages(
        spark,
        model,
        [*unseen_host_rows, *site_rows, *make_site_rows("three.zz", "en", 200)],
    )
    assert [prediction.language for prediction in predictions[:3]] == ["de", "fr", "fr"]


def test_confidence_matches_numpy_posterior(spark, model):
    hosts = ["a.x.org", "a.x.org", "a.x.org", "b.x.org", "y.org", "z.net", None]
    texts = [AMBIGUOUS_TEXT, "en", "que", "the", "sch", "ou", "an"]
    likelihoods = np.exp(
        0.25 * np.array(model.log_likelihoods(pa.array(texts)).to_pylist())
    )
    soft_counts = likelihoods / likelihoods.sum(axis=1, keepdims=True)
    prior = np.full(4, 1 / 4)
    for level_indices in ([5, 6], [4], [3], [1, 2]):
        prior = (soft_counts[level_indices].sum(axis=0) + 10 * prior) / (
            len(level_indices) + 10
        )
    posterior = (
        likelihoods[0]
        * prior
        * np.where(np.array(model.languages) == "de", 0.9, 0.1 / 3)
    )

    rows = [(text, host, "de") for text, host in zip(texts, hosts, strict=True)]
    expected = posterior.max() / posterior.sum()
    assert predict_languages(spark, model, rows)[0].confidence == pytest.approx(
        expected, abs=1e-6
    )


def test_texts_are_scored_independently_without_truncation(model):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(1, 300, "fr") + " " + generate_prose(2, 20_000, "de"),
    ]
    batch_scores = model.log_likelihoods(pa.array(texts)).to_pylist()
    assert batch_scores == [
        model.log_likelihoods(pa.array([t], pa.string()))[0].as_py() for t in texts
    ]
    assert (
        batch_scores[:3] == [None] * 3
        and model.languages[np.argmax(batch_scores[-1])] == "de"
    )


def test_filter_handles_null_ids_duplicate_ids_and_conflicting_columns(spark, model):
    english = generate_prose(7)
    german = generate_prose(7, language="de")
    ids = [1, 1, 1, None, None, 2]
    texts = [english, english, german, english, None, "!?"]
    docs = with_conflicting_columns(make_documents(spark, texts, ids))
    filtered_df = filter_languages(
        docs, model, SignalColumns(), FusionConfig(languages=["en"])
    )
    assert filtered_df.columns == docs.columns
    assert collect_sorted_rows(filtered_df) == collect_sorted_rows(
        docs.filter(F.col("text") == english)
    )


def test_handles_empty_input_and_missing_labels(spark, model):
    empty_df = make_documents(spark, [])
    assert identify_languages(empty_df, model, SignalColumns()).isEmpty()
    untrained_model = LanguageModel.fit(empty_df.withColumn("lang", F.lit(None)))
    predictions_df = identify_languages(
        make_documents(spark, [generate_prose(1)]), untrained_model, SignalColumns()
    )
    assert collect_sorted_rows(predictions_df) == [(0, "und", 1.0, "und", False)]


def test_held_out_accuracy_with_small_training_sample(spark, sample_dir):
    docs = DOCUMENTS.read(spark, sample_dir)
    is_held_out = F.pmod(F.xxhash64(F.lit("held out"), "text"), F.lit(2)) == 0
    trained_model = LanguageModel.fit(docs.filter(~is_held_out), sample_per_language=30)
    signal_columns = SignalColumns(host="source")
    predictions_df = identify_languages(
        docs.filter(is_held_out), trained_model, signal_columns, keep=["lang"]
    )
    assert (
        predictions_df.selectExpr("avg(int(language = lang AND accepted))").first()[0]
        > 0.97
    )


def test_sample_page_predictions_match_declared_language(spark, sample_dir):
    declared_df = PAGES.read(spark, sample_dir).withColumn(
        "tag", extract_declared_language(F.col("html"))
    )
    predictions_df = text_languages(spark, sample_dir)
    accuracy_df = predictions_df.join(declared_df, "page_id").selectExpr(
        "avg(int(language = tag))", "avg(int(text_language = tag))"
    )
    fused_accuracy, text_only_accuracy = accuracy_df.first()
    assert fused_accuracy >= text_only_accuracy > 0.9
    assert (
        predictions_df.count()
        == declared_df.count() + DOCUMENTS.read(spark, sample_dir).count()
    )


def test_extracts_host_declared_language_and_visible_text(spark):
    html = (
        "<HTML class=x xml:lang='de-AT'><script>a='</p>'</script><!-- <p>ad --><ul><li>"
        '<a href="/">Home</a></li></ul><p>1 < 2 &amp;lt; <b>3</b><br>&copy; us<style>p{'
    )
    rows = [
        ("HTTPS://me@WWW.Example.org.:80/a@b", html),
        ("none", "<p lang=fr>"),
        (None, None),
    ]
    url_col, html_col = F.col("url"), F.col("html")
    extracted_df = create_local_df(spark, rows, "url STRING, html STRING").select(
        extract_host(url_col),
        extract_declared_language(html_col),
        extract_visible_text(html_col),
    )
    assert collect_sorted_rows(extracted_df.toDF("host", "declared", "text")) == [
        ("example.org", "de-AT", "Home\n1 < 2 &lt; 3\n© us"),
        (None, None, ""),
        (None, None, None),
    ]
