"""Tests for license scanning. All notices, including the malformed ones, are synthetic."""

import textwrap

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
from tunemill.llm.license_templates import RIGHTS_RESERVED, TEMPLATES, LicenseTemplate
from tunemill.llm.licenses import scan_licenses
from tunemill.llm.queries import license_notices


def longest_template_text(license_id):
    template_texts = (
        template.wording for template in TEMPLATES if template.license == license_id
    )
    return " ".join(max(template_texts, key=len).split())


def scan_notices(spark, texts, **options):
    results_by_id = collect_by_id(
        scan_licenses(make_documents(spark, texts), **options)
    )
    return [results_by_id[doc_id].notices for doc_id in range(len(texts))]


def scan_license_ids(spark, texts, **options):
    return [
        [notice.license for notice in notices]
        for notices in scan_notices(spark, texts, **options)
    ]


def test_detects_every_template_standalone_in_prose_and_in_wrapped_comments(spark):
    texts, expected = [], []
    for seed, (license_id, template_text) in enumerate(TEMPLATES):
        comment = textwrap.fill(
            template_text.upper(), 40, initial_indent="// ", subsequent_indent="// "
        )
        embedded_texts = [
            f"{generate_prose(seed + n, 150)} {template_text} {generate_prose(-seed, 150)}"
            for n in range(8)
        ]
        texts += [template_text, comment, *embedded_texts]
        expected += [[license_id]] * 10
    assert scan_license_ids(spark, texts) == expected


def test_wording_disambiguates_templates_with_similar_compression_distance(spark):
    mit = longest_template_text("MIT")
    gpl = longest_template_text("GPL-3.0")
    cases = {
        "Available under CC BY-NC-SA 4.0": ["CC-BY-NC-SA-4.0"],
        "Distributed under the terms of the GNU General Public Licence v2.": [
            "GPL-2.0"
        ],
        "This is not licensed under the MIT License.": [],
        "Licensed under the Apache License, Version 1.1.": [],
        "Licensed under CC BY-XY 4.0.": [],
        "My driving license is reserved for the commons, with permission.": [],
        mit.replace("is hereby", "is not hereby"): [],
        mit[: len(mit) // 2]: [],
        gpl.replace("version 3", "version 4"): [],
    }
    assert scan_license_ids(spark, list(cases)) == list(cases.values())


def test_reports_minor_differences_and_notice_offsets(spark):
    modified_notice = (
        longest_template_text("MIT")
        .replace("any person", "anyone")
        .replace("merge, ", "")
    )
    text = f"🎵 {generate_prose(1)}\n{modified_notice}\n{generate_prose(2)}"
    ((notice,),) = scan_notices(spark, [text])
    assert text[notice.start : notice.end] == modified_notice
    assert (notice.missing, notice.added) == (["any", "person", "merge"], ["anyone"])


def test_finds_all_notices_in_order_in_long_text(spark):
    notices = (
        "All rights reserved. All rights reserved. Released under the MIT License."
    )
    texts = [
        f"{notices} {EDGE_CASE_TEXTS[-1]} SPDX-License-Identifier: ISC",
        "license " * 30_000,
    ]
    expected = [[RIGHTS_RESERVED, RIGHTS_RESERVED, "MIT", "ISC"], []]
    assert scan_license_ids(spark, texts + EDGE_CASE_TEXTS) == expected + [[]] * len(
        EDGE_CASE_TEXTS
    )


def test_accepts_and_validates_custom_templates(spark):
    custom_templates = [
        LicenseTemplate("House", "Use of this text needs a license from the house.")
    ]
    texts = [custom_templates[0].wording, "All rights reserved."]
    assert scan_license_ids(spark, texts, templates=custom_templates) == [["House"], []]
    with pytest.raises(ValueError, match="has none of"):
        scan_licenses(
            make_documents(spark, []), [LicenseTemplate("Mute", "Do as you please.")]
        )


def test_handles_null_ids_duplicate_ids_conflicting_columns_and_empty_input(spark):
    texts = ["Released under the ISC license"] * 2 + [None]
    result_df = scan_licenses(
        with_conflicting_columns(make_documents(spark, texts, [1, 1, None]))
    )
    assert collect_sorted_rows(result_df.drop("notices")) == [
        (1, ["ISC"]),
        (1, ["ISC"]),
        (None, []),
    ]
    assert scan_licenses(make_documents(spark, [])).isEmpty()


def test_sample_document_licenses_match_substring_search(spark, sample_dir):
    phrases = {
        "Apache-2.0": "Licensed under the Apache License, Version 2.0",
        "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
        "GPL-3.0": "licensed under the GNU General Public License, version 3",
        RIGHTS_RESERVED: "All rights reserved",
        "MIT": "Released under the MIT License",
    }
    results_by_id = collect_by_id(license_notices(spark, sample_dir))
    for doc in DOCUMENTS.read(spark, sample_dir).collect():
        normalized_text = " ".join(doc.text.lower().split())
        expected = [
            license_id
            for license_id, phrase in phrases.items()
            if phrase.lower() in normalized_text
        ]
        assert results_by_id[doc.doc_id].licenses == expected
