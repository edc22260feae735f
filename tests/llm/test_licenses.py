"""Tests for license detection on wording not seen during training."""

from __future__ import annotations

from itertools import pairwise

import pytest

from clickframe.llm.license_texts import FAMILIES, LicenseFamily
from clickframe.llm.licenses import LicenseClassifier, LicenseTemplates
from clickframe.llm.words import WordTokenizer
from tests.llm.corpora import create_documents_df, make_edge_case_rows, generate_text

LICENSE_CASES = {
    "Our code is made available under the MIT license.": ["MIT"],
    "LICENSED UNDER THE APACHE LICENSE, VERSION 2.0": ["Apache"],
    "This work is licensed under the GNU General Public License, version 3.": ["GPL"],
    "# you can redistribute it and/or modify it\n# under the terms of the GNU Lesser General Public License": [
        "LGPL"
    ],
    "Photos: CC BY-NC 4.0.": ["CC-BY-NC"],
    "Text is shared under Creative Commons Attribution-ShareAlike 3.0.": ["CC-BY-SA"],
    "Copyright 2019 Acme. All rights reserved.": ["proprietary"],
    "Released under the MIT License.\nSPDX-License-Identifier: MPL-2.0": ["MIT", "MPL"],
    "Slides: CC BY-NC-SA 4.0.": ["CC-BY-NC-SA"],
    "You may copy this manual under the GNU Free Documentation License.": ["GFDL"],
    "// SPDX-License-Identifier: ISC": ["ISC"],
    "Copyright 2019 Acme. All rights reserved.\nUse is governed by the BSD 3-Clause license.": [
        "BSD"
    ],
    "Proprietary and confidential.\nParts are released under the MIT License.": [
        "MIT",
        "proprietary",
    ],
    "IN NO EVENT UNLESS REQUIRED BY APPLICABLE LAW OR AGREED TO IN WRITING": [],
    "Released under the Frobnicator Community License.": [],
    "The public may apply for a fishing license at the general store.": [],
}


@pytest.fixture(scope="module")
def classifier(spark) -> LicenseClassifier:
    return LicenseClassifier.fit(
        create_documents_df(
            spark,
            [(n, generate_text(n, 80)) for n in range(300)] + make_edge_case_rows(),
        )
    )


def test_classifies_known_families_and_ignores_unknown_licenses(spark, classifier):
    texts = [
        f"{generate_text(n, 30)}.\n{statement}\n{generate_text(-n, 30).title()}"
        for n, statement in enumerate(LICENSE_CASES)
    ]
    actual = dict(
        classifier.scan(create_documents_df(spark, list(enumerate(texts))))
        .select("doc_id", "families")
        .collect()
    )
    assert (
        dict(zip(LICENSE_CASES, (actual[n] for n in range(len(texts)))))
        == LICENSE_CASES
    )


def test_finding_spans_entire_long_paragraph(spark, classifier):
    paragraph = f"Some {generate_text(1, 5000)} licensed under the Apache License, Version 2.0 {generate_text(2, 5000)}"
    text = f"🙂 First line.\n{paragraph}.\nLast line."
    (finding,) = (
        classifier.scan(create_documents_df(spark, [(1, text)])).first().findings
    )
    assert (text[finding.start : finding.end], finding.family, finding.confirmed) == (
        paragraph,
        "Apache",
        True,
    )


@pytest.mark.parametrize(("family", "clause"), [("MIT", 0), ("Apache", 1), ("MPL", 0)])
def test_long_clause_is_confirmed_at_any_paragraph_offset(
    spark, classifier, family, clause
):
    rows = [
        (
            n,
            f"{generate_text(n, 72 + n)} {FAMILIES[family].clauses[clause]} {generate_text(-n, 100)}",
        )
        for n in range(36)
    ]
    actual = classifier.scan(create_documents_df(spark, rows)).collect()
    assert [(row.main_family, row.families) for row in actual] == [
        (family, [family])
    ] * len(rows)


def test_truncated_notice_does_not_match_related_license_template():
    tokenizer = WordTokenizer(digits=True)
    notice = FAMILIES["LGPL"].clauses[0]
    templates = LicenseTemplates(
        tokenizer, {name: family.clauses for name, family in FAMILIES.items()}
    )
    bigrams = list(pairwise(tokenizer.words([notice]).hashes.tolist()))
    assert templates.completed("LGPL", set(bigrams[:11]), set(bigrams))[notice] == 1
    assert templates.completed("GPL", set(bigrams[:11]), set(bigrams)) == {}


def test_main_family_ignores_licenses_that_are_only_cited(spark, classifier):
    text = "All rights reserved.\nMozilla Public License Version 2.0\nSee also the GNU General Public License."
    rows = (
        classifier.scan(create_documents_df(spark, [(1, text), (2, None)]))
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.main_family, row.families) for row in rows] == [
        ("MPL", ["GPL", "MPL"]),
        (None, []),
    ]


def test_fit_supports_custom_license_family(spark):
    """The Frob license is fictional."""
    families = {
        "MIT": FAMILIES["MIT"],
        "Frob": LicenseFamily(("Frobnicator Community License",), ()),
    }
    docs_df = create_documents_df(
        spark,
        list(
            enumerate(
                ["Use it under the Frobnicator Community License.", "MIT License", "Hi"]
            )
        ),
    )
    result_df = LicenseClassifier.fit(docs_df, families).scan(docs_df)
    assert dict(result_df.select("doc_id", "main_family").collect()) == {
        0: "Frob",
        1: "MIT",
        2: None,
    }


def test_plain_text_and_edge_case_rows_have_no_findings(spark, classifier):
    rows = [
        *((n, generate_text(n, 1 + n % 30, "bb")) for n in range(500)),
        (500, "this " * 90),
        *make_edge_case_rows(),
    ]
    assert [
        row.findings
        for row in classifier.scan(create_documents_df(spark, rows)).collect()
    ] == [[]] * len(rows)


def test_fit_and_scan_handle_empty_input(spark):
    empty_df = create_documents_df(spark, [])
    classifier = LicenseClassifier.fit(empty_df)
    assert classifier.scan(empty_df).collect() == []
    assert (
        classifier.scan(create_documents_df(spark, [(1, None)])).first().families == []
    )
