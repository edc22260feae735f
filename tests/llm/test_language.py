"""Tests for language identification with error-correcting output codes (ECOC)."""

from __future__ import annotations

import numpy as np
import pytest

from clickframe.llm import language, queries
from clickframe.llm.language import (
    LanguageIdentifier,
    build_codewords,
    smallest_distance,
)
from clickframe.llm.words import WordTokenizer
from tests.llm.corpora import create_documents_df, make_edge_case_rows, generate_text

LANGUAGES = ("aa", "bb", "cc", "dd")
LABELLED_SCHEMA = "doc_id long, text string, lang string"


@pytest.fixture(scope="module")
def identifier(spark) -> LanguageIdentifier:
    rows = [
        (n, generate_text(n, 60, LANGUAGES[n % 4]), LANGUAGES[n % 4])
        for n in range(200)
    ]
    invalid_rows = [
        (200, generate_text(0, 60), None),
        (201, None, "ee"),
        (202, "12 !", "ff"),
    ]
    return LanguageIdentifier.fit(
        create_documents_df(spark, rows + invalid_rows, LABELLED_SCHEMA)
    )


@pytest.mark.parametrize("languages", [4, 6, 7, 40])
def test_decode_corrects_bit_errors(languages):
    codes = build_codewords(languages)
    model = LanguageIdentifier(
        tuple(map(str, range(languages))),
        codes,
        None,
        np.full(codes.shape, 1 / codes.shape[1]),
    )
    n_errors = (smallest_distance(codes) - 1) // 2
    margins = 3.0 * codes
    margins[:, :n_errors] *= -1
    assert n_errors >= 1
    assert model.decode(margins).argmax(axis=1).tolist() == list(range(languages))


def test_decode_applies_bit_weights():
    codes = np.array([[1, 1], [-1, -1]])
    margins = np.array([[2.0, -2.0]])
    for weights, expected in (([0.9, 0.1], 0), ([0.1, 0.9], 1)):
        assert (
            LanguageIdentifier(("a", "b"), codes, None, np.array([weights] * 2))
            .decode(margins)
            .argmax()
            == expected
        )


def test_identifies_unseen_documents_using_full_text(spark, identifier):
    rows = [(n, generate_text(1000 + n, 5, LANGUAGES[n % 4])) for n in range(80)]
    rows.append(
        (81, f"{generate_text(1, 12_000, 'aa')} {generate_text(2, 30_000, 'bb')}")
    )
    assert identifier.languages == LANGUAGES
    for row in identifier.identify(create_documents_df(spark, rows)).collect():
        assert (row.lang_pred, row.accepted) == (LANGUAGES[row.doc_id % 4], True)
        assert 0.5 < row.score <= 1


def test_rejects_text_without_letters_or_in_unknown_script(spark, identifier):
    docs_df = create_documents_df(
        spark, [*make_edge_case_rows(), (1, "12 + 3 = 15 ²"), (2, "ᚠᚢᚦᚨ ᚱᚲᚷᚹ ᚺᚾᛁ")]
    )
    predictions = identifier.identify(docs_df).collect()
    by_id = {row.doc_id: row for row in predictions}
    assert len(predictions) == docs_df.count()
    assert {(by_id[n].lang_pred, by_id[n].score) for n in (1, 900, 901, 902)} == {
        ("und", 0.0)
    }
    assert by_id[2].ambiguous and by_id[2].lang_pred in LANGUAGES
    accepted_df = identifier.keep_accepted(docs_df)
    assert accepted_df.schema == docs_df.schema
    assert sorted(row.doc_id or 0 for row in accepted_df.collect()) == [
        0,
        903,
        904,
        904,
        905,
        905,
    ]


@pytest.mark.parametrize(
    ("labelled", "predicted"), [([], "und"), ([(1, "kata", "aa")], "aa")]
)
def test_fewer_than_two_languages(spark, labelled, predicted):
    identifier = LanguageIdentifier.fit(
        create_documents_df(spark, labelled, LABELLED_SCHEMA)
    )
    result = identifier.identify(create_documents_df(spark, [(1, "word")])).first()
    assert (result.lang_pred, result.runner_up, result.accepted) == (
        predicted,
        None,
        True,
    )
    assert identifier.identify(create_documents_df(spark, [])).collect() == []


def test_held_out_accuracy_on_sample_dataset(spark, small):
    predictions_df = queries.document_languages(spark, small).where("held_out")
    labelled_df = predictions_df.join(
        queries.read_table(spark, small, "documents"), "doc_id"
    )
    assert labelled_df.selectExpr("avg(int(lang_pred = lang))").first()[0] > 0.98


def test_fit_does_not_sample_or_truncate_documents(spark):
    # Every tenth synthetic document ends in a unique marker character.
    markers = {n: chr(0x4E00 + n) for n in range(0, 10_000, 10)}
    rows = [
        (n, f"{generate_text(n, 80 if n in markers else 3)} {markers.get(n, '')}", "aa")
        for n in range(10_000)
    ]
    rows += [(n, generate_text(n, 80, "bb"), "bb") for n in range(10_000, 10_100)]
    identifier = LanguageIdentifier.fit(
        create_documents_df(spark, rows, LABELLED_SCHEMA), steps=1
    )
    ngrams = language._extract_ngram_features(
        WordTokenizer(digits=False), list(markers.values())
    )
    assert identifier.classifiers[:, ngrams.features].all()


def test_sharded_fit_is_independent_of_row_order_and_partitioning(spark, monkeypatch):
    monkeypatch.setattr(language, "_MIN_SHARD_BYTES", 5000)
    rows = [
        (n, generate_text(n, 60, LANGUAGES[n // 50]), LANGUAGES[n // 50])
        for n in range(200)
    ]
    docs_df = create_documents_df(spark, rows + rows[::7], LABELLED_SCHEMA)
    first, second = (
        LanguageIdentifier.fit(df, steps=20)
        for df in (docs_df, docs_df.orderBy("lang"))
    )
    assert np.array_equal(first.classifiers, second.classifiers)
    unseen_df = create_documents_df(
        spark, [(n, generate_text(1000 + n, 5, LANGUAGES[n % 4])) for n in range(40)]
    )
    assert all(
        row.lang_pred == LANGUAGES[row.doc_id % 4]
        for row in first.identify(unseen_df).collect()
    )
