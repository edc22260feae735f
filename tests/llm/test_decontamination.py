"""Tests for benchmark contamination detection, using injected leaks and brute-force references."""

from __future__ import annotations

import random
import re
from statistics import fmean

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clickframe.llm import queries
from clickframe.llm.alignment import compute_lcs_lengths, find_lcs_span
from clickframe.llm.decontamination import (
    DecontaminationConfig,
    drop_contaminated,
    find_contamination,
)
from clickframe.llm.latent import (
    Passages,
    compute_corpus_sketch,
    fit_term_vectors,
    compute_idf,
)
from clickframe.llm.verbatim import NgramIndex
from clickframe.llm.words import WordTokenizer
from clickframe.operators.reshape import create_literal_df
from tests.llm.corpora import (
    create_documents_df,
    sort_rows,
    make_edge_case_rows,
    generate_text,
)

ITEMS_SCHEMA = "item_id long, text string, answer string"
ALPHABET = WordTokenizer(digits=True)


def reference_lcs_length(first, second) -> int:
    row = [0] * (len(second) + 1)
    for a in first:
        previous_row, row = row, [0]
        for i, b in enumerate(second):
            row.append(
                previous_row[i] + 1 if a == b else max(previous_row[i + 1], row[i])
            )
    return row[-1]


def replace_words(text: str, offsets: tuple[int, ...]) -> str:
    return " ".join(
        f"other{i}" if i % 5 in offsets else word for i, word in enumerate(text.split())
    )


@settings(deadline=None)
@given(*[st.lists(st.integers(1, 5), min_size=1, max_size=32)] * 2)
def test_bit_parallel_lcs_matches_dynamic_programming(first, second):
    padded = [
        np.array([words + [0] * (32 - len(words))], np.uint32)
        for words in (first, second)
    ]
    length, start, last = find_lcs_span(first, second)
    assert (
        length == compute_lcs_lengths(*padded)[0] == reference_lcs_length(first, second)
    )
    assert length == reference_lcs_length(first, second[start : last + 1])


def test_randomized_svd_recovers_leading_subspace(spark):
    rng = np.random.default_rng(0)
    terms = [
        (50 * (n % 4) + rng.choice(50, 32, replace=False)).tolist() for n in range(200)
    ]
    idf = np.sign(compute_idf(create_documents_df(spark, [])))
    term_vectors = fit_term_vectors(
        create_literal_df(
            spark, [(t, 1.0) for t in terms], "terms array<int>, weight double"
        ),
        idf,
        4,
    )
    exact_basis = np.linalg.svd(
        np.array([np.bincount(t, minlength=200) for t in terms])
    ).Vh[:4]
    assert np.linalg.svd(exact_basis @ term_vectors[:200]).S == pytest.approx(
        1, abs=0.01
    )


def test_latent_space_is_fitted_on_all_passages(spark):
    texts = [
        generate_text(1, 200, "bb"),
        generate_text(1, 200, "bb"),
        generate_text(2, 90, "cc"),
        generate_text(3, 6, "dd"),
        "",
    ]
    docs = create_literal_df(
        spark, [(text or None,) for text in texts], "text string"
    ).repartition(3)
    idf = compute_idf(docs)
    zero_weight_items_df = create_literal_df(
        spark, [([0] * 32, 0.0)], "terms array<int>, weight double"
    )
    term_vectors = fit_term_vectors(
        zero_weight_items_df, idf, 16, compute_corpus_sketch(docs, idf, 16)
    )
    terms = Passages.of(ALPHABET.words(texts)).terms_of(slice(None))[:-1]
    tfidf_matrix = np.array(
        [np.bincount(t, idf[t], len(idf)) / np.linalg.norm(idf[t]) for t in terms]
    )
    projection_norms = np.linalg.norm(
        tfidf_matrix[:, :-1] @ (term_vectors[:-1] / idf[:-1, None]), axis=0
    )
    assert projection_norms == pytest.approx(
        np.linalg.svd(tfidf_matrix, compute_uv=False)[:16], rel=1e-3
    )


@pytest.mark.parametrize("block_bytes", [1 << 20, 700])
def test_detects_copies_paraphrases_and_excerpts(spark, block_bytes):
    question = generate_text(1, 40, "bb")
    long_text = generate_text(2, 90, "cc")
    short_text = generate_text(3, 6, "dd")
    items = [
        (1, question, "Forty two"),
        (1, question, "Forty two"),
        (2, long_text, None),
        (None, short_text, None),
    ]
    benchmark_df = create_literal_df(
        spark, [*items, (4, None, None), (5, "ka ki", None)], ITEMS_SCHEMA
    )
    cases = {
        1: (question.upper().replace(" ", ",\n"), [(1, "copy")]),
        2: (replace_words(question, (2,)), [(1, "copy")]),
        3: (replace_words(question, (1, 3)) + "? forty-two", [(1, "paraphrase")]),
        4: (replace_words(question, (1, 3)) + "? seven", []),
        5: (" ".join(long_text.split()[30:46]), [(2, "excerpt")]),
        6: (" ".join(sorted(question.split())), []),
        7: (f"{'spam ' * 40}{short_text} {'spam ' * 40}", [(None, "copy")]),
    }
    texts = {
        n: f"{generate_text(n, 100 + 3 * n)} {passage} {generate_text(-n, 200)}"
        for n, (passage, _) in cases.items()
    }
    docs = create_documents_df(spark, [*texts.items(), *make_edge_case_rows()])

    result = find_contamination(
        docs, benchmark_df, DecontaminationConfig(block_bytes=block_bytes)
    ).collect()
    assert len(result) == docs.count()
    for row in result:
        assert [(m.item_id, m.evidence) for m in row.matches] == cases.get(
            row.doc_id, ("", [])
        )[1]
        assert row.contaminated == bool(row.matches)
    (full_match,) = next(row.matches for row in result if row.doc_id == 1)
    assert (full_match.share, texts[1][full_match.start : full_match.end]) == (
        1,
        cases[1][0],
    )


@pytest.mark.usefixtures("as_if_large")
def test_drops_contaminated_rows_across_benchmark_blocks(spark):
    items = [(n, generate_text(n, 40, "bb"), None) for n in (1, 2)]
    contaminated_rows = [
        (doc_id, f"{generate_text(n, 70)} {text}")
        for n, text, _ in items
        for doc_id in (n, n, None, 905)
    ]
    clean_df = drop_contaminated(
        create_documents_df(spark, [*contaminated_rows, *make_edge_case_rows()]),
        create_literal_df(spark, items, ITEMS_SCHEMA),
        DecontaminationConfig(rank=16, block_bytes=1),
    )
    assert sort_rows(clean_df.collect()) == sort_rows(
        create_documents_df(spark, make_edge_case_rows()).collect()
    )


@pytest.mark.parametrize("items", [[], [(1, None, None)]])
def test_empty_or_null_benchmark_drops_no_rows(spark, items):
    docs = create_documents_df(spark, [(1, None), (2, "")])
    clean_df = drop_contaminated(docs, create_literal_df(spark, items, ITEMS_SCHEMA))
    assert (clean_df.dtypes, clean_df.count()) == (docs.dtypes, 2)


def test_detects_all_verbatim_leaks_in_sample_data(spark, small):
    sf_dir = small.with_name("sf0.1")

    def read_normalized_texts(table_name: str) -> list[tuple[int, str]]:
        rows = queries.read_table(spark, sf_dir, table_name).collect()
        return [
            (row[0], f" {' '.join(re.findall(r'[^\W_]+', row.text.lower()))} ")
            for row in rows
        ]

    items = read_normalized_texts("benchmark")
    verbatim_pairs = {
        (doc_id, item_id)
        for doc_id, text in read_normalized_texts("documents")
        for item_id, item in items
        if item in text
    }
    matches = (
        queries.benchmark_leaks(spark, sf_dir)
        .selectExpr("doc_id", "inline(matches)")
        .collect()
    )
    assert verbatim_pairs and verbatim_pairs <= {
        (row.doc_id, row.item_id) for row in matches
    }
    assert len(matches) <= 1.02 * len(verbatim_pairs)


def test_recall_stays_high_when_benchmark_size_far_exceeds_svd_rank(spark, small):
    """Check recall on synthetic items: document excerpts with 0%, 20% or 40% of their words replaced."""
    docs = queries.read_table(spark, small, "documents")
    rng = random.Random(0)
    words_by_doc = {
        row.doc_id: re.findall(r"[^\W_]+", row.text) for row in sorted(docs.collect())
    }
    eligible_doc_ids = [
        doc_id for doc_id, words in words_by_doc.items() if len(set(words)) > 80
    ]
    corpus_words = [word for words in words_by_doc.values() for word in words]
    replacement_patterns = [(), (2,), (1, 3)]
    items = []
    source_doc_ids = []
    for item_id in range(3000):
        source_doc_ids.append(rng.choice(eligible_doc_ids))
        words, length = words_by_doc[source_doc_ids[-1]], rng.randint(20, 60)
        start, offsets = (
            rng.randrange(len(words) - length - 2),
            replacement_patterns[item_id % 3],
        )
        indexed_words = enumerate(words[start : start + length])
        question = " ".join(
            rng.choice(corpus_words) if i % 5 in offsets else word
            for i, word in indexed_words
        )
        items.append(
            (item_id, question, " ".join(words[start + length : start + length + 2]))
        )

    report_df = find_contamination(docs, create_literal_df(spark, items, ITEMS_SCHEMA))
    detected_pairs = set(
        map(tuple, report_df.selectExpr("doc_id", "explode(matches.item_id)").collect())
    )
    is_detected = [
        (doc_id, item_id) in detected_pairs
        for item_id, doc_id in enumerate(source_doc_ids)
    ]
    copy_recall, near_copy_recall, paraphrase_recall = (
        fmean(is_detected[pattern_idx::3]) for pattern_idx in range(3)
    )
    assert copy_recall > 0.99 and near_copy_recall > 0.97 and paraphrase_recall > 0.9


def test_detects_all_verbatim_leaks_among_many_similar_items(spark):
    """Check on synthetic items that full 5- to 15-word copies and 13-word excerpts match, but 12-word excerpts do not."""
    short_items = {n: generate_text(n, 5 + n % 11) for n in range(110)}
    long_items = {n: generate_text(n, 60) for n in range(110, 1500)}
    excerpts = {
        n: " ".join(long_items[n].split()[n % 48 :][:13]) for n in range(110, 206)
    }
    below_threshold_excerpts = {
        n: " ".join(long_items[n].split()[n % 48 :][:12]) for n in range(206, 254)
    }
    injected_passages = short_items | excerpts | below_threshold_excerpts
    texts = [
        (
            n,
            f"{generate_text(9000 + n, n % 37)} 1 {text} 2 {generate_text(8000 + n, n % 41)}",
        )
        for n, text in injected_passages.items()
    ]
    benchmark_df = create_literal_df(
        spark,
        [(n, text, None) for n, text in (short_items | long_items).items()],
        ITEMS_SCHEMA,
    )

    matches = (
        find_contamination(create_documents_df(spark, texts), benchmark_df)
        .selectExpr("doc_id", "inline(matches)")
        .collect()
    )
    expected = {(n, n, "copy") for n in short_items} | {
        (n, n, "excerpt") for n in excerpts
    }
    assert {(row.doc_id, row.item_id, row.evidence) for row in matches} == expected


@settings(deadline=None)
@given(*[st.lists(st.text("ab", max_size=7), min_size=1, max_size=5)] * 2)
def test_ngram_index_hits_match_brute_force(items, texts):
    ngram_lengths = [min(3, len(item)) for item in items]
    index = NgramIndex(
        ALPHABET.words([" ".join(item) for item in items]), np.array(ngram_lengths)
    )
    expected = [
        (text_idx, start, item_idx)
        for text_idx, text in enumerate(texts)
        for start in range(len(text))
        for item_idx, length in enumerate(ngram_lengths)
        if 0 < length <= len(text) - start
        and text[start : start + length] in items[item_idx]
    ]
    assert (
        sorted(index.hits(ALPHABET.words([" ".join(text) for text in texts])))
        == expected
    )


@pytest.mark.parametrize("block_bytes", [1 << 20, 500])
def test_low_word_count_items_require_min_length_or_nearby_answer(
    spark, caplog, block_bytes
):
    """All questions and documents are synthetic."""
    items = [
        (1, "Thank you very much", None),
        (2, "小明有五个苹果，吃了两个，还剩几个？", None),
        (3, "日本で一番高い山は何ですか。", "富士山"),
        (4, "Capital of Australia?", "Canberra"),
        (5, "Define electroencephalographic desynchronisation", None),
        (6, "甲有三本，乙有四本，丙有五本，丁有六本，共有几本？", None),
        (7, "Cat or dog?", "dog"),
        (8, None, "seven"),
    ]
    cases = {
        1: ("Thank you very much for reading.", []),
        2: (
            "🙂 请问小明有五个苹果,吃了两个,还剩几个呢",
            [(2, "小明有五个苹果,吃了两个,还剩几个")],
        ),
        3: ("小明有五个苹果，吃了两个，还剩三个。", []),
        4: ("問1日本で一番高い山は何ですか", [(3, "日本で一番高い山は何ですか")]),
        5: (
            "CAPITAL of Australia? The answer is Canberra.",
            [(4, "CAPITAL of Australia")],
        ),
        6: (f"The capital of Australia {generate_text(1, 50)} Canberra", []),
        7: (f"{items[4][1]}.", [(5, items[4][1])]),
        8: (f"已知{items[5][1]}", [(6, items[5][1][:-1])]),
        9: ("Bring your cat or dog.", []),
    }
    texts = {
        n: f"{generate_text(n, 40)} {passage} {generate_text(-n, 40)}"
        for n, (passage, _) in cases.items()
    }
    docs = create_documents_df(spark, [*texts.items(), *make_edge_case_rows()])
    benchmark_df = create_literal_df(spark, items, ITEMS_SCHEMA)

    for row in find_contamination(
        docs, benchmark_df, DecontaminationConfig(block_bytes=block_bytes)
    ).collect():
        actual = [
            (match.item_id, texts[row.doc_id][match.start : match.end])
            for match in row.matches
        ]
        assert actual == cases.get(row.doc_id, ("", []))[1]
    assert "skipped 2 benchmark items" in caplog.text
