"""Tests for the lexicon transducer and for BPE encoding and decoding, with `tokenizers` as the reference."""

from __future__ import annotations

import hashlib
import struct
import sys
from itertools import batched
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from clickframe.llm import queries
from clickframe.llm.bpe import Encoder
from clickframe.llm.transducer import Lexicon, compile_lexicon
from clickframe.llm.vocabulary import _UNSETTLED, Vocabulary
from clickframe.operators.reshape import create_literal_df
from tests.llm.corpora import create_documents_df, sort_rows, make_edge_case_rows

EDGE_CASE_TEXTS = [
    "It's 2024, and THEY'LL say: don't!!! ''s",
    "a<|endoftext|>b <|ENDOFTEXT|> <|startoftext|><|endoftext|>",
    "ΟΔΟΣ İstanbul ǅ ß e\u0301 \u0301 ½ ٣ 漢字かな 한국어",
    "emoji 🙂🙂 ΟΔΟΣ and\x1cseparators\x85of\u00a0all\u2028kinds\0",
    "ab" * 3000,
]


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(queries.get_default_tokenizer_path())


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    return Vocabulary.load(queries.get_default_tokenizer_path())


def build_lexicon(entries: dict, folder: Path) -> Lexicon:
    (folder / "lexicon").write_bytes(compile_lexicon(entries.items()))
    return Lexicon(str(folder / "lexicon"))


def run_reference_tokenizer(
    tokenizer: Tokenizer, text: str | None
) -> tuple[int, bytes, str]:
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return (
        len(ids),
        struct.pack(f"<{len(ids)}I", *ids),
        tokenizer.decode(ids, skip_special_tokens=False),
    )


@settings(deadline=None)
@given(
    st.dictionaries(
        st.text("abé", max_size=5), st.lists(st.integers(0, 2), max_size=4)
    ),
    st.lists(st.text("abéc", max_size=6)),
)
def test_lexicon_lookup_returns_only_stored_entries(
    tmp_path_factory, entries, extra_words
):
    words = [*entries, *extra_words]
    actual = build_lexicon(entries, tmp_path_factory.mktemp("lexicon")).look_up(
        [word.encode() for word in words]
    )
    assert actual.to_pylist() == [entries.get(word) for word in words]


def test_lexicon_shares_common_suffixes(tmp_path):
    stems = {"walk": 1, "talk": 2, "balk": 3}
    suffixes = {"ing": 8, "ed": 9}
    entries = {
        stem + suffix: [stem_id, suffix_id]
        for stem, stem_id in stems.items()
        for suffix, suffix_id in suffixes.items()
    }
    assert (
        build_lexicon(entries, tmp_path).arc_count
        == len("wtb" + "alk" + "ing" + "ed") + 1
    )


@settings(deadline=None, max_examples=300)
@given(st.text() | st.text("ab '<|>Σ1\n"))
def test_bpe_merges_match_reference_tokenizer(library, vocabulary, text):
    ids = [token for word in vocabulary.words(text) for token in vocabulary.merge(word)]
    assert ids == library.encode(text, add_special_tokens=False).ids


def test_pre_tokenization_matches_reference_for_stable_characters(library, vocabulary):
    for characters in batched(
        _UNSETTLED.sub("", "".join(map(chr, range(sys.maxunicode + 1)))), 2000
    ):
        text = " ".join(f"a{c}.{c}\u0323" for c in characters)
        pre_tokens = library.pre_tokenizer.pre_tokenize_str(
            normalized := library.normalizer.normalize_str(text)
        )
        assert vocabulary.words(text) == [
            normalized[start:end] for _, (start, end) in pre_tokens
        ]


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="word ends"):
        Vocabulary.load(
            Path(queries.get_default_tokenizer_path()).with_name("byte_bpe_50k.json")
        )


def test_encodes_and_decodes_edge_cases_with_partial_lexicon(spark, library):
    rows = [*enumerate(EDGE_CASE_TEXTS), *make_edge_case_rows()]
    docs = create_documents_df(spark, rows)
    encoder = Encoder.fit(docs, queries.get_default_tokenizer_path(), lexicon_words=300)
    expected = [
        (doc_id, *run_reference_tokenizer(library, text)) for doc_id, text in rows
    ]
    assert sort_rows(encoder.encode(docs, round_trip=True).collect()) == sort_rows(
        expected
    )

    packed_rows = [(0, expected[0][2]), (1, None), (2, struct.pack("<3I", 0, 10**6, 1))]
    decoded_df = encoder.decode(
        create_literal_df(spark, packed_rows, "doc_id long, ids binary")
    )
    assert sort_rows(decoded_df.collect()) == [
        (0, expected[0][3]),
        (1, ""),
        (2, library.decode([0, 10**6, 1])),
    ]


def test_token_digests_match_reference_on_sample_data(spark, tiny, library):
    expected = []
    for row in queries.read_table(spark, tiny, "documents").collect():
        n_tokens, ids, text = run_reference_tokenizer(library, row.text)
        expected.append(
            (
                row.doc_id,
                n_tokens,
                hashlib.sha256(ids).hexdigest(),
                hashlib.sha256(text.encode()).hexdigest(),
            )
        )
    assert sort_rows(queries.token_digests(spark, tiny).collect()) == sort_rows(
        expected
    )
