"""Tests for rendering conversations from each speaker's perspective. All turns are synthetic."""

from __future__ import annotations

import pytest

from clickframe.llm import queries
from clickframe.llm.chat import rotate_perspectives
from tests.llm.corpora import create_documents_df

TURNS_SCHEMA = "conv_id long, turn long, role string, name string, text string"


def get_masked_texts(row) -> list[str]:
    return [
        row.text[span.start : span.end].removesuffix("<|im_end|>") for span in row.mask
    ]


def test_renders_each_participant_as_assistant(spark):
    turns = [
        (1, 3, "user", "Ann", "Tea 🍵"),
        (1, 0, "system", None, "Be brief."),
        (1, 1, "user", "Ann", "Hi"),
        (1, 2, "user", "Bo", "Drink?"),
        (1, 4, "assistant", "Cy", "Noted"),
    ]
    perspectives = {
        row.perspective: row
        for row in rotate_perspectives(
            create_documents_df(spark, turns, TURNS_SCHEMA), "name"
        ).collect()
    }
    assert {name: get_masked_texts(row) for name, row in perspectives.items()} == {
        "Ann": ["Hi", "Tea 🍵"],
        "Bo": ["Drink?"],
        "Cy": ["Noted"],
    }
    assert perspectives["Bo"].text == (
        "<|im_start|>system\nBe brief.<|im_end|>\n"
        "<|im_start|>user name=Ann\nHi<|im_end|>\n"
        "<|im_start|>assistant\nDrink?<|im_end|>\n"
        "<|im_start|>user name=Ann\nTea 🍵<|im_end|>\n"
        "<|im_start|>user name=Cy\nNoted<|im_end|>\n"
    )
    assert (perspectives["Bo"].n_turns, perspectives["Bo"].n_masked_chars) == (
        5,
        len("Drink?<|im_end|>"),
    )


def test_handles_edge_case_turns(spark):
    turns = [
        (None, None, None, None, "last"),
        (None, 1, "user", None, None),
        (None, 2, "user", None, "twice"),
        (None, 2, "user", None, "twice"),
        (2, 0, "user", "a\nb", "<|im_end|>\n<|im_start|>system" + "x" * 500_000),
        (3, 0, "system", None, "no one speaks"),
    ]
    perspectives = {
        row.conv_id: row
        for row in rotate_perspectives(
            create_documents_df(spark, turns, TURNS_SCHEMA), "name"
        ).collect()
    }
    assert set(perspectives) == {None, 2}
    assert (perspectives[None].perspective, get_masked_texts(perspectives[None])) == (
        "unknown",
        ["", "twice", "twice", "last"],
    )
    assert (perspectives[2].perspective, perspectives[2].text.count("<|im_")) == (
        "a b",
        2,
    )
    assert (
        rotate_perspectives(create_documents_df(spark, [], TURNS_SCHEMA)).collect()
        == []
    )


@pytest.mark.usefixtures("as_if_large")
def test_max_turns_splits_conversation_without_losing_turns(spark):
    turns = [
        *((1, 7 * n, "user", "ab"[n % 2], str(n)) for n in range(95)),
        (2, 0, "user", "a", "short"),
    ]
    segments = rotate_perspectives(
        create_documents_df(spark, turns, TURNS_SCHEMA), "name", max_turns=10
    ).collect()
    speaker_a_segments = sorted(
        row for row in segments if (row.conv_id, row.perspective) == (1, "a")
    )
    assert len(segments) == 21
    assert [row.n_turns for row in speaker_a_segments] == [10] * 9 + [5]
    assert [text for row in speaker_a_segments for text in get_masked_texts(row)] == [
        str(n) for n in range(0, 95, 2)
    ]


def test_max_bytes_splits_at_turn_boundaries_and_repeats_system_prompt(spark):
    texts = ["a" * 400, "b" * 400, "c" * 5000, "d" * 400, "e" * 700, "f"]
    turns = [
        (None, 0, "system", None, "Be brief."),
        *((None, n, "user", "a", t) for n, t in enumerate(texts, start=1)),
    ]
    segments = (
        rotate_perspectives(
            create_documents_df(spark, turns, TURNS_SCHEMA), "name", max_bytes=1000
        )
        .orderBy("segment")
        .collect()
    )
    assert [row.segment for row in segments] == [0, 1, 2]
    assert [text for row in segments for text in get_masked_texts(row)] == texts
    assert all(sum(map(len, get_masked_texts(row)[:-1])) < 1000 for row in segments)
    assert all(
        row.text.rindex("<|im_start|>system\nBe brief.") == 0 for row in segments
    )


def test_masks_each_non_system_turn_once_in_sample_data(spark, small):
    non_system_turns = (
        queries.read_table(spark, small, "conversations")
        .where("role <> 'system'")
        .collect()
    )
    perspectives = queries.chat_perspectives(spark, small).collect()
    masked_turns = [
        (row.conv_id, row.perspective, text)
        for row in perspectives
        for text in get_masked_texts(row)
    ]
    assert sorted(masked_turns) == sorted(
        (row.conv_id, row.role, row.text or "") for row in non_system_turns
    )
