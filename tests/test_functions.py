"""Tests for scalar SQL expressions and sequence batch helpers."""

import math
import re
import statistics
from collections import Counter
from itertools import groupby, takewhile

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clickframe.columns import match_columns
from clickframe.functions import sequence_batches
from clickframe.functions.hashing import arithmetic_fold, blake2b_buckets
from clickframe.functions.numbers import clip, decimal_number, parse_decimal
from clickframe.functions.sql import literal, number_array, is_in, quoted
from tests.helpers import md5_to_int

VALID_DECIMALS = {
    "7": 7.0,
    "-3.5": -3.5,
    ".5": 0.5,
    "1e2": 100.0,
    "\t+07\r\n": 7.0,
    "4.": 4.0,
}
INVALID_DECIMALS = [
    None,
    "",
    " ",
    ".",
    "nan",
    "inf",
    "0x1f",
    "12d",
    "1,250",
    "1e400",
    "1 2",
    "\x011",
    "\xa01",
    "٣",
    "1_0",
]

TOKEN_STRATEGY = st.one_of(
    st.integers(-2, 4).map(str),
    st.sampled_from(["", " 3", "+02", "x", "1.5", "9" * 20]),
)
SEQUENCES_STRATEGY = st.lists(
    st.none() | st.lists(TOKEN_STRATEGY, max_size=30).map(",".join), max_size=6
)


def evaluate(spark, expressions):
    return list(spark.range(1).selectExpr(*expressions).first())


def parse_integer_tokens(text):
    numbers = [
        int(token)
        for token in (text or "").split(",")
        if re.fullmatch(r" ?[+-]?[0-9]+", token)
    ]
    return [number for number in numbers if number < 2**63]


def test_sql_literals_round_trip(spark):
    values = [
        "it's",
        "a\\b",
        "${env:HOME}",
        "\n\0",
        "\U0001f600",
        "",
        -1,
        -(2**63),
        1e-7,
        -math.inf,
        True,
        None,
    ]
    assert evaluate(spark, map(literal, values)) == values
    assert evaluate(
        spark, [number_array([0.1, -math.inf]), number_array([]), is_in("1", [])]
    ) == [
        [0.1, -math.inf],
        [],
        False,
    ]


def test_quoted_escapes_special_characters_in_column_names(spark):
    name = "a.b `c`"
    assert spark.range(1).toDF(name).selectExpr(quoted(name)).columns == [name]


def test_sql_and_python_decimal_parsing_match(spark):
    expected = VALID_DECIMALS | dict.fromkeys(INVALID_DECIMALS)
    assert [parse_decimal(text) for text in expected] == list(expected.values())
    assert evaluate(
        spark, [decimal_number(f"string({literal(text)})") for text in expected]
    ) == list(expected.values())


def test_clip_preserves_null_and_prioritizes_upper_bound(spark):
    cases = [
        clip("double(NULL)", 0.0, 1.0),
        clip("5D", 9.0, 7.0),
        clip("5D", None, None),
    ]
    assert evaluate(spark, cases) == [None, 7.0, 5.0]


def test_arithmetic_fold_handles_extreme_and_string_ids(spark):
    ids = [2**63 - 1, -(2**63), -7]
    expected = [
        (number * 104729 + 42) % 5 for number in [*ids, 12, md5_to_int("TEST_01")]
    ]
    assert (
        evaluate(
            spark,
            [arithmetic_fold(literal(row_id), 5) for row_id in [*ids, "12", "TEST_01"]],
        )
        == expected
    )


def test_known_token_buckets():
    assert blake2b_buckets([7, 57, -1], 128).tolist() == [2, 28, 102]


def test_column_patterns_match_names_and_prefixes_excluding_label():
    names = ["user_b", "User_c", "user_a", "gender", "clicked", "seq"]
    assert match_columns(names, ["user_*", "gender", "gender", "absent"]) == [
        "gender",
        "user_a",
        "user_b",
    ]
    assert match_columns(names, ["c*", "seq"]) == []


@settings(deadline=None, database=None)
@given(SEQUENCES_STRATEGY)
def test_token_features_match_python_reference(texts):
    features = sequence_batches.compute_token_features(
        *sequence_batches.parse_tokens(pa.array(texts, pa.string())), 10.0
    )
    for i, text in enumerate(texts):
        tokens, actual = parse_integer_tokens(text), {
            name: column[i] for name, column in features.items()
        }
        if not tokens:
            assert not any(actual.values())
            continue
        n, ranked = len(tokens), Counter(tokens).most_common()
        assert actual == pytest.approx(
            {
                "seq_len": n,
                "uniq_cnt": len(ranked),
                "uniq_ratio": len(ranked) / n,
                "top1_id": ranked[0][0],
                "top1_share": ranked[0][1] / n,
                "top2_share": ranked[1][1] / n if len(ranked) > 1 else 0,
                "last_id": tokens[-1],
                "entropy": -sum(
                    count / n * math.log(count / n + 1e-12) for _, count in ranked
                ),
                "rep_run_max": max(len(list(run)) for _, run in groupby(tokens)),
                "decayed_unique": sum(
                    2 ** (-tokens[::-1].index(token) / 10) for token, _ in ranked
                ),
            }
        )


@settings(deadline=None, database=None)
@given(SEQUENCES_STRATEGY)
def test_value_stats_match_python_reference(texts):
    stats = sequence_batches.compute_value_stats(
        sequence_batches.parse_values(pa.array(texts, pa.string())), [3]
    )
    for i, text in enumerate(texts):
        values = list(
            takewhile(
                lambda x: x is not None, map(parse_decimal, (text or "").split(","))
            )
        ) or [0.0]
        slope = (
            statistics.linear_regression(range(len(values)), values).slope
            if len(values) > 1
            else 0
        )
        expected = {
            "seq_len": len(values),
            "seq_last": values[-1],
            "seq_std": statistics.pstdev(values),
            "seq_last3_mean": statistics.fmean(values[-3:]),
            "seq_slope": slope,
        }
        tolerance = 1e-9 * max(1, *map(abs, values))
        assert {name: stats[name][i] for name in expected} == pytest.approx(
            expected, rel=1e-6, abs=tolerance
        )
