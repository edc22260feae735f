"""Tests that run queries on small inputs and compare the results with hand-computed values."""

from math import asinh, log, sqrt

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pytest import approx

from clickframe.queries.catalog import QUERIES

NAN, INF = float("nan"), float("inf")

# Model a has a score tied across classes, a null score and a duplicate row. Model b has only negative labels.
PREDICTIONS = {
    "id": [1, 2, 3, 4, 4, 1, 2, 3],
    "model_name": list("aaaaabbb"),
    "fold": pa.array([0] * 8, pa.int32()),
    "y": [1, 0, 1, 0, 0, 0, 0, 0],
    "p": [0.8, 0.8, None, 0.2, 0.2, 0.1, 0.2, 0.3],
}


@pytest.fixture
def run(spark, tmp_path):
    def run_query(query_name, **tables):
        for name, columns in tables.items():
            pq.write_table(pa.table(columns), tmp_path / f"{name}.parquet")
        return sorted(
            QUERIES[query_name](spark, str(tmp_path)).collect(), key=lambda row: row[:2]
        )

    return run_query


def test_precision_and_recall(run):
    curve = run("precision_recall_curve", valid_predictions=PREDICTIONS)
    assert [row[1:] for row in curve[:4]] == [
        (1, 0.8, 2, 1, 1 / 2, 1 / 2),
        (2, 0.5, 3, 2, 2 / 3, 1),
        (3, 0.2, 4, 2, 2 / 4, 1),
        (1, 0.3, 1, 0, 0, None),
    ]


def test_fold_metrics(run):
    a, b = run("fold_metrics", valid_predictions=PREDICTIONS)
    ap = (1 / 2 + 2 / 3) / 2
    wll = -log(0.8 * 0.5 * 0.2 * 0.8) / 4
    assert (a.n, a.click_rate, a.n_unscored, a.min_p, a.max_p) == (4, 0.5, 1, 0.2, 0.8)
    assert (a.ap, a.wll, a.composite, a.roc_auc) == approx(
        (ap, wll, ap / 2 + 0.5 / (1 + wll), 2.5 / 4)
    )
    assert (b.ap, b.wll, b.roc_auc) == (0, approx(-log(0.9 * 0.8 * 0.7) / 3), None)


def test_temperature_search(run):
    rows = run("temperature_search", valid_predictions=PREDICTIONS)
    # A temperature of 2 takes the square root of the odds, so 4:1 becomes 2:1.
    (scaled_wll,) = [
        row.wll
        for row in rows
        if row.model_name == "a" and row.temperature == approx(2)
    ]
    assert scaled_wll == approx(-log(2 / 3 * 1 / 2 * 1 / 3 * 2 / 3) / 4)
    assert {row.model_name: row.temperature for row in rows if row.is_best} == approx(
        {"a": 2, "b": 0.5}
    )


def test_rank_correlation(run):
    # The centred ranks are (0.5, 0.5, -1) and (-1, 0, 1).
    (row,) = run("model_rank_correlation", valid_predictions=PREDICTIONS)
    assert tuple(row) == ("a", "b", 3, 2, approx(-1.5 / sqrt(1.5 * 2)))


def test_mean_blend_raises_when_all_predictions_are_invalid(run):
    with pytest.raises(ValueError, match="no predictions"):
        invalid_predictions = PREDICTIONS | {"p": [NAN, INF, None, NAN] * 2}
        run(
            "mean_blend_submission",
            test_predictions=invalid_predictions,
            submission_template={"line_no": [1], "id": [1]},
        )


def test_conversion_report(run):
    columns = {
        "id": range(6),
        "gender": [None, "nan", " 2", "1e7", "", "1"],
        "feat_a": [None, NAN, -INF, 2e6, 1e6, 0],
    }
    rows = run(
        "conversion_report",
        train_impressions=columns | {"clicked": [0] * 6},
        test_impressions=columns,
    )
    assert [row[1:] for row in rows[:2]] == [
        ("feat_a", 6, 1, 1, 1, 0, 1, 2),
        ("gender", 6, 1, 0, 0, 2, 1, 2),
    ]


def test_schema_alignment(run):
    train = {
        "id": [1, 2],
        "gender": ["1", None],
        "feat_a": [1.0, None],
        "user_new": [True, False],
        "clicked": [0, 1],
    }
    test = {
        "id": [3],
        "gender": ["2"],
        "feat_a": pa.array([None], pa.float64()),
        "feat_b": [7],
    }
    rows = {
        row[0]: row[1:]
        for row in run("align_schemas", train_impressions=train, test_impressions=test)
    }
    assert rows == {
        "id": (1, "numeric", 2, 1, False, False, False),
        "gender": (2, "categorical", 1, 1, True, False, True),
        "feat_a": (3, "numeric", 1, 0, True, False, False),
        "user_new": (4, "boolean", 2, None, False, True, True),
        "clicked": (5, "numeric", 2, None, False, False, False),
        "feat_b": (6, "numeric", None, 1, False, False, False),
    }


def test_mutual_information_ranking(run):
    columns = {
        "feat_same": [0, 0, 1, 2.0],
        "feat_flat": [5.0] * 4,
        "feat_half": [None, 1, 1, 2.0],
    }
    rows = run(
        "rank_features_by_information",
        train_impressions={"id": range(4), "clicked": [0, None, 1, 1]} | columns,
    )
    assert rows == [
        ("feat_flat", 0, 3, True),
        ("feat_half", approx(log(2) / 2), 2, True),
        ("feat_same", approx(log(2)), 1, True),
    ]


def test_padded_tokens(run):
    sequences = {
        "id": range(3),
        "seq": ["7, x,-1,100,099", None, ",".join(["1"] * 5 + ["2"] * 1150)],
    }
    mixed, empty, long = run(
        "seq_padded_tokens", train_impressions=sequences, test_impressions=sequences
    )[:3]
    assert (mixed.tokens, mixed.true_len) == ([7, 100, 100, 99] + [101] * 1148, 4)
    assert (empty.tokens, empty.true_len) == ([101] * 1152, 1)
    assert (long.tokens, long.true_len) == ([1] * 2 + [2] * 1150, 1152)


def test_asinh_transform(run):
    sequences = {"id": range(3), "seq": ["3,-3,x,9", None, "1e300"]}
    truncated, empty, clipped = run(
        "seq_asinh_inputs", train_impressions=sequences, test_impressions=sequences
    )[:3]
    assert (
        *truncated.seq_values,
        truncated.seq_len,
        truncated.seq_mean,
        truncated.seq_std,
    ) == approx((asinh(3), -asinh(3), 2, 0, asinh(3)))
    assert (empty.seq_values, empty.seq_len, clipped.seq_values) == ([0], 1, [30])


@pytest.mark.parametrize(("spelled_rows", "code"), [(0, 0), (49, 1), (50, 0)])
def test_literal_null_sentinel_shares_null_code_unless_rare(run, spelled_rows, code):
    genders = [None, "rare", *["x"] * 50, *["__NA__"] * spelled_rows]
    test = {"id": range(5), "gender": ["__NA__", None, "rare", "x", "unseen"]}
    train = {"id": range(len(genders)), "gender": genders}
    rows = run("rare_ordinal_encode", train_impressions=train, test_impressions=test)
    assert [row.gender for row in rows[:5]] == [code, 0, 1, 2, -1]
