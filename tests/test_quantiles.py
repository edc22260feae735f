"""Tests for exact and approximate numeric column statistics, using NumPy as the reference."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from clickframe.operators.drift import compute_order_stats
from clickframe.operators.profile import approx_column_profile, target_correlation
from clickframe.operators.quantiles import (
    evenly_spaced_probabilities,
    exact_quantiles,
    out_of_fold_quantiles,
    deterministic_approx_quantiles,
)
from clickframe.operators.value_counts import approx_top_values, top_values
from clickframe.queries import profiles
from tests.helpers import get_table_paths, collect_rows

NUM_ROWS = 20_000
_RNG = np.random.default_rng(5)
COLUMNS = {
    "smooth": _RNG.lognormal(0, 3, NUM_ROWS),
    "rising": np.arange(NUM_ROWS, dtype=float),
    "hot": np.where(_RNG.random(NUM_ROWS) < 0.6, 0.0, _RNG.normal(size=NUM_ROWS)),
    "codes": _RNG.integers(-2, 3, NUM_ROWS).astype(float),
    "dirty": _RNG.choice(
        [np.nan, np.inf, -np.inf, -0.0, 0.0, 1e300, -1e300, 4.5], NUM_ROWS
    ),
    "sparse": np.where(np.arange(NUM_ROWS) % 3000 == 1, np.arange(NUM_ROWS), np.nan),
    "constant": np.full(NUM_ROWS, 3.0),
    "single": np.where(np.arange(NUM_ROWS) == 9, 2.5, np.nan),
    "empty": np.full(NUM_ROWS, np.nan),
}
SORTED_FINITE_VALUES = {
    name: np.sort(values[np.isfinite(values)])
    for name, values in COLUMNS.items()
    if name != "empty"
}


@pytest.fixture(scope="module")
def table(spark):
    return spark.createDataFrame(pa.table({**COLUMNS, "fold": np.arange(NUM_ROWS) % 3}))


def rank_error(values, estimate, q):
    lower_rank = values.searchsorted(estimate, "left")
    upper_rank = values.searchsorted(estimate, "right")
    return max(lower_rank / len(values) - q, q - upper_rank / len(values)) - 1 / len(
        values
    )


@pytest.mark.parametrize("max_sorted_rows", [NUM_ROWS, 10])
def test_exact_quantiles_match_numpy(table, as_if_large, monkeypatch, max_sorted_rows):
    monkeypatch.setattr(
        "clickframe.operators.quantiles._MAX_SORTED_ROWS", max_sorted_rows
    )
    probabilities = [0.99, *evenly_spaced_probabilities(32), 0.001]
    actual = exact_quantiles(table, list(COLUMNS), probabilities)
    assert actual.keys() == SORTED_FINITE_VALUES.keys()
    for name, values in SORTED_FINITE_VALUES.items():
        assert actual[name] == pytest.approx(
            np.quantile(values, probabilities), rel=1e-12
        ), name


def test_out_of_fold_quantiles_exclude_own_fold(table):
    for fold, actual in enumerate(
        out_of_fold_quantiles(table, list(COLUMNS), evenly_spaced_probabilities(8), 3)
    ):
        for name, values in COLUMNS.items():
            oof_values = values[(np.arange(NUM_ROWS) % 3 != fold) & np.isfinite(values)]
            expected = (
                pytest.approx(
                    np.quantile(oof_values, evenly_spaced_probabilities(8)), rel=1e-12
                )
                if len(oof_values)
                else None
            )
            assert actual.get(name) == expected, name


def test_empty_dataframe_has_no_quantiles(table):
    assert exact_quantiles(table.limit(0), ["hot"], [0.5]) == {}
    assert deterministic_approx_quantiles(table.limit(0), ["hot"], 4) == {}


def test_approx_quantiles_are_deterministic_and_within_error_bound(table, as_if_large):
    actual = deterministic_approx_quantiles(table, list(COLUMNS), 100)
    assert actual == deterministic_approx_quantiles(table, list(COLUMNS), 100)
    for name, values in SORTED_FINITE_VALUES.items():
        assert (actual[name][0], actual[name][-1]) == (values[0], values[-1])
        assert (
            max(
                rank_error(values, x, q)
                for x, q in zip(actual[name], evenly_spaced_probabilities(100))
            )
            <= 0.004
        ), name


def test_approx_profile_is_within_error_bounds(table):
    profile = {
        row["feature"]: row
        for row in collect_rows(approx_column_profile(table, list(COLUMNS)))
    }
    assert [
        profile["empty"][name]
        for name in ("n_values", "n_distinct", "min_value", "p50")
    ] == [0, 0, None, None]
    for name, values in SORTED_FINITE_VALUES.items():
        row, num_distinct = profile[name], len(np.unique(values))
        assert (row["n_values"], row["min_value"], row["max_value"]) == (
            len(values),
            values[0],
            values[-1],
        )
        assert abs(row["n_distinct"] - num_distinct) <= 0.05 * num_distinct + 1
        assert all(
            rank_error(values, row[f"p{q}"], q / 100) <= 0.005 for q in (10, 50, 90)
        ), name


def test_approx_value_counts_are_within_error_bound_for_long_tail(spark):
    values = [
        int(x) if x > 1 else None for x in np.random.default_rng(1).zipf(1.15, 60_000)
    ]
    counts = Counter(values)
    max_error = len(values) / 200
    assert len(counts) > 10_000
    top_rows = sorted(
        approx_top_values(
            spark.createDataFrame(pa.table({"x": values})), error=1 / 200
        ).collect()
    )
    assert [row.rank_no for row in top_rows] == list(range(1, 21))
    assert all(abs(row.n - counts[row.num_value]) <= max_error for row in top_rows)
    tail_counts = [
        n
        for value, n in counts.items()
        if value not in {row.num_value for row in top_rows}
    ]
    assert (
        max(tail_counts)
        <= min(counts[row.num_value] for row in top_rows) + 2 * max_error
    )


def test_approx_value_counts_are_exact_when_error_bound_is_below_one_row(
    spark, awkward
):
    exact_df = top_values(
        spark.read.parquet(*get_table_paths(awkward, "train_impressions"))
    )
    assert set(profiles.approx_value_counts(spark, str(awkward)).collect()) == set(
        exact_df.collect()
    )


def test_direction_and_correlation_are_null_with_too_few_values(spark):
    df = spark.range(99).selectExpr(
        "id", "id AS x", "IF(id < 2, id, NULL) AS pair", "int(id > 50) AS clicked"
    )
    assert compute_order_stats(df, ["pair"]).collect() == [
        ("pair", 2, 0.0, 0.0, 0, None)
    ]
    assert target_correlation(df, ["x"]).collect() == [("x", 99, None, None)]
