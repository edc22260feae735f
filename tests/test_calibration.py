"""Tests for calibration and blending against optimality conditions and brute-force results."""

import math
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from clickframe.jobs import submitting
from clickframe.queries import evaluation
from tests.helpers import (
    assert_same_rows,
    read_json,
    get_table_paths,
    collect_rows,
    read_table_rows,
)

PAIRED_PREDICTIONS_SCHEMA = "id long, p_first double, p_second double, positive boolean"
PREDICTIONS_SCHEMA = "id long, model_name string, fold int, p double, y int"


def score(p):
    return 0.5 if p is None or math.isnan(p) else min(max(p, 1e-6), 1 - 1e-6)


def logit(s):
    return np.log(s / (1 - s))


def sigmoid(z):
    return 1 / (1 + np.exp(-z))


def read_grouped_rows(data_dir, table, *keys):
    groups = defaultdict(list)
    for row in {
        (row["id"], row["model_name"], row["fold"]): row
        for row in read_table_rows(data_dir, table)
    }.values():
        groups[tuple(row[key] for key in keys)].append(row)
    return groups


def get_scores_and_labels(rows):
    return np.array([score(row["p"]) for row in rows]), np.array(
        [row["y"] == 1 for row in rows], float
    )


def read_finite_predictions(data_dir):
    groups = read_grouped_rows(data_dir, "test_predictions", "model_name", "id")
    finite = {
        key: [r for r in rows if r["p"] is not None and math.isfinite(r["p"])]
        for key, rows in groups.items()
    }
    return {key: rows for key, rows in finite.items() if rows}


def compute_mean_scores(data_dir):
    return {
        key: score(np.mean([row["p"] for row in rows]))
        for key, rows in read_finite_predictions(data_dir).items()
    }


def assert_optimal(x, y, weights, slope, intercept):
    """Assert that the gradient is near zero, which implies a minimum because the regularized loss is convex."""
    residuals = weights * (sigmoid(slope * x + intercept) - y)
    assert [residuals @ x + slope, residuals.sum()] == pytest.approx(
        [0, 0], abs=1e-8 * weights.sum()
    )


def test_platt_calibration_minimizes_class_balanced_loss(spark, awkward, as_if_large):
    rows = collect_rows(evaluation.platt_calibration(spark, str(awkward)))
    fits = {
        row["model_name"]: {"slope": row["slope"], "intercept": row["intercept"]}
        for row in rows
    }
    for (model,), validation_rows in read_grouped_rows(
        awkward, "valid_predictions", "model_name"
    ).items():
        s, y = get_scores_and_labels(validation_rows)
        if model == "one_class":
            assert fits[model] == {"slope": 1, "intercept": 0}
        else:
            assert_optimal(
                logit(s),
                y,
                np.where(y, 0.5 / y.sum(), 0.5 / (1 - y).sum()),
                **fits[model],
            )

    def calibrate(p, slope, intercept):
        return sigmoid(slope * logit(p) + intercept)

    expected = [
        {
            "model_name": m,
            "id": i,
            "p_mean": p,
            **fits[m],
            "p_calibrated": calibrate(p, **fits[m]),
        }
        for (m, i), p in compute_mean_scores(awkward).items()
    ]
    assert_same_rows(rows, expected, 1e-9)


def test_fold_calibration_minimizes_loss_and_calibrates_test_scores_per_fold(
    spark, awkward, output
):
    table_paths = get_table_paths(awkward, "valid_predictions", "test_predictions")
    fits = {
        (row.model_name, row.fold): row
        for row in submitting.calibrate_folds(spark, *table_paths, output).collect()
    }

    def calibrate(s, fit):
        return s if fit.slope is None else sigmoid(fit.slope * s + fit.intercept)

    folds = read_grouped_rows(awkward, "valid_predictions", "model_name", "fold")
    assert fits.keys() == folds.keys()
    for key, fit in fits.items():
        s, y = get_scores_and_labels(folds[key])
        assert (fit.slope is None) == (y.min() == y.max())
        if fit.slope is not None:
            assert_optimal(s, y, np.ones(len(y)), fit.slope, fit.intercept)
        calibrated = calibrate(s, fit)
        losses = [-np.log(np.where(y, p, 1 - p)).mean() for p in (s, calibrated)]
        assert fit[4:] == pytest.approx(
            [*losses, calibrated.min(), calibrated.max(), calibrated.mean()]
        )
    expected = [
        {
            "model_name": m,
            "id": i,
            "p_calibrated": np.mean(
                [calibrate(score(r["p"]), fits[m, r["fold"]]) for r in rows]
            ),
        }
        for (m, i), rows in read_finite_predictions(awkward).items()
    ]
    assert_same_rows(pq.read_table(f"{output}/predictions").to_pylist(), expected, 1e-9)


def test_isotonic_calibration_matches_min_max_formula(spark, awkward, as_if_large):
    curves = {}
    for (model,), validation_rows in read_grouped_rows(
        awkward, "valid_predictions", "model_name"
    ).items():
        s, y = get_scores_and_labels(validation_rows)
        unique_scores, inverse = np.unique(s, return_inverse=True)
        positives, n = (
            np.append(0, np.bincount(inverse, weights).cumsum())
            for weights in (y, None)
        )
        fitted = [
            (
                (positives[k + 1 :] - positives[: k + 1, None])
                / (n[k + 1 :] - n[: k + 1, None])
            )
            .min(axis=1)
            .max()
            for k in range(len(unique_scores))
        ]
        curves[model] = logit(unique_scores), fitted
    expected = [
        {
            "model_name": model,
            "id": row_id,
            "p_mean": p,
            "p_calibrated": score(np.interp(logit(p), *curves[model])),
        }
        for (model, row_id), p in compute_mean_scores(awkward).items()
    ]
    assert_same_rows(
        collect_rows(evaluation.isotonic_calibration(spark, str(awkward))),
        expected,
        1e-9,
    )


def test_linear_blend_search_saves_best_weight(spark, tiny, output):
    grid_df = submitting.search_linear_blend(
        spark, *get_table_paths(tiny, "valid_predictions"), output, "seq_net", "trees_a"
    )
    best = min(grid_df.collect(), key=lambda row: row.log_loss)
    assert read_json(output, "blend.json") == {
        "tree_weight": best.tree_weight,
        "log_loss": best.log_loss,
    }
